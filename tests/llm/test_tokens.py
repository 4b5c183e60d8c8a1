"""Tests for token encoding and counting against the tokenizer library run on unchunked texts."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazemill.llm import queries, tokenizer
from hazemill.llm.tables import read_corpus
from hazemill.llm.token_counts import count_tokens
from hazemill.llm.token_matrices import write_token_matrices
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SENTENCEPIECE_MODEL_FILE,
    make_documents_df,
    encode_text,
)
from tests.support import assert_same_rows, collect_tuples

# Special cases for pre-tokenizer split patterns, concatenated at random to build test inputs.
FRAGMENTS = [
    *" \n\t\r,.'sa7é́日🌲 \u0085 　\x1c",
    *[
        "  ",
        "'ll",
        "'re",
        " the",
        "word",
        "Привет",
        "12345",
        "...",
        "<|endoftext|>",
        "<|",
    ],
    *["▁", "<s>", "</s>"],
]


@pytest.fixture(scope="module")
def byte_level(spark):
    return tokenizer.Tokenizer(spark)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_cached_encoding_matches_library(byte_level, texts):
    ids, offsets = byte_level.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode_text, texts)
    )


def test_cache_eviction_preserves_token_ids(byte_level, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(tokenizer, "_WORDS_PER_LOOKUP", 3000)
    text = EDGE_CASE_DOCUMENTS[-1][1]
    assert byte_level.encode(pa.array([text]))[0].tolist() == encode_text(text)


def test_cache_collisions_preserve_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizer, "_INDEX_BITS", 2)
    small_cache_tokenizer = tokenizer.Tokenizer(spark)
    text = " ".join(FRAGMENTS)
    for _ in range(2):
        assert small_cache_tokenizer.encode(pa.array([text]))[
            0
        ].tolist() == encode_text(text)


def test_alphabetic_words_bypass_split_pattern(spark, monkeypatch):
    monkeypatch.setattr(tokenizer._CachedWordEncoder, "_encode", None)
    code_points = [*range(0x80), *range(0xC0, 0x180), *range(0x400, 0x460)]
    letters = filter(str.isalpha, map(chr, code_points))
    text = " ".join(f"{letter}th{letter}ing" for letter in letters)
    assert tokenizer.Tokenizer(spark).encode(pa.array([text]))[
        0
    ].tolist() == encode_text(text)


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.json", "word_bpe_49k.json", SENTENCEPIECE_MODEL_FILE]
)
def test_chunked_token_counts_match_unchunked_counts(spark, file):
    rng = Random(1)
    # SentencePiece only starts a word at a space, so it needs extra spaces to find a splice point.
    fragments = FRAGMENTS + [" "] * 15 * (file == SENTENCEPIECE_MODEL_FILE)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(400)]
    counts_pdf = count_tokens(
        make_documents_df(spark, enumerate(texts)), file, 61, 48
    ).toPandas()
    assert counts_pdf.n_chunks.sum() > 5 * len(texts)
    actual = dict(zip(counts_pdf.doc_id, counts_pdf.n_tokens))
    assert actual == {
        doc_id: len(encode_text(text, file)) for doc_id, text in enumerate(texts)
    }


def test_overlap_grows_until_chunks_align(spark):
    texts = [
        "so it goes " * 300,
        "so it goes " * 150 + "x" * 150 + " and on" * 200,
        "y" * 3000,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts)), chunk_chars=100, overlap_chars=50
    )
    _, _, token_counts, chunk_counts = zip(*sorted(collect_tuples(counts_df)))
    assert list(token_counts) == [len(encode_text(text)) for text in texts]
    assert chunk_counts == (33, 7, 1)


@pytest.mark.parametrize("file", [tokenizer.DEFAULT_FILE, SENTENCEPIECE_MODEL_FILE])
def test_handles_edge_case_rows_and_empty_input(spark, file):
    expected = [
        (n, len((t or "").encode()), len(encode_text(t, file)))
        for n, t in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        count_tokens(make_documents_df(spark, EDGE_CASE_DOCUMENTS), file).drop(
            "n_chunks"
        ),
        expected,
    )
    assert collect_tuples(count_tokens(make_documents_df(spark, []), file)) == []


def test_sample_token_counts_match_library(spark, sample_dir):
    rows = collect_tuples(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (n, len(t.encode()), len(encode_text(t)), len(encode_text(t)) > 512)
        for n, t in rows
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_stored_sentencepiece_ids_match_library(spark, tmp_path):
    rows = list(enumerate(text for _, text in EDGE_CASE_DOCUMENTS))
    output_dir = str(tmp_path / "matrices")
    stored_rows = write_token_matrices(
        make_documents_df(spark, rows), output_dir, 512, 2, SENTENCEPIECE_MODEL_FILE
    ).collect()
    segments = sorted(
        (doc_id, start, np.frombuffer(row.input_ids, "<u2")[slice(*span)].tolist())
        for row in stored_rows
        for doc_id, start, span in zip(
            row.doc_ids, row.doc_starts, pairwise(row.cu_seqlens)
        )
    )
    actual = [token for _, _, ids in segments for token in ids]
    assert actual == [
        token
        for _, text in rows
        for token in (*encode_text(text, SENTENCEPIECE_MODEL_FILE), 2)
    ]


def test_missing_tokenizer_error_includes_file_name(spark):
    with pytest.raises(ValueError, match="absent.json"):
        tokenizer.Tokenizer(spark, "absent.json")
