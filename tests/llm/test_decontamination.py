"""Test winnowing-based decontamination against a brute-force n-gram search."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazemill.llm import decontamination
from hazemill.llm.decontamination import drop_contaminated, find_contamination, winnow
from hazemill.llm.words import hash_words, mix64
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def brute_force_contamination(doc_id, text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    starts, ends = (
        sorted(i for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        spans,
        is_contaminated,
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text("aAb1 ,_Éé\x00🌲", max_size=40), min_size=1, max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["cut off", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_winnowing_has_expected_density_and_max_gap():
    word_hashes = mix64(np.arange(1, 20_001, dtype=np.uint64))
    positions, _ = winnow(word_hashes, np.arange(len(word_hashes) - 12), 13)
    assert len(positions) / len(word_hashes) == pytest.approx(0.25, abs=0.01)
    assert np.diff(positions).max() <= 7


@pytest.mark.parametrize(("window", "vocabulary"), [(13, 2), (13, 500), (4, 6)])
def test_finds_all_ngram_matches(spark, any_size, window, vocabulary):
    rng = Random(window)
    sizes = [1, 2, 3, 7, 8, 12] if vocabulary == 500 else [9, 11]
    items = list(
        enumerate(
            random_text(rng, size, vocabulary) for size in [*sizes, 13, 14, 40, 40]
        )
    )

    def sample_excerpt():
        words = rng.choice(items)[1].upper().split()
        start = rng.randrange(max(1, len(words) - 10))
        return ",\n".join(words[start : start + rng.choice([12, 13, 14, 30])])

    samplers = [
        sample_excerpt,
        sample_excerpt,
        lambda: random_text(rng, rng.choice([1, 30, 250]), vocabulary),
    ]
    rows = [
        (n, " ".join(rng.choice(samplers)() for _ in range(n % 5))) for n in range(150)
    ]
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window
    )
    assert_same_rows(
        actual, [brute_force_contamination(*row, items, window) for row in rows]
    )


def test_edge_cases_match_brute_force_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_BITS", 64)
    tail = " ".join(EDGE_CASE_DOCUMENTS[-1][1].split()[-20:])
    items = [
        (1, None),
        (2, "?"),
        (None, "an id"),
        (10, "same row"),
        (10, "same row"),
        (9, tail),
    ]
    actual = find_contamination(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        actual,
        [brute_force_contamination(*row, items, 13) for row in EDGE_CASE_DOCUMENTS],
    )


def test_contamination_threshold_is_five_percent_inclusive(spark):
    passage = " ".join(f"p{n}" for n in range(13))
    rows = [(n, f"{passage}{' x' * (247 + n)}") for n in (0, 1, 1)]
    input_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(input_df, make_benchmark_df(spark, [(1, passage)]))
    assert clean_df.dtypes == input_df.dtypes
    assert_same_rows(clean_df, input_df.filter("doc_id = 1"))


def test_handles_empty_input(spark):
    rows = [(1, "some words")]
    assert (
        collect_tuples(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, rows)
            )
        )
        == []
    )
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_tuples(actual) == [(1, 2, 0, [], [], False)]
