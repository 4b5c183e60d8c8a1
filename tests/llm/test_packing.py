"""Tests for both packers, using sequential reference implementations and exact round trips."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazemill.llm import queries
from hazemill.llm.packing import pack_documents, plan_packing
from hazemill.llm.tables import read_corpus
from hazemill.llm.token_matrices import best_fit, load_matrices, write_token_matrices
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, encode_text
from tests.support import assert_same_rows, collect_tuples

PACKING_CASES = st.integers(1, 40).flatmap(
    lambda capacity: st.tuples(
        st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
    )
)


def reference_fit_packing(bin_loads, lengths, capacity):
    for length in lengths:
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def reference_match_packing(lengths, capacity):
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    bin_loads = []
    while large_lengths:
        longest = large_lengths.pop()
        best_match = max(
            (n for n in large_lengths if n + longest <= capacity), default=0
        )
        if best_match:
            large_lengths.remove(best_match)
        bin_loads.append(longest + best_match)
    small_lengths = sorted((n for n in lengths if 3 * n <= capacity), reverse=True)
    return reference_fit_packing(bin_loads, small_lengths, capacity)


def assert_contiguous_and_get_sizes(placements):
    """Assert (sequence, offset, length) placements are contiguous; return sorted sequence sizes."""
    sizes = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sizes[sequence]
        sizes[sequence] += length
    return sorted(sizes.values())


def split_into_pieces(rows, capacity, eos_id):
    for doc_id, text in rows:
        ids = [*encode_text(text), eos_id]
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece, start, ids[start:end]


def assert_packed(packed_rows, rows, capacity):
    expected = [
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece_key, ids in split_into_pieces(rows, capacity, 2)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sizes = assert_contiguous_and_get_sizes(
        (sequence, offset, size) for *_, size, _, sequence, offset in packed_rows
    )
    assert sizes == reference_match_packing([row[3] for row in packed_rows], capacity)


def assert_round_trip(stored_rows, rows, capacity, eos_id):
    segments = []
    for row in stored_rows:
        ids, positions = (
            np.frombuffer(buffer, f"<u{row.id_bytes}").tolist()
            for buffer in (row.input_ids, row.position_ids)
        )
        spans, padding = list(pairwise(row.cu_seqlens)), capacity - row.n_tokens
        assert ids[row.cu_seqlens[-1] :] == [eos_id] * padding
        assert (
            positions
            == [n for start, end in spans for n in range(end - start)] + [0] * padding
        )
        for doc_id, doc_start, span in zip(
            row.doc_ids, row.doc_starts, spans, strict=True
        ):
            segments.append((doc_id, doc_start, ids[slice(*span)]))
    expected = [
        (doc_id, start, ids)
        for doc_id, _, start, ids in split_into_pieces(rows, capacity, eos_id)
    ]
    assert_same_rows(segments, expected)


@pytest.fixture(scope="module")
def sample_rows(spark, sample_dir):
    return collect_tuples(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )


@settings(max_examples=400, deadline=None, database=None)
@given(PACKING_CASES)
def test_histogram_plan_matches_sequential_packing(packing_case):
    capacity, lengths = packing_case
    placements = {
        run.first_position
        + n: (
            run.first_sequence + n // run.each,
            run.offset + n % run.each * run.length,
            run.length,
        )
        for run in plan_packing(Counter(lengths), capacity)
        for n in range(run.pieces)
    }
    assert [placements[n + 1][2] for n in range(len(placements))] == sorted(lengths)
    assert assert_contiguous_and_get_sizes(
        placements.values()
    ) == reference_match_packing(lengths, capacity)


def test_plan_size_does_not_grow_with_corpus_size():
    counts = np.random.default_rng(0).integers(1, 10**9, 1024).tolist()
    assert len(plan_packing(dict(enumerate(counts, 1)), 1024)) < 10 * 1024


@settings(max_examples=300, deadline=None, database=None)
@given(PACKING_CASES)
def test_segment_tree_best_fit_matches_linear_scan(packing_case):
    capacity, lengths = packing_case
    bins = best_fit(lengths, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    bin_loads = sorted(sum(lengths[item] for item in bin_items) for bin_items in bins)
    assert bin_loads == reference_fit_packing([], lengths, capacity)


def test_packs_sample_with_minimal_padding(spark, sample_dir, sample_rows):
    packed_rows = collect_tuples(queries.packed_pieces(spark, sample_dir))
    assert_packed(packed_rows, sample_rows, 1024)
    assert sum(row[3] for row in packed_rows) > 0.99 * 1024 * len(
        {row[5] for row in packed_rows}
    )


def test_edge_case_packing_is_independent_of_partitioning(spark, any_size):
    rows = [*EDGE_CASE_DOCUMENTS, *((10 + n, " a" * n) for n in (254, 255, 256, 511))]
    packed_rows = collect_tuples(pack_documents(make_documents_df(spark, rows), 256))
    assert_packed(packed_rows, rows, 256)
    assert_same_rows(
        pack_documents(make_documents_df(spark, rows[::-1]).coalesce(1), 256),
        packed_rows,
    )


def test_sample_matrices_preserve_all_tokens_with_minimal_padding(
    spark, sample_dir, sample_rows
):
    stored_rows = queries.token_matrices(spark, sample_dir).collect()
    assert_round_trip(stored_rows, sample_rows, 2048, 50256)
    assert sum(row.n_tokens for row in stored_rows) > 0.99 * 2048 * len(stored_rows)


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(50256, np.uint16), (70_000, np.uint32)]
)
def test_edge_case_rows_round_trip_across_multiple_blocks(
    spark, tmp_path, end_id, id_type
):
    output_dir = str(tmp_path / "matrices")
    for rows in (EDGE_CASE_DOCUMENTS[:2], EDGE_CASE_DOCUMENTS):
        documents_df = make_documents_df(spark, rows)
        stored_rows = write_token_matrices(
            documents_df, output_dir, 256, end_id, block_bytes=50_000
        )
    stored_rows = stored_rows.collect()
    assert_round_trip(stored_rows, EDGE_CASE_DOCUMENTS, 256, end_id)
    assert len({row.block for row in stored_rows}) > 5
    assert len({(row.block, row.row) for row in stored_rows}) == len(stored_rows)
    loaded_ids = np.vstack(
        [batch.input_ids for batch in load_matrices(output_dir, rows=50)]
    )
    assert loaded_ids.dtype == id_type
    assert sorted(map(bytes, loaded_ids)) == sorted(
        bytes(row.input_ids) for row in stored_rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert collect_tuples(pack_documents(make_documents_df(spark, []))) == []
    assert (
        collect_tuples(
            write_token_matrices(make_documents_df(spark, []), str(tmp_path))
        )
        == []
    )
    assert list(load_matrices(str(tmp_path))) == []
