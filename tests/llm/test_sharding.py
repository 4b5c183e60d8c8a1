"""Tests for sharding against a greedy reference that assigns all groups using a single heap."""

import heapq
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from hazemill.llm import queries
from hazemill.llm.sharding import assign_shards, write_shards
from hazemill.llm.tables import read_corpus
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, table
from tests.support import assert_same_rows, collect_tuples


def reference_shard_loads(rows, n_shards):
    group_sizes, loads = Counter(), [0] * n_shards
    for _, text in rows:
        group_sizes[text or ""] += len((text or "").encode()) + 16
    for size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    return sorted(loads)


def validate_and_get_shard_loads(assignments, rows, n_shards):
    """Validate row contents, group co-location and slot numbering; return sorted shard sizes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_rows
    ]
    assert_same_rows([row[:3] for row in assignments], expected)
    shards_by_checksum = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = [0] * n_shards
    for _, size, checksum, shard, slot in assignments:
        shards_by_checksum[checksum].add(shard)
        slots_by_shard[shard].append(slot)
        loads[shard] += size
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads)


def test_sample_shard_loads_match_reference(spark, sample_dir):
    rows = collect_tuples(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assignments = collect_tuples(
        queries.balanced_shards(spark, sample_dir).drop("law", "grown_shard")
    )
    assert validate_and_get_shard_loads(assignments, rows, 40) == reference_shard_loads(
        rows, 40
    )


@pytest.mark.parametrize("copies", [400, 3000])
def test_multi_block_sharding_balances_loads_with_skewed_group(spark, any_size, copies):
    rng = Random(5)
    texts = [f"{n}" + "x" * int(rng.lognormvariate(4, 1)) for n in range(6000)]
    rows = list(enumerate(texts + ["y" * 100] * copies))
    assignments = collect_tuples(
        assign_shards(make_documents_df(spark, rows), 7, block_groups_per_shard=60)
    )
    assert validate_and_get_shard_loads(assignments, rows, 7) == pytest.approx(
        reference_shard_loads(rows, 7), rel=0.005
    )


def test_multi_block_sharding_of_mixed_group_sizes_matches_reference_exactly(
    spark, any_size
):
    rng = Random(9)
    lengths = [rng.randrange(20_000, 40_000) for _ in range(45)]
    lengths += [rng.randrange(300, 700) for _ in range(400)]
    lengths += [rng.randrange(5, 30) for _ in range(8000)]
    rows = [(n, str(n).ljust(length, "x")) for n, length in enumerate(lengths)]
    assignments = collect_tuples(
        assign_shards(make_documents_df(spark, rows), 40, block_groups_per_shard=2)
    )
    assert validate_and_get_shard_loads(assignments, rows, 40) == reference_shard_loads(
        rows, 40
    )
    assert_same_rows(assign_shards(make_documents_df(spark, rows), 40), assignments)


def test_edge_case_sharding_is_independent_of_partitioning(spark):
    assignments = collect_tuples(
        assign_shards(make_documents_df(spark, EDGE_CASE_DOCUMENTS), 3)
    )
    assert validate_and_get_shard_loads(
        assignments, EDGE_CASE_DOCUMENTS, 3
    ) == reference_shard_loads(EDGE_CASE_DOCUMENTS, 3)
    assert_same_rows(
        assign_shards(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS[::-1]).coalesce(1), 3
        ),
        assignments,
    )
    assert collect_tuples(assign_shards(make_documents_df(spark, []), 3)) == []


def test_written_shards_contain_assigned_rows_in_slot_order(spark, tmp_path):
    assert write_shards(make_documents_df(spark, []), str(tmp_path), 3).isEmpty()
    documents_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS[::-1])
    assert_same_rows(
        write_shards(documents_df, str(tmp_path), 3).drop("shard"),
        documents_df.drop("shard"),
    )
    written_table = pq.read_table(tmp_path, columns=["shard", "doc_id"])
    assignments_df = (
        assign_shards(documents_df, 3)
        .orderBy("shard", "slot")
        .select("shard", "doc_id")
    )
    assert collect_tuples(written_table) == collect_tuples(assignments_df)


def test_colocates_rows_by_custom_group_column(spark):
    rows = [(1, "aa", "x"), (2, "bb", "x"), (3, "aa", None)]
    assignments_df = assign_shards(
        table(spark, rows, "doc_id long, text string, site string"), 4, "site"
    )
    assert_same_rows(
        assignments_df.select("doc_id", "shard", "slot"),
        [(1, 0, 0), (2, 0, 1), (3, 1, 0)],
    )
