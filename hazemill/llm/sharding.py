"""Size-balanced sharding that keeps groups together, using longest-processing-time scheduling.

Groups are assigned to the least-loaded shard in descending size order. The shard loads at any point
in that order can be computed from the size histogram alone. The sorted groups are therefore split
into blocks, and each block is scheduled in its own task with a heap initialized from the loads of
all preceding groups. The result is identical to using a single heap, for any number of blocks.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.copies import (
    group_by_digest,
    content_digest,
    join_digest_groups,
    wrapped,
)
from hazemill.llm.tables import empty_if_null
from hazemill.operators.ordering import sort_with_row_number
from hazemill.operators.skew import balanced_join
from hazemill.scratch import materialize
from hazemill.sources.tables import require_safe_overwrite
from hazemill.validation import require_between, require_columns

MAX_SHARDS = 10_000

_BLOCK_GROUPS_PER_SHARD = 256


def assign_shards(
    documents: DataFrame,
    shards: int,
    group_column: str = "text",
    row_overhead: int = 16,
    block_groups_per_shard: int = _BLOCK_GROUPS_PER_SHARD,
) -> DataFrame:
    """Return each document's `doc_id`, `size`, `text_crc32` and 0-based `shard` and `slot`.

    A document's size is its UTF-8 byte length plus `row_overhead`. Documents with the same
    `group_column` value share a shard, even if that makes it oversized. Slots within a shard are
    consecutive and ordered by ID. Each block holds `shards * block_groups_per_shard` groups; the
    block size does not affect the result.

    Nulls in `text` and `group_column` are treated as empty strings. Equal-size groups are ordered
    by digest, so the result is independent of partitioning. Duplicate rows each get a slot, null
    IDs sort first, empty input returns no rows, and other columns are ignored.
    """
    sizes_df, groups_df = _compute_sizes(documents, shards, group_column, row_overhead)
    sharded_df = join_digest_groups(
        sizes_df,
        "doc_id",
        _assign_groups_to_shards(groups_df, shards, block_groups_per_shard),
    )
    sort_cols = ["shard", "doc_id", "size", "text_crc32"]
    ranked_df = sort_with_row_number(
        materialize(sharded_df.select(*sort_cols)), sort_cols, "bigint"
    )
    shard_starts_df = ranked_df.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    return ranked_df.join(F.broadcast(shard_starts_df), "shard").selectExpr(
        "doc_id", "size", "text_crc32", "shard", "position - first_position AS slot"
    )


def write_shards(
    documents: DataFrame,
    target: str,
    shards: int,
    group_column: str = "text",
    row_overhead: int = 16,
) -> DataFrame:
    """Write documents to `shard=n` partitions matching `assign_shards`, and read them back.

    Each shard's rows are sorted by ID and keep all input columns except an existing `shard`.
    Large shards are written by multiple tasks. Existing output is overwritten.
    """
    require_safe_overwrite(target, documents, "shard=")
    _, groups_df = _compute_sizes(documents, shards, group_column, row_overhead)
    assignments_df = materialize(
        _assign_groups_to_shards(groups_df, shards, _BLOCK_GROUPS_PER_SHARD).drop(
            "salts"
        )
    )
    data_cols = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "shard"
    ]
    sharded_df = balanced_join(
        wrapped(documents, group_column), assignments_df, ["digest"]
    )
    sort_cols = ["shard", "row.doc_id", "digest"]
    sharded_df = (
        sharded_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*data_cols, "shard")
    )
    writer = sharded_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(target, "overwrite", partitionBy="shard")
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(target)


def assign_to_least_loaded(
    sizes: Iterable[int], initial_loads: Sequence[int]
) -> list[int]:
    """Assign each size to the least-loaded shard, breaking ties by the lowest shard index."""
    heap = sorted((load, shard) for shard, load in enumerate(initial_loads))
    return [_place(heap, size) for size in sizes]


def _place(heap: list[tuple[int, int]], size: int) -> int:
    load, shard = heap[0]
    heapq.heapreplace(heap, (load + size, shard))
    return shard


def _assign_equal_size_groups(
    heap: list[tuple[int, int]], size: int, count: int
) -> None:
    """Assign `count` equal-size groups at a cost bounded by the number of shards.

    With loads measured in whole multiples of `size`, the least-loaded shards are filled in bulk to
    the highest common level that `count` allows. This leaves fewer groups than shards, which are
    assigned one at a time.
    """
    if count > len(heap):
        heap.sort()
        levels = [load // size for load, _ in heap]
        target_level = min(
            (count + total) // n for n, total in enumerate(accumulate(levels), 1)
        )
        added_counts = [max(target_level - level, 0) for level in levels]
        heap[:] = sorted(
            (load + n * size, shard) for (load, shard), n in zip(heap, added_counts)
        )
        count -= sum(added_counts)
    for _ in range(count):
        _place(heap, size)


def _starting_loads(
    histogram: Iterable[tuple[int, int]], shards: int, groups_per_block: int
) -> Iterator[list[int]]:
    """Yield each block's initial shard loads from (size, group count) pairs, largest size first."""
    heap = [(0, shard) for shard in range(shards)]
    block_remaining = 0
    for size, count in histogram:
        while count:
            if not block_remaining:
                yield [load for load, _ in sorted(heap, key=itemgetter(1))]
                block_remaining = groups_per_block
            num_groups = min(count, block_remaining)
            _assign_equal_size_groups(heap, size, num_groups)
            count = count - num_groups
            block_remaining = block_remaining - num_groups


def _compute_sizes(
    documents: DataFrame, shards: int, group_column: str, row_overhead: int
) -> tuple[DataFrame, DataFrame]:
    """Compute per-document and per-group sizes in a single scan of the text."""
    require_between("shards", shards, 1, MAX_SHARDS)
    require_between("row_overhead", row_overhead, 1, 2**31)
    require_columns(documents, ["doc_id", "text", group_column])
    sizes_df = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(empty_if_null("text")).cast("long") + row_overhead).alias(
                "size"
            ),
            F.crc32(empty_if_null("text")).alias("text_crc32"),
            content_digest(empty_if_null(group_column)),
        )
    )
    return sizes_df, materialize(
        group_by_digest(sizes_df, "doc_id", F.sum("size").alias("bytes"))
    )


def _assign_groups_to_shards(
    groups_df: DataFrame, shards: int, block_groups_per_shard: int
) -> DataFrame:
    require_between("block_groups_per_shard", block_groups_per_shard, 1, 2**31)
    groups_per_block = shards * block_groups_per_shard
    # Safe to collect: groups totalling n bytes have fewer than sqrt(2n) distinct sizes.
    counts = (
        groups_df.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    histogram = zip(counts["bytes"].to_pylist(), counts["count"].to_pylist())
    loads = pa.array(
        _starting_loads(histogram, shards, groups_per_block), pa.list_(pa.int64())
    )
    initial_loads_df = groups_df.sparkSession.createDataFrame(
        pa.table({"block": pa.array(range(len(loads)), "int64"), "loads": loads})
    )

    def schedule_block(groups: pa.Table, initial_loads: pa.Table) -> pa.Table:
        groups = groups.sort_by("position")
        shard_ids = assign_to_least_loaded(
            groups["bytes"].to_pylist(), initial_loads["loads"][0].as_py()
        )
        return groups.select(["digest", "salts"]).append_column(
            "shard", pa.array(shard_ids, "int32")
        )

    return (
        sort_with_row_number(groups_df, [F.desc("bytes"), "digest"], "bigint")
        .withColumn("block", F.expr(f"(position - 1) div {groups_per_block}"))
        .groupBy("block")
        .cogroup(initial_loads_df.groupBy("block"))
        .applyInArrow(schedule_block, "digest binary, salts array<short>, shard int")
    )
