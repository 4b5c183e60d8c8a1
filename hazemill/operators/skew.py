"""Join and partitioning helpers for skewed data, where a few keys hold a large share of the rows."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hazemill.scratch import checkpoint
from hazemill.session import temporary_conf
from hazemill.validation import require_choice

# Session config keys and defaults: the maximum rows per key in one task, and the maximum broadcast
# size in bytes.
ROWS_PER_KEY = ("spark.hazemill.rowsPerKey", "100000")
BROADCAST_BYTES = ("spark.hazemill.broadcastBytes", str(32 << 20))

# Session config key and default: the target number of rows that one task sorts or aggregates.
ROWS_PER_TASK = ("spark.hazemill.rowsPerTask", "1000000")

# Caps the list of heavy keys so that it can always be broadcast. Any key left out holds less than
# 1 / MAX_HEAVY_KEYS of the rows and is treated as a light key, with the same result.
MAX_HEAVY_KEYS = 100_000

# With this many sampled rows, the size of a key at the threshold is estimated to within about 10%.
_PROBES_PER_HEAVY_KEY = 100

# Enough shards for an even hash distribution; more would only replicate the other side further.
_SHARDS_PER_TASK = 4

_WORD_BYTES = 8

# This many keys per 64-bit word gives the Bloom filter a false positive rate of about 1%.
_KEYS_PER_WORD = 4


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before an expensive operation.

    Spark may create one split per core for such a file, but a whole row group goes to one split.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        rows.rdd.getNumPartitions() <= num_cores and len(rows.inputFiles()) < num_cores
    )
    return rows.repartition(num_cores) if is_small else rows


def estimate_task_count(rows: DataFrame, row_weight: int = 1) -> int:
    """Estimate the number of tasks needed for `rows`, counting each row `row_weight` times.

    Spark sizes tasks by compressed bytes, and readings compress so well that a task would get more
    than fit in memory. This triggers a count, so pass a scan or a materialized result.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(
        rows.count() * row_weight / int(spark.conf.get(*ROWS_PER_TASK))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def scan_parallelism(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """Split file scans that run inside this context into roughly `tasks` partitions or more.

    A row group is never split, and a small file is read by one task.
    """
    return temporary_conf(spark, {"spark.sql.files.minPartitionNum": str(tasks)})


def find_heavy_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_key: int | None = None
) -> DataFrame | None:
    """Return the keys with too many rows for one task, or None if there are none.

    The result has the key columns in the struct `_key` and the required task count in `_shards`.
    Row counts are estimated from a sample to keep the shuffle small. The estimates only select the
    execution strategy for a key; every row is processed either way.
    """
    conf = rows.sparkSession.conf
    threshold = int(conf.get(*ROWS_PER_KEY))
    threshold = min(threshold, rows_per_key or threshold)
    sample_fraction = min(1.0, _PROBES_PER_HEAVY_KEY / threshold)
    max_shards = _SHARDS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    heavy_keys = checkpoint(
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (sample_fraction * threshold)).alias("_shards"))
        .filter("_shards > 1")
        .orderBy(F.desc("_shards"))
        .limit(MAX_HEAVY_KEYS)
        .select(
            F.struct(*keys).alias("_key"),
            F.least("_shards", F.lit(max_shards)).alias("_shards"),
        )
    )
    return None if heavy_keys.isEmpty() else heavy_keys


def split_by_heavy_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups that fit in one task and heavy groups (None if there are none)."""
    heavy_keys = find_heavy_keys(rows, keys)
    if heavy_keys is None:
        return rows, None
    join_condition = F.struct(*keys) == F.col("_key")
    heavy_keys = F.broadcast(heavy_keys)
    return rows.join(heavy_keys, join_condition, "left_anti"), rows.join(
        heavy_keys, join_condition, "left_semi"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Compute the size of `rows` and return whether it is within the broadcast threshold."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    total_bytes = rows.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
    return total_bytes <= int(rows.sparkSession.conf.get(*BROADCAST_BYTES))


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build SQL for the uncompressed size of a value in bytes."""
    if isinstance(dtype, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType) for field in dtype
        )
    if isinstance(dtype, MapType):
        item_types = {"map_keys": dtype.keyType, "map_values": dtype.valueType}
        return " + ".join(
            _byte_size_sql(f"{func}({expr})", ArrayType(item_type))
            for func, item_type in item_types.items()
        )
    if isinstance(dtype, ArrayType):
        item_size = _byte_size_sql("item", dtype.elementType)
        variable_size = f"aggregate({expr}, 0L, (bytes, item) -> bytes + {item_size})"
        total_size = (
            f"bigint(array_size({expr})) * {item_size}"
            if item_size.isdigit()
            else variable_size
        )
        return f"{_WORD_BYTES} + coalesce({total_size}, 0)"
    if isinstance(dtype, StringType | BinaryType):
        return f"{_WORD_BYTES} + coalesce(octet_length({expr}), 0)"
    return str(_WORD_BYTES)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size allows it, and a sort-merge join otherwise."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def prefilter_by_keys(rows: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Filter `rows` with a broadcast semi-join, if possible, to reduce a later shuffle.

    Pass DataFrames of distinct keys from finest to coarsest; the first small enough is used.
    """
    keys_df = next(filter(fits_broadcast, key_dfs), None)
    return (
        rows
        if keys_df is None
        else rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    )


class BloomFilter:
    """A Bloom filter over `keys_df` that excludes non-matching rows from a join's shuffle.

    It is always small enough to broadcast: very large key sets only raise the false positive rate.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        max_words = int(keys_df.sparkSession.conf.get(*BROADCAST_BYTES)) // (
            2 * _WORD_BYTES
        )
        num_words = max(1, min(keys_df.count() // _KEYS_PER_WORD, max_words))
        key_hash = F.xxhash64(
            *[F.col(field.name).cast(field.dataType) for field in keys_df.schema]
        )

        def bit_mask(shift: int) -> Column:
            bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

        self._word = F.pmod(key_hash, F.lit(num_words))
        self._bits = bit_mask(40).bitwiseOR(bit_mask(48)).bitwiseOR(bit_mask(56))
        by_word = keys_df.groupBy(self._word.alias("_word"))
        self._masks = checkpoint(by_word.agg(F.bit_or(self._bits).alias("_mask")))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        with_masks = rows.join(
            F.broadcast(self._masks), self._word == F.col("_word"), "left"
        )
        might_match = F.col("_mask").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return tuple(
            with_masks.filter(condition).select(*rows.columns)
            for condition in (might_match, ~might_match)
        )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_key: int | None = None,
) -> DataFrame:
    """Perform a skew-aware inner or left equi-join that spreads heavy keys across tasks.

    `right` is broadcast if its measured size allows it. Otherwise both sides are shuffled, with
    each side's heavy keys salted into shards and the other side's matching rows replicated to every
    shard. Use `rows_per_key` for smaller shards when each match is expensive. Both sides are read
    more than once, so pass scans or materialized results.
    """
    require_choice("how", how, ("inner", "left"))
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how, rows_per_key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_key: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform the salted shuffle join of `balanced_join`, for a `right` already known to be large.

    The join uses at least `tasks` partitions; by default Spark chooses the number.
    """
    require_choice("how", how, ("inner", "left"))
    right = right.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    left_heavy_keys, right_heavy_keys = (
        find_heavy_keys(df, keys, rows_per_key) for df in (left, right)
    )
    salt_cols = []
    if left_heavy_keys is not None:
        left, right = _add_salt(left, right, keys, left_heavy_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_heavy_keys is None:
        return _sort_merge_join(left, right, [*keys, *salt_cols], how, tasks).drop(
            *salt_cols
        )

    right, left = _add_salt(right, left, keys, right_heavy_keys, "_right_salt")
    salt_cols.append("_right_salt")
    right = right.withColumn("_matched", F.lit(True))
    joined = _sort_merge_join(left, right, [*keys, *salt_cols], how, tasks)
    # A replicated left row matches in at least one shard, so drop its replicas for empty shards.
    return joined.filter(F.col("_matched") | (F.col("_right_salt") == 0)).drop(
        *salt_cols, "_matched"
    )


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        left, right = (df.repartition(tasks, *keys) for df in (left, right))
    return left.join(right.hint("merge"), keys, how)


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    heavy_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both sides: 0 for light keys, and 1 to the shard count for heavy keys.

    The salt is a hash of a row's atomic columns and its input partition ID. This also spreads exact
    duplicates across shards, and is deterministic when a failed task is retried.
    """
    join_condition = F.struct(*keys) == F.col("_key")
    num_shards = F.col("_shards")
    atomic_cols = [
        field.name
        for field in skewed_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_salt = F.coalesce(
        F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_cols), num_shards) + 1,
        F.lit(0),
    )
    all_salts = F.explode(
        F.coalesce(F.sequence(F.lit(1), num_shards), F.array(F.lit(0)))
    )
    skewed_df, replicated_df = (
        df.join(F.broadcast(heavy_keys), join_condition, "left")
        for df in (skewed_df, replicated_df)
    )
    return (
        skewed_df.withColumn(salt_col, row_salt).drop(*heavy_keys.columns),
        replicated_df.withColumn(salt_col, all_salts).drop(*heavy_keys.columns),
    )
