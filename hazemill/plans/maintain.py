"""Table maintenance jobs that read and rewrite only the affected monthly partitions.

All jobs are idempotent: retrying after a failure or replaying a batch never loses or duplicates rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemill.functions.times import month_of
from hazemill.operators.skew import (
    BloomFilter,
    balanced_join,
    split_by_heavy_keys,
    estimate_task_count,
)
from hazemill.plans.load import read_batch
from hazemill.plans.outcome import JobResult, finished
from hazemill.schemas import BOOLEAN, LONG, READINGS, TRACED_READINGS, extend_schema
from hazemill.scratch import checkpoint
from hazemill.sources.fact_table import FactTable, read_readings
from hazemill.sources.partitioned_table import PartitionedTable, by_month
from hazemill.sources.tables import Source
from hazemill.trends.cities import (
    DAILY_TOTALS,
    merge_daily_totals,
    summarize_daily_totals,
    compute_daily_totals,
)

# Readings are keyed by sensor and timestamp; the other columns are the payload.
READING_KEY = ["sensor_id", "timestamp"]
CONTENT_COLUMNS = ["value", "location_id", "location_name"]
_NON_ID_COLUMNS = READINGS.names[1:]

# A compacted table is still a valid fact table; readers ignore the two extra columns.
COMPACTED_READINGS = extend_schema(READINGS, copies=LONG, conflicting=BOOLEAN)


def with_duplicate_stats(readings: DataFrame) -> DataFrame:
    """Add `last_id`, `copies` and `conflicting` columns, computed per sensor and timestamp.

    Rows with a null sensor or timestamp are never treated as duplicates. The single shuffle also
    clusters rows by month, ready for writing. Skewed keys with too many rows for one task are
    aggregated and broadcast back instead, so their rows are not shuffled.
    """

    def build_stat_columns(over: Callable[[Column], Column]) -> list[Column]:
        values_match = over(F.min("value")).eqNullSafe(over(F.max("value")))
        last_id = over(F.max("id")).alias("last_id")
        copies = over(F.count("*")).alias("copies")
        return [last_id, copies, (~values_match).alias("conflicting")]

    non_skewed_df, skewed_df = split_by_heavy_keys(readings, READING_KEY)
    partition_cols = ["_month", *READING_KEY]
    result_df = (
        non_skewed_df.withColumn("_month", F.expr(by_month("timestamp").sql))
        .repartitionByRange(estimate_task_count(readings), *partition_cols)
        .select(
            *readings.columns,
            *build_stat_columns(
                lambda agg: agg.over(Window.partitionBy(*partition_cols))
            ),
        )
    )
    if skewed_df is not None:
        skewed_stats_df = skewed_df.groupBy(*READING_KEY).agg(
            *build_stat_columns(lambda agg: agg)
        )
        result_df = result_df.unionByName(
            skewed_df.join(F.broadcast(skewed_stats_df), READING_KEY, "left")
        )
    has_null_key = F.isnull("sensor_id") | F.isnull("timestamp")
    defaults = {"last_id": F.col("id"), "copies": F.lit(1), "conflicting": F.lit(False)}
    return result_df.withColumns(
        {c: F.when(has_null_key, defaults[c]).otherwise(F.col(c)) for c in defaults}
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the last loaded reading per sensor and timestamp, with `copies` and `conflicting`."""
    return (
        with_duplicate_stats(readings)
        .filter("id <=> last_id")
        .select(*COMPACTED_READINGS.names)
    )


def compact_readings(spark: SparkSession, readings: str, target: str) -> JobResult:
    """Deduplicate the fact table, writing it to a new location or rewriting it in place."""
    table = PartitionedTable(spark, target, COMPACTED_READINGS, by_month("timestamp"))
    table.recover()
    store = table.rewrite if table.is_at(readings) else table.replace
    store(deduplicate_readings(read_readings(spark, readings)), gathered=True)
    compacted_df = table.read()
    rows_kept, rows_removed = compacted_df.selectExpr(
        "count(*)", "coalesce(sum(copies - 1), 0)"
    ).first()
    return finished(
        target, compacted_df, rows_kept=rows_kept, rows_removed=rows_removed
    )


def upsert_readings(
    spark: SparkSession, batch: Source, target: str, strict: bool = False
) -> JobResult:
    """Upsert a batch into the fact table, keyed by sensor and timestamp.

    The result labels each row with an `action`: `inserted`, `updated`, `unchanged`, or `kept` if
    its key is not in the batch. Conflicts within the batch resolve to the largest value.
    """
    table = FactTable(spark, target, TRACED_READINGS)
    table.recover()
    batch_df, counts = read_batch(spark, batch, target, strict)
    preferred_content = F.min_by(
        F.struct(*CONTENT_COLUMNS), F.struct(-F.col("value"), *CONTENT_COLUMNS)
    )
    grouped_by_key = batch_df.repartition(
        estimate_task_count(batch_df), *READING_KEY
    ).groupBy(*READING_KEY)
    incoming_df = checkpoint(grouped_by_key.agg(preferred_content.alias("offer")))
    bloom_filter = BloomFilter(incoming_df.select(*READING_KEY))
    existing_df, _ = bloom_filter.split(table.read(table.partitions_of(incoming_df)))
    actions_df = checkpoint(_classify_upsert_actions(existing_df, incoming_df))
    action_counts = actions_df.groupBy(table.partition, "action").count().collect()

    def read_with_actions(months: set[int]) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into Bloom filter matches, joined to their `action`, and the rest."""
        candidates_df, unmatched_df = bloom_filter.split(table.read(months))
        return (
            balanced_join(
                candidates_df,
                actions_df.select(*READING_KEY, "action"),
                READING_KEY,
                "left",
            ),
            unmatched_df,
        )

    if changed_months := {
        month for month, action, _ in action_counts if action != "unchanged"
    }:
        candidates_df, unmatched_df = read_with_actions(changed_months)
        retained_df = candidates_df.filter("action IS NULL OR action = 'unchanged'")
        changes_df = actions_df.filter("action <> 'unchanged'")
        repartitioned_df = table.gather(
            retained_df.unionByName(changes_df, allowMissingColumns=True).drop("action")
        )
        table.rewrite(repartitioned_df.unionByName(unmatched_df), gathered=True)

    for _, action, row_count in action_counts:
        counts[action] = counts.get(action, 0) + row_count
    batch_months = {month for month, _, _ in action_counts}
    history_df = table.read(set(table.partitions()) - batch_months)
    candidates_df, unmatched_df = read_with_actions(batch_months)
    merged_df = candidates_df.unionByName(
        unmatched_df.unionByName(history_df), allowMissingColumns=True
    )
    merged_df = merged_df.select(
        *_NON_ID_COLUMNS, F.coalesce("action", F.lit("kept")).alias("action")
    )
    return finished(target, merged_df, **counts)


def _classify_upsert_actions(readings: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Label each deduplicated incoming row with its upsert `action`."""
    matched_df = (
        balanced_join(readings, incoming_df, READING_KEY)
        .groupBy(*READING_KEY)
        .agg(F.bool_and(F.struct(*CONTENT_COLUMNS) == F.col("offer")).alias("agrees"))
    )
    content_matches = F.col("agrees")
    action = (
        F.when(content_matches, "unchanged")
        .when(~content_matches, "updated")
        .otherwise("inserted")
    )
    return incoming_df.join(matched_df, READING_KEY, "left").select(
        *READING_KEY, "offer.*", action.alias("action")
    )


def backfill_readings(
    spark: SparkSession, batch: Source, target: str, strict: bool = False
) -> JobResult:
    """Overwrite the time ranges a batch covers, deleting readings that are no longer in it.

    Each range runs from the batch's earliest to its latest timestamp per sensor and month. The
    result flags the batch's rows as `backfilled`.
    """
    table = FactTable(spark, target, TRACED_READINGS)
    table.recover()
    batch_df, counts = read_batch(spark, batch, target, strict)
    time_ranges_df = checkpoint(
        batch_df.groupBy("sensor_id", month_of()).agg(
            F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")
        )
    )
    existing_df = table.read(table.partitions_of(batch_df)).select("*", month_of())
    retained_df = (
        balanced_join(existing_df, time_ranges_df, ["sensor_id", "month"], "left")
        .filter("earliest IS NULL OR timestamp NOT BETWEEN earliest AND latest")
        .select(*TRACED_READINGS.names)
    )
    table.rewrite(retained_df.unionByName(batch_df, allowMissingColumns=True))
    result_df = table.read().select(
        *_NON_ID_COLUMNS, table.just_added().alias("backfilled")
    )
    return finished(target, result_df, **counts)


def build_city_days(spark: SparkSession, readings: str, target: str) -> JobResult:
    """Aggregate all readings by city and day and write the summary table."""
    table = PartitionedTable(spark, target, DAILY_TOTALS, by_month("day"))
    table.replace(compute_daily_totals(read_readings(spark, readings)))
    return finished(target, summarize_daily_totals(table.read()))


def refresh_city_days(
    spark: SparkSession, batch: Source, target: str, batch_name: str | None = None
) -> JobResult:
    """Merge a clean batch, including late data, into the summary without rescanning history.

    Each batch is applied only once, even if replayed. It is identified by `batch_name`, falling
    back to a fingerprint of its rows.
    """
    batch_df, counts = read_batch(spark, batch, target)
    table = PartitionedTable(spark, target, DAILY_TOTALS, by_month("day"))
    table.recover()
    batch_id = batch_name or _fingerprint(batch_df)
    if table.has_applied(batch_id):
        counts["rows_loaded"] = 0
    else:
        existing_df = table.read(
            table.partitions_of(batch_df.select(F.col("timestamp").alias("day")))
        )
        table.rewrite(
            merge_daily_totals(existing_df, compute_daily_totals(batch_df)), batch_id
        )
    return finished(target, summarize_daily_totals(table.read()), **counts)


def _fingerprint(rows: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and file layout."""
    row_hash = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    row_count, digest = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"rows_{row_count}_{digest}"
