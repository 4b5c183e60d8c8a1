"""Batch jobs for the live feed: publish reports, and quarantine and replay rejected deliveries."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hazemill.functions.times import parse_utc, to_local
from hazemill.operators.skew import prefilter_by_keys
from hazemill.plans.outcome import JobResult, finished
from hazemill.plans.publish import publish_reports
from hazemill.schemas import LIVE_FEED, TRACED_READINGS
from hazemill.scratch import materialize
from hazemill.sources.fact_table import FactTable, read_readings
from hazemill.sources.partitioned_table import PartitionedTable
from hazemill.sources.tables import Source, read_table
from hazemill.streaming.loading import (
    ARRIVAL_PARTITIONING,
    DELIVERED_READINGS,
    REJECTED_DELIVERIES,
    UNNAMED_SENSOR_REASON,
    CleanLoad,
    SensorNameLookup,
    get_rejected_deliveries,
    validate_deliveries,
)


def load_feed_and_report(
    spark: SparkSession, landing: str, output: str, sensors: Source, target: str
) -> JobResult:
    """Append all landed data to the fact table `target`, and publish the reports from it.

    The alerts and the seven analyst reports are written to `reports` under `output`. The result
    lists their rows as `publish_reports` does, plus the table's row count (`rows`) and distinct ID
    count (`ids`) under `fact_table`.
    """
    CleanLoad(spark, landing, output, sensors, target).run()
    publish_result = publish_reports(
        spark, target, f"{output}/reports", with_alerts=True
    )
    table_stats = read_readings(spark, target).selectExpr(
        "'fact_table' AS report",
        "double(count(*)) AS rows",
        "double(count(DISTINCT id)) AS ids",
    )
    table_stats = table_stats.unpivot("report", None, "subject", "figure")
    return JobResult(
        publish_result.rows.unionByName(table_stats), publish_result.counts
    )


def quarantine_rejected_deliveries(
    spark: SparkSession, feed: Source, sensors: Source, quarantine_path: str
) -> JobResult:
    """Quarantine the deliveries of an archived feed that fail validation, as the stream would."""
    quarantine_table = PartitionedTable(
        spark, quarantine_path, REJECTED_DELIVERIES, ARRIVAL_PARTITIONING
    )
    deliveries = read_table(spark, feed, LIVE_FEED)
    quarantine_table.replace(
        get_rejected_deliveries(
            validate_deliveries(deliveries, SensorNameLookup(sensors))
        )
    )
    quarantined_df = quarantine_table.read()
    return finished(
        quarantine_path,
        quarantined_df,
        **dict(quarantined_df.groupBy("reason").count().collect()),
    )


def replay_quarantined_deliveries(
    spark: SparkSession, quarantine_path: str, sensors: Source, target: str
) -> JobResult:
    """Reprocess the deliveries quarantined only for a missing sensor name, using a newer catalog.

    `quarantine_path` is the output of `quarantine_rejected_deliveries`, or the `set_aside` table of
    a stream that is not running. Recovered deliveries are removed from it. Deliveries already in
    the fact table are skipped, so rerunning an interrupted job creates no duplicates. The result
    contains the readings that this run `recovered`, and the deliveries that still lack a name.
    """
    quarantine_table = PartitionedTable(
        spark, quarantine_path, REJECTED_DELIVERIES, ARRIVAL_PARTITIONING
    )
    fact_table = FactTable(spark, target, TRACED_READINGS)
    quarantine_table.recover()
    fact_table.recover()
    is_unnamed = F.col("reason") == UNNAMED_SENSOR_REASON
    timestamp = to_local(parse_utc(F.col("date_utc")))
    affected_partitions = quarantine_table.partitions_of(
        quarantine_table.read().filter(is_unnamed)
    )
    candidates_df = (
        quarantine_table.read(affected_partitions).filter(is_unnamed).drop("reason")
    )
    loaded_df = fact_table.read(
        fact_table.partitions_of(candidates_df.withColumn("timestamp", timestamp))
    )
    loaded_df = prefilter_by_keys(
        loaded_df.select("delivery_id").dropna(), candidates_df.select("delivery_id")
    )
    pending_df = candidates_df.join(loaded_df, "delivery_id", "anti")
    revalidated_df = materialize(
        validate_deliveries(pending_df, SensorNameLookup(sensors))
    )
    fact_table.append(revalidated_df.filter("reason IS NULL"))
    remaining_df = (
        quarantine_table.read(affected_partitions)
        .filter(~is_unnamed)
        .unionByName(get_rejected_deliveries(revalidated_df))
    )
    quarantine_table.rewrite(remaining_df, partitions=affected_partitions)

    recovered_df = fact_table.read().filter(fact_table.just_added())
    unnamed_df = (
        quarantine_table.read(affected_partitions)
        .filter(is_unnamed)
        .withColumn("timestamp", timestamp)
    )
    result_df = recovered_df.unionByName(unnamed_df, allowMissingColumns=True).select(
        *DELIVERED_READINGS.names, F.isnull("reason").alias("recovered")
    )
    counts = revalidated_df.selectExpr(
        "count_if(reason IS NULL) AS recovered", "count(reason) AS unnamed"
    )
    return finished(target, result_df, **counts.first().asDict())
