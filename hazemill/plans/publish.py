"""Jobs that publish reports and exports for downstream systems."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.plans.outcome import JobResult, write_job_output, finished
from hazemill.reports.alerts import alerts, alerts_for_every_window
from hazemill.reports.bundle import HEADLINE_COLUMNS, analyst_report_builders
from hazemill.schemas import CLEAN_ROWS
from hazemill.sources.fact_table import read_readings
from hazemill.sources.tables import read_table, write_table
from hazemill.standards import MAX_WINDOW_DAYS, WINDOW_DAYS
from hazemill.trends.sketches import (
    estimate_activity_by_period,
    build_activity_sketches,
)
from hazemill.validation import require_choice

REPORT_FORMATS = ("csv", "json", "parquet")


def publish_reports(
    spark: SparkSession,
    readings: str,
    output: str,
    report_format: str = "csv",
    with_alerts: bool = False,
) -> JobResult:
    """Write the seven analyst reports to separate directories in `output`, preserving sort order.

    The result lists the `report`, `subject` and headline `figure` of every row written. Reports
    run concurrently so that the short final stages of one do not leave the cluster idle.
    `with_alerts` adds the default alerts as an eighth report.
    """
    require_choice("report_format", report_format, REPORT_FORMATS)
    recent = read_readings(spark, readings, last_days=WINDOW_DAYS)
    builders = analyst_report_builders(read_readings(spark, readings), recent)
    headline_columns = dict(HEADLINE_COLUMNS)
    if with_alerts:
        builders["alerts_both"] = partial(alerts, recent)
        headline_columns["alerts_both"] = HEADLINE_COLUMNS["alert_report"]

    def write_report(name: str) -> JobResult:
        return write_job_output(builders[name](), f"{output}/{name}.{report_format}")

    with ThreadPoolExecutor(len(builders)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in builders
        ]
        results = {name: future.result() for name, future in zip(builders, futures)}
    summaries = [
        results[name].rows.select(
            F.lit(name).alias("report"),
            F.col(subject_col).cast("string").alias("subject"),
            F.col(metric_col).cast("double").alias("figure"),
        )
        for name, (subject_col, metric_col) in headline_columns.items()
    ]
    counts = {name: result.counts["rows_written"] for name, result in results.items()}
    return finished(output, reduce(DataFrame.unionByName, summaries), **counts)


def export_readings(spark: SparkSession, readings: str, output: str) -> JobResult:
    """Export all readings, without their ids, in the clean CSV format that the loaders accept."""
    rows_written = write_table(
        read_readings(spark, readings).select(*CLEAN_ROWS.names), output
    )
    return finished(
        output, read_table(spark, output, CLEAN_ROWS), rows_written=rows_written
    )


def precompute_alerts(spark: SparkSession, readings: str, output: str) -> JobResult:
    """Precompute alerts for every allowed window length, so requests avoid a fact table scan."""
    recent = read_readings(spark, readings, last_days=MAX_WINDOW_DAYS)
    return write_job_output(alerts_for_every_window(recent), output)


def summarize_activity(spark: SparkSession, readings: str, output: str) -> JobResult:
    """Write monthly sketches, then estimate active sensors and stations with exceedances."""
    sketches = build_activity_sketches(read_readings(spark, readings))
    result = write_job_output(sketches, f"{output}/monthly_sketches.parquet")
    return JobResult(estimate_activity_by_period(result.rows), result.counts)
