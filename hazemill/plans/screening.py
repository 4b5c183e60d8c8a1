"""Validate readings, writing accepted rows to a fact table and rejected rows to a quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.times import day_of, month_of
from hazemill.functions.values import is_plausible
from hazemill.ingest.measurements import is_complete
from hazemill.operators.skew import BloomFilter, balanced_join
from hazemill.plans.maintain import with_duplicate_stats
from hazemill.plans.outcome import JobResult, write_job_output, finished
from hazemill.quality.sensor_health import find_spikes, find_stuck_runs
from hazemill.schemas import READINGS
from hazemill.scratch import materialize
from hazemill.sources.fact_table import FactTable, read_readings
from hazemill.sources.files import Folder

ACCEPTED = "accepted"


def with_verdict(readings: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first check each reading fails, or `accepted` if none.

    In order: `superseded` (a later load has the same sensor and timestamp), `incomplete` (any
    field is missing), `out_of_range` (not strictly between 0 and the cap), `stuck` (the same value
    for five or more consecutive days) and `spike` (an outlier for its sensor and month). Each
    check considers only the readings that passed the earlier ones.
    """
    verdict = (
        F.when(F.col("id") < F.col("last_id"), "superseded")
        .when(~is_complete(), "incomplete")
        .when(~is_plausible(), "out_of_range")
    )
    labeled = materialize(
        with_duplicate_stats(readings).select(*READINGS.names, verdict.alias("verdict"))
    )
    stuck_runs = find_stuck_runs(labeled.filter("verdict IS NULL"))
    stuck_days = stuck_runs.selectExpr(
        "sensor_id", "explode(sequence(first_day, last_day)) AS day"
    )
    labeled = _reject_matching(labeled.select("*", day_of()), stuck_days, "stuck").drop(
        "day"
    )
    # Spikes are detected per month and joined by id, so exact timestamps need not be shuffled.
    truncated = labeled.filter("verdict IS NULL").withColumn("timestamp", month_of())
    labeled = _reject_matching(labeled, find_spikes(truncated).select("id"), "spike")
    return labeled.fillna(ACCEPTED, "verdict")


def _reject_matching(labeled: DataFrame, keys: DataFrame, verdict: str) -> DataFrame:
    """Set `verdict` on readings that have none yet and match `keys`, which must be distinct.

    A Bloom filter limits the shuffle to possible matches, and all rows stay clustered by month.
    """
    rejected_keys = materialize(keys.withColumn("found", F.lit(verdict)))
    candidates, unmatched = BloomFilter(rejected_keys.drop("found")).split(labeled)
    joined = balanced_join(candidates, rejected_keys, keys.columns, "left")
    joined = joined.withColumn("verdict", F.coalesce("verdict", "found"))
    rebalanced = joined.select("*", month_of()).hint("rebalance", "month")
    return materialize(rebalanced.select(*labeled.columns)).unionByName(unmatched)


def publish_screened(
    spark: SparkSession, readings: str, target: str, quarantine: str
) -> JobResult:
    """Write accepted readings to the fact table `target` and rejected readings to `quarantine`.

    Both outputs are overwritten. The result is their union, including each row's verdict.
    """
    rows = read_readings(spark, readings)
    for output in (target, quarantine):
        if Folder(spark, output).holds_any(rows.inputFiles()):
            raise ValueError(f"{output} holds the readings that are to be screened")
    labeled = with_verdict(rows)
    is_accepted = F.col("verdict") == ACCEPTED
    table = FactTable(spark, target)
    table.replace(labeled.filter(is_accepted), gathered=True)
    accepted = table.read().withColumn("verdict", F.lit(ACCEPTED))
    rejected = write_job_output(labeled.filter(~is_accepted), quarantine).rows
    screened = accepted.unionByName(rejected)
    return finished(
        target, screened, **dict(screened.groupBy("verdict").count().collect())
    )
