"""Latest readings and trailing windows that end at the latest timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.names import city
from hazemill.functions.times import duration
from hazemill.functions.values import max_aggs
from hazemill.operators.skew import prefilter_by_keys
from hazemill.schemas import TIMESTAMP_NTZ, TEXT
from hazemill.scratch import checkpoint
from hazemill.standards import MAX_WINDOW_DAYS
from hazemill.validation import require_between, require_choice

SCOPES = ("location", "city")


def get_latest_timestamp(readings: DataFrame) -> DataFrame:
    """Return one row with `tmax`, the latest timestamp regardless of `value` (null if none)."""
    return readings.agg(F.max("timestamp").alias("tmax"))


def window_end(readings: DataFrame) -> Column:
    """Return the latest timestamp as a literal, so that scans can prune files and row groups."""
    latest_ts = (
        get_latest_timestamp(readings).select(F.col("tmax").cast(TEXT)).first()[0]
    )
    return F.lit(latest_ts).cast(TIMESTAMP_NTZ)


def in_window(end: Column, days: int) -> Column:
    """Return a window filter with inclusive bounds, so seven days cover eight daily readings."""
    return F.col("timestamp").between(end - duration(days), end)


def trailing_window(
    readings: DataFrame, days: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the readings in the last `days` of data and the window's metadata columns.

    The window ends at the latest timestamp rather than today, so a lagging feed still alerts.
    """
    require_between("days", days, 1, MAX_WINDOW_DAYS)
    end = window_end(readings)
    return readings.filter(in_window(end, days)), {
        "window_end": end,
        "window_days": F.lit(days),
    }


def get_latest_readings(readings: DataFrame, key_col: str) -> DataFrame:
    """Return the latest reading with a non-null value per `key_col`, as the struct `newest`.

    A null timestamp counts as the latest. Most readings are timestamped at midnight, so ties are
    common. They are broken by ascending station and sensor id, descending value and ascending
    name, nulls last. This is a single aggregation, so it also works on a stream and can be
    reapplied to its own results.
    """
    sort_key = F.expr("""struct(
            TIMESTAMP_NTZ'1970-01-01' - timestamp AS age,
            location_id IS NULL AS no_station, location_id,
            sensor_id IS NULL AS no_sensor, sensor_id,
            nanvl(-value, NULL) AS negated_value,
            location_name IS NULL AS no_name, location_name,
            value, timestamp)""")
    return (
        readings.filter("value IS NOT NULL")
        .groupBy(key_col)
        .agg(F.min(sort_key).alias("newest"))
    )


def latest(readings: DataFrame, scope: str = "location") -> DataFrame:
    """Return the latest reading per station (`location`, sorted by id) or per `city`."""
    require_choice("scope", scope, SCOPES)
    key_col, secondary_col = (
        ("city", "location_id") if scope == "city" else ("location_id", "city")
    )
    latest_df = get_latest_readings(
        _latest_candidates(readings.withColumn("city", city()), key_col), key_col
    )
    latest_df = latest_df.select("newest.*").withColumn("city", city())
    latest_df = latest_df.select(
        key_col, secondary_col, "location_name", "value", "timestamp"
    )
    return (
        latest_df.orderBy(F.asc_nulls_last(key_col))
        if scope == "location"
        else latest_df
    )


def _latest_candidates(readings: DataFrame, key_col: str) -> DataFrame:
    """Prefilter to a superset of the latest readings per key, without the tie-breaking sort."""
    recency = F.expr("coalesce(timestamp, TIMESTAMP_NTZ'9999-12-31 23:59:59.999999')")
    non_null_readings = readings.filter("value IS NOT NULL").withColumn(
        "recency", recency
    )
    # A hash is cheap to broadcast and null-safe; collisions only add extra candidate rows.
    key_hash = F.xxhash64(key_col, "recency").alias("mark")
    latest_hashes = checkpoint(
        non_null_readings.groupBy(key_col).agg(*max_aggs("recency")).select(key_hash)
    )
    return prefilter_by_keys(non_null_readings.select("*", key_hash), latest_hashes)
