"""Consistency checks within rows, within tables and across tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.names import city, normalize_name
from hazemill.functions.times import month_of, to_local, year_of
from hazemill.functions.values import max_aggs
from hazemill.ingest.measurements import filter_valid_days
from hazemill.operators.skew import balanced_join, prefilter_by_keys
from hazemill.schemas import TIMESTAMP_NTZ, TEXT
from hazemill.scratch import checkpoint
from hazemill.standards import LOCAL_ZONE, POLLUTANT, VALUE_CAP


def profile_readings(readings: DataFrame) -> DataFrame:
    """Count null, zero, negative, capped, unidentified and duplicate readings per year."""
    value = F.col("value")
    is_unidentified = (
        F.isnull("sensor_id") | F.isnull("location_id") | F.isnull("location_name")
    )
    has_key = F.isnotnull("sensor_id") & F.isnotnull("timestamp")
    return readings.groupBy(year_of()).agg(
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(value == 0).alias("zero_values"),
        F.count_if(value < 0).alias("negative_values"),
        F.count_if(value >= VALUE_CAP).alias("capped_values"),
        F.count_if(is_unidentified).alias("unidentified_rows"),
        (F.count_if(has_key) - F.count_distinct("sensor_id", "timestamp")).alias(
            "repeated_rows"
        ),
    )


def find_summary_violations(daily_rows: DataFrame) -> DataFrame:
    """Validate each daily row's value and provider summary; return one row per violated `rule`."""

    def nan_to_null(name: str) -> Column:
        return F.nanvl(name, F.lit(None))

    value, mean, minimum, maximum = map(nan_to_null, ("value", "avg", "min", "max"))
    rules = {
        "min_above_max": minimum > maximum,
        "avg_outside_range": (mean < minimum) | (mean > maximum),
        "value_not_avg": value != mean,
        "negative_std_dev": nan_to_null("std_dev") < 0,
    }
    violated_rule = F.explode(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    checked = daily_rows.select(
        "sensor_id", "location_id", "date_utc", violated_rule.alias("rule")
    )
    return checked.filter("rule IS NOT NULL")


def find_catalog_mismatches(
    readings: DataFrame, sensors: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find the readings' sensor-station pairs that are missing from or conflict with the catalogs.

    All three tables are reduced to their distinct ids before joining.
    """
    join_keys = ["sensor_id", "location_id"]
    catalog_pairs = sensors.groupBy(*join_keys).agg(
        F.bool_or(F.col("parameter").eqNullSafe(POLLUTANT)).alias("right_pollutant")
    )
    observed_pairs = checkpoint(
        readings.groupBy(*join_keys)
        .agg(
            F.count("*").alias("reading_count"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .join(catalog_pairs, join_keys, "left")
    )
    known_sensors = sensors.selectExpr("sensor_id", "true AS sensor_known").distinct()
    known_stations = stations.selectExpr(
        "id AS location_id", "true AS station_known"
    ).distinct()
    observed_pairs = balanced_join(observed_pairs, known_sensors, ["sensor_id"], "left")
    observed_pairs = balanced_join(
        observed_pairs, known_stations, ["location_id"], "left"
    )
    problem = (
        F.when(F.isnull("sensor_id") | F.isnull("location_id"), "missing_id")
        .when(F.isnull("sensor_known"), "unknown_sensor")
        .when(F.isnull("right_pollutant"), "other_station")
        .when(~F.col("right_pollutant"), f"not_{POLLUTANT}")
        .when(F.isnull("station_known"), "unknown_station")
    )
    checked = observed_pairs.select(
        *join_keys, problem.alias("problem"), "reading_count", "first_ts", "last_ts"
    )
    return checked.filter("problem IS NOT NULL")


def reconcile_extract(
    daily_rows: DataFrame, readings: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compare an extract to `readings`, counting matched, differing and missing values per sensor.

    A union and aggregation replaces the join, so duplicates on either side are combined before the
    shuffle. The extract's time range is pushed down to the readings scan. The readings are then
    prefiltered by the first set of extract keys small enough to broadcast: sensor and timestamp,
    sensor and month, sensor only, or timestamp only.
    """
    reading_key = ["sensor_id", "timestamp"]
    timestamp = to_local(F.col("utc"), zone).alias("timestamp")
    extract = checkpoint(
        filter_valid_days(daily_rows).select("sensor_id", timestamp, "value")
    )
    bounds = extract.agg(
        *[agg_fn("timestamp").cast(TEXT) for agg_fn in (F.min, F.max)]
    ).first()
    in_range = F.col("timestamp").between(
        *[F.lit(bound).cast(TIMESTAMP_NTZ) for bound in bounds]
    )
    prefilter_keys = (
        reading_key,
        ["sensor_id", month_of()],
        ["sensor_id"],
        ["timestamp"],
    )
    stored = prefilter_by_keys(
        readings.filter(in_range).select(*reading_key, "value", month_of()),
        *[extract.select(*key).distinct() for key in prefilter_keys],
    ).drop("month")
    return (
        extract.selectExpr("*", "true AS extracted", "false AS stored")
        .unionByName(stored.selectExpr("*", "false AS extracted", "true AS stored"))
        .groupBy(*reading_key, "value")
        .agg(*max_aggs("extracted", "stored"))
        .groupBy(*reading_key)
        .agg(
            F.expr("count_if(extracted AND stored) AS same"),
            F.expr("count_if(extracted AND NOT stored) AS other"),
            *max_aggs("stored"),
        )
        .filter("same + other > 0")
        .groupBy("sensor_id")
        .agg(
            F.expr("sum(same) AS matched"),
            F.expr("sum(if(stored, other, 0)) AS differing"),
            F.expr("sum(if(stored, 0, other)) AS missing"),
        )
    )


def find_spelling_variants(readings: DataFrame) -> DataFrame:
    """Map city names that differ only in case, accents or padding to their most common spelling."""
    city_counts = checkpoint(
        readings.filter("location_name IS NOT NULL")
        .groupBy(city())
        .agg(F.count("*").alias("reading_count"))
        .withColumn("folded", normalize_name("city"))
    )
    most_common_spelling = F.min(F.struct(-F.col("reading_count"), "city"))["city"]
    variant_groups = (
        city_counts.groupBy("folded")
        .agg(most_common_spelling.alias("main_city"), F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    variants = balanced_join(city_counts, variant_groups, ["folded"])
    return variants.select("city", "folded", "main_city", "reading_count")
