"""Streaming jobs that incrementally load the measurement tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from hazemill.functions.names import city
from hazemill.functions.times import to_local
from hazemill.functions.values import sum_aggs
from hazemill.ingest.measurements import (
    has_required_fields,
    filter_valid_days,
    with_utc,
)
from hazemill.operators.skew import fits_broadcast, salted_join
from hazemill.reports.recency import get_latest_readings
from hazemill.schemas import (
    TIMESTAMP_NTZ,
    DAY_PAGES,
    DAY_RESULT,
    DOUBLE,
    INT,
    LIVE_FEED,
    LONG,
    READINGS,
    SENSORS,
    TEXT,
    TRACED_READINGS,
    extend_schema,
    make_struct,
)
from hazemill.scratch import cached
from hazemill.sources.fact_table import FactTable
from hazemill.sources.files import Folder
from hazemill.sources.partitioned_table import by_id, by_month, by_week
from hazemill.sources.responses import (
    failed_responses,
    successful_responses,
    parse_responses,
)
from hazemill.sources.tables import Source, read_table, get_data_version
from hazemill.streaming.job import Flow, StreamJob
from hazemill.streaming.tables import KeyedTable, StreamTable

DELIVERED_READINGS = make_struct(
    delivery_id=LONG,
    sensor_id=LONG,
    location_id=LONG,
    location_name=TEXT,
    value=DOUBLE,
    timestamp=TIMESTAMP_NTZ,
)
REJECTED_DELIVERIES = extend_schema(LIVE_FEED, reason=TEXT)
ARRIVAL_PARTITIONING = by_month("received_at")
UNNAMED_SENSOR_REASON = "unnamed_sensor"
CURRENT_READINGS = make_struct(
    sensor_id=LONG,
    timestamp=TIMESTAMP_NTZ,
    location_id=LONG,
    value=DOUBLE,
    received_at=TIMESTAMP_NTZ,
    delivery_id=LONG,
    delivery_count=LONG,
)
STORED_PAGES = make_struct(
    sensor_id=LONG,
    page=INT,
    fetched_at=TIMESTAMP_NTZ,
    response_id=LONG,
    days=ArrayType(make_struct(date_utc=TEXT, value=DOUBLE)),
)
FAILED_PAGES = extend_schema(DAY_PAGES, failure=TEXT)


class SensorNameLookup:
    """Enriches micro-batches with station names from a sensor catalog.

    A catalog given as a path is reloaded for every batch, so new sensors are picked up by the next
    one. The broadcast size check is repeated only when the catalog has changed.
    """

    def __init__(self, sensors: Source) -> None:
        self._sensors = sensors
        self._measured_version: str | None = None
        self._is_small = False

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join `rows` to the named catalog rows on `sensor_id`, adding `location_name`.

        Each row appears once per match, or once with a null `location_name` if it has no match.
        """
        spark = rows.sparkSession
        version = (
            get_data_version(spark, self._sensors)
            if isinstance(self._sensors, str)
            else None
        )
        names_df = read_table(
            spark, self._sensors, SENSORS, ["sensor_id", "location_name"]
        ).dropna()
        if version is None or version != self._measured_version:
            self._is_small, self._measured_version = fits_broadcast(names_df), version
        if self._is_small:
            return rows.join(F.broadcast(names_df), "sensor_id", "left")
        return salted_join(rows, names_df, ["sensor_id"], "left")


def validate_deliveries(
    deliveries: DataFrame, name_lookup: SensorNameLookup
) -> DataFrame:
    """Add the local `timestamp`, the `location_name` and a rejection `reason` (null if valid).

    A delivery appears once per named catalog row of its sensor.
    """
    reason = (
        F.when(~has_required_fields() | F.isnull("location_id"), "incomplete")
        .when(F.isnull("utc"), "unreadable_date")
        .when(F.isnull("location_name"), UNNAMED_SENSOR_REASON)
    )
    enriched_df = name_lookup.attach(with_utc(deliveries))
    return enriched_df.withColumns(
        {"timestamp": to_local(F.col("utc")), "reason": reason}
    )


def get_rejected_deliveries(validated_df: DataFrame) -> DataFrame:
    """Return the distinct deliveries that failed validation."""
    return (
        validated_df.filter("reason IS NOT NULL")
        .select(*REJECTED_DELIVERIES.names)
        .distinct()
    )


class CleanLoad(StreamJob):
    """Cleans the live feed and appends it to a fact table exactly once, with no late-data cutoff.

    The table is `target`, which may already contain historical data, and defaults to `readings`
    under `output`. The reports can read it after every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output: str,
        sensors: Source,
        target: str | None = None,
    ) -> None:
        super().__init__(spark, landing, output)
        self.names = SensorNameLookup(sensors)
        self.readings = FactTable(
            spark, target or f"{output}/readings", TRACED_READINGS
        )
        self.set_aside = StreamTable(
            spark, f"{output}/set_aside", REJECTED_DELIVERIES, ARRIVAL_PARTITIONING
        )

    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        return {"load": Flow(stream, self._load)}

    def result(self) -> DataFrame:
        feed_readings = self.readings.read().filter("delivery_id IS NOT NULL")
        return feed_readings.select(*DELIVERED_READINGS.names)

    def start(self, **options: str | int | None) -> list[StreamingQuery]:
        Folder(self.spark, self.readings.path).make()
        self.readings.recover()
        self.readings.newest_ids_in = None
        return super().start(**options)

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        # Other streams may have written to the same table, so the batch ID alone is not unique.
        commit_id = f"{self.stream_id('load')}-{batch_id}"
        with cached(validate_deliveries(batch, self.names)) as validated_df:
            self.set_aside.append(get_rejected_deliveries(validated_df), batch_id)
            readings = validated_df.filter("reason IS NULL")
            affected_partitions = self.readings.partitions_of(readings)
            if affected_partitions and not self.readings.has_applied(commit_id):
                self.readings.append(readings, commit_id)
                self.readings.newest_ids_in = affected_partitions


class FeedUpsert(StreamJob):
    """Upserts the last delivered reading per sensor and timestamp, along with a delivery count.

    Corrections can arrive arbitrarily late, so batches are merged with the table itself rather than
    with streaming state.
    """

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        super().__init__(spark, landing, output)
        self.readings = KeyedTable(
            spark,
            f"{output}/readings",
            CURRENT_READINGS,
            by_week("timestamp"),
            self._merge,
        )

    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        derived_columns = {
            "timestamp": to_local(F.col("utc")),
            "delivery_count": F.lit(1).cast(LONG),
        }
        return {
            "upsert": Flow(
                filter_valid_days(stream).withColumns(derived_columns),
                self.readings.upsert,
            )
        }

    def result(self) -> DataFrame:
        return self.readings.read().drop("delivery_id")

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        latest_delivery = F.max(
            F.struct("received_at", "delivery_id", "location_id", "value")
        ).alias("last")
        merged_df = rows.groupBy("sensor_id", "timestamp").agg(
            latest_delivery, *sum_aggs("delivery_count")
        )
        return merged_df.select("sensor_id", "timestamp", "last.*", "delivery_count")


class DayPageLoad(StreamJob):
    """Stores the daily results of each page's latest successful fetch, regardless of arrival order.

    Pages are bucketed by sensor. Size `buckets` for the whole crawl; the bucket count cannot be
    changed later.
    """

    source = DAY_PAGES
    arrival = "response_id"

    def __init__(
        self, spark: SparkSession, landing: str, output: str, buckets: int = 64
    ) -> None:
        super().__init__(spark, landing, output)
        by_sensor = by_id("sensor_id", buckets)
        by_fetch_month = by_month("fetched_at")
        self.pages = KeyedTable(
            spark, f"{output}/pages", STORED_PAGES, by_sensor, self._merge
        )
        self.set_aside = StreamTable(
            spark, f"{output}/set_aside", FAILED_PAGES, by_fetch_month
        )

    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        return {"load": Flow(stream, self._load)}

    def result(self) -> DataFrame:
        days = self.pages.read().select("*", F.posexplode("days").alias("index", "day"))
        return days.selectExpr(
            "sensor_id", "page", "index + 1 AS position", "fetched_at", "day.*"
        )

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        days = F.expr(
            "transform(results, day -> struct(day.period.datetimeFrom.utc AS date_utc, day.value))"
        )
        with cached(parse_responses(batch, DAY_RESULT)) as parsed_df:
            self.set_aside.append(failed_responses(parsed_df), batch_id)
            self.pages.upsert(
                successful_responses(parsed_df).withColumn("days", days), batch_id
            )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        latest_fetch = F.max(F.struct("fetched_at", "response_id", "days")).alias(
            "newest"
        )
        return (
            rows.groupBy("sensor_id", "page")
            .agg(latest_fetch)
            .select("sensor_id", "page", "newest.*")
        )


class LatestReadings(StreamJob):
    """Maintains the latest reading per station, by event time rather than arrival order.

    The streaming state is one row per station, and a batch upserts only the stations it contains.
    """

    source = READINGS
    arrival = "id"

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        super().__init__(spark, landing, output)
        by_station = by_id("location_id")
        self.latest = KeyedTable(
            spark, f"{output}/latest", READINGS[1:], by_station, self._newest
        )

    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        return {"latest": Flow(self._newest(stream), self.latest.upsert)}

    def result(self) -> DataFrame:
        latest_df = self.latest.read()
        return latest_df.select(
            "location_id", city(), "location_name", "value", "timestamp"
        )

    @staticmethod
    def _newest(readings: DataFrame) -> DataFrame:
        return get_latest_readings(readings, "location_id").select("newest.*")
