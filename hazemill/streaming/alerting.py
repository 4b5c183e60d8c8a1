"""Streaming jobs that monitor the live feed for limit exceedances and inactive sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazemill.functions.names import city
from hazemill.functions.times import day_of, duration, to_local
from hazemill.functions.values import is_below_cap, exceed_counts, max_aggs, sum_aggs
from hazemill.ingest.measurements import filter_valid_days
from hazemill.operators.skew import prefilter_by_keys
from hazemill.reports.alerts import ANY_EXCEEDANCE, merged_alert_aggregates
from hazemill.reports.recency import in_window
from hazemill.schemas import (
    TIMESTAMP_NTZ,
    DATE,
    DOUBLE,
    LIVE_FEED,
    LONG,
    TEXT,
    make_struct,
)
from hazemill.scratch import cached
from hazemill.sources.partitioned_table import by_id, by_month, by_week
from hazemill.sources.tables import Source
from hazemill.standards import (
    LATE_HOURS,
    SILENCE_HOURS,
    TR_LIMIT,
    WHO_LIMIT,
    WINDOW_DAYS,
)
from hazemill.streaming.job import Flow, StreamJob
from hazemill.streaming.loading import (
    ARRIVAL_PARTITIONING,
    SensorNameLookup,
    validate_deliveries,
)
from hazemill.streaming.tables import KeyedTable, StreamTable

_METRIC_FIELDS = {
    "tr_exceed_count": LONG,
    "who_exceed_count": LONG,
    "worst_value": DOUBLE,
}
WINDOW_PARTIAL_AGGREGATES = make_struct(
    city=TEXT, timestamp=TIMESTAMP_NTZ, **_METRIC_FIELDS, latest_exceed_ts=TIMESTAMP_NTZ
)
ALERTS = make_struct(
    city=TEXT,
    **_METRIC_FIELDS,
    latest_exceed_ts=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
)
STATION_WINDOWS = make_struct(
    location_id=LONG, window_start=DATE, sample_count=LONG, **_METRIC_FIELDS
)
COUNTED_READINGS = make_struct(
    sensor_id=LONG, location_id=LONG, utc=TIMESTAMP_NTZ, value=DOUBLE
)
SENSOR_LEVELS = make_struct(sensor_id=LONG, utc=TIMESTAMP_NTZ, level=TEXT)
LEVEL_CHANGES = make_struct(
    delivery_id=LONG,
    sensor_id=LONG,
    timestamp=TIMESTAMP_NTZ,
    value=DOUBLE,
    old_level=TEXT,
    new_level=TEXT,
)
LAST_SEEN = make_struct(sensor_id=LONG, last_seen=TIMESTAMP_NTZ)
SILENCES = make_struct(
    sensor_id=LONG, last_seen=TIMESTAMP_NTZ, resumed_at=TIMESTAMP_NTZ
)


class LiveAlerts(StreamJob):
    """Publishes, after every batch, the cities that reached a limit in the last seven days of data.

    The window only moves forward, so the job retains only the partial aggregates per city and
    timestamp that are still inside it. An alert is cleared when its last exceedance expires.
    """

    def __init__(
        self, spark: SparkSession, landing: str, output: str, sensors: Source
    ) -> None:
        super().__init__(spark, landing, output)
        self.names = SensorNameLookup(sensors)
        self.window = StreamTable(spark, f"{output}/window", WINDOW_PARTIAL_AGGREGATES)
        self.alerts = StreamTable(spark, f"{output}/alerts", ALERTS)

    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        return {"alerts": Flow(stream, self._advance)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if not self.window.pending(batch_id):
            return
        # A reading over the cap is excluded from the metrics, but still advances the window end.
        is_valid = is_below_cap()
        batch_metrics = (
            validate_deliveries(batch, self.names)
            .filter("reason IS NULL")
            .select(
                city(),
                "timestamp",
                (is_valid & (F.col("value") >= TR_LIMIT))
                .cast(LONG)
                .alias("tr_exceed_count"),
                (is_valid & (F.col("value") >= WHO_LIMIT))
                .cast(LONG)
                .alias("who_exceed_count"),
                F.when(is_valid, F.col("value")).alias("worst_value"),
                F.when(is_valid, F.col("timestamp")).alias("latest_exceed_ts"),
            )
        )
        partials = batch_metrics.unionByName(self.window.read())
        with cached(
            partials.groupBy("city", "timestamp").agg(*merged_alert_aggregates())
        ) as partials:
            window_end = partials.agg(F.max("timestamp")).scalar()
            in_window_df = partials.filter(in_window(window_end, WINDOW_DAYS))
            active_alerts = (
                in_window_df.groupBy("city")
                .agg(*merged_alert_aggregates())
                .filter(ANY_EXCEEDANCE)
            )
            self.alerts.replace(
                active_alerts.withColumn("window_end", window_end), batch_id
            )
            self.window.replace(in_window_df, batch_id)


class SlidingAlerts(StreamJob):
    """Counts exceedances per station in seven-day windows of local dates that slide daily.

    Deliveries more than 72 hours old on arrival go to the `late` table. Lateness depends only on
    the delivery itself, so files may land in any order. Each batch is deduplicated against the
    readings already counted in the affected weekly partitions, so resends count once.
    """

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        super().__init__(spark, landing, output)
        self.windows = KeyedTable(
            spark,
            f"{output}/windows",
            STATION_WINDOWS,
            by_week("window_start"),
            self._add_up,
        )
        self.counted = StreamTable(
            spark, f"{output}/counted", COUNTED_READINGS, by_week("utc")
        )
        self.late = StreamTable(
            spark, f"{output}/late", LIVE_FEED, ARRIVAL_PARTITIONING
        )

    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        valid_df = filter_valid_days(stream).filter(
            is_below_cap() & F.isnotnull("location_id")
        )
        return {"windows": Flow(valid_df, self._advance)}

    def result(self) -> DataFrame:
        return self.windows.read().filter(ANY_EXCEEDANCE)

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if not self.counted.pending(batch_id):
            return
        is_late = F.col("received_at") > F.col("utc") + duration(hours=LATE_HOURS)
        self.late.append(batch.filter(is_late), batch_id)
        on_time_df = batch.filter(~is_late).select(*COUNTED_READINGS.names)
        counted_df = self.counted.read(self.counted.stored.partitions_of(on_time_df))
        with cached(
            on_time_df.distinct().join(counted_df, on_time_df.columns, "left_anti")
        ) as new_readings:
            daily_metrics = new_readings.groupBy(
                "location_id", day_of(to_local(F.col("utc")))
            ).agg(
                F.count("*").alias("sample_count"),
                *exceed_counts(),
                F.max("value").alias("worst_value"),
            )
            window_starts = F.explode(
                F.array(*[F.date_sub("day", offset) for offset in range(WINDOW_DAYS)])
            )
            self.windows.upsert(
                daily_metrics.withColumn("window_start", window_starts), batch_id
            )
            self.counted.append(new_readings, batch_id)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        count_aggs = sum_aggs("sample_count", "tr_exceed_count", "who_exceed_count")
        return df.groupBy("location_id", "window_start").agg(
            *count_aggs, *max_aggs("worst_value")
        )


class AlertChanges(StreamJob):
    """Logs each transition of a sensor's alert level between `none`, `who` and `tr` exactly once.

    Only a delivery with a later event time than all previous ones can change the level, so resends,
    corrections and out-of-order readings are ignored. Files must land in arrival order.

    Levels are stored in a table rather than in per-key streaming state, so that a batch can first
    be deduplicated by sensor and event time. This keeps a burst of resends from skewing one task.
    """

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        super().__init__(spark, landing, output)
        by_sensor = by_id("sensor_id")
        self.levels = KeyedTable(
            spark, f"{output}/levels", SENSOR_LEVELS, by_sensor, self._newest
        )
        self.changes = StreamTable(
            spark, f"{output}/changes", LEVEL_CHANGES, by_month("timestamp")
        )

    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        return {
            "changes": Flow(
                filter_valid_days(stream).filter(is_below_cap()), self._advance
            )
        }

    def result(self) -> DataFrame:
        return self.changes.read()

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if not self.levels.pending(batch_id):
            return
        value = F.col("value")
        level = (
            F.when(value >= TR_LIMIT, "tr")
            .when(value >= WHO_LIMIT, "who")
            .otherwise("none")
        )
        first_deliveries = (
            batch.groupBy("sensor_id", "utc")
            .agg(F.min(F.struct("received_at", "delivery_id", "value")).alias("first"))
            .select("sensor_id", "utc", "first.*")
            .withColumn("level", level)
        )
        stored_levels = prefilter_by_keys(
            self.levels.read(), batch.select("sensor_id").distinct()
        )
        # A stored level has a null `received_at`, so it sorts first and takes precedence over a
        # resend with the same event time.
        arrival_window = Window.partitionBy("sensor_id").orderBy(
            "received_at", "delivery_id"
        )
        latest_state = F.max(F.struct("utc", F.isnull("received_at"), "level"))
        accepted_df = (
            first_deliveries.unionByName(stored_levels, allowMissingColumns=True)
            .withColumn(
                "old",
                latest_state.over(
                    arrival_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .filter("received_at IS NOT NULL AND (old IS NULL OR utc > old.utc)")
            .withColumns(
                {
                    "timestamp": to_local(F.col("utc")),
                    "old_level": F.coalesce("old.level", F.lit("none")),
                    "new_level": F.col("level"),
                }
            )
        )
        with cached(accepted_df):
            self.changes.append(accepted_df.filter("old_level <> new_level"), batch_id)
            self.levels.upsert(accepted_df, batch_id)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        latest_level = F.max_by("level", "utc").alias("level")
        return df.groupBy("sensor_id").agg(*max_aggs("utc"), latest_level)


class SilentSensors(StreamJob):
    """Records an outage once a sensor has sent nothing for 72 hours, and closes it when data resumes.

    The current time is the feed's latest arrival, not the wall clock, so replays are deterministic.
    Files must land in arrival order.
    """

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        super().__init__(spark, landing, output)
        self.last_seen = KeyedTable(
            spark, f"{output}/last_seen", LAST_SEEN, by_id("sensor_id"), self._last
        )
        self.silences = KeyedTable(
            spark,
            f"{output}/silences",
            SILENCES,
            by_month("last_seen"),
            self._closed_if_resumed,
        )

    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        return {
            "silences": Flow(stream.select("sensor_id", "received_at"), self._advance)
        }

    def result(self) -> DataFrame:
        return self.silences.read()

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if not self.last_seen.pending(batch_id):
            return
        # An outage is always longer than a day, so only each day's first and last arrival matter.
        daily_activity = batch.groupBy(
            "sensor_id", F.to_date("received_at").alias("day")
        ).agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        stored_state = self.last_seen.read()
        with cached(
            daily_activity.unionByName(stored_state, allowMissingColumns=True)
        ) as history:
            stored_state, daily_activity = history.filter(
                "day IS NULL"
            ), history.filter("day IS NOT NULL")
            previous_feed_time, feed_time = (
                df.agg(F.max("last_seen")).scalar() for df in (stored_state, history)
            )
            timeout_at = F.col("last_seen") + duration(hours=SILENCE_HOURS)
            is_published = F.isnull("resumed_at") & (
                timeout_at < previous_feed_time
            ).eqNullSafe(True)
            resumed_at = F.lead("first_seen").over(
                Window.partitionBy("sensor_id").orderBy("day")
            )
            outages = (
                history.filter("sensor_id IS NOT NULL")
                .withColumn("resumed_at", resumed_at)
                .filter(
                    (timeout_at < F.coalesce("resumed_at", feed_time)) & ~is_published
                )
            )
            self.silences.upsert(outages, batch_id)
            self.last_seen.upsert(daily_activity, batch_id)

    @staticmethod
    def _last(df: DataFrame) -> DataFrame:
        return df.groupBy("sensor_id").agg(*max_aggs("last_seen"))

    @staticmethod
    def _closed_if_resumed(df: DataFrame) -> DataFrame:
        return df.groupBy("sensor_id", "last_seen").agg(*max_aggs("resumed_at"))
