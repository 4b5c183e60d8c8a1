"""Tests for incremental streaming output and its consistency across crashes and batch boundaries."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from hazemill.reports.alerts import alerts
from hazemill.schemas import LONG, SENSORS, make_struct
from hazemill.sources.files import Folder
from hazemill.sources.partitioned_table import PartitionedTable, by_id
from hazemill.sources.tables import dataset_path, read_dataset
from hazemill.streaming import loading, sql
from hazemill.streaming.alerting import (
    AlertChanges,
    LiveAlerts,
    SilentSensors,
    SlidingAlerts,
)
from hazemill.streaming.follow_up import replay_quarantined_deliveries
from hazemill.streaming.loading import (
    CleanLoad,
    DayPageLoad,
    FeedUpsert,
    LatestReadings,
)
from hazemill.streaming.tables import KeyedTable, StreamTable
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    make_df,
    get_query_plan,
    stop,
    collect_tuples,
)

STREAMS = {
    CleanLoad: ("live_feed", sql.STREAM_CLEAN_LOAD_SQL),
    FeedUpsert: ("live_feed", sql.STREAM_UPSERT_SQL),
    DayPageLoad: ("day_pages", sql.STREAM_DAY_PAGES_SQL),
    LatestReadings: ("readings", sql.STREAM_LATEST_PER_LOCATION_SQL),
    LiveAlerts: ("live_feed", sql.STREAM_ALERTS_SQL),
    SlidingAlerts: ("live_feed", sql.STREAM_SLIDING_ALERTS_SQL),
    AlertChanges: ("live_feed", sql.STREAM_ALERT_CHANGES_SQL),
    SilentSensors: ("live_feed", sql.STREAM_SILENT_SENSORS_SQL),
}
START = parse_ts("2023-01-01")
COUNTS = make_struct(key=LONG, total=LONG)


def make_job(job_class, spark, base_dir, sensors=None):
    catalog_args = [sensors] if job_class in (CleanLoad, LiveAlerts) else []
    return job_class(
        spark, str(base_dir / "landing"), str(base_dir / "output"), *catalog_args
    )


def write_to_landing(job, rows):
    make_df(job.spark, rows, job.source).coalesce(1).write.mode("append").parquet(
        job.landing
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes (arrival hour, sensor, day, value) deliveries and restarts the job."""
    sensor_rows = [
        (1, "pm10", "", 1, "Van - Kale", "", ""),
        (2, "pm10", "", 2, "Muş - Gar", "", ""),
    ]
    delivery_ids = count()

    def run_job(job_class, *deliveries):
        job = make_job(job_class, spark, tmp_path, make_df(spark, sensor_rows, SENSORS))
        rows = []
        for arrival_hour, sensor_id, day, value in deliveries:
            date_utc = day if isinstance(day, str) else str(START + timedelta(days=day))
            rows.append(
                (
                    next(delivery_ids),
                    START + timedelta(hours=arrival_hour),
                    sensor_id,
                    sensor_id,
                    date_utc,
                    value,
                )
            )
        write_to_landing(job, rows)
        job.run()
        return job

    return run_job


@pytest.mark.parametrize("kind", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    table_name, expected_sql = STREAMS[kind]
    rows = read_dataset(spark, awkward_dir, table_name)
    rows = collect_tuples(rows.orderBy(kind.arrival, rows.columns[0]))
    original_mark = Folder.mark

    def mark_then_crash(folder, name):
        original_mark(folder, name)
        stop()

    def recreate_job():
        return make_job(kind, spark, tmp_path, dataset_path(awkward_dir, "sensors"))

    batch_size = len(rows) // 3
    write_to_landing(recreate_job(), rows[:batch_size])
    recreate_job().run()
    write_to_landing(recreate_job(), rows[batch_size:-batch_size])
    for failing_mark in (stop, mark_then_crash):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "mark", failing_mark)
            recreate_job().run()
    write_to_landing(recreate_job(), rows[-batch_size:])
    recreate_job().run()
    assert_matches_sql(recreate_job().result(), expected_sql, awkward_dir)


@pytest.mark.parametrize(
    "kind", [k for k in STREAMS if k not in (AlertChanges, SilentSensors)]
)
def test_result_is_independent_of_arrival_order(spark, awkward_dir, tmp_path, kind):
    table_name, expected_sql = STREAMS[kind]
    rows = collect_tuples(
        read_dataset(spark, awkward_dir, table_name).orderBy(
            kind.arrival, ascending=False
        )
    )
    job = make_job(kind, spark, tmp_path, dataset_path(awkward_dir, "sensors"))
    batch_size = len(rows) // 5 + 1
    for start in range(0, len(rows), batch_size):
        write_to_landing(job, rows[start : start + batch_size])
    job.run(files_per_batch=1)
    assert_matches_sql(job.result(), expected_sql, awkward_dir)


def test_invalid_deliveries_are_quarantined_with_reason(deliver):
    job = deliver(
        CleanLoad, (0, 1, 0, 5.0), (0, 1, 0, None), (0, 1, "soon", 5.0), (0, 9, 0, 5.0)
    )
    assert [row.delivery_id for row in job.result().collect()] == [0]
    expected_reasons = [
        (1, "incomplete"),
        (2, "unreadable_date"),
        (3, "unnamed_sensor"),
    ]
    assert_same_rows(
        job.set_aside.read().select("delivery_id", "reason"), expected_reasons
    )


def test_broadcast_size_is_rechecked_only_when_catalog_changes(
    spark, tmp_path, monkeypatch, any_size
):
    catalog_path = str(tmp_path / "sensors.parquet")
    original_fits_broadcast = loading.fits_broadcast
    size_checks = []
    monkeypatch.setattr(
        loading,
        "fits_broadcast",
        lambda df: size_checks.append(df) or original_fits_broadcast(df),
    )
    lookup = loading.SensorNameLookup(catalog_path)
    ids_df = make_df(spark, [(1,), (2,)], make_struct(sensor_id=LONG))
    expected = {1: None, 2: None}
    for sensor_id, name in [(1, "Van"), (2, "Muş")]:
        new_sensor_df = make_df(
            spark, [(sensor_id, "pm10", "", 1, name, "", "")], SENSORS
        )
        new_sensor_df.write.parquet(catalog_path, "append")
        expected[sensor_id] = name
        assert [dict(collect_tuples(lookup.attach(ids_df))) for _ in range(2)] == [
            expected
        ] * 2
    assert len(size_checks) == 2


def test_quarantine_replay_is_idempotent_after_crash(spark, deliver, monkeypatch):
    job = deliver(
        CleanLoad, (0, 1, 0, 1.0), (0, 8, 0, 2.0), (0, 9, 0, 3.0), (0, 8, "soon", 4.0)
    )
    sensors_df = make_df(spark, [(8, "no2", "", 8, "Kars - Kale", "", "")] * 2, SENSORS)
    replay_args = job.set_aside.stored.path, sensors_df, job.readings.path
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "rewrite", stop)
        replay_quarantined_deliveries(spark, *replay_args)
    for _ in range(2):
        assert replay_quarantined_deliveries(spark, *replay_args).counts == {
            "recovered": 0,
            "unnamed": 1,
        }
    assert_same_rows(
        job.readings.read().dropDuplicates(["id"]).select("value"), [(1,), (2,), (2,)]
    )
    quarantined_df = job.set_aside.read().select("value", "reason")
    assert_same_rows(
        quarantined_df, [(3.0, "unnamed_sensor"), (4.0, "unreadable_date")]
    )


def test_alert_clears_when_its_readings_leave_the_window(deliver):
    def deliver_and_get_alert_cities(*deliveries):
        return {row.city for row in deliver(LiveAlerts, *deliveries).result().collect()}

    assert deliver_and_get_alert_cities((0, 1, 0, 60.0), (0, 2, 0, 5.0)) == {"Van"}
    assert deliver_and_get_alert_cities((170, 2, 7, 20.0)) == {"Van", "Muş"}
    assert deliver_and_get_alert_cities((200, 2, 8, 5000.0)) == {"Muş"}
    assert deliver_and_get_alert_cities((210, 1, 0, 70.0)) == {"Muş"}


def test_outage_opens_after_timeout_and_closes_when_sensor_resumes(deliver):
    def deliver_and_get_outages(*deliveries):
        return collect_tuples(deliver(SilentSensors, *deliveries).result())

    assert deliver_and_get_outages((0, 1, 0, 5.0), (72, 2, 0, None)) == []
    assert deliver_and_get_outages((73, None, 0, 5.0)) == [(1, START, None)]
    assert deliver_and_get_outages((100, 1, "soon", 5.0)) == [
        (1, START, START + timedelta(hours=100))
    ]


def test_alert_levels_persist_across_restarts_and_ignore_corrections(deliver):
    deliver(AlertChanges, (24, 1, 0, 20.0))
    deliver(AlertChanges, (25, 1, 0, 90.0), (48, 1, 1, 30.0))
    job = deliver(AlertChanges, (96, 1, 3, 50.0), (97, 1, 2, 1.0), (120, 1, 4, 14.9))
    changes_df = job.result().orderBy("delivery_id").select("old_level", "new_level")
    assert collect_tuples(changes_df) == [
        ("none", "who"),
        ("who", "tr"),
        ("tr", "none"),
    ]


def test_future_dated_reading_does_not_mark_other_readings_late(deliver):
    deliver(SlidingAlerts, (24, 2, 900, 60.0), (24, 1, 0, 60.0))
    deliver(SlidingAlerts, (48, 1, 0, 60.0), (48, 2, 900, 60.0))
    job = deliver(SlidingAlerts, (72, 1, 0, 20.0), (73, 1, 0, 30.0))
    windows_df = job.result().select("location_id", "sample_count", "tr_exceed_count")
    assert_same_rows(windows_df, [(1, 2, 1), (2, 1, 1)] * 7)
    assert [row.value for row in job.late.read().collect()] == [30.0]


def test_redeliveries_are_deduplicated_within_and_across_batches(deliver):
    deliver(SlidingAlerts, *[(24, 1, 0, 60.0)] * 50, (24, 1, 0, 0.0))
    job = deliver(
        SlidingAlerts, (25, 1, "2023-01-01T03:00:00.5+03:00", 60.0), (25, 1, 0, -0.0)
    )
    assert (
        collect_tuples(job.result().select("sample_count", "tr_exceed_count"))
        == [(2, 1)] * 7
    )


@pytest.mark.parametrize(
    ("kind", "rows_out"), [(SlidingAlerts, 206), (FeedUpsert, 200)]
)
def test_small_batch_does_not_read_or_rewrite_old_week_partitions(
    spark, tmp_path, kind, rows_out
):
    job = make_job(kind, spark, tmp_path)
    days = [START + timedelta(days=n) for n in range(200)]
    rows = [
        (n, day + timedelta(days=1), 1, 1, str(day), 60.0) for n, day in enumerate(days)
    ]
    write_to_landing(job, rows[:-1])
    job.run(partitions=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    part_files = sorted(
        tmp_path.glob("output/*/week=*/part-*"), key=lambda path: path.parent.name
    )
    original_contents = {path: path.read_bytes() for path in part_files[:-6]}
    for path in original_contents:
        path.write_bytes(b"made up: unreadable for now")
    write_to_landing(job, rows[-1:])
    job.run()
    for path, content in original_contents.items():
        assert path.read_bytes().startswith(b"made up")
        path.write_bytes(content)
    assert job.result().count() == rows_out
    assert "Exchange" not in get_query_plan(job.result())


def test_keyed_table_upsert_is_idempotent_and_reuses_directories(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF(*COUNTS.names)

    def list_table_entries():
        return sorted(
            path.name for path in (*tmp_path.glob("*"), *tmp_path.glob("_changes/*"))
        )

    table = KeyedTable(spark, str(tmp_path), COUNTS, by_id("key"), sum_by_key)
    table.upsert(make_df(spark, [(key, 1) for key in range(5000)], COUNTS), 0)
    listings = []
    for batch_id in range(1, 5):
        for _ in range(2):
            table.upsert(make_df(spark, [(7, 1)], COUNTS), batch_id)
        listings.append(list_table_entries())
    assert listings == listings[:1] * 4
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), [(key, 5 if key == 7 else 1) for key in range(5000)])


def test_table_ahead_of_checkpoint_rejects_stale_batch_ids(spark, tmp_path):
    batch_df = make_df(spark, [(1, 1)], COUNTS)
    StreamTable(spark, str(tmp_path), COUNTS).append(batch_df, 5)
    with pytest.raises(ValueError, match="checkpoint"):
        StreamTable(spark, str(tmp_path), COUNTS).append(batch_df, 0)
