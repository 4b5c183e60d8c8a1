"""Tests for reading and writing file-based and database tables."""

import math
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from hazemill import scratch
from hazemill.schemas import (
    CLEAN_ROWS,
    DAY_PAGES,
    DAY_RESULT,
    DOUBLE,
    LONG,
    READINGS,
    SENSORS,
    TEXT,
    make_struct,
)
from hazemill.session import temporary_conf
from hazemill.sources.database import MAX_ID, DatabaseTable, create_scratch_table
from hazemill.sources.fact_table import FactTable, read_readings
from hazemill.sources.responses import parse_responses
from hazemill.sources.tables import (
    CSV_LINE_BREAKS,
    read_written_table,
    read_table,
    write_table,
)
from tests.support import (
    EDGE_CASE_TEXT,
    assert_same_rows,
    parse_ts,
    make_df,
    make_readings_df,
    collect_tuples,
)

CLEAN = [
    (1, 2, "Van - Kale", parse_ts("2022-03-13 02:30"), 7.5),
    (3, 4, "", parse_ts("2016-01-01"), -0.1),
]

ANY_ROW = st.tuples(
    st.none() | EDGE_CASE_TEXT,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(),
)


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(ANY_ROW, min_size=20, max_size=50))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    schema = make_struct(name=TEXT, id=LONG, value=DOUBLE)
    location = str(tmp_path_factory.mktemp("csv") / "rows.csv")
    assert write_table(make_df(spark, rows, schema), location) == len(rows)
    assert sorted(
        map(repr, collect_tuples(read_written_table(spark, location, schema)))
    ) == sorted(map(repr, rows))


def test_external_csv_columns_are_resolved_by_normalized_header(spark, tmp_path):
    path = tmp_path / "sensors.csv"
    lines = [
        " Location Name ,note.1,Sensor ID",
        '"Van, ""Eski""\\",x,101.0',
        "NA,y,NaN",
        "Muş",
    ]
    path.write_text("\r\n".join(lines), encoding="utf-8-sig", newline="")
    sensors_df = read_table(spark, str(path), SENSORS, ["sensor_id", "location_name"])
    assert collect_tuples(sensors_df) == [
        (101, 'Van, "Eski"\\'),
        (None, None),
        (None, "Muş"),
    ]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("sensor_id,location_id\n1,2\n")
    (tmp_path / "b.csv").write_text("location_id,sensor_id\n3,4\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(
            spark, str(tmp_path), SENSORS, ["sensor_id", "location_id"]
        ).collect()


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_format_is_inferred_for_directory_without_extension(
    spark, tmp_path, file_format
):
    location = str(tmp_path / "batch")
    make_df(spark, CLEAN[:1], CLEAN_ROWS).write.save(location, file_format, header=True)
    assert collect_tuples(read_table(spark, location, CLEAN_ROWS)) == CLEAN[:1]


def test_json_lines_missing_required_column_are_rejected(spark, tmp_path):
    location = str(tmp_path / "batch.json")
    write_table(make_df(spark, CLEAN, CLEAN_ROWS).drop("value"), location)
    with pytest.raises(ValueError, match="lacks required columns: value"):
        read_table(spark, location, CLEAN_ROWS)


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    path = tmp_path / "sensors.csv"
    path.write_text(
        "\n".join(["sensor_id", *map(str, range(5000))]), encoding="utf-8-sig"
    )
    small_splits_conf = {
        CSV_LINE_BREAKS[0]: "false",
        "spark.sql.files.maxPartitionBytes": "4k",
    }
    with temporary_conf(spark, small_splits_conf):
        ids_df = read_table(spark, str(path), SENSORS, ["sensor_id"])
        sensor_partitions = collect_tuples(
            ids_df.selectExpr("sensor_id", "spark_partition_id()")
        )
    assert sorted(sensor_id for sensor_id, _ in sensor_partitions) == list(range(5000))
    assert len({partition_id for _, partition_id in sensor_partitions}) > 4


def test_overwrite_rejects_unrelated_paths_and_paths_being_read(spark, tmp_path):
    df = make_df(spark, CLEAN, CLEAN_ROWS)
    output_path = str(tmp_path / "my rows.parquet")
    table = FactTable(spark, str(tmp_path / "readings"))
    write_table(df, output_path)
    table.replace(df)
    for unsafe_write in (
        lambda: write_table(df, str(tmp_path)),
        lambda: write_table(df, table.path),
        lambda: write_table(spark.read.parquet(output_path), output_path),
        lambda: FactTable(spark, output_path).replace(df),
        lambda: table.replace(table.read()),
    ):
        with pytest.raises(ValueError, match="earlier output|being read"):
            unsafe_write()
    assert table.read().count() == spark.read.parquet(output_path).count() == len(CLEAN)


def test_raw_response_bodies_get_request_fields_from_partition_path(spark, tmp_path):
    (tmp_path / "sensor_id=7").mkdir()
    (tmp_path / "sensor_id=7" / "pages.json").write_text(
        '{"results": [{"value": 3}]}\n{}\n'
    )
    pages_df = parse_responses(
        read_table(spark, f"bodies:{tmp_path}", DAY_PAGES), DAY_RESULT
    )
    actual_df = pages_df.selectExpr(
        "sensor_id", "failure", "results.value", "year(fetched_at) > 2020"
    )
    assert_same_rows(actual_df, [(7, None, [3.0], True), (7, None, None, True)])


def test_read_table_accepts_catalog_table(spark):
    make_df(spark, CLEAN, CLEAN_ROWS).createOrReplaceTempView("waiting")
    assert_same_rows(read_table(spark, "table:waiting", CLEAN_ROWS), CLEAN)


def test_read_readings_prunes_month_partitions(spark, tmp_path):
    timestamps = [
        "2016-05-01",
        "2021-12-31",
        "2022-01-31",
        "2022-02-25",
        "2022-03-01",
        None,
    ]
    table = FactTable(spark, str(tmp_path / "readings"))
    table.replace(make_readings_df(spark, *[(1, 1, "A", 1.0, ts) for ts in timestamps]))

    def read_ids(**filters):
        return sorted(
            row.id for row in read_readings(spark, table.path, **filters).collect()
        )

    assert table.last_id() == 6
    assert read_ids() == [1, 2, 3, 4, 5, 6]
    assert read_ids(last_days=7) == [4, 5]
    assert read_ids(last_days=60) == [2, 3, 4, 5]
    assert read_ids(years=[2016, 2021]) == [1, 2]
    assert read_ids(years=[1999]) == []


def test_full_load_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    table = FactTable(spark, str(tmp_path / "readings"))
    with temporary_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(make_df(spark, CLEAN, CLEAN_ROWS))
        table.replace(make_df(spark, CLEAN[:1], CLEAN_ROWS))
    assert collect_tuples(table.read().select(*CLEAN_ROWS.names)) == CLEAN[:1]


def test_database_write_supports_overwrite_and_append(spark):
    db_table = create_scratch_table(spark)
    df = make_df(spark, CLEAN, CLEAN_ROWS)
    for _ in range(2):
        db_table.write(df, batch_size=1)
    initial_rows = db_table.read(spark).collect()
    db_table.write(df, append=True)
    combined_df = db_table.read(spark)
    assert combined_df.dtypes == make_df(spark, [], READINGS).dtypes
    assert_same_rows(combined_df.select(*CLEAN_ROWS.names), CLEAN * 2)
    assert sorted(combined_df.collect())[:2] == sorted(initial_rows)
    assert sorted(row.id for row in combined_df.collect()) == [1, 2, 3, 4]


def test_database_enforces_primary_key_and_continues_id_sequence(spark):
    db_table = create_scratch_table(spark)
    df = make_df(spark, CLEAN, CLEAN_ROWS)
    db_table.write(df)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        db_table.execute(spark, 'INSERT INTO readings ("id") VALUES (2)')
    for _ in range(2):
        db_table.execute(spark, 'INSERT INTO readings ("value") VALUES (1)')
        db_table.write(df, append=True)
    assert sorted(row.id for row in db_table.read(spark).collect()) == list(range(1, 9))
    db_table.execute(spark, f'INSERT INTO readings ("id") VALUES ({MAX_ID - 1})')
    with pytest.raises(ValueError, match="32-bit"):
        db_table.write(df, append=True)


def test_jvm_timezone_does_not_shift_database_timestamps(spark):
    timestamps = [
        "2022-10-30 00:00",
        "2022-10-30 02:30:00.000001",
        "2022-06-01",
        "2022-03-27 02:30",
    ]
    *valid_rows, dst_gap_row = [(1, 1, "Van", parse_ts(ts), 1.0) for ts in timestamps]
    db_table = create_scratch_table(spark)
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    try:
        for zone_id, rows in {
            "UTC": [*valid_rows, dst_gap_row],
            "Europe/Berlin": valid_rows,
        }.items():
            timezone_class.setDefault(timezone_class.getTimeZone(zone_id))
            db_table.write(make_df(spark, rows, CLEAN_ROWS))
            assert_same_rows(db_table.read(spark).select(*CLEAN_ROWS.names), rows)
        with pytest.raises(ValueError, match="do not exist in Europe/Berlin"):
            db_table.write(make_df(spark, [dst_gap_row], CLEAN_ROWS))
        assert db_table.read(spark).count() == len(valid_rows)
    finally:
        timezone_class.setDefault(original_timezone)


@pytest.mark.parametrize("append", [False, True])
def test_database_load_is_retried_after_duplicate_insert(spark, monkeypatch, append):
    original_insert = DatabaseTable._insert
    attempts = []

    def insert_with_duplicate_on_first_attempt(self, batch_df, batch_size):
        attempts.append(batch_df)
        original_insert(self, batch_df, batch_size)
        if len(attempts) == 1:
            original_insert(self, batch_df.limit(1), batch_size)

    db_table = create_scratch_table(spark)
    df = make_df(spark, CLEAN, CLEAN_ROWS)
    db_table.write(df)
    monkeypatch.setattr(
        DatabaseTable, "_insert", insert_with_duplicate_on_first_attempt
    )
    db_table.write(df, append)
    assert len(attempts) == 2
    assert_same_rows(
        db_table.read(spark).select(*CLEAN_ROWS.names), CLEAN * (1 + append)
    )


def test_database_table_reports_missing_settings_and_hides_password():
    # The URL and credentials are dummy values for this test.
    url = "jdbc:postgresql://db.invalid/air"
    with pytest.raises(ValueError, match="url, table"):
        DatabaseTable("", "")
    with pytest.raises(ValueError, match="user, password"):
        DatabaseTable(url, "readings")
    with pytest.raises(ValueError, match=": password"):
        DatabaseTable(url, "readings", user="loader")
    assert "not-a-secret" not in repr(
        DatabaseTable(url, "readings", "loader", "not-a-secret")
    )


def test_materialize_writes_to_shared_scratch_directory(spark):
    materialized_df = scratch.materialize(
        spark.range(3).selectExpr("id", f"{math.pi}D AS value")
    )
    scratch_uri = Path(scratch.get_scratch_root(spark).removeprefix("file:")).as_uri()
    assert materialized_df.count() == 3
    assert all(
        file_uri.startswith(scratch_uri) for file_uri in materialized_df.inputFiles()
    )


def test_scratch_root_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)
