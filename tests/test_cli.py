"""Tests for the command-line interface."""

import inspect
import json

import pytest

from hazemill.cli import main
from hazemill.reports.alerts import alerts
from hazemill.sources.database import create_scratch_table
from hazemill.sources.fact_table import FactTable
from hazemill.sources.tables import dataset_path, read_dataset
from tests.support import assert_same_rows, get_data_dir

INPUTS = {
    "readings": "readings",
    "stations": "stations",
    "sensors": "sensors",
    "daily": "daily_rows",
    "clean": "clean_rows",
    "batch": "clean_rows",
    "feed": "live_feed",
    "files": "stage_files",
    "pages": "day_pages",
    "details": "station_details",
    **{name: name for name in ("station_pages", "station_details", "day_pages")},
}
TESTED_SEPARATELY = {
    "query",
    "tomorrow",
    "load-database",
    "load-files",
    "feed-and-report",
}


@pytest.fixture(scope="module")
def tiny_dir(spark):
    return get_data_dir("sf0.001")


def run(command, **options):
    argv = [command]
    for name, value in options.items():
        values = value if isinstance(value, list) else [value]
        argv += [f"--{name.replace('_', '-')}", *map(str, values)]
    main(argv)


def test_report_options_are_forwarded_and_pruning_preserves_results(
    spark, tiny_dir, tmp_path, capsys
):
    readings_df = read_dataset(spark, tiny_dir, "readings")
    table_path = tmp_path / "readings"
    FactTable(spark, str(table_path)).replace(readings_df)
    options = {
        "days": 45,
        "threshold": "tr",
        "value_cap": 90.0,
        "tr_limit": 40.0,
        "who_limit": 30.0,
    }
    run("alerts", readings=table_path, output=tmp_path / "alerts.parquet", **options)
    expected_df = alerts(readings_df, **options)
    assert_same_rows(spark.read.parquet(str(tmp_path / "alerts.parquet")), expected_df)
    assert json.loads(capsys.readouterr().out) == {"rows_written": expected_df.count()}

    run(
        "yearly-trend",
        readings=table_path,
        years=[2017, 2019],
        output=tmp_path / "trend.json",
    )
    trend_df = spark.read.json(str(tmp_path / "trend.json"))
    assert [row.year for row in trend_df.collect()] == [2017, 2019]


def test_invalid_option_exits_with_error_message(tiny_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("alerts", readings=dataset_path(tiny_dir, "readings"), days=61)
    assert "days must be a whole number from 1 to 60" in capsys.readouterr().err


def test_runs_named_query_on_data_dir(tiny_dir, capsys):
    run("query", name="data_end", data_dir=tiny_dir)
    assert "tmax" in capsys.readouterr().out


def test_reports_read_from_database(spark, tiny_dir, tmp_path, capsys):
    url = create_scratch_table(spark).url
    batch_path = dataset_path(tiny_dir, "clean_rows")
    run(
        "load-database",
        batch=batch_path,
        url=url,
        table="air",
        rejects=tmp_path / "rejects",
        show=0,
    )
    assert json.loads(capsys.readouterr().out)["rows_loaded"] > 0
    for command in ("latest", "alerts"):
        run(command, readings=f"{url}#air", output=tmp_path / "answer.json")
        assert json.loads(capsys.readouterr().out)["rows_written"] > 0


def test_load_files_fails_if_any_file_is_rejected(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    header = "sensor_id,location_id,location_name,timestamp,value"
    (tmp_path / "in" / "a.csv").write_text(f"{header}\n1,1,Van,2022-01-01 00:00:00,7\n")
    run("load-files", files=tmp_path / "in", target=tmp_path / "readings", show=0)
    assert json.loads(capsys.readouterr().out)["files_refused"] == 0
    (tmp_path / "in" / "b.csv").write_text("value\n7\n")
    with pytest.raises(SystemExit, match="1 files were refused"):
        run("load-files", files=tmp_path / "in", target=tmp_path / "readings", show=0)
    assert json.loads(capsys.readouterr().out)["rows_loaded"] == 1


def test_import_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "sensor_id,location_name\n1,Van\n", encoding="utf-8-sig"
    )
    (tmp_path / "in" / "b.csv").write_text(
        'Location Name,Sensor Id\n"Kars\nKale",2.0\n'
    )
    run("import-sensors", files=tmp_path / "in", output=tmp_path / "sensors.parquet")
    sensors_df = spark.read.parquet(str(tmp_path / "sensors.parquet"))
    assert_same_rows(
        sensors_df.select("sensor_id", "location_name"), [(1, "Van"), (2, "Kars\nKale")]
    )


def test_feed_and_report_runs_end_to_end(spark, tiny_dir, tmp_path, capsys):
    read_dataset(spark, tiny_dir, "live_feed").write.parquet(str(tmp_path / "landing"))
    dirs = {name: tmp_path / name for name in ("landing", "output", "target")}
    run("feed-and-report", **dirs, sensors=dataset_path(tiny_dir, "sensors"), show=0)
    row_counts = json.loads(capsys.readouterr().out)
    assert row_counts["alerts_both"] > 0
    assert {
        path.stem for path in tmp_path.glob("output/reports/*")
    } == row_counts.keys()
