"""Tests for batch job outputs, metrics, input validation and crash recovery."""

import csv
from pathlib import Path

import pytest
from hazemill.plans import maintain, publish, refresh, screening
from hazemill.plans.sql import REFRESHED_READINGS_SQL
from hazemill.reports.bundle import HEADLINE_COLUMNS
from hazemill.schemas import CLEAN_ROWS
from hazemill.sources.fact_table import FactTable, read_readings
from hazemill.sources.files import Folder
from hazemill.sources.partitioned_table import PartitionedTable
from hazemill.sources.tables import dataset_path, read_dataset, write_table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    make_df,
    make_readings_df,
    stop,
    collect_tuples,
)

STORED_ROWS = [
    (1, 1, "Van", 10.0, "2021-12-31"),
    (1, 1, "Van", 11.0, "2022-01-01"),
    (1, 1, "Van", 12.0, "2022-01-02"),
    (1, 1, "Van", 13.0, "2022-01-03"),
    (2, 2, "Muş", 14.0, "2022-01-02"),
    (None, 2, "Muş", 15.0, None),
]
BATCH_ROWS = [
    (1, 1, "Van", parse_ts("2022-01-01"), 11.0),
    (1, 1, "Van", parse_ts("2022-01-03"), 99.0),
    (1, 1, "Van", parse_ts("2022-02-01"), 20.0),
    (1, 1, None, parse_ts("2022-02-02"), 21.0),
]


@pytest.fixture
def table(spark, tmp_path):
    table = FactTable(spark, str(tmp_path / "readings"))
    table.replace(make_readings_df(spark, *STORED_ROWS))
    return table


@pytest.fixture
def batch(spark, tmp_path):
    batch_path = str(tmp_path / "batch.csv")
    write_table(make_df(spark, BATCH_ROWS, CLEAN_ROWS), batch_path)
    return batch_path


def values(df):
    return sorted(row.value for row in df.collect())


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def read_csv_records(directory):
    parts = [
        path.read_bytes().decode()
        for path in sorted(Path(directory).glob("part-*.csv"))
    ]
    return [
        record
        for part in parts
        for record in csv.DictReader(part.splitlines(keepends=True))
    ]


def get_landing_paths(data_dir):
    return [
        dataset_path(data_dir, n)
        for n in ("station_pages", "station_details", "day_pages")
    ]


def test_screening_assigns_verdict_from_first_failed_check(spark, tmp_path):
    series = [7.0] * 5 + [10.0 + n for n in range(10)] + [500.0, 0.0, None]
    rows = [
        (1, 1, "Van", value, f"2022-01-{day:02d}")
        for day, value in enumerate(series, 1)
    ]
    source, *outputs = (
        str(tmp_path / name) for name in ("all", "screened", "quarantine.parquet")
    )
    FactTable(spark, source).replace(
        make_readings_df(spark, (1, 1, "Van", 9.0, "2022-01-03"), *rows)
    )
    for _ in range(2):
        result = screening.publish_screened(spark, source, *outputs)
    verdicts = [row.verdict for row in result.rows.orderBy("id").collect()]
    last_verdicts = ["spike", "out_of_range", "incomplete"]
    assert verdicts == [
        "superseded",
        *["stuck"] * 5,
        *["accepted"] * 10,
        *last_verdicts,
    ]
    assert values(read_readings(spark, outputs[0])) == series[5:15]
    with pytest.raises(ValueError, match="to be screened"):
        screening.publish_screened(spark, source, source, outputs[1])


MAINTENANCE_CASES = [
    (maintain.upsert_readings, [10.0, 11.0, 12.0, 14.0, 15.0, 20.0, 99.0]),
    (maintain.backfill_readings, [10.0, 11.0, 14.0, 15.0, 20.0, 99.0]),
]


@pytest.mark.parametrize(("job", "expected"), MAINTENANCE_CASES)
def test_job_is_idempotent_and_skips_unaffected_partitions(
    spark, table, batch, job, expected
):
    december_mtimes = get_data_file_mtimes(f"{table.path}/year_month=202112")
    for _ in range(2):
        assert values(job(spark, batch, table.path).rows) == expected
    assert get_data_file_mtimes(f"{table.path}/year_month=202112") == december_mtimes
    assert table.read().select("id").distinct().count() == len(expected)
    assert not get_data_file_mtimes(f"{table.path}/_changes")


@pytest.mark.parametrize(("job", "expected"), MAINTENANCE_CASES)
def test_crash_before_staging_completes_leaves_table_unchanged(
    spark, table, batch, monkeypatch, job, expected
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "mark", stop)
        job(spark, batch, table.path)
    assert_same_rows(table.read(), make_readings_df(spark, *STORED_ROWS))
    assert values(job(spark, batch, table.path).rows) == expected


@pytest.mark.parametrize(("job", "expected"), MAINTENANCE_CASES)
def test_retry_recovers_partially_overwritten_partition(
    spark, table, batch, monkeypatch, job, expected
):
    def corrupt_partition_and_crash(*_):
        for path in get_data_file_mtimes(f"{table.path}/year_month=202201"):
            path.write_bytes(b"")
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_publish", corrupt_partition_and_crash)
        job(spark, batch, table.path)
    with pytest.raises(ValueError, match="unfinished change"):
        table.read()
    assert values(job(spark, batch, table.path).rows) == expected


@pytest.mark.parametrize(("job", "expected"), MAINTENANCE_CASES)
def test_job_writes_affected_partitions_once(
    spark, table, batch, monkeypatch, job, expected
):
    write, calls = PartitionedTable._write, []
    monkeypatch.setattr(
        PartitionedTable, "_write", lambda *args: calls.append(args) or write(*args)
    )
    assert values(job(spark, batch, table.path).rows) == expected
    assert len(calls) == 1


@pytest.mark.parametrize("moves", range(5))
def test_rewrite_recovers_from_crash_between_renames(spark, table, monkeypatch, moves):
    rename = Folder.rename
    allowed = iter([True] * moves + [False])
    new_df = make_readings_df(
        spark, (1, 1, "Van", 1.0, "2022-01-05"), (1, 1, "Van", 2.0, "2022-02-05")
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Folder, "rename", lambda *args: rename(*args) if next(allowed) else stop()
        )
        table.rewrite(new_df, "mended")
    table.recover()
    assert values(table.read()) == [1.0, 2.0, 10.0, 15.0]
    assert table.has_applied("mended")


def test_repeated_upsert_rewrites_no_files(spark, table, batch):
    counts = maintain.upsert_readings(spark, batch, table.path).counts
    assert (counts["inserted"], counts["updated"], counts["unchanged"]) == (1, 1, 1)
    mtimes_before = get_data_file_mtimes(table.path)
    assert maintain.upsert_readings(spark, batch, table.path).counts["unchanged"] == 3
    assert get_data_file_mtimes(table.path) == mtimes_before


def test_upsert_join_prunes_partitions_not_in_batch(
    spark, table, batch, monkeypatch, any_size
):
    df_class, files = type(table.read()), []
    join = df_class.join
    monkeypatch.setattr(
        df_class,
        "join",
        lambda *args: files.extend(args[0].inputFiles()) or join(*args),
    )
    merged_df = maintain.upsert_readings(spark, batch, table.path).rows
    assert {Path(file).parent.name[-6:] for file in files} == {"202201", "202202"}
    assert values(merged_df.filter("action = 'kept'")) == [10.0, 12.0, 14.0, 15.0]


def test_summary_counts_retried_batch_once(spark, table, batch, tmp_path, monkeypatch):
    summary_path = str(tmp_path / "city_days")
    maintain.build_city_days(spark, table.path, summary_path)

    def refresh_and_count_samples(source, batch_id=None):
        summary_df = maintain.refresh_city_days(
            spark, source, summary_path, batch_id
        ).rows
        return sum(row.sample_count for row in summary_df.collect())

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_publish", stop)
        refresh_and_count_samples(batch)
    assert refresh_and_count_samples(batch) == 5 + 3
    assert (
        refresh_and_count_samples(make_df(spark, BATCH_ROWS[::-1], CLEAN_ROWS)) == 5 + 3
    )
    assert [refresh_and_count_samples(batch, "sent-again") for _ in range(2)] == [
        5 + 6,
        5 + 6,
    ]


@pytest.mark.parametrize(
    ("module", "stage", "finished"),
    [
        (refresh, "replace_readings", 4),
    ],
)
def test_full_refresh_skips_completed_stages_on_resume(
    spark, awkward_dir, tmp_path, monkeypatch, module, stage, finished
):
    def run_refresh():
        output_dirs = str(tmp_path), str(tmp_path / "readings")
        return refresh.refresh_from_responses(
            spark, *get_landing_paths(awkward_dir), *output_dirs
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(module, stage, stop)
        run_refresh()
    assert len(list(tmp_path.rglob("_receipt"))) == finished
    mtimes_before = get_data_file_mtimes(tmp_path)
    result = run_refresh()
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    assert_matches_sql(result.rows.drop("id"), REFRESHED_READINGS_SQL, awkward_dir)
    assert result.counts["load_rows_loaded"] == result.rows.count()
    assert result.counts["stations_rows_written"] > 0


def test_resumed_refresh_detects_rows_appended_to_catalog_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    pages = read_dataset(spark, awkward_dir, "day_pages")
    locations = [
        *get_landing_paths(awkward_dir)[:2],
        "table:pages",
        str(tmp_path),
        str(tmp_path / "readings"),
    ]
    pages.filter("response_id % 2 = 0").write.saveAsTable("pages", mode="overwrite")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "replace_readings", stop)
        refresh.refresh_from_responses(spark, *locations)
    pages.filter("response_id % 2 <> 0").write.saveAsTable("pages", mode="append")
    result = refresh.refresh_from_responses(spark, *locations)
    assert_matches_sql(result.rows.drop("id"), REFRESHED_READINGS_SQL, awkward_dir)


@pytest.mark.parametrize("stage_format", refresh.STAGE_FORMATS)
def test_full_refresh_restarts_when_inputs_change(
    spark, empty_dir, awkward_dir, tmp_path, stage_format
):
    output_dirs = str(tmp_path), str(tmp_path / "readings")
    for data_dir in (empty_dir, awkward_dir):
        locations = [*get_landing_paths(data_dir), *output_dirs]
        result = refresh.refresh_from_responses(
            spark, *locations, stage_format=stage_format
        )
        assert_matches_sql(result.rows.drop("id"), REFRESHED_READINGS_SQL, data_dir)


def test_published_reports_are_sorted_and_overwrite_previous_output(
    spark, table, awkward_dir, tmp_path, any_size
):
    output_dir = tmp_path / "reports"
    publish.publish_reports(spark, table.path, str(output_dir))
    result = publish.publish_reports(
        spark, dataset_path(awkward_dir, "readings"), str(output_dir)
    )
    for name in HEADLINE_COLUMNS:
        first_column = [
            next(iter(row.values()))
            for row in read_csv_records(output_dir / f"{name}.csv")
        ]
        assert len(first_column) == result.counts[name] > 0
        assert first_column == sorted(
            set(first_column), key=lambda value: float(value or "inf")
        )
