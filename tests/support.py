"""Shared helpers for building small test inputs and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill.operators.components import LINKS_PER_TASK
from hazemill.operators.skew import BROADCAST_BYTES, ROWS_PER_KEY
from hazemill.schemas import READINGS, TABLES

# Spark settings that force small inputs through the code paths meant for very large datasets.
LARGE_DATA_CONF = {
    BROADCAST_BYTES[0]: "-1",
    ROWS_PER_KEY[0]: "12",
    LINKS_PER_TASK[0]: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

EDGE_CASE_TEXT = st.text("a İş,;\"'\\#\r\n\t\U0001f332", max_size=6) | st.sampled_from(
    ["NA", "null"]
)


class SimulatedCrash(Exception):
    """Simulates a job being killed at the point where this exception is raised."""


def stop(*_arguments: object, **_options: object) -> None:
    raise SimulatedCrash


def parse_ts(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_readings_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build readings from (sensor, station, name, value, ISO time) tuples, with sequential IDs."""
    return make_df(
        spark,
        [(n, *row[:4], parse_ts(row[4])) for n, row in enumerate(rows, 1)],
        READINGS,
    )


def make_daily_rows(
    values: Iterable[float | None],
    start_date: str = "2022-01-01",
    station: int = 1,
    name: str = "Van",
) -> list[tuple]:
    """Build one row per day for `make_readings_df`, using the station ID as the sensor ID."""
    daily_values = (
        (value, parse_ts(start_date) + timedelta(offset))
        for offset, value in enumerate(values)
    )
    return [(station, station, name, value, str(day)) for value, day in daily_values]


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@cache
def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in TABLES:
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return non_float_key, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
