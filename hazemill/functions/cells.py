"""Header normalization and cell parsing for CSV files."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hazemill.functions.times import DATE_PATTERN, TIME_PATTERN
from hazemill.schemas import TIMESTAMP_NTZ, DOUBLE, LONG

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# The only formats accepted in files from other teams.
_STRICT_PATTERNS = {
    LONG: r"\d+(?:\.0)?",
    DOUBLE: r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
    TIMESTAMP_NTZ: f"{DATE_PATTERN} {TIME_PATTERN}",
}

# Loads also accept any value an export can contain, plus timestamp formats that parse losslessly.
LOAD_PATTERNS = {
    LONG: f"-?{_STRICT_PATTERNS[LONG]}",
    DOUBLE: f"(?:{_STRICT_PATTERNS[DOUBLE]}|-?Infinity)",
    TIMESTAMP_NTZ: rf"{DATE_PATTERN}(?:[T ]{TIME_PATTERN}(?:\.\d{{1,6}})?)?",
}


def normalize_column_name(name: str) -> str:
    """Normalize a column name, e.g. ` Sensor Id ` to `sensor_id`."""
    return name.strip().lower().replace(" ", "_")


def normalize_header(name: Column) -> Column:
    """Normalize header names stored in a column, like `normalize_column_name`.

    Only ASCII letters are lowercased, since all known column names are ASCII.
    """
    stripped = F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
    return F.translate(stripped, f"{ascii_uppercase} ", f"{ascii_lowercase}_")


def null_if_missing(cell: Column) -> Column:
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to `data_type`, returning null on failure.

    IDs may end in `.0`, which is common in integer columns with missing values.
    """
    if data_type == LONG:
        cell = F.when(cell.endswith(".0"), F.left(cell, F.length(cell) - 2)).otherwise(
            cell
        )
    return cell.try_cast(data_type)


def try_cast_cell_strict(
    cell: Column,
    data_type: DataType,
    patterns: Mapping[DataType, str] = _STRICT_PATTERNS,
) -> Column:
    """Cast like `try_cast_cell`, but reject the padding, signs and short forms a cast allows."""
    if data_type not in patterns:
        return cell
    return F.when(
        cell.rlike(rf"\A{patterns[data_type]}\z"), try_cast_cell(cell, data_type)
    )
