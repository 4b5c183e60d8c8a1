"""Read and write tables by location, resolving columns by name.

A location is a Parquet, CSV or JSON Lines file or folder. Reads also accept `table:<name>` for a
Spark catalog table and `bodies:<folder>` for the raw bodies of successful responses.
"""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazemill.functions.cells import (
    normalize_column_name,
    try_cast_cell,
    null_if_missing,
)
from hazemill.schemas import TABLES, TEXT
from hazemill.sources.files import Folder, is_data_name
from hazemill.validation import require_columns

# A DataFrame, or a location to read one from.
Source = DataFrame | str

CATALOG_PREFIX = "table:"
BODIES_PREFIX = "bodies:"
_FORMATS = {"parquet": "parquet", "csv": "csv", "json": "json", "jsonl": "json"}

# JSON schema inference runs only if a field is entirely null in this many leading rows.
_JSON_SAMPLE_ROWS = 1000

# Session config key and default: whether quoted CSV cells may span lines. When disabled, Spark
# can split one large file across many tasks.
CSV_LINE_BREAKS = ("spark.hazemill.csvLineBreaks", "true")

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable, so cap the file size to bound the size of each read task.
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "maxRecordsPerFile": 2_000_000,
}
# With a Unicode noncharacter as the null token, only an unquoted empty cell is null; `""` is not.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\ufdd0",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from a data folder."""
    return spark.read.schema(TABLES[name]).parquet(dataset_path(data_dir, name))


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet folders, returning an empty DataFrame if `paths` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def read_table(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read `columns` (by default all of `schema`) from any source and cast them to `schema`.

    Column names are normalized and may come in any order; a missing column raises an error. In CSV,
    tokens such as `NA` and cells that cannot be cast become null.
    """
    df = read_raw_table(spark, source, schema, columns)

    def cast_column(name: str) -> Column:
        source_type = df.schema[name].dataType
        target_type = schema[name].dataType
        if source_type == target_type:
            return F.col(name)
        converted = (
            try_cast_cell(F.col(name), target_type)
            if source_type == TEXT
            else F.col(name).try_cast(target_type)
        )
        return converted.alias(name)

    return df.select(*map(cast_column, df.columns))


def read_raw_table(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Like `read_table`, but keep each column's source type (string for CSV)."""
    df = source if isinstance(source, DataFrame) else _scan(spark, source, schema)
    df = df.toDF(*map(normalize_column_name, df.columns))
    columns = columns or schema.names
    require_columns(df, columns, source if isinstance(source, str) else "the input")
    return df.select(*columns)


def _scan(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if location.startswith(BODIES_PREFIX):
        return _read_response_bodies(
            spark, location.removeprefix(BODIES_PREFIX), schema
        )
    file_format = _detect_format(spark, location)
    if file_format == "parquet":
        return spark.read.parquet(location)
    if file_format == "json":
        json_df = spark.read.schema(schema).json(location, mode="FAILFAST")
        if all(
            json_df.limit(_JSON_SAMPLE_ROWS).select(*map(F.count, schema.names)).first()
        ):
            return json_df
        # An explicit schema reads a missing field as all nulls, so infer which fields exist.
        return json_df.drop(*set(schema.names) - set(spark.read.json(location).columns))
    multiline = spark.conf.get(*CSV_LINE_BREAKS)
    csv_df = spark.read.options(**_CSV_READ_OPTIONS).csv(location, multiLine=multiline)
    return csv_df.select(
        *[null_if_missing(csv_df[f"`{name}`"]).alias(name) for name in csv_df.columns]
    )


def _read_response_bodies(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read one JSON body per line from folders partitioned by request, e.g. `sensor_id=7`."""
    mtime_sql = "unix_seconds(_metadata.file_modification_time)"
    responses = spark.read.text(path).selectExpr(
        "*",
        "value AS body",
        "200 AS status",
        "xxhash64(_metadata.file_path, value) AS response_id",
        f"TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, {mtime_sql}) AS fetched_at",
    )
    if "page" in schema.names and "page" not in responses.columns:
        return responses.withColumn("page", F.lit(None))
    return responses


def get_data_version(spark: SparkSession, location: str) -> str:
    """Return a version string that changes with the data, or on every call if that is unknown."""
    if location.startswith(CATALOG_PREFIX):
        name = location.removeprefix(CATALOG_PREFIX)
        is_physical_table = spark.catalog.getTable(name).tableType in (
            "MANAGED",
            "EXTERNAL",
        )
        files = sorted(spark.table(name).inputFiles()) if is_physical_table else []
        listing = "\n".join(files or [uuid.uuid4().hex])
        return f"{location} {hashlib.sha256(listing.encode()).hexdigest()}"
    folder = _require_existing_folder(spark, location.removeprefix(BODIES_PREFIX))
    return f"{location} {folder.size()} {folder.modified()}"


def require_safe_overwrite(location: str, df: DataFrame, output_prefix: str) -> None:
    """Raise if `location` contains data other than a previous output, or is an input of `df`."""
    folder = Folder(df.sparkSession, location)
    names = [name for name in folder.names() if is_data_name(name)]
    if not all(name.startswith(output_prefix) for name in names):
        raise ValueError(
            f"{location} holds files that are not an earlier output of this kind"
        )
    if names and folder.holds_any(df.inputFiles()):
        raise ValueError(f"{location} cannot be overwritten while it is being read")


def write_table(df: DataFrame, location: str) -> int:
    """Overwrite a folder with `df` and return the number of rows written.

    The folder's suffix selects the format: `.parquet`, `.json`, or otherwise CSV with headers.
    """
    require_safe_overwrite(location, df, "part-")
    file_format = _format_from_suffix(location) or "csv"
    options = {"csv": _CSV_WRITE_OPTIONS, "json": {"ignoreNullFields": False}}.get(
        file_format, {}
    )
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.save(location, file_format, "overwrite", **options)
    return observation.get["rows"]


def read_written_table(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_table`, preserving all strings, including empty ones and `NA`."""
    file_format = _format_from_suffix(location) or "csv"
    reader = spark.read.schema(schema).format(file_format)
    return reader.options(**(_CSV_READ_OPTIONS if file_format == "csv" else {})).load(
        location
    )


def _format_from_suffix(path: str) -> str | None:
    suffixes = path.rstrip("/").rpartition("/")[2].lower().split(".")[1:]
    return next(
        (_FORMATS[suffix] for suffix in reversed(suffixes) if suffix in _FORMATS), None
    )


def _detect_format(spark: SparkSession, location: str) -> str:
    """Detect the format from the location's suffix, falling back to its first data file's."""
    if suffix_format := _format_from_suffix(location):
        return suffix_format
    names = _require_existing_folder(spark, location).file_names()
    formats = (_format_from_suffix(name) for name in names if is_data_name(name))
    return next(formats, None) or "csv"


def _require_existing_folder(spark: SparkSession, location: str) -> Folder:
    folder = Folder(spark, location)
    if not folder.exists():
        raise ValueError(f"{location} does not exist")
    return folder
