"""Corpus table schemas, plus helpers for reading tables and selecting operator input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.sources.tables import dataset_path
from hazemill.validation import require_columns

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# With Spark's default of 64 MiB, text batches retain a large amount of off-heap memory.
ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its stored schema.

    Also sets an Arrow batch size suited to long texts, unless the session already configures one.
    """
    if spark.conf.get(ARROW_BATCH_BYTES[0], None) is None:
        spark.conf.set(*ARROW_BATCH_BYTES)
    return spark.read.parquet(dataset_path(data_dir, table_name))


def empty_if_null(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_key_and_text(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select only the key and a non-null `text`, so other columns cannot cause conflicts."""
    require_columns(df, [key, "text"])
    return df.select(key, empty_if_null("text").alias("text"))


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample up to `max_rows` of `total_rows` rows by lowest hash, independent of partitioning.

    Pre-filters on the hash so that tasks do not each send `max_rows` rows to be merged.
    """
    total_rows = df.count() if total_rows is None else total_rows
    row_hash = F.xxhash64(*df.columns)
    fraction = min(1.0, (2 * max_rows + 100) / max(total_rows, 1))
    return (
        df.filter(row_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(row_hash)
        .limit(max_rows)
    )
