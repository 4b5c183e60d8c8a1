"""Skew-tolerant grouping and joining of exact duplicates, where one group may dominate the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.tables import empty_if_null

# Maximum number of tasks that the rows of one group are spread across.
_NUM_SALTS = 4096


def content_digest(content: Column) -> Column:
    """Return the SHA-256 hash of a string or binary column, truncated to 16 bytes."""
    return F.unhex(F.sha2(content, 256).substr(1, 32)).alias("digest")


def wrapped(documents: DataFrame, column: str = "text") -> DataFrame:
    """Nest each document in a `row` struct and add the `digest` of `column`; `row.*` restores it."""
    return documents.select(
        F.struct("*").alias("row"), content_digest(empty_if_null(column))
    )


def group_by_digest(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return one row per `digest` with the `aggregates` and the `salts` for `join_digest_groups`."""
    return df.groupBy("digest").agg(
        F.collect_set(_salt(key)).alias("salts"), *aggregates
    )


def join_digest_groups(df: DataFrame, key: str, groups_df: DataFrame) -> DataFrame:
    """Left join each row to its digest group, giving nulls if the group is not in `groups_df`.

    Rows are salted by `key`, and each group is replicated only for the salts that its rows use.
    This spreads a large group across many tasks without replicating single-row groups.
    """
    salted_groups_df = groups_df.withColumn("salt", F.explode("salts")).drop("salts")
    return (
        df.withColumn("salt", _salt(key))
        .join(salted_groups_df, ["digest", "salt"], "left")
        .drop("salt")
    )


def _salt(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_NUM_SALTS)).cast("short")
