"""Partitioned Parquet tables with appends, partition overwrites and crash recovery."""

import re
import time
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazemill.session import temporary_conf
from hazemill.sources.files import Folder, is_data_name
from hazemill.sources.tables import CATALOG_PREFIX, read_parquet, require_safe_overwrite

UNDATED_PARTITION = 0

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Keep splits small: each write task sorts its rows, and 16 MB of Parquet can hold two million.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# How long a reader waits for a running writer to finish moving its files.
_WAIT_TIMEOUT_SECONDS = 2.0


class Partitioning(NamedTuple):
    """A partition column name and the SQL expression for its non-null integer value."""

    column: str
    sql: str


SINGLE_PARTITION = Partitioning("part", "0")


def by_month(time_column: str) -> Partitioning:
    """Partition by calendar month, e.g. `year_month=202203`."""
    month_sql = f"year({time_column}) * 100 + month({time_column})"
    return Partitioning("year_month", f"coalesce({month_sql}, {UNDATED_PARTITION})")


def by_week(time_column: str) -> Partitioning:
    """Partition by the number of weeks since the Unix epoch."""
    return Partitioning(
        "week",
        f"coalesce(int(unix_date(date({time_column})) DIV 7), {UNDATED_PARTITION})",
    )


def by_id(id_column: str, num_buckets: int = 16) -> Partitioning:
    """Bucket ranges of 4,096 ids round-robin, so a batch of nearby ids touches few buckets.

    The column name includes the bucket count, so a table rejects writers that use a different one.
    """
    bucket_sql = f"int(pmod({id_column} DIV 4096, {num_buckets}))"
    return Partitioning(f"bucket_of_{num_buckets}", f"coalesce({bucket_sql}, 0)")


class PartitionedTable:
    """A plain Parquet folder with one partition column. Supports one writer at a time.

    `append` and `rewrite` write their rows once, to a staging folder under `_changes`, and then
    move the files into place, so `recover` can finish an interrupted commit. Overwritten partitions
    are kept under `_retired`, which no reader needs; expire that folder by age.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = F.expr(partitioning.sql).alias(partitioning.column)
        self._column = partitioning.column
        self._folder = Folder(spark, path)
        self._changes = self._folder / "_changes"

    def exists(self) -> bool:
        """Return whether the path exists and contains no data outside this partition layout."""
        names = filter(is_data_name, self._folder.names())
        return self._folder.exists() and all(
            name.startswith(f"{self._column}=") for name in names
        )

    def is_at(self, location: str) -> bool:
        is_path = not location.startswith(CATALOG_PREFIX)
        return (
            is_path and Folder(self.spark, location).address() == self._folder.address()
        )

    def partitions(self) -> list[int]:
        """Return the stored partition values in ascending order."""
        parts = (name.partition("=") for name in self._folder.names())
        return sorted(
            int(value) for column, _, value in parts if column == self._column
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of `df` in ascending order."""
        return sorted(
            value for (value,) in df.select(self.partition).distinct().collect()
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing the files of the others."""
        deadline = time.monotonic() + _WAIT_TIMEOUT_SECONDS
        while self._unpublished():
            if time.monotonic() > deadline:
                raise ValueError(
                    f"{self.path} has an unfinished change; run the stopped job again"
                )
            time.sleep(_WAIT_TIMEOUT_SECONDS / 10)
        return self._scan(partitions, self.schema).select(*self.schema.names)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files; Spark splits large partitions across tasks."""
        return (
            df.select("*", self.partition)
            .hint("rebalance", self._column)
            .drop(self._column)
        )

    def replace(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the whole table with `df`, which must not read from this table.

        Set `gathered` to skip the shuffle when each task already holds only a few table partitions.
        """
        require_safe_overwrite(self.path, df, f"{self._column}=")
        self._write(
            self._arranged(df, gathered, replacing=True), self.path, "overwrite"
        )

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append `df` atomically. Pass a `change_id` to check it later with `has_applied`."""
        self._apply(df, "append", change_id, (), False)

    def rewrite(
        self,
        df: DataFrame,
        change_id: str | None = None,
        partitions: Iterable[int] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the given `partitions` and those in `df`, which may read from this table."""
        self._apply(df, "rewrite", change_id, partitions, gathered)

    def recover(self) -> None:
        """Validate the partition layout and commit any change interrupted after staging."""
        if self._folder.exists() and not self.exists():
            raise ValueError(
                f"{self.path} holds data that is not partitioned by {self._column}, which new"
                " partitions would hide; convert it into a new table first"
            )
        for marker in self._unpublished():
            self._publish(marker)

    def has_applied(self, change_id: str) -> bool:
        return (self._folder / "_applied" / _validate_change(change_id)).exists()

    def _scan(self, partitions: Iterable[int] | None, schema: StructType) -> DataFrame:
        """Read partitions, listing files with one task per core instead of one per folder."""
        if partitions is None:
            paths = [self.path] if self._folder.exists() else []
        else:
            selected_partitions = sorted(
                set(partitions).intersection(self.partitions())
            )
            paths = [
                f"{self.path}/{self._column}={value}" for value in selected_partitions
            ]
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with temporary_conf(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return read_parquet(self.spark, paths, schema)

    def _arranged(
        self, df: DataFrame, gathered: bool, replacing: bool = False
    ) -> DataFrame:
        df = df.select(*self.schema.names)
        return (df if gathered else self.gather(df)).select("*", self.partition)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
        with temporary_conf(self.spark, _SMALL_SPLITS_CONF):
            writer.partitionBy(self._column).parquet(path)

    def _apply(
        self,
        df: DataFrame,
        mode: str,
        change_id: str | None,
        partitions: Iterable[int],
        gathered: bool,
    ) -> None:
        change_id = change_id and _validate_change(change_id)
        self.recover()
        with self._changes.staging() as staging_id:
            staging_dir = self._changes / staging_id
            self._write(self._arranged(df, gathered), staging_dir.path, "append")
            for value in partitions:
                (staging_dir / f"{self._column}={value}").make()
            marker = f"{staging_id}.{change_id or staging_id}.{mode}"
            self._changes.mark(marker)
            self._publish(marker)

    def _unpublished(self) -> list[str]:
        return [
            name
            for name in self._changes.names()
            if name.endswith((".append", ".rewrite"))
        ]

    def _publish(self, marker: str) -> None:
        """Commit staged files. A rewrite becomes an append once its old partitions are moved out."""
        staging_id, change_id, mode = marker.split(".")
        staging_dir = self._changes / staging_id
        append_marker = self._changes / f"{staging_id}.{change_id}.append"
        staged_partitions = list(filter(is_data_name, staging_dir.names()))
        if mode == "rewrite":
            replaced_partitions = set(staged_partitions).intersection(
                self._folder.names()
            )
            self._folder.move(
                replaced_partitions, self._folder / "_retired" / staging_id
            )
            (self._changes / marker).rename(append_marker)
        staging_dir.move(staged_partitions, self._folder)
        (self._folder / "_applied").make()
        append_marker.rename(self._folder / "_applied" / change_id)


def _validate_change(change_id: str) -> str:
    if not re.fullmatch(r"[\w-]+", change_id):
        raise ValueError(
            f"a change's name takes only letters, digits, _ and -; got {change_id!r}"
        )
    return change_id
