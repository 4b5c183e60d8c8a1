"""Partitioned Parquet tables that a stream updates exactly once per micro-batch."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazemill.scratch import cached
from hazemill.sources.files import Folder
from hazemill.sources.partitioned_table import (
    SINGLE_PARTITION,
    PartitionedTable,
    Partitioning,
)

_LAST_BATCH = "_last_batch"


class StreamTable:
    """A table with idempotent writes: every batch has a commit ID, so replaying it has no effect.

    A job that derives its output from its own state table must write that table last. A retry then
    either sees the state from before the batch, or has nothing left to do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning = SINGLE_PARTITION,
    ) -> None:
        self.stored = PartitionedTable(spark, path, schema, partitioning)
        self._folder = Folder(spark, path)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self.stored.read(partitions)

    def append(self, df: DataFrame, batch_id: int) -> None:
        if commit_id := self.pending(batch_id):
            self.stored.append(df, commit_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        if commit_id := self.pending(batch_id):
            self.stored.rewrite(df, commit_id, self.stored.partitions())

    def pending(self, batch_id: int) -> str | None:
        """Prepare the table for a batch and return its commit ID, or None if already applied."""
        self.stored.recover()
        if batch_id < (self._folder.read_json(_LAST_BATCH) or 0):
            raise ValueError(
                f"{self.stored.path} is ahead of its checkpoint at batch {batch_id}"
            )
        self._folder.write_json(_LAST_BATCH, batch_id)
        commit_id = f"batch-{batch_id}"
        return None if self.stored.has_applied(commit_id) else commit_id


class KeyedTable(StreamTable):
    """A table that supports upserts, using `merge_fn` to reduce rows to one per key.

    The partition must be determined by the key. A batch is merged on write into only the affected
    partitions, so readers do a plain scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema, partitioning)
        self._merge = merge_fn

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        with cached(df.select(*self.stored.schema.names)) as updates_df:
            # This action also evaluates a replayed batch; otherwise Spark would not commit its state.
            affected_partitions = self.stored.partitions_of(updates_df)
            if (commit_id := self.pending(batch_id)) and affected_partitions:
                self.stored.rewrite(
                    self._merge(updates_df.unionByName(self.read(affected_partitions))),
                    commit_id,
                )
