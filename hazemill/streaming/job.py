"""Base class for streaming jobs: landing directory, checkpointing, query startup and replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hazemill.schemas import LIVE_FEED
from hazemill.session import temporary_conf
from hazemill.sources.files import Folder

REPLAY_BATCHES = 3

# Every state store partition writes files in every batch, so a replay uses only as many partitions
# as its input needs, capped at the session's shuffle partition count.
_ROWS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4

_STREAM_SETTINGS = {
    # All results are published as they change, so a batch without data would have nothing to add.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Lets Spark coalesce the partitions of a small batch before it is cached and written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class Flow(NamedTuple):
    """A streaming DataFrame and the `foreachBatch` function that writes its micro-batches."""

    rows: DataFrame
    store: Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """Streams the Parquet files that arrive in `landing`, and maintains its tables under `output`.

    Checkpoints are also stored under `output`, so a job created with the same two directories
    resumes where the last one stopped. Files must appear atomically, as when Spark writes them.
    """

    source: StructType = LIVE_FEED
    arrival = "received_at"

    def __init__(self, spark: SparkSession, landing: str, output: str) -> None:
        self.spark = spark
        self.landing = landing
        self.output = output

    @abstractmethod
    def flows(self, stream: DataFrame) -> dict[str, Flow]:
        """Return the job's flows, one per streaming query, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def stream_id(self, name: str) -> str:
        """Return a started flow's query ID, which is unique and stable across restarts."""
        return Folder(self.spark, f"{self.output}/checkpoints/{name}").read_json(
            "metadata"
        )["id"]

    def start(
        self,
        interval: str | None = None,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries, triggering a batch every `interval`, such as `1 minute`.

        Without an `interval`, the queries process all available data and then stop.
        `partitions` overrides the session's number of shuffle partitions for this job only.
        """
        reader = self.spark.readStream.schema(self.source)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        shuffle_conf = (
            {} if partitions is None else {_SHUFFLE_PARTITIONS_KEY: str(partitions)}
        )
        # A query takes its own copy of the session's configuration when it starts.
        with temporary_conf(self.spark, _STREAM_SETTINGS | shuffle_conf):
            return [
                flow.rows.writeStream.foreachBatch(flow.store)
                .outputMode("update")
                .option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, flow in self.flows(reader.parquet(self.landing)).items()
            ]

    def run(self, **options: str | int | None) -> None:
        """Call `start` with the given options, and block until all queries terminate or one fails."""
        queries = self.start(**options)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def replay(
        self, history: DataFrame, num_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Rebuild the result by writing archived input to `landing` one arrival period at a time.

        The job is resumed from its checkpoint for each period.
        """
        Folder(self.spark, self.landing).make()
        arrival = F.col(self.arrival)
        arrival_type = self.source[self.arrival].dataType
        min_arrival, max_arrival, row_count = history.agg(
            F.min(arrival), F.max(arrival), F.count("*")
        ).first()
        if row_count == 0:
            return self.result()
        target_partitions = max(row_count // _ROWS_PER_PARTITION, _MIN_PARTITIONS)
        partitions = min(
            target_partitions, int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        )
        boundaries = [
            min_arrival + (max_arrival - min_arrival) * i // num_batches
            for i in range(num_batches)
        ]
        period_starts = [
            F.lit(str(boundary)).cast(arrival_type) for boundary in boundaries
        ]
        period_filters = [
            (arrival >= start) & (arrival < end)
            for start, end in pairwise(period_starts)
        ]
        for period_filter in [*period_filters, arrival >= period_starts[-1]]:
            history.filter(period_filter).write.mode("append").parquet(self.landing)
            self.run(partitions=partitions)
        return self.result()
