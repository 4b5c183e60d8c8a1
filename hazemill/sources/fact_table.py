"""Storage for the readings fact table."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazemill.schemas import LONG, READINGS, make_struct
from hazemill.session import temporary_conf
from hazemill.sources.partitioned_table import (
    UNDATED_PARTITION,
    PartitionedTable,
    by_month,
)
from hazemill.sources.tables import CATALOG_PREFIX, read_table

# Enable aggregate pushdown so that Spark computes a maximum from Parquet file statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class FactTable(PartitionedTable):
    """Readings partitioned by month. Rows without an `id` get one above the current maximum.

    `schema` may extend the readings schema; other readers ignore the extra columns. A writer that
    knows which months contain the largest id can set `newest_ids_in` to avoid listing the other
    partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = READINGS
    ) -> None:
        super().__init__(spark, path, schema, by_month("timestamp"))
        self.newest_ids_in: list[int] | None = None
        self._first_fresh_id: int | None = None

    def last_id(self, months: Iterable[int] | None = None) -> int:
        """Return the largest id, or 0 if empty, using Parquet footers instead of a data scan."""
        if not self.partitions():
            return 0
        with temporary_conf(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            return (
                self._scan(months, make_struct(id=LONG)).agg(F.max("id")).first()[0]
                or 0
            )

    def just_added(self) -> Column:
        """Return a predicate matching rows whose id was assigned by this instance's last write."""
        return F.col("id") >= self._first_fresh_id

    def _arranged(
        self, df: DataFrame, pre_partitioned: bool, replacing: bool = False
    ) -> DataFrame:
        """Assign missing ids after the last shuffle, so task retries cannot duplicate ids."""
        if "id" not in df.columns:
            df = df.withColumn("id", F.lit(None).cast(LONG))
        self._first_fresh_id = 1 if replacing else self.last_id(self.newest_ids_in) + 1
        generated_id = F.monotonically_increasing_id() + self._first_fresh_id
        return (
            super()
            ._arranged(df, pre_partitioned)
            .withColumn("id", F.coalesce("id", generated_id))
        )


def read_readings(
    spark: SparkSession,
    location: str,
    last_days: int | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Load readings from a `FactTable` or any other table with the same columns.

    For a `FactTable`, `last_days` (counted back from the end of the data) and `years` prune the
    monthly partitions to scan. The caller must still apply its exact row filter.
    """
    table = None if location.startswith(CATALOG_PREFIX) else FactTable(spark, location)
    if table is None or not table.exists():
        return read_table(spark, location, READINGS)
    if last_days is None and years is None:
        return table.read()
    months = table.partitions()
    if last_days is not None and months and months[-1] != UNDATED_PARTITION:
        start_date = date(*divmod(months[-1], 100), 1) - timedelta(days=last_days)
        months = [
            month
            for month in months
            if divmod(month, 100) >= (start_date.year, start_date.month)
        ]
    if years is not None:
        months = [month for month in months if month // 100 in years]
    return table.read(months)
