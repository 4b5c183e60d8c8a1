"""Read and write the fact table in a relational database using Spark's JDBC source."""

from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.times import to_local
from hazemill.operators.ordering import with_row_number
from hazemill.schemas import TIMESTAMP_NTZ, LONG, READINGS, TEXT
from hazemill.scratch import new_scratch_path
from hazemill.session import is_local
from hazemill.sources.files import Folder
from hazemill.validation import require_between

MAX_NAME_LENGTH = 100
BATCH_SIZE = 5_000
_MAX_LOAD_ATTEMPTS = 3
MAX_ID = 2**31 - 1

_COLUMNS_DDL = """
    "id" INTEGER GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, "sensor_id" BIGINT,
    "location_id" BIGINT, "location_name" VARCHAR({name_length}), "value" DOUBLE PRECISION,
    "timestamp" TIMESTAMP
"""

# Derby measures string length in UTF-16 code units, and a character can take two. It would also
# shift timestamps by the JVM time zone, so they are read and written as strings.
_DERBY_NAME_LENGTH = 2 * MAX_NAME_LENGTH
_DERBY_NO_SUCH_TABLE = "42Y55"
_DERBY_COLUMNS = """
    "id", "sensor_id", "location_id", "location_name", "value",
    CAST("timestamp" AS VARCHAR(29)) AS "timestamp"
"""

# Session config key for a database where queries may create tables. All executors must reach it.
SCRATCH_URL = "spark.hazemill.scratchDatabaseUrl"


class _TableExtent(NamedTuple):
    lowest: int
    highest: int


@dataclass(frozen=True)
class DatabaseTable:
    """JDBC connection settings for a readings table. `connections` limits the load on the server.

    A database server requires credentials, given either here or in the URL.
    """

    url: str = field(repr=False)
    table: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        needs_credentials = (
            bool(self.url) and not self.is_derby and "user=" not in self.url
        )
        required = ["url", "table"] + (
            ["user", "password"] if needs_credentials else []
        )
        missing = [name for name in required if not getattr(self, name)]
        if missing:
            raise ValueError(f"missing connection settings: {', '.join(missing)}")
        require_between("connections", self.connections, 1, 1000)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def write(
        self, df: DataFrame, append: bool = False, batch_size: int = BATCH_SIZE
    ) -> None:
        """Insert rows with sequential ids, first dropping and recreating the table unless `append`.

        Ids form a gapless 32-bit primary key and are reserved by advancing the table's sequence
        before inserting. Each connection commits independently, so a task lost just after its
        commit hits a primary key conflict on retry. The rows from a failed attempt are therefore
        deleted before the whole load is retried.
        """
        require_between("batch_size", batch_size, 1, 1_000_000)
        spark = df.sparkSession
        first_id = self._extent(spark).highest + 1 if append else 1
        last_id = first_id + _validate_and_count(df) - 1
        if last_id >= MAX_ID:
            raise ValueError(f"{self.table} has too few 32-bit ids left for this load")
        numbered_df = with_row_number(df.repartition(self.connections))
        numbered_df = numbered_df.withColumn("id", F.col("position") + (first_id - 1))
        if not append:
            self._recreate(spark)
        self._continue_ids_at(spark, last_id + 1)
        if append and self._extent(spark).highest >= first_id:
            raise ValueError(
                f"another writer took ids of {self.table} meanwhile; load again"
            )
        for attempts_left in reversed(range(_MAX_LOAD_ATTEMPTS)):
            try:
                return self._insert(numbered_df.select(*READINGS.names), batch_size)
            except (Py4JJavaError, PySparkException):
                id_range_filter = f'"id" BETWEEN {first_id} AND {last_id}'
                self.execute(spark, f"DELETE FROM {self.table} WHERE {id_range_filter}")
                if not attempts_left:
                    raise

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a SQL statement directly, since Spark's JDBC source cannot run arbitrary SQL."""
        credentials = [self.user, self.password] if self.password else []
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, *credentials
        )
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table partitioned by id range, with predicate pushdown and column pruning."""
        min_id, max_id = self._extent(spark)
        partition_options = {
            "lowerBound": min_id,
            "upperBound": max_id,
            "numPartitions": self.connections,
        }
        relation = (
            f"(SELECT {_DERBY_COLUMNS} FROM {self.table}) texts"
            if self.is_derby
            else None
        )
        reader = spark.read.format("jdbc").options(
            **self._options(relation), **partition_options
        )
        df = reader.load(partitionColumn="id")
        column_types = {"id": LONG, "timestamp": TIMESTAMP_NTZ}
        return df.withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in column_types.items()
            }
        )

    def _recreate(self, spark: SparkSession) -> None:
        try:
            self.execute(
                spark, f"DROP TABLE {'' if self.is_derby else 'IF EXISTS '}{self.table}"
            )
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_NO_SUCH_TABLE:
                raise
        columns = _COLUMNS_DDL.format(
            name_length=_DERBY_NAME_LENGTH if self.is_derby else MAX_NAME_LENGTH
        )
        self.execute(spark, f"CREATE TABLE {self.table} ({columns})")

    def _continue_ids_at(self, spark: SparkSession, next_id: int) -> None:
        if self.url.startswith("jdbc:postgresql:"):
            # Unlike the standard RESTART WITH statement, setval also works for SERIAL columns.
            sequence = f"pg_get_serial_sequence('{self.table}', 'id')"
            statement = f"SELECT setval({sequence}, {next_id}, false)"
        else:
            statement = (
                f'ALTER TABLE {self.table} ALTER COLUMN "id" RESTART WITH {next_id}'
            )
        self.execute(spark, statement)

    def _insert(self, df: DataFrame, batch_size: int) -> None:
        if self.is_derby:
            df = df.withColumn("timestamp", F.col("timestamp").cast(TEXT))
        writer = df.write.format("jdbc").options(
            **self._options(), batchsize=batch_size
        )
        writer.mode("append").save()

    def _extent(self, spark: SparkSession) -> _TableExtent:
        aggregates = 'MIN("id") AS lowest, MAX("id") AS highest'
        options = self._options(f"(SELECT {aggregates} FROM {self.table}) extent")
        id_bounds = spark.read.format("jdbc").load(**options).first()
        return _TableExtent(*[bound or 0 for bound in id_bounds])

    def _options(self, relation: str | None = None) -> dict[str, str]:
        credentials = (
            {"user": self.user, "password": self.password} if self.password else {}
        )
        return {
            "url": self.url,
            "dbtable": relation or self.table,
            "preferTimestampNTZ": "true",
            "fetchsize": str(BATCH_SIZE),
            **credentials,
        }


def _validate_and_count(df: DataFrame) -> int:
    """Count rows, raising on timestamps in a JVM time zone DST gap, which JDBC would shift."""
    jvm_tz = df.sparkSession._jvm.java.time.ZoneId.systemDefault().getId()
    round_trip_ts = to_local(
        F.convert_timezone(F.lit(jvm_tz), F.lit("UTC"), "timestamp"), jvm_tz
    )
    row_count, shifted_count = df.agg(
        F.count("*"), F.count_if(round_trip_ts != F.col("timestamp"))
    ).first()
    if shifted_count:
        raise ValueError(
            f"{shifted_count} times do not exist in {jvm_tz}; run with -Duser.timezone=UTC"
        )
    return row_count


def create_scratch_table(spark: SparkSession) -> DatabaseTable:
    """Return a new table in the configured scratch database, falling back to a new embedded one.

    The embedded Derby database ships with Spark and is only accessible from a single process.
    """
    scratch_dir = new_scratch_path(spark, "database")
    if url := spark.conf.get(SCRATCH_URL, None):
        return DatabaseTable(url, f"readings_{scratch_dir.rpartition('-')[2]}")
    if not is_local(spark) or urlparse(scratch_dir).scheme not in ("", "file"):
        raise ValueError(
            f"set {SCRATCH_URL}: an embedded database needs a local session and disk"
        )
    Folder(spark, scratch_dir).mark("derby.log")
    path = urlparse(scratch_dir).path
    spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
    # More connections would only contend for the single page that Derby appends to.
    return DatabaseTable(
        f"jdbc:derby:{path}/data;create=true", "readings", connections=2
    )
