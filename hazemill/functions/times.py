"""Date and time expressions.

All timestamps are `timestamp_ntz`. These expressions never convert through Spark's
time-zone-aware timestamp type, so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemill.schemas import TIMESTAMP_NTZ, INT
from hazemill.standards import LOCAL_ZONE

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{DATE_PATTERN}[T ]{TIME_PATTERN}(?:\.\d+)?(?:{_OFFSET_PATTERN})?\z"
)

SECONDS_PER_DAY = 86_400


def parse_utc(text: Column) -> Column:
    """Parse an ISO-8601 string into a UTC timestamp truncated to seconds, or null if invalid.

    Strings without an offset are treated as UTC.
    """
    naive_timestamp = F.substring(text, 1, 19).try_cast(TIMESTAMP_NTZ)
    sign = F.substring(text, -6, 1)
    offset = F.make_dt_interval(
        hours=F.substring(text, -6, 3).try_cast(INT),
        mins=F.concat(sign, F.substring(text, -2, 2)).try_cast(INT),
    )
    utc = F.when(sign.isin("+", "-"), naive_timestamp - offset).otherwise(
        naive_timestamp
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc)


def to_local(utc: Column, zone: Column | str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`, using the offset in effect at that time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def is_zone_name(zone: Column) -> Column:
    """Check whether `zone` is `UTC` or an IANA Area/Location name that Spark supports."""
    well_formed = zone.rlike(r"\A(?:UTC|(?!SystemV)[A-Za-z]+/[\w/+-]+)\z")
    return (
        well_formed
        & F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), zone).isNotNull()
    )


def day_of(timestamp: Column | str = "timestamp") -> Column:
    return F.to_date(timestamp).alias("day")


def month_of(timestamp: Column | str = "timestamp") -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp, "month").alias("month")


def year_of(timestamp: Column | str = "timestamp") -> Column:
    return F.year(timestamp).alias("year")


def in_years(years: tuple[int, ...]) -> Column:
    """Check whether `timestamp` is in `years`, using ranges to allow Parquet predicate pushdown."""
    ranges = [
        f"(timestamp >= TIMESTAMP_NTZ'{year:04d}' AND timestamp < TIMESTAMP_NTZ'{year + 1:04d}')"
        for year in years
    ]
    return F.expr(" OR ".join(ranges) or "false")


def duration(days: int = 0, hours: int = 0) -> Column:
    return F.make_dt_interval(F.lit(days), F.lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`."""
    return (end - start).cast("decimal(20,6)")
