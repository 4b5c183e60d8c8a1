"""Job results, and helpers for writing job output and rejected rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazemill.sources.tables import read_written_table, write_table

log = logging.getLogger("hazemill")


@dataclass(frozen=True)
class JobResult:
    """A job's output, read back from storage, with row counts for reconciling it to the input.

    `failure` describes any input that was rejected by a job that otherwise completed.
    """

    rows: DataFrame
    counts: dict[str, int]
    failure: str | None = None


def finished(target: str, rows: DataFrame, **counts: int) -> JobResult:
    log.info("%s: %s", target, counts)
    return JobResult(rows, counts)


def write_job_output(rows: DataFrame, output: str, **counts: int) -> JobResult:
    """Overwrite `output` with `rows` and report `rows_written` along with the given counts."""
    rows_written = write_table(rows, output)
    stored = read_written_table(rows.sparkSession, output, rows.schema)
    return finished(output, stored, rows_written=rows_written, **counts)


def side_output_location(output: str, kind: str) -> str:
    """Return a path in a sibling directory of `output`, so it survives overwrites of `output`."""
    return f"{output.rstrip('/')}-set-aside/{kind}.parquet"


def set_aside(rows: DataFrame, output: str, kind: str) -> int:
    """Write rows rejected from `output` to a side output for inspection and return their count."""
    return write_table(rows, side_output_location(output, kind))
