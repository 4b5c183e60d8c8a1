"""Pipelines that chain multiple jobs."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazemill.plans import extract
from hazemill.plans.load import replace_readings
from hazemill.plans.outcome import JobResult, finished, log
from hazemill.reports.alerts import alerts
from hazemill.schemas import CLEAN_ROWS, DAILY_ROWS, SENSORS, STATIONS
from hazemill.sources.fact_table import FactTable, read_readings
from hazemill.sources.files import Folder
from hazemill.sources.tables import Source, read_written_table, get_data_version
from hazemill.standards import LOCAL_ZONE, POLLUTANT, WINDOW_DAYS
from hazemill.validation import require_choice

STAGE_FORMATS = ("parquet", "csv")
_COMPLETION_MARKER = "_receipt"
_IN_PROGRESS_MARKER = "_open_run"


class _ResumableRun:
    """A pipeline run that resumes an unfinished run only if it has the same `identity`.

    Steps are skipped until the first one without a completion marker from that run. Each marker
    is stored in its step's output directory, so overwriting the output invalidates it.
    """

    def __init__(self, spark: SparkSession, work: str, identity: list[str]) -> None:
        self.counts: dict[str, int] = {}
        self._spark = spark
        self._work = Folder(spark, work)
        previous_run = self._work.read_json(_IN_PROGRESS_MARKER)
        self._resuming = (
            previous_run is not None and previous_run["identity"] == identity
        )
        self._id = previous_run["id"] if self._resuming else uuid.uuid4().hex
        if not self._resuming:
            self._work.write_json(
                _IN_PROGRESS_MARKER, {"id": self._id, "identity": identity}
            )

    def step(self, name: str, output: str, job: Callable[[], JobResult]) -> None:
        folder = Folder(self._spark, output)
        marker = folder.read_json(_COMPLETION_MARKER) if self._resuming else None
        self._resuming = marker is not None and marker["run"] == self._id
        if self._resuming:
            log.info("%s: already finished", output)
        else:
            marker = {"run": self._id, "counts": job().counts}
            folder.write_json(_COMPLETION_MARKER, marker)
        self._note(name, marker["counts"])

    def finish(self, name: str, job: Callable[[], JobResult]) -> None:
        """Run the final step, which is never skipped, and mark the run as complete."""
        self._note(name, job().counts)
        self._work.write_json(_IN_PROGRESS_MARKER, None)

    def _note(self, step: str, counts: dict[str, int]) -> None:
        self.counts |= {f"{step}_{metric}": count for metric, count in counts.items()}


def refresh_from_responses(
    spark: SparkSession,
    station_pages: str,
    station_details: str,
    day_pages: str,
    work: str,
    target: str,
    pollutant: str = POLLUTANT,
    zone: str = LOCAL_ZONE,
    stage_format: str = "parquet",
) -> JobResult:
    """Rebuild the fact table from raw responses: extract stations, sensors and days, clean, load.

    Each intermediate stage writes its output and a completion marker under `work`. An interrupted
    run resumes at the first stage without a marker if the inputs and settings are unchanged.
    Otherwise, every stage runs.
    """
    require_choice("stage_format", stage_format, STAGE_FORMATS)
    input_versions = [
        get_data_version(spark, source)
        for source in (station_pages, station_details, day_pages)
    ]
    run = _ResumableRun(spark, work, [*input_versions, pollutant, zone, stage_format])

    def run_stage(
        name: str, schema: StructType, job: Callable, *sources: Source
    ) -> DataFrame:
        output = f"{work}/{name}.{stage_format}"
        run.step(name, output, partial(job, spark, *sources, output))
        return read_written_table(spark, output, schema)

    extract_days = partial(extract.extract_days, pollutant=pollutant)
    clean_days = partial(extract.clean_daily_rows, zone=zone)
    stations = run_stage("stations", STATIONS, extract.extract_stations, station_pages)
    sensors = run_stage(
        "sensors", SENSORS, extract.extract_sensors, stations, station_details
    )
    daily_rows = run_stage("daily", DAILY_ROWS, extract_days, sensors, day_pages)
    clean_rows = run_stage("clean", CLEAN_ROWS, clean_days, daily_rows, sensors)
    run.finish("load", partial(replace_readings, spark, clean_rows, target))
    return finished(target, FactTable(spark, target).read(), **run.counts)


def run_daily(
    spark: SparkSession,
    daily: str,
    sensors: str,
    clean: str,
    target: str,
    zone: str = LOCAL_ZONE,
) -> JobResult:
    """Clean a daily extract, overwrite the fact table with it and return the default alerts."""
    clean_result = extract.clean_daily_rows(spark, daily, sensors, clean, zone)
    load_result = replace_readings(spark, clean_result.rows, target)
    default_alerts = alerts(read_readings(spark, target, last_days=WINDOW_DAYS))
    return JobResult(default_alerts, clean_result.counts | load_result.counts)
