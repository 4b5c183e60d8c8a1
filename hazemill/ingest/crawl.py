"""Crawl health and progress, derived from stored API responses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.values import max_aggs, sum_aggs
from hazemill.ingest.catalogs import filter_sensors_by_pollutant
from hazemill.sources.responses import STATUS_RATE_LIMITED
from hazemill.standards import POLLUTANT


def summarize_request_outcomes(
    listings: DataFrame, details: DataFrame, days: DataFrame
) -> DataFrame:
    """Summarize response failures by cause and retry outcomes for each `endpoint`.

    A request covers all attempts to fetch one page or station. It is `lost` if every attempt
    failed, and `recovered` if it has both failed and successful attempts.
    """
    endpoints = {
        "station_pages": listings.withColumn("request", F.array("page")),
        "station_details": details.withColumn("request", F.array("location_id")),
        "day_pages": days.withColumn("request", F.array("sensor_id", "page")),
    }
    attempts = [
        responses.select(F.lit(name).alias("endpoint"), "request", "status", "failure")
        for name, responses in endpoints.items()
    ]
    rate_limited = F.when(F.col("status") == STATUS_RATE_LIMITED, "rate_limited")
    causes = ["rate_limited", "error_status", "no_answer", "invalid_body"]
    return (
        reduce(DataFrame.unionByName, attempts)
        .groupBy("endpoint", "request")
        .agg(
            F.count("*").alias("responses"),
            F.count("failure").alias("failed"),
            *[
                F.count_if(F.coalesce(rate_limited, "failure") == name).alias(name)
                for name in causes
            ],
        )
        .groupBy("endpoint")
        .agg(
            *sum_aggs("responses", *causes),
            F.count("*").alias("requests"),
            F.expr("count_if(failed > 0 AND failed < responses) AS recovered"),
            F.expr("count_if(failed = responses) AS lost"),
        )
    )


def build_resume_plan(
    pages: DataFrame, sensors: DataFrame, pollutant: str = POLLUTANT
) -> DataFrame:
    """Return the crawl state and the next page to fetch for each sensor of a pollutant.

    A page is `due` if it is the first page or follows a non-empty one. The crawl resumes at the
    first due page without results. If that page was fetched successfully but is empty, pagination
    is complete. This takes two aggregations, regardless of a sensor's number of pages or retries.
    """
    page_flags = F.expr("""inline(array(
            named_struct('page', bigint(page), 'due', false, 'answers', int(failure IS NULL),
                'failures', int(failure IS NOT NULL), 'filled', has_results),
            named_struct('page', bigint(page) + 1, 'due', has_results AND page >= 1, 'answers', 0,
                'failures', 0, 'filled', false)))""")
    page_states = pages.withColumn(
        "has_results", F.expr("coalesce(size(results) > 0, false)")
    ).select("sensor_id", page_flags, F.lit(False).alias("wanted"))
    first_pages = filter_sensors_by_pollutant(sensors, pollutant).selectExpr(
        "sensor_id",
        "1L AS page",
        "true AS due",
        "0 AS answers",
        "0 AS failures",
        "false AS filled",
        "true AS wanted",
    )
    is_resume_candidate = F.col("due") & ~F.col("filled")
    candidate_page = F.when(is_resume_candidate, F.col("page"))
    crawl_state = (
        F.when(F.col("ended"), "complete")
        .when(F.col("answers") + F.col("failures") == 0, "not_started")
        .otherwise("interrupted")
    )
    return (
        page_states.unionByName(first_pages)
        .filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id", "page")
        .agg(*max_aggs("due", "filled", "wanted"), *sum_aggs("answers", "failures"))
        .groupBy("sensor_id")
        .agg(
            F.min(candidate_page).cast("int").alias("open_page"),
            F.min_by(F.col("answers") > 0, candidate_page).alias("ended"),
            *max_aggs("wanted"),
            *sum_aggs("answers", "failures"),
        )
        .filter("wanted")
        .select(
            "sensor_id",
            crawl_state.alias("state"),
            (F.col("open_page") - 1).alias("pages_done"),
            F.when(~F.col("ended"), F.col("open_page")).alias("next_page"),
            F.col("failures").alias("failed_responses"),
        )
    )
