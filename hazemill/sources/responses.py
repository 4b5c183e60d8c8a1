"""Parse landed HTTP responses whose bodies are JSON pages of `results`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hazemill.functions.evaluation import evaluate_once
from hazemill.operators.skew import repartition_small_scan
from hazemill.schemas import BOOLEAN, TEXT, make_struct

STATUS_OK = 200
STATUS_RATE_LIMITED = 429

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_responses(responses: DataFrame, result_schema: StructType) -> DataFrame:
    """Add a `results` array of `result_schema` structs and a `failure` reason to each response.

    `failure` is null for status 200 with a fully valid body, and otherwise `no_answer`,
    `error_status` or `invalid_body`. Only failed responses keep their `body`, and only successful
    ones have results: a truncated body yields no partial results.
    """
    # Spark stops parsing at the end of the first JSON value. Wrap the body in an envelope so that
    # trailing text is also a parse error.
    wrapped_body = F.concat(F.lit('{"pages":['), "body", F.lit('],"closed":true}'))
    pages_type = ArrayType(make_struct(results=ArrayType(result_schema)))
    envelope_schema = make_struct(pages=pages_type, closed=BOOLEAN, corrupt=TEXT)
    status = F.col("status")
    parsed = F.when(
        status == STATUS_OK,
        F.from_json(wrapped_body, envelope_schema, _STRICT_JSON_OPTIONS),
    )
    is_valid = F.expr("""(parsed.corrupt IS NULL AND parsed.closed
        AND size(parsed.pages) = 1 AND get(parsed.pages, 0) IS NOT NULL) <=> true""")
    failure_reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != STATUS_OK, "error_status")
        .when(~is_valid, "invalid_body")
    )
    return (
        repartition_small_scan(responses)
        .withColumn("parsed", evaluate_once(parsed))
        .withColumns(
            {
                "body": F.when(~is_valid, F.col("body")),
                "results": F.when(is_valid, F.expr("get(parsed.pages, 0).results")),
                "failure": failure_reason,
            }
        )
        .drop("parsed")
    )


def successful_responses(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnull("failure")).drop("status", "body", "failure")


def failed_responses(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("failure")).drop("results")
