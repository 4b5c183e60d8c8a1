"""Tests for parsing timestamps, names and JSON bodies. The malformed samples are synthetic."""

import csv
import io
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from hazemill.functions.names import normalize_name
from hazemill.functions.times import is_zone_name, parse_utc, to_local
from hazemill.ingest.catalogs import extract_stations
from hazemill.schemas import STATION_PAGES, STATION_RESULT, TEXT, make_struct
from hazemill.sources.responses import parse_responses
from tests.support import parse_ts, make_df, collect_tuples


def evaluate(spark, column_fn, texts):
    df = make_df(spark, [(text,) for text in texts], make_struct(text=TEXT))
    return dict(collect_tuples(df.select("text", column_fn(F.col("text")))))


def parse_local_time(text):
    return to_local(parse_utc(text))


def parse_station_pages(spark, responses):
    rows = [
        (n, 1, parse_ts("2023-01-01"), status, body)
        for n, (status, body) in enumerate(responses)
    ]
    return parse_responses(make_df(spark, rows, STATION_PAGES), STATION_RESULT)


def test_local_time_conversion_uses_historical_utc_offset(spark):
    expected = {
        "2016-01-14T22:00:00Z": parse_ts("2016-01-15"),
        "2016-07-14T21:00:00Z": parse_ts("2016-07-15"),
        "2021-12-31T21:00:00Z": parse_ts("2022-01-01"),
        "2022-01-14 21:00:00": parse_ts("2022-01-15"),
        "2022-01-14T21:00:00.999Z": parse_ts("2022-01-15"),
        "2022-01-15T00:00:00+03:00": parse_ts("2022-01-15"),
        "2022-01-14 20:30:00.5-00:30": parse_ts("2022-01-15"),
        "2015-11-08T00:30:00Z": parse_ts("2015-11-08 03:30"),
        "2015-11-08T01:30:00Z": parse_ts("2015-11-08 03:30"),
        "2022-03-13 02:30:00": parse_ts("2022-03-13 05:30"),
    }
    assert evaluate(spark, parse_local_time, expected) == expected


def test_invalid_or_unsupported_timestamps_parse_to_null(spark):
    texts = [
        *[
            "",
            "bad",
            "now",
            "2022",
            "2022-01-14",
            "2022-01-14T21:00",
            "2022-1-14T21:00:00Z",
        ],
        *["2022-02-29T00:00:00Z", "2022-13-01T00:00:00Z", "2022-01-14T24:00:00Z"],
        *["2022-01-14T23:59:60Z", "2022-01-14T21:00:00.Z", "2022-01-14T21:00:00 UTC"],
        *[
            "2022-01-14T21:00:00+03",
            "2022-01-14T21:00:00+03:60",
            "2022-01-14t21:00:00z",
            None,
        ],
    ]
    assert evaluate(spark, parse_local_time, texts) == dict.fromkeys(texts)


OFFSETS = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
INSTANTS = st.datetimes(datetime(1990, 1, 1), datetime(2035, 1, 1), timezones=OFFSETS)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(INSTANTS, min_size=30, max_size=60))
def test_local_time_conversion_matches_standard_library(spark, instants):
    zone = ZoneInfo("Europe/Istanbul")
    expected = {
        instant.isoformat(): instant.astimezone(zone).replace(
            tzinfo=None, microsecond=0
        )
        for instant in instants
    }
    assert evaluate(spark, parse_local_time, expected) == expected


def test_is_zone_name_accepts_only_exact_region_ids(spark):
    valid = [
        "UTC",
        "Asia/Kolkata",
        "America/Argentina/Salta",
        "America/Port-au-Prince",
        "Etc/GMT+3",
    ]
    invalid = [
        "unknown",
        "utc",
        "EET",
        "Turkey",
        "+03:00",
        "UTC+3",
        "Asia/Nowhere",
        "Asia/Kolkata ",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, is_zone_name, expected) == expected


def test_normalize_name_lowercases_strips_accents_and_trims_spaces(spark):
    expected = {
        "İZMİR": "izmir",
        " Iğdır ": "igdir",
        "Şile\t": "sile\t",
        "": "",
        None: None,
    }
    assert evaluate(spark, normalize_name, expected) == expected


def test_accepts_only_valid_json_bodies_with_status_200(spark):
    valid = '{"results": [{"id": 1, "coordinates": {}}], "meta": {"page": 1}}'
    malformed = [valid[:length] for length in range(len(valid))]
    malformed += [
        None,
        "null",
        f"{valid}}}",
        f"{valid}]",
        f"{valid},{valid}",
        valid.replace('"', "'"),
    ]
    expected = {(200, body): "invalid_body" for body in malformed} | {
        (200, valid): None,
        (200, f" {valid}\n"): None,
        (200, "{}"): None,
        (429, valid): "error_status",
        (None, valid): "no_answer",
    }
    pages = parse_station_pages(spark, expected)
    assert [row.failure for row in pages.orderBy("response_id").collect()] == [
        *expected.values()
    ]
    assert extract_stations(pages).count() == 2


def test_keeps_stations_with_empty_but_not_null_coordinates(spark):
    body = r"""{"results": [
        {"id": 1}, {"id": 2, "coordinates": null}, null,
        {"id": 3, "name": "Şile", "locality": "NA", "coordinates": {}, "unknown": [1]},
        {"coordinates": {"latitude": -999, "longitude": 29.5}}]}"""
    assert collect_tuples(
        extract_stations(parse_station_pages(spark, [(200, body)]))
    ) == [
        (3, "Şile", "NA", None, None, None),
        (None, None, None, None, -999.0, 29.5),
    ]
