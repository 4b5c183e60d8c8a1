"""Tests for the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest
from hazemill.ingest.queries import pollutant_summary
from hazemill.operators.skew import BROADCAST_BYTES
from hazemill.quality.queries import extract_reconciliation
from hazemill.quality.sql import EXTRACT_RECONCILIATION_SQL
from hazemill.session import temporary_conf
from hazemill.trends.queries import station_rolling_means
from tests.support import assert_matches_sql, get_query_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda query: get_query_plan(query(spark, awkward_dir))


def test_reconciliation_prefilters_readings_when_keys_exceed_broadcast_limit(
    spark, sample_dir
):
    with temporary_conf(spark, {BROADCAST_BYTES[0]: "4000"}):
        reconciled_df = extract_reconciliation(spark, sample_dir)
    plan = get_query_plan(reconciled_df)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThanOrEqual", plan
    )
    assert "BroadcastHashJoin LeftSemi" in plan
    assert_matches_sql(reconciled_df, EXTRACT_RECONCILIATION_SQL, sample_dir)


def test_response_bodies_are_parsed_once(plan_of):
    assert plan_of(pollutant_summary).count("from_json") == 1


def test_rolling_means_share_one_window_operator(plan_of):
    assert len(re.findall(r"\) Window\n", plan_of(station_rolling_means))) == 1
