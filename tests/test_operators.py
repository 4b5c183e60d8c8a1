"""Test the generic operators against brute-force results on skewed and dense inputs."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemill.operators.components import with_component_id
from hazemill.operators.ordering import sort_with_row_number
from hazemill.operators.proximity import (
    build_dense_edges,
    build_sparse_edges,
    find_nearest_neighbours,
    join_within_radius,
)
from hazemill.operators.quantiles import exact_quantiles
from hazemill.operators.series import day_ordered_window, trailing_mean
from hazemill.operators.skew import (
    BROADCAST_BYTES,
    balanced_join,
    fits_broadcast,
    find_heavy_keys,
)
from hazemill.schemas import DATE, DOUBLE, LONG, make_struct
from hazemill.session import temporary_conf
from tests.support import LARGE_DATA_CONF, assert_same_rows, make_df, collect_tuples

POINTS = make_struct(node=LONG, latitude=DOUBLE, longitude=DOUBLE)


def partition_into_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        small, large = sorted((components[a], components[b]), key=len)
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return {frozenset(component) for component in components.values()}


def haversine_distances(points):
    latitude, longitude = np.radians([point[1:] for point in points]).T
    lat_term = np.sin((latitude[:, None] - latitude) / 2) ** 2
    lon_term = np.sin((longitude[:, None] - longitude) / 2) ** 2
    haversine = lat_term + np.cos(latitude[:, None]) * np.cos(latitude) * lon_term
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


@pytest.fixture(scope="module")
def points():
    """Return clusters just under or over 5 km apart, plus duplicate, polar and antimeridian points."""
    rng, deg_per_km = random.Random(1), 1 / 111.195
    clusters = [
        (10 + offset * deg_per_km, 20, 0.1 * deg_per_km, 90)
        for offset in (0, 5.15, 10.37, 15.55)
    ]
    clusters += [(10, 20, 0, 150), (10, 20, 1e-7, 40), (10, 20.2, 0.2, 40)]
    clusters += [
        (0, 180, 0.1, 60),
        (89.95, 0, 0.05, 20),
        (89.95, 170, 0.05, 20),
        (-40, 0, 5, 20),
    ]
    coords = [
        (
            latitude + rng.uniform(-spread, spread),
            longitude + rng.uniform(-spread, spread),
        )
        for latitude, longitude, spread, count in clusters
        for _ in range(count)
    ]
    rng.shuffle(coords)
    return [
        (node, lat, (lon + 180) % 360 - 180) for node, (lat, lon) in enumerate(coords)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_matches_regular_join(spark, any_size, how):
    left_keys = [1] * 200 + [2] * 50 + [3, 3, 4, 5] + [6] * 40 + [None] * 60
    right_keys = [1, 4, 7] + [2] * 30 + [3] * 100 + [None] * 20
    left = make_df(
        spark, enumerate(left_keys), make_struct(a=LONG, key=LONG)
    ).repartition(7)
    right = make_df(
        spark, enumerate(right_keys), make_struct(b=LONG, key=LONG)
    ).repartition(3)
    assert_same_rows(
        balanced_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_balanced_join_distributes_duplicate_rows_across_partitions(spark):
    left = spark.range(0, 6000, 1, 24).selectExpr("if(id % 3 = 0, id, 1) AS key")
    right = spark.range(6000).selectExpr("id AS key")
    with temporary_conf(spark, LARGE_DATA_CONF):
        joined_df = balanced_join(left, right, ["key"])
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert sum(size for _, size in partition_sizes) == 6000
    assert max(size for _, size in partition_sizes) < 2000


def test_detects_heavy_keys_in_high_cardinality_column(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    [(key, num_shards)] = find_heavy_keys(df, ["key"]).collect()
    assert key.key is None and 8 <= num_shards <= 13
    assert find_heavy_keys(df.dropna(), ["key"]) is None


def test_broadcast_size_estimate_includes_nested_strings(spark):
    nested_df = spark.range(10).selectExpr(
        "map(id, array(struct(repeat('x', 1000)))) AS payload"
    )
    for threshold, should_fit in [("20000", True), ("10000", False)]:
        with temporary_conf(spark, {BROADCAST_BYTES[0]: threshold}):
            assert fits_broadcast(nested_df) is should_fit


def test_row_numbers_are_consecutive_across_range_partitions(spark, any_size):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 7, id % 50) AS score")
    sorted_rows = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    expected = [(row_number, *row) for row_number, row in enumerate(sorted_rows, 1)]
    assert collect_tuples(sort_with_row_number(df, [F.desc("score"), "id"])) == expected


def test_quantiles_are_exact_for_all_group_sizes(spark, any_size):
    rng = random.Random(2)
    groups = {
        size: [rng.uniform(-5, 5) for _ in range(size)]
        for size in (1, 2, 10, 11, 70, 3000)
    }
    groups[None] = [rng.choice([1.0, 1.0, rng.random()]) for _ in range(900)]
    quantiles = {f"q{n}": Fraction(n, 10) for n in (0, 1, 5, 9, 10)}
    rows = [(group, value) for group, values in groups.items() for value in values]
    rows = make_df(spark, rows, make_struct(group=LONG, value=DOUBLE))
    actual = exact_quantiles(
        rows, ["group"], "value", quantiles, {"high": F.col("value") >= 1}
    )

    def summarize(values):
        ranks = [max(math.ceil(q * len(values)), 1) for q in quantiles.values()]
        return (
            len(values),
            *[sorted(values)[r - 1] for r in ranks],
            sum(v >= 1 for v in values),
        )

    assert_same_rows(
        actual, [(group, *summarize(values)) for group, values in groups.items()]
    )


def test_trailing_mean_preserves_precision_after_large_values(spark):
    levels = [987.654321] * 2000 + [1.23456789e-7] * 10
    rows = [
        (1, date(2016, 1, 1) + timedelta(n), level) for n, level in enumerate(levels)
    ]
    df = make_df(spark, rows, make_struct(key=LONG, day=DATE, level=DOUBLE))
    means = df.select("day", trailing_mean("level", day_ordered_window("key"), 7))
    assert max(collect_tuples(means))[1] == pytest.approx(levels[-1], rel=1e-10, abs=0)


def test_connected_components_of_chain_star_and_random_graphs(spark, any_size):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(2000)] + [(2500, n) for n in range(2501, 3500)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]
    edges += [(-(2**63), 2**63 - 1), (7, 7), (1, 0)]
    rng.shuffle(edges)
    nodes = [*range(5000), -(2**63), 2**63 - 1]
    components_df = with_component_id(
        make_df(spark, [(node,) for node in nodes], make_struct(node=LONG)),
        make_df(spark, edges, make_struct(node=LONG, other_node=LONG)).repartition(8),
    )
    actual = defaultdict(set)
    for node, component in collect_tuples(components_df):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == partition_into_components(
        nodes, edges
    )
    assert all(component in members for component, members in actual.items())


@pytest.mark.parametrize("cube_radii", [2, 8])
def test_radius_join_returns_each_pair_once(spark, points, any_size, cube_radii):
    df = make_df(spark, points[:300], POINTS)
    actual = join_within_radius(df, df, 5.0, cube_radii=cube_radii).select(
        "node", "other_node"
    )
    assert (
        sorted(map(list, collect_tuples(actual)))
        == np.argwhere(haversine_distances(points[:300]) <= 5).tolist()
    )


def test_nearest_neighbours_in_and_around_dense_clusters(spark, points, any_size):
    expected = []
    for node, row in enumerate(haversine_distances(points).tolist()):
        ranked = sorted(
            (km, other) for other, km in enumerate(row) if other != node and km <= 25
        )
        expected += [
            (node, rank, other, km) for rank, (km, other) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        find_nearest_neighbours(make_df(spark, points, POINTS), 3, 25.0), expected
    )


def test_reduced_edge_set_yields_same_components_as_all_pairs(spark, points, any_size):
    all_pairs = np.argwhere(np.triu(haversine_distances(points) <= 5, 1)).tolist()
    expected = partition_into_components(range(len(points)), all_pairs)
    sparse_edges, dense_points = build_sparse_edges(make_df(spark, points, POINTS), 5.0)
    edges = collect_tuples(
        sparse_edges.drop("region").unionByName(build_dense_edges(dense_points, 5.0))
    )
    assert partition_into_components(range(len(points)), edges) == expected
    assert len(edges) < len(all_pairs) / 10
