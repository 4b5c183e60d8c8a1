"""Connected components of neighbouring stations and of their exceedances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.values import max_aggs, sum_aggs
from hazemill.operators.components import with_component_id
from hazemill.operators.proximity import (
    with_other_prefix,
    build_dense_edges,
    build_sparse_edges,
)
from hazemill.operators.series import daily_series, run_bounds, with_run_id
from hazemill.operators.skew import balanced_join
from hazemill.scratch import checkpoint, materialize
from hazemill.spatial.positions import station_nodes
from hazemill.standards import NEIGHBOUR_KM, TR_LIMIT
from hazemill.trends.stations import filter_station_readings


def find_station_networks(
    stations: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Group stations with a valid position into networks connected by hops of up to `radius_km`."""
    nodes = station_nodes(stations)
    edges, dense_nodes = build_sparse_edges(nodes, radius_km)
    edges = edges.hint("rebalance", "region").drop("region")
    if dense_nodes is not None:
        edges = edges.unionByName(build_dense_edges(dense_nodes, radius_km))
    node_components = with_component_id(nodes.select("node"), edges)
    networks = checkpoint(
        node_components.groupBy("component").agg(
            F.min("node").alias("network_id"), F.count("*").alias("network_size")
        )
    )
    node_networks = balanced_join(node_components, networks, ["component"])
    return node_networks.selectExpr("node AS location_id", "network_id", "network_size")


def find_regional_episodes(
    readings: DataFrame,
    stations: DataFrame,
    limit_value: float = TR_LIMIT,
    radius_km: float = NEIGHBOUR_KM,
) -> DataFrame:
    """Find pollution episodes that span at least two stations, linked in space and time.

    An exceedance (`hit_count`) is a station and date with a reading at or above the limit. Each run
    of consecutive exceedance dates at a station is one graph node. Edges connect runs of neighbours
    that share a date, and an episode is a connected component.
    """
    high_readings = filter_station_readings(readings).filter(
        F.col("value") >= limit_value
    )
    daily_maxima = daily_series(
        high_readings, ["location_id"], "max(value)", "worst_value"
    )
    exceedances = materialize(
        with_run_id(daily_maxima, ["location_id"])
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn(
            "node", F.min("node").over(Window.partitionBy("location_id", "run"))
        )
        .drop("run")
    )
    runs = exceedances.groupBy("node", "location_id").agg(
        *run_bounds(), *max_aggs("worst_value")
    )
    episode_start = F.min(F.struct("first_day", "location_id"))
    return (
        with_component_id(runs, _build_same_day_edges(exceedances, stations, radius_km))
        .groupBy("component", "location_id")
        .agg(
            F.min("first_day").alias("first_day"),
            *sum_aggs("day_count"),
            *max_aggs("last_day", "worst_value"),
        )
        .groupBy("component")
        .agg(
            episode_start["first_day"].alias("first_day"),
            episode_start["location_id"].alias("first_location_id"),
            *max_aggs("last_day"),
            F.count("*").alias("station_count"),
            F.sum("day_count").alias("hit_count"),
            *max_aggs("worst_value"),
        )
        .filter("station_count >= 2")
        .drop("component")
    )


def _build_same_day_edges(
    exceedances: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Build edges between runs of neighbouring stations with an exceedance on the same date.

    In sparse areas, neighbour pairs are computed once for all dates. In dense areas, connectivity
    depends on which stations have an exceedance, so those edges are computed per date.
    """
    exceedances = exceedances.select("location_id", "day", "node")
    renames = {"node": "location_id", "other_node": "other_location_id"}
    pairs, dense_nodes = build_sparse_edges(station_nodes(stations), radius_km)
    pairs = checkpoint(pairs.withColumnsRenamed(renames))
    edges = (
        balanced_join(exceedances, pairs, ["location_id"])
        .join(
            with_other_prefix(exceedances, ["day"]).hint("merge"),
            ["other_location_id", "day"],
        )
        .hint("rebalance", "region")
        .select("node", "other_node")
    )
    if dense_nodes is None:
        return edges
    dense_exceedances = balanced_join(
        exceedances, dense_nodes.withColumnsRenamed(renames), ["location_id"]
    )
    return edges.unionByName(
        build_dense_edges(dense_exceedances, radius_km, by=["day"])
    )
