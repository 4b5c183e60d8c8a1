"""Nearest neighbours, correlations and spatial interpolation between nearby stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.geo import cartesian_coordinates, grid_cell_3d
from hazemill.operators.proximity import (
    POSITION,
    find_nearest_neighbours,
    join_within_radius,
)
from hazemill.operators.series import (
    BLOCK_DAYS,
    build_slot_array,
    slot_totals,
    explode_to_days,
)
from hazemill.operators.skew import (
    balanced_join,
    repartition_small_scan,
    estimate_task_count,
)
from hazemill.scratch import checkpoint, materialize
from hazemill.spatial.positions import station_nodes, station_positions
from hazemill.standards import FLAT_RANGE_TOLERANCE, NEIGHBOUR_KM
from hazemill.trends.stations import compute_daily_mean_blocks

# Distances are clamped to this minimum so that co-located stations have a finite weight.
_MIN_DISTANCE_KM = 0.1

# Maximum number of series on each side of the join that one task pairs in a dense area.
_TILE_STATIONS = 500

# Estimates are aggregated per district, a 3D grid cell this many radii wide. Lanes salt the
# district key: time blocks are assigned to them round-robin.
_DISTRICT_RADII = 4
_LANES = 8


def find_nearest_stations(
    stations: DataFrame, k: int = 3, radius_km: float = 25.0
) -> DataFrame:
    """Return each station's `k` nearest neighbours within `radius_km`."""
    renames = {"node": "location_id", "other_node": "neighbour_id"}
    return find_nearest_neighbours(
        station_nodes(stations), k, radius_km
    ).withColumnsRenamed(renames)


def compute_neighbour_correlations(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    min_days: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation of daily means for neighbours sharing at least `min_days`.

    The correlation is null if either series is flat. Each station enters the distance join with its
    whole series, so a pair is formed and aggregated in one task without shuffling its daily rows.
    Dense areas are split into tiles to spread their pairs across many tasks.
    """
    series = materialize(
        compute_daily_mean_blocks(readings)
        .groupBy("location_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block", "days"))).alias(
                "series"
            )
        )
        .join(station_positions(stations), "location_id")
    )
    pair_keys = ["location_id", "other_location_id"]
    paired_blocks = (
        join_within_radius(
            repartition_small_scan(series),
            series,
            radius_km,
            cube_radii=8,
            rows_per_key=_TILE_STATIONS,
        )
        .filter("location_id < other_location_id")
        .select(*pair_keys, "other_series", F.explode("series").alias("block", "days"))
        .selectExpr(
            *pair_keys,
            "block",
            "days",
            "try_element_at(other_series, block) AS other_days",
        )
    )
    both_vary = (
        F.expr("least(max(x) - min(x), max(y) - min(y))") >= FLAT_RANGE_TOLERANCE
    )
    pearson = F.expr("try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))")
    return (
        explode_to_days(paired_blocks, "x")
        .selectExpr(*pair_keys, "x", "other_days[slot] AS y")
        .filter("y IS NOT NULL")
        .groupBy("location_id", F.col("other_location_id").alias("neighbour_id"))
        .agg(
            F.count("*").alias("shared_days"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def compute_idw_estimates(
    readings: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Return each station's daily mean and its neighbours' mean, weighted by 1 / distance².

    Co-located stations form a site, whose daily means are summed once per day. Each station joins
    to sites and subtracts its own contribution, which avoids a self-join of co-located stations.
    """
    positions = station_positions(stations)
    sites = checkpoint(
        positions.groupBy(*POSITION).agg(
            F.min("location_id").alias("site"), (F.count("*") > 1).alias("shared")
        )
    )
    site_members = balanced_join(repartition_small_scan(positions), sites, POSITION)
    weight = F.pow(F.greatest("distance_km", F.lit(_MIN_DISTANCE_KM)), -2)
    site_weights = checkpoint(
        join_within_radius(site_members, sites, radius_km)
        .filter("shared OR site <> other_site")
        .withColumns(cartesian_coordinates())
        .withColumn("district", F.xxhash64(grid_cell_3d(_DISTRICT_RADII * radius_km)))
        .select(
            "location_id",
            "site",
            "shared",
            "district",
            "other_site",
            weight.alias("weight"),
        )
    )
    target_stations = site_weights.select(
        "location_id", "site", "shared", "district"
    ).distinct()
    station_blocks = materialize(
        compute_daily_mean_blocks(readings).join(target_stations, "location_id")
    )
    self_weight = f"if(shared, pow({_MIN_DISTANCE_KM}, -2), 0)"
    return (
        explode_to_days(
            _with_neighbour_totals(station_blocks, site_weights), "day_level"
        )
        .selectExpr(
            "location_id",
            "day",
            "day_level",
            "int(counts[slot]) - int(shared) AS neighbour_count",
            f"try_divide(totals[slot] - {self_weight} * day_level, weights[slot] - {self_weight})"
            " AS estimate",
        )
        .filter("neighbour_count > 0")
    )


def _with_neighbour_totals(
    station_blocks: DataFrame, site_weights: DataFrame
) -> DataFrame:
    """Add the `counts`, `weights` and weighted `totals` of nearby sites to each station's blocks.

    A site's block is replicated once to each of the few districts that use it, and only then
    expanded to its target stations (`takers`), so per-pair blocks are aggregated without a shuffle.
    """
    num_partitions = estimate_task_count(station_blocks, 2 * BLOCK_DAYS)
    salt = F.expr(f"int(pmod(block DIV {BLOCK_DAYS}, {_LANES}))")
    site_targets = materialize(
        site_weights.repartition(
            estimate_task_count(site_weights), "district", "other_site"
        )
        .groupBy("district", F.col("other_site").alias("site"))
        .agg(F.collect_list(F.struct("location_id", "weight")).alias("takers"))
    )
    site_blocks = (
        station_blocks.repartition(num_partitions, "site", "block")
        .groupBy("site", "block")
        .agg(*slot_totals())
    )
    replicated_blocks = balanced_join(
        site_blocks, site_targets.drop("takers"), ["site"]
    )
    self_target = F.array(F.struct("location_id", F.lit(0.0).alias("weight")))
    site_window = Window.partitionBy("district", "lane", "site").orderBy(
        F.asc_nulls_first("block")
    )
    return (
        replicated_blocks.unionByName(
            station_blocks.withColumn("takers", self_target).drop("location_id"), True
        )
        .withColumn("lane", salt)
        .unionByName(
            site_targets.withColumn("lane", F.explode(F.lit(list(range(_LANES))))), True
        )
        .repartition(num_partitions, "district", "lane")
        .withColumn("takers", F.coalesce("takers", F.first("takers").over(site_window)))
        .select("*", F.inline("takers"))
        .groupBy("district", "lane", "location_id", "block")
        .agg(
            F.max("shared").alias("shared"),
            build_slot_array("max(days[{slot}])").alias("days"),
            build_slot_array("sum(counts[{slot}])").alias("counts"),
            build_slot_array("sum(weight * counts[{slot}])").alias("weights"),
            build_slot_array("sum(weight * totals[{slot}])").alias("totals"),
        )
    )
