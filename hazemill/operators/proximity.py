"""Spatial distance joins on a 3D grid of cubic cells.

Stations may be co-located or densely clustered. The nearest-neighbour search and the edge builders
therefore refine the grid in dense areas and never enumerate all pairs within a dense cell.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.geo import (
    AXES,
    cartesian_coordinates,
    grid_cell_3d,
    distance_km,
)
from hazemill.functions.values import max_aggs
from hazemill.operators.ordering import top_n_per_group
from hazemill.operators.skew import balanced_join, repartition_small_scan
from hazemill.scratch import checkpoint, materialize

POSITION = ("latitude", "longitude")

# A cell whose side is half the join radius is dense if it holds more points than this.
DENSE_CELL_THRESHOLD = 16

# Points less than a micrometre apart count as co-located, which terminates grid refinement.
_COLOCATION_TOLERANCE_KM = 1e-9
_MAX_HALVINGS = 32

# Number of refinement levels that count all points. Deeper levels count only points in dense cells.
_COMMON_HALVINGS = 4


def with_other_prefix(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except those in `exclude` with `other_`."""
    return df.toDF(
        *[name if name in exclude else f"other_{name}" for name in df.columns]
    )


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: Column | float,
    by: Sequence[str] = (),
    cube_radii: int = 2,
    rows_per_key: int | None = None,
) -> DataFrame:
    """Join each `left` point to the `right` points within `radius_km` that match on `by`.

    The result has the left columns, the right columns prefixed with `other_`, and `distance_km`.
    Each left point is replicated to the cells that its search area overlaps. The cell size is
    `cube_radii` times the radius: larger cells mean fewer copies of wide rows, but more candidate
    pairs to check.
    """
    cell_size = F.lit(radius_km) * cube_radii
    padded_radius = F.lit(radius_km) + _COLOCATION_TOLERANCE_KM
    left_cells = left.withColumns(cartesian_coordinates())
    for axis in AXES:
        min_cell = F.floor((F.col(axis) - padded_radius) / cell_size)
        max_cell = F.floor((F.col(axis) + padded_radius) / cell_size)
        left_cells = left_cells.withColumn(
            axis, F.explode(F.sequence(min_cell, max_cell))
        )
    left_cells = left_cells.select(*left.columns, F.struct(*AXES).alias("_cube"))
    right_cells = right.withColumns(cartesian_coordinates()).select(
        *right.columns, grid_cell_3d(cell_size).alias("_cube")
    )
    join_keys = [*by, "_cube"]
    return (
        balanced_join(
            left_cells,
            with_other_prefix(right_cells, join_keys),
            join_keys,
            rows_per_key=rows_per_key,
        )
        .drop("_cube")
        .withColumn("distance_km", distance_km())
        .filter(F.col("distance_km") <= radius_km)
    )


def find_nearest_neighbours(points: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find each node's `k` nearest neighbours within `radius_km`, breaking ties by lower node ID.

    Returns `node`, `position`, `other_node` and `distance_km`. Points with identical coordinates
    share one search, and only the `k + 1` with the lowest IDs can be any node's neighbours.
    """
    num_candidates = k + 1
    candidates = checkpoint(
        top_n_per_group(points, POSITION, ["node"], num_candidates).drop("position")
    )
    locations = checkpoint(_compute_search_radii(candidates, num_candidates, radius_km))
    radii = locations.agg(F.collect_set("radius")).first()[0] or [radius_km]
    candidates_by_radius = candidates.withColumn("radius", F.explode(F.lit(radii)))
    pairs = join_within_radius(
        repartition_small_scan(locations),
        candidates_by_radius,
        F.col("radius"),
        by=["radius"],
    )
    order_by = ["distance_km", "other_node"]
    nearest_by_location = checkpoint(
        top_n_per_group(pairs, POSITION, order_by, num_candidates)
        .groupBy(*POSITION)
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("found"))
    )
    neighbours = F.slice(
        F.filter("found", lambda pair: pair["other_node"] != F.col("node")), 1, k
    )
    return (
        balanced_join(points, nearest_by_location, POSITION)
        .select("node", F.posexplode(neighbours).alias("index", "pair"))
        .selectExpr(
            "node", "index + 1 AS position", "pair.other_node", "pair.distance_km"
        )
    )


def _compute_search_radii(
    points: DataFrame, min_points: int, radius_km: float
) -> DataFrame:
    """Halve `radius_km` for each location while it is guaranteed to cover `min_points` points.

    A cell whose side is half the radius lies within the radius of all its points, so per-cell
    counts are sufficient. Only a few points then search a given cell at a given radius, which
    keeps the number of candidate pairs linear in the number of points.
    """
    coarse_levels = range(1, _COMMON_HALVINGS + 1)
    sparse_radii = checkpoint(
        _smallest_sufficient_radii(points, min_points, radius_km, coarse_levels)
    )
    dense_points = points.join(sparse_radii, list(POSITION), "left_anti")
    dense_radii = _smallest_sufficient_radii(
        dense_points,
        min_points,
        radius_km,
        range(coarse_levels.stop, _MAX_HALVINGS + 1),
    )
    min_radii = dense_points.select(
        *POSITION, F.lit(radius_km / 2**_MAX_HALVINGS).alias("radius")
    )
    return sparse_radii.unionByName(
        dense_radii.unionByName(min_radii).groupBy(*POSITION).agg(*max_aggs("radius"))
    )


def _smallest_sufficient_radii(
    points: DataFrame, min_points: int, radius_km: float, levels: range
) -> DataFrame:
    """Return the locations whose cell count drops below `min_points` at one of the given `levels`.

    Each gets the radius of the level before the drop. Cells are nested, so `points` only needs to
    include points whose cell had at least `min_points` at all earlier levels.
    """
    point_cells = (
        points.withColumns(cartesian_coordinates())
        .withColumn(
            "radius", F.explode(F.lit([radius_km / 2**level for level in levels]))
        )
        .select(
            "node", *POSITION, "radius", grid_cell_3d(F.col("radius") / 2).alias("cube")
        )
    )
    return (
        top_n_per_group(point_cells, ["radius", "cube"], ["node"], min_points)
        .withColumn("held", F.count("*").over(Window.partitionBy("radius", "cube")))
        .filter(F.col("held") < min_points)
        .groupBy(*POSITION)
        .agg((F.max("radius") * 2).alias("radius"))
    )


def build_sparse_edges(
    points: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return edges within `radius_km` whose `other_node` is in a sparse cell, and the dense points.

    Every point has a bounded number of neighbours in sparse cells, so the edge count is linear in
    the number of points. Each edge has a `region`, the one-degree tile that it starts in, for
    co-locating nearby edges. Pass the dense points, if any, to `build_dense_edges`.
    """
    edge_exprs = [
        "node",
        "other_node",
        "hash(floor(latitude), floor(longitude)) AS region",
    ]
    point_cells = (
        points.withColumns(cartesian_coordinates())
        .withColumn("cube", grid_cell_3d(radius_km / 2))
        .drop(*AXES)
    )
    dense_cells = checkpoint(
        point_cells.groupBy("cube")
        .count()
        .filter(F.col("count") > DENSE_CELL_THRESHOLD)
    )
    if dense_cells.isEmpty():
        pairs = join_within_radius(points, points, radius_km).filter(
            "node < other_node"
        )
        return pairs.selectExpr(*edge_exprs), None

    flagged = balanced_join(point_cells, dense_cells, ["cube"], "left")
    flagged = checkpoint(
        flagged.select("node", *POSITION, F.isnotnull("count").alias("crowded"))
    )
    pairs = join_within_radius(flagged, flagged.filter("NOT crowded"), radius_km)
    pairs = pairs.filter("crowded OR node < other_node")
    return pairs.selectExpr(*edge_exprs), flagged.filter("crowded").drop("crowded")


def build_dense_edges(
    points: DataFrame, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Build a small edge set with the connectivity of all pairs within `radius_km` matching on `by`.

    All points in a cell are within the radius of each other and connect to its lowest node ID. Two
    cells are connected as soon as a pair of their points is found within the radius. If neither
    that check nor their bounding boxes resolve a pair, both cells are subdivided and rechecked.
    """
    cell_size_km = radius_km / 2
    points = materialize(
        points.select(*by, "node", *POSITION).withColumns(cartesian_coordinates())
    )
    boxes = materialize(_bounding_boxes(points, cell_size_km, by).drop("parent"))
    point_cells = points.select(*by, "node", grid_cell_3d(cell_size_km).alias("cube"))
    representatives = boxes.select(*by, "cube", F.col("node").alias("other_node"))
    edge_dfs = [
        balanced_join(point_cells, representatives, [*by, "cube"]).select(
            "node", "other_node"
        )
    ]

    edge_cols = ["node", "other_node"]
    squared_gaps = [
        f"pow(greatest(0, min_{axis} - other_max_{axis}, other_min_{axis} - max_{axis}), 2)"
        for axis in AXES
    ]
    boxes_within_radius = F.sqrt(F.expr(" + ".join(squared_gaps))) <= radius_km
    pairs = join_within_radius(boxes, boxes, 3 * radius_km, by).filter(
        "node < other_node"
    )
    while True:
        pairs = materialize(
            pairs.filter(boxes_within_radius).select(
                *by,
                *edge_cols,
                F.col("cube").alias("parent"),
                F.col("other_cube").alias("other_parent"),
                (distance_km() <= radius_km).alias("linked"),
                (F.greatest("extent", "other_extent") > _COLOCATION_TOLERANCE_KM).alias(
                    "divisible"
                ),
            )
        )
        new_edges = pairs.filter("linked").select(*edge_cols).distinct()
        edge_dfs.append(new_edges)
        unresolved = checkpoint(
            pairs.filter("divisible").join(new_edges, edge_cols, "left_anti")
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        cell_size_km /= 4
        boxes = materialize(_bounding_boxes(points, cell_size_km, by).drop("node"))
        pairs = repartition_small_scan(unresolved).join(boxes, [*by, "parent"])
        pairs = pairs.join(with_other_prefix(boxes, by), [*by, "other_parent"])


def _bounding_boxes(
    points: DataFrame, cell_size_km: float, by: Sequence[str]
) -> DataFrame:
    """Return each non-empty cell's bounding box, lowest node ID and that node's coordinates."""
    return (
        points.groupBy(
            *by,
            grid_cell_3d(cell_size_km * 4).alias("parent"),
            grid_cell_3d(cell_size_km).alias("cube"),
        )
        .agg(
            F.min("node").alias("node"),
            *[F.min_by(name, "node").alias(name) for name in POSITION],
            *[F.min(axis).alias(f"min_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"max_{axis}") for axis in AXES],
        )
        .withColumn(
            "extent", F.expr("greatest(max_x - min_x, max_y - min_y, max_z - min_z)")
        )
    )
