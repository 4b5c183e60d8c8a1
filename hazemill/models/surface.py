"""Interpolate daily levels, with prediction intervals, for locations without a station.

Uses ordinary kriging of log levels. Stations are averaged per grid cell and day. Each cell is
estimated from its eight neighbours, with the remaining weight going to the regional mean, so the
size of each linear system is independent of the number of stations.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.geo import AXES, cartesian_coordinates, grid_index
from hazemill.operators.ordering import sort_with_row_number
from hazemill.operators.series import (
    BLOCK_DAYS,
    build_slot_array,
    slot_totals,
    explode_to_days,
)
from hazemill.operators.skew import balanced_join, salted_join, estimate_task_count
from hazemill.scratch import checkpoint, materialize
from hazemill.sources.files import Folder
from hazemill.spatial.positions import CELL_DEGREES, station_positions
from hazemill.trends.stations import compute_daily_mean_blocks

_LOG = logging.getLogger(__name__)

_RING_CELLS = 8
_REGION_CELLS = 8
_LAG_KM = 2.0
_RANGES_KM = np.geomspace(1.0, 1000.0, 121)
_MIN_VARIANCE = 1e-4

# (north, east) offsets between cells whose stations are paired to estimate the variogram.
_CELL_PAIR_OFFSETS = [[0, 0], [0, 1], [1, 0], [1, 1], [0, 3], [3, 0]]

# Approximate memory footprint of a block of levels and its coordinates, relative to one reading.
_BLOCK_WEIGHT = 4

# Stations per lookup page when joining to pairs. A page's stations are mostly in one region.
_PAGE_STATIONS = 1024

# Z-score for a two-sided 90% normal interval.
_Z_SCORE_90 = 1.6449


@dataclass(frozen=True)
class Variogram:
    """Exponential model of the semivariance of log levels at two locations `d` km apart.

    The model is `nugget + sill * (1 - exp(-d / range_km))`. `regional` is the variance of regional
    means. The defaults are a weak prior (`fitted=False`) for networks too sparse to fit.
    """

    nugget: float = 0.5
    sill: float = 0.5
    range_km: float = 25.0
    regional: float = 0.5
    fitted: bool = False


@dataclass(frozen=True)
class _Grid:
    """Grid indexed by `row` and `col`, where `col` wraps around at the antimeridian."""

    degrees: float

    def __post_init__(self) -> None:
        cols_per_hemisphere = round(180 / self.degrees)
        if cols_per_hemisphere < 2 or not math.isclose(
            cols_per_hemisphere * self.degrees, 180
        ):
            raise ValueError(
                f"cell_degrees must divide 180 into equal parts; got {self.degrees}"
            )

    def wrapped(self, col: Column) -> Column:
        cols_per_hemisphere = round(180 / self.degrees)
        return (
            F.pmod(col + cols_per_hemisphere, 2 * cols_per_hemisphere)
            - cols_per_hemisphere
        )

    def stepped(self, cells: DataFrame, steps: list[list[int]]) -> DataFrame:
        """Replicate each row once per offset in `steps`, shifting `row` and `col` by that offset."""
        shifted_indexes = {
            "row": F.expr("row + step[0]"),
            "col": self.wrapped(F.expr("col + step[1]")),
        }
        steps_sql = ", ".join(f"array({north}, {east})" for north, east in steps)
        return cells.withColumn(
            "step", F.expr(f"explode(array({steps_sql}))")
        ).withColumns(shifted_indexes)


def interpolate_surface(
    readings: DataFrame,
    stations: DataFrame,
    model_path: str,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Fit and save the variogram, then estimate unmeasured cells in or next to measured regions.

    Each row has the cell's south-west corner, the `day`, the median `estimate` at the cell centre,
    and the `low` and `high` bounds of the 90% prediction interval.
    """
    grid = _Grid(cell_degrees)
    station_cells = station_positions(stations).select(
        "location_id",
        grid_index("latitude", cell_degrees).alias("row"),
        grid.wrapped(grid_index("longitude", cell_degrees)).alias("col"),
        *[
            coordinate.alias(axis)
            for axis, coordinate in cartesian_coordinates().items()
        ],
    )
    log_blocks = compute_daily_mean_blocks(readings).withColumn(
        "days", build_slot_array("float(ln(days[{slot}]))")
    )
    levels = materialize(log_blocks.join(station_cells, "location_id"))
    cells = materialize(_cell_means(levels))
    regions = checkpoint(cells.groupBy(_region(), "block").agg(*slot_totals()))
    network_mean_agg = build_slot_array(
        "try_divide(sum(totals[{slot}]), sum(counts[{slot}]))"
    ).alias("network")
    network_means = F.broadcast(regions.groupBy("block").agg(network_mean_agg))

    variogram = _fit_variogram(levels, regions.join(network_means, "block"), grid)
    if not variogram.fitted:
        _LOG.warning(
            "%s: too few neighbouring stations to learn from; saving a prior",
            model_path,
        )
    Folder(readings.sparkSession, model_path).write_json(
        "variogram.json", asdict(variogram)
    )
    targets = _build_neighbourhoods(cells, regions, grid).join(network_means, "block")
    return explode_to_days(
        krige(_with_background(targets, variogram), variogram), "level"
    ).selectExpr(
        "cell_lat",
        "cell_lon",
        "day",
        "exp(level) AS estimate",
        f"exp(level - errors[slot] * {_Z_SCORE_90}) AS low",
        f"exp(level + errors[slot] * {_Z_SCORE_90}) AS high",
    )


def _region() -> Column:
    corner = [
        F.col(index) - F.pmod(index, F.lit(_REGION_CELLS)) for index in ("row", "col")
    ]
    return F.array(*corner).alias("region")


def _cell_means(levels: DataFrame) -> DataFrame:
    """Compute the mean log level and station centroid for each cell and block.

    Each station's long-term offset from the network mean is separated from its daily anomaly. Cell
    means include every station's offset, so an outage at the most polluted one does not bias them.
    """
    network_means = levels.groupBy("block").agg(
        build_slot_array("avg(days[{slot}])").alias("network")
    )
    station_offsets = checkpoint(
        explode_to_days(levels.join(F.broadcast(network_means), "block"), "level")
        .groupBy("location_id", "row", "col", *AXES)
        .agg(F.expr("avg(level - network[slot]) AS offset"))
    )
    cell_offsets = station_offsets.groupBy("row", "col").agg(
        *[F.avg(n).alias(n) for n in (*AXES, "offset")]
    )
    with_offsets = balanced_join(
        levels, station_offsets.select("location_id", "offset"), ["location_id"]
    )
    num_partitions = estimate_task_count(levels, BLOCK_DAYS)
    # If one task per core is enough, skip repartitioning to allow map-side partial aggregation.
    if num_partitions > levels.sparkSession.sparkContext.defaultParallelism:
        with_offsets = with_offsets.repartition(num_partitions, "row", "col", "block")
    return (
        with_offsets.groupBy("row", "col", "block")
        .agg(build_slot_array("avg(days[{slot}] - offset)").alias("days"))
        .join(cell_offsets, ["row", "col"])
        .withColumn("days", build_slot_array("float(days[{slot}] + offset)"))
        .drop("offset")
    )


def _build_neighbourhoods(
    cells: DataFrame, regions: DataFrame, grid: _Grid
) -> DataFrame:
    """Collect coordinates, `own` levels, neighbours (`around`) and region totals per cell and block."""
    neighbourhood_offsets = [
        [north, east] for north in (-1, 0, 1) for east in (-1, 0, 1)
    ]
    region_offsets = [
        [north, east] for north in range(_REGION_CELLS) for east in range(_REGION_CELLS)
    ]
    corners = regions.selectExpr("region[0] AS row", "region[1] AS col", "block")
    is_centre_cell = F.expr("step = array(0, 0)")
    num_partitions = max(
        estimate_task_count(cells, len(neighbourhood_offsets) * _BLOCK_WEIGHT),
        estimate_task_count(regions, len(region_offsets)),
    )
    # Repartition before exploding, or one task would buffer the exploded rows of a whole split.
    cells, corners = (
        df.repartition(num_partitions, _region(), "block") for df in (cells, corners)
    )
    return (
        grid.stepped(cells, neighbourhood_offsets)
        .unionByName(
            grid.stepped(corners, region_offsets).drop("step"), allowMissingColumns=True
        )
        .withColumn("region", _region())
        # Regions have a fixed number of cells, which bounds skew. The join reuses this shuffle.
        .repartition(num_partitions, "region", "block")
        .groupBy("region", "block", "row", "col")
        .agg(
            F.first(F.when(is_centre_cell, F.col("days")), ignorenulls=True).alias(
                "own"
            ),
            F.collect_list(F.when(~is_centre_cell, F.struct(*AXES, "days"))).alias(
                "around"
            ),
        )
        .join(regions, ["region", "block"], "left")
        .withColumns(
            {
                "own": F.coalesce("own", build_slot_array("float(NULL)")),
                "cell_lat": F.col("row") * grid.degrees,
                "cell_lon": F.col("col") * grid.degrees,
                "latitude": (F.col("row") + 0.5) * grid.degrees,
                "longitude": (F.col("col") + 0.5) * grid.degrees,
            }
        )
        .filter("abs(latitude) <= 90")
    )


def _with_background(cells: DataFrame, variogram: Variogram) -> DataFrame:
    """Add the regional mean, shrunk towards the network mean, and its effective cell count."""
    prior_weight = (variogram.nugget + variogram.sill) / variogram.regional
    weighted_sum_sql = (
        f"coalesce(totals[{{slot}}], 0) + {prior_weight}D * network[{{slot}}]"
    )
    shrunk_mean = build_slot_array(
        f"({weighted_sum_sql}) / (coalesce(counts[{{slot}}], 0) + {prior_weight}D)"
    )
    effective_count = F.coalesce(F.array_max("counts"), F.lit(0)) + prior_weight
    return cells.withColumns(
        {"region_days": shrunk_mean, "region_cells": effective_count}
    )


def _station_pairs(levels: DataFrame, grid: _Grid) -> DataFrame:
    """Sample station pairs (`one`, `other`) per block, covering every station in each cell pair.

    A cell's stations are ranked by a hash that varies per block. Each is paired with the next in
    its cell and with the same rank in each paired cell, cycling through the smaller cell. This
    covers short distances while keeping the pair count linear in the number of stations. `weight`
    sums to 1 per cell pair, since estimates are per cell and dense cities must not dominate the fit.

    A cell's pairs are co-located and reference few pages, so repeated station data compresses well.
    """
    cell_keys = ["row", "col", "block"]
    num_partitions = estimate_task_count(
        levels, len(_CELL_PAIR_OFFSETS) * _BLOCK_WEIGHT
    )
    sort_keys = [
        "block",
        _region(),
        "row",
        "col",
        F.xxhash64("location_id", "block"),
        "location_id",
    ]
    numbered_stations = sort_with_row_number(
        levels, sort_keys, "bigint", estimate_task_count(levels, _BLOCK_WEIGHT)
    )
    position_range = F.expr("struct(min(position) AS head, count(*) AS length) AS line")
    cell_ranges = materialize(numbered_stations.groupBy(*cell_keys).agg(position_range))
    inverse_offsets = [[-north, -east] for north, east in _CELL_PAIR_OFFSETS]
    paired_ranges = grid.stepped(
        cell_ranges.withColumnRenamed("line", "facing"), inverse_offsets
    )
    pairs = (
        cell_ranges.repartition(num_partitions, *cell_keys)
        .join(
            paired_ranges.repartition(num_partitions, *cell_keys).hint("merge"),
            cell_keys,
        )
        .withColumn("shift", F.expr("int(step = array(0, 0))"))
        .withColumn("pairs", F.expr("greatest(line.length, facing.length) - shift"))
        .filter("pairs > 0")
        .withColumn("rank", F.expr("explode(sequence(0, pairs - 1))"))
        .selectExpr(
            "block",
            "1 / pairs AS weight",
            "line.head + rank % line.length AS one_at",
            "facing.head + (rank + shift) % facing.length AS other_at",
        )
    )
    pages = (
        numbered_stations.withColumn("page", _page_index("position"))
        .repartition(num_partitions, "page")
        .groupBy("page")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", *AXES, "days"))).alias(
                "stations"
            )
        )
    )
    for side in ("one", "other"):
        keyed_pairs = pairs.withColumn("page", _page_index(f"{side}_at"))
        station = F.expr(f"stations[({side}_at - 1) % {_PAGE_STATIONS}]")
        joined = salted_join(keyed_pairs, pages, ["page"], tasks=num_partitions)
        pairs = joined.withColumn(side, station).drop("page", "stations")
    return pairs.select("block", "weight", "one", "other")


def _page_index(position: str) -> Column:
    return F.expr(f"({position} - 1) DIV {_PAGE_STATIONS}")


def _fit_variogram(levels: DataFrame, regions: DataFrame, grid: _Grid) -> Variogram:
    """Fit the variogram to the same-day semivariances of station pairs, binned by distance."""
    squared_distance_sql = " + ".join(
        f"pow(one.{axis} - other.{axis}, 2)" for axis in AXES
    )
    pairs = _station_pairs(levels, grid).selectExpr(
        "block",
        "weight",
        f"sqrt({squared_distance_sql}) AS km",
        "one.days",
        "other.days AS others",
    )
    weighted_means = [
        F.expr(f"sum(weight * {name}) / sum(weight)") for name in ("km", "semivariance")
    ]
    lag_bins = (
        explode_to_days(pairs, "level")
        .selectExpr("km", "weight", "pow(level - others[slot], 2) / 2 AS semivariance")
        .filter("semivariance IS NOT NULL")
        .groupBy(F.floor(F.col("km") / _LAG_KM))
        .agg(*weighted_means, F.sum("weight"))
        .collect()
    )
    if len(lag_bins) < 3:
        return Variogram()
    _, distance_km, semivariance, weight = np.array(sorted(lag_bins), dtype=float).T

    def fit_for_range(range_km: float) -> tuple[float, float, float, float]:
        design_matrix = np.column_stack(
            [np.ones_like(distance_km), -np.expm1(-distance_km / range_km)]
        )
        coefficients = np.linalg.lstsq(
            design_matrix * weight[:, None] ** 0.5, semivariance * weight**0.5
        )[0]
        coefficients = coefficients.clip(_MIN_VARIANCE)
        return (
            weight @ (design_matrix @ coefficients - semivariance) ** 2,
            *coefficients.tolist(),
            range_km,
        )

    _, nugget, sill, range_km = min(map(fit_for_range, _RANGES_KM.tolist()))
    sampling_variance_sql = f"{nugget + sill}D / counts[slot]"
    excess_variance_sql = (
        f"pow(total / counts[slot] - network[slot], 2) - {sampling_variance_sql}"
    )
    region_days = explode_to_days(regions.withColumnRenamed("totals", "days"), "total")
    regional_variance = region_days.agg(F.avg(F.expr(excess_variance_sql))).first()[0]
    return Variogram(
        nugget, sill, range_km, max(regional_variance, _MIN_VARIANCE), fitted=True
    )


def krige(cells: DataFrame, variogram: Variogram) -> DataFrame:
    """Estimate log levels (`days`) and standard errors (`errors`) for each cell's unmeasured days.

    Kriging weights depend on which observations are present, not on their values, so days in a
    block with the same missing-data pattern reuse one solution.
    """
    sill = variogram.sill
    variance = variogram.nugget + variogram.sill
    range_km = variogram.range_km
    key_columns = ["cell_lat", "cell_lon", "block"]
    num_sources = _RING_CELLS + 1

    def covariance(offsets: np.ndarray) -> np.ndarray:
        return sill * np.exp(-np.linalg.norm(offsets, axis=-1) / range_km)

    def solve_weights(
        offsets: np.ndarray, region_cells: np.ndarray, observed: np.ndarray
    ) -> tuple:
        """Return the neighbour and region weights (0 if not `observed`) and the standard error."""
        has_neighbour = observed[:, :_RING_CELLS]
        system = np.zeros((len(observed), num_sources + 1, num_sources + 1))
        pairwise_cov = covariance(offsets[:, :, None] - offsets[:, None, :])
        system[:, :_RING_CELLS, :_RING_CELLS] = (
            pairwise_cov * has_neighbour[:, :, None] * has_neighbour[:, None, :]
        )
        system[:, range(_RING_CELLS), range(_RING_CELLS)] = variance
        system[:, _RING_CELLS, _RING_CELLS] = variance / region_cells
        system[:, :-1, -1] = system[:, -1, :-1] = observed
        rhs = np.zeros(system.shape[:2])
        rhs[:, :_RING_CELLS], rhs[:, -1] = covariance(offsets) * has_neighbour, 1
        weights = np.linalg.solve(system, rhs[..., None])[..., 0]
        return weights[:, :-1], np.sqrt(variance - (weights * rhs).sum(axis=1))

    def to_day_matrix(days: pa.ListArray) -> np.ndarray:
        return days.flatten().to_numpy(zero_copy_only=False).reshape(-1, BLOCK_DAYS)

    def to_padded_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return padded offsets by (target, neighbour) and levels by (target day, source)."""
        *coordinates, days = batch["around"].flatten().flatten()
        has_neighbour = (
            np.arange(_RING_CELLS) < batch["around"].value_lengths().to_numpy()[:, None]
        )
        offsets = np.zeros((len(batch), _RING_CELLS, len(AXES)))
        offsets[has_neighbour] = np.column_stack(coordinates)
        offsets -= np.column_stack([batch[axis] for axis in AXES])[:, None]
        levels = np.full((len(batch), num_sources, BLOCK_DAYS), np.nan)
        levels[:, :_RING_CELLS][has_neighbour], levels[:, _RING_CELLS] = to_day_matrix(
            days
        ), to_day_matrix(batch["region_days"])
        return offsets, levels.transpose(0, 2, 1).reshape(-1, num_sources)

    def krige_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, levels = to_padded_arrays(batch)
            observed = ~np.isnan(levels)
            skip_mask = (
                ~observed[:, _RING_CELLS]
                | ~np.isnan(to_day_matrix(batch["own"])).ravel()
            )
            observed[skip_mask] = np.arange(num_sources) == _RING_CELLS
            target_idx = np.arange(len(levels)) // BLOCK_DAYS
            pattern_keys = (target_idx << num_sources) + observed @ (
                1 << np.arange(num_sources)
            )
            _, unique_idx, inverse_idx = np.unique(
                pattern_keys, return_index=True, return_inverse=True
            )
            region_cells = batch["region_cells"].to_numpy()[target_idx[unique_idx]]
            weights, errors = solve_weights(
                offsets[target_idx[unique_idx]], region_cells, observed[unique_idx]
            )
            estimates = {
                "days": np.nansum(weights[inverse_idx] * levels, axis=1),
                "errors": errors[inverse_idx],
            }
            list_offsets = np.arange(0, len(levels) + 1, BLOCK_DAYS, dtype=np.int32)
            result = batch.select(key_columns)
            for name, values in estimates.items():
                slots = pa.ListArray.from_arrays(
                    list_offsets, pa.array(values, mask=skip_mask)
                )
                result = result.append_column(name, slots)
            yield result

    estimate_columns = [
        F.lit(None).cast("array<double>").alias(name) for name in ("days", "errors")
    ]
    input_columns = [
        *key_columns,
        *AXES,
        "own",
        "around",
        "region_days",
        "region_cells",
    ]
    targets = cells.withColumns(cartesian_coordinates()).select(*input_columns)
    return targets.mapInArrow(
        krige_batches, cells.select(*key_columns, *estimate_columns).schema
    )
