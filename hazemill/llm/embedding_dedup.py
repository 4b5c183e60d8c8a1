"""Find near-duplicate embeddings with an exact similarity join over subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If their
coordinates are split into m blocks, then by the pigeonhole principle at least one block contributes
at most 1/m of that distance. A range join on each block with that distance budget therefore misses
no pair. Vectors are first rotated to spread the variance, making all blocks equally selective.

Each block's subspace is partitioned into grid cells. A vector is assigned to its home cell and
replicated (flagged as `visitor`) to every higher-numbered cell in range. A candidate pair is
verified only in the first block where it is in range, which deduplicates candidates without
materializing them. Coordinates are quantized to integers, so all tasks agree on that block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    split_batches,
    concat_ranges,
    get_bytes_and_offsets,
)
from hazemill.llm.copies import content_digest, join_digest_groups
from hazemill.llm.links import (
    LinkFinder,
    find_oversized_groups,
    build_distinct_nodes,
    assign_node_clusters,
    count_clique_links,
    tally_links,
)
from hazemill.llm.tables import bounded_sample
from hazemill.llm.words import deterministic_random
from hazemill.scratch import materialize
from hazemill.validation import require_between, require_columns

# Norm of a rotated vector, chosen so that float32 represents every squared distance exactly.
_QUANTIZATION_SCALE = 1900
_ROTATION_PASSES = 2

_MIN_SPLITS = 2
_CELLS_PER_PART = 4
_MAX_BATCH_BYTES = 1 << 20

# Sample size for detecting dense regions, and the minimum number of sampled vectors per region.
_CROWD_SAMPLE, _LEAST_CROWD = 1024, 8

_CELL_KEYS = ["dims", "block", "cell"]
_CELL_ASSIGNMENTS_SCHEMA = (
    "node long, copies long, dims int, vector binary, clique long, "
    "visits array<struct<block: int, cell: long, visitor: boolean>>"
)


class _GridLayout(NamedTuple):
    """Each block's split points per axis, and the dense region centres, for one dimensionality."""

    grids: list[list[np.ndarray]]
    centres: np.ndarray


@dataclass(frozen=True)
class _VectorSpace:
    """Normalizes serialized vectors and projects them to quantized points in each block."""

    threshold: float
    blocks: int
    number_type: str

    def units(self, vectors: pa.Array) -> np.ndarray:
        values = (
            get_bytes_and_offsets(vectors)[0]
            .view(self.number_type)
            .reshape(len(vectors), -1)
        )
        values = np.ldexp(
            values.astype(float), -np.frexp(np.abs(values).max(axis=1))[1][:, None]
        )
        return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))

    def points(self, units: np.ndarray) -> np.ndarray:
        """Apply randomized Hadamard transforms and quantize. Returns shape (block, vector, axis)."""
        padded_dims = self._padded(units.shape[1])
        coords = np.zeros((padded_dims, len(units)))
        coords[: units.shape[1]] = units.T
        for random_bits in deterministic_random(_ROTATION_PASSES * padded_dims).reshape(
            -1, padded_dims, 1
        ):
            coords *= np.where(random_bits & 1, 1, -1) / math.sqrt(padded_dims)
            for level in range(padded_dims.bit_length() - 1):
                first, second = coords.reshape(1 << level, 2, -1).swapaxes(0, 1)
                first[:], second[:] = first + second, first - second
        blocks = np.rint(coords * _QUANTIZATION_SCALE).reshape(
            self.blocks, -1, len(units)
        )
        return blocks.swapaxes(1, 2).astype(np.float32, order="C")

    def budget(self, dims: int) -> int:
        """Return the squared distance budget per block, allowing for worst-case rounding error."""
        radius = _QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold) + math.sqrt(
            self._padded(dims)
        )
        return math.ceil(radius**2 / self.blocks) + 1

    def _padded(self, dims: int) -> int:
        return max(self.blocks, 1 << (dims - 1).bit_length())


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    blocks: int = 8,
    part_values: int = 1 << 21,
    sample_size: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`. Each
    connected component is identified by its smallest id, and rows with that id are marked `kept`. A
    task holds two partitions of a cell, of about `part_values` values each. Up to `sample_size`
    vectors are sampled to choose cell boundaries and detect dense regions, which affects
    performance but not the result.

    Vectors that are null, empty or zero, or contain null or non-finite values, have no links, and
    vectors of different dimensions are never linked. Duplicate rows are linked to each other. A
    null id never identifies a component and is never kept. Empty input returns no rows, and extra
    columns are ignored.
    """
    require_columns(embeddings, ["vec_id", "embedding"])
    require_between("part_values", part_values, 1, 1 << 26)
    require_between("sample_size", sample_size, 1, 100_000)
    if not 0 < threshold <= 1 or blocks < 1 or blocks & (blocks - 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and blocks a power of two"
        )
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    space = _VectorSpace(threshold, blocks, "<f4" if is_float32 else "<f8")
    input_df = embeddings.select("vec_id", F.col("embedding").cast("array<double>"))
    serialized_df = input_df.mapInArrow(
        partial(_serialize_vectors, space),
        f"vec_id {input_df.dtypes[0][1]}, dims int, vector binary",
    )
    hashed_df = materialize(
        serialized_df.withColumn("digest", content_digest(F.col("vector")))
    )
    nodes_df, num_nodes = build_distinct_nodes(
        hashed_df.filter("digest IS NOT NULL"), "vec_id", "dims", "vector"
    )

    sample = bounded_sample(
        nodes_df.select("dims", "vector"), sample_size, num_nodes
    ).toArrow()
    layouts = _fit_layouts(
        space, sample, num_nodes / max(len(sample), 1) * _CELLS_PER_PART / part_values
    )
    vectors_df = nodes_df.select("node", "copies", "dims", "vector")
    assignments_df = materialize(
        vectors_df.mapInArrow(
            partial(_assign_cells, space, layouts), _CELL_ASSIGNMENTS_SCHEMA
        )
    )
    members_df = assignments_df.select(
        *vectors_df.columns, "clique", F.inline("visits")
    )
    oversized_cells, _ = find_oversized_groups(
        members_df, _CELL_KEYS, F.col("dims") / part_values
    )
    link_counts_df = tally_links(
        members_df,
        _CELL_KEYS,
        oversized_cells,
        partial(_range_finder, space),
        order=["visitor"],
    )
    if any(len(layout.centres) for layout in layouts.values()):
        link_counts_df = link_counts_df.union(count_clique_links(assignments_df))

    clustered_df = join_digest_groups(
        hashed_df.select("vec_id", "digest"),
        "vec_id",
        assign_node_clusters(nodes_df, link_counts_df),
    )
    return clustered_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_id, vec_id) AS component_id",
    ).withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def _serialize_vectors(
    space: _VectorSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize valid vectors to bytes and replace invalid ones with null."""
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        nonzero_counts, nonfinite_counts = (
            np.bincount(parent_indices(dims), mask, len(dims))
            for mask in (values != 0, ~np.isfinite(values))
        )
        vectors = to_binary_array(
            values.astype(space.number_type), lengths_to_offsets(dims)
        )
        vectors = pc.if_else(
            (nonzero_counts > 0) & (nonfinite_counts == 0), vectors, None
        )
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "dims": dims, "vector": vectors}
        )


def _group_by_dimension(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for dims in pc.unique(rows["dims"]).to_pylist():
        yield dims, rows.filter(pc.equal(rows["dims"], dims))


def _fit_layouts(
    space: _VectorSpace, sample: pa.Table, cells_per_value: float
) -> dict[int, _GridLayout]:
    """Fit a layout per sampled dimensionality. Grids ignore cliques, which no split could separate."""
    layouts = {}
    for batch in sample.combine_chunks().to_batches():
        for dims, rows in _group_by_dimension(batch):
            units = space.units(rows["vector"])
            centres = _find_dense_centres(units[:_CROWD_SAMPLE], space.threshold)
            non_clique_units = units[
                _assign_cliques(units, centres, space.threshold).is_null()
            ]
            target_cells = non_clique_units.size * cells_per_value
            grids = (
                [
                    _build_grid(points, target_cells)
                    for points in space.points(non_clique_units)
                ]
                if target_cells
                else []
            )
            layouts[dims] = _GridLayout(grids, centres)
    return layouts


def _build_grid(points: np.ndarray, target_cells: float) -> list[np.ndarray]:
    """Split a block's axes at their quantiles, round-robin, into at least `target_cells` cells."""
    num_splits = max(_MIN_SPLITS, math.ceil(math.log2(target_cells)))
    bins_per_axis = 1 << np.bincount(np.arange(num_splits) % points.shape[1])
    return [
        np.quantile(coords, np.arange(1, n) / n)
        for coords, n in zip(points.T, bins_per_axis)
    ]


def _find_dense_centres(units: np.ndarray, threshold: float) -> np.ndarray:
    adjacency = units @ units.T >= threshold
    centres = []
    while (
        neighbours := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _LEAST_CROWD:
        centre = units[neighbours].sum(axis=0)
        centres.append(centre / np.linalg.norm(centre))
        adjacency[:, neighbours] = False
    return np.reshape(centres, (-1, units.shape[1]))


def _assign_cliques(
    units: np.ndarray, centres: np.ndarray, threshold: float
) -> pa.Array:
    """Return each vector's clique id, or null if no centre is within half the threshold angle."""
    near_centre = units @ centres.T > math.sqrt((1 + threshold) / 2) + 1e-9
    centre_ids = (near_centre * np.arange(1, len(centres) + 1)).max(axis=1, initial=0)
    return pa.array(units.shape[1] * _CROWD_SAMPLE + centre_ids, mask=centre_ids == 0)


def _assign_cells(
    space: _VectorSpace,
    layouts: dict[int, _GridLayout],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES, "vector"):
        for dims, rows in _group_by_dimension(batch):
            grids, centres = layouts.get(dims, _GridLayout([], np.empty((0, dims))))
            units = space.units(rows["vector"])
            blocks = zip_longest(space.points(units), grids, fillvalue=[])
            nearby_cells = [
                _find_nearby_cells(points, grid, space.budget(dims))
                for points, grid in blocks
            ]
            point_ids, cell_ids, is_replica = map(np.concatenate, zip(*nearby_cells))
            block_ids = parent_indices(
                np.array([len(cells) for _, cells, _ in nearby_cells])
            ).astype(np.int32)
            assignments = pa.record_batch(
                {"block": block_ids, "cell": cell_ids, "visitor": is_replica}
            )
            sorted_assignments = assignments.take(
                np.argsort(point_ids)
            ).to_struct_array()
            rows = rows.append_column(
                "clique", _assign_cliques(units, centres, space.threshold)
            )
            yield rows.append_column(
                "visits",
                to_list_array(
                    sorted_assignments, lengths_to_offsets(np.bincount(point_ids))
                ),
            )


def _find_nearby_cells(
    points: np.ndarray, grid: list[np.ndarray], budget: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each point to its home cell and every higher-numbered cell within the distance budget.

    Returns parallel arrays of point ids, cell ids and replica flags.
    """
    point_ids = np.arange(len(points))
    home_cells = np.zeros_like(point_ids)
    cell_ids = np.zeros_like(point_ids)
    remaining_budget = np.full(len(point_ids), budget + 1.0)
    for coords, splits in zip(points.T.astype(float), grid):
        home_cells = home_cells * (len(splits) + 1) + np.searchsorted(splits, coords)
        radius = np.sqrt(remaining_budget.clip(0))
        first_bin, last_bin = (
            np.searchsorted(splits, coords[point_ids] + sign * radius)
            for sign in (-1, 1)
        )
        parents = parent_indices(last_bin - first_bin + 1)
        bins = concat_ranges(first_bin, last_bin - first_bin + 1)
        point_ids, cell_ids = (
            point_ids[parents],
            cell_ids[parents] * (len(splits) + 1) + bins,
        )
        bin_edges = np.concatenate([[-np.inf], splits, [np.inf]])
        nearest = coords[point_ids].clip(bin_edges[bins], bin_edges[bins + 1])
        remaining_budget = remaining_budget[parents] - np.square(
            coords[point_ids] - nearest
        )
    keep_mask = cell_ids >= home_cells[point_ids]
    return (
        point_ids[keep_mask],
        cell_ids[keep_mask],
        (cell_ids > home_cells[point_ids])[keep_mask],
    )


def _range_finder(space: _VectorSpace, tile: pa.RecordBatch) -> LinkFinder:
    units = space.units(tile["vector"])
    points = space.points(units)
    budget = space.budget(units.shape[1])
    squared_norms = np.square(points).sum(axis=2)
    current_block = tile["block"][0].as_py()
    is_replica = tile["visitor"].to_numpy(zero_copy_only=False)

    def in_range(
        block: int, left: slice | np.ndarray, right: slice | np.ndarray
    ) -> np.ndarray:
        partial_distances = (-2 * points[block, left]) @ points[block, right].T
        partial_distances += squared_norms[block, right]
        return partial_distances <= budget - squared_norms[block, left, None]

    def find_links(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        if is_replica[left].all() and is_replica[right].all():
            return np.arange(0), np.arange(0)
        candidates = in_range(current_block, left, right)
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        left_indices = left.start + rows
        right_indices = right.start + columns
        candidates = candidates[rows][:, columns] & ~(
            is_replica[left_indices, None] & is_replica[right_indices]
        )
        candidates &= units[left_indices] @ units[right_indices].T >= space.threshold
        for block in range(current_block):
            if candidates.any():
                candidates &= ~in_range(block, left_indices, right_indices)
        match_rows, match_columns = np.nonzero(candidates)
        return rows[match_rows], columns[match_columns]

    return find_links
