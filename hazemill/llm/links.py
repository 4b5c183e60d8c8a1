"""Final stages of a similarity join: verify candidate pairs in tiles and assign clusters.

Identical values are collapsed into one node. Links are aggregated within the task that finds them,
which emits only each node's link count and the root of its local component. The output per tile is
therefore linear rather than quadratic in the number of near-duplicates.

A member may belong to a `clique`: a set of nodes close enough to a common centre that every pair
must be linked. These links are counted without pairwise comparison, so a clique has linear cost.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.arrays import iter_sorted_groups
from hazemill.llm.copies import group_by_digest
from hazemill.operators.components import connected_components
from hazemill.operators.skew import balanced_join
from hazemill.scratch import materialize, materialize_with_count

# Returns the links between two slices of a tile's rows, as indices relative to each slice.
LinkFinder = Callable[[slice, slice], tuple[np.ndarray, np.ndarray]]

_ROWS_PER_CHUNK = 1024
_TILES_PER_BATCH = 256


def build_distinct_nodes(
    df: DataFrame, key: str, *shared_cols: str
) -> tuple[DataFrame, int]:
    """Materialize one `node` per `digest` and return the nodes with their count.

    Each node has its row count as `copies`, its smallest key as `first_id`, and `shared_cols`.
    """
    groups = group_by_digest(
        df,
        key,
        F.count("*").alias("copies"),
        F.min(key).alias("first_id"),
        *[F.first(name).alias(name) for name in shared_cols],
    )
    return materialize_with_count(
        groups.withColumn("node", F.monotonically_increasing_id())
    )


def find_oversized_groups(
    members: DataFrame, keys: Sequence[str], load: Column
) -> tuple[DataFrame, int]:
    """Return the groups that are too large for one task, and their count.

    `load` is the fraction of a part that each member occupies. A group's largest clique,
    `main_clique`, is split into `clique_parts` parts, and the remaining members into `parts` parts.
    """
    clique_load_expr = "if(clique IS NULL, NULL, load)"
    return materialize_with_count(
        members.groupBy(*keys, "clique")
        .agg(F.sum(F.least(load, F.lit(1))).alias("load"))
        .groupBy(*keys)
        .agg(
            F.expr(f"max_by(clique, {clique_load_expr}) AS main_clique"),
            F.expr(f"coalesce(max({clique_load_expr}), 0) AS clique_load"),
            F.sum("load").alias("load"),
        )
        .filter("load > 1")
        .selectExpr(
            *keys,
            "main_clique",
            "ceil(clique_load) AS clique_parts",
            "ceil(load - clique_load) AS parts",
        )
    )


def tally_links(
    members: DataFrame,
    keys: Sequence[str],
    crowds: DataFrame,
    finder_for: Callable[[pa.RecordBatch], LinkFinder],
    order: Sequence[str] = (),
) -> DataFrame:
    """Verify each group's candidates and return `node`, `root` and `links` per linked node and tile.

    For the oversized groups listed in `crowds`, each pair of parts forms a tile, unless both belong
    to the main clique. Every other group is a single tile. Each pair of members is counted at most
    once, and rows within a part are sorted by `order`.
    """
    tile_keys = [*keys, "low", "high"]
    part_expr = """if(clique = main_clique,
        parts + pmod(xxhash64(node), clique_parts), pmod(xxhash64(node), parts))"""
    target_parts_expr = (
        "sequence(0, parts - 1 + if(clique = main_clique, 0, clique_parts))"
    )

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for tile in iter_sorted_groups(batches, tile_keys):
            if tile.num_rows > 1:
                buffer.append(_count_tile_links(tile, finder_for(tile)))
            if buffer and (
                len(buffer) == _TILES_PER_BATCH or tile.num_rows > _ROWS_PER_CHUNK
            ):
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        balanced_join(members, crowds, keys, "left")
        .fillna({"parts": 1, "clique_parts": 0})
        .filter("parts > 0")
        .select(
            *members.columns,
            F.expr(part_expr).alias("part"),
            F.explode(F.expr(target_parts_expr)).alias("to"),
        )
        .withColumns({"low": F.least("part", "to"), "high": F.greatest("part", "to")})
        .drop("to")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "part", *order)
        .mapInArrow(count_partition_links, "node long, root long, links long")
    )


def count_clique_links(members: DataFrame) -> DataFrame:
    """Count the links within cliques, which `tally_links` skips. Each node must appear only once."""
    members = members.filter("clique IS NOT NULL").select("node", "copies", "clique")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    linked_members = balanced_join(members, cliques, ["clique"]).filter("n > copies")
    return linked_members.selectExpr("node", "root", "n - copies AS links")


def assign_node_clusters(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each node's `component`, `class_id` (the component's smallest ID) and per-row `n_links`."""
    link_counts, num_rows = materialize_with_count(link_counts)
    components = connected_components(
        link_counts.selectExpr("node", "root AS other_node"), num_rows
    )
    linked = (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    nodes = materialize(
        nodes.join(linked, "node", "left").selectExpr(
            "digest",
            "salts",
            "first_id",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    clusters = (
        nodes.filter("n_links > 0")
        .groupBy("component")
        .agg(F.min("first_id").alias("least"))
    )
    return balanced_join(nodes, clusters, ["component"], "left").selectExpr(
        "digest",
        "salts",
        "component",
        "coalesce(least, first_id) AS class_id",
        "n_links",
    )


def _count_tile_links(tile: pa.RecordBatch, find_links: LinkFinder) -> pa.RecordBatch:
    nodes, copies, part_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    clique_ids = tile["clique"].fill_null(-1).to_numpy()
    low_end = np.searchsorted(part_ids, tile["low"][0].as_py(), "right")
    high_start = np.searchsorted(part_ids, tile["high"][0].as_py())
    link_counts = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for left_start in range(0, low_end, _ROWS_PER_CHUNK):
        for right_start in range(
            max(left_start, high_start), len(nodes), _ROWS_PER_CHUNK
        ):
            left_rows = slice(left_start, min(left_start + _ROWS_PER_CHUNK, low_end))
            edges = np.array(
                find_links(left_rows, slice(right_start, right_start + _ROWS_PER_CHUNK))
            ) + [[left_start], [right_start]]
            left_clique, right_clique = clique_ids[edges]
            edges = edges[
                :,
                (edges[0] < edges[1])
                & ((left_clique != right_clique) | (left_clique < 0)),
            ]
            if edges.size:
                link_counts += np.bincount(
                    edges.ravel(), copies[edges[::-1].ravel()], len(nodes)
                )
                roots = _union_roots(roots, edges)
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "root": nodes[roots[is_linked]],
            "links": link_counts[is_linked].astype(int),
        }
    )


def _union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the endpoints of each edge using union-find and return the updated roots."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
