"""Connected components of a graph of any size and diameter, by iterative contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators.skew import balanced_join
from hazemill.scratch import materialize, materialize_with_count

# Session config key and default: the maximum number of edges a task holds in memory at once.
LINKS_PER_TASK = ("spark.hazemill.linksPerTask", "1000000")


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `component` ID of each row's `node`. An isolated node is its own component."""
    return _relabel_components(
        nodes.withColumn("component", F.col("node")), connected_components(edges)
    )


def connected_components(edges: DataFrame, edge_count: float = math.inf) -> DataFrame:
    """Return every `node` in `edges` with its `component`, identified by a representative node.

    `edges` holds undirected pairs of 64-bit `node` and `other_node` IDs. Each iteration contracts
    the components within each partition and passes only the edges between them to the next one.
    If `edges` is partitioned to co-locate neighbours, the first iteration does most of the work.
    For materialized edges, pass their count or an upper bound as `edge_count`, so that a small
    graph can skip straight to the final iteration.
    """
    max_edges = int(edges.sparkSession.conf.get(*LINKS_PER_TASK))
    edges = edges.select("node", "other_node")
    levels = []
    while edge_count > max_edges:
        if levels:
            edges = edges.repartitionByRange(
                math.ceil(edge_count / max_edges), "node", "other_node"
            )
        local_roots = materialize(_find_local_components(edges, max_edges, len(levels)))
        parents = materialize(
            local_roots.groupBy("node").agg(
                F.min_by("root", "priority").alias("component")
            )
        )
        levels.append(parents)
        edges, edge_count = materialize_with_count(
            _contract_edges(local_roots, parents)
        )
    if edge_count or not levels:
        local_roots = _find_local_components(edges.coalesce(1), max_edges, len(levels))
        levels.append(materialize(local_roots.selectExpr("node", "root AS component")))

    labels = levels.pop()
    while levels:
        labels = materialize(_relabel_components(levels.pop(), labels))
    return labels


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each `component` through `labels`, leaving unmatched values unchanged."""
    mapping = labels.select(
        F.col("node").alias("component"), F.col("component").alias("_into")
    )
    return (
        balanced_join(df, mapping, ["component"], "left")
        .withColumn("component", F.coalesce("_into", "component"))
        .select(*df.columns)
    )


def _contract_edges(local_roots: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its parent, dropping self-loops and duplicate edges."""
    root_parents = parents.select(
        F.col("node").alias("root"), F.col("component").alias("other")
    )
    edges = balanced_join(
        local_roots.select("node", "root").filter("node <> root"),
        root_parents,
        ["root"],
    )
    return (
        edges.join(parents, "node")
        .filter("component <> other")
        .selectExpr(
            "least(component, other) AS node",
            "greatest(component, other) AS other_node",
        )
        .distinct()
    )


def _find_local_components(edges: DataFrame, max_edges: int, seed: int) -> DataFrame:
    """Label each node with the `root` of its component within each chunk of edges.

    The root is the node with the lowest `priority`, a hash seeded by `seed`. This random order
    shrinks the node count by a constant factor per iteration, even on a path of ascending IDs.
    """

    def find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst, src_priority, dst_priority = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        priorities, first_indices, endpoints = np.unique(
            np.concatenate([src_priority, dst_priority]),
            return_index=True,
            return_inverse=True,
        )
        node_ids = np.concatenate([src, dst])[first_indices]
        roots = np.arange(len(node_ids))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": node_ids, "root": node_ids[roots], "priority": priorities[roots]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= max_edges:
                yield find_roots(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield find_roots(chunk)

    # xxhash64 is a bijection on a single 64-bit value, so distinct nodes have distinct priorities.
    priority_cols = [
        F.xxhash64(F.lit(seed), name).alias(f"{name}_priority")
        for name in edges.columns
    ]
    return edges.select("*", *priority_cols).mapInArrow(
        process_partition, "node long, root long, priority long"
    )
