"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a sorted table.

A text's path in a tree is eight one-byte MinHash labels packed into a 64-bit key. Sorting the keys
flattens the trie: texts with a common prefix are contiguous, and each shares at least that prefix
with the next. Adjacent pairs and their common prefix lengths therefore describe every level of
every tree in fewer rows than there are leaves, regardless of prefix skew.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.arrays import to_list_array, lengths_to_offsets
from hazemill.llm.words import deterministic_random, mix64
from hazemill.scratch import materialize

DEPTH = 8

_NEIGHBOURS_SCHEMA = "tree int, key long, node long, other_node long, matched int"


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, trees: int
) -> pa.ListArray:
    """Return one key per tree for each text, or an empty list for a text with no shingles."""
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    hashes = mix64(shingles).astype(np.uint32)
    permuted = np.empty_like(hashes)
    min_hashes = np.empty((trees * DEPTH, len(starts)), np.uint32)
    for row, multiplier in zip(
        min_hashes, deterministic_random(trees * DEPTH).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=row
        )
    labels = mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8, order="C")
    return to_list_array(
        labels.ravel().view("<i8"), lengths_to_offsets(has_shingles * trees)
    )


def find_candidate_links(
    nodes: DataFrame, trees: int, threshold: float, recall: float
) -> tuple[DataFrame, list[int]]:
    """Return links connecting all nodes that share a `signature` prefix, and each tree's prefix length.

    Two nodes whose similarity meets `threshold` are connected with probability at least `recall`.
    """
    min_depth = max(1, find_uniform_depth(trees, threshold, recall) - 1)
    pair_leaves = partial(_pair_neighbours, min_depth)
    sort_cols = ["tree", "key", "node"]
    leaves = nodes.select(F.posexplode("signature").alias("tree", "key"), "node")
    sorted_leaves = leaves.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    local_pairs = materialize(sorted_leaves.mapInArrow(pair_leaves, _NEIGHBOURS_SCHEMA))
    boundaries = local_pairs.filter("other_node IS NULL").select(*sort_cols)
    boundary_pairs = (
        boundaries.repartition(1)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(pair_leaves, _NEIGHBOURS_SCHEMA)
    )

    counts = local_pairs.groupBy("tree", "matched").count().collect()
    depths = tune_prefix_depths(
        {(tree, depth): n for tree, depth, n in counts}, trees, threshold, recall
    )
    prefix_matches = F.col("matched") >= F.lit(depths)[F.col("tree")]
    links = local_pairs.union(boundary_pairs).filter(prefix_matches)
    endpoint_exprs = [
        "least(node, other_node) AS node",
        "greatest(node, other_node) AS other_node",
    ]
    return links.selectExpr(*endpoint_exprs).distinct(), depths


def find_uniform_depth(trees: int, threshold: float, recall: float) -> int:
    """Return the longest prefix length that achieves `recall` when used by every tree."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    for depth in range(DEPTH, 0, -1):
        if expected_recall([depth] * trees, threshold) >= recall:
            return depth
    raise ValueError(
        f"{trees} trees are too few for a recall of {recall} at {threshold}"
    )


def expected_recall(depths: list[int], similarity: float) -> float:
    """Return the probability that two texts share a prefix of the given length in any tree."""
    return 1 - math.prod(1 - similarity**depth for depth in depths)


def tune_prefix_depths(
    pair_counts: Mapping[tuple[int, int], int],
    trees: int,
    threshold: float,
    recall: float,
) -> list[int]:
    """Greedily shorten the per-tree prefixes, one label at a time, until `recall` is reached.

    `pair_counts[tree, depth]` is the number of adjacent pairs with exactly `depth` matching prefix
    labels. Each step picks the tree that adds the fewest candidates relative to its recall gain.
    A passage shared by many documents skews the trees in which its shingles have low hash values,
    so those trees keep longer prefixes.
    """
    min_depth = max(1, find_uniform_depth(trees, threshold, recall) - 1)
    depths = [DEPTH] * trees

    def marginal_cost(tree: int) -> float:
        depth = depths[tree]
        gain = math.log((1 - threshold**depth) / (1 - threshold ** (depth - 1)))
        return (pair_counts.get((tree, depth - 1), 0) + 1) / gain

    while expected_recall(depths, threshold) < recall:
        depths[
            min(
                (tree for tree in range(trees) if depths[tree] > min_depth),
                key=marginal_cost,
            )
        ] -= 1
    return depths


def _pair_neighbours(
    shortest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair adjacent sorted leaves that share a prefix of at least `shortest` labels.

    The partition's first and last leaves are also emitted with a null `other_node`, so that they
    can be paired across partition boundaries.
    """
    boundaries = []
    for batch in batches:
        batch = pa.concat_batches([*boundaries[1:], batch])
        boundaries = [boundaries[0] if boundaries else batch[:1], batch[-1:]]
        tree, key, node = (column.to_numpy() for column in batch.columns)
        diff_bits = (key[1:] ^ key[:-1]).view(np.uint64)
        prefix_lengths = sum(diff_bits >> (8 * label) == 0 for label in range(DEPTH))
        pair_idx = np.flatnonzero(
            (prefix_lengths >= shortest) & (tree[1:] == tree[:-1])
        )
        yield _build_pair_batch(
            batch.take(pair_idx), node[pair_idx + 1], prefix_lengths[pair_idx]
        )
    for boundary in boundaries:
        yield _build_pair_batch(boundary, [None], [None])


def _build_pair_batch(
    leaves: pa.RecordBatch, other_nodes: Sequence, prefix_lengths: Sequence
) -> pa.RecordBatch:
    leaves = leaves.append_column("other_node", pa.array(other_nodes, pa.int64()))
    return leaves.append_column("matched", pa.array(prefix_lengths, pa.int32()))
