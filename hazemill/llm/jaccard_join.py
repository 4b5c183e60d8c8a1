"""Self-join documents on the Jaccard similarity of their word shingles.

An LSH forest groups the distinct texts into connected components of candidates. Shingle sets are
compared exactly within each component, so there are no false positives, and a link is missed only
if its two texts fall into different components.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.arrays import (
    to_list_array,
    parent_indices,
    split_batches,
    concat_ranges,
    find_run_offsets,
)
from hazemill.llm.copies import content_digest, join_digest_groups, wrapped
from hazemill.llm.links import (
    LinkFinder,
    find_oversized_groups,
    build_distinct_nodes,
    assign_node_clusters,
    count_clique_links,
    tally_links,
)
from hazemill.llm.lsh_forest import (
    find_candidate_links,
    find_uniform_depth,
    minhash_signatures,
)
from hazemill.llm.tables import select_key_and_text
from hazemill.llm.words import MAX_BATCH_BYTES, deterministic_random, hash_shingles
from hazemill.operators.components import connected_components
from hazemill.operators.ordering import first_per_group
from hazemill.operators.skew import balanced_join, broadcast_if_small
from hazemill.scratch import materialize, materialize_with_count
from hazemill.validation import require_between

_LOG = logging.getLogger(__name__)

_PART_BYTES = 4 << 20
_COLUMNS_PER_CHUNK = 1024
_COMPONENT_KEYS = ["component"]

# (threshold, text shingles, centre shingles) -> whether the text belongs to the centre's clique.
_CliquePredicate = Callable[[float, set[int], set[int]], bool]


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity join.

    Two texts are linked if their sets of `shingle_words`-word shingles have a similarity of at
    least `threshold`. A pair exactly at the threshold is found with probability at least `recall`;
    more similar pairs are far less likely to be missed. Candidate components are split into parts
    of about `part_texts` texts for comparison.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    part_texts: int = 1024

    def __post_init__(self) -> None:
        require_between("shingle_words", self.shingle_words, 1, 100)
        require_between("trees", self.trees, 1, 1024)
        require_between("part_texts", self.part_texts, 1, 1 << 16)
        find_uniform_depth(self.trees, self.threshold, self.recall)


def jaccard_join(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` and `n_links`, the number of other similar rows.

    A cluster is a connected component of linked documents, and `class_id` is its smallest ID.
    Identical texts are always linked. A text shorter than one shingle is treated as a single
    shingle, and a text with no words links only to its exact duplicates. Null text is treated as
    empty. Long texts are not truncated, and the threshold is inclusive. Duplicate rows link to each
    other, null IDs are preserved but ignored when choosing `class_id`, empty input returns no rows,
    and other columns are ignored.
    """
    digests, clusters = _cluster_documents(
        documents, settings, _is_within_clique_radius
    )
    return join_digest_groups(digests, "doc_id", clusters).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` cluster, choosing the smallest ID.

    All columns are preserved. Rows are selected by ID and digest, so texts are not shuffled as long
    as those keys are small enough to broadcast.
    """
    digests, clusters = _cluster_documents(documents, settings, _is_similar_to_centre)
    linked = join_digest_groups(digests, "doc_id", clusters).filter("n_links > 0")
    key_counts = materialize(
        linked.groupBy(
            *_COMPONENT_KEYS, F.struct("doc_id", "digest").alias("key")
        ).count()
    )
    canonical_keys = first_per_group(
        key_counts, _COMPONENT_KEYS, [F.asc_nulls_last("key.doc_id"), "key.digest"]
    )
    keys_to_drop = materialize(
        key_counts.select("key").join(
            canonical_keys.filter("count = 1"), "key", "left_anti"
        )
    )
    keyed = wrapped(documents).select(
        "row", F.struct("row.doc_id", "digest").alias("key")
    )
    deduplicated = keyed.join(
        broadcast_if_small(keys_to_drop), "key", "left_anti"
    ).select("row.*")
    if key_counts.filter("count > 1").isEmpty():
        return deduplicated
    # Rows sharing a canonical key cannot be distinguished, so all were dropped. Restore one of each.
    duplicates = balanced_join(
        keyed, materialize(canonical_keys.filter("count > 1")), ["key"]
    )
    return deduplicated.union(
        first_per_group(duplicates, _COMPONENT_KEYS, ["key"]).select("row.*")
    )


def _is_within_clique_radius(
    threshold: float, shingles: set[int], centre: set[int]
) -> bool:
    """Return whether a text is close enough to the centre that any two such texts must be linked.

    This holds even if their differences from the centre do not overlap.
    """
    distance = len(centre - shingles) + threshold * len(shingles - centre)
    return 2 * distance < (1 - threshold) * len(centre)


def _is_similar_to_centre(
    threshold: float, shingles: set[int], centre: set[int]
) -> bool:
    """Return whether a text's Jaccard similarity to the centre meets the threshold.

    All such texts share a cluster, which is sufficient when link counts are not needed.
    """
    return len(shingles & centre) / len(shingles | centre) >= threshold


def _cluster_documents(
    documents: DataFrame, settings: JaccardSettings, in_clique: _CliquePredicate
) -> tuple[DataFrame, DataFrame]:
    """Return the `digest` of each row and the cluster assignment of each digest."""
    texts = select_key_and_text(documents).select(
        "doc_id", content_digest(F.col("text")), "text"
    )
    signature_schema = (
        f"doc_id {texts.dtypes[0][1]}, digest binary, signature array<long>"
    )
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, settings), signature_schema)
    )
    nodes, _ = build_distinct_nodes(signatures, "doc_id", "signature")

    links, depths = find_candidate_links(
        nodes, settings.trees, settings.threshold, settings.recall
    )
    _LOG.info("prefix lengths by tree: %s", depths)
    components = connected_components(*materialize_with_count(links))
    candidates = materialize(
        nodes.select("digest", "node", "copies").join(components, "node")
    )
    members = balanced_join(texts, candidates, ["digest"]).select(
        "component", "node", "copies", "text"
    )
    members = materialize(members.dropDuplicates(["node"])).selectExpr(
        "*", "bigint(NULL) clique"
    )

    load = 1 / settings.part_texts + F.octet_length("text") / _PART_BYTES
    oversized_groups, num_oversized = find_oversized_groups(
        members, _COMPONENT_KEYS, load
    )
    if num_oversized:
        with_parts = balanced_join(members, oversized_groups, _COMPONENT_KEYS, "left")
        split_members = _split_large_components(
            with_parts.filter("parts IS NOT NULL").select(*members.columns), settings
        )
        split_members = materialize(_with_cliques(split_members, settings, in_clique))
        oversized_groups, _ = find_oversized_groups(
            split_members, _COMPONENT_KEYS, load
        )
        members = (
            with_parts.filter("parts IS NULL")
            .select(*members.columns)
            .unionByName(split_members)
        )
    link_counts = tally_links(
        members, _COMPONENT_KEYS, oversized_groups, partial(_exact_finder, settings)
    )
    if num_oversized:
        link_counts = link_counts.union(count_clique_links(split_members))
    return signatures.select("doc_id", "digest"), assign_node_clusters(
        nodes, link_counts
    )


def _split_large_components(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Split large components connected only by a shared passage, without losing any links.

    Uses prefix filtering. Linked texts lack at most a 1 - threshold fraction of each other's
    shingles, so with shingles sorted rarest first, their prefixes of that fraction plus one shingle
    must overlap. A text stays connected only to texts containing one of its prefix shingles, and is
    dropped if there are none. The `centre` of each new component is the text whose shingles are
    most frequent.
    """
    shingles = (
        members.select("component", "node", "text")
        .mapInArrow(
            partial(_compute_shingles, settings),
            "component long, node long, shingles array<long>",
        )
        .withColumn("shingles", F.array_distinct("shingles"))
        .withColumn("size", F.size("shingles"))
        .select("component", "node", "size", F.explode("shingles").alias("shingle"))
    )
    shared_shingles = materialize(
        shingles.groupBy("component", "shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("first_holder"))
        .filter("holders > 1")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "first_holder"))
    )
    prefix_length = F.size("shared") - F.floor(F.col("size") * settings.threshold) + 1
    neighbours = F.slice("shared.first_holder", 1, F.greatest(prefix_length, F.lit(0)))
    links, num_links = materialize_with_count(
        balanced_join(shingles, shared_shingles, ["component", "shingle"])
        .groupBy("node", "size")
        .agg(rarest_first.alias("shared"), F.expr("sum(holders) / size AS commonness"))
        .select(
            "node",
            "commonness",
            F.explode(F.array_distinct(neighbours)).alias("other_node"),
        )
    )
    components = connected_components(links, num_links)
    centres = materialize(
        links.join(components, "node")
        .groupBy("component")
        .agg(F.max_by("node", "commonness").alias("node"))
        .join(members.selectExpr("node", "text AS centre"), "node")
        .drop("node")
    )
    return balanced_join(
        members.drop("component").join(components, "node"), centres, _COMPONENT_KEYS
    )


def _with_cliques(
    members: DataFrame, settings: JaccardSettings, in_clique: _CliquePredicate
) -> DataFrame:
    def iter_shingle_sets(texts: pa.Array) -> Iterator[set[int]]:
        shingles, offsets = hash_shingles(texts, settings.shingle_words)
        return (set(shingles[start:end].tolist()) for start, end in pairwise(offsets))

    @F.arrow_udf("boolean")
    def is_clique_member(texts: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(iter_shingle_sets(texts), iter_shingle_sets(centres))
        return pa.array(
            [in_clique(settings.threshold, *pair) for pair in pairs], pa.bool_()
        )

    clique = F.when(is_clique_member("text", "centre"), F.col("component"))
    return members.withColumn("clique", clique).drop("centre")


def _compute_signatures(
    settings: JaccardSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, MAX_BATCH_BYTES):
        signatures = minhash_signatures(
            *hash_shingles(batch["text"], settings.shingle_words), settings.trees
        )
        yield batch.drop_columns("text").append_column("signature", signatures)


def _compute_shingles(
    settings: JaccardSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, MAX_BATCH_BYTES):
        shingles, offsets = hash_shingles(batch["text"], settings.shingle_words)
        shingle_lists = to_list_array(shingles.view(np.int64), offsets)
        yield batch.drop_columns("text").append_column("shingles", shingle_lists)


def _exact_finder(settings: JaccardSettings, tile: pa.RecordBatch) -> LinkFinder:
    """Build a link finder that computes exact Jaccard similarity by matrix multiplication.

    In the text-shingle incidence matrix, shingles that occur in the same set of texts are merged
    into one weighted column, and shingles unique to one text are omitted. Near-duplicates differ
    in few places, so few columns remain.
    """
    shingles, offsets = hash_shingles(tile["text"], settings.shingle_words)
    order = np.argsort(shingles, kind="stable")
    shingles, postings = shingles[order], parent_indices(np.diff(offsets))[order]
    distinct_idx = find_run_offsets(shingles, postings)[:-1]
    postings, run_offsets = postings[distinct_idx], find_run_offsets(
        shingles[distinct_idx]
    )
    set_sizes = np.bincount(postings, minlength=tile.num_rows)
    doc_freqs = np.diff(run_offsets)

    posting_hashes = np.add.reduceat(
        deterministic_random(tile.num_rows)[postings], run_offsets[:-1]
    )
    shared_idx = np.flatnonzero(doc_freqs > 1)
    _, first_idx, weights = np.unique(
        posting_hashes[shared_idx], return_index=True, return_counts=True
    )

    def find_links(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        intersection = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
        for start in range(0, len(first_idx), _COLUMNS_PER_CHUNK):
            columns = shared_idx[first_idx[start : start + _COLUMNS_PER_CHUNK]]
            incidence = np.zeros((tile.num_rows, len(columns)))
            incidence[
                postings[concat_ranges(run_offsets[columns], doc_freqs[columns])],
                parent_indices(doc_freqs[columns]),
            ] = 1
            intersection += (
                incidence[left] * weights[start : start + _COLUMNS_PER_CHUNK]
            ) @ incidence[right].T
        union = set_sizes[left, None] + set_sizes[right] - intersection
        return np.nonzero(intersection / union >= settings.threshold)

    return find_links
