"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from hazemill.llm import embedding_dedup
from hazemill.llm.embedding_dedup import cluster_embeddings
from tests.llm.support import brute_force_components, table
from tests.support import assert_same_rows, collect_tuples


def make_embeddings_df(spark, rows, element_type="float"):
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_dedup(vectors, threshold):
    unit_vectors = np.float64(vectors) / np.linalg.norm(
        np.float64(vectors), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold).tolist()
    components = brute_force_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a][b]
    )
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, component_id, degree in components
    ]


def make_vectors_at_cosines(rng, vectors, cosines):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return unit_vectors * cosines[:, None] + orthogonal * np.sqrt(
        1 - cosines[:, None] ** 2
    )


@pytest.mark.parametrize(
    ("dims", "threshold", "part_values"),
    [
        (64, 0.95, 1 << 21),
        (64, 0.95, 64 * 300),
        (20, 0.9, 20 * 120),
        (3, 0.999, 3 * 150),
    ],
)
def test_near_threshold_pairs_and_dense_cluster_match_brute_force(
    spark, dims, threshold, part_values
):
    rng = np.random.default_rng(dims)
    anchors = rng.normal(0.3, 1, (300, dims))
    neighbours = make_vectors_at_cosines(
        rng, anchors, threshold + rng.normal(0, 1e-4, len(anchors))
    )
    cluster_size = 1100 if part_values == 1 << 21 else 400
    cluster = make_vectors_at_cosines(
        rng, anchors[[0] * cluster_size], rng.uniform(threshold, 1, cluster_size)
    )
    vectors = np.float32(
        rng.permutation(np.vstack([anchors, 50 * neighbours, cluster, cluster[:30]]))
    )
    input_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    actual = cluster_embeddings(input_df, threshold, part_values=part_values)
    assert_same_rows(actual, brute_force_dedup(vectors, threshold))


def test_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup, "_range_finder", lambda *_: pytest.fail("a tile was read")
    )
    vectors = np.random.default_rng(0).normal(1, 0.02, (5000, 16))
    actual = cluster_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), part_values=16 * 200
    )
    assert collect_tuples(actual.groupBy("component_id", "n_links").count()) == [
        (0, 4999, 5000)
    ]


def test_handles_edge_case_vectors(spark, any_size):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [-1.0, 1.0])] * 2,
        *[(n, [float(n)] * 5000) for n in (24, 25)],
    ]
    expected = [
        *[(n, 0, n, True) for n in (*range(12), 22)],
        *[(n, 2, 20, n == 20) for n in (20, 21, None)],
        *[(23, 1, 23, True)] * 2,
        *[(n, 1, 24, n == 24) for n in (24, 25)],
    ]
    assert_same_rows(
        cluster_embeddings(make_embeddings_df(spark, rows, "double")), expected
    )


def test_handles_empty_input(spark):
    assert collect_tuples(cluster_embeddings(make_embeddings_df(spark, []))) == []
