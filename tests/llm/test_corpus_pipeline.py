"""Test each pipeline stage on synthetic cases and the full pipeline on the sample data."""

from random import Random

import pytest

import corpus_pipeline
from hazemill.llm.tables import TABLE_SCHEMAS, read_corpus
from hazemill.scratch import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, random_text, table
from tests.support import assert_same_rows


def make_corpus_df(spark, rows):
    return table(
        spark, [(*row, None, None, None) for row in rows], TABLE_SCHEMAS["documents"]
    )


def test_each_stage_removes_only_expected_rows(spark, sample_dir):
    rng = Random(7)
    benchmark_text = read_corpus(spark, sample_dir, "benchmark").first().text
    original = random_text(rng, 200)
    # Synthetic data. The toxic duplicate has the smallest id but must not be the one retained.
    toxic = [(10, f"{original} You idiot, you worthless moron, you stupid loser.")]
    duplicates = [
        (12, original),
        (13, f"{original} and more"),
        EDGE_CASE_DOCUMENTS[1],
        EDGE_CASE_DOCUMENTS[4],
    ]
    contaminated = [(14, f"{random_text(rng, 100)} {benchmark_text}")]
    clean = [(11, original), (15, f"{random_text(rng, 3000)} {benchmark_text}")]
    rows = [*EDGE_CASE_DOCUMENTS, *toxic, *duplicates[:2], *contaminated, *clean]

    docs = make_corpus_df(spark, rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filters, (toxic, duplicates, contaminated), strict=True
    ):
        docs = materialize(stage(spark, docs, sample_dir))
        for row in removed:
            rows.remove(row)
        assert docs.dtypes == make_corpus_df(spark, []).dtypes
        assert_same_rows(docs, make_corpus_df(spark, rows))
    packed_doc_ids = pack(spark, docs, sample_dir).filter("piece = 0").select("doc_id")
    assert_same_rows(packed_doc_ids, [row[:1] for row in rows])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample_dir, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus_df(spark, []), sample_dir
    ).isEmpty()


def test_full_pipeline_deduplicates_and_retains_most_documents(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir)
    retained_docs = read_corpus(spark, sample_dir, "documents").join(
        packed, "doc_id", "left_semi"
    )
    row_count, distinct_count = retained_docs.selectExpr(
        "count(*)", "count(DISTINCT text)"
    ).first()
    assert 650 < row_count == distinct_count < 850
