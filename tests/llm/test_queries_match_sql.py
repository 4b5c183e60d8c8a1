"""Tests that corpus queries with a SQL equivalent match that SQL on the sample tables."""

import pytest

from hazemill.llm import queries, sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS_SQL),
        (queries.embedding_duplicates, sql.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)
