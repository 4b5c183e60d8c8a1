"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the directory containing the corpus tables, including the labels and the benchmark.

The three filter stages return rows of `docs` unchanged, including any extra columns. They treat
null text as empty and never truncate long text. Repeated rows and empty texts count as duplicates,
which the second stage deduplicates. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hazemill.llm.decontamination import drop_contaminated
from hazemill.llm.jaccard_join import drop_near_duplicates
from hazemill.llm.packing import pack_documents
from hazemill.llm.queries import toxicity_model
from hazemill.llm.tables import read_corpus
from hazemill.llm.toxicity import drop_toxic
from hazemill.operators.skew import repartition_small_scan
from hazemill.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by the toxicity model fitted to the `sf_dir` labels."""
    return drop_toxic(repartition_small_scan(docs), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by word 5-gram Jaccard similarity >= 0.8."""
    return drop_near_duplicates(repartition_small_scan(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark."""
    return drop_contaminated(
        repartition_small_scan(docs), read_corpus(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 1,024-token sequence."""
    return pack_documents(repartition_small_scan(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
