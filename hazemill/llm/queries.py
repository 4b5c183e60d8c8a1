"""Queries that run the corpus operators with production settings on a folder of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.llm.decontamination import find_contamination
from hazemill.llm.embedding_dedup import cluster_embeddings
from hazemill.llm.html_extraction import extract_main_text, fit_block_labeller
from hazemill.llm.jaccard_join import jaccard_join
from hazemill.llm.packing import pack_documents
from hazemill.llm.sharding import assign_shards
from hazemill.llm.tables import read_corpus
from hazemill.llm.token_counts import count_tokens
from hazemill.llm.token_matrices import write_token_matrices
from hazemill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hazemill.operators.skew import repartition_small_scan
from hazemill.scratch import new_scratch_path

SHARDS = 40
TOKEN_LIMIT = 512


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    overlap_df = find_contamination(
        _read_documents(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as 2,048-token training sequences and return the stored rows."""
    return write_token_matrices(
        _read_documents(spark, sf_dir), new_scratch_path(spark, "token-matrices")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join(_read_documents(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the location of each document piece after packing into 1,024-token sequences."""
    return pack_documents(_read_documents(spark, sf_dir))


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on a sample of the pages."""
    pages_df = read_corpus(spark, sf_dir, "pages")
    return extract_main_text(
        repartition_small_scan(pages_df), fit_block_labeller(pages_df)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    return score_toxicity(
        _read_documents(spark, sf_dir), toxicity_model(spark, sf_dir)
    ).select(
        "doc_id",
        _is_held_out(),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    return cluster_embeddings(read_corpus(spark, sf_dir, "embeddings"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_corpus(spark, sf_dir, "documents"), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens."""
    return count_tokens(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in `data_dir`, holding out 20% for evaluation."""
    train_labels_df = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), train_labels_df)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus(spark, data_dir, "documents"))
