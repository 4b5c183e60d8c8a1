"""Command-line interface for the corpus operators.

Each operator parameter is exposed as an option with the same name and default. Tables are Parquet.
"""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazemill.cli import add_command
from hazemill.llm import decontamination, jaccard_join, sharding, toxicity
from hazemill.llm.chat import format_conversations
from hazemill.llm.embedding_dedup import cluster_embeddings
from hazemill.llm.html_extraction import extract_main_text, fit_block_labeller
from hazemill.llm.packing import pack_documents
from hazemill.llm.saved_models import (
    load_labeller,
    load_toxicity,
    save_labeller,
    save_toxicity,
)
from hazemill.llm.tables import ARROW_BATCH_BYTES
from hazemill.llm.token_counts import count_tokens
from hazemill.llm.token_matrices import write_token_matrices
from hazemill.session import session_builder
from hazemill.sources.tables import write_table


def _near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    drop: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents or, with --drop, keep one document per cluster."""
    operator = jaccard_join.drop_near_duplicates if drop else jaccard_join.jaccard_join
    return operator(documents, jaccard_join.JaccardSettings(threshold, shingle_words))


def _fit_toxicity(
    documents: DataFrame, labels: DataFrame, target: str, max_rows: int = 20_000
) -> None:
    """Fit a toxicity model (abusive terms and grammar weights) on labelled documents and save it."""
    model = toxicity.fit_toxicity(documents, labels, max_rows)
    save_toxicity(documents.sparkSession, model, target)


def _toxicity(documents: DataFrame, model: str, drop: bool = False) -> DataFrame:
    """Score document toxicity with a saved model or, with --drop, filter out toxic documents."""
    operator = toxicity.drop_toxic if drop else toxicity.score_toxicity
    return operator(documents, load_toxicity(documents.sparkSession, model))


def _fit_main_text(pages: DataFrame, target: str, max_pages: int = 200) -> None:
    """Train the block labeller on a sample of the pages and save it."""
    save_labeller(pages.sparkSession, fit_block_labeller(pages, max_pages), target)


def _main_text(pages: DataFrame, model: str | None = None) -> DataFrame:
    """Extract each page's main text with a saved labeller, or one trained on a sample of the pages."""
    labeller = (
        load_labeller(pages.sparkSession, model) if model else fit_block_labeller(pages)
    )
    return extract_main_text(pages, labeller)


# WRITERS write their own files to `--target`; OPERATORS return rows that are written to `--output`.
WRITERS = {
    "fit-main-text": _fit_main_text,
    "fit-toxicity": _fit_toxicity,
    "token-matrices": write_token_matrices,
    "write-shards": sharding.write_shards,
}
OPERATORS = {
    "main-text": _main_text,
    "toxicity": _toxicity,
    "near-duplicates": _near_duplicates,
    "embedding-duplicates": cluster_embeddings,
    "find-contamination": decontamination.find_contamination,
    "drop-contaminated": decontamination.drop_contaminated,
    "format-chat": format_conversations,
    "count-tokens": count_tokens,
    "pack": pack_documents,
    "assign-shards": sharding.assign_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("hazemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in (OPERATORS | WRITERS).items():
        subparser = add_command(subparsers, name, function)
        if name in OPERATORS:
            subparser.add_argument(
                "--output", required=True, help="folder such as out.parquet"
            )
    options = vars(parser.parse_args(argv))
    name = options.pop("command")
    output = options.pop("output", None)
    function = (OPERATORS | WRITERS)[name]

    spark = session_builder().config(*ARROW_BATCH_BYTES).getOrCreate()
    for parameter in inspect.signature(function).parameters.values():
        if parameter.annotation is DataFrame:
            options[parameter.name] = spark.read.parquet(options[parameter.name])
    try:
        if (result_df := function(**options)) is not None:
            rows_written = (
                write_table(result_df, output) if output else result_df.count()
            )
            print(json.dumps({"rows_written": rows_written}))
    except ValueError as error:
        parser.exit(2, f"hazemill.llm {name}: {error}\n")
