"""Extract the main text of web pages by classifying each block in the context of its page.

The block labeller is a bidirectional LSTM over a page's blocks, based on Leonhardt, Anand and
Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.arrays import lengths_to_offsets, split_batches
from hazemill.llm.html_blocks import (
    FEATURE_NOISE,
    NUM_FEATURES,
    vectorize_blocks,
    parse_blocks,
)
from hazemill.llm.html_training import LabelledPage, build_training_pages
from hazemill.llm.lstm import BiLstm
from hazemill.llm.tables import bounded_sample, empty_if_null
from hazemill.validation import require_between, require_columns

MAX_TRAINING_PAGE_BYTES = 256 << 10

_MAX_BATCH_BYTES = 4 << 20
_BLOCKS_PER_BATCH = 4096


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and text length `n_chars`.

    Blocks with a predicted probability of at least 0.5 are joined in page order, separated by
    blank lines. Null pages, empty pages and pages with no main text yield an empty string. Long
    pages are not truncated. Duplicate rows and null IDs or URLs are preserved, empty input returns
    no rows, and other columns are ignored.
    """
    require_columns(pages, ["page_id", "url", "html"])
    input_df = pages.select("page_id", "url", empty_if_null("html").alias("text"))
    extracted = input_df.mapInArrow(
        partial(_extract_batches, labeller), input_df.schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def fit_block_labeller(
    pages: DataFrame, max_pages: int = 200, layouts: int = 1200, steps: int = 400
) -> BiLstm:
    """Train a labeller on sampled pages plus `layouts` synthetic pages built from their text.

    The sample contains at most `max_pages` pages of up to 256 KiB each.
    """
    require_columns(pages, ["html"])
    require_between("max_pages", max_pages, 1, 2000)
    require_between("layouts", layouts, 1, 100_000)
    eligible = pages.select("html").filter(
        F.octet_length("html").between(1, MAX_TRAINING_PAGE_BYTES)
    )
    sample = bounded_sample(eligible, max_pages, pages.count()).collect()
    return train_labeller(
        build_training_pages([parse_blocks(html) for (html,) in sample], layouts), steps
    )


def train_labeller(pages: Sequence[LabelledPage], steps: int = 400) -> BiLstm:
    """Train a labeller on full pages labelled manually or by `build_training_pages`."""
    labeller = BiLstm(NUM_FEATURES)
    labeller.fit(_PageDataset(pages), steps, FEATURE_NOISE)
    return labeller


class _PageDataset(Sequence):
    """Per-page (features, labels) pairs, built lazily because features use more memory than pages."""

    def __init__(self, pages: Sequence[LabelledPage]) -> None:
        self._pages = pages

    def __len__(self) -> int:
        return len(self._pages)

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        blocks, labels = self._pages[index]
        return vectorize_blocks(blocks), np.array(labels)


def predict_main_texts(htmls: Sequence[str], labeller: BiLstm) -> list[str]:
    pages = [parse_blocks(html) for html in htmls]
    blocks = list(chain.from_iterable(pages))
    lengths = np.array([len(page) for page in pages])
    embeddings = [
        labeller.embed(vectorize_blocks(blocks[start : start + _BLOCKS_PER_BATCH]))
        for start in range(0, len(blocks) + 1, _BLOCKS_PER_BATCH)
    ]
    masks = np.split(
        labeller.log_odds(np.vstack(embeddings), lengths) >= 0,
        lengths_to_offsets(lengths)[1:],
    )
    return [
        "\n\n".join(block.text for block in compress(*page))
        for page in zip(pages, masks)
    ]


def _extract_batches(
    labeller: BiLstm, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        texts = pa.array(
            predict_main_texts(batch["text"].to_pylist(), labeller), batch["text"].type
        )
        yield batch.drop_columns("text").append_column("text", texts)
