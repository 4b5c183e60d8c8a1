"""Exact token counts, with large documents split into overlapping chunks and counted in parallel.

A tokenizer first pre-tokenizes text into words, keeping no state between words, and then encodes
each word independently. A chunk that starts mid-word therefore begins with incorrect tokens, but is
correct from the first word boundary it shares with the previous chunk. The previous chunk is
correct except for its last few words, which truncation may have changed. Merging two chunks at a
shared boundary before those words gives exactly the same tokens as encoding the whole text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.llm.arrays import split_batches
from hazemill.llm.tables import select_key_and_text
from hazemill.llm.tokenizer import DEFAULT_FILE, Tokenizer
from hazemill.scratch import materialize, materialize_with_count
from hazemill.validation import require_between

_MAX_BATCH_BYTES = 4 << 20
_CHUNK_GROWTH_FACTOR = 8

# The pre-tokenizer looks ahead by fewer than this many words.
_UNSTABLE_EDGE_WORDS = 2

_CHUNKS_SCHEMA = "row long, start long, text string"
_ENCODED_CHUNKS_SCHEMA = (
    "row long, start long, tokens long, head map<long, long>, tail map<long, long>"
)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str = DEFAULT_FILE,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, `n_tokens` and chunk count (`n_chunks`).

    Texts longer than one chunk are split, encoded with offsets and merged. If adjacent chunks share
    no stable boundary, the document is retried with eight times the overlap, increasing the chunk
    size if the overlap requires it. Token counts do not depend on the chunk or overlap size.

    Null or empty text has zero bytes and tokens. Each input row produces one output row, including
    duplicates and rows with a null ID, so empty input returns no rows. Other columns are ignored.
    """
    require_between("overlap_chars", overlap_chars, 1, chunk_chars)
    tokenizer = Tokenizer(documents.sparkSession, tokenizer_file)
    texts_df = select_key_and_text(documents).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    is_large = (F.col("n_bytes") > chunk_chars) & (
        F.length("text") > chunk_chars + overlap_chars
    )
    counts_df = texts_df.filter(~is_large).mapInArrow(
        partial(_count_single_chunks, tokenizer),
        texts_df.drop("text").withColumn("n_tokens", F.col("n_bytes")).schema,
    )
    counts_df = counts_df.withColumn("n_chunks", F.lit(1).cast("long"))

    pending_df, num_pending = materialize_with_count(
        texts_df.filter(is_large).withColumn("row", F.monotonically_increasing_id())
    )
    # Without an explicit count, Spark would coalesce partitions by byte size, which underestimates
    # the cost of tokenization.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    while num_pending:
        chunks_df = (
            pending_df.select("row", "text")
            .mapInArrow(
                partial(_split_into_chunks, chunk_chars, overlap_chars), _CHUNKS_SCHEMA
            )
            .repartition(num_partitions, "row", "start")
            .mapInArrow(
                partial(_encode_chunks, tokenizer, chunk_chars, overlap_chars),
                _ENCODED_CHUNKS_SCHEMA,
            )
        )
        merged_df, num_merged = materialize_with_count(_merge_chunk_counts(chunks_df))
        counts_df = counts_df.unionByName(
            pending_df.join(merged_df, "row").select(*counts_df.columns)
        )
        if num_pending := num_pending - num_merged:
            pending_df = materialize(pending_df.join(merged_df, "row", "left_anti"))
            overlap_chars *= _CHUNK_GROWTH_FACTOR
            chunk_chars = max(chunk_chars, overlap_chars)
    return counts_df


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum token counts for documents in which every chunk aligns with the previous one."""
    prev_tail = F.lag("tail").over(Window.partitionBy("row").orderBy("start"))
    boundary = F.array_min(
        F.array_intersect(F.map_keys("earlier_tail"), F.map_keys("head"))
    )
    overcount = F.try_element_at("earlier_tail", boundary) + F.try_element_at(
        "head", boundary
    )
    return (
        chunks_df.withColumn("earlier_tail", prev_tail)
        .withColumn(
            "kept",
            F.col("tokens") - F.when(F.col("start") == 0, 0).otherwise(overcount),
        )
        .groupBy("row")
        .agg(
            F.sum("kept").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.count("kept").alias("aligned"),
        )
        .filter("aligned = n_chunks")
    )


def _count_single_chunks(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        _, doc_offsets = tokenizer.encode(batch["text"])
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(doc_offsets))
        )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "row": row_id,
                    "start": start,
                    "text": text[start : start + stride + overlap],
                }
                for row_id, text in zip(
                    batch["row"].to_pylist(), batch["text"].to_pylist()
                )
                for start in range(0, max(len(text) - overlap, 1), stride)
            ]
        )


def _encode_chunks(
    tokenizer: Tokenizer, stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's tokens and collect the stable word boundaries in both overlap regions.

    `head` maps a boundary's character offset in the document to the number of tokens before it,
    and `tail` to the number after it. These are the tokens discarded by merging at that boundary.
    """

    def encode_chunk(start: int, text: str) -> tuple[int, dict, dict]:
        n_tokens, word_starts, token_to_char = tokenizer.words(text)
        head, tail = {}, {}
        for token_idx in word_starts:
            if (char_offset := token_to_char(token_idx)) >= overlap:
                break
            head[start + char_offset] = token_idx
        for token_idx in reversed(word_starts):
            if (char_offset := token_to_char(token_idx)) <= stride:
                break
            if char_offset <= len(text) - tokenizer.longest_special:
                tail.setdefault(start + char_offset, n_tokens - token_idx)
        return n_tokens, head, dict(list(tail.items())[_UNSTABLE_EDGE_WORDS:])

    boundary_map_type = pa.map_(pa.int64(), pa.int64())
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        token_counts, heads, tails = zip(
            *map(encode_chunk, batch["start"].to_pylist(), batch["text"].to_pylist())
        )
        yield (
            batch.drop_columns("text")
            .append_column("tokens", pa.array(token_counts, pa.int64()))
            .append_column("head", pa.array(heads, boundary_map_type))
            .append_column("tail", pa.array(tails, boundary_map_type))
        )
