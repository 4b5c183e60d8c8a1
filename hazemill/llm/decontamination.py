"""Detect benchmark contamination in training documents using winnowing.

In each window of `window` words, the k-gram with the minimum hash is selected as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). The selection depends only on those words, so a document and
a benchmark item that share a window also share a fingerprint in it. Joining on fingerprints and
extending each match word by word therefore finds every shared window, with no false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.llm.arrays import (
    to_list_array,
    parent_indices,
    split_batches,
    concat_ranges,
    matrix_to_list_array,
    find_run_offsets,
)
from hazemill.llm.copies import content_digest, wrapped
from hazemill.llm.tables import select_key_and_text
from hazemill.llm.words import MAX_BATCH_BYTES, hash_ngrams, hash_words, mix64
from hazemill.operators.skew import balanced_join, broadcast_if_small
from hazemill.scratch import materialize, materialize_with_count
from hazemill.validation import require_between

MAX_WINDOW = 100

# Each fingerprint carries its context: the words from its position on and those before it, nearest
# first. Documents and items are padded with different values, so a match stops at a text boundary.
_FINGERPRINT_SCHEMA = (
    "fingerprint long, position long, before array<long>, after array<long>"
)
_DOCUMENT_FILLER, _ITEM_FILLER = 0, 1

# Tasks use a bitmap, capped at 32 MiB, to discard fingerprints that cannot be in the benchmark.
_BITS_PER_FINGERPRINT = 4096
_MAX_BITMAP_BITS = 1 << 28


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05
) -> DataFrame:
    """Measure how much of each document is covered by `window`-word sequences from benchmark items.

    A non-empty item shorter than `window` matches only if it occurs in full. Returns `doc_id`,
    `n_words`, `n_hit`, the sorted `item_ids`, the `spans` of matched words (zero-based `start`,
    exclusive `end`), and `contaminated`, which is true if the document has matches and they cover
    at least `share` of its words.

    Null and empty texts have no words, and long texts are searched in full. Duplicate documents
    each produce a row, while duplicate items count once. Items with a null id match but are not
    listed, and a null `doc_id` is preserved. Empty `documents` returns no rows, and an empty
    `benchmark` produces no matches. Extra columns are ignored.
    """
    return _find_overlaps(select_key_and_text(documents), benchmark, window, share)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns and duplicates."""
    texts = select_key_and_text(documents).select(content_digest(F.col("text")), "text")
    overlaps_df = _find_overlaps(texts, benchmark, window, share)
    contaminated_df = materialize(
        overlaps_df.filter("contaminated").select("digest").distinct()
    )
    clean_df = wrapped(documents).join(
        broadcast_if_small(contaminated_df), "digest", "left_anti"
    )
    return clean_df.select("row.*")


def winnow(
    word_hashes: np.ndarray, window_starts: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes for the `span`-word windows at `window_starts`.

    A k-gram is half a window long. The low byte of its hash is replaced by its distance from the
    end of the window, so a single minimum both locates it and breaks ties toward the rightmost.
    """
    ngram_size = (span + 1) // 2
    max_shift = span - ngram_size
    ngram_hashes = hash_ngrams(word_hashes, ngram_size) >> 8 << 8
    min_hashes = ngram_hashes[max_shift:].copy()
    for shift in range(max_shift):
        np.minimum(
            min_hashes,
            ngram_hashes[shift : shift + len(min_hashes)] | (max_shift - shift),
            out=min_hashes,
        )
    min_positions = (
        window_starts + max_shift - (min_hashes[window_starts] & 0xFF).view(np.int64)
    )
    positions = min_positions[find_run_offsets(min_positions)[:-1]]
    return positions, mix64(ngram_hashes[positions] | span).view(np.int64)


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, window: int, share: float
) -> DataFrame:
    """Compute benchmark overlap for a DataFrame with one key column followed by `text`."""
    require_between("window", window, 1, MAX_WINDOW)
    key, key_type = texts.dtypes[0]
    items_df = select_key_and_text(benchmark, "item_id")
    item_fingerprints_df, num_fingerprints = materialize_with_count(
        items_df.mapInArrow(
            partial(_fingerprint_items, window),
            f"item_id {items_df.dtypes[0][1]}, needed long, span long, {_FINGERPRINT_SCHEMA}",
        )
        .drop("position")
        .distinct()
    )
    spans = item_fingerprints_df.select(F.collect_set("span")).first()[0] or [window]
    doc_fingerprints_df = materialize(
        texts.mapInArrow(
            partial(
                _fingerprint_documents,
                window,
                spans,
                _broadcast_bitmap(item_fingerprints_df, num_fingerprints),
            ),
            f"{key} {key_type}, n_words long, prints array<struct<{_FINGERPRINT_SCHEMA}>>",
        ).withColumn("row", F.monotonically_increasing_id())
    )

    item_fingerprints_df = item_fingerprints_df.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    start = F.col("position") - _count_matching_words("before")
    end = F.col("position") + _count_matching_words("after")
    matches_df = (
        balanced_join(
            doc_fingerprints_df.select("row", F.inline("prints")),
            item_fingerprints_df,
            ["fingerprint"],
        )
        .withColumn("hit", F.struct(start.alias("start"), end.alias("end")))
        .filter("hit.end - hit.start >= needed")
        .groupBy("row")
        .agg(
            F.collect_set("hit").alias("hits"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .withColumns(
            {"starts": F.sort_array("hits.start"), "ends": F.sort_array("hits.end")}
        )
        .select(
            "row",
            F.sort_array("item_ids").alias("item_ids"),
            _merge_intervals().alias("spans"),
        )
    )
    array_columns = {
        name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")
    }
    n_hit = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    is_contaminated = (F.col("n_hit") > 0) & (F.try_divide("n_hit", "n_words") >= share)
    return (
        doc_fingerprints_df.join(matches_df, "row", "left")
        .withColumns(array_columns)
        .withColumn("n_hit", n_hit)
        .select(
            key,
            "n_words",
            "n_hit",
            *array_columns,
            is_contaminated.alias("contaminated"),
        )
    )


def _count_matching_words(side: str) -> Column:
    """Count the consecutive words a document and an item share on one side of a common fingerprint."""
    word_matches = F.zip_with(
        side, f"item_{side}", lambda doc_word, item_word: doc_word == item_word
    )
    return F.array_position(F.array_append(word_matches, False), False) - 1


def _merge_intervals() -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted `starts` and `ends`."""
    return F.expr("""
        zip_with(
            filter(starts, (first, i) -> i = 0 OR first > get(ends, i - 1)),
            filter(ends, (last, i) -> i = size(ends) - 1 OR get(starts, i + 1) > last),
            (first, last) -> named_struct('start', first, 'end', last))
    """)


def _broadcast_bitmap(
    item_fingerprints_df: DataFrame, num_fingerprints: int
) -> Broadcast:
    """Broadcast a bitmap prefilter of benchmark fingerprints. Saturation only adds false positives."""
    num_bits = min(
        _MAX_BITMAP_BITS, _BITS_PER_FINGERPRINT << num_fingerprints.bit_length()
    )
    bitmap_cells = (
        item_fingerprints_df.groupBy(
            F.expr(f"(fingerprint & {num_bits - 1}) >> 6 AS cell")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[bitmap_cells["cell"].to_numpy()] = bitmap_cells["bits"].to_numpy()
    return item_fingerprints_df.sparkSession.sparkContext.broadcast(bitmap)


def _fingerprint_items(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fingerprint benchmark items. Short items use a power-of-two span to limit distinct spans."""
    for batch in split_batches(batches, MAX_BATCH_BYTES):
        word_hashes, offsets = hash_words(batch["text"])
        lengths = np.diff(offsets)
        spans = np.where(
            lengths >= window, window, 1 << np.log2(lengths.clip(1)).astype(int)
        )
        for span in np.unique(spans[lengths > 0]).tolist():
            window_counts = np.where(spans == span, lengths - span + 1, 0)
            positions, hashes = winnow(
                word_hashes, concat_ranges(offsets[:-1], window_counts), span
            )
            item_indices = parent_indices(lengths)[positions]
            columns = {
                "item_id": batch["item_id"].take(item_indices),
                "needed": np.minimum(lengths, window)[item_indices],
                "span": spans[item_indices],
                "fingerprint": hashes,
            }
            context_size = min(window, 2 * span)
            yield pa.record_batch(
                columns
                | _extract_context(
                    word_hashes, offsets, positions, context_size, _ITEM_FILLER
                )
            )


def _fingerprint_documents(
    window: int, spans: list[int], bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's word count and its fingerprints that pass the bitmap prefilter."""
    bitmap_cells = bitmap.value
    for batch in split_batches(batches, MAX_BATCH_BYTES):
        word_hashes, offsets = hash_words(batch["text"])
        lengths = np.diff(offsets)
        candidate_positions, fingerprints = [], []
        for span in spans:
            window_counts = np.maximum(lengths - span + 1, 0)
            positions, hashes = winnow(
                word_hashes, concat_ranges(offsets[:-1], window_counts), span
            )
            is_candidate = (
                bitmap_cells[(hashes >> 6) & (len(bitmap_cells) - 1)] >> (hashes & 63)
            ) & 1 == 1
            context_size = min(window, 2 * span)
            context = _extract_context(
                word_hashes,
                offsets,
                positions[is_candidate],
                context_size,
                _DOCUMENT_FILLER,
            )
            candidate_positions.append(positions[is_candidate])
            fingerprints.append(
                pa.record_batch({"fingerprint": hashes[is_candidate]} | context)
            )
        candidate_positions = np.concatenate(candidate_positions)
        order = np.argsort(candidate_positions)
        fingerprints = pa.concat_batches(fingerprints).take(order).to_struct_array()
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(lengths))
            .append_column(
                "prints",
                to_list_array(
                    fingerprints, np.searchsorted(candidate_positions[order], offsets)
                ),
            )
        )


def _extract_context(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    context_size: int,
    pad_value: int,
) -> dict[str, np.ndarray | pa.Array]:
    """Return each position relative to its text, with `context_size` words of context on each side."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1

    def gather_words(shifts: np.ndarray) -> pa.ListArray:
        indices = positions[:, None] + shifts
        in_bounds = (indices >= offsets[text_indices, None]) & (
            indices < offsets[text_indices + 1, None]
        )
        return matrix_to_list_array(
            np.where(
                in_bounds, word_hashes.view(np.int64)[indices * in_bounds], pad_value
            )
        )

    return {
        "position": positions - offsets[text_indices],
        "before": gather_words(-1 - np.arange(context_size)),
        "after": gather_words(np.arange(context_size)),
    }
