"""Tokenize documents and split them into pieces that each fit in one training sequence."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    split_batches,
    concat_ranges,
)
from hazemill.llm.tables import select_key_and_text
from hazemill.llm.tokenizer import Tokenizer
from hazemill.validation import require_between

MAX_CAPACITY = 1 << 20

_MAX_BATCH_BYTES = 4 << 20


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    id_dtype: np.dtype | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it if it exceeds `capacity`.

    A document's first piece holds the remainder, and all later pieces are full. Each output row
    has `doc_id`, the `piece` index, the token offset in the document (`start`), `length` and
    `ids_crc32`, a checksum of the token IDs as little-endian 32-bit integers. If `id_dtype` is set,
    it also has the token `ids` as binary and a `repeated` flag for a `doc_id` that is duplicated
    within its batch. Null or empty text produces one piece containing only `end_id`.
    """
    require_between("capacity", capacity, 1, MAX_CAPACITY)
    require_between("end_id", end_id, 0, 2**31 - 1)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            ids, doc_offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
            full_pieces, remainder = np.divmod(np.diff(doc_offsets), capacity)
            doc_idx = parent_indices(full_pieces + 1)
            piece_idx = concat_ranges(0, full_pieces + 1)
            first_length = remainder[doc_idx] + 1
            lengths = np.where(piece_idx == 0, first_length, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": first_length + piece_idx * capacity - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(piece_offsets)
                ],
            }
            if id_dtype is not None:
                keys = batch["doc_id"].dictionary_encode("encode").indices.to_numpy()
                columns["ids"] = to_binary_array(ids.astype(id_dtype), piece_offsets)
                columns["repeated"] = np.bincount(keys)[keys[doc_idx]] > 1
            yield pa.record_batch(columns)

    texts_df = select_key_and_text(documents)
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids_crc32 long"
    if id_dtype is not None:
        schema += ", ids binary, repeated boolean"
    return texts_df.mapInArrow(tokenize_partition, schema)
