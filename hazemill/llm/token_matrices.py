"""Binary training data: token ID matrices packed with best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are
hash-partitioned into blocks, which bounds task memory and mixes the sources, and each block
becomes one matrix. The corpus is tokenized once and its token IDs are shuffled once.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    matrix_to_binary_array,
)
from hazemill.llm.pieces import tokenize_and_split
from hazemill.llm.tables import select_key_and_text
from hazemill.llm.tokenizer import DEFAULT_FILE, Tokenizer
from hazemill.sources.tables import require_safe_overwrite
from hazemill.validation import require_between

SEQUENCES_SCHEMA = (
    "block long, row int, n_tokens int, id_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<{key}>, doc_starts array<long>"
)

# Task memory per piece, excluding its token IDs. Keeps blocks of tiny documents bounded too.
_PIECE_OVERHEAD_BYTES = 64


class Matrices(NamedTuple):
    """A training batch: token and position ID matrices, plus each row's segment boundaries."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[np.ndarray]


def write_token_matrices(
    documents: DataFrame,
    target: str,
    capacity: int = 2048,
    end_id: int = 50256,
    tokenizer_file: str = DEFAULT_FILE,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack documents into sequences, write them to `target` as Parquet and read them back.

    Each record is one `row` of the matrix `block`, and a block holds about `block_bytes` of text:

    - `input_ids`: `capacity` little-endian IDs of `id_bytes` bytes each, padded with `end_id`
      after `n_tokens`.
    - `position_ids`: `capacity` positions, restarting at 0 for each segment and 0 in padding.
    - `cu_seqlens`: cumulative segment lengths, from 0 to `n_tokens`.
    - `doc_ids` and `doc_starts`: each segment's document ID and token offset in that document.

    Every document ends with `end_id`. Only documents longer than `capacity` are split, and no
    tokens are dropped. Null or empty text produces a one-token segment. Ties are broken by
    document ID. Duplicate rows are packed once per occurrence, null IDs are preserved, empty input
    produces empty output, and other columns are ignored. Existing output is overwritten.
    """
    require_between("block_bytes", block_bytes, 1, 256 << 20)
    require_safe_overwrite(target, documents, "part-")
    spark = documents.sparkSession
    tokenizer = Tokenizer(spark, tokenizer_file)
    id_dtype = np.dtype(
        "<u2" if max(tokenizer.id_limit, end_id + 1, capacity) <= 2**16 else "<u4"
    )
    pieces_df = tokenize_and_split(documents, tokenizer, capacity, end_id, id_dtype)
    total_bytes = F.sum(F.octet_length("text").cast("long") + _PIECE_OVERHEAD_BYTES)
    num_blocks = math.ceil(
        (select_key_and_text(documents).select(total_bytes).first()[0] or 1)
        / block_bytes
    )
    # Duplicate rows differ only by partition, so salt with its ID to spread them across blocks.
    salt = F.when(F.col("repeated"), F.spark_partition_id())
    piece_hash = F.xxhash64("doc_id", "piece", "ids_crc32", salt)

    def pack(block_pieces: pa.Table) -> pa.Table:
        return _pack_block(block_pieces, capacity, end_id, id_dtype)

    sequences_df = (
        pieces_df.withColumn("block", F.pmod(piece_hash, F.lit(num_blocks)))
        .groupBy("block")
        .applyInArrow(pack, SEQUENCES_SCHEMA.format(key=pieces_df.dtypes[0][1]))
    )
    sequences_df.write.parquet(target, "overwrite", compression="zstd")
    return spark.read.schema(sequences_df.schema).parquet(target)


def load_matrices(path: str, rows: int = 1024) -> Iterator[Matrices]:
    """Read `write_token_matrices` output without Spark, in batches of up to `rows` sequences."""
    for batch in ds.dataset(path).to_batches(batch_size=rows):
        if batch.num_rows:
            id_dtype = f"<u{batch['id_bytes'][0]}"
            input_ids, position_ids = (
                get_bytes_and_offsets(batch[name])[0]
                .view(id_dtype)
                .reshape(batch.num_rows, -1)
                for name in ("input_ids", "position_ids")
            )
            yield Matrices(
                input_ids, position_ids, list(batch["cu_seqlens"].to_numpy(False))
            )


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, in input order, in the fullest bin it fits. Return item indices per bin."""
    bins: list[list[int]] = []
    open_bins = _FreeSpaceTree(capacity)
    for item_idx, length in enumerate(lengths):
        free_space, bin_idx = open_bins.take_tightest(length) or (capacity, len(bins))
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item_idx)
        if free_space > length:
            open_bins.add(free_space - length, bin_idx)
    return bins


class _FreeSpaceTree:
    """Segment tree of open bins keyed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def add(self, free_space: int, bin_idx: int) -> None:
        self._bins[free_space].append(bin_idx)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` as (free space, bin index), or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        if len(self._bins[free_space]) == 1:
            self._set(free_space, 0)
        return free_space, self._bins[free_space].pop()

    def _set(self, leaf: int, value: int) -> None:
        node = self._leaves + leaf
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def _pack_block(
    pieces: pa.Table, capacity: int, pad_id: int, id_dtype: np.dtype
) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "piece", "start", "ids_crc32")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    lengths = pieces["length"].to_pylist()
    bins = best_fit(lengths, capacity)

    ids = get_bytes_and_offsets(pieces["ids"].combine_chunks())[0].view(id_dtype)
    offsets = lengths_to_offsets(lengths)
    input_ids = np.full((len(bins), capacity), pad_id, id_dtype)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(capacity, dtype=id_dtype)
    cu_seqlens = [[0] for _ in bins]
    for row, (piece_indices, boundaries) in enumerate(zip(bins, cu_seqlens)):
        for piece_idx in piece_indices:
            segment = slice(boundaries[-1], boundaries[-1] + lengths[piece_idx])
            input_ids[row, segment] = ids[offsets[piece_idx] : offsets[piece_idx + 1]]
            position_ids[row, segment] = position_range[: lengths[piece_idx]]
            boundaries.append(segment.stop)

    def group_by_sequence(col_name: str) -> pa.ListArray:
        values = pieces[col_name].combine_chunks().take(np.concatenate(bins))
        return to_list_array(
            values, lengths_to_offsets([len(indices) for indices in bins])
        )

    return pa.table(
        {
            "block": pieces["block"][: len(bins)],
            "row": np.arange(len(bins), dtype=np.int32),
            "n_tokens": np.array(
                [boundaries[-1] for boundaries in cu_seqlens], np.int32
            ),
            "id_bytes": np.full(len(bins), id_dtype.itemsize, np.int32),
            "input_ids": matrix_to_binary_array(input_ids),
            "position_ids": matrix_to_binary_array(position_ids),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": group_by_sequence("doc_id"),
            "doc_starts": group_by_sequence("start"),
        }
    )
