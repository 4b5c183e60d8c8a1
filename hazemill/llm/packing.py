"""Sequence packing: pair up large pieces, then place small ones with best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is packed at once from its length
histogram, which has at most `capacity` entries regardless of corpus size. The packing plan maps
each range of equal-length pieces to sequences, and Spark derives each piece's location from its
rank.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.pieces import tokenize_and_split
from hazemill.llm.tokenizer import DEFAULT_FILE, Tokenizer
from hazemill.operators.ordering import sort_with_row_number
from hazemill.scratch import materialize


class Placement(NamedTuple):
    """An assignment of `pieces` pieces of the same `length` to consecutive sequences.

    Every sequence receives `each` pieces, starting at `offset`. `first_position` is the 1-based
    row number of the first piece when all pieces are sorted by length.
    """

    length: int
    first_position: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_file: str = DEFAULT_FILE,
) -> DataFrame:
    """Assign each document piece a 0-based `sequence_id` and an `offset` within that sequence.

    Pieces come from `tokenize_and_split`, which only splits documents longer than `capacity`.
    Sequences are contiguous and never exceed `capacity`. The result is independent of partitioning.

    Null or empty text produces a single one-token piece. Equal-length pieces are placed in ID
    order. Duplicate rows are packed once per occurrence, null IDs are preserved, empty input
    returns no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer(spark, tokenizer_file)
    pieces_df = materialize(tokenize_and_split(documents, tokenizer, capacity, end_id))
    plan = plan_packing(dict(pieces_df.groupBy("length").count().collect()), capacity)
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan_df = spark.createDataFrame(
        pa.Table.from_pylist([p._asdict() for p in plan], schema)
    )
    return (
        sort_with_row_number(
            pieces_df, ["length", "doc_id", "piece", "start", "ids_crc32"], "bigint"
        )
        .join(F.broadcast(plan_df), "length")
        .withColumn("rank", F.col("position") - F.col("first_position"))
        .filter("rank >= 0 AND rank < pieces")
        .selectExpr(
            *pieces_df.columns,
            "first_sequence + rank DIV each AS sequence_id",
            "offset + rank % each * length AS offset",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram that maps piece length to piece count.

    Each length splits off at most two sequence ranges, and filling a range at least halves its
    free space. The plan size is therefore O(capacity * log(capacity)), regardless of the counts.
    """
    packer = _Packer(histogram, capacity)
    packer.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        packer.best_fit(length)
    return packer.placements


class _Packer:
    """Tracks partially filled sequences as ranges of consecutive IDs with equal free space."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._left = dict(histogram)
        self._sequences = 0
        self._gaps: list[int] = []
        self._runs: dict[int, list[range]] = {}
        self._end_position, position = {}, 1
        for length in sorted(histogram):
            position += histogram[length]
            self._end_position[length] = position

    def match_large(self, lengths: list[int]) -> None:
        """Pair the longest piece with the longest partner that fits, maximizing the pair count."""
        while lengths:
            longest = lengths.pop()
            if 2 * longest <= self._capacity and self._left[longest] > 1:
                seq_ids = self._open(self._left[longest] // 2)
                self._keep(seq_ids, self._place(longest, seq_ids, 2, self._capacity))
            while self._left[longest] and (
                idx := bisect_right(lengths, self._capacity - longest)
            ):
                partner_length = lengths[idx - 1]
                seq_ids = self._open(
                    min(self._left[longest], self._left[partner_length])
                )
                free_space = self._place(longest, seq_ids, 1, self._capacity)
                self._keep(seq_ids, self._place(partner_length, seq_ids, 1, free_space))
                if not self._left[partner_length]:
                    del lengths[idx - 1]
            if self._left[longest]:
                seq_ids = self._open(self._left[longest])
                self._keep(seq_ids, self._place(longest, seq_ids, 1, self._capacity))

    def best_fit(self, length: int) -> None:
        """Place each piece of this length in the fullest sequence it fits, or in a new one."""
        while remaining := self._left[length]:
            if (best_idx := bisect_left(self._gaps, length)) < len(self._gaps):
                free_space = self._gaps[best_idx]
                seq_ids = self._runs[free_space].pop()
                if not self._runs[free_space]:
                    del self._runs[free_space], self._gaps[best_idx]
            else:
                free_space = self._capacity
                seq_ids = self._open(max(1, remaining // (free_space // length)))
            per_seq = min(remaining, free_space // length)
            filled = seq_ids[: remaining // per_seq]
            unused = seq_ids[remaining // per_seq :]
            self._keep(unused, free_space)
            self._keep(filled, self._place(length, filled, per_seq, free_space))

    def _open(self, count: int) -> range:
        self._sequences += count
        return range(self._sequences - count, self._sequences)

    def _place(self, length: int, seq_ids: range, per_seq: int, free_space: int) -> int:
        """Add `per_seq` pieces to each sequence in `seq_ids` and return the free space left."""
        start = self._end_position[length] - self._left[length]
        num_pieces = len(seq_ids) * per_seq
        offset = self._capacity - free_space
        self.placements.append(
            Placement(length, start, num_pieces, seq_ids.start, per_seq, offset)
        )
        self._left[length] -= num_pieces
        return free_space - per_seq * length

    def _keep(self, seq_ids: range, free_space: int) -> None:
        if seq_ids and free_space:
            if free_space not in self._runs:
                insort(self._gaps, free_space)
            self._runs.setdefault(free_space, []).append(seq_ids)
