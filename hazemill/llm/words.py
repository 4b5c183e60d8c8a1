"""64-bit hashing of words and word n-grams over batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import numpy as np
import pyarrow as pa

from hazemill.llm.arrays import lengths_to_offsets, concat_ranges, get_bytes_and_offsets

# Bytes of text hashed per batch, small enough for the arrays to fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 19

_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def deterministic_random(count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the offsets of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = np.insert(data, offsets, 0).tobytes().translate(
        _BYTE_NORMALIZATION_TABLE
    ) + bytes(8)
    in_word = np.frombuffer(normalized, np.uint8) != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)

    def hash_blocks(
        block_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            uint64_windows[block_starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    block_hashes = hash_blocks(
        starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
    ) + block_offsets.view(np.uint64)
    hashes[long_words] += np.add.reduceat(
        mix64(block_hashes), lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` words, including windows that cross text boundaries."""
    count = max(len(word_hashes) - size + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for shift in range(1, size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += word_hashes[shift : shift + count]
    return ngram_hashes


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of all `size`-word shingles and the offsets of each text.

    Duplicates are kept. A text with fewer than `size` words yields one shingle, or none if it has
    no words.
    """
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    ngram_hashes = hash_ngrams(
        np.insert(word_hashes, np.repeat(offsets[1:], padding), 0), size
    )
    counts = np.maximum(lengths + padding - size + 1, 0)
    return ngram_hashes[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ], lengths_to_offsets(counts)
