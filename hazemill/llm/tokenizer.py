"""Tokenizers loaded once on the driver and broadcast to the executors."""

import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from hazemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_offsets,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 1_000_000
_REMEMBERED_BYTES = 18 << 20
_WORDS_PER_LOOKUP = 800_000
_WORDS_PER_CALL = 512

# The cache index has four slots per word, so one of a word's two candidates is nearly always free.
_INDEX_BITS = 22

# Words the byte-level pre-tokenizer never splits: an optional space, then Latin or Cyrillic letters.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+$"

# SentencePiece's space marker, and a pattern for pieces that span a word boundary.
_SPACE = "▁"
_CROSS_WORD_PATTERN = re.compile(f"[^{_SPACE}]{_SPACE}")


class WordBoundaries(NamedTuple):
    """A text's token count, word-start token indices and token-to-character offset lookup.

    `first_tokens` excludes the first word. Words are encoded independently, so a word's tokens do
    not depend on the preceding text.
    """

    n_tokens: int
    first_tokens: list[int]
    first_char: Callable[[int], int]


class Tokenizer:
    """A broadcast tokenizer, loaded from a path or from a file name in `$TOKENIZER_DIR`.

    `.model` files are loaded with `sentencepiece` and all others with `tokenizers`. Texts are
    encoded without truncation, padding or added special tokens. Special token strings in the input
    follow each library's default: `tokenizers` maps them to their special ids, and `sentencepiece`
    encodes them as ordinary text.
    """

    def __init__(self, spark: SparkSession, file: str = DEFAULT_FILE) -> None:
        path = (
            Path(file)
            if Path(file).is_file()
            else Path(os.getenv(TOKENIZER_DIR_ENV_VAR, ""), file)
        )
        if not path.is_file():
            raise ValueError(
                f"there is no tokenizer file {file}, neither in ${TOKENIZER_DIR_ENV_VAR}"
            )
        encoder = (
            _SentencePieceEncoder(path)
            if path.suffix == ".model"
            else _JsonEncoder(path)
        )
        self.id_limit = encoder.id_limit
        self.longest_special = encoder.longest_special
        self._encoder = spark.sparkContext.broadcast(encoder)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of a batch of texts and the offsets of each text."""
        return self._encoder.value.encode(texts)

    def words(self, text: str) -> WordBoundaries:
        return self._encoder.value.words(text)


class _JsonEncoder:
    def __init__(self, path: Path) -> None:
        self._model = tokenizers.Tokenizer.from_file(str(path))
        self._model.no_truncation()
        self._model.no_padding()
        vocabulary = self._model.get_vocab()
        config = json.loads(self._model.to_str())
        self.id_limit = max(vocabulary.values()) + 1
        self.longest_special = max(
            (len(t["content"]) for t in config["added_tokens"]), default=0
        )
        self._token_bytes = self._memo = None
        if _is_plain_byte_level_bpe(config):
            self._token_bytes = np.zeros(self.id_limit, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        model = self._on_one_core()
        if self._token_bytes is None:
            return _encode_each(
                texts, lambda text: model.encode(text, add_special_tokens=False).ids
            )
        # A Python worker keeps its copy of a broadcast variable, so later tasks reuse the cache.
        self._memo = self._memo or _CachedWordEncoder(model, self._token_bytes)
        return self._memo.encode(texts)

    def words(self, text: str) -> WordBoundaries:
        encoding = self._on_one_core().encode(text, add_special_tokens=False)
        first_tokens = find_run_offsets(np.array(encoding.word_ids, np.int64))[
            1:-1
        ].tolist()
        return WordBoundaries(
            len(encoding), first_tokens, lambda index: encoding.token_to_chars(index)[0]
        )

    def _on_one_core(self) -> tokenizers.Tokenizer:
        """Return the tokenizer with parallelism off by default, since a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._model


class _SentencePieceEncoder:
    def __init__(self, path: Path) -> None:
        # Import lazily, since only `.model` files need this dependency.
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=str(path))
        self.id_limit = self._model.vocab_size()
        self.longest_special = 0
        pieces = map(self._model.id_to_piece, range(self.id_limit))
        self._parts_words = not any(map(_CROSS_WORD_PATTERN.search, pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_each(texts, self._model.encode)

    def words(self, text: str) -> WordBoundaries:
        """Find word boundaries at each space that follows a non-space character.

        No boundaries are reported if any piece in the vocabulary could span one.
        """
        encoding = self._model.encode_as_offset_mapping(text)
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        first_tokens = [
            index
            for index, (previous, piece) in enumerate(pairwise(pieces), 1)
            if self._parts_words
            and piece.startswith(_SPACE)
            and not previous.endswith(_SPACE)
        ]
        return WordBoundaries(
            len(pieces), first_tokens, lambda index: offsets[index][0]
        )


def _encode_each(
    texts: pa.Array, encode_fn: Callable[[str], list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    rows = [np.array(encode_fn(text), np.int32) for text in texts.to_pylist()]
    return np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])


class _CachedWordEncoder:
    """An encoder that caches token ids per word and produces the same output as `tokenizers`."""

    def __init__(self, model: tokenizers.Tokenizer, token_bytes: np.ndarray) -> None:
        self._model = model
        self._token_bytes = token_bytes
        self._letters = _byte_level_alphabet()
        added_tokens = [
            token.content for token in model.get_added_tokens_decoder().values()
        ]
        self._specials_in_words = any(
            re.match(_SINGLE_WORD_PATTERN, f"{text}a") for text in added_tokens
        )
        self._words = pa.array([""], pa.string())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        # Hash index into `_words`. Free slots point to the empty string at position 0.
        self._index = np.zeros(1 << _INDEX_BITS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).view(pa.string())
        starts = range(0, len(words) + 1, _WORDS_PER_LOOKUP)
        ids = pa.concat_arrays(
            [self._look_up(words.slice(start, _WORDS_PER_LOOKUP)) for start in starts]
        )
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        while (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > _REMEMBERED_BYTES
        ):
            # Evict the newest entries, since words seen first tend to be the most frequent.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
            self._index[self._index >= n_retained] = 0
        dict_encoded = words.dictionary_encode()
        positions = self._positions(dict_encoded.dictionary)
        return self._ids.take(positions).take(dict_encoded.indices)

    def _positions(self, words: pa.Array) -> np.ndarray:
        """Return the cache positions of distinct `words`, encoding and inserting any misses."""
        candidate_slots = _hash_to_slots(words)
        positions, missing = np.zeros(len(words), np.int32), np.arange(len(words))
        for slots in candidate_slots:
            positions[missing] = self._index[slots[missing]]
            is_miss = pc.not_equal(
                self._words.take(positions[missing]), words.take(missing)
            )
            missing = missing[is_miss.to_numpy(False)]
        is_single_word = pc.match_substring_regex(
            words.take(missing), _SINGLE_WORD_PATTERN
        ).to_numpy(False)
        is_single_word = is_single_word & (not self._specials_in_words)
        new_ids = [
            encode(words.take(indices[start : start + _WORDS_PER_CALL]))
            for encode, indices in (
                (self._merge, missing[is_single_word]),
                (self._encode, missing[~is_single_word]),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        missing = np.concatenate([missing[is_single_word], missing[~is_single_word]])
        positions[missing] = len(self._words) + np.arange(len(missing))
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, words.take(missing)])
        primary, fallback = (slots[missing] for slots in candidate_slots)
        self._index[np.where(self._index[primary] == 0, primary, fallback)] = positions[
            missing
        ]
        return positions

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE directly to words that need no pre-tokenization, roughly halving the cost."""
        data, word_offsets = get_bytes_and_offsets(words)
        code_points = np.insert(self._letters[data], word_offsets[1:-1], ord(" "))
        merged = map(
            self._model.model.tokenize,
            code_points.tobytes().decode("utf-16-le").split(" "),
        )
        return self._by_word(
            [token.id for tokens in merged for token in tokens], word_offsets
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words for speed, splitting only where a boundary would be lost."""
        data, word_offsets = get_bytes_and_offsets(words)
        endpoints = word_offsets[[0, -1]]
        run_offsets = np.union1d(
            endpoints,
            np.setdiff1d(word_offsets, _find_word_boundaries(data, endpoints), True),
        )
        runs = to_binary_array(data, run_offsets).view(pa.string()).to_pylist()
        (encoding,) = self._model.encode_batch_fast(
            [runs], is_pretokenized=True, add_special_tokens=False
        )
        return self._by_word(encoding.ids, word_offsets)

    def _by_word(self, token_ids: list[int], word_offsets: np.ndarray) -> pa.ListArray:
        ids = np.array(token_ids, np.int32)
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _byte_level_alphabet() -> np.ndarray:
    """Return the byte-to-Unicode lookup table used by byte-level vocabularies."""
    alphabet = np.array(
        sorted(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    )
    code_points = np.arange(256, dtype="<u2")
    code_points[~np.isin(code_points, alphabet)] = alphabet[alphabet > 255]
    return code_points


def _hash_to_slots(words: pa.Array) -> list[np.ndarray]:
    """Return two candidate index slots per word, from a position-dependent hash of its bytes."""
    data, offsets = get_bytes_and_offsets(words)
    terms = (
        _mix_bits(np.arange(1, 257, dtype=np.uint64))[
            concat_ranges(0, np.diff(offsets)) & 255
        ]
        * data
    )
    hashes = _mix_bits(np.add.reduceat(terms, offsets[:-1])).view(np.int64)
    return [(hashes >> shift) & ((1 << _INDEX_BITS) - 1) for shift in (0, 32)]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = values * np.uint64(multiplier)
        values ^= values >> np.uint64(31)
    return values


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer splits regardless of context.

    These are text boundaries, a space or newline after a non-whitespace character, and a comma or
    period after an ASCII letter. Two-byte characters from U+00C0 upward are never whitespace; no
    boundary is reported after other non-ASCII characters.
    """
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, where splitting at `_find_word_boundaries` changes no token."""

    def is_split_safe(token: dict) -> bool:
        boundaries = _find_word_boundaries(
            *get_bytes_and_offsets(pa.array([token["content"]]))
        )
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            token["content"].isascii()
            and len(boundaries) == 2
            and not depends_on_context
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return (
        config["normalizer"] is None
        and all(pre_tokenizer.get(key) == value for key, value in expected.items())
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(map(is_split_safe, config["added_tokens"]))
    )
