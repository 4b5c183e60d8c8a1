"""Small test corpora and plain Python reference implementations of the operators."""

import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import combinations
from random import Random

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from hazemill.llm.tokenizer import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR
from tests.support import make_df

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Column names that the operators use internally.
CLASHING_NAMES = """row digest node component salt salts size length piece start position block
    score verdict segment turns n_words n_chars n_tokens shard vector dims offset""".split()


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


# Synthetic: nulls in each column, empty and wordless texts, duplicate rows and ids, very long text.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t ?! "),
    (None, "A text without an id."),
    (5, "The same row, twice."),
    (5, "The same row, twice."),
    (5, "Another text under the same id."),
    (6, "İstanbul’da ÇOK güzel bir gün 🌲 日本語のテキスト <|endoftext|> nul\x00here"),
    (-7, random_text(Random(0), 60_000)),
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that collide with internal names."""
    df = make_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


@cache
def load_tokenizer(file: str = DEFAULT_FILE) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file)
    )


@cache
def load_sentencepiece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(
            os.environ[TOKENIZER_DIR_ENV_VAR], SENTENCEPIECE_MODEL_FILE
        )
    )


@cache
def encode_text(text: str | None, file: str = DEFAULT_FILE) -> list[int]:
    if file == SENTENCEPIECE_MODEL_FILE:
        return load_sentencepiece_model().encode(text or "")
    return load_tokenizer(file).encode(text or "", add_special_tokens=False).ids


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs and return (id, minimum id in its connected component, degree) per row."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                components[i] |= components[j]
                for row in components[j]:
                    components[row] = components[i]
    component_ids = [
        min({ids[row] for row in rows} - {None}, default=None) for rows in components
    ]
    return list(zip(ids, component_ids, degrees))
