"""Toxicity scoring based on clauses matched by a weighted grammar.

Training on labels learns additional abusive terms, in any language, and the weights of the grammar
patterns. A term is a whole word or a stem such as `idiot*`, which matches any longer word with that
prefix.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.values import sum_aggs
from hazemill.llm.arrays import parent_indices, split_batches
from hazemill.llm.tables import bounded_sample, empty_if_null, select_key_and_text
from hazemill.llm.toxicity_grammar import (
    PATTERN_WEIGHTS,
    WORD,
    WORD_CLASSES,
    Weights,
    build_clause_grammar,
)
from hazemill.llm.words import hash_shingles
from hazemill.scratch import materialize
from hazemill.validation import require_between, require_columns

MAX_TRAINING_ROWS = 200_000

# Prior log-odds: intercepts for texts without and with a matched clause, and a length coefficient
# for the latter, since longer texts accumulate more spurious matches.
TEXT_WEIGHTS = {"unmatched": -4.0, "matched": -3.0, "length": 0.0}

_CLAUSE_END = r"[.!?;\n]+"
_TOKEN = re.compile(rf"\w+(?:'\w+)?|[{WORD_CLASSES['quote'].replace(' ', '')}]")
_CUE_CLASSES = ("abuse", "slight", "violence", "harm")
_PORTION_BYTES = 4 << 20

_DEDUP_SHINGLE_WORDS = 5
_STEM_LENGTHS = range(3, 11)
_MAX_FREQUENT_TERMS = 200_000
_MAX_CANDIDATE_TERMS = 1000
_MIN_DOC_FREQUENCY = 3
_MIN_TOXIC_FRACTION = 0.01
_MIN_PRECISION = 0.7
_MIN_GAIN_PER_TEXT = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Learned abusive `terms` and feature `weights`. Defaults to the untrained grammar."""

    terms: tuple[str, ...] = ()
    weights: dict[str, float] = field(
        default_factory=lambda: PATTERN_WEIGHTS | TEXT_WEIGHTS
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each `doc_id` with a `score` from 0 to 1, `n_clauses` matched and the `worst_clause`.

    All clauses are scored, with no limit on text or clause length. Null and empty texts score the
    same as any unmatched text. Ties for `worst_clause` go to the first clause. Duplicate rows and
    null ids are preserved, empty input returns no rows, and other columns are ignored.
    """
    scored = select_key_and_text(documents).select(
        "doc_id", _predict_toxicity(model).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, limit: float = 0.5
) -> DataFrame:
    """Keep documents with a toxicity score below `limit`, preserving all columns and duplicates."""
    require_columns(documents, ["text"])
    return documents.filter(_predict_toxicity(model).score < limit)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Fit a model on the texts of a hash-based sample of at most `max_rows` labels.

    Null labels and labels without a matching document are skipped. Exact duplicates and most
    near-duplicates count once. Returns the default model unless both classes are present.
    """
    require_columns(labels, ["doc_id", "toxic"], "the labels")
    require_between("max_rows", max_rows, 1, MAX_TRAINING_ROWS)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    examples = materialize(
        select_key_and_text(documents)
        .join(F.broadcast(bounded_sample(valid_labels, max_rows)), "doc_id")
        .groupBy(
            F.arrow_udf(_min_shingle_hashes, "long")("text").alias("family"), "toxic"
        )
        .agg(F.min("text").alias("text"))
        .repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()
    terms = _learn_terms(
        examples, max(_MIN_DOC_FREQUENCY, _MIN_TOXIC_FRACTION * class_counts[True])
    )
    return ToxicityModel(terms, _learn_weights(examples, terms))


class _Matcher:
    """Matches clauses against the lexicon and grammar.

    Clauses without a cue word always have zero weight, so they are filtered out first.
    """

    def __init__(self, terms: tuple[str, ...], weights: Weights) -> None:
        self._grammar = build_clause_grammar(weights)
        self._stems = tuple(term[:-1] for term in terms if term.endswith("*"))
        self._classes = {
            word: name for name in WORD_CLASSES for word in WORD_CLASSES[name].split()
        }
        self._classes |= {term: "abuse" for term in terms if not term.endswith("*")}
        cues = [word for word, name in self._classes.items() if name in _CUE_CLASSES]
        self._cue = "|".join(map(_cue_pattern, sorted({*cues, *terms})))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, str, Any]]:
        """Yield (text index, clause, weight) for each clause with a nonzero weight."""
        candidate_rows = np.flatnonzero(self._has_cue(texts))
        clause_lists = pc.split_pattern_regex(texts.take(candidate_rows), _CLAUSE_END)
        clauses = clause_lists.flatten()
        text_indices = candidate_rows[pc.list_parent_indices(clause_lists).to_numpy()]
        clause_indices = np.flatnonzero(self._has_cue(clauses))
        for text_index, clause in zip(
            text_indices[clause_indices], clauses.take(clause_indices).to_pylist()
        ):
            weight = self._grammar.weigh(map(self._class_of, _tokenize(clause)))
            if np.any(weight):
                yield text_index, clause, weight

    def _has_cue(self, texts: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(texts, self._cue, ignore_case=True).to_numpy(
            False
        )

    def _class_of(self, word: str) -> str:
        return (
            "abuse"
            if word[:-1].startswith(self._stems)
            else self._classes.get(word, WORD)
        )


def _cue_pattern(term: str) -> str:
    """Build a regex for `term`. Arrow's word boundaries only work next to ASCII letters."""
    prefix, suffix = (
        r"\b" * (char.isascii() and char.isalpha()) for char in (term[0], term[-1])
    )
    return prefix + re.escape(term.rstrip("*")) + suffix


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(text.lower().replace("’", "'"))


def _text_features(texts: pa.Array, matched: np.ndarray) -> np.ndarray:
    length = np.sqrt(pc.binary_length(texts).to_numpy() / 1000)
    return np.column_stack([~matched, matched, matched * length])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _predict_toxicity(model: ToxicityModel) -> Column:
    matcher = _Matcher(model.terms, model.weights)
    text_weights = [model.weights[name] for name in TEXT_WEIGHTS]

    @F.arrow_udf("score double, n_clauses long, worst_clause string")
    def score_batch(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts), np.int64)
        max_weights = np.full(len(texts), -np.inf)
        worst_clauses = [None] * len(texts)
        for text_index, clause, weight in matcher.matches(texts):
            totals[text_index] += weight
            counts[text_index] += 1
            if weight > max_weights[text_index]:
                max_weights[text_index], worst_clauses[text_index] = (
                    weight,
                    clause.strip(),
                )
        scores = _sigmoid(totals + _text_features(texts, counts > 0) @ text_weights)
        fields = {
            "score": scores,
            "n_clauses": counts,
            "worst_clause": pa.array(worst_clauses, "string"),
        }
        return pa.record_batch(fields).to_struct_array()

    return score_batch(empty_if_null("text"))


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which near-duplicates are likely to share."""
    shingles, offsets = hash_shingles(texts, _DEDUP_SHINGLE_WORDS)
    hashes_per_text = np.split(shingles.view(np.int64), offsets[1:-1])
    return pa.array(
        [hashes.min() if len(hashes) else None for hashes in hashes_per_text],
        pa.int64(),
    )


def _extract_terms(text: str) -> Counter:
    """Map each word and stem in `text` to its use count: the number of distinct words it matches."""
    words = set(_tokenize(text))
    stems = [
        f"{word[:size]}*"
        for size in _STEM_LENGTHS
        for word in words
        if len(word) > size
    ]
    return Counter([*words, *stems])


def _count_terms(
    among: set[str] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _PORTION_BYTES):
        doc_counts, use_counts = Counter(), Counter()
        for term_counts in map(_extract_terms, batch["text"].to_pylist()):
            for term in (
                term_counts if among is None else among.intersection(term_counts)
            ):
                doc_counts[term] += 1
                use_counts[term] += term_counts[term]
        columns = [
            list(doc_counts),
            list(doc_counts.values()),
            list(use_counts.values()),
        ]
        yield pa.record_batch(
            columns, pa.schema(dict(term="string", texts="int64", uses="int64"))
        )


def _list_terms(
    numbers: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _PORTION_BYTES):
        rows = [
            [
                (numbers[term], term_counts[term])
                for term in term_counts.keys() & numbers.keys()
            ]
            for term_counts in map(_extract_terms, batch["text"].to_pylist())
        ]
        yield pa.record_batch(
            {"terms": pa.array(rows, pa.map_(pa.int16(), pa.int32()))}
        )


def _learn_terms(examples: DataFrame, min_doc_frequency: float) -> tuple[str, ...]:
    """Select frequent, high-precision terms that best cover the toxic examples."""

    def aggregate_term_counts(texts: DataFrame, among: set[str] | None) -> DataFrame:
        partial_counts = texts.mapInArrow(
            partial(_count_terms, among), "term string, texts long, uses long"
        )
        return partial_counts.groupBy("term").agg(*sum_aggs("texts", "uses"))

    toxic_texts = examples.filter("toxic")
    frequent = aggregate_term_counts(toxic_texts, None).filter(
        F.col("texts") >= min_doc_frequency
    )
    frequent = frequent.orderBy(F.desc("texts"), "term").limit(_MAX_FREQUENT_TERMS)
    toxic_counts = dict(frequent.drop("texts").collect())
    clean_counts = dict(
        aggregate_term_counts(examples.filter("NOT toxic"), set(toxic_counts))
        .drop("texts")
        .collect()
    )
    precision = {
        term: count / (count + clean_counts.get(term, 0) + 1)
        for term, count in toxic_counts.items()
    }
    stop_words = [
        words for name, words in WORD_CLASSES.items() if name not in _CUE_CLASSES
    ]
    high_precision_terms = {
        term for term in toxic_counts if precision[term] >= _MIN_PRECISION
    }
    candidates = sorted(
        high_precision_terms.difference(_extract_terms(" ".join(stop_words))),
        key=lambda term: (
            -toxic_counts[term] * precision[term],
            term.endswith("*"),
            -len(term),
            term,
        ),
    )[:_MAX_CANDIDATE_TERMS]

    term_to_id = {term: term_id for term_id, term in enumerate(candidates)}
    term_counts = toxic_texts.mapInArrow(
        partial(_list_terms, term_to_id), "terms map<short, int>"
    ).toArrow()
    term_weights = {term: precision[term] ** 2 for term in candidates}
    return _select_covering_terms(
        term_counts["terms"].combine_chunks(),
        term_weights,
        min_doc_frequency * _MIN_GAIN_PER_TEXT,
    )


def _select_covering_terms(
    term_counts: pa.MapArray, term_weights: dict[str, float], min_gain: float
) -> tuple[str, ...]:
    """Select terms greedily by coverage gain. Each use of a term halves a toxic text's residual.

    This skips ordinary words that are frequent only because a toxic text has near-duplicates.
    Terms that overlap a selected term by prefix gain nothing from the texts that contain it.
    """
    terms = list(term_weights)
    weights = np.array(list(term_weights.values()))
    stems = [term.rstrip("*") for term in terms]
    term_ids = term_counts.keys.to_numpy()
    coverage = 1 - 0.5 ** term_counts.items.to_numpy()
    text_indices = parent_indices(np.diff(term_counts.offsets))
    residuals = np.ones(len(term_counts))
    selected = []
    while len(term_ids):
        gains = (
            np.bincount(term_ids, residuals[text_indices] * coverage, len(terms))
            * weights
        )
        best = gains.argmax()
        if gains[best] < min_gain:
            break
        selected.append(terms[best])
        covered_texts = text_indices[term_ids == best]
        residuals[covered_texts] *= 1 - coverage[term_ids == best]
        overlaps = np.array(
            [
                stem.startswith(stems[best]) or stems[best].startswith(stem)
                for stem in stems
            ]
        )
        keep_mask = ~(overlaps[term_ids] & np.isin(text_indices, covered_texts))
        term_ids = term_ids[keep_mask]
        text_indices = text_indices[keep_mask]
        coverage = coverage[keep_mask]
    return tuple(selected)


def _learn_weights(examples: DataFrame, terms: tuple[str, ...]) -> dict[str, float]:
    """Fit a logistic regression on pattern counts, regularized towards the default weights."""
    matcher = _Matcher(terms, dict(zip(PATTERN_WEIGHTS, np.eye(len(PATTERN_WEIGHTS)))))
    prior = PATTERN_WEIGHTS | TEXT_WEIGHTS

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(PATTERN_WEIGHTS)))
            for text_index, _, pattern_counts in matcher.matches(batch["text"]):
                counts[text_index] += pattern_counts
            features = np.hstack(
                [counts, _text_features(batch["text"], counts.any(axis=1))]
            )
            yield pa.record_batch(
                dict(zip(prior, features.T)) | {"toxic": batch["toxic"]}
            )

    schema = "".join(f"{name} double, " for name in prior) + "toxic boolean"
    table = examples.mapInArrow(extract_features, schema).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = np.column_stack([table[name].to_numpy() for name in prior])
    weights = _fit_logistic_regression(
        features, table["toxic"].to_numpy(), np.array(list(prior.values()))
    )
    return dict(zip(prior, weights.tolist()))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights by Newton's method with step halving, under a unit-variance Gaussian prior."""

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, -1, 1) * (features @ weights)
        return np.logaddexp(0, margins).sum() + np.square(weights - prior).sum() / 2

    weights, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-6:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, features.T @ (probs - labels) + weights - prior)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
