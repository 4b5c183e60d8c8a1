"""Tests for the clause grammar on examples and the fitted toxicity model on held-out labels."""

from random import Random

import pytest

from hazemill.llm import queries
from hazemill.llm.tables import read_corpus
from hazemill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from hazemill.llm.toxicity_grammar import PATTERN_WEIGHTS, build_clause_grammar
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, random_text, table
from tests.support import assert_same_rows, get_data_dir, collect_tuples

# Synthetic test examples, not directed at anyone.
ABUSIVE = [
    "You are such an IDIOT.",
    "you’re a joke",
    "I will really hurt you",
    "Kill yourself",
    "You should just die.",
    "It is not my fault, but you are a moron",
    "I said you are a loser",
    "She said hello. You idiot!",
]
HARMLESS = [
    "You are not an idiot.",
    "That was a good joke, so take out the trash.",
    "I would never hurt you",
    "You should kill the process before the batteries die.",
    "She said that you are an idiot",
    "The letter read “I will kill you” in red ink",
    "What a stupid bug. You fixed it well.",
]


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("clause", "patterns"),
    [
        ("word abuse word", ["insult"]),
        ("target link link slight slight", ["insult", "aimed"] * 2),
        ("abuse word target", ["insult", "aimed"]),
        ("target word word word abuse", ["insult"]),
        ("speaker intent word violence target", ["threat"]),
        ("word violence target", []),
        ("target link negator link abuse", ["denied"]),
        ("negator word word word abuse", ["insult"]),
        ("quote target abuse quote word word abuse", ["reported", "insult"]),
    ],
)
def test_clause_weight_is_sum_of_matched_pattern_weights(clause, patterns):
    weight = build_clause_grammar(PATTERN_WEIGHTS).weigh(clause.split())
    assert weight == pytest.approx(sum(PATTERN_WEIGHTS[name] for name in patterns))


def test_scores_depend_on_clause_context(spark):
    filtered_df = drop_toxic(
        make_documents_df(spark, enumerate(ABUSIVE + HARMLESS)), ToxicityModel()
    )
    assert_same_rows(
        filtered_df, make_documents_df(spark, enumerate(HARMLESS, len(ABUSIVE)))
    )


def test_learns_stems_without_overfitting_to_near_duplicates(spark):
    rng = Random(6)

    def make_abusive_text():
        return f"{random_text(rng, 30)} grolm{rng.randrange(999)}. Zark {random_text(rng, 30)}"

    duplicated_text = make_abusive_text()
    toxic_texts = [
        *(make_abusive_text() for _ in range(60)),
        *(f"{duplicated_text} {n}" for n in range(30)),
    ]
    rows = list(enumerate([*toxic_texts, *(random_text(rng, 60) for _ in range(400))]))
    labels_df = make_labels_df(spark, [(n, int(n < len(toxic_texts))) for n, _ in rows])
    model = fit_toxicity(make_documents_df(spark, rows), labels_df)
    assert set(model.terms) == {"grolm*", "zark"}
    unseen_rows = [
        (1, f"{random_text(rng, 50)} grolmish grolmer"),
        (2, " ".join(duplicated_text.split()[:30])),
    ]
    assert [
        row.doc_id
        for row in drop_toxic(make_documents_df(spark, unseen_rows), model).collect()
    ] == [2]


def test_held_out_precision_and_recall_exceed_thresholds(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_corpus(spark, data_dir, "labels"), "doc_id")
    metric_exprs = [
        f"sum(toxic * predicted) / sum({name})" for name in ("predicted", "toxic")
    ]
    precision, recall = labelled_df.selectExpr(*metric_exprs).first()
    assert precision > 0.95 and recall > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = read_corpus(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, sample_dir
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    documents_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (8, f"{EDGE_CASE_DOCUMENTS[-1][1]}. You fool! You pig!"),
        ],
    )
    scored_rows = score_toxicity(documents_df, ToxicityModel()).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 < row.score < 1 for row in scored_rows
    )
    flagged_rows = [
        (row.doc_id, row.n_clauses, row.worst_clause)
        for row in scored_rows
        if row.score >= 0.5
    ]
    assert flagged_rows == [(8, 2, "You fool")]
    labels = [(1, 0), (2, None), (None, 1), (5, 0), (5, 0), (6, 0), (8, 1), (99, 1)]
    model = fit_toxicity(documents_df, make_labels_df(spark, labels))
    assert drop_toxic(documents_df, model).count() >= len(EDGE_CASE_DOCUMENTS)
    assert fit_toxicity(documents_df, make_labels_df(spark, [])) == ToxicityModel()
    assert collect_tuples(score_toxicity(make_documents_df(spark, []), model)) == []
