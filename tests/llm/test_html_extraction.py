"""Tests for parsing malformed HTML, LSTM gradient checks, and text extraction on unseen pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazemill.llm.html_blocks import parse_blocks
from hazemill.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
    train_labeller,
)
from hazemill.llm.lstm import BiLstm
from hazemill.llm.tables import TABLE_SCHEMAS, read_corpus
from tests.llm.support import table
from tests.support import assert_same_rows, get_data_dir, collect_tuples

# Synthetic data: one article, wrapped in layouts with progressively less semantic markup.
ARTICLE = [
    "Harbour bridge reopens",
    "The old bridge over the harbour reopened on Monday after two years of repairs to its deck.",
    "Nobody was hurt.",
    "Engineers replaced four hundred beams, and the council expects the work to last for decades.",
]
BODY = f"<h1>{ARTICLE[0]}</h1><p>{ARTICLE[1]}<p>{ARTICLE[2]}</p>{{}}<p>{ARTICLE[3]}</p>"
NAV_LINKS = "<ul><li><a href=/>Front page</a><li><a href=/s>Sport</a><li><a href=/w>Weather</a></ul>"
READER_COMMENT = "<p>I drove over it this morning and it felt just the same as it did before, only slower."
LAYOUTS = [
    f"""<header><h1>Daily Tide</h1><p>News since 1901</header><nav>{NAV_LINKS}</nav><main><article>
    {BODY.format("<div class='ad-slot'>Boats for sale at half price, this week only.</div>")}
    <section id=comments><h2>What readers say</h2><article>{READER_COMMENT}</article></section></article>
    <aside><p>Our reporters cover the whole coast, from the cape to the river.</aside></main>
    <form><label>Get our daily mail</label></form><footer><p>Printed by the sea.</footer>""",
    f"""<div class=cookieBanner><p>This page stores small files on your device.</div>
    <div id=main-menu>{NAV_LINKS}</div><div class="wrap post-body">{BODY.format("")}</div>
    <div class="comment-list"><div>{READER_COMMENT}</div></div>
    <div class=site-footer>Daily Tide Ltd</div>""",
    f"""<div>{NAV_LINKS}</div><div>{BODY.format("")}</div><div>{NAV_LINKS}</div>
    <div>© 2021 Daily Tide. All rights reserved.</div>""",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_block_labeller(read_corpus(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a&amp;b\n&#233;&nbsp;<b>c</b>d<br>e<p>f", ["a&b é cd e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></div></p>e", ["a", "b", "c", "d", "e"]),
        (
            "<p>a<span hidden>b</span><svg><text>c</text></svg>d<p hidden>e<p>f",
            ["ad", "f"],
        ),
        ("<p>&lt;p&gt; &amp;lt; 1 < 2<![odd]>", ["<p> &lt; 1 < 2"]),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=range(7),
)
def test_parse_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <li> <td> <tr> <a> </div> <div> <b> </b> x".split())
    )
)
def test_arbitrary_nesting_does_not_drop_or_duplicate_text(parts):
    assert "".join(
        block.text for block in parse_blocks("".join(parts))
    ) == "x" * parts.count("x")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(5, 4, 3)
    lengths = np.array([3, 0, 6, 1])
    model.weights = {
        name: np.float64(weights) for name, weights in model.weights.items()
    }
    model.weights["output_bias"] = np.zeros(1)
    vectors = rng.normal(size=(10, 5))
    labels = rng.integers(0, 2, 10)

    def compute_loss(name, delta):
        model.weights[name] += delta
        logits = model.log_odds(model.embed(vectors), lengths)
        model.weights[name] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(vectors, lengths, labels).items():
        delta = rng.normal(0, 1e-5, gradient.shape)
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_lstm_learns_bidirectional_dependencies():
    def make_sequence(length, first, last):
        vectors = np.zeros((length, 2), np.float32)
        vectors[0, 0], vectors[-1, 1] = first, last
        return vectors, np.full(length, first > 0 and last > 0, np.float32)

    endpoints = [(a, b) for a in (-1, 1) for b in (-1, 1)]
    model = BiLstm(2)
    model.fit(
        [make_sequence(length, *pair) for length in range(3, 16) for pair in endpoints],
        steps=150,
    )
    for vectors, labels in (make_sequence(20, *pair) for pair in endpoints):
        assert (
            (model.log_odds(model.embed(vectors), np.array([20])) > 0) == labels
        ).all()


def test_extracts_exact_article_text_from_unseen_pages(spark, labeller):
    def get_article_text(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(part).split() for part in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    pages_df = read_corpus(spark, get_data_dir("sf0.1"), "pages")
    expected = [
        (n, url, get_article_text(page), len(get_article_text(page)))
        for n, url, page in collect_tuples(pages_df)
    ]
    assert_same_rows(extract_main_text(pages_df, labeller), expected)


@pytest.mark.parametrize("page", LAYOUTS, ids=["semantic", "named", "anonymous"])
def test_generalizes_to_unseen_layouts(labeller, page):
    assert predict_main_texts([page], labeller)[0].split("\n\n") == ARTICLE


def test_training_covers_middle_of_long_page():
    menus = f"<nav>{NAV_LINKS * 20}</nav>"
    page = f"{menus}<article>{BODY.format('')}</article>{menus}"
    blocks = parse_blocks(page)
    model = train_labeller(
        [(blocks, [block.text in ARTICLE for block in blocks])], steps=60
    )
    assert predict_main_texts([page], model)[0].split("\n\n") == ARTICLE


def test_handles_edge_case_rows_and_empty_input(spark, labeller):
    article_text = "\n\n".join(ARTICLE)
    long_text = "\n\n".join([ARTICLE[1]] * 6000)
    rows = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<nav>{NAV_LINKS}</nav>", ""),
        *[(4, "u", LAYOUTS[0], article_text)] * 2,
        (5, "u", "<article><p>" + long_text.replace("\n\n", "<p>"), long_text),
    ]
    pages_df = table(spark, [row[:3] for row in rows], TABLE_SCHEMAS["pages"])
    expected = [(n, url, text, len(text)) for n, url, _, text in rows]
    assert_same_rows(extract_main_text(pages_df, labeller), expected)
    assert predict_main_texts([""], labeller) == [""]
    empty_df = table(spark, [], TABLE_SCHEMAS["pages"])
    assert (
        collect_tuples(
            extract_main_text(empty_df, fit_block_labeller(empty_df, 1, 5, 1))
        )
        == []
    )
