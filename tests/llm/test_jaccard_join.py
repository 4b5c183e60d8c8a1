"""The LSH forest and the join on it, against comparing all pairs."""

from random import Random

import pyarrow as pa
import pytest

from hazemill.llm import jaccard_join as join
from hazemill.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_join,
)
from hazemill.llm.lsh_forest import (
    DEPTH,
    find_candidate_links,
    expected_recall,
    tune_prefix_depths,
    minhash_signatures,
)
from hazemill.llm.words import hash_shingles
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_jaccard_clusters(rows, threshold=0.8, size=5):
    ids, texts = zip(*((doc_id, text or "") for doc_id, text in rows))
    sets = [
        {tuple(words[at : at + size]) for at in range(max(len(words) - size, 0) + 1)}
        - {()}
        for words in map(split_words, texts)
    ]

    def linked(a, b):
        common = len(sets[a] & sets[b])
        either = len(sets[a]) + len(sets[b]) - common
        return texts[a] == texts[b] or (either and common / either >= threshold)

    return brute_force_components(ids, linked)


def apply_random_edits(random, text, edits):
    words = text.split()
    for _ in range(edits):
        words[random.randrange(len(words))] = random_text(random, 1)
    return " ".join(words)


def test_labels_agree_as_often_as_shingles_do():
    words = random_text(Random(0), 94 * 200, 10**9).split()
    texts = [
        " ".join(words[at : at + n])
        for at in range(0, len(words), 94)
        for n in (94, 76)
    ]
    keys = (
        minhash_signatures(*hash_shingles(pa.array(texts), 5), trees=32)
        .flatten()
        .to_numpy()
    )
    whole, part = keys.reshape(-1, 2, 32).swapaxes(0, 1)
    for depth in (1, 3, 6, 8):
        agree = (whole ^ part) >> (8 * (DEPTH - depth)) == 0
        assert agree.mean() == pytest.approx(0.8**depth, abs=0.025)


def test_prefixes_are_shortened_just_enough_and_crowded_trees_stay_deep():
    neighbours = {(tree, depth): 10**6 for tree in range(4) for depth in range(DEPTH)}
    total = []
    for threshold, recall in [
        (0.95, 0.9999),
        (0.8, 0.999),
        (0.8, 0.9999),
        (0.5, 0.9999),
    ]:
        depths = tune_prefix_depths(neighbours, 32, threshold, recall)
        assert expected_recall(depths, threshold) >= recall
        assert depths[:4] == [DEPTH] * 4
        total.append(sum(depths))
    assert total == sorted(set(total), reverse=True) and total[0] == 32 * DEPTH
    with pytest.raises(ValueError, match="too few"):
        JaccardSettings(threshold=0.1, trees=2)


def test_a_leaf_that_spans_many_partitions_stays_connected_by_few_links(
    spark, any_size
):
    nodes = spark.range(200).selectExpr("id AS node", "array(7L) AS signature")
    links = set(collect_tuples(find_candidate_links(nodes, 1, 1.0, 0.9)[0]))
    assert links >= {(n, n + 1) for n in range(199)} and len(links) < 220


def test_links_and_classes_are_those_of_all_pairs(spark, any_size, monkeypatch):
    random = Random(3)
    original = random_text(random, 150)
    passage = random_text(random, 100)
    chain = [random_text(random, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(random, chain[-1], 2))
    pairs = [random_text(random, random.randrange(1, 120)) for _ in range(40)]
    texts = [
        *(
            apply_random_edits(random, original, random.randrange(4))
            for _ in range(120)
        ),
        *chain,
        *pairs,
        *(
            apply_random_edits(random, text, random.randrange(3)).upper()
            for text in pairs
        ),
        "a b c d e f g h i",
        "a b c d e f g h",
    ]
    sharing = [f"{passage} {random_text(random, 35)}" for _ in range(150)]
    rows = list(enumerate(random.sample(texts + sharing, len(texts + sharing))))
    tally, checked = join.tally_links, []
    monkeypatch.setattr(
        join, "tally_links", lambda *a: checked.append(a[0]) or tally(*a)
    )
    found = jaccard_join(make_documents_df(spark, rows), JaccardSettings(part_texts=16))
    assert_same_rows(found, brute_force_jaccard_clusters(rows))
    assert len({row.text for row in checked[0].collect()}.intersection(sharing)) < 16


def test_one_of_a_loose_crowd_stays_and_so_do_those_that_link_with_none(spark):
    random = Random(8)
    original = random_text(random, 150)
    rows = [
        (n, apply_random_edits(random, original, random.randrange(7)))
        for n in range(150)
    ]
    kept = drop_near_duplicates(
        make_documents_df(spark, rows), JaccardSettings(part_texts=16)
    )
    assert_same_rows(
        kept.select("doc_id"),
        list({row[1:2] for row in brute_force_jaccard_clusters(rows)}),
    )


def test_a_tight_crowd_is_counted_without_comparing_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        join, "_exact_finder", lambda *_: pytest.fail("a tile was compared")
    )
    page = random_text(Random(9), 200)
    crowd = spark.range(5000).selectExpr(
        "id AS doc_id", f"'{page} visitor ' || id AS text"
    )
    assert collect_tuples(
        jaccard_join(crowd).groupBy("class_id", "n_links").count()
    ) == [(0, 4999, 5000)]


def test_other_thresholds_and_shingle_sizes(spark):
    random = Random(4)
    bases = [random_text(random, 30) for _ in range(40)]
    rows = [
        (n, apply_random_edits(random, bases[n % 40], random.randrange(6)))
        for n in range(160)
    ]
    found = jaccard_join(
        make_documents_df(spark, rows), JaccardSettings(threshold=0.5, shingle_words=2)
    )
    assert_same_rows(found, brute_force_jaccard_clusters(rows, 0.5, 2))


def test_odd_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (8, EDGE_CASE_DOCUMENTS[-1][1] + " and more"),
        (9, "a text WITHOUT an id"),
    ]
    assert_same_rows(
        jaccard_join(make_documents_df(spark, rows)), brute_force_jaccard_clusters(rows)
    )
    kept = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        kept, make_documents_df(spark, [rows[n] for n in (0, 2, 4, 6, 7, 8, 10)])
    )


def test_an_empty_table(spark):
    assert collect_tuples(jaccard_join(make_documents_df(spark, []))) == []
