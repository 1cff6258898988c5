"""Similarity groups against a comparison of all pairs; all texts are made up for these tests."""

import itertools
import random

import numpy as np
import pytest

from changelens.llm import jaccard_join


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else {tuple(words)} - {()}


def grouped(texts, size, percent):
    sets = {d: shingles(t, size) for d, t in texts.items()}
    parent = {d: d for d in texts}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a, b in itertools.combinations(texts, 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return sorted((d, len(sets[d]), root(d)) for d in texts)


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Stars of copies around an original, chains of edits, short texts, boilerplate, copies and odd rows."""
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    out = []
    for size, keep in ((148, True), (148, False), (60, True), (400, True)):
        base = prose(size)
        out += [base] * keep + [edited(rng, base, rng.randint(1, 6)) for _ in range(90)]
        again = edited(rng, base, 4)  # copies of a copy share its edits
        out += [edited(rng, again, rng.randint(0, 3)) for _ in range(30)]
    chain = prose(200)
    for _ in range(40):
        chain = edited(rng, chain, 2)
        out.append(chain)
    notice = prose(60)
    out += [prose(10) + notice for _ in range(40)] + [prose(n) for n in range(1, 40)] * 2
    short = prose(14)
    out += [short[:n] for n in range(15)] + [prose(5000)]
    out += [out[-1][:-9]]
    texts = [rng.choice(" \n").join(w) for w in out] + [None, "", " \n", "A b", "a B", "é " * 50]
    rng.shuffle(texts)
    return dict(enumerate(texts, 7))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts, size, percent):
    table = spark.createDataFrame([(d, t, 1, "k") for d, t in texts.items()], "doc_id bigint, text string, node int, keys string").repartition(3)
    found = jaccard_join.similar_groups(table, size, percent)
    assert sorted(map(tuple, found.collect())) == grouped(texts, size, percent)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for size in (*range(10, 60), 300, 2000):
        base = rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2)
        for percent in (90, 80):
            gone = size * (100 - percent) // 100
            x, y = np.unique(base), np.unique(base[gone:])
            assert 100 * len(y) >= percent * len(x)
            assert np.intersect1d(jaccard_join.join_keys(x, percent), jaccard_join.join_keys(y, percent)).size or not gone


def test_candidate_sets_are_shuffled_once(spark, monkeypatch):
    plans, saved, broadcasts = {}, jaccard_join.saved, "spark.sql.autoBroadcastJoinThreshold"

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return saved(df, name)

    monkeypatch.setattr(jaccard_join, "saved", noted)
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join(words[1:])), (2, " ".join(words[1:])), (3, "other words")]
    spark.conf.set(broadcasts, "-1")
    try:
        found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90).collect()
    finally:
        spark.conf.unset(broadcasts)
    assert sorted(map(tuple, found)) == [(1, 58, 1), (2, 57, 1), (2, 57, 1), (3, 1, 3)]
    # Both sides of the join, and the ids that choose the texts.
    assert plans["candidate-shingles"].count("Exchange hashpartitioning(id1") == 2
    assert "Exchange hashpartitioning(root" not in plans["candidate-shingles"]


def test_odd_tables(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (4, "x y z"), (4, "p q r s"), (9, "x  Y\nz"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [tuple(r) for r in jaccard_join.similar_groups(table, 3, 90).collect()]
    assert sorted(found, key=str) == sorted([(None, 2, None), (None, 2, None), (4, 1, 4), (4, 2, 4), (9, 1, 4), (3, 0, 3)], key=str)
    assert jaccard_join.similar_groups(table.limit(0)).count() == 0
