"""Ranked search against a plain scoring of every document; all texts are made up for these tests."""

import collections
import math
import random
import re

import pytest

from changelens.llm import lexical_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def split(text):
    return re.findall(TERM, (text or "").translate(LOWER))


def ranked(docs, items, k):
    """Every document scored for every item."""
    bags = [(d, collections.Counter(split(t))) for d, t in docs]
    n = sum(bool(b) for _, b in bags)
    total = sum(sum(b.values()) for _, b in bags)
    df = collections.Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for d, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t in split(text) if t in bag
            )
            if score > 0:
                scored.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Été", "ÉTÉ", "x_y", "日本", "A1"]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    docs = [prose(rng.randint(1, 90)) for _ in range(700)] + [prose(40)] * 120 + [prose(15_000), None, "", " .,;", "w1", "W1"]
    rng.shuffle(docs)
    items = [(i, prose(rng.randint(1, 40))) for i in range(25)] + [(90, None), (91, ""), (92, "nowhere seen"), (93, docs[5]), (94, "w1 w1 W1 w2")]
    return list(enumerate(docs, 10)), items


@pytest.mark.parametrize("block", [2_000_000, 500])
def test_best_documents_equal_a_full_scoring(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", block)
    docs, items = corpus
    table = spark.createDataFrame([(d, t, 1, 2) for d, t in docs], "doc_id bigint, text string, n int, score int").repartition(3)
    found = lexical_search.search(table, spark.createDataFrame(items, "query_id int, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 20)


def test_reading_stops_early(corpus):
    """The lists of a rare and a frequent term are not read to their ends."""
    import numpy as np

    size = 100_000
    document = np.concatenate([np.arange(size), np.arange(0, size, 1000)])
    term = np.concatenate([np.zeros(size, int), np.ones(size // 1000, int)])
    impact = np.concatenate([np.arange(size) % 50 + 1, np.full(size // 1000, 900)])
    lists = lexical_search.ImpactLists(document, term, impact, size, 2)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            read.append(np.size(at) if isinstance(at, np.ndarray) else 0)
            return np.asarray(self).__getitem__(at)

    lists.document = lists.document.view(Counted)
    found, scores = lists.top(np.array([1, 1]), 5)
    want = sorted((-(d % 50 + 1 + 900 * (d % 1000 == 0)), d) for d in range(size))[:5]
    assert list(zip((-scores).tolist(), found.tolist(), strict=True)) == want
    assert sum(read) < size / 10


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "A"), (1, "b"), (1, "b")], "query_id int, text string")
    found = [(r.query_id, r["rank"], r.doc_id) for r in lexical_search.search(docs, items).collect()]
    assert sorted(found, key=str) == sorted([(q, r, d) for q in (None, 1, 1) for r, d in ((1, 3), (2, 3), (3, None))], key=str)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
