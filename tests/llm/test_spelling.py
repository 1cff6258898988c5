"""Spelling groups against a comparison of all pairs of words; all texts are made up for these tests."""

import collections
import random
import re

import pytest

from changelens.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(texts, min_length=5, min_count=3):
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lower = collections.Counter()
    for w, n in counts.items():
        lower[w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))] += n
    n = {w: c for w, c in lower.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    stems = ["colour", "straße", "Élan", "aabbaa", "theatre", "ÿzÀÖ÷×", "centimetre", "z" * 60]
    words = []
    for stem in stems:
        word = stem
        for n in (64, 30, 13, 6, 3, 3, 2):
            words += [word] * n
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abzéÿ") + word[i:], word[:i] + rng.choice("azÀ") + word[i + 1 :]])
    words += ["".join(rng.choices("abé", k=rng.randint(4, 6))) for _ in range(3000)] + ["q" * 3000] * 3 + ["q" * 2999 + "r"] * 7
    rng.shuffle(words)
    return [rng.choice([" ", ", ", "1"]).join(words[i : i + 40]) for i in range(0, len(words), 40)] + [None, "", "COLOUR Theatre"]


def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    assert sorted(map(tuple, spelling.variant_groups(table).collect())) == grouped(texts)
    assert spelling.variant_groups(table.limit(0)).count() == 0


def test_several_passes_over_the_filters_find_the_same(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "REGION", 2)
    monkeypatch.setattr(spelling, "PASS", 4)
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert sorted(map(tuple, spelling.variant_groups(table).collect())) == grouped(texts)
