"""Spelling groups against a comparison of all pairs of words."""

import random

import pytest
from pyspark.sql import functions as F

from rosterflow.llm.spelling import spelling_forms, vocabulary, words_of


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, factor=2):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= factor * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, n, len(near[w]), form.get(w), counts[form[w]] if w in form else None, root))
    return rows


def made_up_counts(rng):
    """Words over few letters, so that many are one apart, with frequent ties, and some long ones."""
    counts = {}
    while len(counts) < 500:
        counts["".join(rng.choices("abé", k=rng.choice([2, 3, 5, 5, 6, 6, 7, 8])))] = 2 ** rng.randrange(9)
    for stem in ("x" * 64, "xy" * 35, "ÿ" * 300):
        counts |= {stem: 9, stem + "a": 20, "a" + stem: 3, stem[1:]: 50, stem[:9] + "b" + stem[10:]: 3}
    return counts


@pytest.mark.parametrize("cell", [8192, 30])
def test_groups_equal_a_comparison_of_all_pairs(spark, cell):
    counts = made_up_counts(random.Random(4)) | {"a": 1000, "b": 1}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_forms(words, cell=cell).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == brute_force(counts)


def test_words_and_vocabulary(spark):
    texts = [(1, "Straße, STRASSE; Élan élan ÉLAN x2y"), (2, None), (3, ""), (4, "strasse " * 3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    words = docs.select(F.explode(words_of("text")).alias("word"))
    assert sorted(r.word for r in words.collect()) == sorted(
        ["straße", "strasse", "Élan", "élan", "Élan", "x", "y", "strasse", "strasse", "strasse"])
    assert [tuple(r) for r in vocabulary(words).collect()] == [("strasse", 4)]


def test_empty_vocabulary(spark):
    words = spark.createDataFrame([], "word string, n long")
    assert spelling_forms(words).count() == 0
