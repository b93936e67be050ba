"""Quality scores on held-out documents. Words and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm.quality import (
    _STYLES,
    FACT_BUCKETS,
    STEM_WEIGHT,
    WORD_BUCKETS,
    QualityModel,
    _facts,
    _lessons,
    _Linear,
    _text_rows,
)


def test_held_out_documents_with_inflected_insults_are_found(spark):
    draw = random.Random(5)
    stems = ["".join(draw.choices("abcdefghilmnoprstu", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        words = [draw.choice(stems) + draw.choice(["", "en", "ung", "s"]) for _ in range(draw.randint(5, 400))]
        if i % 3 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "zwokk" + draw.choice(["", "en", "ung", "s", "heit", "lich"]))
        rows.append((i, " ".join(words), "web", "de", i % 3 > 0))
    odd = [(1000, None, None, None, None), (1001, "", "web", "de", None), (1002, "x " * 100_000, "web", "de", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, lang string, is_good boolean")
    model = QualityModel.train(docs, docs.filter("doc_id < 600").select("doc_id", "is_good"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(docs)["score"].alias("score")).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == good for i, *_, good in rows if i >= 600]
    assert sum(right) / len(right) > 0.95


def test_without_labels_every_document_is_accepted(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = QualityModel.train(docs, spark.createDataFrame([], "doc_id long, is_good boolean"))
    assert docs.filter(model.score(docs)["score"] >= 0.5).count() == 2


def test_every_unlabelled_document_teaches_the_other_view(spark):
    docs = spark.range(7000).selectExpr("id AS doc_id", "concat('word ', if(id % 7 < 3, 'zwokk', 'fine')) AS text",
                                        "if(id % 7 < 3, 'spam', 'news') AS source").repartition(6)
    views = [_Linear(WORD_BUCKETS + _STYLES), _Linear(FACT_BUCKETS)]
    # Only the second view knows anything: it is sure about both sources.
    for source, weight in (("news", 9.0), ("spam", -9.0)):
        of_source = docs.filter(f"source = '{source}'")
        views[1].weights[of_source.select(_facts(of_source)[0].alias("f")).first()["f"]] = weight
    text, facts = _lessons(docs, views, 0.97)
    assert not facts.any()
    rows = _text_rows(pa.array(["word fine", "word zwokk"]))
    fine, zwokk = (set(rows.columns[(rows.owner == i) & (rows.columns < WORD_BUCKETS)]) for i in range(2))
    (common,), (good,), (poor,) = fine & zwokk, fine - zwokk, zwokk - fine
    assert text[good] == pytest.approx(np.log((4000 * STEM_WEIGHT + 1) / 4002 / (1 / 3002)), abs=1e-3)
    assert text[poor] == pytest.approx(np.log(1 / 4002 / ((3000 * STEM_WEIGHT + 1) / 3002)), abs=1e-3)
    assert abs(text[common]) < 1e-3
