"""Benchmark passages against a search word by word."""

import random
import re

from pyspark.sql import functions as F

from rosterflow.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    found, hits, seen = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(window, len(own))
        parts = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(found) - n + 1):
            if n and tuple(found[i:i + n]) in parts:
                hits |= set(range(i, i + n))
                seen.add(item)
    return len(found), sorted(hits), sorted(seen)


def test_hits_equal_a_search_of_every_window(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "C", "dé", "e1", "the", "The", "ß"]  # few words, so that windows meet by chance
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 4, 5, 9])))) for i in range(12)]
    items += [(50, None), (51, "..."), (52, items[3][1]), (3, items[3][1]), (None, "a b c d")]
    texts = [None, "", "-", "a", *(rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(60)))
                                   for _ in range(80))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [i for i in items if i[0] is not None]
    for block in (200_000, 7):
        found = contamination(docs, benchmark, window=4, block=block)
        rows = docs.select("doc_id", found.alias("f")).select("doc_id", "f.*").collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert (row.n_words, row.hits, row["items"]) == brute_force(texts[row.doc_id], named, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert docs.select(F.size(contamination(docs, benchmark)["hits"])).first()[0] == 0
    assert docs.limit(0).select(contamination(docs, docs.withColumnRenamed("doc_id", "item_id"))).count() == 0
