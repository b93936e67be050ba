"""Winnowing against its definition, window by window."""

import random

from pyspark.sql import functions as F

from rosterflow.llm.fingerprints import fingerprint, hashes, likeness, positions


def test_every_window_keeps_its_smallest_hash_rightmost(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "one", "a b c d e", "a " * 40, *(" ".join(rng.choices("abc", k=rng.randrange(60)))
                                                            for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = fingerprint(F.col("text"), window=1)
    rows = docs.select("doc_id", every.alias("all"), fingerprint(F.col("text")).alias("own"),
                       positions(every).alias("places"), positions(fingerprint(F.col("text"))).alias("kept")).collect()
    for row in rows:
        values = [p >> 31 for p in row["all"]]
        assert row.places == list(range(len(values)))
        want = []
        for i in range(max(len(values) - 7, 1)):
            window = values[i:i + 8]
            at = i + max(j for j, v in enumerate(window) if v == min(window))
            if at not in want:
                want.append(at)
        assert row.kept == want
        assert [p >> 31 for p in row.own] == [values[i] for i in want]


def test_shared_passages_of_twelve_words_are_found(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    pairs = []
    for _ in range(100):
        passage = [word() for _ in range(12)]
        pairs.append(tuple(" ".join([word() for _ in range(rng.randrange(30))] + passage + [word()] * rng.randrange(9))
                           for _ in "ab"))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        likeness(hashes(fingerprint(F.col("a"))), hashes(fingerprint(F.col("b")))).alias("near"),
        likeness(hashes(fingerprint(F.col("a"))), hashes(fingerprint(F.col("a")))).alias("same")).collect()
    assert all(r.near > 0 and r.same == 1 for r in rows)
