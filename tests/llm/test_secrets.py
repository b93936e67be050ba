"""Secret spans against plain pattern search, and the models on held-out strings.

All keys and passwords here are made up for the tests."""

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from rosterflow.llm.secrets import RANDOM, RandomnessModel, known_spans, labelled_values, secret_spans

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)


def brute_force(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def made_up_texts():
    rng = random.Random(4)
    parts = ["token", "=", "PassWord", ": ", "'", '"', "  ", "api_key", "apikey", "secret=", "0123456789abcdef", "é", "👍",
             "AKIA", "ABCDEFGHIJ1234", "abcdefgh", "\n", "x", "token=secret:", "abcdefghijkl", "/", "-"]
    return [None, "", "token=password:abcdefghijklmnop", *("".join(rng.choices(parts, k=rng.randrange(1, 25)))
                                                          for _ in range(400))]


def random_strings(n, seed):
    return [base64.b64encode(hashlib.sha256(f"{seed}{i}".encode()).digest()).decode()[:32] for i in range(n)]


def ordinary_names(n, seed):
    rng = random.Random(seed)
    words = ["user", "account", "Total", "value", "page", "Index", "row", "count", "list", "of", "the", "2024", "v2"]
    return ["_".join(rng.choices(words, k=6)) for _ in range(n)]


def test_fixed_forms_equal_pattern_search(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", known_spans(F.col("text")).alias("spans")).collect()
    for row in rows:
        assert [(s.start, s["rank"], s.end, s.kind) for s in row.spans] == brute_force(texts[row.doc_id] or "")


def test_models_tell_random_strings_from_names(spark):
    samples = [(s, True) for s in random_strings(300, 1)] + [(s, False) for s in ordinary_names(300, 1)] + [(None, True)]
    model = RandomnessModel.train(spark.createDataFrame(samples, "value string, is_random boolean"))
    held_out = [(s, True) for s in random_strings(200, 2)] + [(s, False) for s in ordinary_names(200, 2)]
    rows = spark.createDataFrame(held_out, "value string, is_random boolean").select(
        "is_random", (model.ratio(F.col("value")) > 2).alias("found")).collect()
    assert sum(r.is_random == r.found for r in rows) >= 390
    key, name = random_strings(1, 3)[0], ordinary_names(1, 3)[0]
    text = f"é {key} then {name} and token = {random_strings(1, 4)[0]}"
    spans = spark.createDataFrame([(text,), (None,)], "text string").select(
        secret_spans(F.col("text"), model).alias("s")).collect()
    assert [(s.kind, text[s.start:s.end].startswith(key)) for s in spans[0].s] == [(RANDOM, True), ("assign", False)]
    assert spans[1].s == []


def test_random_strings_are_found_where_no_text_has_a_fixed_form(spark):
    paths = ["/2019/05/how-to-bake-bread-at-home", "wp-content/uploads/2020/11/kitchen-garden", "getElementsByClassName2"]
    texts = [(s, True) for s in random_strings(200, 5)] + [(s, False) for s in [*ordinary_names(200, 5), *paths]]
    docs = spark.createDataFrame([*texts, (None, False)], "text string, is_random boolean")
    model = RandomnessModel.train(labelled_values(docs))
    rows = docs.select("text", "is_random", secret_spans(F.col("text"), model).alias("spans")).collect()
    assert sum(r.is_random and len(r.spans) == 1 for r in rows) >= 195
    assert [r.text for r in rows if r.spans and not r.is_random] == []
