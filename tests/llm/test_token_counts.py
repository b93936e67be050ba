"""Token counts against the tokenizer's own encoding of whole texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from rosterflow.llm.token_counts import WordCounts, token_counter

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up texts with spaces, signs, scripts and control characters where encoders tend to differ.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "the  quick   brown", "▁x ▁", "a▁b", "<s> </s> <unk> <0x0A>", "1 234,56",
         "line\r\n\tend;\r\n", "日本語のテキスト 混ぜる", "é ﬁ Ａ", "\U0001F600\U0001F600 x", "\x00 a\x00b", "nbsp x 　 y",
         "x" * 5000, "ab " * 3000, " " * 100 + "z", "Straße façade naïve"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=MODEL)


def test_counts_equal_whole_encodings(spark, model):
    rng = random.Random(5)
    signs = ["a", "the", "ing", " ", "  ", "▁", "\n", "\r", ".", "9", "é", "字", "\U0001F600", "_", "Token", "er"]
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("doc_id", token_counter(spark, MODEL)("text").alias("n")).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: r.n for r in found} == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_remembered_words_are_bounded_and_do_not_change_counts(model):
    counts = WordCounts(model, most_words=3, longest=6)
    known = len(counts)
    texts = ["zzq zzx zzv zzw zzk qqqqqqqqqqqqqq"] * 3
    assert [counts.tokens(t) for t in texts] == [len(model.encode(t)) for t in texts]
    assert len(counts) == known + 3


def test_known_words_are_single_tokens(model):
    counts = WordCounts(model)
    assert len(counts) > 15_000 and all(len(model.encode(w[1:])) == 1 for w in list(counts)[:2000] if len(w) > 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(token_counter(spark, MODEL)("text")).count() == 0
