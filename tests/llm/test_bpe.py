"""Token ids against the tokenizer on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from rosterflow.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of words, white space of all kinds, scripts and special tokens."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t ", " ", " ", "　", "the", "The", "'s", "don't", "é", "ß", "42", "!!",
             "<|endoftext|>", "你好", "👍🏽", "́", "\x00", "\x85", "\x1c", "a|b", "...", "word", "ing", "Ω", "ي"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 5, 50, 900]))) for _ in range(300)]
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 9))) for _ in range(30_000))
    return [None, "", " ", "a", "x" * 50_000, " " * 5_000, prose, "B " + prose, prose[:-7], *texts]


def test_ids_and_decoded_text_equal_the_tokenizer(spark, texts):
    whole = Tokenizer.from_file(FILE)
    rows = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
            .select("doc_id", bpe.encoder(spark, FILE)("text").alias("ids"))
            .select("*", bpe.decoder(spark, FILE)("ids").alias("decoded")).collect())
    both = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", bpe.round_trip(spark, FILE)("text").alias("both")).select("doc_id", "both.*").collect()
    assert both == rows
    assert len(rows) == len(texts)
    for row in rows:
        ids = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_shared_text_gives_the_same_pieces(texts):
    def pieces(text):
        data = bpe.np.frombuffer(text.encode(), bpe.np.uint8)
        borders = bpe._borders(data)
        return {text.encode()[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True)}

    whole, longer = pieces(texts[6]), pieces(texts[7])
    assert len(whole) > 50
    assert len(whole & longer) >= len(whole) - 2


def test_other_tokenizers_are_refused(spark):
    with pytest.raises(ValueError):
        bpe.encoder(spark, FILE.replace("byte_bpe_50k", "word_bpe_49k"))
