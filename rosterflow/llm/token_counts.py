"""Token counts of texts for a sentencepiece BPE model, mostly without merging.

Such a model puts a space before the text and then merges neighbouring characters for as long as the
result is in the vocabulary. No entry has a space after another character, so no merge crosses the
start of a word, and each word with the spaces before it can be counted by itself. For most words
even that is known beforehand: every entry of the vocabulary is encoded once, and those that come
back as one token count as one wherever they make a whole word. Only the rest is merged."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: The model's sign for a space; in a text it counts as one.
SPACE = "▁"
_WORDS = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")


class WordCounts(dict):
    """Tokens of words, each with the spaces before it; a word that is not known yet is merged.

    At most ``most_words`` merged words of ``longest`` characters or less are remembered."""

    def __init__(self, model: SentencePieceProcessor, most_words: int = 200_000, longest: int = 40) -> None:
        pieces = [model.id_to_piece(i) for i in range(len(model))
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) or model.normalize(" Ａﬁ  a ") != (
                f"{SPACE * 2}Ａﬁ{SPACE * 2}a{SPACE}"):
            raise ValueError("words of this model cannot be counted one by one")
        own = [p.replace(SPACE, " ") for p in pieces if p.startswith(SPACE)]
        # Encoding puts one space before the text, so that the word's own first space is left out.
        super().__init__((p, 1) for p, ids in zip(own, model.encode([p[1:] for p in own]), strict=True) if len(ids) == 1)
        self.model, self.room, self.longest = model, most_words, longest

    def __missing__(self, word: str) -> int:
        n = len(self.model.encode(word[1:])) if len(word) > 1 else 1
        if self.room and len(word) <= self.longest:
            self[word] = n
            self.room -= 1
        return n

    def tokens(self, text: str) -> int:
        """Tokens of a whole text; an empty one has none."""
        return sum(map(self.__getitem__, map(re.Match.group, _WORDS.finditer(f" {text}")))) if text else 0


def token_counter(spark: SparkSession, model_file: str) -> Callable[[str | Column], Column]:
    """Function from a text column to its number of tokens (long), without begin and end tokens.

    ``model_file`` is read on Spark's driver; its bytes go to the tasks. A null text has no tokens."""
    with open(model_file, "rb") as file:
        proto = spark.sparkContext.broadcast(file.read())

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = WordCounts(SentencePieceProcessor(model_proto=proto.value))
        for batch in texts:
            yield pa.array([counts.tokens(text.as_py() or "") for text in batch], pa.int64())

    count.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")
