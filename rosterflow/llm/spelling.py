"""Spelling variants: words one letter apart, grouped under their most frequent form.

Two words one letter apart agree in the first or the last half of their letters, so words meet in
cells of such halves. Within a cell, an index holds for each position and letter the set of words that
have it there, as bits. A word is looked up letter by letter: the set that agrees so far and the sets
with one letter replaced, added or missing, which read the index one position ahead or behind, move on
together, 64 words of the index with each operation."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rows of a cell that are looked up or indexed at once; more words with one half are dealt to several cells.
CELL = 8192


def words_of(text: str | Column) -> Column:
    """The words of a text in order (array<string>): runs of Latin letters, with A-Z in lower case.

    A null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    letters = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(letters, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def vocabulary(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct words of the column ``word`` that are long and frequent enough, and their count ``n``."""
    return (words.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= least_count))


def spelling_forms(words: DataFrame, factor: int = 2, cell: int = CELL) -> DataFrame:
    """Columns word, n, n_near, form, form_n and root for each row of ``words`` (word, n; each word once).

    ``n_near`` counts the words one letter apart. The most frequent of them, the first in code-point
    order among equals, is the ``form`` if it is ``factor`` times as frequent as the word or more.
    ``root`` is where the forms lead, the word itself if it has none."""
    words = written(words.select("word", "n"), "vocabulary")
    pairs = (_cells(words, cell).groupBy("bucket").applyInArrow(_near_words, "word string, n_near long, n long, near string")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                  F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("top")))
    near = words.join(pairs, "word", "left")
    is_form = -F.col("top.n") >= factor * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(is_form, F.col("top.near")).alias("form"),
                               F.when(is_form, -F.col("top.n")).alias("form_n")), "forms")
    roots = _roots(near.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _cells(words: DataFrame, cell: int) -> DataFrame:
    """Every word with the halves by which it can meet others, dealt to buckets of a few cells.

    ``shorter`` is the length of the shorter word of a pair. A half that more than ``cell`` words have
    is split: each part of its words is looked up in each part of its index."""
    length = F.char_length("word")
    halves = F.array(*(F.struct(shorter.alias("shorter"), F.lit(last).alias("last"), half.alias("half"))
                       for shorter in (length - 1, length)
                       for last, half in ((False, F.substring("word", F.lit(1), F.floor(shorter / 2).cast("int"))),
                                          (True, F.right("word", F.floor(shorter / 2).cast("int"))))))
    rows = words.select("word", "n", F.inline(halves)).filter("shorter > 0")
    key = ["shorter", "last", "half"]
    large = rows.groupBy(*key).count().filter(F.col("count") > cell)
    rows = rows.join(large, key, "left").withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / cell).cast("int"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    meet = F.concat(F.transform(parts, lambda p: F.struct(own.alias("row"), p.alias("column"), F.lit(True).alias("sought"),
                                                          (p == own).alias("indexed"))),
                    F.transform(F.filter(parts, lambda p: p != own), lambda p: F.struct(
                        p.alias("row"), own.alias("column"), F.lit(False).alias("sought"), F.lit(True).alias("indexed"))))
    buckets = max(4 * words.count() // cell, 1)
    return (rows.select("word", "n", *key, F.inline(meet))
            .withColumn("half", F.concat_ws(" ", "last", "half", "row", "column"))
            .withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets))).drop("row", "column"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no root leads on; the length of a step doubles each time."""
    links = written(links, "roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        if links.filter("moved").isEmpty():
            return links.drop("moved")


def _near_words(rows: pa.Table) -> pa.Table:
    """For each word and half, how many words are one letter apart, and the most frequent of them."""
    rows = rows.sort_by([("shorter", "ascending"), ("n", "descending"), ("word", "ascending")])
    sizes = rows["shorter"].to_numpy()
    starts = [*np.flatnonzero(np.diff(sizes, prepend=-1)), len(sizes)]
    return pa.concat_tables(found for a, b in zip(starts[:-1], starts[1:], strict=True)
                            for found in _look_up(rows.slice(a, b - a), int(sizes[a])))


def _look_up(rows: pa.Table, shorter: int):
    """Pairs of words of which the shorter one has ``shorter`` letters. Rows are sorted, the best form first."""
    letters = np.array(rows["word"].to_pylist(), f"U{shorter + 1}").view(np.uint32).reshape(len(rows), shorter + 1)
    is_long = letters[:, shorter] > 0
    alphabet, letters = np.unique(letters, return_inverse=True)
    letters = letters.reshape(len(rows), shorter + 1)
    halves = rows["half"].combine_chunks().dictionary_encode().indices.to_numpy()
    last = rows["last"].to_numpy()
    sought, indexed = rows["sought"].to_numpy(), np.flatnonzero(rows["indexed"].to_numpy())
    index = letters[indexed]
    signs = np.arange(len(alphabet))[:, None]

    def having(position: int) -> np.ndarray:
        """For each letter, the set of indexed words that have it at this position."""
        return _bits(index[:, position] == signs if 0 <= position <= shorter else np.zeros((len(signs), len(index)), bool))

    length = [_bits(~is_long[indexed]), _bits(is_long[indexed])]
    agree = _bits(halves[indexed] == np.unique(halves)[:, None])
    for long in (False, True):
        own = np.flatnonzero(sought & (is_long == long))
        for low in range(0, len(own), 1024):
            part = own[low:low + 1024]
            same = np.full((len(part), agree.shape[1]), ~np.uint64(0))
            replaced, added, missing = np.zeros((3, *same.shape), np.uint64)
            behind, here, ahead = having(-1), having(0), having(1)
            for at in range(shorter + long):
                if at == shorter // 2:
                    first_half = same
                letter = letters[part, at]
                replaced = replaced & here[letter] | same & ~here[letter]
                added = (added | same) & ahead[letter]
                missing = missing & behind[letter] | same
                same = same & here[letter]
                behind, here, ahead = here, ahead, having(at + 2)
            near = missing & length[0] if long else replaced & length[0] | (added | same) & length[1]
            # A pair that agrees in both halves is counted by the first.
            near &= agree[halves[part]] & ~np.where(last[part, None], first_half, np.uint64(0))
            some = near.any(axis=1)
            near, part = near[some], part[some]
            word = (near != 0).argmax(axis=1)
            lowest = near[np.arange(len(near)), word]
            best = indexed[word * 64 + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))]
            yield pa.table({"word": rows["word"].take(pa.array(part)),
                            "n_near": np.bitwise_count(near).sum(axis=1, dtype=np.int64),
                            "n": rows["n"].take(pa.array(best)), "near": rows["word"].take(pa.array(best))})


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags along the last axis as the bits of 64-bit words."""
    room = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    room[..., :flags.shape[-1]] = flags
    return np.packbits(room, axis=-1, bitorder="little").view(np.uint64)
