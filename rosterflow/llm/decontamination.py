"""Benchmark passages in documents: a set join on each passage's rarest word.

The benchmark's windows of consecutive words are looked for in every document. All words of a
window must occur, so one of them is enough to find it: the one that the corpus has least
often. Where a document has that word, the window's offset gives the only place where it can
lie, the borders of the document say whether it fits, and a comparison word by word decides.

The benchmark is taken in blocks of bounded size, each sent to all tasks; documents are never
shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.storage import written
from rosterflow.llm.words import ALPHANUMERIC, mixed, text_bytes, word_hashes

#: Most windows of one block; 200,000 windows of ten words take about 20 MB.
BLOCK_WINDOWS = 200_000

_HITS = "n_words long, hits array<long>, items array<long>"


def contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 10,
                  block: int = BLOCK_WINDOWS) -> Column:
    """A column for ``docs``: n_words, hits (positions of hit words) and items (their item_ids).

    ``docs`` needs text, ``benchmark`` item_id and text. Words are runs of letters, digits and
    non-ASCII characters, A-Z taken as a-z. An item of fewer words than ``window``, but not
    none, is one window. Items without item_id are left out; items that repeat count once. A
    null text has no words. Both lists are sorted, without repeats."""
    windows = written(benchmark.select("item_id", "text").filter("item_id IS NOT NULL").mapInArrow(
        lambda batches: _windows(batches, window),
        "item_id long, part long, words array<long>").distinct(), "windows")
    blocks = max(1, -(-windows.count() // block))
    found = [_matches(docs, windows.filter(F.pmod("part", F.lit(blocks)) == i)) for i in range(blocks)]
    if blocks == 1:
        return found[0]
    both = {name: F.array_sort(F.array_distinct(F.flatten(F.array(*(f[name] for f in found)))))
            for name in ("hits", "items")}
    return F.struct(found[0]["n_words"].alias("n_words"), *(c.alias(n) for n, c in both.items()))


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, first = word_hashes(*text_bytes(batch["text"]), ALPHANUMERIC)
        ids, rows = [], []
        for item, a, b in zip(batch["item_id"].to_pylist(), first[:-1], first[1:], strict=True):
            for i in range(a, max(b - window, a) + 1 if b > a else a):
                ids.append(item)
                rows.append(words[i:min(i + window, b)].view(np.int64))
        parts = [int(np.bitwise_xor.reduce(mixed(r.view(np.uint64))) >> np.uint64(1)) for r in rows]
        yield pa.record_batch({"item_id": pa.array(ids, pa.int64()), "part": pa.array(parts, pa.int64()),
                               "words": pa.array([r.tolist() for r in rows], pa.list_(pa.int64()))})


class _Block:
    """Windows of one block, found by their rarest word."""

    def __init__(self, rows: list, counts: dict[int, int]) -> None:
        length = max((len(r.words) for r in rows), default=1)
        self.items = np.array([r.item_id for r in rows], np.int64)
        self.lengths = np.array([len(r.words) for r in rows], np.int64)
        self.words = np.array([r.words + [0] * (length - len(r.words)) for r in rows],
                              np.int64).reshape(-1, length).view(np.uint64)
        self.offsets = np.array([min(range(len(r.words)), key=lambda i: (counts.get(r.words[i], 0), r.words[i]))
                                 for r in rows], np.int64)
        rarest = self.words[np.arange(len(rows)), self.offsets]
        order = np.argsort(rarest, kind="stable")
        for name in ("items", "lengths", "words", "offsets"):
            setattr(self, name, getattr(self, name)[order])
        self.keys, self.starts = np.unique(rarest[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(rows))

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence."""
        if not len(self.keys) or not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[place] == words)
        a, b = self.starts[place[at]], self.ends[place[at]]
        which = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
        at = np.repeat(at, b - a)
        text = np.searchsorted(first, at, "right") - 1
        start = at - self.offsets[which]
        fits = (start >= first[text]) & (start + self.lengths[which] <= first[text + 1])
        start, which = start[fits], which[fits]
        for j in range(self.words.shape[1]):
            same = (j >= self.lengths[which]) | (words[np.minimum(start + j, len(words) - 1)]
                                                == self.words[which, j])
            start, which = start[same], which[same]
        return start, which


def _matches(docs: DataFrame, windows: DataFrame) -> Column:
    """The column of ``contamination`` for the windows of one block."""
    rows = windows.select("item_id", "words").collect()
    vocabulary = np.unique(np.array([w for r in rows for w in r.words], np.int64).view(np.uint64))
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counts = (docs.select("text").mapInArrow(lambda b: _counts(b, sent.value), "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()) if rows else []
    block = docs.sparkSession.sparkContext.broadcast(_Block(rows, {r.word: r.n for r in counts}))

    def find(texts: pa.Array) -> pa.Array:
        words, first = word_hashes(*text_bytes(texts), ALPHANUMERIC)
        start, which = block.value.find(words, first)
        lengths = block.value.lengths[which]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + lengths, -1)
        hits = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
        text = np.searchsorted(first, start, "right") - 1
        pairs = np.unique(np.stack([text, block.value.items[which]], 1), axis=0)
        owner = np.searchsorted(first, hits, "right") - 1
        return pa.StructArray.from_arrays([
            pa.array(np.diff(first), pa.int64()),
            pa.ListArray.from_arrays(np.searchsorted(hits, first).astype(np.int32), hits - first[owner]),
            pa.ListArray.from_arrays(np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1)).astype(np.int32),
                                     pairs[:, 1].copy()),
        ], ["n_words", "hits", "items"])

    return F.arrow_udf(find, _HITS)(docs["text"])


def _counts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often a partition has each word of the vocabulary."""
    total = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        words, _ = word_hashes(*text_bytes(batch["text"]), ALPHANUMERIC)
        place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        total += np.bincount(place[vocabulary[place] == words], minlength=len(vocabulary))
    seen = total > 0
    yield pa.record_batch({"word": vocabulary[seen].view(np.int64), "n": total[seen]})
