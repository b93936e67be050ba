"""Document quality by co-training of two views.

One classifier sees the text (its words and its style), the other what is known about the document
(source, language, length). In each round both score every document without a label. What one of them is
sure about teaches the other: Spark adds up how often each feature occurs in such good and poor documents,
and the ratios become one more feature, whose weight the labelled documents decide. In the end a small
model on labelled documents that neither has learned from weighs the two views, so that their joint score
is a probability.

Only labelled documents are sampled, up to a bound."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import ALPHANUMERIC, text_bytes, word_hashes

WORD_BUCKETS = 1 << 15
FACT_BUCKETS = 1 << 10
#: Words are told apart by their first bytes, so that inflected forms teach the same weight.
STEM_BYTES = 4
STEM_WEIGHT = 0.6
#: Bytes counted for the style of a text: capitals, digits, and groups of signs.
_SIGNS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"|<>{}[]\\=_", b"*#$%&@^~", b"\n", b" ")
_STYLE = np.zeros((256, len(_SIGNS)), np.float32)
for _i, _signs in enumerate(_SIGNS):
    _STYLE[list(_signs), _i] = 1
_STYLES = 2 * len(_SIGNS) + 4


class _Linear:
    """Logistic regression on sparse rows, by gradient steps scaled per weight."""

    def __init__(self, size: int) -> None:
        self.weights = np.zeros(size + 1)

    def logits(self, rows: _Rows) -> np.ndarray:
        values = self.weights[rows.columns] * rows.values
        return np.bincount(rows.owner, values, len(rows)) + self.weights[-1]

    def fit(self, rows: _Rows, good: np.ndarray, hint: np.ndarray | None = None, steps: int = 400, rate: float = 0.3,
            decay: float = 1e-4) -> None:
        """Learn from labelled rows. ``hint`` has a weight for each feature; how much it counts is learned too."""
        self.weights[:] = 0
        if not len(good):
            return
        if hint is not None and hint.any():
            said = np.bincount(rows.owner, hint[rows.columns] * rows.values, len(rows))
            hint = hint / max(said.std(), 1e-6)
            wider = _Linear(len(hint) + 1)
            wider.fit(rows.with_column(len(hint), said / max(said.std(), 1e-6)), good, None, steps, rate, decay)
            self.weights[:-1] = wider.weights[:-2] + wider.weights[-2] * hint
            self.weights[-1] = wider.weights[-1]
            return
        seen = np.full(len(self.weights), 1e-8)
        for _ in range(steps):
            error = 1 / (1 + np.exp(-np.clip(self.logits(rows), -30, 30))) - good
            slope = np.append(np.bincount(rows.columns, error[rows.owner] * rows.values, len(self.weights) - 1),
                              error.sum()) / len(good) + decay * self.weights
            seen += slope ** 2
            self.weights -= rate * slope / np.sqrt(seen)


@dataclass(frozen=True)
class _Rows:
    """Sparse features of several documents."""

    columns: np.ndarray
    values: np.ndarray
    owner: np.ndarray
    count: int

    def __len__(self) -> int:
        return self.count

    def with_column(self, column: int, values: np.ndarray) -> _Rows:
        return _Rows(np.append(self.columns, np.full(self.count, column)), np.append(self.values, values),
                     np.append(self.owner, np.arange(self.count)), self.count)

    def take(self, chosen: np.ndarray) -> _Rows:
        place = np.full(self.count, -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[self.owner] >= 0
        return _Rows(self.columns[kept], self.values[kept], place[self.owner[kept]], len(chosen))


def _text_rows(texts: pa.Array) -> _Rows:
    """Which word stems a text has, and its shares of signs.

    A stem counts once, however long the text is: a few insults make a long text toxic as well."""
    data, bounds = text_bytes(texts)
    words, first = word_hashes(data, bounds, ALPHANUMERIC)
    stems, _ = word_hashes(data, bounds, ALPHANUMERIC, STEM_BYTES)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    owner, stems = np.divmod(np.unique(owner * WORD_BUCKETS + (stems % np.uint64(WORD_BUCKETS)).astype(np.int64)),
                             WORD_BUCKETS)
    styles = np.zeros((len(texts), _STYLES), np.float32)
    for i in range(len(texts)):
        signs = np.bincount(data[bounds[i]:bounds[i + 1]], minlength=256).astype(np.float32) @ _STYLE
        size = max(int(bounds[i + 1] - bounds[i]), 1)
        own = words[first[i]:first[i + 1]]
        shares = signs / size
        styles[i] = [*shares, *(shares > 0.03), len(np.unique(own)) / max(len(own), 1), len(own) * 5 / size,
                     min(np.log1p(len(own)) / 10, 1), 1]
    return _Rows(np.concatenate([stems, np.tile(np.arange(_STYLES) + WORD_BUCKETS, len(texts))]),
                 np.concatenate([np.full(len(stems), STEM_WEIGHT), styles.ravel()]),
                 np.concatenate([owner, np.repeat(np.arange(len(texts)), _STYLES)]), len(texts))


def _fact_rows(facts: pa.Array) -> _Rows:
    """One feature for each value of what is known."""
    values = facts.flatten().cast(pa.int32()).to_numpy() if len(facts) else np.zeros(0, np.int32)
    width = len(values) // max(len(facts), 1)
    return _Rows(values.astype(np.int64), np.ones(len(values)), np.repeat(np.arange(len(facts)), width), len(facts))


def _facts(docs: DataFrame) -> Column:
    """Source, language and length of a document as numbers of features."""
    named = [F.concat_ws("=", F.lit(name), F.coalesce(docs[name].cast("string"), F.lit("")))
             for name in ("source", "lang") if name in docs.columns]
    length = F.floor(2 * F.log2(F.char_length(F.coalesce(docs["text"], F.lit(""))) + 1)).cast("string")
    return F.array(*(F.pmod(F.xxhash64(c), F.lit(FACT_BUCKETS)).cast("int")
                     for c in (*named, F.concat(F.lit("length="), length))))


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, and of the views in the joint score."""

    text: np.ndarray
    facts: np.ndarray
    joint: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, labels: DataFrame, *, labelled: int = 6000, rounds: int = 3,
              sure: float = 0.97) -> QualityModel:
        """Fit on at most ``labelled`` labelled documents, drawn by hash, and all others without their labels.

        ``docs`` needs doc_id and text, and may have source and lang; ``labels`` needs doc_id and
        is_good. Between ``rounds``, documents that one view is ``sure`` about teach the other.
        Without labels the model accepts every document."""
        docs = docs.select(*(c for c in ("doc_id", "text", "source", "lang") if c in docs.columns))
        # At most ``labelled`` rows.
        drawn = F.broadcast(labels.filter("doc_id IS NOT NULL AND is_good IS NOT NULL").groupBy("doc_id")
                            .agg(F.min("is_good").alias("is_good")).orderBy(F.xxhash64("doc_id")).limit(labelled))
        packed = F.arrow_udf(_packed, "struct<columns binary, values binary>")
        rows = (docs.join(drawn, "doc_id").select("doc_id", "is_good", packed(docs["text"]).alias("text"),
                                                  _facts(docs).alias("facts")).toArrow())
        rows = rows.take(np.argsort(rows["doc_id"].to_numpy(), kind="stable")).combine_chunks()
        good = rows["is_good"].cast(pa.float64()).to_numpy()
        held = np.arange(len(good)) % 5 == 0
        views = [_Linear(WORD_BUCKETS + _STYLES), _Linear(FACT_BUCKETS)]
        known = [_unpacked(rows["text"]), _fact_rows(pa.chunked_array(rows["facts"]).combine_chunks())]
        hints = [None, None]
        for step in range(rounds):
            for view, own, hint in zip(views, known, hints, strict=True):
                view.fit(own.take(np.flatnonzero(~held)), good[~held], hint)
            if len(good) and step < rounds - 1:
                hints = _lessons(docs.join(drawn, "doc_id", "left_anti"), views, sure)
        logits = np.stack([view.logits(own.take(np.flatnonzero(held))) for view, own in zip(views, known, strict=True)], 1)
        joint = _Linear(2)
        joint.fit(_Rows(np.tile(np.arange(2), len(logits)), logits.ravel(), np.repeat(np.arange(len(logits)), 2), len(logits)),
                  good[held])
        return cls(views[0].weights, views[1].weights, joint.weights)

    def score(self, docs: DataFrame) -> Column:
        """A column for ``docs``: text_score, fact_score and score, probabilities of a good document.

        A null text is an empty one."""
        sent = docs.sparkSession.sparkContext.broadcast(self)

        def score(texts: pa.Array, facts: pa.Array) -> pa.Array:
            model, parts = sent.value, []
            for low in range(0, len(texts), 500):
                own = _Linear(0)
                own.weights = model.text
                text = own.logits(_text_rows(texts[low:low + 500]))
                own.weights = model.facts
                fact = own.logits(_fact_rows(facts[low:low + 500]))
                parts.append(np.stack([text, fact, model.joint[0] * text + model.joint[1] * fact + model.joint[2]]))
            scores = 1 / (1 + np.exp(-np.concatenate([np.zeros((3, 0)), *parts], 1)))
            return pa.StructArray.from_arrays([pa.array(s) for s in scores], ["text_score", "fact_score", "score"])

        return F.arrow_udf(score, "text_score double, fact_score double, score double")(docs["text"], _facts(docs))


def _lessons(docs: DataFrame, views: list[_Linear], sure: float) -> list[np.ndarray]:
    """For each view, how much more often its features occur in documents that the other is sure are good than
    in those that it is sure are poor, as logarithms. Only sums by feature come to Spark's driver."""
    sizes = [len(view.weights) - 1 for view in views]
    sent = docs.sparkSession.sparkContext.broadcast(views)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last entry counts documents.
        sums = [np.zeros((2, size + 1)) for size in sizes]
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                rows = [_text_rows(part["text"]), _fact_rows(part["facts"])]
                sayings = [view.logits(own) for view, own in zip(sent.value, rows, strict=True)]
                for total, own, said in zip(sums, rows, sayings[::-1], strict=True):
                    for kind, certain in enumerate((said <= -border, said >= border)):
                        chosen = certain[own.owner]
                        total[kind, :-1] += np.bincount(own.columns[chosen], own.values[chosen], total.shape[1] - 1)
                        total[kind, -1] += certain.sum()
        for view, total in enumerate(sums):
            kind, feature = np.nonzero(total)
            # Whole numbers, so that the order in which tasks end does not matter.
            yield pa.record_batch({"view": pa.array(np.full(len(kind), view), pa.int32()), "kind": pa.array(kind, pa.int32()),
                                   "feature": pa.array(feature, pa.int32()),
                                   "total": np.round(total[kind, feature] * 1024).astype(np.int64)})

    border = float(np.log(sure / (1 - sure)))
    sums = (docs.select("text", _facts(docs).alias("facts")).mapInArrow(add_up, "view int, kind int, feature int, total long")
            .groupBy("view", "kind", "feature").agg(F.sum("total").alias("total")).toArrow())
    hints = []
    for view, size in enumerate(sizes):
        own = sums.filter(pc.equal(sums["view"], view))
        total = np.zeros((2, size + 1))
        total[own["kind"].to_numpy(), own["feature"].to_numpy()] = own["total"].to_numpy() / 1024
        share = (total[:, :-1] + 1) / (total[:, -1:] + 2)
        hints.append(np.log(share[1] / share[0]) if total[:, -1].all() else np.zeros(size))
    return hints


def _packed(texts: pa.Array) -> pa.Array:
    """Features of each text with equal words summed, so that long texts stay small."""
    rows = [_text_rows(texts[i:i + 1]) for i in range(len(texts))]
    packed = []
    for row in rows:
        columns, place = np.unique(row.columns, return_inverse=True)
        packed.append((columns.astype(np.uint16 if WORD_BUCKETS + _STYLES < 65536 else np.int64).tobytes(),
                       np.bincount(place, row.values).astype(np.float32).tobytes()))
    return pa.StructArray.from_arrays([pa.array([p[i] for p in packed], pa.binary()) for i in range(2)],
                                      ["columns", "values"])


def _unpacked(packed: pa.ChunkedArray) -> _Rows:
    rows = packed.to_pylist()
    columns = [np.frombuffer(r["columns"], np.uint16) for r in rows]
    values = [np.frombuffer(r["values"], np.float32) for r in rows]
    return _Rows(np.concatenate([np.zeros(0, np.int64), *columns]).astype(np.int64),
                 np.concatenate([np.zeros(0), *values]), np.repeat(np.arange(len(rows)), [len(c) for c in columns]).astype(np.int64),
                 len(rows))
