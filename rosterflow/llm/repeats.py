"""Removal of long passages that occur earlier in the corpus, byte for byte.

Whatever a text repeats of ``length`` bytes or more is found by ordering suffixes, but only
through their first ``length`` bytes, and only where a repeat is possible:

1. Every window of ``length`` bytes is filed under one short string within it, the one with the
   smallest hash. Equal windows are filed alike. This first pass deals the suffixes out to tasks.
   Neighbouring windows under the same string travel as one entry.
2. Entries that are equal as a whole repeat each other. They are told by a hash, and each batch
   passes on only its first of each kind, so that common passages and copies stay small.
3. What is left are strings in differing surroundings. Their windows are ordered by most
   significant digits first, eight bytes a pass; groups of one drop out, and the groups left
   after the last pass are the windows that occur more than once.

In the last two steps Spark sorts each partition by string, on disk if need be, and a task takes a few
megabytes of whole strings at a time. Its memory thus does not depend on the size of the partition.

A string that stands in very many surroundings, such as a line of most texts, would bring them all
to one task. Its windows are filed one by one instead, each under a hash of its own, so that equal
ones still meet and the second step settles them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.storage import written
from rosterflow.llm.words import PIECE_BYTES, mixed, rolling_hashes, text_bytes

#: Length of the strings under which windows are filed.
KEY_BYTES = 32
#: From about so many surroundings on, the windows of a string are filed one by one. Ordering those of
#: one string takes up to 69 windows of about 80 bytes for each surrounding, here some 20 MB.
FREQUENT = 4096
#: One text in so many tells which strings these are.
SAMPLED = 16
#: Bytes of entries that a task takes at once, and bytes of text. Ordering takes some 50 times the first.
GATHERED = 4 << 20
READ = 16 << 20

#: An entry covers the windows that start from ``low`` to ``high``; ``key_at`` is where its string is.
_ENTRY = "key long, whole long, doc_id long, low int, high int, key_at int"
_ASKED = 0
_COVERED = 1


def repeated_spans(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """Columns doc_id and spans: the bytes covered by a string of ``length`` that starts earlier.

    Earlier means in a document of smaller doc_id, or before in the same one. Spans are structs
    of start and end (exclusive) in the UTF-8 text, sorted and apart. Documents without such a
    string are missing. Rows of one doc_id count as one document, rows without doc_id are left
    out, a null text is empty."""
    if length <= KEY_BYTES:
        raise ValueError(f"length must be above {KEY_BYTES}")
    texts = docs.select("doc_id", "text").filter(f"doc_id IS NOT NULL AND octet_length(text) >= {length}")
    judged = written(_dealt(texts, length).repartition("key").sortWithinPartitions("key").mapInArrow(_judged, _ENTRY + ", kind int"), "entries")
    asked = judged.filter(F.col("kind") == _ASKED).groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "low", "high")).alias("asked"))
    windows = (texts.join(asked.hint("merge"), "doc_id").mapInArrow(
        lambda b: _cut_out(b, length), "key long, doc_id long, low int, part binary"))
    found = windows.repartition("key").sortWithinPartitions("key").mapInArrow(lambda b: _ordered(b, length), "doc_id long, low int, high int")
    return (judged.filter(F.col("kind") == _COVERED).select("doc_id", "low", "high").unionByName(found)
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
                F.col("low").alias("start"), (F.col("high") + length).alias("end")))).alias("spans"))
            .select("doc_id", _joined("spans")("spans").alias("spans")))


def without_repeats(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """Columns doc_id, spans (as in ``repeated_spans``, or empty) and kept: the rest of the bytes."""
    spans = repeated_spans(docs, length=length)
    kept = F.arrow_udf(_kept, "binary")
    return (docs.select("doc_id", "text").join(spans.hint("merge"), "doc_id", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))
            .select("doc_id", "spans", F.when(F.size("spans") == 0, F.encode(F.coalesce("text", F.lit("")), "utf-8"))
                    .otherwise(kept("text", "spans")).alias("kept")))


def _dealt(texts: DataFrame, length: int) -> DataFrame:
    """The entries of all texts, none of whose keys has very many that differ.

    The sample decides only how windows are filed. Any choice gives the same spans."""
    def entries(of: DataFrame, frequent: np.ndarray) -> DataFrame:
        return of.mapInArrow(lambda b: _entries(b, length, frequent), _ENTRY + ", kind int")

    sample = entries(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0), np.zeros(0, np.uint64))
    frequent = (sample.filter(F.col("kind") == _ASKED).groupBy("key").agg(F.count("*").alias("n"))
                .filter(F.col("n") * SAMPLED >= FREQUENT).select("key").collect())
    return entries(texts, np.sort(np.array([r["key"] for r in frequent], np.int64).view(np.uint64)))


def _entries(batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch["text"])
        ids = batch["doc_id"].to_numpy()
        parts, size = [], 0
        for i in np.argsort(ids, kind="stable"):
            text = data[bounds[i]:bounds[i + 1]]
            for at in range(0, len(text) - length + 1, PIECE_BYTES):
                key, whole, low, high, key_at = _filed(text[at:at + PIECE_BYTES + length - 1], length, frequent)
                parts.append((key, whole, np.full(len(key), ids[i]), low + at, high + at, key_at + at))
                size += PIECE_BYTES if at else min(len(text), PIECE_BYTES)
                if size >= READ:
                    yield from _settled([np.concatenate(column) for column in zip(*parts, strict=True)])
                    parts, size = [], 0
        if parts:
            yield from _settled([np.concatenate(column) for column in zip(*parts, strict=True)])


def _filed(text: np.ndarray, length: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest string: its hash, that of the run, and the places.

    Under ``frequent`` strings (sorted hashes), each window is a run with a hash of its own as key."""
    keys = rolling_hashes(text, KEY_BYTES)
    span = length - KEY_BYTES + 1
    ranked = (keys & np.uint64(~0xFFFFFF & (1 << 64) - 1)) | np.arange(len(keys), dtype=np.uint64)
    smallest = _lowest(ranked, span)
    at = (smallest & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    names = keys[at[first]]
    alone = np.searchsorted(frequent, names, "right") > np.searchsorted(frequent, names)
    if alone.any():
        sizes = np.where(alone, np.diff(first, append=len(at)), 1)
        alone = np.repeat(alone, sizes)
        first = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(len(alone))
        names = np.where(alone, rolling_hashes(text, length)[first], keys[at[first]])
    last = np.append(first[1:], len(at)) - 1
    at = at[first]
    # Two strings of KEY_BYTES at fixed places, and those between, tell the whole run.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(keys * _places(len(keys)), dtype=np.uint64)])
    stop = last + length - KEY_BYTES + 1
    whole = mixed((sums[stop] - sums[first]) * _places(len(keys), back=True)[first]
                  + ((stop - first) * 65536 + at - first).astype(np.uint64))
    return names.view(np.int64), whole.view(np.int64), first, last, at


def _places(n: int, back: bool = False) -> np.ndarray:
    base = 0xC2B2AE3D27D4EB4F
    if back:
        base = pow(base, -1, 1 << 64)
    key = (n, back)
    if key not in _PLACES:
        if len(_PLACES) > 64:
            _PLACES.clear()
        out = np.full(max(n, 1), base, np.uint64)
        out[0] = 1
        _PLACES[key] = np.cumprod(out, dtype=np.uint64)
    return _PLACES[key]


_PLACES: dict[tuple[int, bool], np.ndarray] = {}


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // span) * span, ~np.uint64(0))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - span + 1], ahead[span - 1:len(values)])


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key in tables of about ``GATHERED`` bytes, each with all rows of its keys."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= GATHERED:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield table.slice(0, last)
            held, size = table.slice(last).to_batches(), 0
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same for all entries of a task, which has all of each key, in order."""
    for table in whole_keys(batches):
        rest = table.filter(pc.equal(table["kind"], _ASKED))
        yield from table.filter(pc.equal(table["kind"], _COVERED)).to_batches()
        yield from _settled([rest[name].to_numpy() for name in rest.column_names[:6]], final=True)


def _settled(columns: list[np.ndarray], final: bool = False) -> Iterator[pa.RecordBatch]:
    """Entries that repeat an earlier one as a whole are covered; the first of each kind is asked.

    In the final round, a first one stays only if its key has others in other surroundings."""
    key, whole, doc, low, high, at = columns
    order = np.lexsort((low, doc, whole, key))
    key, whole, doc, low, high, at = (c[order] for c in (key, whole, doc, low, high, at))
    new_key = np.diff(key, prepend=key[:1] - 1) != 0
    new = new_key | (np.diff(whole, prepend=whole[:1]) != 0)
    group = np.cumsum(new) - 1
    first = np.flatnonzero(new)[group] if len(new) else group
    same = (doc == doc[first]) & (low == low[first])
    asked = new
    if final:
        kinds = np.add.reduceat(new, np.flatnonzero(new_key)) if len(new) else new
        asked = new & (kinds[np.cumsum(new_key) - 1] > 1)
    covered = ~same
    yield _batch(key, whole, doc, low, high, at, asked, _ASKED)
    order = np.flatnonzero(covered)
    order = order[np.lexsort((low[order], doc[order]))]
    doc, low, high = doc[order], low[order], high[order]
    begins = np.ones(len(doc), bool)
    begins[1:] = (doc[1:] != doc[:-1]) | (low[1:] > high[:-1] + 1)
    ends = np.append(begins[1:], True)[:len(doc)]
    doc, low, high = doc[begins], low[begins], high[ends]
    yield _batch(mixed(doc.astype(np.uint64)).view(np.int64), low, doc, low, high, low, slice(None), _COVERED)


def _batch(key, whole, doc, low, high, at, chosen, kind: int) -> pa.RecordBatch:
    n = len(doc[chosen])
    return pa.record_batch({
        "key": key[chosen], "whole": whole[chosen].astype(np.int64), "doc_id": doc[chosen],
        "low": low[chosen].astype(np.int32), "high": high[chosen].astype(np.int32),
        "key_at": at[chosen].astype(np.int32), "kind": np.full(n, kind, np.int32)})


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every entry that is still to be ordered."""
    for batch in batches:
        data, bounds = text_bytes(batch["text"])
        asked = batch["asked"]
        owner = np.repeat(np.arange(len(batch["doc_id"])), np.diff(asked.offsets.to_numpy()))
        key, low, high = (asked.flatten().field(i).to_numpy() for i in range(3))
        start = bounds[owner] + low
        size = high - low + length
        ends = np.concatenate([[0], np.cumsum(size)])
        inside = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
        part = pa.Array.from_buffers(pa.binary(), len(key), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[inside])])
        yield pa.record_batch({"key": key, "doc_id": batch["doc_id"].to_numpy()[owner], "low": low, "part": part})


def _ordered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that another one of an earlier start equals, as runs of starts."""
    for table in whole_keys(batches):
        data, bounds = text_bytes(table["part"].combine_chunks())
        sizes = np.diff(bounds) - length + 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        shift = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = bounds[owner] + shift
        doc, low = table["doc_id"].to_numpy()[owner], table["low"].to_numpy()[owner] + shift
        group = equal_windows(data, start, length)
        some = np.flatnonzero(group >= 0)
        some = some[np.lexsort((low[some], doc[some], group[some]))]
        new = np.diff(group[some], prepend=-1) != 0
        first = some[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(some) else some
        later = some[(doc[some] != doc[first]) | (low[some] != low[first])]
        later = later[np.lexsort((low[later], doc[later]))]
        doc, low = doc[later], low[later]
        begins = np.ones(len(doc), bool)
        begins[1:] = (doc[1:] != doc[:-1]) | (low[1:] > low[:-1] + 1)
        yield pa.record_batch({"doc_id": doc[begins], "low": low[begins].astype(np.int32),
                               "high": low[np.append(begins[1:], True)[:len(doc)]].astype(np.int32)})


def equal_windows(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A number per start, the same for equal strings of ``length`` bytes, and -1 for unique ones.

    Radix passes over digits of eight bytes, the most significant first. A pass orders only what
    the passes before have left in groups of two or more."""
    group = np.full(len(start), -1, np.int64)
    left, current = np.arange(len(start)), np.zeros(len(start), np.int64)
    for at in [*range(0, length - 8, 8), length - 8]:
        digit = np.zeros(len(left), np.uint64)
        for byte in range(8):
            digit = (digit << np.uint64(8)) | data[start[left] + at + byte].astype(np.uint64)
        order = np.lexsort((digit, current))
        left, current, digit = left[order], current[order], digit[order]
        new = np.ones(len(left), bool)
        new[1:] = (current[1:] != current[:-1]) | (digit[1:] != digit[:-1])
        alone = new & np.append(new[1:], True)[:len(left)]
        current = np.cumsum(new)[~alone]
        left = left[~alone]
    group[left] = current
    return group


def _joined(name: str):
    """Sorted spans with those that touch or overlap made one."""
    def join(spans: pa.Array) -> pa.Array:
        offsets = spans.offsets.to_numpy() - spans.offsets[0].as_py()
        start, end = (spans.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
        owner = np.repeat(np.arange(len(spans)), np.diff(offsets))
        far = np.maximum.accumulate(end + (owner << 32)) if len(end) else end
        begins = np.ones(len(start), bool)
        begins[1:] = start[1:] + (owner[1:] << 32) > far[:-1]
        far &= 0xFFFFFFFF
        ends = np.append(begins[1:], True)[:len(start)]
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(np.bincount(owner[begins], minlength=len(spans)))]).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(start[begins], pa.int32()), pa.array(far[ends], pa.int32())],
                                       ["start", "end"]))

    return F.arrow_udf(join, "array<struct<start int, end int>>")


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = text_bytes(texts)
    rest = []
    for i, own in enumerate(spans.to_pylist()):
        text, at, parts = data[bounds[i]:bounds[i + 1]], 0, []
        for span in own or ():
            parts.append(text[at:span["start"]])
            at = span["end"]
        rest.append(np.concatenate([*parts, text[at:]]).tobytes())
    return pa.array(rest, pa.binary())
