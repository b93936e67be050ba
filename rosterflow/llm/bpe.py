"""Byte-level BPE with reuse of text that documents share.

A rolling hash over the bytes cuts texts into chunks, so that a passage gives the same chunks in
whatever document it stands. A task encodes each chunk once and keeps the result. A cut can
split what the tokenizer takes as one piece; there the text is encoded anew between the nearest
places on both sides at which every tokenization of the whole text has a token border. The ids
are therefore exactly those of the whole text."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.words import rolling_hashes, text_bytes

#: Bytes that decide on a cut, and the mean length of a chunk.
SPAN = 32
CHUNK = 1024
#: Texts handed to the tokenizer at once, and kept chunks of a task, in bytes.
BATCH_BYTES = 2_000_000
KEPT_BYTES = 8_000_000


#: How byte-level BPE splits a text before it merges bytes within the parts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer pieces, and those with characters from U+0240 on, go to the general tokenizer.
PLAIN_BYTES = 20_000
_BEYOND_LATIN = bytes(range(0xC9, 0x100))


class _Chunks:
    """Ids of text pieces; the older half goes when the bound is reached."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ranked = _ranked(json.loads(definition))
        self.new, self.old, self.size = {}, {}, 0

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        known = {}
        for piece in dict.fromkeys(pieces):
            ids = self.new.get(piece)
            if ids is None:
                ids = self.old.get(piece)
            if ids is None:
                ids = self.new[piece] = np.array(self._encode(piece), np.int32)
                self.size += 3 * len(piece) + 200
            known[piece] = ids
        if self.size > KEPT_BYTES:
            self.new, self.old, self.size = {}, self.new, 0
        return [known[piece] for piece in pieces]

    def _encode(self, piece: bytes) -> list[int]:
        text = str(piece, "utf-8")
        if self.ranked and len(piece) < PLAIN_BYTES and len(piece.translate(None, _BEYOND_LATIN)) == len(piece):
            return self.ranked.encode(text, allowed_special="all")
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _ranked(definition: dict):
    """A quicker encoder of the same ids, where the vocabulary lists tokens in order of merging."""
    import tiktoken
    shown = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in definition["added_tokens"]}
    vocabulary = definition["model"]["vocab"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in definition["model"]["merges"]]
    merged = [vocabulary[m.replace(" ", "")] for m in merges]
    if merged != sorted(merged) or any(t["lstrip"] or t["rstrip"] or t["single_word"]
                                       for t in definition["added_tokens"]):
        return None
    return tiktoken.Encoding("own", pat_str=SPLIT, special_tokens=special, mergeable_ranks={
        bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special})


@lru_cache(maxsize=1)
def _chunks(definition: str) -> _Chunks:
    return _Chunks(definition)


def _definition(spark: SparkSession, path: str):
    """The tokenizer file, read once by the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    split = json.loads(definition).get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} is no byte-level BPE that splits words at single spaces")
    return spark.sparkContext.broadcast(definition)


def encoder(spark: SparkSession, path: str):
    """A function from a text column to its token ids (array<int>) by the tokenizer file ``path``.

    The ids are those of the whole text without added special tokens; null is an empty text."""
    encode = _encode(_definition(spark, path))
    # Not marked as deterministic, so that Spark encodes once however often the ids are used.
    return lambda column: F.arrow_udf(encode, "array<int>").asNondeterministic()(column)


def decoder(spark: SparkSession, path: str):
    """A function from a column of token ids to the text they stand for, special tokens included."""
    decode = _decode(_definition(spark, path))
    return lambda column: F.arrow_udf(decode, "string")(column)


def round_trip(spark: SparkSession, path: str):
    """A function from a text column to its token ids and the text decoded from them (ids, decoded)."""
    definition = _definition(spark, path)
    encode, decode = _encode(definition), _decode(definition)

    def both(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    return lambda column: F.arrow_udf(both, "ids array<int>, decoded string").asNondeterministic()(column)


def _encode(definition):
    def encode(texts: pa.Array) -> pa.Array:
        chunks = _chunks(definition.value)
        data, bounds = text_bytes(texts)
        ids, counts = [np.zeros(0, np.int32)], []
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + BATCH_BYTES, "right")) - 1)
            pieces, owners = [], []
            for i in range(low, high):
                borders = _borders(data[bounds[i]:bounds[i + 1]]) + bounds[i]
                pieces += [data[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
                owners += [i - low] * (len(borders) - 1)
            codes = chunks.encode(pieces)
            ids += codes and [np.concatenate(codes)]
            counts.append(np.bincount(owners, [len(c) for c in codes], high - low) if codes
                          else np.zeros(high - low))
            low = high
        ends = np.concatenate([[0], np.cumsum(np.concatenate([*counts, []]))])
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(ids))

    return encode


def _borders(text: np.ndarray) -> np.ndarray:
    """Where one text is cut: around each chunk's end at the nearest sure token borders.

    A single space between two visible ASCII characters always begins a token."""
    if not len(text):
        return np.zeros(1, np.int64)
    cuts = np.flatnonzero(rolling_hashes(text, SPAN) % np.uint64(CHUNK) == 0) + SPAN
    shown = (text > 0x20) & (text < 0x7F)
    sure = np.concatenate([[0], np.flatnonzero((text[1:-1] == 0x20) & shown[:-2] & shown[2:]) + 1, [len(text)]])
    after = np.searchsorted(sure, cuts)
    return np.unique(np.concatenate([[0, len(text)], sure[after],
                                     sure[np.searchsorted(sure, cuts, "right") - 1]]))


def _decode(definition):
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = _chunks(definition.value).tokenizer
        offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy()
        texts, low = [], 0
        while low < len(ids):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BATCH_BYTES // 4, "right")) - 1)
            texts.append(pa.array(tokenizer.decode_batch(
                [values[offsets[i]:offsets[i + 1]].tolist() for i in range(low, high)],
                skip_special_tokens=False), pa.string()))
            low = high
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return decode
