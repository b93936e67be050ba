"""Hashes of words and word n-grams for a whole Arrow batch of texts at a time.

A word's hash is a polynomial over its bytes modulo 2**64. One cumulative sum over the bytes
gives the hashes of all words, so the cost is a few array operations per byte. Texts are taken
in pieces of about a megabyte, whatever their length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass(frozen=True)
class Alphabet:
    """Which bytes make words, and the number that stands for each byte."""

    is_word: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, separators: bytes) -> Alphabet:
        """All bytes but the separators make words; A-Z count as a-z."""
        folded = np.arange(256, dtype=np.uint64)
        folded[65:91] += np.uint64(32)
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        return cls(is_word, mixed((folded + np.uint64(1)) * np.uint64(_BASE)))


#: Words between white space, and words of letters, digits and non-ASCII characters.
SPACED = Alphabet.of(bytes([0x20, *range(0x09, 0x0E)]))
ALPHANUMERIC = Alphabet.of(bytes(b for b in range(0x80)
                                 if not chr(b).isalnum()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 offsets; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def word_hashes(data: np.ndarray, bounds: np.ndarray, alphabet: Alphabet,
                stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word.

    With ``stem``, a word counts by its first ``stem`` bytes, so that inflected forms are one.
    No word crosses the border of two texts. The second array has one entry more than there
    are texts."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    low, end = int(bounds[0]), int(bounds[-1])
    while low < end:
        high = _cut(data, bounds, alphabet, low, end)
        piece = data[low:high]
        inside = alphabet.is_word[piece]
        borders = bounds[np.searchsorted(bounds, low, "right"):
                         np.searchsorted(bounds, high, "left")] - low
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[borders] = inside[borders]
        closes[borders - 1] = inside[borders - 1]
        start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if stem:
            stop = np.minimum(stop, start + stem)
        up, down = _POWERS.upto(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(alphabet.value[piece] * up, out=total[1:])
        word = (total[stop] - total[start]) * down[start]
        hashes.append(mixed(word + (stop - start).astype(np.uint64)))
        starts.append(start + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def _cut(data: np.ndarray, bounds: np.ndarray, alphabet: Alphabet, low: int, end: int) -> int:
    """End of the piece that begins at ``low``: about a megabyte on, not within a word."""
    high = low + PIECE_BYTES
    if high >= end:
        return end
    border = int(bounds[np.searchsorted(bounds, high, "left")])
    while high < border:
        gap = np.flatnonzero(~alphabet.is_word[data[high:min(high + PIECE_BYTES, border)]])
        if len(gap):
            return high + int(gap[0])
        high = min(high + PIECE_BYTES, border)
    return border


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the index of each text's first run.

    A text of fewer words, but not none, has one run: the whole sequence."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words), np.uint64)
    for j, factor in enumerate(_powers(0xD6E8FEB86659FD93, min(n, len(words)) + 1)[1:]):
        same = text[j:] == text[:len(text) - j]
        total[:len(words) - j] += np.where(same, words[j:] * factor, np.uint64(0))
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    full = (left >= n) | ((left == np.repeat(counts, counts)) & (left < n))
    index = np.concatenate([[0], np.cumsum(full)])
    return mixed(total[full]), index[first]


def rolling_hashes(data: np.ndarray, span: int) -> np.ndarray:
    """Hash of the ``span`` bytes from each position on, where there are as many."""
    out = [np.zeros(0, np.uint64)]
    for low in range(0, max(len(data) - span + 1, 0), PIECE_BYTES):
        piece = data[low:low + PIECE_BYTES + span - 1]
        up, down = _POWERS.upto(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * up, out=total[1:])
        out.append(mixed((total[span:] - total[:-span]) * down[:len(piece) - span + 1]))
    return out[1] if len(out) == 2 else np.concatenate(out)


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
