"""Document fingerprints by winnowing: built-in functions only.

All runs of five neighbouring words are hashed, and of every eight neighbouring hashes the
smallest is kept, the rightmost of equal ones. Two texts that share a passage of twelve words
therefore share a fingerprint, wherever the passage stands. Positions are kept with the hashes,
so that a match can be located."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAST = (1 << 31) - 1


def _let(value: Column, then) -> Column:
    """``then(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def fingerprint(text: Column, *, words: int = 5, window: int = 8) -> Column:
    """Selected hashes of a text with their positions, in text order (array<long>).

    The upper 32 bits in use are the hash, the lower 31 count positions down from the end, so
    that the smallest number of a window is its smallest hash and the rightmost of equal ones.
    ``hashes`` and ``positions`` take them apart. A text of fewer words is hashed as a whole, a
    null text as an empty one."""
    def packed(parts: Column, i: Column) -> Column:
        gram = F.xxhash64(*(F.get(parts, i + j) for j in range(words)))
        return F.shiftleft(gram.bitwiseAND(F.lit(0xFFFFFFFF)), 31) + (F.lit(_LAST) - i)

    def places(values: Column, span: int) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.size(values) - span, F.lit(0)))

    grams = _let(F.split(F.coalesce(text, F.lit("")), r"\s+"),
                 lambda parts: F.transform(places(parts, words), lambda i: packed(parts, i)))
    return _let(grams, lambda all_: F.array_distinct(F.transform(
        places(all_, window), lambda i: F.least(F.get(all_, i), *(F.get(all_, i + j) for j in range(min(window - 1, 1), window))))))


def hashes(prints: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(prints, lambda p: (F.shiftright(p, 31) - (1 << 31)).cast("int")))


def positions(prints: Column) -> Column:
    """The index of the first word of each selected run."""
    return F.transform(prints, lambda p: (F.lit(_LAST) - p.bitwiseAND(F.lit(_LAST))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints' hashes, 0 to 1; a missing one is like nothing."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(common / (F.size(a) + F.size(b) - common), F.lit(0.0))
