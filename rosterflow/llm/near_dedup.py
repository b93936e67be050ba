"""Near-duplicate documents: bottom-k sketches propose, full shingle sets decide.

A document is the set of its word n-grams. Its sketch holds the smallest hashes of that set.
Inverted lists of short runs of retained values bring documents together, and links are confirmed
on the full sets. Two sets that share four fifths of their union have a common run of three neighbouring
values for certain if the sketch holds both sets whole, and else but for about one pair in ten
million.

Documents with equal sets are one node. A list names its smallest member as leader. The sketches of
a leader's documents are compared first: the sketch of the union of two sets estimates how alike they
are, and whoever has no likely partner there is done. Only what is left is compared in full, so a
passage that many different documents share moves sketches, not texts. Either comparison takes place
in memory, without writing pairs, and deals large gatherings out in cells of bounded size, one for
each pair of blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.components import connected_components
from rosterflow.llm.storage import written
from rosterflow.llm.words import SPACED, mixed, ngram_hashes, text_bytes, word_hashes

RETAINED = 48
#: Sketches, and n-grams of whole texts, that make a block; two blocks meet in one task.
BLOCK_SKETCHES = 16_384
BLOCK_SHINGLES = 1 << 21
_RUN = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def near_duplicates(docs: DataFrame, *, words: int = 5, similarity: float = 0.8,
                    block_sketches: int = BLOCK_SKETCHES, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Columns doc_id, n_shingles, component_id and kept for every row of ``docs``.

    ``docs`` needs doc_id and text; other columns are ignored. Two documents are linked if
    their sets of ``words``-grams have a Jaccard similarity of ``similarity`` (0.8 or more);
    a text of fewer words is one n-gram. component_id is the smallest doc_id that links reach.
    A document without words has no links, nor has one without doc_id; both are kept."""
    if not 0.8 <= similarity <= 1:
        raise ValueError("similarity must be between 0.8 and 1")
    sketches = written(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _sketches(batches, words),
        "doc_id long, n_shingles long, low long, high long, retained array<long>, runs array<long>"), "sketches")
    same = ["n_shingles", "low", "high"]
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = linkable.groupBy(*same).agg(F.min("doc_id").alias("node"))
    nodes = linkable.select("doc_id", "runs").join(sets.select(F.col("node").alias("doc_id")),
                                                   "doc_id", "left_semi")
    entries = nodes.select("doc_id", F.explode("runs").alias("run"))
    leaders = (entries.groupBy("run").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .filter("leader < last").drop("last"))
    members = written(entries.join(leaders, "run").select("leader", "doc_id").distinct(), "members")
    likely = written(_likely(sketches, members, similarity, block_sketches), "likely")
    edges = _confirmed(docs, likely, words, similarity, block_shingles)
    roots = connected_components(edges).withColumnRenamed("node", "root_of")
    labels = (sets.join(roots, sets["node"] == roots["root_of"], "left")
              .select(*same, F.coalesce("component", "node").alias("component_id")))
    return (sketches.drop("retained", "runs").join(labels, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                               F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    grams, first = ngram_hashes(*word_hashes(*text_bytes(column), SPACED), words)
    return [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = _shingle_sets(batch["text"], words)
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "low": np.array([np.add.reduce(s) for s in sets], np.uint64).view(np.int64),
            "high": np.array([np.bitwise_xor.reduce(mixed(s)) for s in sets], np.uint64).view(np.int64),
            "retained": _lists([s[:RETAINED] for s in sets]),
            "runs": _lists([_runs(s) for s in sets]),
        })


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32),
                                    np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64))


def _runs(shingles: np.ndarray) -> np.ndarray:
    """Keys of all three neighbouring retained values. Sets of four and five members, which can
    be alike without such a run, add those of two; smaller sets have no like but equal ones."""
    low, n = shingles[:RETAINED], len(shingles)
    if n < 4:
        return low[:0]
    keys = low[:-2] * _RUN[0] + low[1:-1] * _RUN[1] + low[2:] * _RUN[2]
    return mixed(np.concatenate([keys, low[:-1] * _RUN[1] + low[1:] * _RUN[2]]) if n < 6 else keys)


def _cells(members: DataFrame, weight: Column, block: int) -> DataFrame:
    """Each document of a leader once for every cell, a pair of blocks of about ``block`` in weight."""
    blocks = members.groupBy("leader").agg(F.ceil(F.sum(weight) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "leader").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", "leader", F.least("own", "other").alias("cell_a"),
                    F.greatest("own", "other").alias("cell_b")))


def _likely(sketches: DataFrame, members: DataFrame, similarity: float, block: int) -> DataFrame:
    """Documents with a likely partner, under the smallest one of all that likely links connect."""
    rows = sketches.select("doc_id", "n_shingles", "retained").join(_cells(members, F.lit(1), block), "doc_id")
    found = rows.groupBy("leader", "cell_a", "cell_b").applyInArrow(
        lambda t: _likely_members(t, similarity), "leader long, doc_id long, n_shingles long")
    return found.groupBy("leader", "doc_id").agg(F.max("n_shingles").alias("n_shingles"))


def _likely_members(table: pa.Table, similarity: float) -> pa.Table:
    ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
    lists = table["retained"].combine_chunks()
    sketches = np.split(lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    group = likely_groups(sketches, sizes, similarity)
    leader = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(leader, group, ids)
    some = np.bincount(group, minlength=len(ids))[group] > 1
    return pa.table({"leader": leader[group][some], "doc_id": ids[some], "n_shingles": sizes[some]})


def likely_groups(sketches: list[np.ndarray], sizes: np.ndarray, similarity: float) -> np.ndarray:
    """A number for each set, equal for those that likely links connect.

    ``sizes`` are those of the whole sets. Up to the smaller of two sketches' last values, both sets
    are known, and so is the share of their union that they have in common. A link is likely from half
    of ``similarity`` on. A pair at the threshold falls below that about once in a hundred million."""
    if len(sketches) < 2:
        return np.zeros(len(sketches), np.int64)
    kept = np.array([len(s) for s in sketches])
    top = np.iinfo(np.uint64).max
    padded = np.full((len(sketches), kept.max()), top, np.uint64)
    padded[np.arange(kept.max()) < kept[:, None]] = np.concatenate(sketches)
    last = np.where(kept == sizes, top, padded[np.arange(len(kept)), kept - 1])
    shared, common = _overlaps(sketches)
    least = similarity / 2

    def alike(i: int) -> np.ndarray:
        both = common(i)
        near = np.flatnonzero(both >= least * np.minimum(kept[i], kept))
        reach = np.minimum(last[i], last[near])
        known = np.minimum((padded[near] <= reach[:, None]).sum(axis=1), kept[near])
        union = np.searchsorted(sketches[i], reach, "right") + known - both[near]
        return near[both[near] >= least * union]

    return _connected(0, shared >= least * kept.min(), alike)


def _confirmed(docs: DataFrame, likely: DataFrame, words: int, similarity: float,
               block: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all linked documents of each leader."""
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    cells = _cells(likely, F.col("n_shingles"), block)
    return (texts.join(cells.hint("merge"), "doc_id").groupBy("leader", "cell_a", "cell_b")
            .applyInArrow(lambda t: _links(t, words, similarity), "a long, b long"))


def _links(table: pa.Table, words: int, similarity: float) -> pa.Table:
    table = table.combine_chunks()
    ids = table["doc_id"].to_numpy()
    sets = _shingle_sets(table["text"].combine_chunks(), words) if len(ids) > 1 else []
    a, b = linked_sets(ids, sets, similarity)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked_sets(ids: np.ndarray, sets: list[np.ndarray],
                similarity: float) -> tuple[list[int], list[int]]:
    """Edges that connect the documents as all links between these sets would, at most one a document."""
    if len(sets) < 2:
        return [], []
    sizes = np.array([len(s) for s in sets])
    shared, common = _overlaps(sets)
    percent = round(similarity * 100)

    def alike(i: int) -> np.ndarray:
        both = common(i)
        return np.flatnonzero(100 * both >= percent * (sizes[i] + sizes - both))

    # The most that any other set here can have in common with this one.
    most = shared / (sizes + np.maximum(sizes.min() - shared, 0))
    group = _connected(int(np.argmin(ids)), 100 * most >= percent - 1e-6, alike)
    moved = np.flatnonzero(group != np.arange(len(sets)))
    return ids[moved].tolist(), ids[group[moved]].tolist()


def _overlaps(sets: list[np.ndarray]) -> tuple[np.ndarray, Callable[[int], np.ndarray]]:
    """How many members of each set others have too, and a function that counts those which one
    set has in common with each, through the positions of its members in the others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    shared = np.add.reduceat(found[place] > 1, begins[:-1])
    holders = owner[np.argsort(place, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(found)])

    def common(i: int) -> np.ndarray:
        mine = place[begins[i]:begins[i + 1]]
        reach = found[mine]
        at = np.repeat(starts[mine] - np.concatenate([[0], np.cumsum(reach)[:-1]]), reach)
        return np.bincount(holders[at + np.arange(len(at))], minlength=len(sets))

    return shared, common


def _connected(current: int, waiting: np.ndarray, alike: Callable[[int], np.ndarray]) -> np.ndarray:
    """The group of each set, named by one of its members, after comparing one set after another with
    all others. It ends once all sets still waiting are in one group: any link not looked at lies within."""
    group = np.arange(len(waiting))
    while True:
        waiting[current] = False
        group[np.isin(group, group[alike(current)])] = group[current]
        left = np.flatnonzero(waiting)
        left = left[group[left] != np.bincount(group).argmax()]
        if not len(left):
            return group
        current = int(left[0])
