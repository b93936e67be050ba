"""Near-duplicate groups against pairwise comparison of all documents."""

import random
import re

import numpy as np

from rosterflow.llm import near_dedup
from rosterflow.llm.components import connected_components


def brute_force(rows, words, percent):
    """doc_id -> (set size, smallest doc_id reachable), by comparing every pair."""
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if len(found) < words:
            return {tuple(found)} if found else set()
        return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}

    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def varied_texts(seed, groups=12, copies=12):
    """Made-up texts: groups of edited copies with few to many edits, and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = [None, "", "  \t", "one", "One", "one two three", "one two three four", "a b c d e f g",
             "a b c d e f g h", "x y z", "é É é É é"]
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([5, 8, 9, 12, 30, 120, 700]))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_pairwise_comparison(spark):
    for words, seed, blocks in ((4, 1, {}), (5, 2, {"block_sketches": 7, "block_shingles": 400})):
        rows = varied_texts(seed)
        docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows],
                                     "doc_id long, text string, component_id string, kept int")
        got = near_dedup.near_duplicates(docs, words=words, **blocks).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, words, 80)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (5, "A b c d e")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_dense_and_sparse_groups_in_memory():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 60, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) > rng.choice([0.02, 0.1, 0.2])],
                                      rng.integers(0, 1 << 60, 5, dtype=np.uint64)])) for _ in range(60)]
    ids = np.arange(60)
    a, b = near_dedup.linked_sets(ids, sets, 0.8)
    root = {i: i for i in range(60)}
    want = dict(root)
    for graph, edges in ((root, zip(a, b, strict=True)),
                         (want, [(i, j) for i in ids for j in ids
                                 if 100 * len(np.intersect1d(sets[i], sets[j]))
                                 >= 80 * len(np.union1d(sets[i], sets[j]))])):
        for i, j in edges:
            low, high = sorted((graph[i], graph[j]))
            graph.update({k: low for k, r in graph.items() if r == high})
    assert root == want
    assert len(a) < 60


def test_sketches_part_different_documents_and_lose_no_link():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 1 << 62, 60, dtype=np.uint64)
    sets = []
    for size in (4, 6, 20, 47, 49, 60, 300, 3000):
        base = np.unique(rng.integers(0, 1 << 62, size, dtype=np.uint64))
        sets += [base, *(np.sort(rng.permutation(base)[len(base) // 5:]) for _ in range(4))]
    different = [np.unique(np.concatenate([passage, rng.integers(0, 1 << 62, 400, dtype=np.uint64)]))
                 for _ in range(200)]
    both = sets + different
    group = near_dedup.likely_groups([s[:near_dedup.RETAINED] for s in both], np.array([len(s) for s in both]), 0.8)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert group[i] == group[j]
    assert len(set(group[len(sets):])) == len(different)


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (200, 200)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
