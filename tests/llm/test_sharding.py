"""Shard sizes, slots and the number of split groups."""

from collections import Counter, defaultdict

from rosterflow.llm.sharding import _filled, balanced_shards


def placed(spark, texts, shards):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = balanced_shards(docs, shards=shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == len(texts)
    return {r.doc_id: r.shard for r in rows}


def test_equal_texts_stay_together_and_sizes_even(spark):
    texts = [f"é{i}" for i in range(300)] + [f"pair {i % 60}" for i in range(180)] + ["", None, None]
    shards = placed(spark, texts, 6)
    groups = defaultdict(set)
    for i, text in enumerate(texts):
        groups[text or ""].add(shards[i])
    assert sum(len(s) > 1 for s in groups.values()) <= 5


def test_a_group_of_a_third_of_all_documents_fills_few_shards(spark):
    texts = ["same"] * 200 + [f"t{i}" for i in range(400)]
    shards = placed(spark, texts, 12)
    inside = Counter(shards[i] for i in range(200))
    assert len(inside) <= 8


def test_all_documents_linked_and_fewer_documents_than_shards(spark):
    placed(spark, [f"g{i % 50}" for i in range(500)], 7)
    placed(spark, ["a", "a", None], 5)
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_beyond_a_shards_share_move_on_together(spark):
    # Groups of four: six shards have 264 rows where 250 are their share, the last two have room.
    rows = spark.range(2000).selectExpr(
        "id AS doc_id", "9L AS size", "0L AS text_crc32", "xxhash64(if(id < 1600, id div 4, id)) AS link",
        "pmod(xxhash64(id), 1 << 30) AS draw", "if(id < 1600, 0L, NULL) AS cell",
        "pmod(xxhash64(if(id < 1600, id div 4, id), 0L), 256L) AS class", "if(id < 1600, cast(id div 264 AS int), NULL) AS shard")
    groups = defaultdict(set)
    for r in _filled(rows.filter("shard IS NOT NULL"), rows.filter("shard IS NULL"), 2000, 8).collect():
        if r.doc_id < 1600:
            groups[r.doc_id // 4].add(r.shard)
    # One group where the share of each full shard ends, and one between the two with room.
    assert sum(len(s) > 1 for s in groups.values()) <= 7
