"""Shards of equal document counts that keep linked documents together: joins and sums only.

Documents with equal texts are linked. In each round, the documents of a group look where most
of them are and move there, as far as the shard's quota allows. Groups larger than a shard are
split into cells of about a shard's size beforehand. Unlinked documents, and what a shard has
beyond its share, fill the shards up in the end, so that their counts differ by one at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.storage import written

#: Groups are ranked and admitted to a shard by these many classes, each in these many portions.
CLASSES = 256
PORTIONS = 16
#: Rows of one shard that are ranked together, on average.
RANKED = 50_000


def balanced_shards(docs: DataFrame, *, shards: int = 24, rounds: int = 8) -> DataFrame:
    """Columns doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    ``docs`` needs doc_id and text. size is the text's bytes and 8 more, text_crc32 the checksum
    of its bytes; a null text counts as empty. Slots number the documents of a shard from 0.
    ``rounds`` limits the moves; they end sooner once no document wants to move."""
    text = F.coalesce("text", F.lit(""))
    nodes = written(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("draw")), "nodes")
    total = nodes.count()
    share = -(-total // shards) or 1
    groups = (nodes.groupBy("link").agg(F.count("*").alias("members")).filter("members > 1")
              .select("link", F.ceil(F.col("members") * 1.1 / share).alias("cells")))
    marked = written(nodes.join(groups, "link", "left")
                     .withColumn("cell", F.pmod("draw", F.col("cells")))
                     .withColumn("class", F.pmod(F.xxhash64("link", "cell"), F.lit(CLASSES)))
                     .withColumn("shard", F.when(F.col("cells").isNotNull(), F.pmod(F.xxhash64("draw"), F.lit(shards))
                                                 .cast("int"))).drop("cells"), "shards")
    linked, single = marked.filter("shard IS NOT NULL"), marked.filter("shard IS NULL")
    for _ in range(rounds):
        moved = written(_moved(linked, share), "shards")
        wanted = moved.filter("moves").limit(1).count()
        linked = moved.drop("moves")
        if not wanted:
            break
    return _filled(linked, single, total, shards)


def _moved(linked: DataFrame, share: int) -> DataFrame:
    """One round: documents go to the shard with room that has most of their cell, if it has
    more than their own."""
    load = linked.groupBy("shard").agg(F.count("*").alias("load"))
    weight = F.struct("n", F.xxhash64("link", "cell", "shard").alias("tie"), "shard").alias("weight")
    votes = linked.groupBy("link", "cell", "shard").agg(F.count("*").alias("n")).select("*", weight).drop("n")
    # One row per shard.
    goals = (votes.join(F.broadcast(load), "shard").filter(F.col("load") < share)
             .groupBy("link", "cell").agg(F.max("weight").alias("best")))
    wishes = (linked.join(votes, ["link", "cell", "shard"]).join(goals, ["link", "cell"], "left")
              .withColumn("goal", F.when(F.col("best") > F.col("weight"), F.col("best.shard")))
              .withColumn("portion", F.pmod("draw", F.lit(PORTIONS))))
    asked = (wishes.filter("goal IS NOT NULL").groupBy("goal", "class", "portion").agg(F.count("*").alias("n"))
             .withColumn("upto", F.sum("n").over(Window.partitionBy("goal").orderBy("class", "portion"))))
    # At most one row per shard, class and portion.
    admitted = (asked.join(F.broadcast(load.withColumnRenamed("shard", "goal")), "goal", "left")
                .filter(F.col("upto") <= F.lit(share * 1.05) - F.coalesce("load", F.lit(0)))
                .select("goal", "class", "portion", F.lit(True).alias("admitted")))
    moves = F.coalesce("admitted", F.lit(False))
    return (wishes.join(F.broadcast(admitted), ["goal", "class", "portion"], "left").withColumn("moves", moves)
            .withColumn("shard", F.when(F.col("moves"), F.col("goal")).otherwise(F.col("shard")))
            .select(*linked.columns, "moves"))


def _ranked(rows: DataFrame, key: Column, per_key: int) -> DataFrame:
    """Add ``rank``, from 0 within each key, by class; no key is ordered in one task."""
    parts = max(1, -(-per_key // RANKED))
    rows = rows.withColumn("key", key).withColumn("part", F.pmod("draw", F.lit(parts)))
    place = ["key", "class", "part"]
    counts = rows.groupBy(*place).agg(F.count("*").alias("n"))
    # Classes are summed up before the parts within each, so that no window takes all parts of a key.
    classes = counts.groupBy("key", "class").agg(F.sum("n").alias("n")).select(
        "key", "class", (F.sum("n").over(Window.partitionBy("key").orderBy("class")) - F.col("n")).alias("before"))
    ahead = F.sum("n").over(Window.partitionBy("key", "class").orderBy("part")) - F.col("n")
    # At most one row per shard and class is broadcast.
    offsets = (counts.withColumn("ahead", ahead).join(F.broadcast(classes), ["key", "class"])
               .select(*place, (F.col("before") + F.col("ahead")).alias("offset")))
    within = F.row_number().over(Window.partitionBy(*place).orderBy("link", "doc_id", "size"))
    return (rows.withColumn("within", within).join(offsets, place)
            .withColumn("rank", F.col("offset") + F.col("within") - 1).drop(*place[::2], "offset", "within"))


def _filled(linked: DataFrame, single: DataFrame, total: int, shards: int) -> DataFrame:
    """Every shard filled to its exact count."""
    counts = [total // shards + (s < total % shards) for s in range(shards)]
    ranked = written(_ranked(linked, F.col("shard"), total // shards), "shards")
    room = F.get(F.array(*map(F.lit, counts)), F.col("shard"))
    taken = {r["shard"]: r["n"] for r in ranked.filter(F.col("rank") < room)
             .groupBy("shard").agg(F.count("*").alias("n")).collect()}
    # What is linked is drawn as one, so that its rows are neighbours and go to the same shard.
    surplus = (ranked.filter(F.col("rank") >= room).drop("rank")
               .withColumn("draw", F.pmod(F.xxhash64("link", "cell"), F.lit(1 << 30))))
    free = _ranked(surplus.unionByName(single)
                   .withColumn("class", F.pmod("draw", F.lit(CLASSES))), F.lit(0), total)
    ends, starts, end = [], [], 0
    for shard in range(shards):
        starts.append(end - taken.get(shard, 0))
        end += counts[shard] - taken.get(shard, 0)
        ends.append(end)
    shard = sum(((F.col("rank") >= e).cast("int") for e in ends), F.lit(0))
    placed = free.withColumn("shard", shard).withColumn(
        "rank", F.col("rank") - F.get(F.array(*(F.lit(s).cast("long") for s in starts)), F.col("shard")))
    columns = ["doc_id", "size", "text_crc32", "shard", F.col("rank").cast("long").alias("slot")]
    return ranked.filter(F.col("rank") < room).select(*columns).unionByName(placed.select(*columns))
