"""One query per operator: read the tables of a folder, apply the operator, return its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import (
    bpe,
    decontamination,
    html_text,
    near_dedup,
    quality,
    repeats,
    secrets,
    sharding,
    token_counts,
    warc,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file, by default the byte-level BPE one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group and kept member of every document, by word 4-grams."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=4)


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    both = bpe.round_trip(spark, tokenizer or tokenizer_file())
    ids = F.col("found.ids")
    return _table(spark, folder, "documents").select("doc_id", both("text").alias("found")).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    docs = _table(spark, folder, "documents")
    found = decontamination.contamination(docs, _table(spark, folder, "benchmark"))
    hits = F.size("found.hits").cast("long")
    items = F.array_sort(F.col("found.items").cast("array<string>"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat 100 bytes or more of an earlier place, and the rest."""
    left = repeats.without_repeats(_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
                       removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of documents whose counts are one apart at most, equal texts kept together."""
    placed = sharding.balanced_shards(_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document by kind, with digests and positions."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = secrets.RandomnessModel.train(secrets.labelled_values(docs))
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), model).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *(count(kind) for kind, *_ in secrets.FORMS), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, written as archives and read back."""
    records = warc.read_archives(warc.archive(_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, its blocks parted by empty lines."""
    text = F.array_join("blocks", "\n\n")
    return html_text.main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))


#: Documents with a lower probability of being good are rejected; losing a good one costs more than keeping a poor one.
LEAST_QUALITY = 0.25


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; good ones are of quality and not toxic."""
    return _table(spark, folder, "labels").select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("is_good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by its text, by its source, language and length, and jointly."""
    docs = _table(spark, folder, "documents")
    model = quality.QualityModel.train(docs, quality_labels(spark, folder))
    return docs.select("doc_id", model.score(docs).alias("found")).select(
        "doc_id", "found.*", (F.col("found.score") >= LEAST_QUALITY).alias("kept"))


#: Tokens that a model takes at once; longer documents have to be split for it.
MOST_TOKENS = 4096


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Size and number of tokens of every document, and whether they exceed what a model takes at once."""
    count = token_counts.token_counter(spark, tokenizer or tokenizer_file("piece_bpe_32k.model"))
    return _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest 32 components of every embedding, each scaled to variance 1: one row a component."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.Whitening.fit(embeddings, components=32)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return model.apply(embeddings).select(
        "vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
