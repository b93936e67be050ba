"""From raw documents to token ids: quality, near-duplicates, benchmark passages, secrets, BPE.

Each stage takes the documents that the one before has kept and returns those that go on. ``run``
applies all stages to the documents of a folder and writes what each returns, so that a run can be
inspected between stages. Extra columns of the documents are carried along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm import bpe, decontamination, near_dedup, quality, queries, secrets
from rosterflow.llm.storage import written


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably good, by a model learned from the folder's labels."""
    model = quality.QualityModel.train(docs, queries.quality_labels(spark, sf_dir))
    return docs.filter(model.score(docs)["score"] >= queries.LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows repeated as a whole, one stays."""
    dropped = near_dedup.near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    rank = "rank among repeated rows"
    return (docs.join(dropped.hint("merge"), "doc_id", "left_anti").withColumn(rank, F.row_number().over(same))
            .filter((F.col(rank) == 1) | F.col("doc_id").isNull()).select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from the folder's benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.filter(F.size(decontamination.contamination(docs, benchmark)["hits"]) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mask and n_chars adapted."""
    model = secrets.RandomnessModel.train(secrets.labelled_values(docs))
    clean = docs.withColumn("text", secrets.masked(F.col("text"), model))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    encode = bpe.encoder(spark, queries.tokenizer_file())
    return docs.withColumn("text", encode("text")).withColumnRenamed("text", "token_ids")


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents of ``sf_dir`` to the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
