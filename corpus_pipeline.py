"""Cleaning of a document corpus in stages, from raw texts to packed training sequences."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, language, packing, simhash, toxicity
from vigil.llm.storage import stored
from vigil.llm.texts import small_batches


# Up to this many row numbers are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def numbered(docs: DataFrame) -> DataFrame:
    """The text of each document under a number of its own as doc_id, since theirs can be null or repeat.

    ``docs`` must be read from files, as ``run`` does: Spark then splits them the
    same way in every job and numbers the same row alike.
    """
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "text")


def without(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """The documents except those whose number is in the column doc_id of ``numbers``."""
    row = f"row-{uuid.uuid4().hex}"
    drop = stored(numbers.select(F.col("doc_id").alias(row)))
    if drop.count() <= BROADCAST_ROWS:
        drop = F.broadcast(drop)
    return docs.withColumn(row, F.monotonically_increasing_id()).join(drop, row, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity stays under half a grade."""
    small_batches(spark)
    model = toxicity.fit_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.severity_of(F.col("text"), model) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, in whatever language; texts without any have none."""
    return docs.where(language.language_of(F.col("text"), language.fit(docs), spark) != "und")


def keep_one_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = stored(simhash.near_duplicates(numbered(docs), shingle=3, max_bits=2).select("doc_id", "component_id"))
    groups = groups.join(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.col("doc_id").alias("own_id")), "doc_id")
    place = F.struct(F.col("own_id").isNull(), "own_id", "doc_id")
    groups = stored(groups.select("doc_id", "component_id", place.alias("place")))
    first = groups.groupBy("component_id").agg(F.min("place").alias("first")).select("first.doc_id")
    return without(docs, groups.join(first, "doc_id", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contaminated(numbered(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, leaks.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of the kept documents with its training sequence and place there."""
    return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each result written and read again."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{folder}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
