"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.storage import stored
from vigil.llm.texts import small_batches

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are split at ASCII white space, A-Z lower-cased. A bit is set if more
    than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK):
        part = words[start : min(count, start + BLOCK) + shingle - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(part[k:] for k in range(shingle)))]
        hashes = hashes or [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fp) of every document."""

    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(text.as_py(), shingle) for text in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fp": prints})

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(run, "doc_id long, fp long")


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within two bits of each other.

    Of two halves of 32 bits, one differs in at most one bit. Each half is
    indexed under its 32 variants with one bit deleted. A key shared by exactly
    two fingerprints gives one candidate pair, verified by its distance.
    Fingerprints under fuller keys are linked through equal neighbours at one
    bit instead: two fingerprints share such a neighbour exactly if they differ
    in at most two bits, and a neighbour has at most 65 fingerprints around it,
    so a large group of copies gives no quadratic number of pairs.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes before, 64 times as many after
    variants = prints.repartition(tasks, "fp").select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i")).select(
        "fp",
        F.expr("""shiftleft(cast(i as bigint), 32)
            | ((case when i < 32 then fp & 4294967295 else shiftrightunsigned(fp, 32) end) & ~shiftleft(1L, i % 32))""").alias("key"),
    )
    shared = stored(variants.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"))
    pairs = shared.where("n = 2 and bit_count(a ^ b) <= 2").select("a", "b").distinct()
    crowded = variants.join(shared.where("n > 2").select("key"), "key", "left_semi").select("fp").distinct()
    around = crowded.select("fp", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i")).select(
        "fp", F.expr("case when i = 64 then fp else fp ^ shiftleft(1L, i) end").alias("near")
    )
    stars = around.groupBy("near").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1")
    return pairs.union(stars.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    component_id is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits; only 2 is supported. Null and empty texts have
    fingerprint zero and link like others. Rows without doc_id are left out;
    rows that repeat a doc_id each keep their row. An empty table gives none.
    """
    if max_bits != 2:
        raise ValueError("the two-segment index serves a distance of 2 bits")
    prints = stored(fingerprints(docs, shingle))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    grouped = components(links(distinct.select("fp")))
    member = distinct.join(grouped, distinct.fp == grouped.node, "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    member = stored(member)
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = member.join(lowest, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
