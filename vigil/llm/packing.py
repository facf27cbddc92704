"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.texts import map_texts
from vigil.llm.tokens import word_ids

BUCKETS = 256
END = b"\0\0\0\0"


def pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``capacity`` ids.

    A document is its ids and one end id 0, so a null or empty text has one piece.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_ids(vocabulary)
        for frame in frames:
            out = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = known.encode(text) + END
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs, run, "piece int, start long, length long, ids_crc32 long")


def reduce_by_dominance(left: list[int]) -> list[tuple[int, list[int]]]:
    """Fix sets of pieces that no other use of their largest piece can beat.

    ``left[n]`` counts pieces of length n and loses what is fixed. A piece goes
    alone if nothing fits beside it, with a partner that fills the sequence
    exactly, or with the largest partner if two never fit. Fixed sets shrink the
    instance, so passes repeat until none is found. Returns (times, lengths).
    """
    capacity, fixed, found = len(left) - 1, [], True
    while found:
        found = False
        for size in range(capacity, 0, -1):
            while left[size]:
                left[size] -= 1
                room = capacity - size
                small = next((n for n in range(1, room + 1) if left[n]), 0)
                second = small if small and left[small] > 1 else next((n for n in range(small + 1, room + 1) if left[n]), room + 1)
                partner = room if room and left[room] else next((n for n in range(room, 0, -1) if left[n]), 0) if small + second > room else -1
                left[size] += 1
                if partner < 0:
                    break
                times = left[size] if not partner else left[size] // 2 if partner == size else min(left[size], left[partner])
                fixed.append((times, [size, partner] if partner else [size]))
                left[size] -= times
                if partner:
                    left[partner] -= times
                found = True
    return fixed


def best_fit(left: list[int]) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing over counts of equal lengths: each piece goes where least room stays."""
    capacity = len(left) - 1
    open_: list[list[tuple[int, list[int]]]] = [[] for _ in range(capacity + 1)]
    for size in range(capacity, 0, -1):
        while left[size]:
            room = next((r for r in range(size, capacity + 1) if open_[r]), 0)
            bins, held = open_[room].pop() if room else (left[size], [])
            room = room or capacity
            each = min(room // size, left[size])
            times = min(bins, left[size] // each)
            if bins > times and held:
                open_[room].append((bins - times, held))
            open_[room - each * size].append((times, held + [size] * each))
            left[size] -= times * each
    return [group for groups in open_ for group in groups]


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, sequence of the first rank, offset): where equal pieces go.

    Its size depends on the number of different lengths, not on that of pieces.
    """
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    rows, used, sequence = [], [0] * (capacity + 1), 0
    for times, lengths in reduce_by_dominance(left) + best_fit(left):
        offset = 0
        for n in lengths:
            rows.append((n, used[n], used[n] + times, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return rows


def pack(parts: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces that have a length of 1 to ``capacity``.

    Only the counts of each length reach the driver. Pieces of one length are
    numbered in many buckets, so a length that a third of them share is spread.
    An empty table stays empty.
    """
    parts = stored(parts.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS))))
    counts = parts.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    places = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    placed = parts.sparkSession.createDataFrame(places, "length long, low long, high long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = parts.withColumn("rank", F.row_number().over(within)).join(starts, ["length", "bucket"]).withColumn("rank", F.col("base") + F.col("rank") - 1)
    return (
        ranked.join(F.broadcast(placed), "length")
        .where("rank >= low and rank < high")
        .withColumn("sequence_id", F.expr("sequence + rank - low"))
        .drop("bucket", "base", "rank", "low", "high", "sequence")
    )


def packed_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every piece of all documents with its sequence and place there."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = pack(pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary))
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
