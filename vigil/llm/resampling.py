"""Resampling of documents by how much their words resemble a target corpus.

Features are runs of one to three words, hashed into buckets by their CRC. A
document's weight is the sum over its features of how much more frequent each
bucket is in the target; noise by document turns the highest scores into a
weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.texts import map_texts
from vigil.llm.words import count_words

BUCKETS = 10_000
# A word is frequent if it makes up more than one in this many words, so there can't be more of them.
FREQUENT = 100_000
PAIRED = 500

# A-Z lower-cased; other ASCII than letters and digits separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a whole text; none if it is null."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Head:
    """CRC states of the most frequent words, and of all pairs of the first of them.

    They save work and change no result: a feature outside of them gets its CRC
    from its own bytes, going on from the state of its first words.
    """

    def __init__(self, frequent: list[bytes], paired: int = PAIRED) -> None:
        self.place = {w: k for k, w in enumerate(frequent)}
        self.ones = np.array([*map(crc32, frequent), 0], dtype=np.int64)
        self.paired = min(paired, len(frequent))
        seconds = [b" " + w for w in frequent[: self.paired]]
        self.twos = np.array([[crc32(w, first) for w in seconds] for first in self.ones[: self.paired].tolist()], dtype=np.uint32)

    def buckets(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of a text's single words, and of its runs of two and three words."""
        place = np.fromiter(map(self.place.get, found, repeat(-1)), np.int64, len(found))
        one = self.ones[place]
        tail = np.flatnonzero(place < 0)
        one[tail] = [crc32(found[k]) for k in tail.tolist()]
        follow = [b" " + w for w in found[1:]]
        close = (place >= 0) & (place < self.paired)
        close = close[:-1] & close[1:]
        two = np.zeros(max(0, len(found) - 1), dtype=np.int64)
        if close.any():
            two[close] = self.twos[place[:-1][close], place[1:][close]]
        rest = np.flatnonzero(~close)
        two[rest] = list(map(crc32, [follow[k] for k in rest.tolist()], one[rest].tolist()))
        three = np.array(list(map(crc32, follow[1:], two[:-1].tolist())), dtype=np.int64)
        return one % BUCKETS, np.concatenate([two, three]) % BUCKETS


def bucket_totals(docs: DataFrame, head: Head, counts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``counts`` are the texts' word counts.

    Runs are counted in each task; only one array a task is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for frame in frames:
            for start in range(0, len(frame), 100):
                found = [shared.value.buckets(words(text))[1] for text in frame["text"].iloc[start : start + 100]]
                total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    runs = docs.select("text").mapInPandas(run, "bucket long, n long")
    single = counts.select((F.crc32("word") % BUCKETS).alias("bucket"), "n")
    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in runs.union(single).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], dtype=np.int64)


def in_order(rows: DataFrame, order: list, name: str) -> DataFrame:
    """Number all rows from 1 by ``order``, each range of them in a task of its own.

    ``rows`` are read twice, to find the ranges and to fill them. The ranges are
    written, so a lost executor can't draw them anew.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.repartitionByRange(parts, *order).withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy("range").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = ranged.withColumn("at", F.row_number().over(Window.partitionBy("range").orderBy(*order)))
    return numbered.join(F.broadcast(sizes.select("range", before.alias("before"))), "range").withColumn(name, F.col("before") + F.col("at")).drop("range", "at", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; rank is null if it isn't drawn.

    ``percent`` of the documents with ``min_words`` words or more are drawn, those
    with the highest scores, ties to the smaller doc_id. Null and empty texts have
    no features and weight 0. Repeated rows take part as documents of their own;
    a null doc_id counts as an empty one. An empty target or table is no error.
    """
    counts, target_counts = stored(count_words(docs, words)), count_words(target, words)
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = sorted(counts.where(F.col("n") > total // FREQUENT).collect(), key=lambda r: (-r["n"], r["word"]))
    head = Head([r["word"].encode() for r in frequent])
    gain = gains(bucket_totals(docs, head, counts), bucket_totals(target, head, target_counts))
    shared = docs.sparkSession.sparkContext.broadcast((head, gain))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, gain = shared.value
        for frame in frames:
            found = []
            for text in frame["text"]:
                single, runs = known.buckets(words(text))
                found.append((len(single), len(single) + len(runs), int(gain[single].sum() + gain[runs].sum())))
            out = pd.DataFrame(found, columns=["n_words", "n_features", "weight"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    weighed = stored(map_texts(docs, run, "n_words long, n_features long, weight long"))
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("fit", F.col("n_words") >= min_words)
    ranked = in_order(scored, [F.desc("fit"), F.desc("score"), F.asc("doc_id")], "rank")
    drawn = percent * ranked.where("fit").count() // 100
    rank = F.when(F.col("fit") & (F.col("rank") <= drawn), F.col("rank"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A draw of documents that resemble the benchmark texts."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
