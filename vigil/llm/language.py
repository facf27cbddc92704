"""Language of a text by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.texts import map_texts, small_batches

LETTER = regex.compile(r"\p{L}")
DEPTH = 4  # bytes of the longest context
PAD = b"\n" * DEPTH  # stands before every text, so that its first bytes have contexts too
BLOCK = 1 << 18


def endings(raw: np.ndarray) -> np.ndarray:
    """Each byte after the first ``DEPTH``, with the ``DEPTH`` bytes before it, as one number."""
    count = max(0, len(raw) - DEPTH)
    out = np.zeros(count, dtype=np.int64)
    for k in range(DEPTH + 1):
        out = out << 8 | raw[k : k + count]
    return out


class Languages:
    """Code length of each byte after the bytes before it, for each language.

    A byte is looked up after the longest context that the tree holds; one that
    a language never had there pays that context's escape probability and falls
    to the next shorter one, last to a uniform choice of 256 bytes. Only contexts
    and bytes that were seen are stored. All costs are frozen.
    """

    def __init__(self, counts: pd.DataFrame) -> None:
        """counts: lang, length (of a run of bytes), gram (the run as a number), n.

        The run without its last byte is the context, that without its first one
        must be among the shorter runs.
        """
        self.names = sorted(counts["lang"].unique())
        self.orders: list[tuple[pd.Index, np.ndarray, pd.Index, np.ndarray]] = []
        for length in range(1, DEPTH + 2):
            own = counts[counts["length"] == length]
            grams, row = np.unique(own["gram"].to_numpy(np.int64), return_inverse=True)
            n = np.zeros((len(grams), len(self.names)))
            n[row, np.searchsorted(self.names, own["lang"].to_numpy(str)) if len(own) else []] = own["n"]
            contexts, parent = np.unique(grams >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.names)))
            np.add.at(total, parent, n)
            np.add.at(kinds, parent, n > 0)
            escape = -np.log(np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0))
            if length == 1:
                shorter = np.full(n.shape, np.log(256))
            else:
                known, cost = self.orders[-1][:2]
                shorter = cost[known.get_indexer(grams & (1 << 8 * (length - 1)) - 1)]
            seen = np.log((total + kinds)[parent].clip(1)) - np.log(n.clip(1))
            cost = np.where(n > 0, seen, escape[parent] + shorter)
            self.orders.append((pd.Index(grams), cost.astype(np.float32), pd.Index(contexts), escape.astype(np.float32)))

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Nats that each language's statistics need for each whole text: one row per text."""
        parts = [PAD + t.encode("utf-8", "replace") for t in texts]
        ends = np.cumsum([len(p) for p in parts])
        raw = np.frombuffer(b"".join(parts), dtype=np.uint8)
        need = np.zeros((len(texts), len(self.names)))

        def add(costs: np.ndarray, rows: np.ndarray, owner: np.ndarray) -> None:
            for k in range(len(self.names)):
                need[:, k] += np.bincount(owner, weights=costs[rows, k], minlength=len(texts))

        for start in range(0, len(raw) - DEPTH, BLOCK):
            gram = endings(raw[start : start + BLOCK + DEPTH])
            place = np.arange(start + DEPTH, start + DEPTH + len(gram))
            owner = np.searchsorted(ends, place, side="right")
            inside = place - np.concatenate([[0], ends])[owner] >= DEPTH
            gram, owner = gram[inside], owner[inside]
            for length in range(DEPTH + 1, 0, -1):
                grams, cost, contexts, escape = self.orders[length - 1]
                gram = gram & (1 << 8 * length) - 1
                row = grams.get_indexer(gram)
                add(cost, row[row >= 0], owner[row >= 0])
                gram, owner = gram[row < 0], owner[row < 0]
                if not len(gram):
                    break
                context = contexts.get_indexer(gram >> 8)
                add(escape, context[context >= 0], owner[context >= 0])
            need += np.bincount(owner, minlength=len(texts))[:, None] * np.log(256)
        return need

    def predict_all(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language with the shortest code and its posterior; ``und`` and 0 without letters."""
        found = [("und", 0.0)] * len(texts)
        judged = [k for k, t in enumerate(texts) if t and self.names and LETTER.search(t)]
        for k, need in zip(judged, self.lengths([texts[k] for k in judged]) if judged else []):
            best = int(need.argmin())
            found[k] = self.names[best], float(1 / np.exp(np.clip(need[best] - need, -700, 0)).sum())
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        return self.predict_all([text])[0]


def fit(docs: DataFrame, per_language: int = 1500, least: int = 8) -> Languages:
    """Learn from about ``per_language`` whole texts of each value of lang, chosen by a hash of doc_id.

    A context becomes part of the tree if it was seen ``least`` times, so the
    tree is deep where texts repeat and stays small beside the sample.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                full = endings(np.frombuffer(PAD + PAD.join(t.encode("utf-8", "replace") for t in texts), dtype=np.uint8))
                for length in range(1, DEPTH + 2):
                    gram, n = np.unique(full & (1 << 8 * length) - 1, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "length": length, "gram": gram, "n": n})

    docs = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return Languages(pd.DataFrame({"lang": [], "length": [], "gram": [], "n": []}))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * per_language / size)
    counts = docs.where(chosen).select("lang", "text").mapInPandas(count, "lang string, length int, gram long, n long")
    counts = counts.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
    seen = F.sum("n").over(Window.partitionBy("length", F.shiftright("gram", 8)))
    kept = counts.withColumn("seen", seen).where((F.col("length") == 1) | (F.col("seen") >= least))
    return Languages(kept.drop("seen").toArrow().to_pandas())  # as columns, since row objects take several times the memory


def predict(docs: DataFrame, model: Languages) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; score is from 0 to 1. Repeated rows are each judged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = shared.value.predict_all(list(frame["text"]))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    return map_texts(docs, run, "lang_pred string, score double")


def language_of(text: Column, model: Languages, spark: SparkSession) -> Column:
    """Predicted language of a column of whole texts."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def name(texts: pa.Array) -> pa.Array:
        return pa.array([x[0] for x in shared.value.predict_all(texts.to_pylist())], pa.string())

    return name(text)


def held_out() -> Column:
    """One document in five is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = predict(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
