"""Severity of abusive text by ordinal regression with cumulative links."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.texts import map_texts

WORD = re.compile(r"\w+")


def terms(text: str | None) -> set[str]:
    """A text's distinct words and their stems of four letters.

    A stem is marked -, and also + if two words share it and ++ if more do, since
    one ordinary word can begin like a family of abusive ones.
    """
    words = set(WORD.findall((text or "").lower()))
    stems = Counter(w[:4] for w in words if len(w) > 4)
    return words | {s + "-" for s in stems} | {s + "+" for s, n in stems.items() if n > 1} | {s + "++" for s, n in stems.items() if n > 2}


@dataclass
class Severity:
    """P(grade > k) = sigmoid(weights . terms - cuts[k]); the weights serve every cut.

    A text's known terms form a vector of length one, so its size counts little.
    """

    weights: dict[str, float]
    cuts: np.ndarray

    def expected(self, text: str | None) -> float:
        """Expected grade of a text, from 0 to the number of cuts."""
        found = [self.weights[t] for t in terms(text) & self.weights.keys()]
        score = sum(found) / max(1, len(found)) ** 0.5
        return float((1 / (1 + np.exp(np.clip(self.cuts - score, -30, 30)))).sum())


def solve(x: np.ndarray, above: np.ndarray, ridge: float = 0.3, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cuts with the least log loss over all cuts, by Newton's method.

    ``above`` says for each row and cut whether the row's grade exceeds the cut.
    The loss is convex; the ridge keeps weights finite where classes separate.
    """
    width, levels = x.shape[1], above.shape[1]
    at = np.concatenate([np.zeros(width), -np.log((above.sum(0) + 0.5) / ((~above).sum(0) + 0.5))])
    penalty = np.concatenate([np.full(width, ridge), np.full(levels, 1e-3)])

    def loss(at: np.ndarray) -> float:
        score = (x @ at[:width])[:, None] - at[width:]
        return float((np.logaddexp(0, score) - above * score).sum() + penalty @ at**2 / 2)

    now = loss(at)
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(at[width:] - (x @ at[:width])[:, None], -30, 30)))
        error, spread = p - above, p * (1 - p)
        slope = np.concatenate([x.T @ error.sum(1), -error.sum(0)]) + penalty * at
        curve = np.diag(penalty)
        curve[:width, :width] += x.T @ (x * spread.sum(1)[:, None])
        curve[:width, width:] = -x.T @ spread
        curve[width:, :width] = curve[:width, width:].T
        curve[width:, width:] += np.diag(spread.sum(0))
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-6 and loss(at - size * step) > now:
            size /= 2
        at, before, now = at - size * step, now, loss(at - size * step)
        if before - now < 1e-6 * before:
            break
    return at[:width], np.sort(at[width:])


def fit(rows: DataFrame, vocabulary: int = 500, min_rows: int = 5) -> Severity:
    """Fit on labelled rows (text, grade from 0); the caller bounds their number.

    Terms that are more frequent in graded texts than in clean ones make the
    vocabulary, found by a distributed count. The driver gets only which of
    these terms each labelled row has.
    """

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"grade": frame["grade"], "terms": [list(terms(t)) for t in frame["text"]]})

    rows = rows.where("grade is not null").select("text", F.col("grade").cast("int").alias("grade"))
    sets = rows.mapInPandas(spread, "grade int, terms array<string>").persist()
    sizes = {r["grade"]: r["count"] for r in sets.groupBy("grade").count().collect()}
    clean, rest = sizes.get(0, 0), sum(n for g, n in sizes.items() if g > 0)
    if not rest:
        sets.unpersist()
        return Severity({}, np.array([30.0]))
    counted = sets.select("grade", F.explode("terms").alias("term")).groupBy("term").agg(F.count_if(F.col("grade") > 0).alias("p"), F.count_if(F.col("grade") == 0).alias("q"))
    odds = F.log((F.col("p") + 0.5) / (rest + 1)) - F.log((F.col("q") + 0.5) / (clean + 1))
    top = counted.where(F.col("p") >= max(min_rows, 0.01 * rest)).withColumn("odds", odds).where("odds > 2").orderBy(F.desc("odds"), F.desc("p"), "term").limit(vocabulary)
    index = {r["term"]: k for k, r in enumerate(top.collect())}
    known = F.array(*map(F.lit, index)) if index else F.array().cast("array<string>")
    data = sets.select("grade", F.array_intersect("terms", known).alias("terms")).collect()
    sets.unpersist()
    grades = np.array([r["grade"] for r in data])
    x = np.zeros((len(data), len(index)), dtype=np.float64)
    for i, r in enumerate(data):
        x[i, [index[t] for t in r["terms"]]] = max(1, len(r["terms"])) ** -0.5
    above = grades[:, None] > np.arange(grades.max())[None, :]
    weights, cuts = solve(x, above)
    return Severity({t: float(weights[k]) for t, k in index.items()}, cuts)


def severity(docs: DataFrame, model: Severity) -> DataFrame:
    """(doc_id, severity) of every document; a null or empty text has that of no terms."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "severity": [model.expected(t) for t in frame["text"]]})

    return map_texts(docs, run, "severity double")


def severity_of(text: Column, model: Severity) -> Column:
    """Expected severity of a column of whole texts."""

    @F.arrow_udf("double")
    def expected(texts: pa.Array) -> pa.Array:
        return pa.array((model.expected(t.as_py()) for t in texts), pa.float64())

    return expected(text)


def fit_labels(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> Severity:
    """Fit on about ``sample`` labelled documents: grade 1 if toxic, 2 if also of low quality."""
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).where("toxic is not null")
    graded = chosen.select("doc_id", F.expr("if(toxic = 1, if(quality = 0, 2, 1), 0)").alias("grade"))
    return fit(docs.select("doc_id", "text").join(F.broadcast(graded), "doc_id"))


def document_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of all documents, and whether it reaches half a grade."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return severity(docs, model).withColumn("toxic", F.col("severity") >= 0.5)
