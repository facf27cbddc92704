"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.storage import stored

SLICES = 2
ROWS = 2048


def blocks(vectors: DataFrame, name: str, rows: int) -> DataFrame:
    """Vectors (id, v) packed into blocks of about ``rows``, as lists of equal order."""
    count = max(1, vectors.count() // rows)
    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias(name)).agg(F.collect_list("id").alias(f"{name}_ids"), F.collect_list("v").alias(f"{name}_vs"))


def matrix(vectors, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter ones filled with zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def exact(b: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in the fastest type whose sums of products, times SLICES, are exact.

    Doubles hold whole numbers up to 2**53, long integers up to 2**63; products
    beyond that don't fit the result and end the search with an error.
    """
    most = [max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in (b, q)]
    bound = most[0] * most[1] * b.shape[1] * SLICES
    if bound < 1 << 53:
        return b.astype(np.float64), q.astype(np.float64)
    if bound < 1 << 63:
        return b, q
    raise OverflowError("inner products of these vectors can exceed a long integer")


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query.

    Both frames hold id and v, an array of whole numbers; ids repeated in
    ``queries`` count once, those repeated in ``vectors`` are vectors of their own. The coordinates are cut
    into slices. Each block lists the best partial scores of each slice and
    completes them; the k-th best of a query over all blocks is a safe cutoff,
    since a pair that reaches it reaches its mean in some slice. The second pass
    gathers the entries at that mean and completes only these. Ties go to the
    smaller id; a vector is no answer to its own id. Each block of vectors is
    one group of the work, to which the far fewer queries are copied.
    """
    right = stored(blocks(vectors, "b", ROWS))
    left = stored(blocks(queries.dropDuplicates(["id"]), "q", ROWS))
    numbers = F.broadcast(right.select("b")) if right.count() < 1_000_000 else right.select("b")

    def scores(cutoff: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    width = max(max(map(len, row.b_vs)), max(map(len, row.q_vs)), SLICES)
                    b, q = exact(matrix(row.b_vs, width), matrix(row.q_vs, width))
                    ids = np.asarray(row.b_ids)
                    cuts = np.linspace(0, width, SLICES + 1).astype(int)
                    partial = [q[:, i:j] @ b[:, i:j].T for i, j in zip(cuts, cuts[1:])]
                    least = dict(zip(row.c_ids, row.c_scores)) if cutoff and row.c_ids is not None else {}
                    found = []
                    for n, query in enumerate(row.q_ids):
                        if query in least:
                            near = np.flatnonzero(np.any([p[n] * SLICES >= least[query] for p in partial], axis=0))
                        else:
                            near = np.unique(np.concatenate([np.argpartition(-p[n], min(k, len(ids) - 1))[: k + 1] for p in partial]))
                        near = near[ids[near] != query]
                        total = sum(p[n][near] for p in partial)
                        best = near[np.lexsort((ids[near], -total))[:k]]
                        found.append((np.full(len(best), query), ids[best], sum(p[n][best] for p in partial)))
                    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)]
                    yield pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))

        return run

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda frame: frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    schema = "query_id long, vec_id long, score long"
    local = left.crossJoin(numbers).join(right, "b").mapInPandas(scores(False), schema)
    cutoffs = ranked(local).where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
    by_block = left.select("q", F.explode("q_ids").alias("id")).join(cutoffs, "id").groupBy("q").agg(F.collect_list("id").alias("c_ids"), F.collect_list("score").alias("c_scores"))
    known = left.join(by_block, "q", "left")
    return ranked(known.crossJoin(numbers).join(right, "b").mapInPandas(scores(True), schema)).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best partners of every fiftieth vector; vectors with null or non-finite components take no part."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where("vec_id is not null and embedding is not null")
    rows = rows.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = rows.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("v"))
    return top_products(whole.where("id % 50 = 0"), whole)
