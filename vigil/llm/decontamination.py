"""Documents that repeat benchmark items, found by fingerprints of item-sized windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.storage import stored

WORDS = 5
BLOCKS = 10
RADIUS = 2 * BLOCKS - 1
BROADCAST_ROWS = 1_000_000


def shingles(text: str) -> Column:
    """Hashes of a text's five-word shingles in order; letters and digits make words, case aside."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    # a lambda's argument is computed once, an outer expression again for each element
    of = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - WORDS + 1), lambda i: F.xxhash64(F.slice(w, i, WORDS)))
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= WORDS, of(w)))[0]


def simhash(hashes: str) -> Column:
    """Bits that more than half of the hashes have."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits |
        if(2 * size(filter({hashes}, h -> (shiftright(h, b) & 1L) = 1L)) > size({hashes}), shiftleft(1L, b), 0L))""")


def blocks(variants: bool) -> Column:
    """The fingerprint column fp cut into blocks, each as (block, value), with one-bit neighbours if asked."""
    width = [64 * (k + 1) // BLOCKS - 64 * k // BLOCKS for k in range(BLOCKS)]
    keys = []
    for k in range(BLOCKS):
        value = F.expr(f"shiftrightunsigned(fp, {64 * k // BLOCKS}) & {2 ** width[k] - 1}L")
        flips = [0, *(1 << b for b in range(width[k]))] if variants else [0]
        keys += [F.struct(F.lit(k).alias("block"), value.bitwiseXOR(F.lit(f).cast("long")).alias("value")) for f in flips]
    return F.explode(F.array(*keys))


def small(frame: DataFrame, size: Column | int = 1) -> DataFrame:
    """Broadcast a frame of counted size; a larger one is joined by a shuffle.

    ``size`` says how many plain rows one row is worth.
    """
    total = frame.agg(F.sum(F.lit(size) if isinstance(size, int) else size)).first()[0] or 0
    return F.broadcast(frame) if total <= BROADCAST_ROWS else frame


def filled(places: str, least: float) -> Column:
    """Sorted places (m, start) and all starts between neighbours that one similar window can span.

    Of m shingles, a window of similarity ``least`` lacks m (1 - least) / (1 + least)
    at most, and each word added or left out between two starts costs one.
    """
    return F.expr(f"""flatten(transform({places}, (w, i) -> transform(
        sequence(w.start, if(get({places}, i + 1).m = w.m and get({places}, i + 1).start - w.start <= w.m * {(1 - least) / (1 + least) + 1e-9}D,
            get({places}, i + 1).start - 1, w.start)),
        s -> named_struct('m', w.m, 'start', s))))""")


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, word): items that a document holds at ``least`` similarity or more.

    A window has as many words as an item and starts where a shared shingle
    lines up with it, or between two such starts if words were added or left out
    there; windows without a shared shingle cannot be similar. Two
    fingerprints within the radius agree in one of the blocks but for one bit, so
    equal block keys find all of them. The similarity is the weighted Jaccard
    index of the shingles, repeats counted. Texts and items under five words, null
    ones and rows without an id have no result; an item that stands in a document
    more than once has its best place, then its first.
    """
    items = items.select("item_id", shingles("text").alias("own")).where("own is not null and item_id is not null")
    anchors = items.select(F.size("own").alias("m"), F.posexplode("own").alias("at", "h")).distinct()
    hashed = docs.where("doc_id is not null").select("doc_id", shingles("text").alias("hs"))
    spots = hashed.select("doc_id", F.size("hs").alias("total"), F.posexplode("hs").alias("p", "h")).join(small(anchors), "h")
    start = F.greatest(F.lit(0), F.least(F.col("p") - F.col("at"), F.col("total") - F.col("m")))
    places = spots.select("doc_id", F.struct("m", start.alias("start")).alias("place")).groupBy("doc_id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    places = stored(places)
    texts = docs.select("doc_id", "text").join(small(places, F.size("places")), "doc_id").select("doc_id", "places", shingles("text").alias("hs"))
    windows = texts.select("doc_id", "hs", F.explode(filled("places", least)).alias("w")).select(
        "doc_id", "w.start", "w.m", F.slice("hs", F.col("w.start") + 1, F.col("w.m")).alias("window")
    )
    windows = windows.where("size(window) > 0").withColumn("fp", simhash("window"))
    prints = items.withColumn("m", F.size("own")).withColumn("fp", simhash("own"))
    index = prints.select("item_id", "m", F.col("fp").alias("item_fp"), blocks(True).alias("key")).distinct()
    near = windows.select("*", blocks(False).alias("key")).join(small(index), ["m", "key"]).where(f"bit_count(fp ^ item_fp) <= {RADIUS}")
    near = near.dropDuplicates(["doc_id", "start", "item_id"]).join(small(items, F.size("own")), "item_id")
    shared = F.expr("""aggregate(array_distinct(own), 0, (n, x) -> n
        + least(size(filter(own, h -> h = x)), size(filter(window, h -> h = x))))""")
    found = near.withColumn("shared", shared)
    found = found.withColumn("similarity", F.expr("shared / (size(own) + size(window) - shared)")).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("word"))


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
