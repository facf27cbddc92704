"""Token counts of documents in flat files that have no index, only separators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.storage import shared_folder, stored
from vigil.llm.texts import map_texts
from vigil.llm.tokens import word_ids

SEPARATOR = 49407
BLOCK = 1 << 20


def write(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Write 16-bit ids, each document closed by the separator; returns (doc_id, path, place).

    Each task attempt has a file of its own, so a repeated task leaves an unused
    file, never a mixed one.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, place = word_ids(vocabulary, ordinary=True), 0
        path = f"{folder}/{TaskContext.get().partitionId()}-{uuid.uuid4().hex}.bin"
        store, at = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(at))
        with store.open_output_stream(at) as out:
            for frame in frames:
                for text in frame["text"]:
                    out.write(np.frombuffer(known.encode(text), dtype="<u4").astype("<u2").tobytes() + np.array([SEPARATOR], dtype="<u2").tobytes())
                yield pd.DataFrame({"doc_id": frame["doc_id"], "path": path, "place": np.arange(place, place + len(frame))})
                place += len(frame)

    return stored(map_texts(docs, run, "path string, place long"))


def scan(paths: DataFrame) -> DataFrame:
    """(path, place, n_tokens) of every document in the files of ``paths``.

    Blocks are searched for separators apart from each other. A running maximum
    over a file's blocks carries the last separator into the next block, and a
    running sum the number of documents before it. Ids after the last separator
    are a document cut short and are not counted; an empty file has none.
    """

    def lengths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                store, at = fs.FileSystem.from_uri(path)
                size = store.get_file_info(at).size // 2
                yield pd.DataFrame({"path": path, "first": np.arange(0, size, BLOCK)})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, first in zip(frame["path"], frame["first"]):
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_file(at) as file:
                    ids = np.frombuffer(file.read_at(2 * BLOCK, 2 * first), dtype="<u2", count=-1)
                yield pd.DataFrame({"path": [path], "first": [first], "ends": [np.flatnonzero(ids == SEPARATOR) + first]})

    blocks = paths.mapInPandas(lengths, "path string, first long").repartition("path", "first")
    found = stored(blocks.mapInPandas(search, "path string, first long, ends array<long>"))
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "first", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("open"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    ends = found.join(carried, ["path", "first"]).select("path", "open", "base", "ends", F.posexplode("ends").alias("k", "end"))
    previous = F.when(F.col("k") > 0, F.expr("ends[k - 1]")).otherwise(F.col("open"))
    return ends.select("path", (F.col("base") + F.col("k")).alias("place"), (F.col("end") - previous - 1).alias("n_tokens"))


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document, read back from flat token files of all documents."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    written = write(docs, f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}", vocabulary)
    return written.join(scan(written.select("path").distinct()), ["path", "place"]).select("doc_id", "n_tokens")
