"""Counts of words over all texts of a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.texts import small_batches

HELD = 50_000


def count_words(docs: DataFrame, find: Callable[[str | None], list[bytes]], encoding: str = "utf-8") -> DataFrame:
    """(word, n): how often ``find``, given each whole text, returns a word in the encoding.

    Each task adds up its words before they are shuffled, and passes its counts on
    when it holds ``HELD`` words.
    """

    small_batches(docs.sparkSession)

    def rows(held: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array((word.decode(encoding, "replace") for word in held), pa.string())
        return pa.RecordBatch.from_pydict({"word": words, "n": pa.array(held.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(find(text.as_py()))
                if len(held) > HELD:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
