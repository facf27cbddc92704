"""Texts to byte-level BPE token ids and back, by a file of ranks."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, models, pre_tokenizers

from vigil.llm.texts import small_batches
from vigil.llm.tokens import byte_letters

# How the vocabularies cut a text before merging: endings such as 's, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Below this letter, all Unicode versions agree on what letters, numbers and white space are.
SETTLED = "԰"
KEPT_PIECES = 100_000
LONGEST_KEPT = 24
ROWS = 1_000


@functools.lru_cache(maxsize=1)
def read_ranks(path: str) -> list[bytes]:
    """The bytes of every token, in order of rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), token) for token, rank in map(bytes.split, lines))
    return [base64.b64decode(token) for _, token in ranked]


class ByteBpe(dict):
    """Little-endian 32-bit ids of a text's pieces, kept for frequent pieces.

    The model works on letters that stand for bytes. The file gives each token a
    rank and no merges: any two neighbours that form a token may merge, the
    lowest rank first.
    """

    def __init__(self, path: str) -> None:
        tokens = read_ranks(path)
        self.lengths = np.array([len(t) for t in tokens])
        self.letters = byte_letters()
        shown = {token: token.decode("latin-1").translate(self.letters) for token in tokens}
        cuts = ((token[:k], token[k:]) for token in tokens for k in range(1, len(token)))
        merges = [(shown[a], shown[b]) for a, b in cuts if a in shown and b in shown]
        self.model = models.BPE(vocab={shown[t]: k for k, t in enumerate(tokens)}, merges=merges, ignore_merges=True)
        self.splitter = pre_tokenizers.Split(Regex(SPLIT), "isolated")
        self.pattern = regex.compile(SPLIT)

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        ids = np.array([t.id for t in self.model.tokenize(letters)], dtype="<u4").tobytes()
        if len(self) < KEPT_PIECES and len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, names of special tokens read as ordinary text."""
        text = text or ""
        settled = text.isascii() or max(text) < SETTLED
        pieces = self.pattern.findall(text) if settled else [piece for piece, _ in self.splitter.pre_tokenize_str(text)]
        return b"".join(map(self.__getitem__, pieces))

    def offsets(self, text: str | None, ids: bytes) -> np.ndarray:
        """For each id, the place of the character that holds its first byte."""
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
        return character[np.concatenate([[0], ends[:-1]]).astype(np.int64)] if len(ends) else np.zeros(0, np.int64)


@functools.lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """One vocabulary for each Python worker."""
    return ByteBpe(path)


def read_back(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that ids stand for; a character can be split over several ids."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, ranks: str, offsets: bool = False) -> DataFrame:
    """(doc_id, ids) of every whole text, as little-endian 32-bit numbers; none for a null or empty text.

    With ``offsets``, also each id's character place, written the same way.
    Every row gives a row, whatever its doc_id; an empty table gives none.
    """

    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = byte_bpe(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [known.encode(text.as_py()) for text in part["text"]]
                out = {"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary())}
                if offsets:
                    places = (known.offsets(t.as_py(), i).astype("<u4").tobytes() for t, i in zip(part["text"], ids))
                    out["offsets"] = pa.array(places, pa.binary())
                yield pa.RecordBatch.from_pydict(out)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, ids binary" + ", offsets binary" * offsets)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Encoded rows with the bytes of their texts as ``decoded``; nulls give null."""

    @F.arrow_udf("binary")
    def read(ids: pa.Array) -> pa.Array:
        tokens = read_ranks(ranks)
        return pa.array((read_back(x.as_py(), tokens) if x.is_valid else None for x in ids), pa.binary())

    return encoded.withColumn("decoded", read("ids"))


def encoded_documents(spark: SparkSession, sf_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and checksum of all documents' ids, and the checksum of what they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks), ranks)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
