"""Grouping of words that differ by one inserted, deleted or replaced letter."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored
from vigil.llm.words import count_words

BLOCK = 2_000
MOST_BLOCKS = 20_000
FAR = 9
LAST = chr(0x10FFFF)

# Letters are A-Z, a-z and U+00C0 to U+00FF, one byte each in Latin-1; A-Z is lower-cased, all else separates words.
LETTER_BYTES = bytes(b if b > 191 or b < 128 and chr(b).isalpha() else 32 for b in range(256)).lower()


def runs(text: str | None) -> list[bytes]:
    """Runs of letters in a whole text, in Latin-1; none if it is null."""
    return (text or "").encode("latin-1", "replace").translate(LETTER_BYTES).split()


class Rows:
    """Edit distances between prefixes of one word and those of others, up to one edit.

    Row d holds the distances of the other word's first d letters to the first
    d - 1, d and d + 1 letters of this one; all others exceed one edit. Rows stay
    valid for the next word as far as it shares its letters with the last one.
    """

    def __init__(self, word: str, same: int) -> None:
        """same: number of first letters that all other words share with this one."""
        self.word = word + "\0\0\0"
        self.rows = [(FAR, 0, 1), *[(1, 0, 1)] * same]

    def read(self, other: str, known: int) -> int:
        """Read a word whose rows are known for its first ``known`` letters, until they cost an edit.

        Returns the number of letters read.
        """
        word, rows = self.word, self.rows
        del rows[known + 1 :]
        a, b, c = rows[known]
        for d in range(known, len(other)):
            if not b and word[d] == other[d]:
                a, b, c = 1, 0, 1
            else:
                letter = other[d]
                a = min(a + (word[d - 1] != letter), b + 1)
                b = min(b + (word[d] != letter), c + 1, a + 1)
                c = min(c + (word[d + 1] != letter), b + 1)
            rows.append((a, b, c))
            if b:
                return d + 1
        return len(other)


def neighbours(word: str, same: int, words: list[str], shared: list[int], places: dict[str, int]) -> Iterator[int]:
    """Places in a sorted list of the words one edit away that share the first ``same`` letters.

    ``shared[i]`` counts the first letters that words i - 1 and i have in common. A
    prefix that has cost an edit leaves only the rest of the word from each cell
    still within reach: these words are looked up by ``places``, and all others that
    begin with the prefix are skipped, as they exceed one edit.
    """
    start = word[:same]
    at, end = bisect_left(words, start), bisect_right(words, start + LAST)
    rows, known = Rows(word, same), same
    while at < end:
        read = rows.read(words[at], known)
        if not rows.rows[read][1]:  # the word is the first letters of the other, or all of them
            if read == len(word) - 1:
                yield at
            at += 1
        else:
            prefix = words[at][:read]
            for cell, cost in enumerate(rows.rows[read], read - 1):
                if cost == 1 and cell <= len(word):
                    place = places.get(prefix + word[cell:])
                    if place is not None:
                        yield place
            at = bisect_right(words, prefix + LAST, at, end)
        known = shared[at] if at < end else 0


def beyond(word: str, same: int, prefix: str) -> int:
    """How many letters of a prefix exceed one edit to all prefixes of a word; 0 if they never do."""
    if len(prefix) <= same:
        return 0
    rows = Rows(word, same)
    read = rows.read(prefix, same)
    while read < len(prefix) and min(rows.rows[read]) < 2:
        read = rows.read(prefix, read)
    return read if min(rows.rows[read]) > 1 else 0


def blocks_with(word: str, same: int, bounds: list[str]) -> Iterator[int]:
    """Blocks of a sorted list that can hold words one edit away with the same first letters.

    Block i holds the words from ``bounds[i - 1]`` to below ``bounds[i]``, which all begin
    with what these two have in common; a block is skipped if that exceeds one edit.
    """
    at, end = bisect_right(bounds, word[:same]), bisect_right(bounds, word[:same] + LAST)
    if at == end:
        yield at
        return
    while at <= end:
        prefix = commonprefix([bounds[at - 1], bounds[at]]) if 0 < at < len(bounds) else ""
        over = beyond(word, same, prefix)
        if over:
            at = max(at + 1, bisect_right(bounds, prefix[:over] + LAST))
        else:
            yield at
            at += 1


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, best): number of words one edit away and the most frequent one, as (-n, word).

    Two words one edit apart share the first or the last half of their letters.
    So every word looks among those with its first half in the sorted vocabulary,
    and among those with its last half in that of the reversed words. Both lists
    are cut into blocks of about ``BLOCK`` words, or more if that gave over
    ``MOST_BLOCKS`` of them, at words chosen by a hash; only these bounds
    reach the driver.
    """
    lists = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    lists = lists.withColumn("key", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
    size = max(BLOCK, 2 * vocabulary.count() // MOST_BLOCKS)
    bounds: dict[bool, list[str]] = {False: [], True: []}
    for row in lists.where(F.pmod(F.xxhash64("key"), F.lit(size)) == 0).select("back", "key").collect():
        bounds[row["back"]].append(row["key"])
    shared = vocabulary.sparkSession.sparkContext.broadcast({back: sorted(keys) for back, keys in bounds.items()})

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for back, key, n in zip(frame["back"], frame["key"], frame["n"]):
                own = bisect_right(shared.value[back], key)
                out.append((back, own, key, n, True))
                out += [(back, block, key, n, False) for block in blocks_with(key, len(key) // 2, shared.value[back])]
            yield pd.DataFrame(out, columns=["back", "block", "key", "n", "listed"])

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        listed = frame[frame["listed"]].sort_values("key")
        words, n, back = listed["key"].tolist(), listed["n"].tolist(), bool(frame["back"].iloc[0])
        common = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
        places = {word: k for k, word in enumerate(words)}
        out = []
        for key in frame.loc[~frame["listed"], "key"]:
            half = len(key) // 2
            found = list(neighbours(key, half, words, common, places))
            if back:  # those that share the first half too are found in the other list
                found = [k for k in found if words[k][-half:] != key[-half:]]
            if found:
                best = min((-n[k], words[k][::-1] if back else words[k]) for k in found)
                out.append((key[::-1] if back else key, len(found), *best))
        return pd.DataFrame(out, columns=["word", "n_near", "less", "near"])

    routed = lists.select("back", "key", "n").mapInPandas(route, "back boolean, block long, key string, n long, listed boolean")
    found = routed.groupBy("back", "block").applyInPandas(search, "word string, n_near long, less long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words with a form: where following forms ends.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so the rounds grow with the logarithm of that of the largest count.
    """
    now = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stored(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not now.where("moved").limit(1).count():
            return now.select("word", "root")
        now = now.select("word", "root")


def group_variants(counts: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of words that have ``shortest`` letters and ``least`` occurrences.

    ``counts`` holds each word once with its number n. A word's form is its most
    frequent near word, ties to the first in code-point order, if it is at least
    ``times`` as frequent. Null words are left out; no words give no rows.
    """
    vocabulary = stored(counts.where((F.char_length("word") >= shortest) & (F.col("n") >= least)).select("word", "n"))
    known = vocabulary.join(near_words(vocabulary), "word", "left")
    fits = -F.col("best.less") >= times * F.col("n")
    known = stored(
        known.select(
            "word",
            F.when(fits, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(fits, -F.col("best.less")).alias("form_n"),
        )
    )
    out = known.join(roots(known.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Spelling groups of the words in whole documents (doc_id, text); see ``group_variants``."""
    return group_variants(count_words(docs, runs, "latin-1"))
