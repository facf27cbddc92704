"""Licences named in texts, found by templates with optional and replaceable regions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vigil.llm.texts import map_texts

#: Label and wording. <<n>> stands for up to n words of any kind, [[...]] may be absent.
TEMPLATES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
    ("mit-notice", "released under the [[terms of the]] mit license"),
    ("apache-notice", "licensed under the apache license version <<2>>"),
    ("gpl-notice", "licensed under the [[terms of the]] gnu [[lesser]] general public license [[version]] <<2>>"),
    ("cc-notice", "licensed under [[a]] [[creative commons]] cc by <<4>>"),
]
#: The wording of whole licences, in the same notation.
TEXTS = [(f"{f.name[:-4]}-text", f.read_text()) for f in sorted(files("vigil.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)]
BASE = {"mit", "apache", "gpl"}
BLANKS = bytes(32 if c < 48 or 57 < c < 97 or 122 < c < 128 else c for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters a-z and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().translate(BLANKS).split()


class Template:
    """A token automaton: state -> (word or None for any, next states)."""

    def __init__(self, label: str, wording: str) -> None:
        self.label, self.base = label, label in BASE
        self.steps: list[tuple[bytes | None, int]] = []
        opened: list[int] = []
        needed = set()
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|\w+", wording):
            if part == "[[":
                opened.append(len(self.steps))
            elif part == "]]":
                start = opened.pop()
                self.steps[start] = (self.steps[start][0], len(self.steps))
            elif part[0] == "<":
                self.steps += [(None, len(self.steps) + k + 1) for k in range(int(part[2:-2]))]
            else:
                self.steps.append((part.encode(), 0))
                if not opened:
                    needed.add(part.encode())
        self.first, self.needed = self.steps[0][0], frozenset(needed)

    def end(self, text: list[bytes], at: int) -> int:
        """End of the longest match from a word on, or -1."""
        last, states = -1, {0}
        while True:
            for state in sorted(states):
                while state < len(self.steps) and self.steps[state][1] > state:
                    state = self.steps[state][1]
                    states.add(state)
            if len(self.steps) in states:
                last = at
            word = text[at] if at < len(text) else b""
            states = {s + 1 for s in states if s < len(self.steps) and self.steps[s][0] in (word, None)}
            if not states or not word:
                return last
            at += 1


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES + TEXTS) -> DataFrame:
    """Licence labels of every whole text; a null or empty text has no words and score 0.

    A template starts with a word that it needs, and is tried only on texts that
    have all words it needs. The score is the share of words inside matches.
    """
    compiled = [Template(*t) for t in templates]

    def judge(text: str | None) -> tuple:
        found, own, base, labels, inside = words(text), [], set(), set(), set()
        present = set(found)
        if possible := [t for t in compiled if t.needed <= present]:
            starts: dict[bytes, list[int]] = {t.first: [] for t in possible}
            for k, word in enumerate(found):
                if word in starts:
                    starts[word].append(k)
            for template in possible:
                for at in starts[template.first]:
                    end = template.end(found, at)
                    if end >= 0:
                        labels.add(template.label)
                        inside.update(range(at, end))
                        if template.base:
                            own.append(at)
                            base.add(template.label)
        share = len(inside) / len(found) if found else 0.0
        return len(found), len(own), min(own, default=None), max(own, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), share

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = pd.DataFrame([judge(t) for t in frame["text"]], columns=names)
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(docs, run, columns)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in all documents."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
