"""The parts that run inside one task, against plain versions. All texts are made up for the tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from vigil.llm import language
from vigil.llm.language import Languages
from vigil.llm.licenses import Template, words
from vigil.llm.packing import plan
from vigil.llm.simhash import fingerprint
from vigil.llm.tokens import WordIds

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n", "Ed.", "don't stop", "Ünï cödé, 漢字 x²!", "áb é", "ΟΔΟΣ İx", "x" * 5000, "</s><|endoftext|>", "a\tb c\x1cd", "...", ".,", "ne.", "3.5", "ÿ,", "ß."]


def test_word_ids_equal_the_tokenizer():
    known, plain = WordIds(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in ODD * 2:
        assert np.frombuffer(known.encode(text), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_plan_places_every_piece_once_without_gaps():
    dice = random.Random(1)
    for capacity in (1, 7, 50):
        for _ in range(40):
            counts = {n: dice.choice([0, 1, 2, 9, 500]) for n in range(1, capacity + 1)}
            held, total = {}, 0
            for length, low, high, sequence, offset in plan(counts, capacity):
                for k in range(high - low):
                    held.setdefault(sequence + k, []).append((offset, length))
                total += high - low
            assert total == sum(counts.values())
            for places in held.values():
                at = 0
                for offset, length in sorted(places):
                    assert offset == at
                    at += length
                assert at <= capacity


def test_fingerprint_of_odd_texts():
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("One TWO", 3) == fingerprint("one  two", 3) != 0


def byte_runs(texts: dict[str, list[str]]) -> pd.DataFrame:
    """Every run of one to five bytes that ends in a text, counted by language."""
    seen = Counter()
    for lang, own in texts.items():
        for text in own:
            raw = b"\n\n\n\n" + text.encode()
            seen.update((lang, n, int.from_bytes(raw[i - n : i], "big")) for i in range(5, len(raw) + 1) for n in range(1, 6))
    return pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["lang", "length", "gram", "n"])


def plain_cost(runs: Counter, before: bytes, byte: int) -> float:
    """Nats of a byte after a context, from the escape rule alone."""
    after = [n for run, n in runs.items() if len(run) == len(before) + 1 and run[:-1] == before]
    own = runs[before + bytes([byte])]
    shorter = plain_cost(runs, before[1:], byte) if before and not own else math.log(256)
    if own:
        return -math.log(own / (sum(after) + len(after)))
    return shorter - (math.log(len(after) / (sum(after) + len(after))) if after else 0)


def test_code_lengths_equal_a_plain_version(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 7)
    texts = {"el": ["η γάτα κοιμάται", "η γη"], "ru": ["кошка спит", "кот"], "zh": ["猫在睡觉", "猫"], "en": ["the cat sleeps", "that"]}
    counts = byte_runs(texts)
    known = Languages(counts)
    asked = ["the cat", "猫睡", "γάτα the кот", "zz", "x"]
    got = known.lengths(asked)
    for k, name in enumerate(known.names):
        own = counts[counts["lang"] == name]
        runs = Counter({int(g).to_bytes(n, "big"): c for n, g, c in zip(own["length"], own["gram"], own["n"])})
        for text, row in zip(asked, got):
            raw = b"\n\n\n\n" + text.encode()
            assert row[k] == pytest.approx(sum(plain_cost(runs, raw[i - 4 : i], raw[i]) for i in range(4, len(raw))), rel=1e-4)
    assert [known.predict(t)[0] for t in ("η γάτα", "кошка", "猫在", "the cat")] == ["el", "ru", "zh", "en"]


def test_signs_without_a_letter_have_no_language():
    known = Languages(byte_runs({"en": ["a"] * 5, "fr": ["b"] * 5}))
    assert [known.predict(t)[0] for t in ("½ ² 10", "_1", "", None, "a²")] == ["und"] * 4 + ["en"]


def test_template_regions():
    assert words("MIT-License x²") == [b"mit", b"license", "x²".encode()]
    template = Template("t", "under the [[terms of the]] mit license <<2>>")
    for text, end in (("under the mit license", 4), ("under the terms of the mit license now", 8), ("under the terms mit license", -1)):
        assert template.end(words(text), 0) == end
