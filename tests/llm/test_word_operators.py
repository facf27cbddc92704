"""Byte-level BPE, resampling and spelling groups against plain versions. All texts are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from vigil.llm import byte_bpe, resampling, spelling

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
DOCS = "doc_id long, text string, ids int, n string, word string"


def frame(spark, texts):
    """Documents with columns whose names the operators use too."""
    return spark.createDataFrame([(k, t, 1, "n", "w") for k, t in texts], DOCS)


@pytest.fixture(scope="module")
def plain():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_plain_rank_merging(plain):
    known, tokens, dice = byte_bpe.ByteBpe(RANKS), byte_bpe.read_ranks(RANKS), random.Random(2)
    texts = ["", " ", "don't  stop\n\n", "<|endoftext|>", "a\x1cb\x85c d", "Ünï 漢字 x² ١٢ 👩‍👩‍👧 ՘࢏", "x" * 3000, " " * 777]
    texts += ["".join(dice.choice("ab-= \ńé漢👍1'sS") for _ in range(dice.randrange(40))) for _ in range(3000)]
    for text in texts * 2:
        ids = known.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert byte_bpe.read_back(ids, tokens) == text.encode()


def test_offsets_name_the_character_of_each_first_byte():
    known = byte_bpe.ByteBpe(RANKS)
    text = "ab 漢字👩 éé"
    ids = known.encode(text)
    starts, ends = known.offsets(text, ids).tolist(), np.cumsum(known.lengths[np.frombuffer(ids, "<u4")]).tolist()
    bytes_before = [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert len(starts) == len(ends) and ends[-1] == len(text.encode())
    for start, first in zip(starts, [0, *ends]):
        assert bytes_before[start] <= first < bytes_before[start + 1]


def test_documents_encode_and_decode_whole(spark, tmp_path, plain):
    texts = [(1, "Over the hills"), (2, None), (3, ""), (3, ""), (None, "漢字 again"), (2**60 + 1, "long " * 50_000)]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = byte_bpe.encoded_documents(spark, str(tmp_path), RANKS).collect()
    want = []
    for doc, text in texts:
        ids = plain.encode_ordinary(text or "")
        want.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert byte_bpe.decode(byte_bpe.encode(frame(spark, []), RANKS, offsets=True), RANKS).count() == 0


def plain_features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(found[k : k + n]) for n in (1, 2, 3) for k in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(g.encode()) % 10000 for g in grams]


def plain_draw(docs, target, percent):
    s, t = (Counter(b for _, text in rows for b in plain_features(text)[1]) for rows in (docs, target))
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in range(10000)}
    rows = []
    for doc, text in docs:
        count, features = plain_features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features)
        rows.append([doc, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), count])
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))[: percent * sum(r[4] >= 20 for r in rows) // 100]
    rank = {r[0]: k + 1 for k, r in enumerate(fit)}
    return sorted((doc, n, weight, score, rank.get(doc)) for doc, n, weight, score, _ in rows)


def test_draw_equals_a_plain_version(spark):
    dice = random.Random(4)
    pool = ["The", "of", "x²", "漢字", "İst", "don", "t", *(f"w{k}" for k in range(60))]
    some = lambda n: "  ".join(dice.choice(pool) + dice.choice([",", "", "-"]) for _ in range(n))
    docs = [(k, some(dice.choice([3, 19, 20, 21, 60]))) for k in range(300)] + [(400, None), (401, ""), (402, "?!"), (403, some(30_000))]
    target = [(None, some(30)) for _ in range(5)] + [(None, None)]
    items = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(target)], "item_id long, text string")
    found = resampling.resample(frame(spark, docs), items, percent=10)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_draw(docs, target, 10)
    assert resampling.resample(frame(spark, []), items).count() == 0
    rows = resampling.resample(frame(spark, [(None, some(25)), (1, some(25)), (1, some(25))]), items.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(counts):
    out, form = {}, {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        out[word] = len(near)
    for word, n_near in out.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], n_near, counts.get(form[word]))
    return out


def test_groups_equal_all_pairs(spark, monkeypatch):
    dice = random.Random(5)
    words = {"".join(dice.choice("abé") for _ in range(dice.randrange(4, 8))) for _ in range(700)} | {"aaaaa", "aaaaaa", "ÿabcde"}
    counts = {w: dice.choice([1, 3, 4, 8, 17, 40, 100]) for w in words}
    kept = {w: n for w, n in counts.items() if len(w) > 4 and n > 2}
    rows = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    for block in (4, 40, 2000):
        monkeypatch.setattr(spelling, "BLOCK", block)
        found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_variants(rows).collect()}
        assert found == plain_groups(kept)


def test_words_of_whole_texts(spark):
    docs = frame(spark, [(1, "Étude ÉTUDE Étude étude, WORLD's worlds-World x"), (2, "étude étude world WORLDS world worlds"), (None, None), (3, ""), (4, "漢worldsİ")])
    found = {r["word"]: (r["form"], r["n"]) for r in spelling.spelling_groups(docs).collect()}
    assert found == {"Étude": (None, 3), "étude": (None, 3), "world": (None, 4), "worlds": (None, 4)}
    assert spelling.spelling_groups(frame(spark, [])).count() == 0
