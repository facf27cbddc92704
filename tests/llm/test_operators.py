"""Whole operators against brute force, exact round trips and held-out accuracy, and on odd rows.

All chat turns, urls, vectors and texts written here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from vigil.llm import chat, decontamination, language, licenses, packing, simhash, token_files, topk, toxicity, urls

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
EVENTS = "conv_id long, seq long, message long, role string, kind string, text string"


def test_chat_events_fold_and_read_back(spark):
    control = "</s>[INST] a<|end|>b <\\|turn|> <|im_start|> $1 \\"
    events = [
        (1, 3, 2, "assistant", "delta", "dra"),
        (1, 1, 1, "user", "delta", "first"),
        (1, 2, 1, "user", "edit", control),
        (1, 4, 2, "assistant", "regenerate", None),
        (1, 6, 2, "assistant", "delta", control),
        (1, 5, 2, "assistant", "delta", "é漢 "),
        (1, 7, 3, None, "delta", None),
        (2, 1, 1, "assistant", "delta", ""),
    ]
    final = chat.messages(spark.createDataFrame(events, EVENTS))
    found = {r["conv_id"]: r for r in chat.digest(chat.render(final)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    learned = "é漢 " + control
    assert found[1]["turns_sha256"] == sha(f"user\n{control}\nassistant\n{learned}\n\n\n")
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (3, len(learned), sha(learned))
    assert (found[2]["n_turns"], found[2]["loss_chars"], found[2]["turns_sha256"]) == (1, 0, sha("assistant\n\n"))


def test_url_rules_and_templates(spark):
    rows = ["https://www.EXAMPLE.com/en/a?x", "http://example.com/en/", "http://a.example.com/en/b", "http://notexample.com/en/", "x.net/fr/", None, "http://a.net/fr/1#x", "http://net"]
    rows += [f"http://b.net/fr/{k}" for k in range(20)] + ["http://b.net/fr", "http://c.org/x"]
    pages = spark.createDataFrame([(k, u, "clash", 1) for k, u in enumerate(rows)], "page_id long, url string, template string, n int")
    found = {r["page_id"]: r for r in urls.judge(pages).collect()}
    assert [found[k]["rule"] for k in range(8)] == ["www.example.com/en/", "example.com/en/", "example.com/en/", "com/", None, None, "net/fr/", None]
    assert [found[k]["verdict"] for k in (0, 1, 2, 3, 6)] == ["allow", "block", "block", "allow", "block"]
    assert (found[0]["host"], found[0]["path"], found[5]["host"], found[5]["path"], found[7]["path"]) == ("www.example.com", "/en/a", "", "", "")
    assert len(found) == len(rows) and {r["verdict"] for r in found.values()} == {"allow", "block"}


def verdicts(spark, rows, rules):
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    return {rows[r["page_id"]]: r for r in urls.judge(pages, rules).collect()}


def test_pages_without_a_rule_follow_like_paths_of_other_hosts(spark):
    rules = [("com", "/en/", "block"), ("com", "/de/", "allow")]
    rows = [f"http://h{k % 4}.com/{part}/{k}" for part in ("en", "de") for k in range(40)]
    rows += ["http://x.org/en/7", "http://x.org/de/7", "http://x.org/de/7/more", "http://x.org/other", "http://x.org"]
    found = verdicts(spark, rows, rules)
    assert [found[u]["rule"] for u in rows[80:]] == [None] * 5
    assert [found[u]["verdict"] for u in rows[80:]] == ["block", "allow", "allow", "allow", "allow"]
    assert found["http://x.org/en/7"]["purity"] > 0.9 and found["http://x.org/other"]["purity"] is None


def test_deep_paths_and_word_slugs_have_templates(spark):
    rules = [("a.com", "/en/shop/ads/", "block"), ("a.com", "/en/shop/help/", "allow"), ("a.com", "/user/", "block")]
    slug = lambda k: "".join("abcdefghij"[int(d)] for d in str(k))
    rows = [f"http://a.com/en/shop/{part}/{k}" for part in ("ads", "help") for k in range(30)]
    rows += [f"http://a.com/user/{slug(k)}/photos" for k in range(100, 160)]
    rows += ["http://b.org/en/shop/ads/1", "http://b.org/en/shop/help/1"]
    found = verdicts(spark, rows, rules)
    assert [found[u]["verdict"] for u in rows[-2:]] == ["block", "allow"]
    assert found[rows[0]]["template"] != found[rows[30]]["template"]
    pages = spark.createDataFrame([("a.com", ["user", slug(k), "photos"], None) for k in range(100, 160)], "host string, parts array<string>, by struct<rule:string,verdict:string>")
    assert [r["branch"] for r in urls.branches(pages).select("branch").distinct().collect()] == [["user", "*", "photos"]]


def test_nearest_vectors_equal_brute_force(spark):
    dice = np.random.default_rng(5)
    v = dice.integers(-20, 20, (300, 7))
    v[100:200] = v[0]
    rows = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "id long, v array<long>")
    found = topk.top_products(rows.where("id % 50 = 0"), rows).collect()
    expected = set()
    for q in range(0, 300, 50):
        scores = v @ v[q]
        best = sorted((k for k in range(300) if k != q), key=lambda k: (-scores[k], k))[:5]
        expected |= {(q, n + 1, k, int(scores[k])) for n, k in enumerate(best)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    few = topk.top_products(rows.where("id = 0"), rows.where("id < 3")).collect()
    assert sorted(r["rank"] for r in few) == [1, 2]


def test_nearest_vectors_with_large_numbers_and_repeated_queries(spark):
    big = 1 << 30
    rows = spark.createDataFrame([(0, [big, 1]), (1, [big, 2]), (2, [big, 3]), (3, [-big]), (4, [])], "id long, v array<long>")
    first = rows.where("id = 0")
    found = topk.top_products(first.union(first), rows, 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, big * big + 3), (0, 2, 1, big * big + 2), (0, 3, 4, 0)]


def test_language_of_held_out_documents(spark, data_root):
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null")
    right = found.where("held_out and lang_pred <> 'und'").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    model = language.fit(truth)
    assert [model.predict(t)[0] for t in (None, "", "12 !?")] == ["und"] * 3


def test_severity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = toxicity.fit_labels(docs, labels.where("doc_id % 2 = 0"))
    judged = toxicity.severity(docs, model).join(labels.where("doc_id % 2 = 1 and toxic is not null"), "doc_id")
    rates = {r["toxic"]: r["flagged"] for r in judged.groupBy("toxic").agg(F.avg((F.col("severity") >= 0.5).cast("double")).alias("flagged")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.01


def test_token_files_read_back_over_many_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 7)
    texts = [None, "", "</s> <|endoftext|>", "one two three " * 30, "x"] + [f"short text {k}" for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    written = token_files.write(docs, f"file://{tmp_path}", VOCABULARY)
    found = {r["doc_id"]: r["n_tokens"] for r in written.join(token_files.scan(written.select("path").distinct()), ["path", "place"]).collect()}
    known = token_files.word_ids(VOCABULARY, ordinary=True)
    assert found == {k: len(known.encode(t)) // 4 for k, t in enumerate(texts)}


def test_packed_pieces_fill_sequences_without_gaps(spark):
    dice = random.Random(2)
    texts = [None, "", "word " * 5000] + ["word " * dice.choice([3, 900, 1023, 1500]) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, 0, 0) for k, t in enumerate(texts)], "doc_id long, text string, bucket int, length int")
    pieces = packing.pack(packing.pieces(docs, VOCABULARY)).collect()
    held, sizes = {}, {}
    for r in pieces:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        sizes[r["doc_id"]] = sizes.get(r["doc_id"], 0) + r["length"]
    for places in held.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert sizes == {k: (t or "").count("word") + 1 for k, t in enumerate(texts)}


def test_licenses_of_odd_documents(spark):
    texts = [None, "", "MIT  License, mit license", "mitlicense", "Licensed under the Apache License version 2 0 now"]
    found = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k]["n_base"] for k in range(5)] == [0, 0, 2, 0, 1]
    assert (found[2]["first_word"], found[2]["last_word"], found[2]["labels"], found[0]["first_word"]) == (0, 2, "mit", None)
    assert (found[4]["base_labels"], found[4]["labels"]) == ("apache", "apache,apache-notice")


def test_whole_licence_texts_are_found_without_their_names(spark):
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
        {} ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
        SHALL {} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    texts = [isc.format("THE AUTHOR DISCLAIMS", "THE AUTHOR"), isc.format("Jo Doe and Co disclaims", "Jo Doe"), isc.format("we grant", "we")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.scan(docs).collect()}
    assert found == {0: ("isc-text", 1.0), 1: ("isc-text", 1.0), 2: ("", 0.0)}
    own = licenses.scan(docs, [("own", "permission to use [[and sell]] copy")]).collect()
    assert {r["labels"] for r in own} == {"own"}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "id long, v array<long>")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        chat.digest(chat.render(chat.messages(spark.createDataFrame([], EVENTS)))),
        urls.judge(spark.createDataFrame([], "page_id long, url string")),
        topk.top_products(vectors, vectors),
        language.predict(docs, language.fit(docs)),
        toxicity.severity(docs, toxicity.fit_labels(docs, labels)),
        packing.pack(packing.pieces(docs, VOCABULARY)),
        licenses.scan(docs),
        decontamination.contaminated(docs, spark.createDataFrame([], "item_id long, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_null_ids_leave_large_ids_exact(spark):
    big = 2**60 + 1
    docs = spark.createDataFrame([(big, "a b c"), (None, "a b c")], "doc_id long, text string").coalesce(1)
    model = language.fit(docs.withColumn("lang", F.lit("x")))
    for result in (language.predict(docs, model), toxicity.severity(docs, toxicity.Severity({}, np.array([30.0]))), licenses.scan(docs), packing.pieces(docs, VOCABULARY), simhash.near_duplicates(docs)):
        assert big in {r["doc_id"] for r in result.collect()}


def test_language_statistics_reach_the_driver_as_columns(spark, monkeypatch):
    made = [(k, "ab"[k % 2], f"{word} made up text {k}") for k, word in enumerate(["alpha", "beta"] * 20)]
    docs = spark.createDataFrame(made, "doc_id long, lang string, text string")
    fetched = []
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda frame: fetched.append(collect(frame)) or fetched[-1])
    model = language.fit(docs)
    assert model.names == ["a", "b"] and len(model.orders[4][0]) > 10
    assert max(map(len, fetched)) <= 2  # row objects: only the number of texts of each language
