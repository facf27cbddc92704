"""Groups of fingerprints against all pairs compared; fingerprints and texts are made up for the tests."""

import random

from vigil.llm.components import components
from vigil.llm.decontamination import contaminated
from vigil.llm.simhash import links, near_duplicates


def test_groups_equal_all_pairs(spark):
    dice = random.Random(3)
    values = {0, 1, 3, 7 << 40}
    for _ in range(3):
        centre = dice.getrandbits(64)
        for _ in range(50):
            v = centre
            for _ in range(dice.randrange(5)):
                v ^= 1 << dice.randrange(64)
            values.add(v)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    group = {v: v for v in signed}
    for _ in signed:
        before = dict(group)
        for a in signed:
            group[a] = min(group[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
        if group == before:
            break
    rows = components(links(spark.createDataFrame([(v,) for v in signed], "fp long"))).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert {v: found.get(v, v) for v in signed} == group
    assert len(rows) == len(found)


def test_odd_documents(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (2, "Before. " + text + " after it"), (3, None), (4, ""), (5, "short"), (None, text), (6, text)], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert groups[1] == groups[6] == 1 and groups[3] == groups[4] == 3 and groups[5] == 5
    leaks = contaminated(docs, spark.createDataFrame([(9, text), (8, None), (7, "too short")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["word"]) for r in leaks.collect()} == {(1, 9, 0), (2, 9, 1), (6, 9, 0)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_best_window_lies_between_aligned_starts(spark):
    item = [f"word{k}" for k in range(59)]
    text = ["before", "changed", *item[1:29], "two", "more", *item[29:58], "other", "after"]
    frame = lambda name, words: spark.createDataFrame([(1, " ".join(words))], f"{name} long, text string")
    found = contaminated(frame("doc_id", text), frame("item_id", item)).collect()
    assert [(r["doc_id"], r["item_id"], r["word"], round(r["similarity"], 3)) for r in found] == [(1, 1, 2, 0.803)]
