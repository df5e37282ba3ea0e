import random

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import leaks
from revlens.llm.leaks import align, leaked_items


def align_by_hand(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max() / len(item)


def test_alignment_matches_the_plain_table():
    pick = np.random.default_rng(1)
    for _ in range(30):
        item = pick.integers(1, 6, pick.integers(1, 12)).astype(np.uint64)
        passages = pick.integers(1, 6, (4, 15)).astype(np.uint64)
        assert np.allclose(align(item, passages), [align_by_hand(item, p) for p in passages])


def test_copies_and_edited_copies_are_found(spark, docs_of, monkeypatch):
    pick = random.Random(3)
    words = [f"w{k}" for k in range(900)]
    texts = [pick.choices(words, k=n) for n in (15, 30, 60, 40)]
    rows, expected = [], set()
    for i in range(120):
        text = pick.choices(words, k=pick.choice([5, 60, 400]))
        if i % 3 == 0:
            n = pick.randrange(4)
            copy = list(texts[n])
            for k in range(pick.randrange(5), len(copy), 9):
                copy[k] = pick.choice(["changed", "changed twice", ""])
            at = pick.randrange(len(text))
            text = text[:at] + copy + text[at:]
            expected.add((i, n))
        elif i % 3 == 1:
            text = text + texts[1][:8]
        rows.append((i, pick.choice([" ", ", ", "\n"]).join(text)))
    rows += [(500, None), (501, ""), (502, "a b"), (None, " ".join(texts[0])), (503, " ".join(texts[0]) * 2), (503, " ".join(texts[0]) * 2)]
    items = [(n, " ".join(t).upper()) for n, t in enumerate(texts)] + [(0, " ".join(texts[0]).upper()), (7, "a b"), (8, None), (9, ""), (None, "w1 w2 w3 w4")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (4_000_000, 300):
        monkeypatch.setattr(leaks, "BLOCK_CHARS", limit)
        found = leaked_items(docs_of(rows), benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected | {(503, 0)} and len(found) == len(expected) + 1
    assert leaked_items(docs_of([]), benchmark).collect() == [] == leaked_items(docs_of(rows), benchmark.limit(0)).collect()


def test_ids_of_any_type(spark, docs_of):
    text = "which of these seven rivers flows north through the old town"
    docs = docs_of([(1, f"before {text} after"), (2, "nothing of the kind is said here")]).withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    benchmark = spark.createDataFrame([("q1", text), ("q2", "an item that no document has in it")], "item_id string, text string")
    assert [(r.doc_id, r.item_id, r.score) for r in leaked_items(docs, benchmark).collect()] == [("d1", "q1", 1.0)]
