import random
import re

import numpy as np
import pytest

from revlens.llm import jaccard
from revlens.llm.jaccard import may_be_similar, odd_slices, near_duplicates, signatures


def sets_by_hand(rows, size):
    out = []
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        grams = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
        out.append((i, grams))
    return out


def groups_by_hand(rows, size, part, whole):
    sets = sets_by_hand(rows, size)
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and whole * len(a & b) >= part * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets}


def made_up_rows(seed):
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = pick.choices(vocabulary, k=40)
    rows = []
    for _ in range(25):
        text = pick.choices(vocabulary, k=pick.choice([1, 3, 5, 8, 12, 30, 90, 300]))
        if pick.random() < 0.3:
            text = text + passage
        rows.append(text)
        for _ in range(pick.choice([0, 1, 4])):
            copy = list(pick.choice(rows[-2:]))
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            rows.append(copy + pick.choices(vocabulary, k=pick.choice([0, 0, 1])))
    pick.shuffle(rows)
    texts = [pick.choice([" ", "\n"]).join(x).upper() if pick.random() < 0.2 else " ".join(x) for x in rows]
    return list(enumerate([None, "", " \t\n", "É\x85é a", "É\x85é A", *texts]))


@pytest.mark.parametrize(("seed", "size", "part", "whole"), [(1, 4, 85, 100), (2, 5, 4, 5), (3, 1, 4, 5)])
def test_groups_match_comparison_of_all_pairs(docs_of, seed, size, part, whole):
    rows = made_up_rows(seed)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs_of(rows), size, part, whole).collect()}
    assert found == groups_by_hand(rows, size, part, whole)


def test_similar_sets_share_a_signature():
    pick = np.random.default_rng(5)
    for n in [1, 2, 5, 6, 7, 8, 11, 20, 21, 60, 200, 1500]:
        for _ in range(20):
            a = np.unique(pick.integers(0, 2**64, n, dtype=np.uint64))
            gone = pick.integers(0, n * 15 // 100 + 1)
            b = np.sort(a[gone:]) if gone else a
            if 100 * len(b) >= 85 * len(a):
                assert np.intersect1d(signatures(a, 85, 100), signatures(b, 85, 100)).size


def test_no_documents(docs_of):
    assert near_duplicates(docs_of([])).collect() == []


def test_digests_rule_out_no_similar_pair(spark):
    pick = np.random.default_rng(8)
    rows = []
    for n in (3, 31, 32, 60, 70, 500, 1000, 1100, 5000):  # on both sides of a change in the number of slices
        a = pick.integers(0, 2**63, n, dtype=np.uint64)
        for similarity in (.8, .85, .9):
            b = np.concatenate([a, pick.integers(0, 2**63, int(n / similarity) - n, dtype=np.uint64)])
            rows.append((n, odd_slices(a).tolist(), len(b), odd_slices(b).tolist(), True))
        rows.append((n, odd_slices(a).tolist(), n, odd_slices(pick.integers(0, 2**63, n, dtype=np.uint64)).tolist(), False))
    df = spark.createDataFrame(rows, "size int, odd array<long>, other_size int, other_odd array<long>, similar boolean")
    found = df.select("similar", may_be_similar(4, 5).alias("may")).collect()
    assert all(r.may for r in found if r.similar) and not any(r.may for r in found if not r.similar)


@pytest.mark.parametrize("kind", ["int", "string"])
def test_ids_of_other_types(spark, docs_of, kind):
    docs = docs_of([(3, "a b c d e f"), (1, "A b c d e f"), (2, "x"), (4, None)])
    found = near_duplicates(docs.withColumn("doc_id", docs["doc_id"].cast(kind))).collect()
    assert {(int(r.doc_id), int(r.component_id)) for r in found} == {(3, 1), (1, 1), (2, 2), (4, 4)}
    assert {type(r.component_id) for r in found} == {str if kind == "string" else int}


def test_sets_that_are_only_rather_alike_stay_where_they_are(docs_of, monkeypatch):
    pick, rows, moved = random.Random(4), [], {}
    for i in range(0, 40, 2):  # each text, and one that shares its first 320 of 400 words, a similarity of about 0.66
        text = [f"{i}w{k}" for k in range(400)]
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[:320] + pick.choices(text, k=80)))]
    rows += [(40, rows[0][1] + " more")]

    def counted(df, name, keep=False):
        table = stored(df, name, keep)
        moved[name] = max(moved.get(name, 0), table.count())
        return table

    stored = jaccard.stored
    monkeypatch.setattr(jaccard, "stored", counted)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs_of(rows)).collect()}
    assert found == {i: 0 if i == 40 else i for i, _ in rows}
    assert moved["stars"] > 5 and moved["shingles"] == 2
