import random
import re

import pytest
from pyspark.sql import functions as F

from revlens.llm import repeats
from revlens.llm.repeats import remove_repeats


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def kept_by_hand(rows, window):
    first = {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        w = words_of(text)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    out = []
    for i, text in rows:
        w = words_of(text)
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    return sorted(out, key=str)


def made_up_rows(seed, window):
    pick = random.Random(seed)
    vocabulary = [f"{c}é{k}" for c in "xyz" for k in range(60)]
    passages = [pick.choices(vocabulary, k=window + n) for n in (0, 1, 7, 40, -1)]
    texts = []
    for _ in range(60):
        text = pick.choices(vocabulary, k=pick.choice([0, 2, 30, 120]))
        for _ in range(pick.choice([0, 1, 2, 3])):
            at = pick.randrange(len(text) + 1)
            text = text[:at] + pick.choice(passages)[pick.choice([0, 0, 3]):] + text[at:]
        if pick.random() < .2 and texts:
            text = list(pick.choice(texts)) + text[:5]
        texts.append(text)
    texts += [["same"] * 90, ["same"] * 130, ["same"] * (window - 1)]
    pick.shuffle(texts)
    rows = [(i, "".join(w + pick.choice([" ", "\n", " \t"]) for w in t)) for i, t in enumerate(texts)]
    return rows + [(900, None), (901, ""), (902, " \n "), (None, rows[3][1]), (903, rows[3][1]), (903, rows[3][1])]


@pytest.mark.parametrize(("seed", "window", "shard"), [(1, 50, 12_000_000), (2, 12, 3000), (3, 5, 12_000_000)])
def test_kept_words_match_plain_comparison(docs_of, monkeypatch, seed, window, shard):
    monkeypatch.setattr(repeats, "SHARD_CHARS", shard)
    rows = made_up_rows(seed, window)
    found = remove_repeats(docs_of(rows), window)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "n_removed"]
    found = found.collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, words_of(r.text)) for r in found), key=str) == kept_by_hand(rows, window)
    before = dict(rows)
    assert all(r.text == before[r.doc_id] for r in found if not r.n_removed)


def test_no_documents(docs_of):
    assert remove_repeats(docs_of([])).collect() == []


@pytest.mark.parametrize("kind", ["int", "string"])
def test_ids_of_any_type_and_clashing_names(docs_of, kind):
    rows = made_up_rows(4, 12)
    docs = docs_of(rows).withColumn("doc_id", F.col("doc_id").cast(kind)).withColumnRenamed("source", "marked_id")
    found = remove_repeats(docs, 12)
    assert found.columns == ["doc_id", "text", "lang", "marked_id", "n_chars", "n_words", "n_removed"]
    typed = [(i if i is None or kind == "int" else str(i), text) for i, text in rows]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, words_of(r.text)) for r in found.collect()), key=str) == kept_by_hand(typed, 12)


def test_phrase_that_most_documents_share_and_a_very_long_text(docs_of):
    pick = random.Random(5)
    own = [[f"v{pick.randrange(5000)}" for _ in range(60)] for _ in range(200)]
    notice = [f"notice{k}" for k in range(55)]
    rows = [(i, " ".join(w + notice if i % 3 else w)) for i, w in enumerate(own)]
    rows.append((999, " ".join(w for text in own for w in text * 15)))
    found = remove_repeats(docs_of(rows)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, words_of(r.text)) for r in found), key=str) == kept_by_hand(rows, 50)


def test_texts_are_cleaned_a_few_at_a_time(docs_of):
    """No task collects a group of texts or the passages of other documents, whose size would grow with the corpus."""
    plan = remove_repeats(docs_of(made_up_rows(6, 12)), 12)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "CoGroups" not in plan and "MapGroups" not in plan
