import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from revlens.llm import language
from revlens.llm.language import (class_log_probabilities, count_tokens, language_scores, score_texts,
                                  train_language_model)


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("table", [5, 200_000])
def test_counts_and_base_scores(docs_of, monkeypatch, table):
    monkeypatch.setattr(language, "KNOWN_WORDS", table)
    training = [(i, t) for i, t in enumerate(["A b c a", "b\tB é", None, "", "x y z " * 50])]
    scored = [*training, (9, "a new new é word"), (9, "a"), (None, "É B")]
    docs = docs_of(training)
    counts = count_tokens(docs)
    found = score_texts(docs_of(scored).withColumnRenamed("source", "score"), train_language_model(docs, counts), counts).collect()
    c = Counter(t for _, x in training for t in tokens(x))
    n, v = sum(c.values()), len(c)
    expected = sorted((str(i), len(tokens(x)), sum(c[t] > 0 for t in tokens(x)),
                       round(sum(math.log10((c[t] + .5) / (n + .5 * (v + 1))) for t in tokens(x)), 6)) for i, x in scored)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_probabilities_add_up_to_one(docs_of):
    docs = docs_of([(i, "a b c d . " * 9 + "e") for i in range(9)])
    counts = count_tokens(docs)
    model = train_language_model(docs, counts)
    classes = np.arange(len(model.noise))
    context = np.tile([3, 1, 2, len(classes)], (len(classes), 1))
    assert abs(np.exp(class_log_probabilities(model, context, classes)).sum() - 1) < 1e-5
    shares = Counter()
    for key, count, c in zip(model.known, model.known_count, model.known_class, strict=True):
        shares[c] += count / (model.class_total[c] + model.class_types[c] + 1) if c > language.FREQUENT_WORDS else 1
    for c, share in shares.items():
        new = (model.class_types[c] + 1) / (model.class_total[c] + model.class_types[c] + 1)
        assert abs(share + (new if c > language.FREQUENT_WORDS else 0) - 1) < 1e-9


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    rows = language_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out").collect()
    n = sum(r.n_tokens for r in rows)
    base, score = (10 ** (-sum(r[c] for r in rows) / n) for c in ("base_score", "score"))
    print("perplexity: single words", base, "model", score)
    assert score < 0.6 * base


def test_no_documents(docs_of):
    docs = docs_of([])
    counts = count_tokens(docs)
    assert score_texts(docs, train_language_model(docs, counts), counts).collect() == []
