import numpy as np

from revlens.llm import phrases
from revlens.llm.phrases import fingerprint, likeness, phrase_keys, phrase_lengths


def phrases_by_hand(text):
    known, start = [], 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.append(text[start:end])
            start = end
    return known


def made_up_text(pick, words):
    return " ".join("".join(pick.choice(list("abcdeéß漢😀"), pick.integers(1, 8))) for _ in range(words))


def test_phrases_are_those_of_the_compressor(monkeypatch):
    text = made_up_text(np.random.default_rng(1), 300)
    expected = phrases_by_hand(text)
    assert phrase_lengths(text).tolist() == [len(p) for p in expected]
    assert phrases_by_hand("aaaaaa") == ["a", "aa", "aaa"] and phrase_lengths("aaaaaa").tolist() == [1, 2, 3]
    assert len(set(phrase_keys(text).tolist())) == len(expected)
    monkeypatch.setattr(phrases, "DICTIONARY_PHRASES", 100)
    lengths = phrase_lengths(text)
    assert lengths[:100].tolist() == [len(p) for p in expected[:100]] and len(lengths) > len(expected)
    assert len(text) - lengths.sum() < 10  # only a piece met before can be left at the end


def test_likeness_estimates_shared_phrases(spark):
    pick = np.random.default_rng(6)
    texts = [made_up_text(pick, 400) for _ in range(30)]
    pairs = [(a, a[: len(a) * k // 30] + b[len(b) * k // 30:]) for k, (a, b) in enumerate(zip(texts, texts[1:], strict=False))]
    rows = spark.createDataFrame(pairs, "text string, other string").select(likeness(fingerprint("text"), fingerprint("other")), "text", "other").collect()
    for near, a, b in rows:
        a, b = set(phrases_by_hand(a)), set(phrases_by_hand(b))
        assert abs(near - len(a & b) / len(a | b)) < 0.2
    assert np.mean([near - len(set(phrases_by_hand(a)) & set(phrases_by_hand(b))) / len(set(phrases_by_hand(a)) | set(phrases_by_hand(b))) for near, a, b in rows]) < 0.03


def test_odd_texts(spark):
    long = made_up_text(np.random.default_rng(2), 60000)
    texts = [None, "", "a", "a", " ", "aaaa", long, long + " "]
    marks = {t: m for t, m in spark.createDataFrame([(t,) for t in texts], "text string").repartition(3).select("text", fingerprint("text")).collect()}
    assert marks[None] == marks[""] == "" and len({len(m) for t, m in marks.items() if t}) == 1
    pairs = [(marks[a], marks[b]) for a, b in ((None, ""), ("", "a"), ("a", "a"), ("a", " "), (long, long + " "))] + [(None, "")]
    found = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").coalesce(1).select(likeness("a", "b")).collect()]
    assert found[:3] == [1, 0, 1] and found[3] < 0.1 and found[4] > 0.95 and found[5] == 1
    assert spark.createDataFrame([], "text string").select(fingerprint("text")).collect() == []
