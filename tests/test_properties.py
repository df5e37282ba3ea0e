"""Property checks against brute-force Python versions and plan checks."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.text import split_count, tokenize

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from(list("ab ,\"'!\té日 　X_1")), max_size=30)


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_split_count_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", split_count("t").alias("n")).collect()}
    assert got == {i: (None if t is None else len(t.split(" "))) for i, t in enumerate(texts)}


WHITE = set("\t\n\x0b\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B)}


def _python_tokens(text):
    """A character-by-character version of the word-token rule."""
    import unicodedata

    def word(c):
        return unicodedata.category(c)[0] in "LNM" or c == "_"
    norm = text.lower().replace(",", "").replace('"', "")
    tokens, i = [], 0
    while i < len(norm):
        c = norm[i]
        if c in WHITE:
            i += 1
        elif word(c):
            j = i
            while j < len(norm) and word(norm[j]):
                j += 1
            while j + 1 < len(norm) and norm[j] == "'" and word(norm[j + 1]):
                j += 1
                while j < len(norm) and word(norm[j]):
                    j += 1
            tokens.append(norm[i:j])
            i = j
        else:
            tokens.append(c)
            i += 1
    return " ".join(tokens)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokenize_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    once = {r.i: r.tok for r in df.select("i", tokenize("t").alias("tok")).collect()}
    assert once == {i: _python_tokens(t) for i, t in enumerate(texts)}
    again = spark.createDataFrame(list(once.items()), "i int, t string").select("i", tokenize("t").alias("tok"))
    assert {r.i: r.tok for r in again.collect()} == once


def test_glob_matches_brute_force():
    from revlens.plans.storage_queries import glob_to_regex

    def brute(pattern, name):
        # Dynamic programming over the pattern: '*' is any run without '/', '?' one such character.
        memo = {}

        def m(i, j):
            if (i, j) in memo:
                return memo[(i, j)]
            if i == len(pattern):
                r = j == len(name)
            elif pattern[i] == "*":
                r = m(i + 1, j) or (j < len(name) and name[j] != "/" and m(i, j + 1))
            elif pattern[i] == "?":
                r = j < len(name) and name[j] != "/" and m(i + 1, j + 1)
            else:
                r = j < len(name) and name[j] == pattern[i] and m(i + 1, j + 1)
            memo[(i, j)] = r
            return r
        return m(0, 0)

    names = ["reviews/US/a.tsv.gz", "reviews/US/x/a.tsv.gz", "reviews/UK/a.tsv.gz", "reviews/US/.tsv.gz",
             "reviews/US/a.tsv.gzip", "reviews/US/a+b.tsv.gz", "corrections/US/a.tsv.gz"]
    for pattern in ["reviews/US/*.tsv.gz", "reviews/U?/*.tsv.gz", "*/US/*", "reviews/*/a.tsv.gz"]:
        rx = re.compile(glob_to_regex(pattern).replace("\\z", "$"))
        for n in names:
            assert bool(rx.match(n)) == brute(pattern, n), (pattern, n)


def test_binary_bias_identities(spark):
    from revlens.operators.bias import bias_report
    rows = [("a", i % 3 == 0) for i in range(30)] + [("b", i % 2 == 0) for i in range(10)] + [("c", True)] * 4
    df = spark.createDataFrame(rows, "f string, y boolean")
    by = {}
    for r in bias_report(df, "f", F.col("y")).collect():
        by.setdefault(r.facet_value, {})[r.metric] = r.value
    for m in by.values():
        assert m["TVD"] == pytest.approx(abs(m["DPL"])) and m["KS"] == pytest.approx(abs(m["DPL"]))
        assert m["LP"] == pytest.approx(abs(m["DPL"]) * 2 ** 0.5)


def test_bias_vanishes_after_full_balance(spark):
    from revlens.operators import sampling
    from revlens.operators.bias import bias_report
    rows = [(i, c, s) for i, (c, s) in enumerate([("x", 1)] * 9 + [("x", 0)] * 4 + [("y", 1)] * 3 + [("y", 0)] * 7)]
    df = spark.createDataFrame(rows, "k int, c string, s int")
    balanced = sampling.balance(df, ["c", "s"], ["k"], 5)
    for r in bias_report(balanced, "c", F.col("s") == 1).collect():
        if r.metric != "CI":
            assert r.value == pytest.approx(0.0, abs=1e-12)


def test_confusion_cells_sum_to_valid_rows(spark, odd):
    from revlens.plans import evaluation_queries as eq
    cells = eq.confusion_matrix(spark, odd).groupBy("model_version").agg(F.sum("n").alias("n"))
    logits = spark.read.parquet(f"{odd}/model_logits.parquet").where("split_type = 'test'")
    from revlens.operators.evaluation import score_columns
    valid = logits.groupBy("model_version").agg(F.count_if(score_columns()["valid"]).alias("v"))
    got = {r.model_version: r.n for r in cells.collect()}
    assert got == {r.model_version: r.v for r in valid.collect()}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_suite_scans_once(spark, sf001):
    from revlens.plans import quality_queries as qq
    plan = _plan(qq.review_quality_checks(spark, sf001))
    assert plan.count("FileScan") == 1


def test_year_filter_reaches_scan(spark, sf001):
    from revlens.plans import review_queries as rq
    plan = _plan(rq.avg_rating_by_month(spark, sf001, year=2015))
    assert "StringStartsWith(review_date,2015-)" in plan.replace(" ", "") or "StartsWith(review_date" in plan
    assert "ReadSchema: struct<star_rating:int,review_date:string>" in plan


def test_partition_pruning_on_ingested_table(spark, odd, tmp_path):
    from revlens.plans.storage_queries import ingest_reviews_parquet
    table = ingest_reviews_parquet(spark, odd, location=str(tmp_path / "t"))
    plan = _plan(table.where(F.col("product_category") == "Books"))
    # Reading turns a null partition value into an empty category, so the filter holds that expression.
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "product_category" in filters and "Books" in filters


def test_no_unpartitioned_window_over_rows(spark, sf001):
    from revlens.plans import sampling_queries as smq
    for df in (smq.balance_by_label(spark, sf001), smq.stratified_split(spark, sf001)):
        assert "SinglePartition" not in _plan(df)


def test_multi_label_distribution_metrics(spark):
    import math
    from revlens.operators.bias import bias_report
    # Group d: labels 1,1,2 ; group a: labels 1,2,2,3,3,3.
    rows = [("d", 1), ("d", 1), ("d", 2), ("a", 1), ("a", 2), ("a", 2), ("a", 3), ("a", 3), ("a", 3)]
    df = spark.createDataFrame(rows, "f string, y int")
    got = {r.metric: r.value for r in bias_report(df, "f", F.col("y") == 3, facet_values=["d"], label="y",
                                                  label_values=[1, 2, 3]).collect()}
    pd_, pa = [2 / 3, 1 / 3, 0.0], [1 / 6, 2 / 6, 3 / 6]
    diffs = [abs(a - d) for a, d in zip(pa, pd_)]
    assert got["TVD"] == pytest.approx(sum(diffs) / 2) and got["KS"] == pytest.approx(max(diffs))
    assert got["LP"] == pytest.approx(math.sqrt(sum(x * x for x in diffs)))
    assert got["KL"] is None
    assert got["DPL"] == pytest.approx(0.5 - 0.0)
