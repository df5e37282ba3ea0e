import pytest
from pyspark.sql import functions as F

from revlens.operators import sampling
from revlens.plans import bias_queries as bq
from revlens.plans import sampling_queries as smq

from .conftest import assert_matches_sql, duck_rows


@pytest.mark.parametrize("query,sql", [
    (bq.bias_report_sentiment_category, bq.BIAS_REPORT_SENTIMENT_CATEGORY_SQL),
    (bq.bias_report_star_rating, bq.BIAS_REPORT_STAR_RATING_SQL),
    (bq.bias_before_after_balancing, bq.BIAS_BEFORE_AFTER_BALANCING_SQL),
], ids=["sentiment_category", "star_rating", "before_after"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bias_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_bias_worked_example(spark):
    from revlens.operators.bias import bias_report
    # Group a: 6 of 8 positive; group d: 1 of 2 positive.
    rows = [("a", 1)] * 6 + [("a", 0)] * 2 + [("d", 1), ("d", 0)]
    df = spark.createDataFrame(rows, "f string, y int")
    got = {r.metric: r.value for r in bias_report(df, "f", F.col("y") == 1, facet_values=["d"]).collect()}
    assert got["CI"] == pytest.approx(0.6)
    assert got["DPL"] == pytest.approx(0.25) and got["TVD"] == pytest.approx(0.25) and got["KS"] == pytest.approx(0.25)
    single = spark.createDataFrame([("x", 1), ("x", 0)], "f string, y int")
    vals = {r.metric: r.value for r in bias_report(single, "f", F.col("y") == 1).collect()}
    assert vals["CI"] == -1.0 and vals["DPL"] is None
    no_pos = spark.createDataFrame([("x", 0), ("z", 1)], "f string, y int")
    kl = {r.facet_value: r.value for r in bias_report(no_pos, "f", F.col("y") == 1).collect() if r.metric == "KL"}
    assert kl["x"] is None


def _sizes(rows, key):
    out = {}
    for r in rows:
        out[r[key]] = out.get(r[key], 0) + 1
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_balance_by_label(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = smq.balance_by_label(spark, data_dir).collect()
    _, classes = duck_rows(data_dir, """SELECT CASE WHEN rating <= 2 THEN -1 WHEN rating = 3 THEN 0 ELSE 1 END,
        count(*) FROM clothing_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 1""")
    m = min(n for _, n in classes)
    assert _sizes(rows, "sentiment") == {s: m for s, _ in classes}
    assert len({r.row_index for r in rows}) == len(rows)


def test_balance_by_facet_cells(spark, odd):
    rows = smq.balance_by_facet(spark, odd).collect()
    cells = _sizes([{"c": (r.product_category, r.sentiment)} for r in rows], "c")
    assert len(set(cells.values())) == 1 and len({r.row_index for r in rows}) == len(rows)


def test_split_sizes_and_disjoint(spark, sf001):
    rows = smq.stratified_split(spark, sf001).collect()
    _, classes = duck_rows(sf001, """SELECT CASE WHEN rating <= 2 THEN -1 WHEN rating = 3 THEN 0 ELSE 1 END,
        count(*) FROM clothing_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 1""")
    assert len({r.row_index for r in rows}) == len(rows) == sum(n for _, n in classes)
    for s, n in classes:
        got = _sizes([r for r in rows if r.sentiment == s], "split_type")
        assert got.get("train", 0) == (n * 90) // 100
        assert got.get("validation", 0) == (n * 95) // 100 - (n * 90) // 100
        assert got.get("test", 0) == n - (n * 95) // 100


def test_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("s"))
    a = sampling.balance(df.repartition(1), ["s"], ["k"], 7).select("k").collect()
    b = sampling.balance(df.repartition(7), ["s"], ["k"], 7).select("k").collect()
    assert sorted(a) == sorted(b)
    skew = spark.range(3000).select(F.col("id").alias("k"), F.when(F.col("id") < 2990, 0).otherwise(1).alias("s"))
    assert sampling.balance(skew, ["s"], ["k"], 1).groupBy("s").count().collect()[0]["count"] == 10
    one = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "k long, s string")
    assert sampling.balance(one, ["s"], ["k"]).count() == 2


def test_cuts_agree_with_full_ranks(spark):
    """Sorting only the buckets with a cut gives the splits that ranking every row gives, repeated rows included."""
    fractions = {"a": 0.7, "b": 0.3}
    df = spark.range(20000).select((F.col("id") % 15000).alias("k"), (F.col("id") % 15000 % 3).alias("s"))
    full = sampling.ranked(df, ["s"], ["k"], 3, "split")
    expected = full.select("k", sampling.split_label(F.col(sampling.RANK), F.col(sampling.STRATUM_SIZE), fractions))
    got = sampling.stratified_split(df, ["s"], ["k"], fractions, 3).select("k", "split_type")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    hashed, offsets = sampling.rank_offsets(df, ["s"], ["k"], 3, "split")
    ranks = sampling.rank_by_cuts(hashed, offsets, ["s"], ["k"], [F.lit(100)])
    true_below = full.where(F.col(sampling.RANK) <= 100).count()
    assert ranks.count() == 20000 and ranks.where(F.col(sampling.RANK) <= 100).count() == true_below == 300


def test_buckets_and_broadcasts_follow_the_size(spark):
    assert [sampling.bucket_digits(n) for n in (0, 10**9, 10**11, 10**12)] == [3, 3, 5, 5]
    long_texts = spark.range(3).select(F.repeat(F.lit("x"), 1000).alias("t"))

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(sampling.broadcast_if_small(long_texts))
    assert not hinted(sampling.broadcast_if_small(long_texts, max_bytes=2000))


def test_row_ids(spark, odd):
    rows = smq.assign_row_ids(spark, odd).orderBy("row_index").collect()
    _, n = duck_rows(odd, "SELECT count(*) FROM clothing_reviews WHERE COLUMNS(*) IS NOT NULL")
    assert [r.review_id for r in rows] == list(range(n[0][0]))


def test_training_batches(spark, sf001):
    rows = smq.training_batches(spark, sf001).collect()
    _, n = duck_rows(sf001, "SELECT count(*) FROM clothing_reviews WHERE review_text IS NOT NULL AND rating BETWEEN 1 AND 5")
    steps = min(n[0][0] // 64, 50)
    for e in (1, 2, 3):
        ep = [r for r in rows if r.epoch == e]
        assert len(ep) == steps * 64 and len({r.row_index for r in ep}) == len(ep)
        assert _sizes(ep, "batch_id") == {b: 64 for b in range(steps)}
    orders = [[r.row_index for r in sorted((r for r in rows if r.epoch == e), key=lambda r: r.batch_id)] for e in (1, 2)]
    assert orders[0] != orders[1]


def test_prepare_review_splits(spark, odd):
    rows = smq.prepare_review_splits(spark, odd).collect()
    per = {}
    for r in rows:
        per.setdefault(r.star_rating, []).append(r.split_type)
    m = {len(v) for v in per.values()}
    assert len(m) == 1
    m = m.pop()
    for v in per.values():
        assert v.count("train") == (m * 90) // 100 and v.count("validation") == (m * 95) // 100 - (m * 90) // 100


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_row_ids_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(smq.assign_row_ids(spark, data_dir), data_dir, smq.ASSIGN_ROW_IDS_SQL)


def test_time_zone_does_not_change_the_choice(spark, odd):
    zone = spark.conf.get("spark.sql.session.timeZone")
    chosen = []
    try:
        for z in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", z)
            rows = smq.prepare_review_splits(spark, odd).selectExpr("review_id", "split_type").collect()
            chosen.append(sorted(map(tuple, rows)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert chosen[0] and chosen[0] == chosen[1]
