import pytest

from revlens.plans import review_queries as rq

from .conftest import assert_matches_sql

CASES = [
    (rq.highest_rated_categories, rq.HIGHEST_RATED_CATEGORIES_SQL),
    (rq.most_reviewed_categories, rq.MOST_REVIEWED_CATEGORIES_SQL),
    (rq.first_review_year, rq.FIRST_REVIEW_YEAR_SQL),
    (rq.rating_counts, rq.RATING_COUNTS_SQL),
    (rq.rating_counts_by_category, rq.RATING_COUNTS_BY_CATEGORY_SQL),
    (rq.avg_rating_by_year, rq.AVG_RATING_BY_YEAR_SQL),
    (rq.avg_rating_by_month, rq.AVG_RATING_BY_MONTH_SQL),
    (rq.avg_rating_by_category_month, rq.AVG_RATING_BY_CATEGORY_MONTH_SQL),
    (rq.category_rating_by_year, rq.CATEGORY_RATING_BY_YEAR_SQL),
    (rq.helpfulness_by_rating, rq.HELPFULNESS_BY_RATING_SQL),
    (rq.most_helpful_customers, rq.MOST_HELPFUL_CUSTOMERS_SQL),
    (rq.repeat_reviewers, rq.REPEAT_REVIEWERS_SQL),
    (rq.most_helpful_reviews, rq.MOST_HELPFUL_REVIEWS_SQL),
    (rq.review_word_counts, rq.REVIEW_WORD_COUNTS_SQL),
    (rq.list_categories, rq.LIST_CATEGORIES_SQL),
    (rq.customers_per_category, rq.CUSTOMERS_PER_CATEGORY_SQL),
    (rq.ratings_per_category_year, rq.RATINGS_PER_CATEGORY_YEAR_SQL),
    (rq.verified_rating_gap_by_category, rq.VERIFIED_RATING_GAP_BY_CATEGORY_SQL),
    (rq.late_arrivals_by_marketplace, rq.LATE_ARRIVALS_BY_MARKETPLACE_SQL),
    (rq.helpful_vote_ratio_by_rating, rq.HELPFUL_VOTE_RATIO_BY_RATING_SQL),
    (rq.vine_share_by_category, rq.VINE_SHARE_BY_CATEGORY_SQL),
    (rq.top_reviewed_products, rq.TOP_REVIEWED_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("query,sql", [
    (rq.highest_rated_categories, rq.HIGHEST_RATED_CATEGORIES_SQL),
    (rq.rating_counts_by_category, rq.RATING_COUNTS_BY_CATEGORY_SQL),
    (rq.most_helpful_reviews, rq.MOST_HELPFUL_REVIEWS_SQL),
    (rq.list_categories, rq.LIST_CATEGORIES_SQL),
])
def test_sorted_output(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), odd, sql, ordered=True)


def test_year_filter(spark, sf001):
    from .conftest import duck_rows
    df = rq.avg_rating_by_month(spark, sf001, year=2015)
    _, expected = duck_rows(sf001, f"""
        SELECT {rq._DUCK_MONTH} AS month, avg(star_rating) AS avg_rating FROM product_reviews
        WHERE {rq._DUCK_YEAR} = 2015 GROUP BY 1""")
    got = {r.month: round(r.avg_rating, 9) for r in df.collect()}
    assert got == {m: round(a, 9) for m, a in expected}
    assert len(got) > 0


def test_approx_customers_within_bound(spark, odd):
    exact = {r.product_category: r.n_customers for r in rq.customers_per_category(spark, odd).collect()}
    approx = {r.product_category: r.n_customers_approx
              for r in rq.approx_customers_per_category(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for cat, n in exact.items():
        assert abs(approx[cat] - n) <= 0.05 * n


def test_preview_category(spark, odd):
    rows = rq.preview_category(spark, odd, "Books", 10).collect()
    assert 0 < len(rows) <= 10
    assert all(r.product_category == "Books" for r in rows)
    assert rq.preview_category(spark, odd, "No Such Category").count() == 0


def test_word_count_edges(spark):
    from revlens.functions.text import split_count
    df = spark.createDataFrame([("",), (" a  b ",), (None,), ("a\tb",)], "t string")
    assert [r[0] for r in df.select(split_count("t")).collect()] == [1, 5, None, 1]


def test_flag_normalisation(spark):
    from revlens.functions.flags import code, yes_no
    df = spark.createDataFrame([("y",), (" Yes",), ("N",), ("no ",), ("",), (None,), ("maybe",)], "f string")
    assert [r[0] for r in df.select(yes_no("f")).collect()] == ["Y", "Y", "N", "N", None, None, None]
    assert [r[0] for r in df.select(code("f")).collect()] == ["Y", "YES", "N", "NO", None, None, "MAYBE"]


def test_utc_helpers_ignore_session_zone(spark):
    import datetime
    from revlens.functions.dates import iso_second, utc_day
    ts = datetime.datetime(2017, 1, 2, 23, 30, 5, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(iso_second("t").alias("s"), utc_day("t").alias("d")).first()
            assert row.s == "2017-01-02T23:30:05Z" and str(row.d) == "2017-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_preview_shows_digital_videos_by_default(spark, sf001):
    rows = rq.preview_category(spark, sf001).collect()
    assert len(rows) == 10 and {r.product_category for r in rows} == {"Digital_Video_Download"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reviewers_with_corrupt_vote_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(rq.vote_ratio_outliers(spark, data_dir), data_dir, rq.VOTE_RATIO_OUTLIERS_SQL)
