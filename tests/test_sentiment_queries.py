import pytest

from revlens.plans import sentiment_queries as sq

from .conftest import assert_matches_sql

CASES = [
    (sq.sentiment_counts, sq.SENTIMENT_COUNTS_SQL),
    (sq.sentiments_per_category, sq.SENTIMENTS_PER_CATEGORY_SQL),
    (sq.avg_sentiment_by_category, sq.AVG_SENTIMENT_BY_CATEGORY_SQL),
    (sq.reviews_per_category, sq.REVIEWS_PER_CATEGORY_SQL),
    (sq.category_sentiment_counts, sq.CATEGORY_SENTIMENT_COUNTS_SQL),
    (sq.sentiment_share_by_category, sq.SENTIMENT_SHARE_BY_CATEGORY_SQL),
    (sq.reviews_per_category_with_total, sq.REVIEWS_PER_CATEGORY_WITH_TOTAL_SQL),
    (sq.review_word_count_summary, sq.REVIEW_WORD_COUNT_SUMMARY_SQL),
    (sq.review_word_count_histogram, sq.REVIEW_WORD_COUNT_HISTOGRAM_SQL),
    (sq.clean_clothing_reviews, sq.CLEAN_CLOTHING_REVIEWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sentiment_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_share_rows_sum_to_100(spark, odd):
    for r in sq.sentiment_share_by_category(spark, odd).collect():
        assert abs(r.pct_positive + r.pct_neutral + r.pct_negative - 100.0) < 1e-9


def test_total_row_sums_categories(spark, odd):
    rows = sq.reviews_per_category_with_total(spark, odd).collect()
    total = [r.count_reviews for r in rows if r.product_category is None]
    assert total == [sum(r.count_reviews for r in rows if r.product_category is not None)]


def test_clean_reviews_edges(spark):
    from revlens.operators.clean import clean_reviews
    rows = ([("ok", 5, "Big", 1)] * 11 + [("x", 3, "Small", 2)] * 10 + [(" ", 0, "Big", None)]
            + [(None, 4, "Big", 3), ("y", None, "Big", 4), ("z", 2, None, 5)])
    df = spark.createDataFrame(rows, "review_text string, rating int, class_name string, age int")
    out = clean_reviews(df).collect()
    # 'Small' has exactly 10 rows and is dropped; the null in a dropped column does not matter.
    assert {r.product_category for r in out} == {"Big"}
    assert len(out) == 12
    assert sorted((r.sentiment is None, r.review_body) for r in out)[-1] == (True, " ")


def test_histogram_edges(spark):
    from revlens.operators.aggregates import histogram
    df = spark.createDataFrame([(0,), (64,), (255,), (256,), (257,), (-1,)], "v int")
    rows = {r.bin: r.n for r in histogram(spark, df, "v").collect()}
    assert len(rows) == 100
    assert rows[0] == 1 and rows[25] == 1 and rows[99] == 2 and sum(rows.values()) == 4


def test_published_table_round_trip(spark, odd):
    df = sq.clean_clothing_reviews(spark, odd, table="sentiment_roundtrip")
    assert spark.catalog.tableExists("review_analytics.sentiment_roundtrip")
    assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, sq.sentiment_table(spark, odd).collect()), key=str)
