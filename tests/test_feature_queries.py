import json

from revlens.plans import feature_queries as fq

from .conftest import duck_rows

CLASSES = """SELECT CASE WHEN rating <= 2 THEN -1 WHEN rating = 3 THEN 0 ELSE 1 END AS s, count(*)
             FROM clothing_reviews WHERE COLUMNS(*) IS NOT NULL GROUP BY 1"""


def test_prepare_sentiment_features(spark, sf001):
    rows = fq.prepare_sentiment_features(spark, sf001).collect()
    _, classes = duck_rows(sf001, CLASSES)
    m = min(n for _, n in classes)
    assert len(rows) == m * len(classes)
    assert len({r.review_id for r in rows}) == len(rows)
    assert len({r.date for r in rows}) == 1
    for s, _ in classes:
        mine = [r for r in rows if r.sentiment == s]
        assert [r.split_type for r in mine].count("train") == (m * 90) // 100
        assert all(r.label_id == s + 1 for r in mine)
    assert all(len(json.loads(r.input_ids)) == 128 for r in rows)
    _, n_complete = duck_rows(sf001, "SELECT count(*) FROM clothing_reviews WHERE COLUMNS(*) IS NOT NULL")
    assert all(0 <= r.review_id < n_complete[0][0] for r in rows)


def test_label_counts_and_export(spark, sf0001):
    _, classes = duck_rows(sf0001, CLASSES)
    m = min(n for _, n in classes)
    counts = {r.sentiment: r.count_reviews for r in fq.feature_split_label_counts(spark, sf0001).collect()}
    assert counts == {s: m for s, _ in classes}
    export = fq.feature_split_export(spark, sf0001).collect()
    assert 0 < len(export) <= 5 and all(r.split_type == "train" for r in export)


def test_bad_rating_fails(spark, tmp_path):
    import pytest
    from pyspark.sql import functions as F
    from revlens.functions.labels import sentiment_to_class_id, to_sentiment
    df = spark.createDataFrame([(1,), (7,)], "rating int")
    with pytest.raises(Exception):
        df.select(sentiment_to_class_id(to_sentiment(F.col("rating")))).collect()


def test_label_counts_match_sql(spark, sf001):
    from .conftest import assert_matches_sql
    assert_matches_sql(fq.feature_split_label_counts(spark, sf001), sf001, fq.FEATURE_SPLIT_LABEL_COUNTS_SQL)
