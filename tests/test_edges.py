"""Edge cases on small tables written by the tests themselves (all rows are made up)."""

import datetime

import pytest
from pyspark.sql import functions as F

from revlens.plans import evaluation_queries as eq
from revlens.plans import review_queries as rq
from revlens.plans import sentiment_queries as sq

REVIEW_DDL = ("marketplace string, customer_id string, review_id string, product_id string, product_parent string, "
              "product_title string, product_category string, star_rating int, helpful_votes int, total_votes int, "
              "vine string, verified_purchase string, review_headline string, review_body string, "
              "review_date string, source_file string, landed_at timestamp")
LANDED = datetime.datetime(2016, 1, 1, tzinfo=datetime.timezone.utc)


def _review(i, customer, category="Books", rating=5, helpful=0, title="t", body="b", date="2015-01-02"):
    return ("US", customer, f"R{i:013d}", "B000000001", "1", title, category, rating, helpful, helpful,
            "N", "Y", "h", body, date, "reviews/US/2015-01.tsv.gz", LANDED)


def _write(spark, folder, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_prolific_customer_threshold(spark, tmp_path):
    rows, i = [], 0
    for customer, n in (("c99", 99), ("c100", 100), ("c101", 101)):
        for _ in range(n):
            rows.append(_review(i, customer, helpful=1 if customer == "c100" else 2))
            i += 1
    d = _write(spark, tmp_path, "product_reviews", rows, REVIEW_DDL)
    got = [(r.customer_id, r.n_reviews, r.avg_helpful) for r in rq.most_helpful_customers(spark, d).collect()]
    assert got == [("c101", 101, 2.0), ("c100", 100, 1.0)]


def test_ties_at_the_limit_and_odd_bodies(spark, tmp_path):
    rows = [_review(i, f"c{i % 7}", title=f"t{i % 3}", helpful=5) for i in range(42)]
    rows += [_review(100, "x", body=None, helpful=9), _review(101, "y", body="", helpful=9),
             _review(102, "z", body="  two  spaces ", helpful=1)]
    d = _write(spark, tmp_path, "product_reviews", rows, REVIEW_DDL)
    top = rq.repeat_reviewers(spark, d).collect()
    assert len(top) == 5 and [r.customer_id for r in top] == sorted(r.customer_id for r in top)
    helpful = rq.most_helpful_reviews(spark, d, k=3).collect()
    assert [(r.review_len, r.body) for r in helpful[:2]] == [(None, None), (0, "")]
    words = {r.review_id: r.n_words for r in rq.review_word_counts(spark, d).collect()}
    assert words["R0000000000100"] is None and words["R0000000000101"] == 1 and words["R0000000000102"] == 6


CLOTHING_DDL = ("row_index bigint, clothing_id int, age int, title string, review_text string, rating int, "
                "recommended_ind int, positive_feedback_count int, division_name string, department_name string, "
                "class_name string")


def test_category_missing_a_sentiment(spark, tmp_path):
    rows = [(i, 1, 30, "t", "nice", 5 if i % 2 else 4, 1, 0, "d", "d", "Tops") for i in range(12)]
    rows += [(100 + i, 1, 30, "t", "meh", (1, 3, 5)[i % 3], 1, 0, "d", "d", "Pants") for i in range(12)]
    rows += [(200, 1, 30, "t", "x", 5, 1, 0, "d", "d", "Tiny")]
    d = _write(spark, tmp_path, "clothing_reviews", rows, CLOTHING_DDL)
    share = {r.product_category: r for r in sq.sentiment_share_by_category(spark, d).collect()}
    assert set(share) == {"Tops", "Pants"}
    assert (share["Tops"].pct_positive, share["Tops"].pct_neutral, share["Tops"].pct_negative) == (100.0, 0.0, 0.0)
    assert share["Pants"].pct_negative == pytest.approx(100 / 3)


LOGITS_DDL = ("record_id bigint, model_version string, split_type string, label_id int, logits array<double>, "
              "scored_at timestamp")


def test_class_never_predicted_and_invalid_rows(spark, tmp_path):
    rows = [(1, "m", "test", 0, [3.0, 0.0, 1.0], LANDED), (2, "m", "test", 1, [3.0, 0.0, 1.0], LANDED),
            (3, "m", "test", 2, [0.0, 0.0, 5.0], LANDED), (4, "m", "test", None, [0.0, 0.0, 5.0], LANDED),
            (5, "m", "test", 2, [1.0, None, 2.0], LANDED), (6, "m", "test", 2, [1.0, 2.0], LANDED),
            (7, "empty", "test", 3, [1.0, 2.0, 3.0], LANDED)]
    d = _write(spark, tmp_path, "model_logits", rows, LOGITS_DDL)
    rep = {(r.model_version, r.class_name): r for r in eq.classification_report(spark, d).collect()}
    neutral = rep[("m", "0")]
    assert (neutral.precision, neutral.recall, neutral.f1, neutral.support) == (0.0, 0.0, 0.0, 1)
    assert rep[("m", "-1")].precision == 0.5 and rep[("m", "-1")].recall == 1.0
    assert rep[("m", "macro avg")].support == 3 and rep[("empty", "weighted avg")].precision == 0.0
    acc = {r.model_version: (r.n_scored, r.accuracy) for r in eq.accuracy_by_model(spark, d).collect()}
    assert acc == {"m": (3, pytest.approx(2 / 3)), "empty": (0, None)}
    gate = {r.model_version: (r.passed, r.report) for r in eq.evaluation_gate(spark, d).collect()}
    assert gate["empty"] == (False, '{"metrics":{"accuracy":{"value":null}}}')
    cells = eq.confusion_matrix(spark, d).where(F.col("model_version") == "empty").collect()
    assert len(cells) == 9 and sum(r.n for r in cells) == 0
