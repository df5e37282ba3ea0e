"""Values that look like markers, numbers or nothing must come through every job unchanged."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from revlens.functions.requests import first_feature
from revlens.operators.sampling import dense_ids
from revlens.operators.versions import upsert_latest
from revlens.plans.review_queries import REVIEW_VOTES_BY_MARKETPLACE_SQL, review_votes_by_marketplace
from revlens.plans.sentiment_queries import clean_clothing_reviews
from revlens.plans.storage_queries import (BROKEN_CONSTRAINTS, LOAD_REVIEW_TEXT_FILES_SQL, PUBLISH_VALID_REVIEWS_SQL,
                                           RAW_TABLE_DDL, ingest_reviews_parquet, load_review_text_files,
                                           publish_valid_reviews, unload_reviews_parquet)
from revlens.sources.schemas import CLOTHING_DDL
from revlens.sources.text_files import read_delimited, write_delimited
from revlens.streaming.ingest import stream_ingest_reviews
from tests.conftest import assert_matches_sql

TEXTS = ["\\N", "\\\\N", "\\", "", None, " a ", 'say "hi"', "tab\there", "two\nlines\r\n", "\\e", "\\t", "é ", "# no comment"]


def reviews_with(spark, categories):
    rows = [("US", str(i), f"r{i}", "p", "pp", "title", categories[i % len(categories)], 5, i, None, "N", "Y", TEXTS[-i % len(TEXTS)],
             TEXTS[i % len(TEXTS)], "2015-01-02", "f", datetime(2015, 1, 3)) for i in range(26)]
    return spark.createDataFrame(rows, RAW_TABLE_DDL)


@pytest.mark.parametrize("parts", [1, 4])
@pytest.mark.parametrize("categories", [["01", "2"], ["", "Books", "1e3"]])
def test_categories_and_texts_survive(spark, tmp_path, parts, categories):
    reviews = reviews_with(spark, categories)
    path = tmp_path / "product_reviews.parquet"
    reviews.repartition(parts).write.parquet(str(path))
    expected = sorted((r.review_id, r.product_category, r.review_body) for r in reviews.collect())
    for result in (stream_ingest_reviews(spark, str(tmp_path), max_files_per_trigger=1), ingest_reviews_parquet(spark, str(tmp_path)),
                   load_review_text_files(spark, str(tmp_path))):
        assert sorted((r.review_id, r.product_category, r.review_body) for r in result.collect()) == expected
    assert {r.product_category for r in unload_reviews_parquet(spark, str(tmp_path)).collect()} == set(categories)


def test_delimited_text_keeps_the_null_marker(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, body string")
    write_delimited(df, str(tmp_path / "out"))
    assert sorted(read_delimited(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())


def test_published_sentiment_keeps_the_null_marker(spark, tmp_path):
    rows = [(i, 1, 30, "t", "\\N", 5, 1, 0, "d", "d", "Dresses") for i in range(20)]
    spark.createDataFrame(rows, CLOTHING_DDL).write.parquet(str(tmp_path / "clothing_reviews.parquet"))
    assert {r.review_body for r in clean_clothing_reviews(spark, str(tmp_path)).collect()} == {"\\N"}


def test_payload_with_text_after_it_is_unusable(spark):
    payloads = ['{"features": ["x"]}', ' {"features": ["x", 1]} \n', '{"features": ["x"]} trailing', '{"features": ["x"]}, {"a": 1}',
                '{"features": ["x"]}{}', '{"features": ["x"]}]', '[{"features": ["x"]}]', "", None, '{"features": [1]}', '{"features": ["x"]},"end"']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    found = {r.i: r.text for r in df.select("i", first_feature("payload").alias("text")).collect()}
    assert [i for i, text in found.items() if text == "x"] == [0, 1] and set(found.values()) == {"x", None}


def test_ids_of_no_rows(spark):
    assert dense_ids(spark.createDataFrame([], "k long"), "k").collect() == []
    assert [r.row_id for r in dense_ids(spark.createDataFrame([(5,)], "k long"), "k").collect()] == [0]


def test_upsert_keeps_stored_rows_when_they_cannot_be_read(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "x")], "id string, version int, text string")
    upsert_latest(spark, rows, str(tmp_path / "t"), "id", "version")
    before = sorted(p.name for p in (tmp_path / "t").rglob("*.parquet"))
    with pytest.raises(AnalysisException):
        upsert_latest(spark, rows.withColumnRenamed("text", "other"), str(tmp_path / "t"), "id", "version")
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        upsert_latest(spark, rows, str(tmp_path / "empty"), "id", "version")
    assert sorted(p.name for p in (tmp_path / "t").rglob("*.parquet")) == before


def test_new_review_jobs_match_sql(spark, odd, tmp_path):
    assert_matches_sql(review_votes_by_marketplace(spark, odd), odd, REVIEW_VOTES_BY_MARKETPLACE_SQL)
    assert_matches_sql(load_review_text_files(spark, odd), odd, LOAD_REVIEW_TEXT_FILES_SQL)
    assert_matches_sql(publish_valid_reviews(spark, odd, str(tmp_path)), odd, PUBLISH_VALID_REVIEWS_SQL)
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rejected.where(F.size("broken_constraints") == 0).isEmpty()
    assert {r[0] for r in rejected.select(F.explode("broken_constraints")).collect()} <= set(BROKEN_CONSTRAINTS)
    total = spark.read.parquet(f"{odd}/product_reviews.parquet").count()
    assert rejected.count() + spark.read.parquet(str(tmp_path / "published")).count() == total
