import pytest
from pyspark.sql import functions as F

from revlens.plans import storage_queries as st

from .conftest import assert_matches_sql, duck_rows


def _ids(df):
    return sorted((r.review_id, r.landed_at) for r in df.select("review_id", "landed_at").collect())


def test_ingest_keeps_every_row(spark, odd, tmp_path):
    out = st.ingest_reviews_parquet(spark, odd, location=str(tmp_path / "t"))
    raw = spark.read.parquet(f"{odd}/product_reviews.parquet")
    assert out.count() == raw.count() and _ids(out) == _ids(raw)
    cats = sorted(r[0] for r in out.select("product_category").distinct().collect())
    assert cats == sorted(r[0] for r in raw.select("product_category").distinct().collect())
    assert out.columns[13:16] == ["year", "review_date", "product_category"]
    again = st.ingest_reviews_parquet(spark, odd, table=None, location=str(tmp_path / "t2"))
    assert again.count() == raw.count()


def test_existing_table_left_unchanged(spark, sf0001, odd, tmp_path):
    first = st.ingest_reviews_parquet(spark, sf0001, table="reviews_fixed", location=str(tmp_path / "a"))
    n = first.count()
    second = st.ingest_reviews_parquet(spark, odd, table="reviews_fixed", location=str(tmp_path / "b"))
    assert second.count() == n


def test_latest_versions(spark, odd, tmp_path):
    path = str(tmp_path / "cur")
    out = st.latest_review_versions(spark, odd, path=path)
    _, exp = duck_rows(odd, "SELECT review_id, max(landed_at) FROM product_reviews GROUP BY review_id")
    got = {r.review_id: r.landed_at for r in out.collect()}
    assert len(got) == out.count() == len(exp)
    assert {k: v.replace(tzinfo=None) for k, v in got.items()} == {k: v.replace(tzinfo=None) for k, v in exp}
    before = sorted(map(tuple, out.collect()), key=str)
    # Merging the same rows again changes nothing.
    again = st.latest_review_versions(spark, odd, path=path)
    assert sorted(map(tuple, again.collect()), key=str) == before


def test_older_version_never_replaces(spark, tmp_path):
    from revlens.operators.versions import upsert_latest
    path = str(tmp_path / "v")
    new = spark.createDataFrame([("r1", 2, "new")], "id string, v int, body string")
    old = spark.createDataFrame([("r1", 1, "old"), ("r2", 1, "x")], "id string, v int, body string")
    upsert_latest(spark, new, path, "id", "v", buckets=4)
    rows = {r.id: r.body for r in upsert_latest(spark, old, path, "id", "v", buckets=4).collect()}
    assert rows == {"r1": "new", "r2": "x"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_source_files(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(st.reviews_by_source_file(spark, data_dir), data_dir, st.REVIEWS_BY_SOURCE_FILE_SQL)


def test_glob():
    import re
    rx = st.glob_to_regex("reviews/US/*.tsv.gz")
    assert re.match(rx.replace("\\z", "$"), "reviews/US/2015-01.tsv.gz")
    assert not re.match(rx.replace("\\z", "$"), "reviews/US/a/b.tsv.gz")
    assert not re.match(rx.replace("\\z", "$"), "reviews/us/a.tsv.gz")


def test_clustered_and_unload(spark, odd, tmp_path):
    stored = st.write_clustered_reviews(spark, odd, root=str(tmp_path / "c"))
    assert_matches_sql(stored, odd, st.WRITE_CLUSTERED_REVIEWS_SQL)
    rejects = spark.read.parquet(str(tmp_path / "c" / "rejects"))
    assert stored.count() + rejects.count() == spark.read.parquet(f"{odd}/product_reviews.parquet").count()
    assert rejects.where(F.col("failed_column").isNull()).count() == 0
    unloaded = st.unload_reviews_parquet(spark, odd, root=str(tmp_path / "u"))
    assert_matches_sql(unloaded, odd, st.UNLOAD_REVIEWS_PARQUET_SQL)


def test_compression_report(spark, sf0001, tmp_path):
    rows = st.compression_report(spark, sf0001, root=str(tmp_path / "z")).collect()
    codecs = {r.codec for r in rows}
    assert {"uncompressed", "zstd", "snappy"} <= codecs
    body = {r.codec: r for r in rows if r.column_name == "review_body"}
    assert body["uncompressed"].saving == pytest.approx(0.0)
    assert body["zstd"].stored_bytes < body["uncompressed"].stored_bytes


def test_refresh_adds_landing_columns(spark, sf0001):
    rows = {r.column_name: r.change for r in st.refresh_review_table(spark, sf0001).collect()}
    assert rows["source_file"] == "added" and rows["landed_at"] == "added" and rows["review_id"] == "unchanged"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_sql(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    out = st.ingest_reviews_parquet(spark, data_dir, location=str(tmp_path / "t"))
    assert_matches_sql(out, data_dir, st.INGEST_REVIEWS_PARQUET_SQL)
