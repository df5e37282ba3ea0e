import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from revlens.plans.storage_queries import load_clothing_csv, rows_per_file
from revlens.sources import warehouse
from revlens.sources.catalog import refresh_table
from revlens.sources.text_files import infer_types, read_tsv_by_name, scan_csv, write_tsv
from revlens.sources.warehouse import bucket_count, write_clustered
from revlens.streaming.ingest import start_text_ingest

# Made up for the test: texts that careless readers and writers change.
AWKWARD = [None, "", " ", "NA", "007", "\\N", "\\e", '"', '""', 'a "b", c\\', "x\r\ny\nz\rw", " x ", "a\tb", "\\t", "é😀"]


def test_types_keep_every_value(spark):
    rows = [("1", "007", "1.5", "true", "2015-01-02", "5000000000", None, "x"), (None, "8", "-2.0", "false", "2016-02-29", "1", None, "1")]
    df = infer_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string, `h.i` string"))
    assert [kind for _, kind in df.dtypes] == ["int", "string", "double", "boolean", "date", "bigint", "string", "string"]
    assert [r.b for r in df.collect()] == ["007", "8"]
    assert infer_types(spark.createDataFrame([], "a string")).dtypes == [("a", "string")]


def csv_of(texts):
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for t in texts]
    return ",Clothing ID,Age,Title,Review Text,Rating,Recommended IND,Positive Feedback Count,Division Name,Department Name,Class Name\n" + \
        "".join(f'{i},7,,{t},"some, text",5,1,0,"A","B","C"\n' for i, t in enumerate(quoted))


def test_clothing_csv_keeps_texts_and_finds_numbers(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text(csv_of(AWKWARD), newline="")
    rows = {r.row_index: r for r in load_clothing_csv(spark, str(tmp_path)).collect()}
    assert [rows[i].title for i in range(len(AWKWARD))] == AWKWARD
    assert rows[0].clothing_id == 7 and rows[0].age is None and rows[0].review_text == "some, text"
    (tmp_path / "more.csv").write_text(csv_of(["x"]).replace(",7,", ",seven,"))
    with pytest.raises(ValueError, match="clothing_id"):
        load_clothing_csv(spark, str(tmp_path))
    assert scan_csv(spark, str(tmp_path / "reviews.csv"), null_values=["NA", " "]).where("Title is null").count() == 3


def test_old_and_new_headers_make_one_table(spark, tmp_path):
    old = spark.createDataFrame([("r1", "Y", 3), ("r2", None, 4)], "review_id string, vine string, stars int")
    new = spark.createDataFrame([("\\e", 7, "r3")], "note string, seen int, review_id string")
    write_tsv(old.repartition(2), str(tmp_path / "in" / "2014"))
    write_tsv(new, str(tmp_path / "in" / "2015"))
    (tmp_path / "in" / "readme.txt").write_text("other\tthings\n")
    schema = StructType.fromDDL("review_id string, stars int, country string")
    df = read_tsv_by_name(spark, str(tmp_path / "in"), schema)
    assert df.dtypes == [("review_id", "string"), ("stars", "int"), ("country", "string"), ("vine", "string"), ("note", "string"), ("seen", "int")]
    assert sorted(df.collect()) == [("r1", 3, None, "Y", None, None), ("r2", 4, None, None, None, None), ("r3", None, None, None, "\\e", 7)]

    spark.sql("CREATE DATABASE IF NOT EXISTS revlens_headers_test")
    name = f"revlens_headers_test.t{os.getpid()}"
    spark.sql(f"CREATE TABLE {name} (review_id string, stars int, country string) USING parquet LOCATION '{tmp_path / 'table'}'")
    changes = {r.column_name: (r.data_type, r.change) for r in refresh_table(spark, name, str(tmp_path / "in"), fmt="tsv").collect()}
    assert changes == {"review_id": ("string", "unchanged"), "stars": ("int", "unchanged"), "country": ("string", "removed"),
                       "vine": ("string", "added"), "note": ("string", "added"), "seen": ("int", "added")}
    assert spark.table(name).columns == ["review_id", "stars", "country", "vine", "note", "seen"]


def test_removed_column_is_reported_for_parquet(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "a int, c int").write.parquet(str(tmp_path / "files"))
    spark.sql("CREATE DATABASE IF NOT EXISTS revlens_headers_test")
    name = f"revlens_headers_test.p{os.getpid()}"
    spark.sql(f"CREATE TABLE {name} (a int, b int) USING parquet LOCATION '{tmp_path / 'table'}'")
    assert {r.column_name: r.change for r in refresh_table(spark, name, str(tmp_path / "files")).collect()} == {"a": "unchanged", "b": "removed", "c": "added"}


def test_only_matching_files_are_counted(spark, odd, tmp_path):
    reviews = spark.read.parquet(f"{odd}/product_reviews.parquet").drop("source_file", "landed_at")
    for place, rows in (("US/a", reviews.where("star_rating = 1")), ("UK", reviews.where("star_rating = 5"))):
        write_tsv(rows.coalesce(1), str(tmp_path / place))
    (tmp_path / "UK" / "notes.tsv").write_text("x\n")
    counts = {r.source_file.split("/")[-2]: r.n_rows for r in rows_per_file(spark, str(tmp_path)).collect()}
    assert counts == {"a": reviews.where("star_rating = 1").count(), "UK": reviews.where("star_rating = 5").count()}


def test_text_stream_survives_restarts(spark, tmp_path):
    schema = StructType.fromDDL("review_id string, body string, stars int")
    rows = [(f"r{i}", t, i % 5 or None) for i, t in enumerate(AWKWARD * 2)] + [("twice", "same", 1)] * 2
    place = [str(tmp_path / x) for x in ("in", "out", "checkpoint")]
    for k in range(3):
        write_tsv(spark.createDataFrame(rows[k::3], schema).repartition(3), place[0], mode="append")
        (tmp_path / "in" / f"other-{k}.tsv").write_text("review_id\tbody\tstars\nno\tno\t1\n")
        for _ in range(2):  # the second start finds nothing new
            start_text_ingest(spark, *place, schema, max_files_per_trigger=2).awaitTermination()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, spark.read.parquet(place[1]).collect()), key=key) == sorted(rows, key=key)

    with gzip.open(tmp_path / "in" / "broken.tsv.gz", "wt") as file:
        file.write("review_id\tbody\tstars\nr\tb\tmany\n")
    with pytest.raises(Exception, match="broken.tsv.gz"):
        start_text_ingest(spark, *place, schema).awaitTermination()
    assert spark.read.parquet(place[1]).count() == len(rows)


def test_clustered_table_has_buckets_order_and_codec(spark, tmp_path, monkeypatch):
    df = spark.range(3000).selectExpr("cast(id % 700 as string) as product_id", "cast(id % 13 as string) as category", "repeat('x', 50) as body")
    assert bucket_count(df) == 8
    monkeypatch.setattr(warehouse, "BUCKET_BYTES", 15_000)
    assert bucket_count(df) == 32
    spark.sql("CREATE DATABASE IF NOT EXISTS revlens_buckets_test")
    name = f"revlens_buckets_test.t{os.getpid()}"
    table = write_clustered(df, name, str(tmp_path / "t"), {"category": 1}, "product_id", "category")
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert facts["Num Buckets"] == "32" and facts["Bucket Columns"] == "[`product_id`]" and facts["Sort Columns"] == "[`category`]"
    assert "Exchange" not in table.groupBy("product_id").count()._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    files = [tmp_path / "t" / f for f in os.listdir(tmp_path / "t") if f.startswith("part")]
    buckets = {}
    for file in files:
        data = pq.ParquetFile(file)
        assert data.metadata.row_group(0).column(0).compression == "ZSTD"
        rows = data.read()
        assert rows["category"].to_pylist() == sorted(rows["category"].to_pylist())
        for product in set(rows["product_id"].to_pylist()):
            assert buckets.setdefault(product, file) == file  # each product lies in one bucket
    assert 16 < len(files) <= 32
