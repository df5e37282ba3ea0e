import gzip
import os

from pyspark.sql import functions as F

from revlens.operators.clean import stringify, tag_rows, union_all
from revlens.sources import catalog
from revlens.sources.schemas import RAW_REVIEW_SCHEMA
from revlens.sources.text_files import (read_delimited, scan_csv, scan_matching_files, scan_tsv, write_delimited,
                                        write_lines, write_splits)

HEADER = "\t".join(f.name for f in RAW_REVIEW_SCHEMA.fields)


def _line(review_id, rating, body):
    return "\t".join(["US", "1", review_id, "B1", "9", "t", "Books", rating, "0", "0", "N", "Y", "h", body,
                      "2015-01-02"])


def test_tsv_several_gzip_files(spark, tmp_path):
    folder = tmp_path / "tsv"
    folder.mkdir()
    # Made-up review lines: an unmatched quote, outer spaces and a bad integer.
    files = {"a.tsv.gz": [_line("R1", "5", 'he said "great'), _line("R2", "x", "  padded  ")],
             "b.tsv.gz": [_line("R3", "3", "plain")]}
    for name, lines in files.items():
        with gzip.open(folder / name, "wt") as fh:
            fh.write(HEADER + "\n" + "\n".join(lines) + "\n")
    df = scan_tsv(spark, str(folder), RAW_REVIEW_SCHEMA, with_file_name=True)
    rows = {r.review_id: r for r in df.collect()}
    assert set(rows) == {"R1", "R2", "R3"}
    assert rows["R1"].review_body == 'he said "great'
    assert rows["R2"].star_rating is None and rows["R2"].review_body == "  padded  "
    assert rows["R3"].source_file.endswith("b.tsv.gz")


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up awkward text: quoted newline, doubled quotes, outer spaces, empty and null.
    rows = [(1, 'line one\\nline "two"'.replace("\\\\n", "\\n"), "a"), (2, "  spaced  ", "b"), (3, "", "c"),
            (4, None, "d"), (5, "comma, inside", "e")]
    df = spark.createDataFrame(rows, "id int, body string, cat string")
    out = str(tmp_path / "csv")
    write_delimited(df, out)
    back = read_delimited(spark, out, "id int, body string, cat string")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    indexed = scan_csv(spark, out, index_col="row")
    assert indexed.count() == len(rows)


def test_csv_null_tokens(spark, tmp_path):
    path = tmp_path / "na.csv"
    path.write_text(",Title,Rating\n0,NA,5\n1,ok,4\n")
    df = scan_csv(spark, str(path), index_col="row", null_values=["NA"])
    assert {r.Title for r in df.collect()} == {None, "ok"}
    assert "row" in df.columns


def test_matching_files(spark, tmp_path):
    for sub, name in [("US", "a.parquet"), ("US", "b.txt"), ("UK", "c.parquet")]:
        os.makedirs(tmp_path / "in" / sub, exist_ok=True)
        if name.endswith(".parquet"):
            spark.createDataFrame([(sub,)], "m string").toPandas().to_parquet(tmp_path / "in" / sub / name)
        else:
            (tmp_path / "in" / sub / name).write_text("x")
    df = scan_matching_files(spark, str(tmp_path / "in"), "*.parquet")
    assert sorted(r.m for r in df.collect()) == ["UK", "US"]
    assert all(r.source_file.endswith(".parquet") for r in df.collect())


def test_splits_and_lines(spark, tmp_path):
    df = spark.createDataFrame([(1, "train", "__label__1 good"), (2, "test", "__label__-1 bad")],
                               "id int, split_type string, line string")
    write_splits(df, str(tmp_path / "s"))
    assert sorted(os.listdir(tmp_path / "s"))[-2:] == ["split_type=test", "split_type=train"]
    write_lines(df, "line", str(tmp_path / "l"), partition_by=["split_type"])
    text = spark.read.text(str(tmp_path / "l" / "split_type=train")).collect()
    assert [r.value for r in text] == ["__label__1 good"]


def test_catalog_round_trip(spark, tmp_path):
    names = catalog.create_database(spark, "revlens_catalog_test")
    assert "revlens_catalog_test" in names
    df = spark.createDataFrame([(1, "Books"), (2, "books ")], "id int, product_category string")
    t = catalog.convert_to_parquet(spark, df, "revlens_catalog_test.parts", str(tmp_path / "p"), ["product_category"])
    assert sorted(r.product_category for r in t.collect()) == ["Books", "books "]
    again = catalog.convert_to_parquet(spark, df.limit(1), "revlens_catalog_test.parts", str(tmp_path / "q"),
                                       ["product_category"])
    assert again.count() == 2
    assert catalog.run_sql(spark, "SELECT count(*) AS n FROM parts", "revlens_catalog_test").first().n == 2
    spark.catalog.setCurrentDatabase("default")


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, [1, 2], "x")], "n int, ids array<int>, s string")
    out = stringify(tag_rows(df, split_type="train")).first()
    assert out.n == 1 and out.ids == "[1, 2]" and out.split_type == "train"
    assert union_all(df, df).count() == 2
    from revlens.operators.evaluation import accuracy_report, report_accuracy
    r = spark.createDataFrame([(0.5,), (None,)], "a double").select(report_accuracy(accuracy_report(F.col("a"))))
    assert [x[0] for x in r.collect()] == [0.5, None]


def test_output_root_setting(spark, tmp_path):
    from revlens.session import OUTPUT_DIR_CONF, output_root, run_dir
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    try:
        assert output_root(spark) == str(tmp_path / "out")
        assert run_dir(spark, "job").startswith(str(tmp_path / "out") + "/job/")
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert output_root(spark).endswith("/revlens")


def test_failfast_and_table_replacement(spark, tmp_path):
    import pytest
    folder = tmp_path / "bad"
    folder.mkdir()
    # A made-up line whose rating is not a number.
    (folder / "a.tsv").write_text(HEADER + "\n" + _line("R9", "five", "body") + "\n")
    assert scan_tsv(spark, str(folder), RAW_REVIEW_SCHEMA).first().star_rating is None
    with pytest.raises(Exception):
        scan_tsv(spark, str(folder), RAW_REVIEW_SCHEMA, mode="FAILFAST").collect()
    spark.sql("CREATE DATABASE IF NOT EXISTS revlens_replace_test")
    spark.createDataFrame([(1,)], "a int").write.saveAsTable("revlens_replace_test.managed")
    with pytest.raises(ValueError):
        catalog.register_table(spark, "revlens_replace_test.managed", str(folder), "a int", mode="overwrite")
    spark.sql("DROP TABLE revlens_replace_test.managed")
