import os

import pyarrow.compute as pc
import pytest

from revlens.llm.storage import discard, filter_slot, likely_among, stored, temporary_tables


def place_of(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_tables_last_as_long_as_they_are_needed(spark):
    with temporary_tables(spark):
        with temporary_tables(spark):
            inner = place_of(stored(spark.range(3), "inner"))
            kept = stored(spark.range(4), "kept", keep=True)
        assert not os.path.exists(inner) and kept.count() == 4
        last = stored(kept, "last", keep=True)
    assert not os.path.exists(place_of(last).replace("last", "kept")) and last.count() == 4
    place = place_of(last)
    discard(last)
    assert not os.path.exists(place)


def test_an_error_leaves_no_tables_and_other_files_stay(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "own"))
    discard(spark.read.parquet(str(tmp_path / "own")))
    assert spark.read.parquet(str(tmp_path / "own")).count() == 2
    with pytest.raises(KeyError), temporary_tables(spark):
        place = place_of(stored(spark.range(3), "inner"))
        raise KeyError
    assert not os.path.exists(place)


def test_filter_passes_all_wanted_rows_and_hardly_any_others(spark):
    rows = spark.range(100_000).selectExpr("if(id = 0, null, cast(id as string)) as name", "id % 50 = 0 as wanted")
    slots = rows.select("wanted", filter_slot("name").alias("slot")).toArrow()
    wanted, slots = (slots.column(i).combine_chunks() for i in (0, 1))
    found = likely_among(rows.where("wanted"), "name")(slots)
    assert pc.and_(found, wanted).true_count == 2000 and found.true_count < 2100
    assert likely_among(rows.limit(0), "name")(slots).true_count == 0
