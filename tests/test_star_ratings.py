import os

import pytest
from revlens.plans.feature_queries import prepare_star_rating_records

from .conftest import data_root, duck_rows

RATED = "SELECT review_id, star_rating, review_body FROM product_reviews WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL"


def split_sizes(rows):
    ratings = [r[1] for r in rows]
    m = min(map(ratings.count, set(ratings)))
    return {"train": m * 90 // 100, "validation": m * 95 // 100 - m * 90 // 100, "test": m - m * 95 // 100}, set(ratings)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_are_balanced_and_encoded(spark, tmp_path, folder):
    data_dir = os.path.join(data_root(), folder)
    _, delivered = duck_rows(data_dir, RATED)
    found = prepare_star_rating_records(spark, data_dir, output_dir=str(tmp_path / "records")).collect()
    sizes, ratings = split_sizes(delivered)
    for rating in ratings:
        splits = [r.split_type for r in found if r.star_rating == rating]
        assert {s: splits.count(s) for s in sizes} == sizes and len(splits) == sum(sizes.values())
    ids = [(r[0], r[1]) for r in delivered]
    kept = [(r.review_id, r.star_rating) for r in found]
    assert all(kept.count(k) <= ids.count(k) for k in set(kept))
    assert all(len(r.input_ids) == 64 and r.segment_ids == [0] * 64 for r in found)
    assert all(r.input_mask == sorted(r.input_mask, reverse=True) and len(r.input_mask) == 64 for r in found)
    assert {p.name for p in (tmp_path / "records").glob("split_type=*")} == {f"split_type={s}" for s, n in sizes.items() if n}


def test_ids_follow_the_text(spark, tmp_path):
    # Reviews made up for the test: repeated, empty, missing and long bodies, and ratings that don't exist.
    texts = ["", "fits well", "fits well", "word " * 500, None]
    rows = [(f"r{i}", stars, texts[i % 5]) for stars in (0, 2, 5, None) for i in range(40)]
    reviews = spark.createDataFrame(rows, "review_id string, star_rating int, review_body string")
    once = {}
    for n in (1, 7):
        reviews.repartition(n).write.parquet(str(tmp_path / f"{n}" / "product_reviews.parquet"))
        found = prepare_star_rating_records(spark, str(tmp_path / f"{n}"), output_dir=str(tmp_path / f"out{n}")).collect()
        once[n] = sorted(map(tuple, found))
    assert once[1] == once[7] and len(once[1]) == 64
    marks = {texts[int(r[0][1:]) % 5]: (tuple(r[3]), sum(r[4])) for r in once[1]}
    assert marks[""][1] == 2 and marks["word " * 500][1] == 64
    assert all(marks[texts[int(r[0][1:]) % 5]][0] == tuple(r[3]) for r in once[1])
