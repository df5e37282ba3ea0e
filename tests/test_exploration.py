import pytest

from revlens.plans import exploration
from revlens.plans import review_queries as rq

from .conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_saved_results_match_the_reference_statements(spark, request, which):
    data_dir = request.getfixturevalue(which)
    for _ in range(2 if which == "odd" else 1):
        sizes = dict(map(tuple, exploration.save_exploration_results(spark, data_dir).collect()))
    assert len(sizes) == 14
    for name, n_rows in sizes.items():
        saved = spark.table(f"{exploration.DATABASE}.{name}")
        assert saved.count() == n_rows
        assert_matches_sql(saved, data_dir, getattr(rq, f"{name.upper()}_SQL"))
    assert spark.catalog.currentDatabase() == "default"
