import pytest

from revlens.plans import quality_queries as qq

from .conftest import assert_matches_sql, duck_rows


@pytest.mark.parametrize("query,sql", [(qq.review_quality_checks, qq.REVIEW_QUALITY_CHECKS_SQL),
                                       (qq.profile_reviews, qq.PROFILE_REVIEWS_SQL)],
                         ids=["checks", "profile"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_metrics_match_and_are_stored(spark, odd, tmp_path):
    hist = str(tmp_path / "history")
    got = {(r.entity, r.instance, r.name): r.value
           for r in qq.review_quality_metrics(spark, odd, history_dir=hist, result_key_ms=1500000000000).collect()}
    _, exp = duck_rows(odd, """
      SELECT count(*)::DOUBLE, count(review_id) / count(*), count(DISTINCT review_id)::DOUBLE, avg(star_rating),
             count_if(star_rating >= 4) / count(*), corr(total_votes, star_rating), corr(total_votes, helpful_votes)
      FROM product_reviews""")
    n, comp, distinct, mean, top, c1, c2 = exp[0]
    assert got[("Dataset", "*", "Size")] == n
    assert got[("Column", "review_id", "Completeness")] == pytest.approx(comp)
    assert abs(got[("Column", "review_id", "ApproxCountDistinct")] - distinct) <= 0.05 * distinct
    assert got[("Column", "star_rating", "Mean")] == pytest.approx(mean)
    assert got[("Column", "top star_rating", "Compliance")] == pytest.approx(top)
    assert got[("Multicolumn", "total_votes,star_rating", "Correlation")] == pytest.approx(c1)
    assert got[("Multicolumn", "total_votes,helpful_votes", "Correlation")] == pytest.approx(c2)
    # A retried run under the same key replaces, never duplicates, its metrics.
    qq.review_quality_metrics(spark, odd, history_dir=hist, result_key_ms=1500000000000)
    assert spark.read.parquet(hist).count() == 7


def test_edge_metrics(spark):
    from revlens.operators import quality as dq
    empty = spark.createDataFrame([], "a int, b int")
    vals = {r.name: r.value for r in dq.analyze(empty, [dq.size(), dq.completeness("a"), dq.mean("a"),
                                                        dq.correlation("a", "b")]).collect()}
    assert vals == {"Size": 0.0, "Completeness": None, "Mean": None, "Correlation": None}
    const = spark.createDataFrame([(1, 1), (1, 2), (None, 3)], "a int, b int")
    assert dq.analyze(const, [dq.correlation("a", "b")]).first().value is None
    status = dq.verify(empty, [dq.Check("c", "Warning").is_complete("a")]).first()
    assert status.status == "Failure" and status.check_status == "Warning"


def test_profile_tells_long_texts_apart(spark):
    from revlens.operators import quality as dq
    texts = ["", "a", "x" * 31, "x" * 32, "x" * 5000, "x" * 4999 + "y", "x" * 5000, None]
    row = dq.profile(spark.createDataFrame([(t,) for t in texts], "t string")).first()
    assert (row.n_rows, row.n_nulls, row.n_distinct) == (8, 1, 6)


def test_metrics_beside_their_last_values(spark, odd, tmp_path):
    path = str(tmp_path / "history")
    _, last = duck_rows(odd, qq.LAST_METRICS_SQL)
    last = {r[:3]: r[3:] for r in last}

    def check(run_key, earlier):
        rows = qq.compare_quality_with_history(spark, odd, run_key=run_key, history_dir=path).collect()
        assert len(rows) == 7
        for r in rows:
            key, value = earlier.get((r.entity, r.instance, r.name), (None, None))
            assert (r.previous_key, r.previous_value) == (key, pytest.approx(value) if value is not None else None)
            assert r.ratio == (pytest.approx(r.value / value) if value and r.value is not None else None)
        return {(r.entity, r.instance, r.name): (run_key, r.value) for r in rows}
    first = check(1546300800000, last)
    assert any(v[1] for v in last.values())
    stored = spark.read.parquet(path).count()
    assert check(1546300800000, last).keys() == first.keys()
    assert spark.read.parquet(path).count() == stored
    check(1546300800001, first)


def test_profile_groups_values_as_narrow_rows(spark):
    from datetime import datetime
    from revlens.operators import quality as dq
    rows = [(0.0, datetime(2020, 1, 1), ["a", "b"], b"x"), (-0.0, datetime(2020, 1, 2), ["a, b"], b"x" * 40), (float("nan"), None, None, None),
            (float("nan"), None, ["a", "b"], b"x" * 40)]
    found = dq.profile(spark.createDataFrame(rows, "d double, t timestamp, a array<string>, b binary"))
    assert {r.column_name: (r.n_rows, r.n_nulls, r.n_distinct) for r in found.collect()} == {"d": (4, 0, 2), "t": (4, 2, 2), "a": (4, 1, 2), "b": (4, 1, 2)}
    # Rows expanded to all columns would make the memory of a task grow with the number of columns.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
