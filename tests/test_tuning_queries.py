import pytest

from revlens.plans import tuning_queries as tq

from .conftest import assert_matches_sql

CASES = [
    (tq.training_log_metrics, tq.TRAINING_LOG_METRICS_SQL),
    (tq.final_objective_from_logs, tq.FINAL_OBJECTIVE_FROM_LOGS_SQL),
    (tq.best_trial, tq.BEST_TRIAL_SQL),
    (tq.metric_history_before, tq.METRIC_HISTORY_BEFORE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tuning_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_log_line_example(spark):
    from revlens.operators.logs import extract_log_metrics
    df = spark.createDataFrame(
        [("j", 1, "[step: 100] val_loss: 0.55 - val_acc: 74.64%"),
         ("j", 2, "val_loss: nan - val_acc: --"), ("j", 3, "VAL_LOSS: 0.1"), ("j", 4, "val_loss:  0.2"),
         ("j", 5, "val_loss: 1.2.3 - val_acc: 50.0%")],
        "job_name string, event_ts int, message string")
    got = sorted((r.event_ts, r.metric_name, r.value) for r in extract_log_metrics(df).collect())
    assert got == [(1, "validation:accuracy", 74.64), (1, "validation:loss", 0.55), (5, "validation:accuracy", 50.0)]


def test_best_trial_tie_and_all_null(spark):
    from revlens.operators.logs import best_per_group
    df = spark.createDataFrame([("a", "a-2", 0.5), ("a", "a-1", 0.5), ("a", "a-3", None), ("b", "b-1", None)],
                               "g string, t string, v double")
    rows = best_per_group(df, "g", "v", "t", ["g", "t", "v"]).collect()
    assert [(r.g, r.t, r.v) for r in rows] == [("a", "a-1", 0.5)]
