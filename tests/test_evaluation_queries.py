import json

import pytest

from revlens.plans import evaluation_queries as eq

from .conftest import assert_matches_sql

CASES = [
    (eq.logits_to_predictions, eq.LOGITS_TO_PREDICTIONS_SQL),
    (eq.accuracy_by_model, eq.ACCURACY_BY_MODEL_SQL),
    (eq.confusion_matrix, eq.CONFUSION_MATRIX_SQL),
    (eq.classification_report, eq.CLASSIFICATION_REPORT_SQL),
    (eq.cross_entropy_loss, eq.CROSS_ENTROPY_LOSS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_evaluation_query_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_gate_matches_and_report_reads_back(spark, odd):
    df = eq.evaluation_gate(spark, odd)
    from .conftest import duck_rows
    _, expected = duck_rows(odd, eq.EVALUATION_GATE_SQL)
    got = {r.model_version: (r.accuracy, r.passed, json.loads(r.report)["metrics"]["accuracy"]["value"])
           for r in df.collect()}
    assert set(got) == {e[0] for e in expected}
    for mv, acc, passed, _ in expected:
        assert got[mv][0] == pytest.approx(acc) if acc is not None else got[mv][0] is None
        assert got[mv][1] == passed
        assert got[mv][2] == got[mv][0]


def test_worked_example_and_ties(spark):
    from revlens.operators.evaluation import logits_to_predictions
    df = spark.createDataFrame([(1, [-1.9840, -0.9870, 2.8947]), (2, [1.0, 1.0, 0.0]),
                                (3, [1.0, None, 2.0]), (4, [1.0, 2.0]), (5, None)],
                               "id long, logits array<double>")
    rows = {r.id: r for r in logits_to_predictions(df, ["id"]).collect()}
    assert rows[1].predicted_label == 1 and rows[1].probability == pytest.approx(0.972552, abs=1e-6)
    assert rows[2].predicted_id == 0
    assert all(rows[i].predicted_id is None and rows[i].probability is None for i in (3, 4, 5))


def test_gate_edges(spark):
    from pyspark.sql import functions as F
    from revlens.operators.evaluation import accuracy_gate
    df = spark.createDataFrame([(0.33,), (0.3299,), (None,)], "a double")
    assert [r[0] for r in df.select(accuracy_gate(F.col("a"), 0.33)).collect()] == [True, False, False]


def test_asymmetric_confusion(spark):
    from pyspark.sql import functions as F
    from revlens.operators.evaluation import confusion_matrix
    # true -1 predicted 1 twice; true 1 predicted 1 once; class 0 never predicted.
    df = spark.createDataFrame([("m", -1, 1), ("m", -1, 1), ("m", 1, 1)], "k string, t int, p int")
    cells = {(r.true_label, r.predicted_label): r.n
             for r in confusion_matrix(df, ["k"], F.col("t"), F.col("p"), F.lit(True), [-1, 0, 1]).collect()}
    assert len(cells) == 9 and cells[(-1, 1)] == 2 and cells[(1, -1)] == 0 and sum(cells.values()) == 3
