import json
import os
import threading

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml import Pipeline
from revlens.operators.tuning import Setting, best_trial, draw_trials, random_search


def test_parallel_trials_equal_those_run_one_by_one(spark):
    df = spark.createDataFrame([(i % 7 * 1.0, i % 3 * 1.0, float(i % 7 > 3)) for i in range(200)], "a double, b double, label double")
    model = LogisticRegression(maxIter=5)
    estimator = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), model])
    settings = [Setting("penalty", model.regParam, between=(0.0, 0.5)), Setting("blend", model.elasticNetParam, among=["none", "all"], convert={"none": 0.0, "all": 1.0}.get)]
    together, meet = set(), threading.Barrier(2, timeout=60)

    def measure(fitted):
        together.add(threading.get_ident())
        meet.wait()  # passes only if two trials really run at once
        return float(fitted.stages[-1].coefficients[0])

    side_by_side = random_search(estimator, settings, df, measure, max_jobs=4, parallel=2, seed=3)
    one_by_one = random_search(estimator, settings, df, lambda m: float(m.stages[-1].coefficients[0]), max_jobs=4, parallel=1, seed=3)
    assert len(together) == 2
    assert [(t.name, t.settings, t.objective) for t in side_by_side] == [(t.name, t.settings, t.objective) for t in one_by_one]
    assert [t.settings for t in side_by_side] == draw_trials(settings, 4, 3) != draw_trials(settings, 4, 4)
    assert len({t.objective for t in side_by_side}) > 1
    assert best_trial(side_by_side).objective == max(t.objective for t in side_by_side)


def test_an_error_in_a_trial_ends_the_search(spark):
    df = spark.createDataFrame([(0.0,), (1.0,)], "label double")
    model = LogisticRegression()
    with pytest.raises(Exception, match="features"):
        random_search(model, [Setting("penalty", model.regParam, between=(0, 1))], df, lambda m: 0.0)
