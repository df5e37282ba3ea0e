"""Evaluation of captured model outputs (``model_logits``).

Class ids 0, 1, 2 stand for sentiments -1, 0, 1. A row counts for a metric
when its label is a known class id and its logits hold exactly three
non-null values; the prediction is the arg-max, lowest index on ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import SENTIMENTS, class_id_to_sentiment
from revlens.operators import evaluation as ev
from revlens.session import run_dir
from revlens.sources.tables import read_table

# DuckDB pieces shared by the SQL checks: completeness, arg-max id and its probability.
_DUCK_COMPLETE = "coalesce(len(logits) = 3 AND list_count(logits) = 3, false)"
_DUCK_VALID = f"({_DUCK_COMPLETE} AND coalesce(label_id IN (0, 1, 2), false))"
_DUCK_ARGMAX = "CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)"
_DUCK_PROB = "1.0 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))"
_DUCK_LSE = "list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))"


def _logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_logits")


def _test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _logits(spark, data_dir).where(F.col("split_type") == "test")


def logits_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sentiment and its softmax probability for every scored record."""
    return ev.logits_to_predictions(_logits(spark, data_dir),
                                    keep=["record_id", "model_version", "split_type", "label_id"])


LOGITS_TO_PREDICTIONS_SQL = f"""
SELECT record_id, model_version, split_type, label_id,
       CASE WHEN {_DUCK_COMPLETE} THEN {_DUCK_ARGMAX} END AS predicted_id,
       CASE WHEN {_DUCK_COMPLETE} THEN {_DUCK_ARGMAX} - 1 END AS predicted_label,
       CASE WHEN {_DUCK_COMPLETE} THEN {_DUCK_PROB} END AS probability
FROM model_logits
"""


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each model version on each split."""
    return ev.accuracy_by(_logits(spark, data_dir), ["model_version", "split_type"])


ACCURACY_BY_MODEL_SQL = f"""
SELECT model_version, split_type, count(*) FILTER (WHERE {_DUCK_VALID}) AS n_scored,
       avg(CASE WHEN {_DUCK_VALID} THEN CAST({_DUCK_ARGMAX} = label_id AS DOUBLE) END) AS accuracy
FROM model_logits GROUP BY model_version, split_type
"""


def _test_columns():
    c = ev.score_columns()
    return c["valid"], class_id_to_sentiment(F.col("label_id")), class_id_to_sentiment(c["predicted_id"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine (true, predicted) sentiment cells per model version on the test split."""
    valid, truth, pred = _test_columns()
    return ev.confusion_matrix(_test_split(spark, data_dir), ["model_version"], truth, pred, valid,
                               list(SENTIMENTS))


CONFUSION_MATRIX_SQL = f"""
WITH v AS (
  SELECT model_version, label_id - 1 AS t, {_DUCK_ARGMAX} - 1 AS p, {_DUCK_VALID} AS ok
  FROM model_logits WHERE split_type = 'test'),
cells AS (
  SELECT m.model_version, CAST(t.c AS INTEGER) AS true_label, CAST(p.c AS INTEGER) AS predicted_label
  FROM (SELECT DISTINCT model_version FROM v) m, (VALUES (-1), (0), (1)) t(c), (VALUES (-1), (0), (1)) p(c))
SELECT cells.model_version, cells.true_label, cells.predicted_label,
       CAST(count(v.ok) AS BIGINT) AS n
FROM cells LEFT JOIN v ON v.ok AND v.model_version = cells.model_version
     AND v.t = cells.true_label AND v.p = cells.predicted_label
GROUP BY 1, 2, 3
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means, per model version."""
    valid, truth, pred = _test_columns()
    return ev.classification_report(_test_split(spark, data_dir), ["model_version"], truth, pred, valid,
                                    list(SENTIMENTS))


CLASSIFICATION_REPORT_SQL = f"""
WITH v AS (
  SELECT model_version, label_id - 1 AS t, {_DUCK_ARGMAX} - 1 AS p
  FROM model_logits WHERE split_type = 'test' AND {_DUCK_VALID}),
m AS (SELECT DISTINCT model_version FROM model_logits WHERE split_type = 'test'),
k AS (SELECT * FROM (VALUES (-1), (0), (1)) k(c)),
per AS (
  SELECT m.model_version, k.c,
         (SELECT count(*) FROM v WHERE v.model_version = m.model_version AND v.t = k.c AND v.p = k.c) AS tp,
         (SELECT count(*) FROM v WHERE v.model_version = m.model_version AND v.p = k.c) AS np,
         (SELECT count(*) FROM v WHERE v.model_version = m.model_version AND v.t = k.c) AS nt
  FROM m, k),
prf AS (
  SELECT model_version, c, nt,
         CASE WHEN np > 0 THEN tp / np ELSE 0.0 END AS precision,
         CASE WHEN nt > 0 THEN tp / nt ELSE 0.0 END AS recall
  FROM per),
f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM prf)
SELECT model_version, CAST(c AS VARCHAR) AS class_name, precision, recall, f1, CAST(nt AS BIGINT) AS support FROM f
UNION ALL
SELECT model_version, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(nt) AS BIGINT) FROM f GROUP BY 1
UNION ALL
SELECT model_version, 'weighted avg',
       CASE WHEN sum(nt) > 0 THEN sum(nt * precision) / sum(nt) ELSE 0.0 END,
       CASE WHEN sum(nt) > 0 THEN sum(nt * recall) / sum(nt) ELSE 0.0 END,
       CASE WHEN sum(nt) > 0 THEN sum(nt * f1) / sum(nt) ELSE 0.0 END,
       CAST(sum(nt) AS BIGINT)
FROM f GROUP BY 1
"""


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of each model version on each split."""
    return ev.cross_entropy_by(_logits(spark, data_dir), ["model_version", "split_type"])


CROSS_ENTROPY_LOSS_SQL = f"""
SELECT model_version, split_type, count(*) FILTER (WHERE {_DUCK_VALID}) AS n_scored,
       avg(CASE WHEN {_DUCK_VALID} THEN {_DUCK_LSE} - logits[label_id + 1] END) AS loss
FROM model_logits GROUP BY model_version, split_type
"""


def evaluation_gate(spark: SparkSession, data_dir: str, minimum: float = 0.33,
                    report_dir: str | None = None) -> DataFrame:
    """Test accuracy, pass/fail against ``minimum`` and the JSON report, per model version.

    Writes one report file per model version (a folder per version) and
    returns the gate table.
    """
    acc = ev.accuracy_by(_test_split(spark, data_dir), ["model_version"])
    gated = acc.select("model_version", "accuracy",
                       ev.accuracy_gate(F.col("accuracy"), minimum).alias("passed"),
                       ev.accuracy_report(F.col("accuracy")).alias("report"))
    out = report_dir or run_dir(spark, "evaluation_reports")
    gated.select("report", "model_version").write.partitionBy("model_version").text(out)
    return gated


EVALUATION_GATE_SQL = f"""
WITH a AS (
  SELECT model_version,
         avg(CASE WHEN {_DUCK_VALID} THEN CAST({_DUCK_ARGMAX} = label_id AS DOUBLE) END) AS accuracy
  FROM model_logits WHERE split_type = 'test' GROUP BY model_version)
SELECT model_version, accuracy, coalesce(accuracy >= 0.33, false) AS passed,
       '{{"metrics":{{"accuracy":{{"value":' || coalesce(CAST(accuracy AS VARCHAR), 'null') || '}}}}}}' AS report
FROM a
"""
