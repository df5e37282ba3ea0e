"""Training logs, tuning trials and stored quality-metric history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.logs import best_per_group, extract_log_metrics, last_value_per
from revlens.sources.tables import read_table

DEFAULT_BEFORE_MS = 1514764800000
DEFAULT_ANALYZERS = [("review_id", "ApproxCountDistinct")]


def training_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation loss and accuracy series from training log lines."""
    return extract_log_metrics(read_table(spark, data_dir, "training_logs"))


_DUCK_LOG_METRICS = """
WITH lines AS (SELECT DISTINCT * FROM training_logs),
m AS (
  SELECT job_name, event_ts, 'validation:loss' AS metric_name,
         TRY_CAST(regexp_extract(message, 'val_loss: ([0-9.]+)', 1) AS DOUBLE) AS value FROM lines
  UNION ALL
  SELECT job_name, event_ts, 'validation:accuracy',
         TRY_CAST(regexp_extract(message, 'val_acc: ([0-9.]+)', 1) AS DOUBLE) FROM lines)
"""

TRAINING_LOG_METRICS_SQL = _DUCK_LOG_METRICS + "SELECT * FROM m WHERE value IS NOT NULL"


def final_objective_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's last logged validation accuracy beside the tuner's recorded objective."""
    acc = training_log_metrics(spark, data_dir).where(F.col("metric_name") == "validation:accuracy")
    final = last_value_per(acc, "job_name", "event_ts", "value", "final_accuracy")
    trials = read_table(spark, data_dir, "tuning_trials").select(
        F.col("trial_name").alias("job_name"), F.col("objective_value").alias("recorded_objective"))
    return final.join(trials, "job_name", "left")


FINAL_OBJECTIVE_FROM_LOGS_SQL = _DUCK_LOG_METRICS + """
, acc AS (SELECT * FROM m WHERE value IS NOT NULL AND metric_name = 'validation:accuracy'),
fin AS (SELECT job_name, max_by(value, (event_ts, value)) AS final_accuracy FROM acc GROUP BY job_name)
SELECT fin.job_name, fin.final_accuracy, t.objective_value AS recorded_objective
FROM fin LEFT JOIN tuning_trials t ON t.trial_name = fin.job_name
"""


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best trial of each tuning job by objective value (smallest name on ties)."""
    cols = ["tuning_job", "trial_name", "status", "objective_value", "learning_rate", "train_batch_size"]
    return best_per_group(read_table(spark, data_dir, "tuning_trials"), "tuning_job", "objective_value",
                          "trial_name", cols)


BEST_TRIAL_SQL = """
SELECT tuning_job, trial_name, status, objective_value, learning_rate, train_batch_size FROM (
  SELECT *, row_number() OVER (PARTITION BY tuning_job ORDER BY objective_value DESC, trial_name) AS rn
  FROM tuning_trials WHERE objective_value IS NOT NULL)
WHERE rn = 1
"""


def metric_history_before(spark: SparkSession, data_dir: str, before: int = DEFAULT_BEFORE_MS,
                          analyzers: list[tuple[str, str]] | None = None) -> DataFrame:
    """Successful stored metrics of the chosen analyzers up to ``before`` (inclusive).

    The time bound and analyzer names are pushed into the Parquet scan;
    metrics stored twice are kept once.
    """
    pairs = DEFAULT_ANALYZERS if analyzers is None else analyzers
    hist = read_table(spark, data_dir, "metric_history")
    wanted = None
    for instance, name in pairs:
        cond = (F.col("instance") == instance) & (F.col("name") == name)
        wanted = cond if wanted is None else (wanted | cond)
    kept = hist.where((F.col("result_key") <= before) & wanted & F.col("value").isNotNull())
    return (kept.dropDuplicates(["result_key", "entity", "instance", "name"])
            .select("result_key", "dataset_date", "entity", "instance", "name", "value"))


METRIC_HISTORY_BEFORE_SQL = """
SELECT DISTINCT ON (result_key, entity, instance, name)
       result_key, dataset_date, entity, instance, name, value
FROM metric_history
WHERE result_key <= 1514764800000 AND instance = 'review_id' AND name = 'ApproxCountDistinct'
  AND value IS NOT NULL
"""
