"""Quality jobs on the review table: metrics with history, error checks, profile."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import quality as dq
from revlens.operators.sampling import materialize
from revlens.session import output_root, run_dir
from revlens.sources.tables import read_table

# Marketplaces a review line may come from.
MARKETPLACES = ["US", "UK", "DE", "JP", "FR"]

# Expected minimum size of the full review table.
MIN_REVIEW_ROWS = 150_000_000


def review_metrics() -> list[dq.Analyzer]:
    """The analyzers of a review-table quality run."""
    return [
        dq.size(),
        dq.completeness("review_id"),
        dq.approx_count_distinct("review_id"),
        dq.mean("star_rating"),
        dq.compliance("top star_rating", "star_rating >= 4"),
        dq.correlation("total_votes", "star_rating"),
        dq.correlation("total_votes", "helpful_votes"),
    ]


def review_quality_metrics(spark: SparkSession, data_dir: str, history_dir: str | None = None,
                           result_key_ms: int | None = None) -> DataFrame:
    """Compute the review metrics in one scan and append them to the metric history.

    The run's key is its start time in epoch milliseconds unless given.
    Returns the metrics just stored, read back from the history.
    """
    key = int(time.time() * 1000) if result_key_ms is None else int(result_key_ms)
    path = history_dir or f"{output_root(spark)}/metric_history"
    metrics = dq.analyze(read_table(spark, data_dir, "product_reviews"), review_metrics())
    day = time.strftime("%Y-%m-%d", time.gmtime(key / 1000))
    dq.save_metrics(metrics, path, key, day)
    return (spark.read.parquet(path).where(F.col("result_key") == key)
            .select("entity", "instance", "name", "value"))


def compare_quality_with_history(spark: SparkSession, data_dir: str, run_key: int = 1546300800000,
                                 history_dir: str | None = None) -> DataFrame:
    """Each review metric of this run beside its last successful value before ``run_key`` (epoch milliseconds).

    The delivered metric history and this run's metrics are added to the
    history in ``history_dir``, so runs that share that folder see each
    other. By default it is a new folder.
    """
    metrics = materialize(dq.analyze(read_table(spark, data_dir, "product_reviews"), review_metrics()))
    day = time.strftime("%Y-%m-%d", time.gmtime(run_key / 1000))
    run = metrics.withColumns({"result_key": F.lit(run_key).cast("long"), "dataset_date": F.lit(day)})
    delivered = read_table(spark, data_dir, "metric_history")
    history = dq.add_to_history(run.unionByName(delivered.select(run.columns)), history_dir or run_dir(spark, "quality_history"))
    metric = ["entity", "instance", "name"]
    last = (dq.load_metrics(history, before_ms=run_key - 1).groupBy(*metric)
            .agg(F.max(F.struct("result_key", "value")).alias("last")))
    return metrics.join(last, metric, "left").select(
        *metric, "value", F.col("last.result_key").alias("previous_key"), F.col("last.value").alias("previous_value"),
        F.try_divide("value", "last.value").alias("ratio"))


# The last successful value of every stored metric before the default run.
LAST_METRICS_SQL = """
SELECT entity, instance, name, max(result_key) AS previous_key, arg_max(value, result_key) AS previous_value
FROM metric_history WHERE value IS NOT NULL AND result_key < 1546300800000 GROUP BY entity, instance, name
"""


def review_checks() -> dq.Check:
    return (dq.Check("Review Check", "Error")
            .has_size(lambda m: m >= MIN_REVIEW_ROWS, f"size >= {MIN_REVIEW_ROWS}")
            .has_min("star_rating", lambda m: m == 1.0, "min(star_rating) = 1")
            .has_max("star_rating", lambda m: m == 5.0, "max(star_rating) = 5")
            .is_complete("review_id")
            .is_complete("marketplace")
            .is_contained_in("marketplace", MARKETPLACES))


def review_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each error-level constraint on the review table (one scan)."""
    return dq.verify(read_table(spark, data_dir, "product_reviews"), [review_checks()])


REVIEW_QUALITY_CHECKS_SQL = f"""
WITH m AS (
  SELECT count(*)::DOUBLE AS n, min(star_rating)::DOUBLE AS lo, max(star_rating)::DOUBLE AS hi,
         CASE WHEN count(*) > 0 THEN count(review_id) / count(*) END AS c_id,
         CASE WHEN count(*) > 0 THEN count(marketplace) / count(*) END AS c_mp,
         CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE marketplace IS NULL OR marketplace IN ('US','UK','DE','JP','FR'))
              / count(*) END AS mp_in
  FROM product_reviews),
c AS (
  SELECT 'size >= {MIN_REVIEW_ROWS}' AS "constraint", n AS value, coalesce(n >= {MIN_REVIEW_ROWS}, false) AS ok FROM m
  UNION ALL SELECT 'min(star_rating) = 1', lo, coalesce(lo = 1, false) FROM m
  UNION ALL SELECT 'max(star_rating) = 5', hi, coalesce(hi = 5, false) FROM m
  UNION ALL SELECT 'complete(review_id)', c_id, coalesce(c_id = 1, false) FROM m
  UNION ALL SELECT 'complete(marketplace)', c_mp, coalesce(c_mp = 1, false) FROM m
  UNION ALL SELECT 'marketplace in (US,UK,DE,JP,FR)', mp_in, coalesce(mp_in = 1, false) FROM m)
SELECT 'Review Check' AS "check", 'Error' AS level, "constraint",
       CASE WHEN ok THEN 'Success' ELSE 'Failure' END AS status, value,
       CASE WHEN bool_and(ok) OVER () THEN 'Success' ELSE 'Error' END AS check_status
FROM c
"""


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, exact distinct values and numeric range of every review column."""
    return dq.profile(read_table(spark, data_dir, "product_reviews"),
                      numeric=["star_rating", "helpful_votes", "total_votes"])


_REVIEW_COLUMNS = ["marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
                   "product_category", "star_rating", "helpful_votes", "total_votes", "vine",
                   "verified_purchase", "review_headline", "review_body", "review_date", "source_file",
                   "landed_at"]
_NUMERIC = ("star_rating", "helpful_votes", "total_votes")

PROFILE_REVIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_nulls, "
    f"count(DISTINCT {c}) AS n_distinct, "
    + (f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, avg({c})::DOUBLE AS mean"
       if c in _NUMERIC else "NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean")
    + " FROM product_reviews"
    for c in _REVIEW_COLUMNS)
