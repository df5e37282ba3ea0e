"""Label-bias reports on the review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import sampling
from revlens.operators.bias import bias_report
from revlens.plans.sentiment_queries import SENTIMENT_TABLE_CTE, sentiment_table
from revlens.sources.tables import read_table


def bias_report_sentiment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imbalance of positive sentiment across product categories (seven metrics per category)."""
    st = sentiment_table(spark, data_dir)
    return bias_report(st, "product_category", F.col("sentiment") == 1)


def bias_report_star_rating(spark: SparkSession, data_dir: str, facet_value: str = "Gift_Card",
                            group: str = "marketplace") -> DataFrame:
    """All metrics of high (4-5) star ratings for one category, with CDDL by marketplace."""
    rated = read_table(spark, data_dir, "product_reviews").where(F.col("star_rating").isNotNull())
    return bias_report(rated, "product_category", F.col("star_rating").isin(4, 5), facet_values=[facet_value],
                       group=group)


def bias_before_after_balancing(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Category bias of sentiment before and after balancing every (category, sentiment) cell."""
    st = sentiment_table(spark, data_dir)
    positive = F.col("sentiment") == 1
    before = bias_report(st, "product_category", positive)
    balanced = sampling.balance(st, ["product_category", "sentiment"],
                                ["product_category", "sentiment", "review_body"], seed)
    after = bias_report(balanced, "product_category", positive)
    return (before.select(F.lit("before").alias("stage"), "*")
            .unionByName(after.select(F.lit("after").alias("stage"), "*")))


def _duck_metrics(counts_sql: str, name: str = "metrics") -> str:
    """DuckDB CTEs ending in ``name``: the seven metrics from a (f, n, p) counts query."""
    term = "(CASE WHEN {a} = 0 THEN 0.0 WHEN {d} = 0 THEN NULL ELSE {a} * ln({a} / {d}) END)"

    def kl(a1, d1, a2, d2):
        return term.format(a=a1, d=d1) + " + " + term.format(a=a2, d=d2)
    return f"""
, {name}_c AS ({counts_sql}),
{name}_t AS (SELECT sum(n) AS n_all, sum(p) AS p_all FROM {name}_c),
{name}_x AS (SELECT f, n AS nd, n_all - n AS na,
             CASE WHEN n > 0 THEN p / n END AS qd,
             CASE WHEN n_all - n > 0 THEN (p_all - p) / (n_all - n) END AS qa FROM {name}_c, {name}_t),
{name}_y AS (SELECT *, (qa + qd) / 2 AS m1, ((1 - qa) + (1 - qd)) / 2 AS m2 FROM {name}_x),
{name} AS (
SELECT CAST(f AS VARCHAR) AS facet_value, 'CI' AS metric, (na - nd) / (na + nd) AS value FROM {name}_y
UNION ALL SELECT f, 'DPL', qa - qd FROM {name}_y
UNION ALL SELECT f, 'KL', {kl('qa', 'qd', '(1 - qa)', '(1 - qd)')} FROM {name}_y
UNION ALL SELECT f, 'JS', 0.5 * ({kl('qa', 'm1', '(1 - qa)', 'm2')}) + 0.5 * ({kl('qd', 'm1', '(1 - qd)', 'm2')})
          FROM {name}_y
UNION ALL SELECT f, 'LP', sqrt(abs(qa - qd) ^ 2 + abs((1 - qa) - (1 - qd)) ^ 2) FROM {name}_y
UNION ALL SELECT f, 'TVD', 0.5 * (abs(qa - qd) + abs((1 - qa) - (1 - qd))) FROM {name}_y
UNION ALL SELECT f, 'KS', greatest(abs(qa - qd), abs((1 - qa) - (1 - qd))) FROM {name}_y)
"""


_SENTIMENT_COUNTS = ("SELECT product_category AS f, count(*) AS n, count(*) FILTER (WHERE sentiment = 1) AS p "
                     "FROM sentiment_table GROUP BY 1")

BIAS_REPORT_SENTIMENT_CATEGORY_SQL = (SENTIMENT_TABLE_CTE + _duck_metrics(_SENTIMENT_COUNTS)
                                      + "SELECT * FROM metrics")

BIAS_REPORT_STAR_RATING_SQL = (
    "WITH rated AS (SELECT * FROM product_reviews WHERE star_rating IS NOT NULL)"
    + _duck_metrics("SELECT product_category AS f, count(*) AS n, count(*) FILTER (WHERE star_rating IN (4, 5)) AS p "
                    "FROM rated GROUP BY 1")
    + """
SELECT * FROM metrics WHERE facet_value = 'Gift_Card'
UNION ALL
SELECT 'Gift_Card', 'CDDL', sum(n_g * dd) / (SELECT count(*) FROM rated) FROM (
  SELECT count(*) AS n_g,
         CASE WHEN count(*) FILTER (WHERE star_rating NOT IN (4, 5)) > 0
              THEN count(*) FILTER (WHERE product_category = 'Gift_Card' AND star_rating NOT IN (4, 5))
                   / count(*) FILTER (WHERE star_rating NOT IN (4, 5)) ELSE 0 END
       - CASE WHEN count(*) FILTER (WHERE star_rating IN (4, 5)) > 0
              THEN count(*) FILTER (WHERE product_category = 'Gift_Card' AND star_rating IN (4, 5))
                   / count(*) FILTER (WHERE star_rating IN (4, 5)) ELSE 0 END AS dd
  FROM rated GROUP BY marketplace)
""")

# After balancing, every (category, sentiment) cell that occurs holds m rows,
# m the smallest cell, so the metrics follow from the cells alone.
BIAS_BEFORE_AFTER_BALANCING_SQL = (
    SENTIMENT_TABLE_CTE
    + """
, cells AS (SELECT product_category, sentiment, count(*) AS n FROM sentiment_table GROUP BY 1, 2),
smallest AS (SELECT min(n) AS m FROM cells)"""
    + _duck_metrics(_SENTIMENT_COUNTS, "before_m")
    + _duck_metrics("SELECT product_category AS f, count(*) * m AS n, count(*) FILTER (WHERE sentiment = 1) * m AS p "
                    "FROM cells, smallest GROUP BY product_category, m", "after_m")
    + """
SELECT 'before' AS stage, * FROM before_m
UNION ALL SELECT 'after', * FROM after_m
""")
