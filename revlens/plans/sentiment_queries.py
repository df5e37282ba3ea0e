"""The apparel sentiment table and the exploration queries over it.

``clean_clothing_reviews`` is the job that publishes the sentiment table:
it writes CSV, creates the database and registers a table over the files.
The other queries derive the same rows lazily from the raw file, so they
need no write and Catalyst prunes the scan to the three columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import split_count
from revlens.operators.aggregates import count_with_total, describe_column, histogram, share_by_group
from revlens.operators.clean import clean_reviews
from revlens.session import output_root, run_dir
from revlens.sources.catalog import create_database, register_table
from revlens.sources.schemas import SENTIMENT_SCHEMA
from revlens.sources.tables import read_table
from revlens.sources.text_files import NULL_MARKER, unescape_null_marker, write_delimited

DATABASE = "review_analytics"


def database_dir(spark: SparkSession) -> str:
    """Folder of the review database, under the job output root."""
    return f"{output_root(spark)}/{DATABASE}.db"

# DuckDB statement of the sentiment table, shared by the SQL checks below.
SENTIMENT_TABLE_CTE = """
WITH kept AS (
  SELECT review_text AS review_body, rating AS star_rating, class_name AS product_category
  FROM clothing_reviews
  WHERE review_text IS NOT NULL AND rating IS NOT NULL AND class_name IS NOT NULL
), labelled AS (
  SELECT CASE WHEN star_rating IN (1, 2) THEN -1 WHEN star_rating = 3 THEN 0
              WHEN star_rating IN (4, 5) THEN 1 END AS sentiment,
         review_body, product_category
  FROM kept
), sentiment_table AS (
  SELECT * FROM labelled
  WHERE product_category IN (SELECT product_category FROM labelled GROUP BY 1 HAVING count(*) > 10)
)
"""


def sentiment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sentiment rows of ``clothing_reviews`` (not written anywhere)."""
    return clean_reviews(read_table(spark, data_dir, "clothing_reviews"))


def clean_clothing_reviews(spark: SparkSession, data_dir: str, table: str = "clothing_sentiment",
                           output_dir: str | None = None) -> DataFrame:
    """Publish the sentiment table: CSV with a header and no index, plus a catalog table.

    Creates the database if absent, writes the CSV files (in parallel, one
    file per task) and declares ``<database>.<table>`` over them with the
    fixed schema. Returns the registered table, read back from the files.
    """
    out = output_dir or run_dir(spark, "clothing_sentiment")
    write_delimited(sentiment_table(spark, data_dir), out, sep=",", header=True)
    create_database(spark, DATABASE, location=database_dir(spark))
    name = f"{DATABASE}.{table}"
    register_table(spark, name, out, SENTIMENT_SCHEMA, source="csv", mode="overwrite",
                   options={"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                            "nullValue": NULL_MARKER.replace("\\", "\\\\")})
    return unescape_null_marker(spark.table(name))


CLEAN_CLOTHING_REVIEWS_SQL = SENTIMENT_TABLE_CTE + "SELECT * FROM sentiment_table"


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null sentiment values per sentiment (0 for the null row)."""
    return (sentiment_table(spark, data_dir).groupBy("sentiment")
            .agg(F.count("sentiment").alias("count_sentiment")).orderBy("sentiment"))


SENTIMENT_COUNTS_SQL = SENTIMENT_TABLE_CTE + """
SELECT sentiment, count(sentiment) AS count_sentiment FROM sentiment_table
GROUP BY sentiment ORDER BY sentiment NULLS FIRST
"""


def sentiments_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per category."""
    return (sentiment_table(spark, data_dir).groupBy("product_category")
            .agg(F.count("sentiment").alias("count_sentiment"))
            .orderBy(F.desc("count_sentiment"), "product_category"))


SENTIMENTS_PER_CATEGORY_SQL = SENTIMENT_TABLE_CTE + """
SELECT product_category, count(sentiment) AS count_sentiment FROM sentiment_table
GROUP BY product_category ORDER BY count_sentiment DESC, product_category
"""


def avg_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per category."""
    return (sentiment_table(spark, data_dir).groupBy("product_category")
            .agg(F.avg("sentiment").alias("avg_sentiment"))
            .orderBy(F.desc_nulls_last("avg_sentiment"), "product_category"))


AVG_SENTIMENT_BY_CATEGORY_SQL = SENTIMENT_TABLE_CTE + """
SELECT product_category, avg(sentiment) AS avg_sentiment FROM sentiment_table
GROUP BY product_category ORDER BY avg_sentiment DESC NULLS LAST, product_category
"""


def reviews_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows per category."""
    return (sentiment_table(spark, data_dir).groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("count_reviews"))
            .orderBy(F.desc("count_reviews"), "product_category"))


REVIEWS_PER_CATEGORY_SQL = SENTIMENT_TABLE_CTE + """
SELECT product_category, count(*) AS count_reviews FROM sentiment_table
GROUP BY product_category ORDER BY count_reviews DESC, product_category
"""


def category_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (category, sentiment) that occurs."""
    return (sentiment_table(spark, data_dir).groupBy("product_category", "sentiment")
            .agg(F.count(F.lit(1)).alias("count_reviews"))
            .orderBy("product_category", F.desc_nulls_last("sentiment"), "count_reviews"))


CATEGORY_SENTIMENT_COUNTS_SQL = SENTIMENT_TABLE_CTE + """
SELECT product_category, sentiment, count(*) AS count_reviews FROM sentiment_table
GROUP BY product_category, sentiment
ORDER BY product_category, sentiment DESC NULLS LAST, count_reviews
"""


def sentiment_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent positive, neutral and negative within each category (a missing class is 0)."""
    return share_by_group(sentiment_table(spark, data_dir), "product_category", "sentiment",
                          {"pct_positive": 1, "pct_neutral": 0, "pct_negative": -1})


SENTIMENT_SHARE_BY_CATEGORY_SQL = SENTIMENT_TABLE_CTE + """
SELECT product_category,
       100.0 * count(*) FILTER (WHERE sentiment = 1) / count(sentiment) AS pct_positive,
       100.0 * count(*) FILTER (WHERE sentiment = 0) / count(sentiment) AS pct_neutral,
       100.0 * count(*) FILTER (WHERE sentiment = -1) / count(sentiment) AS pct_negative
FROM sentiment_table GROUP BY product_category HAVING count(sentiment) > 0
"""


def reviews_per_category_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category plus the grand total (category null)."""
    return count_with_total(sentiment_table(spark, data_dir), "product_category", "count_reviews")


REVIEWS_PER_CATEGORY_WITH_TOTAL_SQL = SENTIMENT_TABLE_CTE + """
SELECT product_category, count(*) AS count_reviews FROM sentiment_table
GROUP BY ROLLUP (product_category)
"""


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_table(spark, data_dir).select(split_count("review_body").alias("n_words"))


def review_word_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, deciles (interpolated) and max of words per review."""
    return describe_column(_word_counts(spark, data_dir), "n_words")


REVIEW_WORD_COUNT_SUMMARY_SQL = SENTIMENT_TABLE_CTE + """
, w AS (SELECT len(string_split(review_body, ' ')) AS n_words FROM sentiment_table)
, s AS (
  SELECT count(n_words)::DOUBLE AS c, avg(n_words) AS mean, stddev_samp(n_words) AS std,
         min(n_words)::DOUBLE AS mn, max(n_words)::DOUBLE AS mx,
         quantile_cont(n_words, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q
  FROM w)
SELECT statistic, value FROM (
  SELECT 'count' AS statistic, c AS value FROM s UNION ALL
  SELECT 'mean', mean FROM s UNION ALL
  SELECT 'std', std FROM s UNION ALL
  SELECT 'min', mn FROM s UNION ALL
  SELECT '10%', q[1] FROM s UNION ALL SELECT '20%', q[2] FROM s UNION ALL
  SELECT '30%', q[3] FROM s UNION ALL SELECT '40%', q[4] FROM s UNION ALL
  SELECT '50%', q[5] FROM s UNION ALL SELECT '60%', q[6] FROM s UNION ALL
  SELECT '70%', q[7] FROM s UNION ALL SELECT '80%', q[8] FROM s UNION ALL
  SELECT '90%', q[9] FROM s UNION ALL SELECT '100%', q[10] FROM s UNION ALL
  SELECT 'max', mx FROM s)
"""


def review_word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 equal bins of words per review over [0, 256]."""
    return histogram(spark, _word_counts(spark, data_dir), "n_words", bins=100, lo=0, hi=256)


REVIEW_WORD_COUNT_HISTOGRAM_SQL = SENTIMENT_TABLE_CTE + """
, w AS (SELECT len(string_split(review_body, ' ')) AS n_words FROM sentiment_table)
, b AS (
  SELECT CAST(least((n_words * 100) // 256, 99) AS INTEGER) AS bin, count(*) AS n
  FROM w WHERE n_words BETWEEN 0 AND 256 GROUP BY 1)
SELECT g.bin, g.bin * 256 / 100.0 AS bin_start, (g.bin + 1) * 256 / 100.0 AS bin_end,
       coalesce(b.n, 0)::BIGINT AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(100)) g LEFT JOIN b USING (bin)
ORDER BY g.bin
"""
