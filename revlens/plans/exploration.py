"""The review exploration as SQL statements on a catalog table, with every result saved as a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.dates import ISO_DAY_FORMAT, ISO_DAY_PATTERN
from revlens.plans import review_queries as rq
from revlens.plans.storage_queries import RAW_TABLE_DDL
from revlens.session import output_root, run_dir
from revlens.sources.catalog import create_database, register_table, run_sql
from revlens.sources.tables import table_path

DATABASE = "review_exploration"

_DATE = f"CASE WHEN review_date RLIKE r'{ISO_DAY_PATTERN}' THEN try_to_date(review_date, '{ISO_DAY_FORMAT}') END"

# Spark SQL by the name under which each result is saved.
STATEMENTS = {
    "highest_rated_categories": rq.HIGHEST_RATED_CATEGORIES_SQL,
    "most_reviewed_categories": rq.MOST_REVIEWED_CATEGORIES_SQL,
    "first_review_year": f"""
        SELECT product_category, min(year({_DATE})) AS first_review
        FROM product_reviews GROUP BY product_category ORDER BY first_review NULLS LAST, product_category""",
    "rating_counts": rq.RATING_COUNTS_SQL,
    "rating_counts_by_category": rq.RATING_COUNTS_BY_CATEGORY_SQL,
    "avg_rating_by_year": f"""
        SELECT year({_DATE}) AS year, round(avg(star_rating), 4) AS mean_rating
        FROM product_reviews GROUP BY 1 ORDER BY 1 NULLS LAST""",
    "avg_rating_by_month": f"""
        SELECT month({_DATE}) AS month, avg(star_rating) AS avg_rating
        FROM product_reviews GROUP BY 1 ORDER BY 1 NULLS LAST""",
    "avg_rating_by_category_month": f"""
        SELECT product_category, month({_DATE}) AS month, avg(star_rating) AS avg_rating
        FROM product_reviews GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST""",
    "category_rating_by_year": f"""
        SELECT product_category, year({_DATE}) AS year, round(avg(star_rating), 4) AS avg_rating
        FROM product_reviews WHERE product_category IN ('{"', '".join(rq.DEFAULT_CATEGORIES)}')
        GROUP BY 1, 2 ORDER BY 2 NULLS LAST, 3 DESC NULLS LAST, 1""",
    "helpfulness_by_rating": rq.HELPFULNESS_BY_RATING_SQL,
    "most_helpful_customers": rq.MOST_HELPFUL_CUSTOMERS_SQL,
    "repeat_reviewers": rq.REPEAT_REVIEWERS_SQL,
    "most_helpful_reviews": rq.MOST_HELPFUL_REVIEWS_SQL,
    "review_word_counts": "SELECT review_id, landed_at, size(split(review_body, ' ', -1)) AS n_words FROM product_reviews",
}


def save_exploration_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all exploration statements on the registered review table; return the number of rows saved for each.

    Each result becomes the table ``review_exploration.<statement>``. A later
    run writes new files and points the table at them, so readers never see half a result.
    """
    create_database(spark, DATABASE, location=f"{output_root(spark)}/{DATABASE}.db")
    register_table(spark, f"{DATABASE}.product_reviews", table_path(data_dir, "product_reviews"), RAW_TABLE_DDL,
                   source="parquet", mode="overwrite")
    out = run_dir(spark, "exploration")
    saved = []
    for name, statement in STATEMENTS.items():
        result = run_sql(spark, statement, DATABASE, output=f"{out}/{name}")
        register_table(spark, f"{DATABASE}.{name}", f"{out}/{name}", result.schema, source="parquet", mode="overwrite")
        saved.append((name, result.count()))
    return spark.createDataFrame(saved, "statement string, n_rows long")
