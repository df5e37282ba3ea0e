"""Exploration queries over the product review table.

Every query reads ``product_reviews`` as delivered: repeated lines and later
versions of a review all count, ratings are used as stored, and category text
is compared exactly. Review years and months come from a strict parse of
``review_date`` (see :mod:`revlens.functions.dates`).

Each ``*_SQL`` constant states the same result in DuckDB SQL over the table
registered under its own name; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import in_year, review_month, review_year, strict_date, utc_day
from revlens.functions.flags import code, yes_no
from revlens.functions.text import split_count
from revlens.operators.clean import union_all
from revlens.sources.tables import read_table

DEFAULT_CATEGORIES = ["Books", "Digital_Ebook_Purchase", "Wireless", "Home"]

# DuckDB expression for the strict review date (same rule as revlens.functions.dates).
_DUCK_DATE = ("CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END")
_DUCK_YEAR = f"CAST(year({_DUCK_DATE}) AS INTEGER)"
_DUCK_MONTH = f"CAST(month({_DUCK_DATE}) AS INTEGER)"


def reviews(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """The review table, optionally restricted to one parsed review year."""
    df = read_table(spark, data_dir, "product_reviews")
    return df.where(in_year("review_date", year)) if year is not None else df


def highest_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by mean star rating (nulls last)."""
    return (reviews(spark, data_dir)
            .groupBy("product_category")
            .agg(F.avg("star_rating").alias("mean_star_rating"))
            .orderBy(F.desc_nulls_last("mean_star_rating"), "product_category"))


HIGHEST_RATED_CATEGORIES_SQL = """
SELECT product_category, avg(star_rating) AS mean_star_rating
FROM product_reviews GROUP BY product_category
ORDER BY mean_star_rating DESC NULLS LAST, product_category
"""


def most_reviewed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by their number of non-null ratings."""
    return (reviews(spark, data_dir)
            .groupBy("product_category")
            .agg(F.count("star_rating").alias("n_ratings"))
            .orderBy(F.desc("n_ratings"), "product_category"))


MOST_REVIEWED_CATEGORIES_SQL = """
SELECT product_category, count(star_rating) AS n_ratings
FROM product_reviews GROUP BY product_category
ORDER BY n_ratings DESC, product_category
"""


def first_review_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """First year with a parsable review date, per category."""
    return (reviews(spark, data_dir)
            .groupBy("product_category")
            .agg(F.min(review_year("review_date")).alias("first_review"))
            .orderBy(F.asc_nulls_last("first_review"), "product_category"))


FIRST_REVIEW_YEAR_SQL = f"""
SELECT product_category, min({_DUCK_YEAR}) AS first_review
FROM product_reviews GROUP BY product_category
ORDER BY first_review NULLS LAST, product_category
"""


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star rating value, null ratings as their own row."""
    return (reviews(spark, data_dir)
            .groupBy(F.col("star_rating").alias("rating"))
            .agg(F.count(F.lit(1)).alias("n_reviews"))
            .orderBy(F.desc_nulls_last("rating")))


RATING_COUNTS_SQL = """
SELECT star_rating AS rating, count(*) AS n_reviews
FROM product_reviews GROUP BY star_rating ORDER BY rating DESC NULLS LAST
"""


def rating_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (category, star rating)."""
    return (reviews(spark, data_dir)
            .groupBy("product_category", "star_rating")
            .agg(F.count(F.lit(1)).alias("n_reviews"))
            .orderBy("product_category", F.desc_nulls_last("star_rating")))


RATING_COUNTS_BY_CATEGORY_SQL = """
SELECT product_category, star_rating, count(*) AS n_reviews
FROM product_reviews GROUP BY product_category, star_rating
ORDER BY product_category, star_rating DESC NULLS LAST
"""


def avg_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per review year, rounded to 4 places."""
    return (reviews(spark, data_dir)
            .groupBy(review_year("review_date").alias("year"))
            .agg(F.round(F.avg("star_rating"), 4).alias("mean_rating"))
            .orderBy(F.asc_nulls_last("year")))


AVG_RATING_BY_YEAR_SQL = f"""
SELECT {_DUCK_YEAR} AS year, round(avg(star_rating), 4) AS mean_rating
FROM product_reviews GROUP BY 1 ORDER BY year NULLS LAST
"""


def avg_rating_by_month(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Mean rating per calendar month, optionally within one year."""
    return (reviews(spark, data_dir, year)
            .groupBy(review_month("review_date").alias("month"))
            .agg(F.avg("star_rating").alias("avg_rating"))
            .orderBy(F.asc_nulls_last("month")))


AVG_RATING_BY_MONTH_SQL = f"""
SELECT {_DUCK_MONTH} AS month, avg(star_rating) AS avg_rating
FROM product_reviews GROUP BY 1 ORDER BY month NULLS LAST
"""


def avg_rating_by_category_month(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Mean rating per (category, calendar month), optionally within one year."""
    return (reviews(spark, data_dir, year)
            .groupBy("product_category", review_month("review_date").alias("month"))
            .agg(F.avg("star_rating").alias("avg_rating"))
            .orderBy("product_category", F.asc_nulls_last("month")))


AVG_RATING_BY_CATEGORY_MONTH_SQL = f"""
SELECT product_category, {_DUCK_MONTH} AS month, avg(star_rating) AS avg_rating
FROM product_reviews GROUP BY 1, 2 ORDER BY product_category, month NULLS LAST
"""


def category_rating_by_year(spark: SparkSession, data_dir: str,
                            categories: list[str] | None = None) -> DataFrame:
    """Yearly mean rating (4 places) of the listed categories."""
    cats = list(DEFAULT_CATEGORIES if categories is None else categories)
    return (reviews(spark, data_dir)
            .where(F.col("product_category").isin(cats))
            .groupBy("product_category", review_year("review_date").alias("year"))
            .agg(F.round(F.avg("star_rating"), 4).alias("avg_rating"))
            .orderBy(F.asc_nulls_last("year"), F.desc_nulls_last("avg_rating"), "product_category"))


CATEGORY_RATING_BY_YEAR_SQL = f"""
SELECT product_category, {_DUCK_YEAR} AS year, round(avg(star_rating), 4) AS avg_rating
FROM product_reviews
WHERE product_category IN ('Books', 'Digital_Ebook_Purchase', 'Wireless', 'Home')
GROUP BY 1, 2 ORDER BY year NULLS LAST, avg_rating DESC NULLS LAST, product_category
"""


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean helpful votes per star rating value."""
    return (reviews(spark, data_dir)
            .groupBy("star_rating")
            .agg(F.avg("helpful_votes").alias("avg_helpful_votes"))
            .orderBy(F.desc_nulls_last("star_rating")))


HELPFULNESS_BY_RATING_SQL = """
SELECT star_rating, avg(helpful_votes) AS avg_helpful_votes
FROM product_reviews GROUP BY star_rating ORDER BY star_rating DESC NULLS LAST
"""


def most_helpful_customers(spark: SparkSession, data_dir: str, year: int | None = None,
                           above: int = 99, k: int = 10) -> DataFrame:
    """Customers with more than ``above`` reviews, ranked by mean helpful votes (top ``k``).

    Aggregation is partial per customer before the shuffle, so a customer
    with a very large share of the rows costs one small partial row per task.
    """
    grouped = (reviews(spark, data_dir, year)
               .groupBy("customer_id")
               .agg(F.avg("helpful_votes").alias("avg_helpful"),
                    F.count(F.lit(1)).alias("n_reviews"),
                    F.count_distinct("product_category").alias("n_categories"),
                    F.round(F.avg("star_rating"), 1).alias("avg_rating"))
               .where(F.col("n_reviews") > above))
    return grouped.orderBy(F.desc_nulls_last("avg_helpful"), "customer_id").limit(k)


MOST_HELPFUL_CUSTOMERS_SQL = """
SELECT customer_id, avg(helpful_votes) AS avg_helpful, count(*) AS n_reviews,
       count(DISTINCT product_category) AS n_categories, round(avg(star_rating), 1) AS avg_rating
FROM product_reviews GROUP BY customer_id HAVING count(*) > 99
ORDER BY avg_helpful DESC NULLS LAST, customer_id LIMIT 10
"""


def repeat_reviewers(spark: SparkSession, data_dir: str, year: int | None = None, k: int = 5) -> DataFrame:
    """(customer, category, title) groups seen more than once, largest first (top ``k``)."""
    return (reviews(spark, data_dir, year)
            .groupBy("customer_id", "product_category", "product_title")
            .agg(F.round(F.avg("star_rating"), 4).alias("avg_rating"),
                 F.count(F.lit(1)).alias("n_review"))
            .where(F.col("n_review") > 1)
            .orderBy(F.desc("n_review"), "customer_id", "product_category", F.asc_nulls_first("product_title"))
            .limit(k)
            .select("customer_id", "product_category", "product_title", "avg_rating", "n_review"))


REPEAT_REVIEWERS_SQL = """
SELECT customer_id, product_category, product_title,
       round(avg(star_rating), 4) AS avg_rating, count(*) AS n_review
FROM product_reviews GROUP BY customer_id, product_category, product_title
HAVING count(*) > 1
ORDER BY n_review DESC, customer_id, product_category, product_title NULLS FIRST LIMIT 5
"""


def most_helpful_reviews(spark: SparkSession, data_dir: str, year: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most helpful review lines with body length and first 100 characters."""
    return (reviews(spark, data_dir, year)
            .orderBy(F.desc_nulls_last("helpful_votes"), F.asc_nulls_last("review_id"),
                     F.asc_nulls_last("landed_at"))
            .limit(k)
            .select("review_id", "product_title", "helpful_votes",
                    F.length("review_body").alias("review_len"),
                    F.substring("review_body", 1, 100).alias("body")))


MOST_HELPFUL_REVIEWS_SQL = """
SELECT review_id, product_title, helpful_votes,
       CAST(length(review_body) AS INTEGER) AS review_len, substring(review_body, 1, 100) AS body
FROM product_reviews
ORDER BY helpful_votes DESC NULLS LAST, review_id NULLS LAST, landed_at NULLS LAST LIMIT 10
"""


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per review body, splitting at every single space."""
    return reviews(spark, data_dir).select("review_id", "landed_at",
                                           split_count("review_body").alias("n_words"))


REVIEW_WORD_COUNTS_SQL = """
SELECT review_id, landed_at, CAST(len(string_split(review_body, ' ')) AS INTEGER) AS n_words
FROM product_reviews
"""


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category values in code-point order."""
    return reviews(spark, data_dir).select("product_category").distinct().orderBy("product_category")


LIST_CATEGORIES_SQL = """
SELECT DISTINCT product_category FROM product_reviews ORDER BY product_category
"""


def customers_per_category(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Exact distinct customers per category."""
    return (reviews(spark, data_dir, year)
            .groupBy("product_category")
            .agg(F.count_distinct("customer_id").alias("n_customers"))
            .orderBy(F.desc("n_customers"), "product_category"))


CUSTOMERS_PER_CATEGORY_SQL = """
SELECT product_category, count(DISTINCT customer_id) AS n_customers
FROM product_reviews GROUP BY product_category ORDER BY n_customers DESC, product_category
"""


def approx_customers_per_category(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per category.

    One pass with fixed-size sketches per category and no shuffle of
    customer ids; sketches of 2**14 registers keep estimates well within 5%.
    """
    return (reviews(spark, data_dir)
            .groupBy("product_category")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).alias("n_customers_approx"))
            .orderBy(F.desc("n_customers_approx"), "product_category"))


def review_votes_by_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful and total votes per marketplace value exactly as delivered."""
    return reviews(spark, data_dir).groupBy("marketplace").agg(
        F.sum("helpful_votes").alias("helpful_votes"), F.sum("total_votes").alias("total_votes"))


REVIEW_VOTES_BY_MARKETPLACE_SQL = """
SELECT marketplace, CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes, CAST(sum(total_votes) AS BIGINT) AS total_votes
FROM product_reviews GROUP BY marketplace
"""


def vote_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers with at least one row, delivered or archived, that counts more helpful votes than votes.

    The sums cover all the reviewer's rows with both counts, sound ones included.
    """
    votes = [read_table(spark, data_dir, t).select("customer_id", "helpful_votes", "total_votes") for t in ("product_reviews", "archived_vote_counts")]
    counted = union_all(*votes).where("helpful_votes is not null and total_votes is not null")
    sums = counted.groupBy("customer_id").agg(
        F.count_if(F.col("helpful_votes") > F.col("total_votes")).alias("n_corrupt"),
        F.sum("helpful_votes").alias("helpful_votes"), F.sum("total_votes").alias("total_votes"))
    return sums.where("n_corrupt > 0").withColumn("vote_ratio", F.try_divide("helpful_votes", "total_votes"))


VOTE_RATIO_OUTLIERS_SQL = """
SELECT customer_id, count(*) FILTER (WHERE helpful_votes > total_votes) AS n_corrupt,
       CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes, CAST(sum(total_votes) AS BIGINT) AS total_votes,
       CASE WHEN sum(total_votes) <> 0 THEN sum(helpful_votes) / sum(total_votes) END AS vote_ratio
FROM (SELECT customer_id, helpful_votes, total_votes FROM product_reviews
      UNION ALL SELECT customer_id, helpful_votes, total_votes FROM archived_vote_counts)
WHERE helpful_votes IS NOT NULL AND total_votes IS NOT NULL
GROUP BY customer_id HAVING n_corrupt > 0
"""


def ratings_per_category_year(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Non-null ratings per (review year, category)."""
    return (reviews(spark, data_dir, year)
            .groupBy(review_year("review_date").alias("year"), "product_category")
            .agg(F.count("star_rating").alias("n_ratings"))
            .orderBy(F.desc("n_ratings"), F.asc_nulls_last("year"), "product_category"))


RATINGS_PER_CATEGORY_YEAR_SQL = f"""
SELECT {_DUCK_YEAR} AS year, product_category, count(star_rating) AS n_ratings
FROM product_reviews GROUP BY 1, 2 ORDER BY n_ratings DESC, year NULLS LAST, product_category
"""


def preview_category(spark: SparkSession, data_dir: str, category: str = "Digital_Video_Download", k: int = 10) -> DataFrame:
    """Up to ``k`` raw rows of one category; the equality filter reaches the Parquet scan."""
    return reviews(spark, data_dir).where(F.col("product_category") == category).limit(k)


# Jobs below normalise the delivered flag and marketplace spellings first.

_DUCK_YES_NO = ("CASE WHEN upper(trim({c})) IN ('Y', 'YES') THEN 'Y' "
                "WHEN upper(trim({c})) IN ('N', 'NO') THEN 'N' END")


def verified_rating_gap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 1-5 rating of verified against unverified purchases, per category.

    Flags are normalised (y, Yes, ' Y' count as Y); lines with an unknown
    flag or a rating outside 1-5 are left out. The gap is verified minus
    unverified, null when either side has no lines.
    """
    df = reviews(spark, data_dir).where(F.col("star_rating").between(1, 5))
    flag = yes_no("verified_purchase")
    out = df.groupBy("product_category").agg(
        F.count_if(flag == "Y").alias("n_verified"), F.count_if(flag == "N").alias("n_unverified"),
        F.avg(F.when(flag == "Y", F.col("star_rating"))).alias("mean_verified"),
        F.avg(F.when(flag == "N", F.col("star_rating"))).alias("mean_unverified"))
    return out.withColumn("rating_gap", F.col("mean_verified") - F.col("mean_unverified")).orderBy(
        "product_category")


VERIFIED_RATING_GAP_BY_CATEGORY_SQL = f"""
WITH r AS (
  SELECT product_category, star_rating, {_DUCK_YES_NO.format(c='verified_purchase')} AS flag
  FROM product_reviews WHERE star_rating BETWEEN 1 AND 5)
SELECT product_category, count(*) FILTER (WHERE flag = 'Y') AS n_verified, count(*) FILTER (WHERE flag = 'N') AS n_unverified,
       avg(CASE WHEN flag = 'Y' THEN star_rating END) AS mean_verified,
       avg(CASE WHEN flag = 'N' THEN star_rating END) AS mean_unverified,
       avg(CASE WHEN flag = 'Y' THEN star_rating END) - avg(CASE WHEN flag = 'N' THEN star_rating END) AS rating_gap
FROM r GROUP BY product_category ORDER BY product_category
"""


def late_arrivals_by_marketplace(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Lines landing more than ``late_days`` after their review date, per normalised marketplace.

    Lines without a parsable review date are counted as ``n_undated`` and
    are not judged late or on time.
    """
    day = strict_date("review_date")
    delay = F.datediff(utc_day("landed_at"), day)
    df = reviews(spark, data_dir).select(code("marketplace").alias("marketplace"), delay.alias("_delay"))
    out = df.groupBy("marketplace").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("_delay").isNull()).alias("n_undated"),
        F.count_if(F.col("_delay") > late_days).alias("n_late"), F.max("_delay").alias("max_delay_days"))
    return out.withColumn("late_share", F.try_divide(F.col("n_late"), F.col("n_lines") - F.col("n_undated"))) \
        .orderBy(F.asc_nulls_last("marketplace"))


LATE_ARRIVALS_BY_MARKETPLACE_SQL = f"""
WITH r AS (
  SELECT CASE WHEN upper(trim(marketplace)) <> '' THEN upper(trim(marketplace)) END AS marketplace,
         date_diff('day', {_DUCK_DATE}, CAST(landed_at AS DATE)) AS d
  FROM product_reviews)
SELECT marketplace, count(*) AS n_lines, count(*) FILTER (WHERE d IS NULL) AS n_undated, count(*) FILTER (WHERE d > 30) AS n_late,
       CAST(max(d) AS INTEGER) AS max_delay_days,
       CASE WHEN count(*) - count(*) FILTER (WHERE d IS NULL) > 0
            THEN count(*) FILTER (WHERE d > 30) / (count(*) - count(*) FILTER (WHERE d IS NULL)) END AS late_share
FROM r GROUP BY marketplace ORDER BY marketplace NULLS LAST
"""


def helpful_vote_ratio_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all votes that were helpful, per 1-5 star rating, over lines with both counts."""
    df = (reviews(spark, data_dir).where(F.col("star_rating").between(1, 5)
                                         & F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull()))
    out = df.groupBy("star_rating").agg(F.count(F.lit(1)).alias("n_reviews"),
                                        F.sum("helpful_votes").alias("helpful_votes"),
                                        F.sum("total_votes").alias("total_votes"))
    return out.withColumn("helpful_ratio", F.try_divide(F.col("helpful_votes"), F.col("total_votes"))) \
        .orderBy("star_rating")


HELPFUL_VOTE_RATIO_BY_RATING_SQL = """
SELECT star_rating, count(*) AS n_reviews, CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes,
       CAST(sum(total_votes) AS BIGINT) AS total_votes,
       CASE WHEN sum(total_votes) <> 0 THEN sum(helpful_votes) / sum(total_votes) END AS helpful_ratio
FROM product_reviews
WHERE star_rating BETWEEN 1 AND 5 AND helpful_votes IS NOT NULL AND total_votes IS NOT NULL
GROUP BY star_rating ORDER BY star_rating
"""


def vine_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews written in the Vine programme per category, over lines with a known flag."""
    flag = yes_no("vine")
    out = reviews(spark, data_dir).groupBy("product_category").agg(
        F.count_if(flag == "Y").alias("n_vine"), F.count_if(flag == "N").alias("n_other"),
        F.count_if(flag.isNull()).alias("n_unknown"))
    share = F.try_divide(F.col("n_vine"), F.col("n_vine") + F.col("n_other"))
    return out.withColumn("vine_share", share).orderBy(F.desc_nulls_last("vine_share"), "product_category")


VINE_SHARE_BY_CATEGORY_SQL = f"""
WITH r AS (SELECT product_category, {_DUCK_YES_NO.format(c='vine')} AS flag FROM product_reviews)
SELECT product_category, count(*) FILTER (WHERE flag = 'Y') AS n_vine, count(*) FILTER (WHERE flag = 'N') AS n_other,
       count(*) FILTER (WHERE flag IS NULL) AS n_unknown,
       CASE WHEN count(*) FILTER (WHERE flag IS NOT NULL) > 0 THEN count(*) FILTER (WHERE flag = 'Y') / count(*) FILTER (WHERE flag IS NOT NULL) END
         AS vine_share
FROM r GROUP BY product_category ORDER BY vine_share DESC NULLS LAST, product_category
"""


def top_reviewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most review lines, with distinct reviews and mean 1-5 rating.

    Counting is partial per task before the shuffle, so a best-seller that
    holds a large share of all lines does not overload one task.
    """
    rated = F.when(F.col("star_rating").between(1, 5), F.col("star_rating"))
    out = reviews(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("review_id").alias("n_reviews"),
        F.avg(rated).alias("avg_rating"))
    return out.orderBy(F.desc("n_lines"), "product_id").limit(k)


TOP_REVIEWED_PRODUCTS_SQL = """
SELECT product_id, count(*) AS n_lines, count(DISTINCT review_id) AS n_reviews,
       avg(CASE WHEN star_rating BETWEEN 1 AND 5 THEN star_rating END) AS avg_rating
FROM product_reviews GROUP BY product_id ORDER BY n_lines DESC, product_id LIMIT 10
"""
