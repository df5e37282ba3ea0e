"""Balancing, splitting, batching and numbering jobs over the review tables.

All choices are made by seeded hash ranks (see :mod:`revlens.operators.sampling`),
so they are exact in size, repeatable, and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import is_known_rating, to_sentiment
from revlens.operators import sampling
from revlens.session import run_dir
from revlens.sources.tables import read_table, rebalanced

SPLIT_FRACTIONS = {"train": 0.90, "validation": 0.05, "test": 0.05}
CLOTHING_COLUMNS = ["row_index", "clothing_id", "age", "title", "review_text", "rating", "recommended_ind",
                    "positive_feedback_count", "division_name", "department_name", "class_name"]


def labelled_clothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apparel reviews with a rating of 1-5 and their sentiment."""
    raw = read_table(spark, data_dir, "clothing_reviews")
    return raw.where(is_known_rating("rating")).withColumn("sentiment", to_sentiment("rating"))


def balance_by_label(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every sentiment class cut to exactly the smallest class's size."""
    df = labelled_clothing(spark, data_dir).select("row_index", "sentiment")
    return sampling.balance(df, ["sentiment"], ["row_index"], seed)


def balance_by_facet(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every (product class, sentiment) cell cut to exactly the smallest cell's size."""
    df = (labelled_clothing(spark, data_dir).where(F.col("class_name").isNotNull())
          .select("row_index", F.col("class_name").alias("product_category"), "sentiment"))
    return sampling.balance(df, ["product_category", "sentiment"], ["row_index"], seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Disjoint 90/5/5 train, validation and test splits per sentiment class."""
    df = labelled_clothing(spark, data_dir).select("row_index", "sentiment")
    return sampling.stratified_split(df, ["sentiment"], ["row_index"], SPLIT_FRACTIONS, seed)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based review ids in row_index order, after dropping rows with any null."""
    df = read_table(spark, data_dir, "clothing_reviews").na.drop("any").select("row_index")
    return sampling.dense_ids(df, "row_index", "review_id")


ASSIGN_ROW_IDS_SQL = """
SELECT row_index, row_number() OVER (ORDER BY row_index) - 1 AS review_id
FROM clothing_reviews WHERE COLUMNS(*) IS NOT NULL
"""


def training_batches(spark: SparkSession, data_dir: str, size: int = 64, epochs: int = 3,
                     max_steps: int = 50, seed: int = 42) -> DataFrame:
    """Reshuffled fixed-size batches per epoch, short last batch dropped, steps capped."""
    df = (read_table(spark, data_dir, "clothing_reviews")
          .where(F.col("review_text").isNotNull() & is_known_rating("rating")).select("row_index"))
    return sampling.training_batches(df, ["row_index"], size, epochs, seed, max_steps).select(
        "epoch", "batch_id", "row_index")


def prepare_review_splits(spark: SparkSession, data_dir: str, seed: int = 42,
                          output_dir: str | None = None) -> DataFrame:
    """Balance product reviews across star ratings, split 90/5/5 per rating, write the splits.

    Every delivered line counts (repeats included); the seeded rank over all
    columns keeps distinct lines apart. Writes one folder per split and
    returns the rows read back from them.
    """
    reviews = read_table(spark, data_dir, "product_reviews").where(F.col("star_rating").between(1, 5))
    keys = reviews.columns
    split = sampling.balance_and_split(reviews, ["star_rating"], keys, SPLIT_FRACTIONS, seed)
    out = output_dir or run_dir(spark, "review_splits")
    (rebalanced(split.select("review_id", "landed_at", "star_rating", "review_body", "split_type"), "split_type")
     .write.partitionBy("split_type").parquet(out))
    return spark.read.parquet(out).select("review_id", "landed_at", "star_rating", "review_body", "split_type")
