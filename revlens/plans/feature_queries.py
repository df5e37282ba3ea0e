"""Preparing reviews for models: apparel reviews by sentiment, stored as features, and all reviews by star rating.

For the sentiment model:
Drop incomplete rows -> label sentiment and class id -> dense review ids ->
balance the classes -> split 90/5/5 per class -> encode the kept reviews
into 128 subword ids -> write the split folders -> append to the feature table.
Encoding runs after balancing, so discarded rows are never tokenized.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.labels import is_known_rating, sentiment_to_class_id, to_sentiment
from revlens.operators import sampling
from revlens.operators.text_features import DEFAULT_MAX_LEN, encode_text
from revlens.plans.sentiment_queries import DATABASE, database_dir
from revlens.session import run_dir
from revlens.sources.catalog import create_database
from revlens.sources.feature_store import feature_ingest, feature_label_counts, feature_query, feature_table_create
from revlens.sources.tables import read_table
from revlens.sources.text_files import read_delimited, write_delimited

SPLIT_FRACTIONS = {"train": 0.90, "validation": 0.05, "test": 0.05}

FEATURE_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("sentiment", T.IntegerType()),
    T.StructField("label_id", T.IntegerType()), T.StructField("input_ids", T.StringType()),
    T.StructField("review_body", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("split_type", T.StringType()),
])


def encoded_reviews(spark: SparkSession, data_dir: str, seed: int = 42,
                    max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Balanced, split apparel reviews with their subword ids, mask and segment ids (arrays)."""
    return encode_text(balanced_reviews(spark, data_dir, seed), "review_text", max_len)


def balanced_reviews(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Complete apparel reviews with sentiment, class id and dense review id, balanced and split 90/5/5.

    A rating outside 1-5 on a complete row stops the job.
    """
    raw = read_table(spark, data_dir, "clothing_reviews").na.drop("any")
    labelled = raw.select("row_index", "review_text", to_sentiment("rating").alias("sentiment"))
    labelled = labelled.withColumn("label_id", sentiment_to_class_id("sentiment", strict=True))
    ids = sampling.dense_ids(labelled, "row_index", "review_id")
    return sampling.balance_and_split(ids, ["sentiment"], ["review_id"], SPLIT_FRACTIONS, seed)


def prepared_reviews(spark: SparkSession, data_dir: str, run_time: str, seed: int = 42,
                     max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """The feature records of :func:`encoded_reviews`: ids as a JSON list, the run time as ``date``."""
    encoded = encoded_reviews(spark, data_dir, seed, max_len)
    return encoded.select(F.col("review_id").cast("long"), "sentiment", "label_id",
                          F.to_json("input_ids").alias("input_ids"), F.col("review_text").alias("review_body"),
                          F.lit(run_time).alias("date"), "split_type")


def store_sentiment_features(spark: SparkSession, data_dir: str, table: str | None = None, seed: int = 42,
                             output_dir: str | None = None) -> tuple[str, str]:
    """Prepare the records, write tab-separated split folders, append them to the feature table.

    Returns (feature table name, run time). Without ``table`` a new table is
    created for the run.
    """
    run_time = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    root = output_dir or run_dir(spark, "sentiment_features")
    splits_dir, table_dir = f"{root}/splits", f"{root}/feature_table"
    write_delimited(prepared_reviews(spark, data_dir, run_time, seed), splits_dir, sep="\t", header=True,
                    partition_by=["split_type"])
    written = read_delimited(spark, splits_dir, FEATURE_SCHEMA, sep="\t").select(*FEATURE_SCHEMA.fieldNames())
    create_database(spark, DATABASE, location=database_dir(spark))
    name = f"{DATABASE}.{table or 'sentiment_features_' + uuid.uuid4().hex[:12]}"
    feature_table_create(spark, name, FEATURE_SCHEMA, "review_id", "date", table_dir)
    feature_ingest(spark, name, written)
    return name, run_time


def prepare_sentiment_features(spark: SparkSession, data_dir: str, table: str | None = None,
                               seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """The records of one preparation run, as stored in the feature table."""
    name, run_time = store_sentiment_features(spark, data_dir, table, seed, output_dir)
    return spark.table(name).where(F.col("date") == run_time)


def feature_split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records per sentiment after one preparation run into an empty feature table."""
    name, _ = store_sentiment_features(spark, data_dir)
    return feature_label_counts(spark, name)


# Balancing leaves every sentiment of the complete rows with exactly m records.
FEATURE_SPLIT_LABEL_COUNTS_SQL = """
WITH c AS (
  SELECT CAST(CASE WHEN rating <= 2 THEN -1 WHEN rating = 3 THEN 0 ELSE 1 END AS INTEGER) AS sentiment,
         count(*) AS n
  FROM clothing_reviews WHERE COLUMNS(*) IS NOT NULL GROUP BY 1)
SELECT sentiment, (SELECT min(n) FROM c) AS count_reviews FROM c
"""


def feature_split_export(spark: SparkSession, data_dir: str, split: str = "train", k: int = 5,
                         output_dir: str | None = None) -> DataFrame:
    """Read ``k`` stored records of one split and export them as CSV with a header, no index."""
    name, _ = store_sentiment_features(spark, data_dir)
    out = output_dir or run_dir(spark, "feature_export")
    write_delimited(feature_query(spark, name, split, k), out, sep=",", header=True)
    return read_delimited(spark, out, FEATURE_SCHEMA, sep=",")


def export_training_records(spark: SparkSession, data_dir: str, seed: int = 42,
                            output_dir: str | None = None) -> DataFrame:
    """Write each prepared review's ids, mask, segment ids and label as Parquet files, one folder per split.

    Every task writes its own file for each split it holds, in one pass.
    Returns the records read back, with their split.
    """
    root = output_dir or run_dir(spark, "training_records")
    as_long = "array<bigint>"
    records = encoded_reviews(spark, data_dir, seed).select(
        "split_type", F.col("input_ids").cast(as_long).alias("input_ids"),
        F.col("input_mask").cast(as_long).alias("input_mask"),
        F.col("segment_ids").cast(as_long).alias("segment_ids"),
        F.array(F.col("label_id").cast("bigint")).alias("label_ids"))
    records.write.partitionBy("split_type").parquet(root)
    return spark.read.schema(records.schema).parquet(root).select("input_ids", "input_mask", "segment_ids", "label_ids", "split_type")


def balanced_ratings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Product reviews with a body and 1-5 stars, as many of each rating as the rarest one has, split 90/5/5 per rating.

    Every delivered line counts, repeats included. Lines are ranked by what is returned of them, so lines that tie are alike.
    """
    rated = (read_table(spark, data_dir, "product_reviews").where(is_known_rating("star_rating") & F.col("review_body").isNotNull())
             .select("review_id", "star_rating", "review_body"))
    return sampling.balance_and_split(rated, ["star_rating"], rated.columns, SPLIT_FRACTIONS, seed)


def prepare_star_rating_records(spark: SparkSession, data_dir: str, seed: int = 42, max_len: int = 64,
                                output_dir: str | None = None) -> DataFrame:
    """Training records of a star rating model: balanced reviews with the subword ids of their bodies.

    Only reviews that are kept are tokenized. Writes a folder for each split and returns the records read back.
    """
    root = output_dir or run_dir(spark, "star_rating_records")
    records = encode_text(balanced_ratings(spark, data_dir, seed), "review_body", max_len).select(
        "review_id", "star_rating", "split_type", "input_ids", "input_mask", "segment_ids")
    records.write.partitionBy("split_type").parquet(root)
    return spark.read.schema(records.schema).parquet(root).select(*records.columns)
