"""Loading, versioning and storing the product review table."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from revlens.functions.dates import review_year, strict_date
from revlens.operators.versions import upsert_latest
from revlens.plans.sentiment_queries import DATABASE, database_dir
from revlens.session import run_dir
from revlens.sources.catalog import convert_to_parquet, create_database, refresh_table, register_table
from revlens.sources.schemas import CLOTHING_DDL, RAW_REVIEW_SCHEMA, REVIEW_TABLE_COLUMNS
from revlens.sources.tables import read_table, table_path
from revlens.sources.warehouse import compression_report as codec_report
from revlens.sources.warehouse import read_partitioned, unload_parquet, write_clustered
from revlens.sources.text_files import TSV_OPTIONS, read_tsv, scan_csv, scan_matching_files, write_tsv

# Length bounds (characters) of the warehouse review columns; other columns are unbounded.
WAREHOUSE_BOUNDS = {
    "marketplace": 2, "customer_id": 8, "review_id": 14, "product_id": 10, "product_parent": 9,
    "product_category": 24, "vine": 1, "verified_purchase": 1, "review_headline": 128,
    "review_body": 65535, "review_date": 10,
}

WAREHOUSE_COLUMNS = ["marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
                     "product_category", "star_rating", "helpful_votes", "total_votes", "vine",
                     "verified_purchase", "review_headline", "review_body", "review_date", "year"]

RAW_TABLE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_REVIEW_SCHEMA.fields) + \
    ", source_file string, landed_at timestamp"


def _unique(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Raw review lines with ``review_date`` as a strict DATE and its ``year``; all else as delivered."""
    typed = raw.withColumn("year", review_year("review_date")).withColumn("review_date", strict_date("review_date"))
    return typed.select(*REVIEW_TABLE_COLUMNS)


def ingest_reviews_parquet(spark: SparkSession, data_dir: str, table: str | None = None,
                           location: str | None = None) -> DataFrame:
    """Declare the raw review table over the delivered file and convert it to partitioned Parquet.

    The database is created if absent; an existing target table is left
    unchanged; partition folders are registered in the catalog.
    """
    create_database(spark, DATABASE, location=database_dir(spark))
    raw_name = f"{DATABASE}.{_unique('product_reviews_raw')}"
    register_table(spark, raw_name, table_path(data_dir, "product_reviews"), RAW_TABLE_DDL, source="parquet")
    target = f"{DATABASE}.{table or _unique('product_reviews_parquet')}"
    out = location or run_dir(spark, "reviews_parquet")
    stored = convert_to_parquet(spark, typed_reviews(spark.table(raw_name)), target, out, ["product_category"])
    # The partition folders hold an empty category as null; the delivered one is never null.
    return stored.withColumn("product_category", F.coalesce("product_category", F.lit(""))).select(*REVIEW_TABLE_COLUMNS)


_DUCK_REVIEW_DATE = ("CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                     "THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END")

INGEST_REVIEWS_PARQUET_SQL = "SELECT " + ", ".join(
    f"CAST(year({_DUCK_REVIEW_DATE}) AS INTEGER) AS year" if c == "year"
    else f"{_DUCK_REVIEW_DATE} AS review_date" if c == "review_date" else c
    for c in REVIEW_TABLE_COLUMNS) + " FROM product_reviews"


def latest_review_versions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Upsert every delivered line into a review table keyed by review_id; newest landed version wins."""
    out = path or run_dir(spark, "current_reviews")
    incoming = typed_reviews(read_table(spark, data_dir, "product_reviews"))
    return upsert_latest(spark, incoming, out, "review_id", "landed_at")


def glob_to_regex(pattern: str) -> str:
    """Whole-string regex of a file-name glob: ``*`` is any run without '/', ``?`` one such character."""
    out = []
    for ch in pattern:
        out.append("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + r"\z"


def literal_prefix(pattern: str) -> str:
    cut = min([i for i in (pattern.find("*"), pattern.find("?")) if i >= 0], default=len(pattern))
    return pattern[:cut]


def reviews_by_source_file(spark: SparkSession, data_dir: str, pattern: str = "reviews/US/*.tsv.gz") -> DataFrame:
    """Lines and distinct reviews per delivered file whose name matches ``pattern``.

    The glob's literal prefix is pushed into the Parquet scan; the full
    pattern is then matched exactly.
    """
    df = read_table(spark, data_dir, "product_reviews")
    matching = df.where(F.col("source_file").startswith(literal_prefix(pattern))
                        & F.col("source_file").rlike(glob_to_regex(pattern)))
    return matching.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.count_distinct("review_id").alias("n_reviews"))


REVIEWS_BY_SOURCE_FILE_SQL = """
SELECT source_file, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews
FROM product_reviews WHERE regexp_full_match(source_file, 'reviews/US/[^/]*\\.tsv\\.gz')
GROUP BY source_file
"""


def warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "product_reviews")
    return raw.select(*[c for c in WAREHOUSE_COLUMNS if c != "year"], review_year("review_date").alias("year"))


def _store_clustered(spark: SparkSession, data_dir: str, root: str) -> str:
    create_database(spark, DATABASE, location=database_dir(spark))
    name = f"{DATABASE}.{_unique('reviews_clustered')}"
    write_clustered(warehouse_rows(spark, data_dir), name, f"{root}/table", WAREHOUSE_BOUNDS, "product_id",
                    "product_category", reject_name=f"{name}_rejects", reject_location=f"{root}/rejects")
    return name


def write_clustered_reviews(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store reviews in bounded warehouse form (bucketed by product_id, sorted, zstd); rejects aside."""
    name = _store_clustered(spark, data_dir, root or run_dir(spark, "reviews_clustered"))
    return spark.table(name).select(*WAREHOUSE_COLUMNS)


_DUCK_YEAR = ("CAST(year(CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END) AS INTEGER)")

WRITE_CLUSTERED_REVIEWS_SQL = (
    "SELECT " + ", ".join(c for c in WAREHOUSE_COLUMNS if c != "year") + f", {_DUCK_YEAR} AS year "
    "FROM product_reviews WHERE "
    + " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in WAREHOUSE_BOUNDS.items()))


def unload_reviews_parquet(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the stored warehouse table as Parquet partitioned by category; return it read back."""
    base = root or run_dir(spark, "reviews_unload")
    name = _store_clustered(spark, data_dir, base)
    out = f"{base}/export"
    unload_parquet(spark.table(name).select(*WAREHOUSE_COLUMNS), out, ["product_category"])
    schema = spark.table(name).select(*WAREHOUSE_COLUMNS).schema
    return read_partitioned(spark, out, schema, "product_category")


UNLOAD_REVIEWS_PARQUET_SQL = WRITE_CLUSTERED_REVIEWS_SQL


def compression_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stored bytes and saving per review column for every built-in Parquet codec."""
    return codec_report(spark, read_table(spark, data_dir, "product_reviews"),
                        root or run_dir(spark, "compression_report"))


def refresh_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the review table with the raw file schema, rescan the delivered files, add new columns.

    The landing columns (source_file, landed_at) exist only in the files,
    so the rescan adds them; a column no file has any more is reported.
    """
    create_database(spark, DATABASE, location=database_dir(spark))
    name = f"{DATABASE}.{_unique('product_reviews_refresh')}"
    path = table_path(data_dir, "product_reviews")
    register_table(spark, name, path, RAW_REVIEW_SCHEMA, source="parquet")
    return refresh_table(spark, name, path)


def load_review_text_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the delivered reviews as gzip tab-separated files, and load all files of that kind into a catalog table."""
    base = root or run_dir(spark, "review_text_files")
    write_tsv(read_table(spark, data_dir, "product_reviews").select(*RAW_REVIEW_SCHEMA.fieldNames()), f"{base}/delivery")
    read_tsv(spark, f"{base}/delivery", RAW_REVIEW_SCHEMA).write.parquet(f"{base}/table")
    create_database(spark, DATABASE, location=database_dir(spark))
    name = f"{DATABASE}.{_unique('product_reviews_text')}"
    register_table(spark, name, f"{base}/table", RAW_REVIEW_SCHEMA, source="parquet")
    return spark.table(name)


LOAD_REVIEW_TEXT_FILES_SQL = "SELECT " + ", ".join(RAW_REVIEW_SCHEMA.fieldNames()) + " FROM product_reviews"


# What a review must meet to be published; a null rating breaks neither bound.
BROKEN_CONSTRAINTS = {
    "complete(marketplace)": "marketplace IS NULL",
    "marketplace in (US,UK,DE,JP,FR)": "marketplace NOT IN ('US', 'UK', 'DE', 'JP', 'FR')",
    "min(star_rating) = 1": "star_rating < 1",
    "max(star_rating) = 5": "star_rating > 5",
}


def publish_valid_reviews(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write reviews that break no constraint to one table, and the others with the names of those they break to another.

    Returns the published rows, read back; the tables are the folders ``published`` and ``quarantine`` under ``root``.
    """
    base = root or run_dir(spark, "valid_reviews")
    rows = read_table(spark, data_dir, "product_reviews")
    broken = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in BROKEN_CONSTRAINTS.items()]))
    checked = rows.withColumn("broken_constraints", broken)
    checked.where(F.size("broken_constraints") > 0).write.parquet(f"{base}/quarantine")
    checked.where(F.size("broken_constraints") == 0).select(*rows.columns).write.parquet(f"{base}/published")
    return spark.read.schema(rows.schema).parquet(f"{base}/published")


PUBLISH_VALID_REVIEWS_SQL = ("SELECT * FROM product_reviews WHERE "
                             + " AND ".join(f"coalesce(NOT ({rule}), true)" for rule in BROKEN_CONSTRAINTS.values()))


def load_clothing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load delivered apparel reviews: quoted CSV whose first column is an index without a name.

    Types are found from the files and then widened to those of the review table. A number column
    that holds anything else is an error. Columns get the table's names, such as ``review_text`` for ``Review Text``.
    """
    found = scan_csv(spark, path, index_col="row_index")
    found = found.toDF(*[c.lower().replace(" ", "_") for c in found.columns])
    table = StructType.fromDDL(CLOTHING_DDL)
    wrong = [f.name for f in table.fields if not isinstance(f.dataType, StringType) and found.schema[f.name].dataType == StringType()
             and not found.where(F.col(f.name).isNotNull()).isEmpty()]
    if wrong:
        raise ValueError(f"columns that should hold whole numbers have other values: {', '.join(wrong)}")
    return found.select(*[F.col(f.name).cast(f.dataType) for f in table.fields])


def rows_per_file(spark: SparkSession, path: str, glob: str = "*.tsv.gz") -> DataFrame:
    """Count the lines of each delivered file whose name matches ``glob``, anywhere under ``path``; other files are not read."""
    lines = scan_matching_files(spark, path, glob, fmt="csv", schema=RAW_REVIEW_SCHEMA, options=TSV_OPTIONS)
    return lines.groupBy("source_file").agg(F.count("*").alias("n_rows"))
