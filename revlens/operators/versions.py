"""Keeping one current row per key: the most recently landed version wins.

The review table is stored as Parquet partitioned by a hash bucket of the
key. An upsert reads only the buckets its incoming rows touch, merges them
with the incoming rows, and overwrites just those buckets; untouched
buckets are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir
from revlens.sources.tables import read_existing, rebalanced

BUCKET = "key_bucket"


def key_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``.

    A max over (version, row) structs, combined map-side, so exact repeats
    and many versions of a hot key collapse before the shuffle. Among rows
    sharing the greatest version the struct order picks one deterministically.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = df.groupBy(key).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_v"))
    return best.select(*[F.col(key) if c == key else F.col("_v").getField(c).alias(c) for c in df.columns])


def upsert_latest(spark: SparkSession, incoming: DataFrame, path: str, key: str, version: str,
                  buckets: int = 64) -> DataFrame:
    """Merge ``incoming`` into the bucketed Parquet folder at ``path``; return the merged table.

    Merging the same rows again, or any older version, changes nothing.
    """
    ensure_checkpoint_dir(spark)
    cols = incoming.columns
    staged = incoming.withColumn(BUCKET, key_bucket(key, buckets))
    current = read_existing(spark, path)
    if current is not None:
        touched = staged.select(BUCKET).distinct()
        existing = current.join(F.broadcast(touched), BUCKET, "left_semi").select(*cols, BUCKET)
        staged = existing.unionByName(staged)
    merged = latest_versions(staged.drop(BUCKET), key, version).withColumn(BUCKET, key_bucket(key, buckets))
    # The merged buckets are materialized before they replace the ones they were read from.
    merged = merged.checkpoint(eager=True)
    (rebalanced(merged, BUCKET, partitions=buckets).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    return spark.read.parquet(path).select(*cols)
