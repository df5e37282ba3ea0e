"""Warehouse-style storage: bounded columns, bucketed and sorted tables, exports, codec reports."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources.tables import rebalanced, value_bytes

# Parquet codecs Spark can write without extra native libraries.
PARQUET_CODECS = ("uncompressed", "snappy", "gzip", "lz4_raw", "zstd")

# Size of a bucket before compression, and the least number of buckets as a power of two.
BUCKET_BYTES = 512 << 20
MIN_BUCKET_BITS = 3


def first_overflow(bounds: dict[str, int]) -> Column:
    """Name of the first column (in ``bounds`` order) whose non-null value exceeds its length bound."""
    checks = [F.when(F.length(F.col(c)) > n, F.lit(c)) for c, n in bounds.items()]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def bucket_count(df: DataFrame) -> int:
    """Buckets of about ``BUCKET_BYTES`` for the values of ``df``: a power of two, so that tables of different sizes still join bucket by bucket."""
    return 1 << max(MIN_BUCKET_BITS, math.ceil(math.log2(max(1, value_bytes(df) / BUCKET_BYTES))))


def write_clustered(df: DataFrame, name: str, location: str, bounds: dict[str, int], dist_key: str,
                    sort_key: str, buckets: int | None = None, codec: str = "zstd", reject_name: str | None = None,
                    reject_location: str | None = None) -> DataFrame:
    """Store rows that fit their column bounds as a bucketed, sorted, compressed table.

    Rows with any value longer than its bound are written, with the failing
    column, to the reject table. Without ``buckets`` their number follows from
    the size of the rows. Rows are rebalanced by the distribution key
    into as many shuffle partitions as buckets, so a task writes one file per
    bucket it holds; adaptive execution splits a bucket that a very frequent
    key makes too large.
    """
    failing = first_overflow(bounds)
    buckets = buckets or bucket_count(df)
    stored = rebalanced(df.where(failing.isNull()), dist_key, partitions=buckets)
    (stored.write.mode("errorifexists").format("parquet").option("compression", codec)
     .option("path", location).bucketBy(buckets, dist_key).sortBy(sort_key).saveAsTable(name))
    if reject_name is not None:
        (df.where(failing.isNotNull()).withColumn("failed_column", failing)
         .write.mode("errorifexists").format("parquet").option("compression", codec)
         .option("path", reject_location).saveAsTable(reject_name))
    return df.sparkSession.table(name)


def unload_parquet(df: DataFrame, path: str, partition_by: list[str], codec: str = "snappy") -> None:
    """Export a query result as partitioned Parquet, written in parallel.

    Rows are rebalanced by the partition columns first, so each task writes
    to few folders and a very large partition value is still split over tasks.
    """
    (rebalanced(df, *partition_by).write.mode("errorifexists").option("compression", codec)
     .partitionBy(*partition_by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """Read Parquet partitioned by a text column that is never null, with its values exactly as written.

    The schema keeps values such as ``01`` from turning into numbers. Partition folders
    don't tell an empty text from a null, so null is read as empty text.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(""))).select(*schema.fieldNames())


def _footer_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for codec, uri in zip(*(batch.column(c).to_pylist() for c in ("codec", "file")), strict=True):
            files, path = FileSystem.from_uri(uri)
            footer = pq.read_metadata(path, filesystem=files)
            columns = [footer.row_group(g).column(c) for g in range(footer.num_row_groups) for c in range(footer.num_columns)]
            out += [(codec, c.path_in_schema, c.total_compressed_size) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))],
                                         ["codec", "column_name", "stored_bytes"])


def compression_report(spark: SparkSession, df: DataFrame, root: str,
                       codecs: tuple[str, ...] = PARQUET_CODECS) -> DataFrame:
    """Stored bytes and saving per column for each codec.

    The rows are written once per codec. The tasks that then list the written files read
    their Parquet footers, from any file system that Arrow can open, and the sizes are summed
    per (codec, column). ``saving`` is 1 - stored / uncompressed, where
    uncompressed is the same column's size under the 'uncompressed' codec.
    """
    files = []
    for codec in codecs:
        path = f"{root}/{codec}"
        df.write.mode("errorifexists").option("compression", codec).parquet(path)
        files.append(spark.read.parquet(path).select(F.lit(codec).alias("codec"), F.col("_metadata.file_path").alias("file")).distinct())
    sizes = (reduce(DataFrame.union, files).mapInArrow(_footer_sizes, "codec string, column_name string, stored_bytes long")
             .groupBy("codec", "column_name").agg(F.sum("stored_bytes").alias("stored_bytes")))
    base = sizes.where(F.col("codec") == "uncompressed").select(
        "column_name", F.col("stored_bytes").alias("uncompressed_bytes"))
    return (sizes.join(base, "column_name", "left")
            .select("codec", "column_name", "stored_bytes", "uncompressed_bytes",
                    F.when(F.col("uncompressed_bytes") > 0,
                           1 - F.col("stored_bytes") / F.col("uncompressed_bytes")).alias("saving")))
