"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw inputs of the review workload, one Parquet dataset each.
REVIEW_TABLES = (
    "product_reviews",
    "clothing_reviews",
    "score_requests",
    "model_logits",
    "tuning_trials",
    "training_logs",
    "metric_history",
    "archived_vote_counts",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there yet. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the files of a table, and the file name to keep to, if any.

    A table of several part files is a folder of its own. A table in a single
    file is read from the folder that holds it, as a stream needs a folder.
    """
    path = table_path(data_dir, name)
    return (path, None) if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def rebalanced(df: DataFrame, *cols: str, partitions: int | None = None) -> DataFrame:
    """Cluster rows by ``cols`` before a partitioned or bucketed write.

    The rebalance hint lets adaptive execution merge small partitions and
    split skewed ones, so each task writes few files per output folder and
    a value holding a large share of the rows is still written by many
    tasks. With ``partitions`` equal to a table's bucket count, shuffle
    partition and bucket coincide (both hash the same columns the same way).
    """
    args = ([partitions] if partitions else []) + list(cols)
    return df.hint("rebalance", *args)


def value_bytes(df: DataFrame) -> int:
    """About how many bytes the values of ``df`` take: the texts' lengths and 16 bytes a value."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    return df.agg(F.sum(reduce(add, texts, F.lit(16 * len(df.columns))))).first()[0] or 0
