"""Small files on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a new file; an existing one is never replaced."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(place, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, most: int) -> bytes:
    """The content of one file, or an error if it has more than ``most`` bytes."""
    found = spark.read.format("binaryFile").load(path)
    sizes = [row.length for row in found.select("length").take(2)]
    if len(sizes) != 1 or sizes[0] > most:
        raise ValueError(f"expected one file of at most {most} bytes at {path}, found sizes {sizes}")
    return bytes(found.first().content)
