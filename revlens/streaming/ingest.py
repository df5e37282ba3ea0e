"""Keeping the partitioned review table current as delivered review files arrive.

A Structured Streaming query reads new files with the fixed review schema,
applies the same typing as the batch conversion and appends to its own
partitioned Parquet folder. The file sink's commit log and the checkpoint
make a restart resume exactly where it stopped: no row is lost or written
twice. The folder is owned by the stream; batch jobs must not write to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from revlens.plans.storage_queries import RAW_TABLE_DDL, typed_reviews
from revlens.session import run_dir
from revlens.sources.schemas import REVIEW_TABLE_COLUMNS
from revlens.sources.tables import stream_source
from revlens.sources.text_files import read_tsv
from revlens.sources.warehouse import read_partitioned


def start_review_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "parquet",
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> StreamingQuery:
    """Start the ingest stream from ``source`` (a folder or file) into ``output``."""
    reader = spark.readStream.schema(RAW_TABLE_DDL).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    typed = typed_reviews(reader.load(source))
    writer = (typed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("product_category").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def start_text_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, schema: StructType,
                      glob: str = "*.tsv.gz", available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the lines of gzip tab-separated files to the Parquet table ``output`` as the files arrive in ``source``.

    Files are written as :func:`revlens.sources.text_files.write_tsv` does; others in the folder are ignored. The
    checkpoint knows which files are done, so a query that is started again goes on with the rest. A file with
    a line that does not fit the schema stops the query before any of its batch is added.
    """
    lines = read_tsv(spark, source, schema, glob, stream=True, max_files_per_trigger=max_files_per_trigger)
    writer = lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of the stream's folder, in table column order."""
    schema = typed_reviews(spark.createDataFrame([], RAW_TABLE_DDL)).select(*REVIEW_TABLE_COLUMNS).schema
    return read_partitioned(spark, output, schema, "product_category")


def stream_ingest_reviews(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the delivered review files as a stream until caught up; return the ingested table."""
    base = root or run_dir(spark, "review_stream")
    source, file_name = stream_source(spark, data_dir, "product_reviews")
    query = start_review_ingest(spark, source, f"{base}/table", f"{base}/checkpoint", glob=file_name,
                                max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_ingested(spark, f"{base}/table")
