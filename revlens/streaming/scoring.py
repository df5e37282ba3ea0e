"""Scoring requests continuously as they arrive.

Each micro-batch is scored as an ordinary DataFrame (distinct payload texts
once each) and written to a folder named after its batch id, replacing any
earlier attempt of the same batch. With the checkpoint this gives exactly
one reply per request across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revlens.operators.models import TextClassifier
from revlens.plans.model_queries import fit_text_classifier, score_requests
from revlens.session import run_dir
from revlens.sources.tables import stream_source

REQUEST_DDL = "request_id bigint, received_at timestamp, variant string, content_type string, payload string"
REPLY_COLUMNS = ["request_id", "received_at", "status", "predicted_label", "probability", "reply"]


def start_request_scoring(spark: SparkSession, model: TextClassifier, source: str, output: str,
                          checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                          glob: str | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(REQUEST_DDL).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (score_requests(model, batch).write.mode("overwrite")
         .parquet(f"{output}/batch_id={batch_id}"))

    writer = reader.load(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_replies(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*REPLY_COLUMNS)


def stream_score_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Train the text classifier, score the request file as a stream until caught up, return the replies."""
    base = root or run_dir(spark, "request_stream")
    model, _ = fit_text_classifier(spark, data_dir)
    source, file_name = stream_source(spark, data_dir, "score_requests")
    query = start_request_scoring(spark, model, source, f"{base}/replies", f"{base}/checkpoint", glob=file_name)
    query.awaitTermination()
    return read_replies(spark, f"{base}/replies")
