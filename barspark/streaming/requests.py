"""Score scoring requests as they arrive and append one response per request.

Requests share no state, so each micro-batch is scored as an ordinary batch
(``foreachBatch``) with the model loaded once when the stream starts.
Responses are written into the sink partition of their batch id with
dynamic partition overwrite: a batch replayed after a failure replaces its
own partition instead of appending twice, and the checkpoint records which
batches are done, so a restart neither loses nor repeats responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barspark.models.forest import SavedForest
from barspark.models.saved import LinearModel
from barspark.operators import serving
from barspark.sources.sinks import write_partitioned

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, content_type string, payload string"


def score_batch(model: LinearModel | SavedForest, sink: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        responses = serving.score_requests(batch, model).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(responses, sink, ["batch_id"])

    return run


def start_scoring_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    model: LinearModel | SavedForest,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring request files at ``source`` (a folder or glob) into the response table ``sink``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(score_batch(model, sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_responses(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("request_id", "status", "model", "predictions", "metrics")
