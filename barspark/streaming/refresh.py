"""Keep the refreshed bar table current while vendor responses stream in.

The stream keeps one piece of state per symbol: the newest valid response
seen so far (latest ``fetched_at``, ties to the larger ``fetch_id``), as a
streaming ``max_by`` aggregate in update mode.  A late response that is older
than the current one never changes the state, and a repeated response changes
nothing, so arrival order and batch sizes do not matter.  Each micro-batch
rewrites, with dynamic partition overwrite, the bar partitions of exactly the
symbols whose state it touched; replaying a batch after a failure writes the
same partitions again.  State and progress live in the checkpoint folder, so
a restart resumes without loss or double effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barspark.sources import vendor
from barspark.sources.sinks import write_bars

PAYLOAD_SCHEMA = "fetch_id bigint, symbol string, fetched_at timestamp, output_size string, payload string"


def newest_per_symbol(stream: DataFrame) -> DataFrame:
    """Streaming state: per symbol, the newest valid response (id, time and series text)."""
    return vendor.newest_valid(stream, dedupe=False)


def upsert_batch(table: str):
    """A ``foreachBatch`` function that replaces the partitions of the symbols in the batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        bars = vendor.bars_of(batch.select("symbol", "_series"), mark_symbols=True)
        write_bars(bars, table, replace="partitions")

    return run


def start_refresh_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the refresh stream from landed response files at ``source`` (a folder or glob) into ``table``."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    writer = (
        newest_per_symbol(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
