"""Streaming jobs run to completion over the landed tables (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barspark.models import saved
from barspark.plans.payloads import REFRESH_BARS_SQL
from barspark.plans.requests import SCORE_REQUESTS_SQL
from barspark.plans.scoring import LINEAR_MODEL_ID
from barspark.session import work_path
from barspark.sources.sinks import BAR_SCHEMA, read_bars
from barspark.sources.tables import read_table
from barspark.streaming import refresh, requests


def table_glob(root: str, name: str) -> str:
    """A glob matching one landed table file, usable as a file-stream source."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_refresh_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed vendor response into a fresh bar table and return the final table."""
    work = work_path(spark, "stream_refresh")
    q = refresh.start_refresh_stream(spark, table_glob(root, "vendor_payloads"), f"{work}/bars", f"{work}/checkpoint")
    q.awaitTermination()
    return read_bars(spark, f"{work}/bars", BAR_SCHEMA)


def stream_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed request through the scorer and return the response table."""
    work = work_path(spark, "stream_score")
    model = saved.load_linear(read_table(spark, root, "model_params"), LINEAR_MODEL_ID)
    q = requests.start_scoring_stream(
        spark, table_glob(root, "prediction_requests"), f"{work}/responses", f"{work}/checkpoint", model
    )
    q.awaitTermination()
    return requests.read_responses(spark, f"{work}/responses")


STREAM_REFRESH_BARS_SQL = REFRESH_BARS_SQL
STREAM_SCORE_REQUESTS_SQL = SCORE_REQUESTS_SQL
