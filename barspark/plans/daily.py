"""The daily job: apply new vendor responses to kept tables, update features, forecast the next close.

Five tables live under one folder: ``bars`` and ``features``, to which each run
adds the symbols it changed; ``applied``, the responses that replaced a symbol's
bars so far; ``scaler``, each symbol's least and greatest features; and
``forecasts``.  A run touches only symbols with a response newer than the one
applied before, so its cost follows what changed, not the length of history.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.models import linear, saved
from barspark.models.saved import LinearModel
from barspark.operators import clean, dataset, indicators
from barspark.plans.scoring import FORECAST_MODEL_ID
from barspark.session import work_path
from barspark.sources import vendor
from barspark.sources.sinks import BAR_SCHEMA, FEATURE_SCHEMA, add_run, last_run_facts, read_bars, symbol_group
from barspark.sources.tables import read_table

APPLIED_SCHEMA = "symbol string, fetch_id bigint, fetched_at timestamp"


def start_tables(file_bars: DataFrame, out: str) -> None:
    """Write the bar and feature tables of cleaned file bars, with no response applied yet."""
    spark = file_bars.sparkSession
    add_run(file_bars.select(*BAR_SCHEMA.fieldNames()), f"{out}/bars", 0, clean.BAR_ORDER)
    _keep_features(indicators.feature_table(spark.read.schema(BAR_SCHEMA).parquet(f"{out}/bars")), out, 0)
    spark.createDataFrame([], APPLIED_SCHEMA).write.mode("overwrite").parquet(f"{out}/applied")


def _keep_features(features: DataFrame, out: str, run: int, symbols: DataFrame | None = None) -> None:
    """Add the features of a run's symbols, and their least and greatest.

    ``symbols`` names symbols that may have lost all their rows: each gets a row
    without ``row_no``, so that the features of earlier runs no longer count.
    """
    rows = features.select(*FEATURE_SCHEMA.fieldNames())
    if symbols is not None:
        rows = rows.unionByName(symbols.distinct(), allowMissingColumns=True)
    add_run(rows, f"{out}/features", run, ["row_no"])
    written = features.sparkSession.read.schema(FEATURE_SCHEMA).parquet(f"{out}/features").where((F.col("run") == run) & F.col("row_no").isNotNull())
    dataset.write_scaler_state(written, f"{out}/scaler", run, symbols)


#: Most changed symbols that are sent to every executor, to read only their folders.
PRUNE_SYMBOLS = 1_000_000


def bars_of_run(spark: SparkSession, out: str, due: DataFrame, run: int) -> DataFrame:
    """The bars of the symbols that ``run`` changed.  Only their folders are read, which Spark picks while it runs."""
    symbols = due.where(F.col("run") == run).select("symbol", symbol_group())
    if due.count() <= PRUNE_SYMBOLS:
        symbols = F.broadcast(symbols)
    return read_bars(spark, f"{out}/bars", of=symbols)


def newest_applied(spark: SparkSession, out: str) -> DataFrame:
    """Per symbol, the response its bars come from: ``fetch_id`` and ``fetched_at``."""
    applied = spark.read.schema(APPLIED_SCHEMA).parquet(f"{out}/applied")
    last = F.max(F.struct("fetched_at", "fetch_id")).alias("last")
    return applied.groupBy("symbol").agg(last).select("symbol", "last.fetch_id", "last.fetched_at")


def apply_responses(payloads: DataFrame, out: str) -> None:
    """Replace the bars and features of every symbol with a valid response newer than the applied one.

    Late and repeated responses change nothing.  A response without a usable
    day still removes the symbol's old rows.  The response is noted as applied
    last, so a run that failed half-way is repeated in full by the next one.
    """
    spark = payloads.sparkSession
    before = newest_applied(spark, out).select(
        F.col("symbol").alias("of"), F.struct("fetched_at", "fetch_id").alias("last")
    )
    newest = vendor.newest_valid(payloads)
    newer = F.col("last").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("last"))
    due_path = work_path(spark, "due_responses")
    run = time.time_ns()
    due = newest.join(before, F.col("symbol").eqNullSafe(F.col("of")), "left").where(newer).select(*newest.columns, F.lit(run).alias("run"))
    due.write.parquet(due_path)
    due = spark.read.schema(due.schema).parquet(due_path)

    add_run(vendor.bars_of(due, mark_symbols=True), f"{out}/bars", run, clean.BAR_ORDER)
    _keep_features(indicators.feature_table(bars_of_run(spark, out, due, run)), out, run, due.select("symbol"))
    due.select("symbol", "fetch_id", "fetched_at").write.mode("append").parquet(f"{out}/applied")


def write_forecasts(spark: SparkSession, model: LinearModel, out: str) -> DataFrame:
    """Forecast each symbol's next close from its last feature row; write and return a row per symbol.

    A symbol whose bars were all removed keeps its row, with counts of 0.
    """
    facts = {
        "fetch_id": "bigint", "bars": "bigint", "feature_rows": "bigint", "last_date": "date", "close": "double", "forecast": "double",
    }
    last = F.max_by(F.struct("date", "close", linear.prediction(model).alias("forecast")), "row_no")
    bars = last_run_facts(spark, f"{out}/bars", BAR_SCHEMA, bars=F.count("date"))
    features = last_run_facts(spark, f"{out}/features", FEATURE_SCHEMA, feature_rows=F.count("row_no"), last=last)
    features = features.select("symbol", "feature_rows", F.col("last.date").alias("last_date"), "last.close", "last.forecast")
    parts = [bars, features, newest_applied(spark, out).select("symbol", "fetch_id")]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("symbol").agg(
        *[F.max(c).cast(t).alias(c) for c, t in facts.items()]
    )
    rows.fillna(0, ["bars", "feature_rows"]).write.mode("overwrite").parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Two days' responses applied in turn to the landed bars, then a next-day forecast per symbol."""
    out = work_path(spark, "daily_run")
    start_tables(clean.clean_bars(read_table(spark, root, "landed_bars")), out)
    for responses in ("vendor_payloads", "vendor_updates"):
        apply_responses(read_table(spark, root, responses), out)
    return write_forecasts(spark, saved.load_linear(read_table(spark, root, "model_params"), FORECAST_MODEL_ID), out)
