"""Jobs over the history of bars: writing it, testing forecasts year by year, and following up on requests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barspark import FEATURES, LABEL, PRICE_COLUMNS
from barspark.functions import utc_day
from barspark.models import linear, saved
from barspark.models.saved import LinearModel
from barspark.operators import history, indicators, serving
from barspark.operators.indicators import series_window
from barspark.plans.scoring import FORECAST_MODEL_ID, features_of
from barspark.plans.training import log_run, new_workspace, now
from barspark.session import work_path
from barspark.sources.tables import dealt_by_symbol, kept, read_series, read_table, table_version, write_series

SOURCES = ("landed_bars", "bar_csv_files", "vendor_payloads", "vendor_updates")

#: A next bar later than this many days is a gap in the history.
NEXT_DAYS = 4

#: Coefficients of a model, the intercept included; fewer rows do not determine it.
TERMS = len(FEATURES) + 1


def bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every bar from all sources; written in buckets by symbol, once for each state of the sources."""
    def build(path: str) -> None:
        seen = history.observations(*[read_table(spark, root, name) for name in SOURCES])
        write_series(history.bar_history(dealt_by_symbol(seen)), path, ["date", "valid_from"])

    version = "-".join(table_version(spark, root, name).rsplit("-", 1)[1] for name in SOURCES)
    types = "symbol string, date date, open double, high double, low double, close double, volume double, valid_from timestamp, valid_to timestamp"
    return read_series(spark, kept(spark, "bar_history", version, build), StructType.fromDDL(types))


# ---------------------------------------------------------------- walk-forward test


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The least matrix with the same least-squares solutions as ``rows``, whose last column is the target."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def yearly_triangles(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per year of the next bar, the training rows of all symbols reduced to one small triangular matrix.

    Each task reduces what it reads batch by batch; the small matrices are
    reduced again per year, so neither a task nor the driver holds many rows.
    """
    width = TERMS + 1
    schema = "year int, cells array<double>"

    def packed(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        cells = pa.array([m.ravel() for m in found.values()], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), cells], names=["year", "cells"])

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            years = batch.column(0).to_numpy()
            table = np.column_stack([np.ones(len(years)), *[c.to_numpy() for c in batch.columns[1:]]])
            for year in np.unique(years).tolist():
                own = table[years == year]
                found[year] = _triangle(np.concatenate([found[year], own]) if year in found else own)
        yield packed(found)

    def reduce_year(parts: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((0, width))
        for cells in parts.cells:
            matrix = _triangle(np.concatenate([matrix, np.reshape(cells, (-1, width))]))
        return pd.DataFrame({"year": parts.year.iloc[:1], "cells": [matrix.ravel()]})

    parts = rows.select("next_year", *FEATURES, f"next_{LABEL}").mapInArrow(reduce_batches, schema)
    return {r.year: np.reshape(r.cells, (-1, width)) for r in parts.groupBy("year").applyInPandas(reduce_year, schema).collect()}


def least_squares(matrix: np.ndarray, model_id: int) -> LinearModel:
    """The linear model that fits the rows behind ``matrix`` best; columns are brought to one scale to solve for it."""
    x, y = matrix[:, :-1], matrix[:, -1]
    scale = np.linalg.norm(x, axis=0)
    scale[scale == 0] = 1
    terms = (np.linalg.lstsq(x / scale, y, rcond=1e-12)[0] / scale).tolist()
    return LinearModel(model_id, terms[0], dict(zip(FEATURES, terms[1:])), horizon=1)


def walk_forward(features: DataFrame) -> tuple[DataFrame, dict[int, LinearModel]]:
    """Errors per year of a model fitted on all earlier rows, and the models.

    A row trains the models of all years after that of its next bar.  The years
    are few, so every one has its own column of errors in a single aggregate.
    """
    spark = features.sparkSession
    w = series_window()
    rows = features.select("*", F.lead(LABEL).over(w).alias(f"next_{LABEL}"), F.year(F.lead("date").over(w)).alias("next_year"), F.year("date").alias("year"))
    rows = rows.where(F.col("next_year").isNotNull())
    counts = {r.next_year: r["count"] for r in rows.groupBy("next_year").count().collect()}
    triangles = yearly_triangles(rows)
    models, train_rows = {}, {}
    for (year,) in rows.select("year").distinct().sort("year").collect():
        earlier = [y for y in sorted(triangles) if y < year]
        train_rows[year] = sum(counts[y] for y in earlier)
        if train_rows[year] >= TERMS:
            models[year] = least_squares(np.concatenate([triangles[y] for y in earlier]), year)
    predicted = F.lit(None).cast("double")
    for year, model in models.items():
        predicted = F.when(F.col("year") == year, linear.prediction(model)).otherwise(predicted)
    known = spark.createDataFrame(sorted(train_rows.items()), "year int, train_rows bigint")
    off, naive = F.col(f"next_{LABEL}") - F.col("predicted"), F.col(f"next_{LABEL}") - F.col(LABEL)
    errors = rows.withColumn("predicted", predicted).groupBy("year").agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg(off**2)).alias("test_rmse"), F.avg(F.abs(off)).alias("test_mae"),
        F.sqrt(F.avg(naive**2)).alias("naive_rmse"), F.avg(F.abs(naive)).alias("naive_mae"),
    )
    columns = ["year", "train_rows", "test_rows", "test_rmse", "test_mae", "naive_rmse", "naive_mae"]
    return errors.join(F.broadcast(known), "year").select(columns), models


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether a next-day model, refitted each year on all that was known by then, would have beaten repeating the last close."""
    ws, started = new_workspace(spark, "walk_forward"), now()
    features, features_path = indicators.feature_table(history.bars_as_of(bar_history(spark, root))), f"{ws.root}/features"
    write_series(features, features_path, ["row_no"])
    results, models = walk_forward(read_series(spark, features_path, features.schema))
    results.coalesce(1).write.parquet(f"{ws.root}/years")
    results = spark.read.parquet(f"{ws.root}/years")
    for row in results.sort("year").collect():
        model = models.get(row.year)
        terms = {"year": row.year, "train_rows": row.train_rows} | ({"intercept": model.intercept, **model.coef} if model else {})
        log_run(spark, ws, "linear_regression", terms, Row(**{k: row[k] for k in ("test_rmse", "test_mae")}), started)
    return results


# ---------------------------------------------------------------- requests


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For each answered request: the forecast of its next close, the symbol its bars belong to, and the close that followed."""
    model = saved.load_linear(read_table(spark, root, "model_params"), FORECAST_MODEL_ID)
    bars = bar_history(spark, root)
    out = work_path(spark, "request_outcomes")
    outcomes(read_table(spark, root, "prediction_requests"), bars, model).write.parquet(f"{out}/requests")
    found = spark.read.parquet(f"{out}/requests")
    known = found.where("next_close is not null")
    error = lambda c: (F.sqrt(F.avg((F.col("next_close") - F.col(c)) ** 2)).alias("rmse"), F.avg(F.abs(F.col("next_close") - F.col(c))).alias("mae"))
    known.agg(F.count("*").alias("requests"), F.struct(*error("forecast")).alias("forecast"), F.struct(*error("close")).alias("naive")).write.parquet(f"{out}/errors")
    return found


def outcomes(requests: DataFrame, bars: DataFrame, model: LinearModel) -> DataFrame:
    """A row per request that :func:`serving.request_features` can describe, matched to the history ``bars`` in any version.

    The bars of a symbol that match stay beside the request's rows, so that
    requests are parsed once and nothing is joined back to them.
    """
    values = ["date", *PRICE_COLUMNS]
    at = F.when(F.col("complete"), F.col("pos"))
    rows = serving.request_rows(requests).select("request_id", at.alias("at"), *values, linear.prediction(model).alias("forecast"))
    by_symbol = rows.join(bars.select("symbol", *values).distinct(), values, "left").groupBy("request_id", "symbol").agg(
        F.count("*").alias("count"), F.max("at").alias("at"), F.max_by(F.struct("date", "close", "forecast"), "at").alias("last")
    )
    # The most matches win, then the first name.
    best = F.min(F.when(F.col("symbol").isNotNull(), F.struct(-F.col("count"), "symbol"))).alias("best")
    answered = by_symbol.groupBy("request_id").agg(best, F.max_by("last", "at").alias("last")).where("last is not null")
    days = F.explode(F.array(*[F.date_add("last.date", n) for n in range(1, NEXT_DAYS + 1)])).alias("next_date")
    now = history.bars_as_of(bars).select("symbol", F.col("date").alias("next_date"), F.col("close").alias("next_close"))
    following = F.min(F.when(F.col("next_close").isNotNull(), F.struct("next_date", "next_close"))).alias("next")
    found = answered.select("request_id", "best.symbol", "last", days).join(now, ["symbol", "next_date"], "left").groupBy("request_id").agg(
        F.first("symbol").alias("symbol"), F.first("last").alias("last"), following
    )
    return found.select("request_id", "symbol", "last.*", "next.next_date", "next.next_close")


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per month and feature, how far the distribution over requests' bars is from that over the bars trained on."""
    requests = read_table(spark, root, "prediction_requests").withColumn("month", F.date_format(utc_day("received_at"), "yyyy-MM"))
    path = work_path(spark, "request_features")
    serving.request_features(requests, carry=("month",)).select("month", *FEATURES).write.parquet(path)
    return distances(spark.read.parquet(path), features_of(spark, root))


#: The values of each feature are dealt out by so many ranges, and one more for each RANGE_ROWS known rows.
LEAST_RANGES = 16
RANGE_ROWS = 500_000

#: Rows whose quantiles bound the ranges.
RANGE_SAMPLE = 20_000

#: Rows that a task sorts and packs at a time.
PACKED_ROWS = 200_000


def _packed(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """The distinct values of each feature and how often each came, as one row per ``month``, feature, range and some rows read."""

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        of, found = table.column(0).to_numpy(), []
        columns = [c.to_numpy() for c in table.columns[1:]]
        for month in set(of):
            own = of == month
            for i, column in enumerate(columns):
                values = np.sort(column[own])
                starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
                times, values = np.diff(np.append(starts, len(values))), values[starts]
                cuts = np.concatenate([[0], np.searchsorted(values, edges[i], "right"), [len(values)]])
                found += [(month, i, r, values[a:b], times[a:b]) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + batch.num_rows
            if size >= PACKED_ROWS:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)

    names = ["month", "feature", "range", "cells", "times"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.int64())]
    return rows.select("month", *FEATURES).mapInArrow(pack_batches, "month string, feature int, range int, cells array<double>, times array<bigint>")


def distances(requests: DataFrame, known: DataFrame) -> DataFrame:
    """The greatest difference between the cumulative shares of ``requests`` (per ``month``) and ``known``, per feature.

    It lies at a value of a request or just below one.  Values are shuffled
    once, packed and dealt out by range; each range is compared by itself, and
    the shares that lie in the ranges before it are added to its extremes.  The
    ranges come from a sample, which decides only how evenly values are dealt.
    """
    requests = requests.where("month is not null")
    asked_rows, known_rows = {r.month: r["count"] for r in requests.groupBy("month").count().collect()}, known.count()
    sample = known.select(*FEATURES).sample(min(1.0, RANGE_SAMPLE / max(1, known_rows)), seed=1).toPandas()
    parts = np.linspace(0, 1, LEAST_RANGES + known_rows // RANGE_ROWS + 1)[1:-1]
    edges = [np.unique(np.quantile(sample[f], parts, method="lower")) if len(sample) else np.zeros(0) for f in FEATURES]

    def merged(packs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """All values in order, and how many come before each and in all."""
        if packs.empty:
            return np.zeros(0), np.zeros(1)
        values, times = np.concatenate(list(packs.cells)), np.concatenate(list(packs.times))
        order = np.argsort(values)
        return values[order], np.append(0, np.cumsum(times[order]))

    def compare(packs: pd.DataFrame) -> pd.DataFrame:
        feature, place = int(packs.feature.iloc[0]), int(packs.range.iloc[0])
        every, upto = merged(packs[packs.month == ""])
        found = [("", feature, place, upto[-1], None, None)]
        for month, own in packs[packs.month != ""].groupby("month"):
            values, count = merged(own)
            off = np.concatenate([
                count[np.searchsorted(values, values, side)] / asked_rows[month] - upto[np.searchsorted(every, values, side)] / max(1, known_rows)
                for side in ("left", "right")
            ])
            found.append((month, feature, place, count[-1], off.min(), off.max()))
        return pd.DataFrame(found, columns=["month", "feature", "range", "rows", "least", "most"])

    packed = _packed(requests, edges).union(_packed(known.withColumn("month", F.lit("")), edges))
    ranges = packed.groupBy("feature", "range").applyInPandas(compare, "month string, feature int, range int, rows bigint, least double, most double")
    own, earlier = Window.partitionBy("feature", "month"), (Window.unboundedPreceding, -1)
    known_before = F.sum(F.when(F.col("month") == "", F.col("rows"))).over(Window.partitionBy("feature").orderBy("range").rangeBetween(*earlier))
    asked_before = F.sum("rows").over(own.orderBy("range").rangeBetween(*earlier))
    placed = ranges.withColumn("known_before", F.coalesce(known_before, F.lit(0))).withColumns({
        "asked_before": F.coalesce(asked_before, F.lit(0)), "request_rows": F.sum("rows").over(own)
    }).where("month <> ''")
    before = F.col("asked_before") / F.col("request_rows") - F.col("known_before") / F.lit(known_rows or None)
    ks = F.max(F.greatest(F.abs(before + F.col("least")), F.abs(before + F.col("most"))))
    name = F.get(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature"))
    return placed.groupBy("month", name.alias("feature")).agg(F.max("request_rows").alias("request_rows"), ks.alias("ks"))
