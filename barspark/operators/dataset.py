"""Model datasets built from feature rows: split, labels, arrays, scaling, sequences."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barspark import FEATURES, LABEL
from barspark.operators.clean import BAR_ORDER
from barspark.operators.indicators import SERIES_KEY, series_window


def chronological_split(
    features: DataFrame,
    test_fraction: float = 0.2,
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """Add ``split``: per series, the last ``ceil(test_fraction * n)`` rows are ``test``, the rest ``train``.

    So a single row is ``test``.  The ceiling is taken in exact integer
    arithmetic.  Rows keep their time order; nothing is shuffled at random.  Ordering by the bar order (rather
    than ``row_no``) reuses the sort the feature windows already made.
    """
    frac = Fraction(test_fraction).limit_denominator(10_000)
    p, q = frac.numerator, frac.denominator
    w = series_window(by, order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    pos = F.row_number().over(w)
    test_rows = F.floor((n * p + (q - 1)) / q)
    return features.withColumn("split", F.when(pos > n - test_rows, "test").otherwise("train"))


def forecast_features(
    features: DataFrame,
    target: str = LABEL,
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
    horizon: int = 1,
) -> DataFrame:
    """Feature rows labelled with the close ``horizon`` feature rows ahead; rows without one are dropped."""
    if horizon < 1:
        raise ValueError(f"a forecast horizon must be at least one row, got {horizon}")
    w = series_window(by, order)
    return features.withColumn(f"next_{target}", F.lead(target, horizon).over(w)).where(
        F.col(f"next_{target}").isNotNull()
    )


def feature_array(cols: Sequence[str] = FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble_features(features: DataFrame, by: Sequence[str] = SERIES_KEY, target: str = LABEL) -> DataFrame:
    """Pack the 14 features, in their fixed order, into one array next to the label."""
    return features.select(*by, "row_no", feature_array().alias("features"), F.col(target).alias("label"))


def minmax_stats(features: DataFrame, cols: Sequence[str] = (*FEATURES, LABEL)) -> DataFrame:
    """Scaler state: one row per column with its minimum and maximum, from one aggregate."""
    agg = features.agg(*[F.struct(F.min(c).alias("min"), F.max(c).alias("max")).alias(c) for c in cols])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`.min").alias("min"), F.col(f"`{c}`.max").alias("max")) for c in cols])
    )
    return agg.select(stacked.alias("s")).select("s.column", "s.min", "s.max")


def write_scaler_state(features: DataFrame, path: str, run: int, symbols: DataFrame | None = None) -> None:
    """Add each symbol's minimum and maximum of every column to the scaler state at ``path``.

    A later ``run`` replaces what earlier ones noted of a symbol, and only
    symbols in ``features`` are touched; ``symbols`` names some that may have
    lost all their rows.
    """
    cols = (*FEATURES, LABEL)
    own = features.groupBy("symbol").agg(*[F.struct(F.min(c).alias("min"), F.max(c).alias("max")).alias(c) for c in cols])
    if symbols is not None:
        own = symbols.distinct().join(own, "symbol", "left")
    own.select(F.lit(run).cast("long").alias("run"), "symbol", *cols).write.mode("append").parquet(path)


def read_scaler_state(spark: SparkSession, path: str) -> DataFrame:
    """The scaler state over all symbols, as :func:`minmax_stats` gives it, merged from each symbol's latest one."""
    cols = (*FEATURES, LABEL)
    latest = spark.read.parquet(path).groupBy("symbol").agg(F.max_by(F.struct(*cols), "run").alias("own"))
    rows = latest.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"own.{c}").alias("range")) for c in cols])).alias("s"))
    return rows.groupBy("s.column").agg(F.min("s.range.min").alias("min"), F.max("s.range.max").alias("max"))


def collect_stats(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Bring a scaler state to the driver: one row per column."""
    return {r["column"]: (r["min"], r["max"]) for r in stats.collect()}


def scaled(x: Column, lo: float, hi: float) -> Column:
    """``(x - min) / (max - min)``, unclipped; a constant column (max = min) scales to 0."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def unscaled(y: Column, lo: float, hi: float) -> Column:
    """Inverse of :func:`scaled` for a non-constant column: back to original units."""
    return y * F.lit(hi - lo) + F.lit(lo)


def minmax_transform(
    features: DataFrame,
    stats: dict[str, tuple[float, float]],
    by: Sequence[str] = SERIES_KEY,
    target: str = LABEL,
) -> DataFrame:
    """Scale every feature (as one array, in order) and the label to 0-1 with fitted statistics."""
    arr = F.array(*[scaled(F.col(c), *stats[c]) for c in FEATURES])
    return features.select(
        *by, "row_no", arr.alias("features"), scaled(F.col(target), *stats[target]).alias(f"{target}_scaled")
    )


def lookback_sequences(
    scaled_rows: DataFrame,
    lookback: int = 5,
    by: Sequence[str] = (*SERIES_KEY, "split"),
    order: Sequence[str] = ("row_no",),
    x: str = "features",
    y: str = "close_scaled",
) -> DataFrame:
    """Windows of ``lookback`` consecutive rows labelled with the next row, within each ``by`` group.

    ``x`` holds the rows ``t - lookback .. t - 1``, oldest first; the first
    ``lookback`` rows of a group give no sample, so sequences never cross a
    split boundary when ``split`` is part of ``by``.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    hist = F.collect_list(x).over(w.rowsBetween(-lookback, -1))
    return (
        scaled_rows.select(*by, *[c for c in order if c not in by], hist.alias("x"), F.col(y).alias("y"))
        .where(F.size("x") == lookback)
    )


def linear_identity_check(features: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series, how far rows are from ``close = 5*ma5 - close_lag_1 - ... - close_lag_4``."""
    implied = 5 * F.col("ma5") - F.col("close_lag_1") - F.col("close_lag_2") - F.col("close_lag_3") - F.col("close_lag_4")
    return features.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col(LABEL) - implied)).alias("max_abs_residual")
    )
