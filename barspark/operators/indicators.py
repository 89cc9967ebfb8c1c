"""Rolling indicators over each series of bars.

Every frame counts rows, not days, and an indicator is NULL until its frame
holds ``n`` non-NULL values.  All windows of one call share the same partition
and order specification, so the whole feature table costs one shuffle (by
series key) and one sort; the window operators stack on that ordering.

A series is one task.  That suits daily bars: after cleaning, a symbol holds at
most one row per trading day and revision, so the largest task is bounded by
the calendar, not by the size of the input.  Scale comes from the number of
series.  Series of shorter bars can be far longer; :func:`in_blocks` spreads each
over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barspark import FEATURES
from barspark.operators.clean import BAR_ORDER

RSI_FLOOR = 2.0**-52
"""A mean loss of exactly zero is replaced by this value, so flat prices give RSI 0."""

SERIES_KEY = ("symbol",)


def series_window(by: Sequence[str] = SERIES_KEY, order: Sequence[str] = BAR_ORDER) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(*order)


def _frame(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def _full(x: Column, w: WindowSpec, n: int) -> Column:
    """True when the ``n``-row frame ending here holds ``n`` non-NULL values."""
    return F.count(x).over(_frame(w, n)) == n


def rolling_mean(x: Column, w: WindowSpec, n: int) -> Column:
    return F.when(_full(x, w, n), F.avg(x).over(_frame(w, n)))


def rolling_std(x: Column, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation (divisor n-1) over ``n`` rows."""
    return F.when(_full(x, w, n), F.stddev_samp(x).over(_frame(w, n)))


def momentum_expr(x: Column, w: WindowSpec, periods: int = 5) -> Column:
    """``x / x[t-periods] - 1``; NULL when the base is missing or zero."""
    base = F.lag(x, periods).over(w)
    return F.when(base != 0, x / base - 1)


def _gain(change: Column) -> Column:
    return F.when(change > 0, change).otherwise(F.lit(0.0))


def _loss(change: Column) -> Column:
    return F.when(change < 0, -change).otherwise(F.lit(0.0))


def _rsi_from(gain: Column, loss: Column, row_no: Column, w: WindowSpec, period: int) -> Column:
    g = F.avg(gain).over(_frame(w, period))
    lo = F.avg(loss).over(_frame(w, period))
    lo = F.when(lo == 0, F.lit(RSI_FLOOR)).otherwise(lo)
    return F.when(row_no >= period, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))


def _passthrough(df: DataFrame, by: Sequence[str], exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in by and c not in exclude]


def sort_bars(bars: DataFrame, by: Sequence[str] = SERIES_KEY, order: Sequence[str] = BAR_ORDER) -> DataFrame:
    """Number each series' bars 1, 2, ... in their deterministic order (``row_no``)."""
    w = series_window(by, order)
    return bars.select(*by, F.row_number().over(w).alias("row_no"), *_passthrough(bars, by, ()))


def moving_average(
    bars: DataFrame,
    windows: Sequence[int] = (5, 20),
    target: str = "close",
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """Trailing mean of ``target`` over each of ``windows`` rows, as ``ma{n}``."""
    w = series_window(by, order)
    x = F.col(target)
    return bars.select(
        *by,
        F.row_number().over(w).alias("row_no"),
        "date",
        target,
        *[rolling_mean(x, w, n).alias(f"ma{n}") for n in windows],
    )


def price_change(
    bars: DataFrame, target: str = "close", by: Sequence[str] = SERIES_KEY, order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """Change from the previous bar of the same series; NULL on the first."""
    w = series_window(by, order)
    x = F.col(target)
    return bars.select(
        *by, F.row_number().over(w).alias("row_no"), "date", target, (x - F.lag(x).over(w)).alias("change")
    )


def gain_loss(
    bars: DataFrame, target: str = "close", by: Sequence[str] = SERIES_KEY, order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """Positive and negative parts of each change; a missing change gives 0 for both."""
    w = series_window(by, order)
    x = F.col(target)
    change = x - F.lag(x).over(w)
    return bars.select(
        *by, F.row_number().over(w).alias("row_no"), "date", _gain(change).alias("gain"), _loss(change).alias("loss")
    )


def rsi(
    bars: DataFrame,
    period: int = 14,
    target: str = "close",
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """Relative strength index with simple ``period``-row means of gains and losses."""
    w = series_window(by, order)
    x = F.col(target)
    change = x - F.lag(x).over(w)
    step = bars.select(
        *by,
        *order,
        F.row_number().over(w).alias("row_no"),
        _gain(change).alias("_gain"),
        _loss(change).alias("_loss"),
    )
    return step.select(
        *by,
        "row_no",
        "date",
        _rsi_from(F.col("_gain"), F.col("_loss"), F.col("row_no"), w, period).alias("rsi"),
    )


def lag_features(
    bars: DataFrame,
    lags: int = 5,
    target: str = "close",
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """``{target}_lag_k``: the value ``k`` rows earlier, for k = 1 .. ``lags``."""
    w = series_window(by, order)
    x = F.col(target)
    return bars.select(
        *by,
        F.row_number().over(w).alias("row_no"),
        "date",
        *[F.lag(x, k).over(w).alias(f"{target}_lag_{k}") for k in range(1, lags + 1)],
    )


def volatility(
    bars: DataFrame,
    window: int = 10,
    target: str = "close",
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """Sample standard deviation of the price (not of returns) over ``window`` rows."""
    w = series_window(by, order)
    return bars.select(
        *by, F.row_number().over(w).alias("row_no"), "date", rolling_std(F.col(target), w, window).alias("volatility")
    )


def momentum(
    bars: DataFrame,
    periods: int = 5,
    target: str = "close",
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """Fractional change over ``periods`` rows; NULL when the earlier value is 0."""
    w = series_window(by, order)
    return bars.select(
        *by, F.row_number().over(w).alias("row_no"), "date", momentum_expr(F.col(target), w, periods).alias("momentum")
    )


def latest_rows(
    bars: DataFrame, n: int = 10, by: Sequence[str] = SERIES_KEY, order: Sequence[str] = BAR_ORDER
) -> DataFrame:
    """The last ``n`` bars of each series; ``recency`` 1 is the newest."""
    w = series_window(by, order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = bars.select(
        "*",
        F.row_number().over(w).alias("row_no"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    return (
        numbered.withColumn("recency", (F.col("_n") - F.col("row_no") + 1).cast("int"))
        .where(F.col("recency") <= n)
        .select(*by, "recency", "row_no", *_passthrough(bars, by, ()))
    )


def with_indicators(
    bars: DataFrame,
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
    target: str = "close",
    lags: int = 5,
    rsi_period: int = 14,
) -> DataFrame:
    """Every bar with ``row_no`` and all 14 features, warm-up rows included (NULLs kept)."""
    w = series_window(by, order)
    x = F.col(target)
    rest = _passthrough(bars, by, ())
    first = bars.select(
        *by,
        F.row_number().over(w).alias("row_no"),
        *rest,
        rolling_mean(x, w, 5).alias("ma5"),
        rolling_mean(x, w, 20).alias("ma20"),
        *[F.lag(x, k).over(w).alias(f"{target}_lag_{k}") for k in range(1, lags + 1)],
        rolling_std(x, w, 10).alias("volatility"),
        momentum_expr(x, w, 5).alias("momentum"),
        (x - F.lag(x).over(w)).alias("_change"),
    )
    change = F.col("_change")
    second = first.select(
        "*",
        _rsi_from(_gain(change), _loss(change), F.col("row_no"), w, rsi_period).alias("rsi"),
    )
    feature_cols = [f for f in FEATURES if f in second.columns]
    return second.select(*by, "row_no", *rest, *[c for c in feature_cols if c not in rest])


def feature_table(
    bars: DataFrame,
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
    target: str = "close",
) -> DataFrame:
    """The model input table: one row per bar whose 14 features and label are all present.

    Each series loses its first 19 rows to warm-up.  Note the label leak kept
    from the original design: ``ma5`` contains the current close, so
    ``close = 5*ma5 - close_lag_1 - close_lag_2 - close_lag_3 - close_lag_4``.
    ``forecast_features`` gives the leak-free next-day label.
    """
    full = with_indicators(bars, by=by, order=order, target=target)
    needed = [*FEATURES, target]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return full.where(cond)


def in_blocks(
    indicator: Callable[..., DataFrame],
    bars: DataFrame,
    reach: int = 20,
    block_rows: int = 1_000_000,
    by: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
    **options,
) -> DataFrame:
    """What ``indicator(bars)`` gives, computed in blocks of ``block_rows`` rows, for series too long for one task.

    ``indicator`` is a function of this module that looks back at most ``reach``
    rows and numbers its rows, such as :func:`feature_table`.  Each block also
    gets the ``reach`` rows before it, which are left out of its result.

    Rows are numbered from counts per value of the first column of ``order``,
    so that column should have few values in a series, as days do, and few rows
    for each.
    """
    if block_rows < reach:
        raise ValueError(f"blocks of {block_rows} rows are shorter than the {reach} rows looked back at")
    days = [*by, order[0]]
    earlier = Window.partitionBy(*by).orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    before = bars.groupBy(*days).agg(F.count("*").alias("_rows")).select(
        *[F.col(c).alias(f"_{c}") for c in days], F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in days]
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*days).orderBy(*order))
    numbered = bars.join(before, same_day).select(*bars.columns, place.alias("_place"))

    block = F.floor((F.col("_place") - 1) / block_rows)
    needed_next = F.col("_place") > (block + 1) * block_rows - reach
    blocks = F.when(needed_next, F.array(block, block + 1)).otherwise(F.array(block))
    result = indicator(
        numbered.withColumn("_block", F.explode(blocks)), by=(*by, "_block"), order=(*order, "_place"), **options
    )
    start = F.col("_block") * block_rows
    row_no = F.col("row_no") + F.when(start > 0, start - reach).otherwise(0)
    return result.withColumn("row_no", row_no.cast("int")).where(F.col("row_no") > start).drop("_block", "_place")
