"""Data-quality reports over landed lines and cleaned bars.

Each report aggregates with partial (map-side) aggregation before its shuffle;
keys are files, symbol-days or bounded series, so no group grows with the
number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark import PRICE_COLUMNS
from barspark.functions import parse_day, symbol_from_file, to_number
from barspark.operators.clean import BAR_ORDER
from barspark.sources.landed import typed_lines


def coerce_numeric(landed: DataFrame) -> DataFrame:
    """Each distinct raw number text of the five price fields and the value it converts to."""
    texts = (
        landed.select(F.explode(F.array(*[F.col(c) for c in PRICE_COLUMNS])).alias("text"))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", to_number("text").alias("value"))


def parse_dates(landed: DataFrame) -> DataFrame:
    """Each distinct raw date text and the day it parses to (NULL when it is not a real ``yyyy-MM-dd``)."""
    texts = landed.select(F.col("date").alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_day("text").alias("parsed"))


def file_quality_report(landed: DataFrame) -> DataFrame:
    """One row per landed file: deliveries, lines, good and bad lines, date range and order."""
    per_line = landed.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("landed_at"),
        *[F.first(c, ignorenulls=False).alias(c) for c in ("date", *PRICE_COLUMNS)],
    )
    typed = typed_lines(per_line)
    dated_line = F.when(F.col("date").isNotNull(), F.col("line_no"))
    agg = typed.groupBy("file_name").agg(
        F.first("symbol").alias("symbol"),
        F.min("landed_at").alias("landed_at"),
        F.coalesce(F.sum(F.when(F.col("line_no") == 1, F.col("copies"))), F.lit(0)).cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("good_lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("_dated"),
        F.min_by("date", dated_line).alias("_first_line_date"),
        F.max_by("date", dated_line).alias("_last_line_date"),
    )
    return agg.select(
        "file_name",
        "symbol",
        "landed_at",
        "deliveries",
        "lines",
        "good_lines",
        (F.col("lines") - F.col("good_lines")).alias("bad_lines"),
        "first_date",
        "last_date",
        ((F.col("_dated") >= 2) & (F.col("_first_line_date") > F.col("_last_line_date"))).alias("newest_first"),
    )


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Symbol-days with two or more distinct bars, and the spread of their closes."""
    return (
        bars.groupBy("symbol", "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("versions") >= 2)
    )


def calendar_gaps(bars: DataFrame, max_days: int = 4) -> DataFrame:
    """Consecutive distinct bar dates of a symbol more than ``max_days`` calendar days apart."""
    days = bars.select("symbol", "date").distinct()
    w = Window.partitionBy("symbol").orderBy("date")
    return (
        days.select("symbol", F.lag("date").over(w).alias("prev_date"), "date")
        .withColumn("days", F.datediff("date", "prev_date").cast("int"))
        .where(F.col("days") > max_days)
    )


def halted_stretches(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Maximal runs of at least ``min_bars`` consecutive flat bars with no volume.

    A bar is flat when open = high = low = close and volume = 0.  A running
    count of non-flat bars labels each run, so the whole report is one window
    pass and one aggregate.  ``price`` is the close of the run's first bar.
    """
    w = Window.partitionBy("symbol").orderBy(*BAR_ORDER)
    flat = (
        (F.col("open") == F.col("high"))
        & (F.col("high") == F.col("low"))
        & (F.col("low") == F.col("close"))
        & (F.col("volume") == 0)
    )
    labelled = bars.select(
        "symbol",
        "date",
        "close",
        F.row_number().over(w).alias("row_no"),
        flat.alias("flat"),
        F.sum(F.when(flat, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    runs = (
        labelled.where("flat")
        .groupBy("symbol", "run")
        .agg(
            F.min_by("date", "row_no").alias("start_date"),
            F.max_by("date", "row_no").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("bars"),
            F.min_by("close", "row_no").alias("price"),
        )
    )
    return runs.where(F.col("bars") >= min_bars).select("symbol", "start_date", "end_date", "bars", "price")


def broken_rules() -> Column:
    """The price rules that a bar breaks, as an array of names; an absent value breaks none."""
    o, h, lo, c, v = (F.col(x) for x in PRICE_COLUMNS)
    rules = F.array(
        F.when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive")),
        F.when(h < lo, F.lit("high_low")),
        F.when((o < lo) | (o > h) | (c < lo) | (c > h), F.lit("open_close_outside")),
        F.when(v < 0, F.lit("negative_volume")),
    )
    return F.array_compact(rules)


def price_sanity(bars: DataFrame) -> DataFrame:
    """One row per bar and broken price rule."""
    return bars.select("*", F.explode(broken_rules()).alias("rule"))


def symbol_coverage(landed: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol: files and lines landed, and distinct bars, days and date range after cleaning."""
    lines = landed.select("file_name", "line_no").distinct().withColumn("symbol", symbol_from_file("file_name"))
    landed_side = lines.groupBy("symbol").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )
    bar_side = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return landed_side.join(bar_side, "symbol", "left").select(
        "symbol",
        "files",
        "lines",
        F.coalesce(F.col("bars"), F.lit(0)).alias("bars"),
        F.coalesce(F.col("days"), F.lit(0)).alias("days"),
        "first_date",
        "last_date",
    )


def refresh_gaps(file_bars: DataFrame, refreshed_bars: DataFrame) -> DataFrame:
    """Per refreshed symbol, the trading days a refresh would add or lose against the landed files.

    A refresh replaces a symbol's history with its newest response, so file
    days outside the response are lost: before its first day (older history),
    inside its span (holes in the response) or after its last day.  Days only
    in the response are new.  Both sides are distinct (symbol, date) pairs, so
    the full outer join and the per-symbol counts are bounded by trading days,
    not by how often lines or responses were delivered.
    """
    files = file_bars.select("symbol", "date").distinct().withColumn("in_file", F.lit(True))
    resp = refreshed_bars.select("symbol", "date").distinct().withColumn("in_resp", F.lit(True))
    span = resp.groupBy("symbol").agg(F.min("date").alias("first_response_date"), F.max("date").alias("last_response_date"))
    days = files.join(resp, ["symbol", "date"], "full").join(span, "symbol")
    f = F.coalesce(F.col("in_file"), F.lit(False))
    r = F.coalesce(F.col("in_resp"), F.lit(False))
    lost = f & ~r
    first, last = F.col("first_response_date"), F.col("last_response_date")
    return days.groupBy("symbol", "first_response_date", "last_response_date").agg(
        F.count_if(r).alias("response_days"),
        F.count_if(f).alias("file_days"),
        F.count_if(r & ~f).alias("response_only_days"),
        F.count_if(lost & (F.col("date") < first)).alias("file_only_before"),
        F.count_if(lost & F.col("date").between(first, last)).alias("file_only_within"),
        F.count_if(lost & (F.col("date") > last)).alias("file_only_after"),
    )
