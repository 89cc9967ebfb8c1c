"""Cleaning landed lines into typed, deduplicated bars.

Order of work: parse every field, drop lines with a missing value, then keep
rows equal in all seven bar columns once.  The distinct runs as a hash
aggregate over all seven columns, with a partial aggregate before the shuffle,
so repeated deliveries of a hot symbol collapse map-side and its rows spread
over many tasks by date rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark import BAR_COLUMNS, PRICE_COLUMNS
from barspark.sources.landed import RAW_FIELDS, typed_lines

BAR_ORDER = ("date", "open", "high", "low", "close", "volume")
"""Deterministic order of a symbol's bars; two bars for one date keep this order."""


def clean_bars(lines: DataFrame) -> DataFrame:
    """Typed, distinct bars ``(symbol, date, open, high, low, close, volume)``.

    No range checks are applied: a zero close stays.  Two different bars for one
    symbol and date are both kept.

    The validity test is carried through the distinct as an aggregate and
    applied to its output.  A filter on the parsed columns themselves would be
    pushed below the projection with every parse expression inlined, so each
    cell would be parsed again inside the filter.
    """
    return distinct_valid(typed_lines(lines))


def distinct_valid(typed: DataFrame, cols=BAR_COLUMNS) -> DataFrame:
    """Distinct ``cols`` of the rows whose ``valid`` flag is true, each cell parsed once."""
    return typed.groupBy(*cols).agg(F.max("valid").alias("_valid")).where(F.col("_valid")).select(*cols)


def rejection_reason() -> F.Column:
    """Why cleaning drops a typed line: ``bad_date`` first, then ``bad_number``."""
    any_number_missing = F.lit(False)
    for c in PRICE_COLUMNS:
        any_number_missing = any_number_missing | F.col(c).isNull()
    return F.when(F.col("date").isNull(), "bad_date").when(any_number_missing, "bad_number")


def line_outcomes(landed: DataFrame) -> DataFrame:
    """What becomes of landed lines: each distinct valid bar once, and each distinct rejected line.

    A bar has no ``reason``; a rejected line has one, and keeps its
    ``file_name``, ``line_no``, ``raw_date`` and ``raw_close``.
    """
    lines = landed.select(
        "file_name", "line_no", *RAW_FIELDS, F.col("date").alias("raw_date"), F.col("close").alias("raw_close")
    )
    typed = typed_lines(lines).withColumn("reason", rejection_reason())
    source = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("file_name", "line_no", "raw_date", "raw_close")]
    return typed.select(*BAR_COLUMNS, "reason", *source).distinct()


def bad_value_quarantine(landed: DataFrame) -> DataFrame:
    """Landed lines that cleaning rejects for a bad value, with the reason.

    One row per distinct ``(file_name, line_no)``; ``raw_date`` and
    ``raw_close`` are the cells exactly as landed, so a line can be inspected
    and replayed.  Lines dropped only as duplicates are not listed.
    """
    lines = landed.select(
        "file_name",
        "line_no",
        "date",
        *PRICE_COLUMNS,
        F.col("date").alias("raw_date"),
        F.col("close").alias("raw_close"),
    )
    typed = typed_lines(lines).withColumn("reason", rejection_reason())
    one_per_line = typed.groupBy("file_name", "line_no").agg(
        *[F.first(c).alias(c) for c in ("symbol", "reason", "raw_date", "raw_close")]
    )
    return one_per_line.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "symbol", "reason", "raw_date", "raw_close"
    )
