"""Every version of every bar: which values a symbol and day had from when to when."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barspark import PRICE_COLUMNS
from barspark.functions import normalise_symbol
from barspark.operators.quality import broken_rules
from barspark.sources import vendor
from barspark.sources.landed import bound_headers, csv_lines, typed_lines

#: Of several bars seen at one moment the greatest counts, compared in this order.
PRECEDENCE = ("close", "open", "high", "low", "volume")

BAR_KEY = ("symbol", "date")


def _sound() -> Column:
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in ("date", *PRICE_COLUMNS)])
    return complete & (F.size(broken_rules()) == 0)


def observations(landed: DataFrame, csv_files: DataFrame, *responses: DataFrame) -> DataFrame:
    """The bar that counts for each symbol, day and moment ``seen``, from all sources.

    Bars with a missing value or a broken price rule don't count.  Each source
    is reduced before the shuffle, so repeated deliveries cost little, and the
    test for sound bars is part of that aggregate: as a filter it would parse
    every cell twice.
    """
    files = csv_lines(bound_headers(csv_files.select("file_name", "body", F.col("landed_at").alias("seen"))))
    sources = [
        typed_lines(landed.select("file_name", F.col("landed_at").alias("seen"), "date", *PRICE_COLUMNS)),
        typed_lines(files),
        *[vendor.parse_daily_payloads(r).withColumnRenamed("fetched_at", "seen") for r in responses],
    ]
    seen = reduce(DataFrame.union, [s.select(normalise_symbol("symbol").alias("symbol"), "date", "seen", *PRICE_COLUMNS) for s in sources])
    bar = F.max(F.when(_sound(), F.struct(*PRECEDENCE))).alias("bar")
    return seen.groupBy(*BAR_KEY, "seen").agg(bar).where("bar is not null")


def bar_history(seen: DataFrame) -> DataFrame:
    """One row per symbol, day and unbroken period ``valid_from`` to ``valid_to`` in which the bar stayed the same.

    ``valid_to`` is NULL for the current bar.  A bar that returns after another
    one starts a new row.
    """
    in_time = Window.partitionBy(*BAR_KEY).orderBy("seen")
    changes = seen.withColumn("before", F.lag("bar").over(in_time)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return changes.select(
        *BAR_KEY, *[F.col(f"bar.{c}").alias(c) for c in PRICE_COLUMNS], F.col("seen").alias("valid_from"), F.lead("seen").over(in_time).alias("valid_to")
    )


def bars_as_of(history: DataFrame, moment: datetime.datetime | None = None) -> DataFrame:
    """The bar table as it stood at ``moment`` (UTC), or as it is now."""
    if moment is None:
        rows = history.where("valid_to is null")
    else:
        at = F.lit(moment)
        rows = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return rows.select(*BAR_KEY, *PRICE_COLUMNS)
