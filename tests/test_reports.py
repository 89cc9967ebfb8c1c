"""Data-quality reports on a handful of bars with results worked out by hand."""

from __future__ import annotations

import datetime

from barspark.operators import quality

BARS = "symbol string, date date, open double, high double, low double, close double, volume double"


def day(n):
    return datetime.date(2024, 3, n)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def bars(spark, *rows):
    return spark.createDataFrame([(s, day(d), *map(float, prices)) for s, d, *prices in rows], BARS)


def test_revisions_list_days_with_different_bars(spark):
    df = bars(spark, ("A", 1, 1, 2, 1, 2, 5), ("A", 1, 1, 2, 1, 1.5, 5), ("A", 2, 1, 2, 1, 2, 5), ("B", 1, 1, 2, 1, 9, 5))
    assert rows_of(quality.bar_revisions(df)) == [("A", day(1), 2, 1.5, 2.0)]


def test_gaps_are_longer_than_four_days_within_a_symbol(spark):
    bar = (1, 1, 1, 1, 1)
    df = bars(spark, ("A", 1, *bar), ("A", 5, *bar), ("A", 5, 2, 2, 2, 2, 2), ("A", 10, *bar), ("B", 20, *bar))
    assert rows_of(quality.calendar_gaps(df)) == [("A", day(5), day(10), 5)]


def test_halts_are_runs_of_five_flat_bars_without_volume(spark):
    flat = [("A", d, 3, 3, 3, 3, 0) for d in range(2, 7)]
    short = [("A", d, 3, 3, 3, 3, 0) for d in range(8, 12)]
    df = bars(spark, ("A", 1, 3, 3, 3, 3, 1), *flat, ("A", 7, 3, 4, 3, 3, 0), *short, ("B", 1, 3, 3, 3, 3, 0))
    assert rows_of(quality.halted_stretches(df)) == [("A", day(2), day(6), 5, 3.0)]


def test_each_broken_price_rule_gives_a_row(spark):
    df = bars(spark, ("A", 1, 2, 3, 1, 2, 5), ("A", 2, 0, 3, 0, 2, 5), ("A", 3, 2, 1, 3, 2, 5), ("A", 4, 2, 3, 1, 4, -1))
    found = sorted((r.date.day, r.rule) for r in quality.price_sanity(df).collect())
    assert found == [
        (2, "non_positive"), (3, "high_low"), (3, "open_close_outside"), (4, "negative_volume"), (4, "open_close_outside"),
    ]


def test_coverage_counts_distinct_files_lines_bars_and_days(spark):
    landed = spark.createDataFrame(
        [("A_1.csv", 1), ("A_1.csv", 1), ("A_1.csv", 2), ("A_2.csv", 1), ("C_1.csv", 1)], "file_name string, line_no int"
    )
    df = bars(spark, ("A", 1, 1, 1, 1, 1, 1), ("A", 1, 2, 2, 2, 2, 2), ("A", 4, 1, 1, 1, 1, 1))
    found = {r.symbol: (r.files, r.lines, r.bars, r.days, r.first_date, r.last_date) for r in quality.symbol_coverage(landed, df).collect()}
    assert found == {"A": (2, 3, 3, 2, day(1), day(4)), "C": (1, 1, 0, 0, None, None)}
