"""Cell parsing: the comma and junk rules for numbers, strict calendar dates."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from barspark.functions import normalise_symbol, parse_day, symbol_from_file, to_number, utc_day

NUMBERS = [
    ("1,234.5", 1234.5),
    ("1,5", 15.0),
    (" 12 ", 12.0),
    ("1e3", 1000.0),
    ("-2.5", -2.5),
    ("2,170,979", 2170979.0),
    ("", None),
    ("N/A", None),
    ("$5", None),
    ("NaN", None),
    ("nan", None),
    ("inf", None),
    ("-Infinity", None),
    ("1d", None),
    ("#VALUE!", None),
    ("-", None),
    ("null", None),
    ("1e999", None),
    ("0x1p3", None),
    ("1_000", None),
    (None, None),
]


@pytest.mark.parametrize("text,value", NUMBERS)
def test_to_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(to_number("t")).first()[0]
    assert got == value


DATES = [
    ("2024-02-29", datetime.date(2024, 2, 29)),
    (" 2024-01-05 ", datetime.date(2024, 1, 5)),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("20240105", None),
    ("Jan 5 2024", None),
    ("05/01/2024", None),
    ("2024-1-5", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,day", DATES)
def test_parse_day(spark, text, day):
    assert spark.createDataFrame([(text,)], "t string").select(parse_day("t")).first()[0] == day


def test_cells_are_read_by_plain_casts_and_few_times(spark):
    def plan(cell):
        return spark.range(1).select(F.col("id").cast("string").alias("t")).select(cell)._jdf.queryExecution().analyzed().toString()

    assert plan(to_number("t")).count("as double") <= 2
    assert "yyyy" not in plan(parse_day("t")) and "as date" in plan(parse_day("t"))


def test_symbols(spark):
    df = spark.createDataFrame([("AB_daily_20240105_0000000001.csv", " ab ")], "f string, s string")
    r = df.select(symbol_from_file("f"), normalise_symbol("s")).first()
    assert tuple(r) == ("AB", "AB")


def test_utc_day_ignores_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1704499200_000000 + 3600_000000,)], "us long").select(
            F.timestamp_micros("us").alias("ts")
        )
        assert df.select(utc_day("ts")).first()[0] == datetime.date(2024, 1, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
