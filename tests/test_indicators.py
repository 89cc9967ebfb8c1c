"""Indicator edge cases on small tables the tests build, and order/partition invariance."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from barspark import FEATURES
from barspark.operators import clean, indicators

START = datetime.date(2024, 1, 1)


def bars(spark, closes, symbol="AAA", gap_every=0):
    rows = []
    day = START
    for i, c in enumerate(closes):
        day = day + datetime.timedelta(days=1 + (3 if gap_every and i % gap_every == 0 else 0))
        rows.append((symbol, day, float(c), float(c) + 1, float(c) - 1, float(c), 100.0 + i))
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume double")


@pytest.mark.parametrize("n,rows", [(19, 0), (20, 1), (25, 6)])
def test_warm_up_drops_nineteen_rows(spark, n, rows):
    assert indicators.feature_table(bars(spark, [10 + i % 3 for i in range(n)])).count() == rows


def test_worked_values(spark):
    closes = [243.36, 245.0, 242.21, 242.7, 236.85, 234.4]
    pre = [250.0 + (i % 4) for i in range(14)]
    df = bars(spark, pre + closes)
    row = indicators.feature_table(df).orderBy("row_no").first()
    assert row["close_lag_1"] == 236.85
    assert row["ma5"] == pytest.approx(sum(closes[1:]) / 5)
    assert row["ma20"] == pytest.approx(sum(pre + closes) / 20)
    assert row["momentum"] == pytest.approx(234.4 / 243.36 - 1)
    assert row["close"] == pytest.approx(5 * row["ma5"] - sum(row[f"close_lag_{k}"] for k in range(1, 5)))


def test_flat_prices_give_zero_rsi_volatility_momentum(spark):
    out = indicators.feature_table(bars(spark, [7.0] * 30)).collect()
    assert out and all(r["rsi"] == 0 and r["volatility"] == 0 and r["momentum"] == 0 for r in out)


def test_rising_and_falling_rsi(spark):
    up = indicators.rsi(bars(spark, range(1, 31))).where("row_no >= 14").collect()
    down = indicators.rsi(bars(spark, range(30, 0, -1))).where("row_no >= 14").collect()
    assert all(r["rsi"] > 99.999 for r in up)
    assert all(r["rsi"] == 0 for r in down)
    assert indicators.rsi(bars(spark, range(1, 31))).where("row_no < 14 and rsi is not null").count() == 0


def test_zero_base_makes_momentum_null(spark):
    closes = [5.0] * 10 + [0.0] + [5.0] * 14
    m = {r["row_no"]: r["momentum"] for r in indicators.momentum(bars(spark, closes)).collect()}
    assert m[16] is None
    assert m[17] == 0


def test_calendar_gaps_do_not_change_features(spark):
    closes = [10 + math.sin(i) for i in range(40)]
    a = indicators.feature_table(bars(spark, closes)).drop("date").collect()
    b = indicators.feature_table(bars(spark, closes, gap_every=3)).drop("date").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_null_close_blocks_frames(spark):
    rows = [("R", i, float(10 + i % 5), None if i == 3 else float(10 + i % 5)) for i in range(30)]
    df = spark.createDataFrame(rows, "request_id string, pos int, open double, close double").withColumns(
        {"high": F.col("open"), "low": F.col("open"), "volume": F.lit(1.0), "date": F.lit(None).cast("date")}
    )
    out = {r["row_no"]: r for r in indicators.with_indicators(df, by=["request_id"], order=["pos"]).collect()}
    assert out[23]["ma20"] is None and out[24]["ma20"] is not None
    assert out[14]["rsi"] is not None


def test_two_symbols_interleaved_and_shuffled(spark):
    a = [10 + math.cos(i) for i in range(35)]
    b = [50 + math.sin(i) for i in range(35)]
    alone = indicators.feature_table(bars(spark, a, "AAA")).unionByName(indicators.feature_table(bars(spark, b, "BBB")))
    rows = bars(spark, a, "AAA").unionByName(bars(spark, b, "BBB")).collect()
    random.Random(7).shuffle(rows)
    mixed = spark.createDataFrame(rows).repartition(5)
    assert sorted(map(tuple, indicators.feature_table(mixed).collect())) == sorted(map(tuple, alone.collect()))


def test_two_bars_one_date_keep_a_fixed_order(spark):
    df = bars(spark, [10.0, 11.0, 12.0])
    dup = spark.createDataFrame([("AAA", START + datetime.timedelta(days=2), 9.0, 9.0, 9.0, 9.0, 1.0)], df.schema)
    out = {(r["row_no"], r["close"]) for r in indicators.sort_bars(df.unionByName(dup)).collect()}
    assert (2, 9.0) in out and (3, 11.0) in out


def test_latest_rows(spark):
    out = indicators.latest_rows(bars(spark, range(15)), n=10).collect()
    assert sorted(r["recency"] for r in out) == list(range(1, 11))
    assert {r["recency"]: r["row_no"] for r in out}[1] == 15


def test_feature_table_plan_is_one_series_shuffle(spark):
    lines = spark.createDataFrame(
        [("A_daily_1.csv", "2024-01-02", "1", "1", "1", "1", "1")],
        "file_name string, date string, open string, high string, low string, close string, volume string",
    )
    plan = indicators.feature_table(clean.clean_bars(lines))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert set(FEATURES) <= set(indicators.feature_table(clean.clean_bars(lines)).columns)


@pytest.mark.parametrize("indicator", [indicators.feature_table, indicators.rsi, indicators.moving_average, indicators.sort_bars])
def test_blocks_of_a_long_series_give_what_one_task_gives(spark, indicator):
    minutes = spark.range(1000).selectExpr(
        "if(id % 10 = 0, 'SHORT', 'LONG') symbol", "date_add(date'2024-01-01', int(id div 70)) date", "double(hash(id) % 50) open",
        "1D high", "1D low", "double(abs(hash(id, 1)) % 97) close", "double(id) volume", "id source",
    )
    whole = sorted(map(tuple, indicator(minutes).collect()), key=str)
    blocks = indicators.in_blocks(indicator, minutes, block_rows=100)
    assert blocks.columns == indicator(minutes).columns
    assert sorted(map(tuple, blocks.collect()), key=str) == whole
    with pytest.raises(ValueError):
        indicators.in_blocks(indicator, minutes, block_rows=10)
