"""Kept tables under daily refreshes, CSV folders with mixed headers, and models per symbol."""

from __future__ import annotations

import datetime
import json

import numpy as np
import pytest

from barspark import FEATURES
from barspark.models.saved import LinearModel
from barspark.operators import clean, dataset
from barspark.plans import cleaning, daily, symbol_models
from barspark.sources import landed
from barspark.sources.sinks import SYMBOL_GROUPS, read_bars, read_features

DAY = datetime.date(2024, 1, 1)
PAYLOAD = "fetch_id bigint, symbol string, fetched_at timestamp, payload string"


def bars(spark, symbol, closes):
    rows = [(symbol, DAY + datetime.timedelta(days=i), c, c + 1, c - 1, c, 100.0 + i) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume double")


def response(spark, fetch_id, symbol, hour, closes):
    """A response made up for the test, with one day per close."""
    days = {
        str(DAY + datetime.timedelta(days=i)): {"1. open": "5", "2. high": "6", "3. low": "4", "4. close": str(c), "5. volume": "7"}
        for i, c in enumerate(closes)
    }
    row = (fetch_id, symbol, datetime.datetime(2025, 1, 1, hour), json.dumps({"Time Series (Daily)": days}))
    return spark.createDataFrame([row], PAYLOAD)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_runs_replace_only_symbols_with_newer_responses(spark, tmp_path):
    out = str(tmp_path)
    closes = [10.0 + i % 7 for i in range(30)]
    daily.start_tables(bars(spark, "AAAA", closes).union(bars(spark, "BBBB", closes)).union(bars(spark, "CCCC", closes)), out)
    daily.apply_responses(response(spark, 5, " bbbb ", 5, [5.0] * 25), out)
    daily.apply_responses(response(spark, 6, "CCCC", 5, ["N/A"]), out)
    model = LinearModel(1, 1.0, {f: 2.0 if f == "ma5" else 0.0 for f in FEATURES}, FEATURES)
    last = DAY + datetime.timedelta(days=29)
    ma5 = sum(closes[-5:]) / 5
    expected = [
        ("AAAA", None, 30, 11, last, closes[-1], pytest.approx(1 + 2 * ma5)),
        ("BBBB", 5, 25, 6, DAY + datetime.timedelta(days=24), 5.0, pytest.approx(11.0)),
        ("CCCC", 6, 0, 0, None, None, None),
    ]
    assert rows_of(daily.write_forecasts(spark, model, out)) == expected

    features = read_features(spark, f"{out}/features")
    assert rows_of(dataset.read_scaler_state(spark, f"{out}/scaler")) == rows_of(dataset.minmax_stats(features))
    due = spark.createDataFrame([("BBBB", 1)], "symbol string, run long")
    due.write.parquet(f"{out}/due")
    changed = daily.bars_of_run(spark, out, spark.read.parquet(f"{out}/due"), 1)
    assert "dynamicpruning" in changed._jdf.queryExecution().executedPlan().toString()
    assert {r.symbol for r in changed.collect()} == {"BBBB"}

    kept = rows_of(read_bars(spark, f"{out}/bars")), rows_of(read_features(spark, f"{out}/features"))
    daily.apply_responses(response(spark, 4, "BBBB", 4, [9.0] * 25), out)  # late
    daily.apply_responses(response(spark, 5, "BBBB", 5, [5.0] * 25), out)  # repeated
    assert (rows_of(read_bars(spark, f"{out}/bars")), rows_of(read_features(spark, f"{out}/features"))) == kept
    assert rows_of(daily.write_forecasts(spark, model, out)) == expected


def test_number_of_kept_files_does_not_follow_the_symbols(spark, tmp_path):
    out = str(tmp_path)
    closes = bars(spark, "AAAA", [10.0 + i % 7 for i in range(25)]).drop("symbol")
    daily.start_tables(spark.range(300).selectExpr("'S' || id as symbol").crossJoin(closes), out)
    daily.apply_responses(response(spark, 1, "S7", 5, [5.0] * 25), out)
    for table in (read_bars(spark, f"{out}/bars"), read_features(spark, f"{out}/features")):
        assert table.select("symbol").distinct().count() == 300
        assert len(table.inputFiles()) <= 2 * SYMBOL_GROUPS
    assert {r.close for r in read_bars(spark, f"{out}/bars").where("symbol = 'S7'").collect()} == {5.0}


def test_csv_folder_reads_each_file_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "AAAA_1.csv").write_bytes('﻿Date,open,high,low,close,volume\r\n2024-01-02,1,2,3,4,"5,000"\r\n\r\n'.encode())
    (folder / "BBBB_1.csv").write_text('volume, close ,adjusted,"Date",low,high,open\n9,8,0,2024-01-03,7,6,5\n9,8,0,2024-01-03,7,6,5\n9,8,0,2024-01-04,7\n')
    (folder / "CCCC_1.csv").write_text("Date,open,high,close\n2024-01-02,1,2,3\n")
    (folder / "DDDD_1.csv").write_text("")
    (folder / "EEEE_1.csv").write_text("\n\n")
    out = cleaning.run_import_csv_files(spark, str(folder), str(tmp_path / "out"))
    assert rows_of(read_bars(spark, out.bars)) == [
        ("AAAA", datetime.date(2024, 1, 2), 1.0, 2.0, 3.0, 4.0, 5000.0),
        ("BBBB", datetime.date(2024, 1, 3), 5.0, 6.0, 7.0, 8.0, 9.0),
    ]
    incomplete = {r.file_name: r.missing for r in spark.read.parquet(out.incomplete).collect()}
    assert incomplete == {"CCCC_1.csv": ["low", "volume"], "EEEE_1.csv": ["Date", "open", "high", "low", "close", "volume"]}


def test_one_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    days = [datetime.date(2000, 1, 1) + datetime.timedelta(days=i) for i in range(3000)]
    (tmp_path / "LONG_1.csv").write_bytes(
        "".join(["\r\n", "close,Date,open,high,low,volume\r\n", *[f'{i},{d},1,2,3,"4,000"\r\n' for i, d in enumerate(days)]]).encode()
    )
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        headers = landed.file_headers(spark, str(tmp_path)).collect()
        lines = landed.read_bars_csv(spark, str(tmp_path))
        assert [(r.file_name, r.at) for r in headers] == [("LONG_1.csv", [2, 3, 4, 5, 1, 6])]
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        found = sorted(map(tuple, clean.clean_bars(lines).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [("LONG", d, 1.0, 2.0, 3.0, float(i), 4000.0) for i, d in enumerate(days)]


def test_least_squares_leaves_residuals_orthogonal_to_every_feature():
    rng = np.random.default_rng(1)
    x = rng.normal(50, 5, (200, 3)) * [1, 1e6, 1e-3]
    y = x @ [2.0, 3e-6, 100.0] + 7 + rng.normal(size=200)
    intercept, coefficients = symbol_models.least_squares(x, y)
    left = y - intercept - x @ coefficients
    assert abs(left.mean()) < 1e-9
    assert np.allclose((x / x.std(0)).T @ left / len(y), 0, atol=1e-7)


def test_symbol_models_need_enough_training_rows(spark, tmp_path):
    rng = np.random.default_rng(2)
    feats = daily.indicators.feature_table(
        bars(spark, "LONG", rng.uniform(10, 20, 80).tolist()).union(bars(spark, "TINY", [10.0 + i % 3 for i in range(22)]))
    )
    found = {r.symbol: r for r in spark.read.parquet(symbol_models.run_fit_symbol_models(feats, str(tmp_path / "models"))).collect()}
    assert (found["LONG"].train_rows, found["LONG"].test_rows) == (48, 12)
    assert found["LONG"].test_rmse > 0 and len(found["LONG"].coefficients) == len(FEATURES)
    tiny = found["TINY"]
    assert (tiny.train_rows, tiny.test_rows, tiny.test_rmse, tiny.coefficients) == (1, 1, None, None)
    assert tiny.naive_mae in (1.0, 2.0)
