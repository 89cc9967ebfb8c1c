"""The history of bars, yearly backtests and follow-ups on requests, against plain computations over made-up bars."""

from __future__ import annotations

import datetime
import json
import random

import numpy as np
import pytest

from barspark import FEATURES
from barspark.models.saved import LinearModel
from barspark.operators import history, indicators
from barspark.plans import history as jobs

T0 = datetime.datetime(2024, 1, 1)
LANDED = "file_name string, line_no int, landed_at timestamp, date string, open string, high string, low string, close string, volume string"
CSV = "file_name string, landed_at timestamp, body string"
PAYLOAD = "fetch_id bigint, symbol string, fetched_at timestamp, output_size string, payload string"


def hour(n):
    return T0 + datetime.timedelta(hours=n)


def test_history_matches_a_plain_replay(spark):
    r = random.Random(4)
    landed, files, responses, seen = [], [], [], {}
    for n in range(160):
        symbol, day, at = r.choice(["AAAA", "BBBB"]), f"2024-02-0{r.randrange(1, 4)}", r.randrange(40)
        low = r.choice([1.0, 2.0])
        close = low + r.choice([0, 1, 2, 5])  # 5 lies above the high
        cells = [str(low), str(low + 2), str(low), str(close), r.choice(["100", "100", "N/A"])]
        if n % 3 == 0:
            landed.append((f"{symbol.lower()}_daily_1.csv", n, hour(at), day, *cells))
        elif n % 3 == 1:
            files.append((f"{symbol}_export_{n}.csv", hour(at), f"volume,Date,open,high,low,close\n{cells[4]},{day},{','.join(cells[:4])}\n"))
        else:
            keys = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
            responses.append((n, f" {symbol.lower()} ", hour(at), "full", json.dumps({"Time Series (Daily)": {day: dict(zip(keys, cells))}})))
        if cells[4] != "N/A" and close <= low + 2:
            seen.setdefault((symbol, day), {}).setdefault(at, []).append((close, low, low + 2, low, 100.0))
    expected = set()
    for (symbol, day), by_time in seen.items():
        periods = []
        for at in sorted(by_time):
            bar = max(by_time[at])
            if not periods or periods[-1][0] != bar:
                periods.append((bar, at))
        for (bar, at), after in zip(periods, [*periods[1:], None]):
            close, *rest, volume = bar
            expected.add((symbol, day, *rest, close, volume, hour(at), hour(after[1]) if after else None))
    sources = [spark.createDataFrame(landed * 2, LANDED), spark.createDataFrame(files, CSV), spark.createDataFrame(responses, PAYLOAD)]
    found = history.bar_history(history.observations(*sources)).cache()
    rows = [(x.symbol, str(x.date), *x[2:]) for x in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    for at in (0, 7, 25):
        stood = {(s, d): max(by[max(t for t in by if t <= at)])[0] for (s, d), by in seen.items() if min(by) <= at}
        assert {(x.symbol, str(x.date)): x.close for x in history.bars_as_of(found, hour(at)).collect()} == stood
    found.unpersist()


def feature_rows(spark, days=500, symbols=("AAAA", "BBBB", "CCCC")):
    r, rows = random.Random(5), []
    for symbol in symbols:
        price = 50.0
        for i in range(days):
            price = max(5.0, price + r.gauss(0, 1))
            rows.append((symbol, datetime.date(2021, 6, 1) + datetime.timedelta(days=i), price + r.random(), price + 2, price - 2, price, 1000.0 + r.randrange(500)))
    return indicators.feature_table(spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume double"))


def test_backtest_matches_a_plain_fit(spark):
    features = feature_rows(spark).cache()
    got = {r.year: r for r in jobs.walk_forward(features)[0].collect()}
    frame = features.toPandas().sort_values(["symbol", "row_no"])
    frame["next_close"], frame["next_date"] = frame.groupby("symbol").close.shift(-1), frame.groupby("symbol").date.shift(-1)
    frame = frame.dropna(subset=["next_close"])
    year, next_year = frame.date.map(lambda d: d.year), frame.next_date.map(lambda d: d.year)
    assert set(got) == set(year)
    for y, row in got.items():
        train, test = frame[next_year < y], frame[year == y]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.naive_rmse == pytest.approx(np.sqrt(np.mean((test.next_close - test.close) ** 2)))
        if len(train) < 15:
            assert row.test_rmse is None and row.test_mae is None
            continue
        x, centre = train[list(FEATURES)].to_numpy(), train[list(FEATURES)].mean().to_numpy()
        spread = x.std(0)
        terms = np.linalg.lstsq((x - centre) / spread, train.next_close - train.next_close.mean(), rcond=None)[0] / spread
        off = test.next_close - (train.next_close.mean() + (test[list(FEATURES)].to_numpy() - centre) @ terms)
        assert row.test_rmse == pytest.approx(np.sqrt(np.mean(off**2)), rel=1e-6)
        assert row.test_mae == pytest.approx(np.mean(np.abs(off)), rel=1e-6)
    features.unpersist()


def test_drift_matches_plain_distributions(spark):
    known = feature_rows(spark, 120, ["AAAA"]).cache()
    asked = feature_rows(spark, 60, ["BBBB"]).selectExpr("if(row_no % 3 = 0, '2024-01', '2024-02') as month", *FEATURES)
    asked = asked.union(known.limit(9).selectExpr("'2024-03'", *FEATURES)).cache()
    got = {(r.month, r.feature): (r.request_rows, r.ks) for r in jobs.distances(asked, known).collect()}
    all_known, frame = known.toPandas(), asked.toPandas()
    assert len(got) == 3 * len(FEATURES)
    for (month, feature), (rows, ks) in got.items():
        a, b = np.sort(frame[frame.month == month][feature]), np.sort(all_known[feature])
        values = np.concatenate([a, b])
        plain = np.abs(np.searchsorted(a, values, "right") / len(a) - np.searchsorted(b, values, "right") / len(b)).max()
        assert rows == len(a) and ks == pytest.approx(plain)
    assert {r.ks for r in jobs.distances(asked, known.limit(0)).collect()} == {None}


def test_drift_compares_packed_values_without_storing_them(spark, monkeypatch):
    monkeypatch.setattr(jobs, "work_path", lambda *_: pytest.fail("the values were written out"))
    monkeypatch.setattr(jobs, "PACKED_ROWS", 40, raising=False)
    monkeypatch.setattr(jobs, "RANGE_ROWS", 100, raising=False)
    same = {f: "double(id % 7)" for f in FEATURES}
    known = spark.range(0, 700, 1, 3).selectExpr(*[f"{v} as {f}" for f, v in same.items()])
    asked = spark.range(0, 60, 1, 2).selectExpr("'2024-01' as month", *[f"if(id < 30, 2.5D, 6D) as {f}" for f in FEATURES])
    got = {(r.feature, r.request_rows, round(r.ks, 9)) for r in jobs.distances(asked, known).collect()}
    assert got == {(f, 60, round(3 / 7, 9)) for f in FEATURES}  # just below 2.5, where 3 of 7 known values lie


def test_outcomes_find_the_symbol_and_the_next_close(spark):
    start = datetime.date(2024, 1, 1)
    bars = [("BBBB", start + datetime.timedelta(days=i), 5.0 + i, 7.0 + i, 4.0 + i, 6.0 + i, 100.0 + i) for i in range(30)]
    stored = [(*b, T0, None) for b in bars] + [("AAAA", *b[1:], T0, hour(1)) for b in bars[:3]]
    table = spark.createDataFrame(stored, "symbol string, date date, open double, high double, low double, close double, volume double, valid_from timestamp, valid_to timestamp")
    names = ("open", "high", "low", "close", "volume")
    body = lambda rows, dated=True: json.dumps({"data": [({"Date": str(b[1])} if dated else {}) | dict(zip(names, b[2:])) for b in rows]})
    requests = spark.createDataFrame([(1, body(bars[:25])), (2, body(bars)), (3, body(bars[:25], False)), (4, "{}"), (5, body(bars[:25]))], "request_id long, payload string")
    model = LinearModel(1, 1.0, {f: 2.0 if f == "close_lag_1" else 0.0 for f in FEATURES}, FEATURES)
    found = jobs.outcomes(requests, table, model)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [request_id") == 1  # parsed once
    got = {r.request_id: tuple(r)[1:] for r in found.collect()}
    day = lambda i: start + datetime.timedelta(days=i)
    assert got == {
        1: ("BBBB", day(24), 30.0, 59.0, day(25), 31.0), 2: ("BBBB", day(29), 35.0, 69.0, None, None), 3: (None, None, 30.0, 59.0, None, None),
        5: ("BBBB", day(24), 30.0, 59.0, day(25), 31.0),
    }
