"""Vendor responses and scoring requests: shapes, statuses and reshaping.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from barspark import FEATURES
from barspark.models.saved import LinearModel
from barspark.operators import indicators
from barspark.sources import vendor

TS = datetime.datetime(2024, 1, 3, 21, 0)
DAY = {"1. open": "10.0000", "2. high": "11.0000", "3. low": "9.5000", "4. close": "10.5000", "5. volume": "1,200"}


def payload_table(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, symbol string, fetched_at timestamp, output_size string, payload string")


def test_statuses(spark):
    good = json.dumps({"Meta Data": {}, "Time Series (Daily)": {"2024-01-02": DAY, "2024-01-03": DAY}})
    rows = [
        (1, " aa ", TS, "compact", good),
        (2, "AA", TS, "compact", '{"Note": "slow down"}'),
        (3, "AA", TS, "compact", '{"Error Message": "bad"}'),
        (4, "AA", TS, "compact", None),
        (5, "AA", TS, "compact", good[:40]),
        (6, "AA", TS, "compact", '{"Time Series (Daily)": "none"}'),
        (1, " aa ", TS, "compact", good),
    ]
    out = {r["fetch_id"]: (r["symbol"], r["status"], r["days"]) for r in vendor.validate_payloads(payload_table(spark, rows)).collect()}
    assert out == {
        1: ("AA", "ok", 2),
        2: ("AA", "no_data", None),
        3: ("AA", "no_data", None),
        4: ("AA", "invalid", None),
        5: ("AA", "invalid", None),
        6: ("AA", "no_data", None),
    }


def test_raw_and_typed_bars(spark):
    body = {"Time Series (Daily)": {"2024-01-02": {**DAY, "2. high": ""}, "2024-01-03": {"1. open": "N/A"}}}
    df = payload_table(spark, [(9, "bb", TS, "full", json.dumps(body))])
    raw = {r["date"]: r for r in vendor.raw_bars(df).collect()}
    assert raw["2024-01-02"]["high"] == "" and raw["2024-01-02"]["volume"] == "1,200"
    assert raw["2024-01-03"]["close"] is None
    typed = {r["date"]: r for r in vendor.parse_daily_payloads(df).collect()}
    assert typed[datetime.date(2024, 1, 2)]["volume"] == 1200.0
    assert typed[datetime.date(2024, 1, 3)]["open"] is None
    assert vendor.refresh_bars(df).count() == 0


def test_newest_valid_response_wins(spark):
    old = json.dumps({"Time Series (Daily)": {"2024-01-02": DAY}})
    new = json.dumps({"Time Series (Daily)": {"2024-01-03": DAY}})
    rows = [
        (1, "CC", TS, "compact", old),
        (2, "CC", TS + datetime.timedelta(days=1), "compact", new),
        (3, "CC", TS + datetime.timedelta(days=2), "compact", '{"Note": "x"}'),
    ]
    out = vendor.refresh_bars(payload_table(spark, rows)).collect()
    assert [r["date"] for r in out] == [datetime.date(2024, 1, 3)]
    latest = vendor.latest_valid_payload(payload_table(spark, rows)).first()
    assert (latest["fetch_id"], latest["invalid_after"], latest["last_date"]) == (2, 1, datetime.date(2024, 1, 3))


def _bars(n, with_date=True):
    out = []
    for i in range(n):
        rec = {"open": 10 + i, "high": 11 + i, "low": 9 + i, "close": 10.5 + i * 1.1, "volume": 1000 + i}
        if with_date:
            rec["Date"] = (datetime.date(2024, 1, 1) + datetime.timedelta(days=i)).isoformat()
        out.append(rec)
    return out


def _shapes(records):
    cols = records[0].keys()
    return (
        {"data": records},
        {"data": {c: [r[c] for r in records] for c in cols}},
        {"data": {c: {str(i): r[c] for i, r in enumerate(records)} for c in cols}},
    )


def requests_table(spark, bodies):
    rows = [(i, TS, "application/json", b if isinstance(b, str) or b is None else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, content_type string, payload string")


def identity_model():
    coef = {f: 0.0 for f in FEATURES}
    coef.update({"ma5": 5.0, "close_lag_1": -1.0, "close_lag_2": -1.0, "close_lag_3": -1.0, "close_lag_4": -1.0})
    return LinearModel(0, 0.0, coef)
