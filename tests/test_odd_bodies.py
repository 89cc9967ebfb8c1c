"""Odd vendor responses and scoring requests, and saved forests. All bodies are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from barspark import FEATURES
from barspark.sources import vendor

DAY = {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}


def body(days):
    return json.dumps({"Meta Data": {}, vendor.SERIES_KEY: days})


def responses(spark, rows):
    df = spark.createDataFrame(rows, "fetch_id bigint, symbol string, day int, payload string")
    return df.select("fetch_id", "symbol", F.timestamp_seconds(F.col("day") * 86_400).alias("fetched_at"), F.lit("full").alias("output_size"), "payload")


def test_vendor_fields_are_read_by_their_full_keys(spark):
    odd = {"2024-01-02": DAY | {"9. close": "7", "x": "1", "ab": "2"}, "2024-01-03": {"9. close": "7"}}
    got = {str(r.date): r.close for r in vendor.parse_daily_payloads(responses(spark, [(1, "AA", 1, body(odd))])).collect()}
    assert got == {"2024-01-02": 1.5, "2024-01-03": None}


def test_vendor_statuses(spark):
    text = json.dumps({vendor.SERIES_KEY: json.dumps({"2024-01-02": DAY})})
    bodies = {body({"2024-01-02": DAY}): "ok", body({}): "ok", text: "no_data", '{"Note": "x"}': "no_data",
              body({}) + " tail": "invalid", body({}) + ",{}": "invalid", "[1]": "invalid", '{"a": 1': "invalid", None: "invalid"}
    rows = [(i, "AA", 1, b) for i, b in enumerate(bodies)]
    got = {r.fetch_id: r.status for r in vendor.validate_payloads(responses(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == list(bodies.values())
