"""Write jobs: cleaning, refresh and merge, CSV bar files, and the two streams."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from barspark import BAR_COLUMNS
from barspark.models import saved
from barspark.operators import clean, quality
from barspark.plans import cleaning
from barspark.sources import landed, vendor
from barspark.sources.sinks import read_bars
from barspark.streaming import refresh


def root(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_job_writes_and_reruns(spark, tmp_path):
    lb = spark.read.parquet(f"{root()}/landed_bars.parquet")
    out = str(tmp_path / "clean")
    paths = cleaning.run_clean_bar_files(lb, out)
    first = rows_of(read_bars(spark, paths.bars))
    assert first == rows_of(clean.clean_bars(lb))
    cleaning.run_clean_bar_files(lb, out)
    assert rows_of(read_bars(spark, paths.bars)) == first
    counts = {r["reason"]: r["lines"] for r in spark.read.parquet(paths.drop_counts).collect()}
    assert counts["kept"] == len(first)
    distinct_lines = lb.select("file_name", "line_no").distinct().count()
    assert sum(counts.values()) == distinct_lines
    assert spark.read.parquet(paths.quarantine).count() == counts.get("bad_date", 0) + counts.get("bad_number", 0)


def test_dirtied_bars_clean_back(spark):
    base = [("ABC", datetime.date(2024, 1, 2) + datetime.timedelta(days=i), 10.5 + i, 11.25 + i, 9.0 + i, 10.0 + i, 1234567.0 + i) for i in range(30)]
    lines = []
    for n, (s, d, o, h, lo, c, v) in enumerate(base):
        lines.append((f"{s}_daily_20240301_0000000001.csv", n + 1, f" {d.isoformat()} ", f"{o:.4f}", f"{h:.2f}", f" {lo} ", f"{c}", f"{int(v):,}"))
        lines.append((f"{s}_daily_20240302_0000000002.csv", n + 1, d.isoformat(), f"{o}", f"{h}", f"{lo}", f"{c:.3f}", f"{int(v)}"))
    junk = [
        ("ABC_daily_20240303_0000000003.csv", 1, "# Notice: made up for the test", None, None, None, None, None),
        ("ABC_daily_20240303_0000000003.csv", 2, "2024-02-30", "1", "1", "1", "1", "1"),
        ("ABC_daily_20240303_0000000003.csv", 3, "2024-01-05", "N/A", "1", "1", "1", "1"),
        ("ABC_daily_20240303_0000000003.csv", 4, "2024-01-05", "$5", "1", "1", "inf", "1"),
    ]
    df = spark.createDataFrame(lines + junk, "file_name string, line_no int, date string, open string, high string, low string, close string, volume string")
    assert rows_of(clean.clean_bars(df)) == sorted(base)
    q = {r["line_no"]: r["reason"] for r in clean.bad_value_quarantine(df).collect()}
    assert q == {1: "bad_date", 2: "bad_date", 3: "bad_number", 4: "bad_number"}
    assert rows_of(clean.clean_bars(df.unionByName(df))) == sorted(base)


def test_csv_scan_binds_headers_by_name(spark, tmp_path):
    path = tmp_path / "XYZ_daily_20240105_0000000009.csv"
    path.write_text(' volume ,Date, close ,open,high,low\n"1,200",2024-01-02,10.5,10,11,9.5\n')
    out = clean.clean_bars(landed.read_bars_csv(spark, str(path))).collect()
    assert [tuple(r) for r in out] == [("XYZ", datetime.date(2024, 1, 2), 10.0, 11.0, 9.5, 10.5, 1200.0)]


def _chunks(spark, src, parts, seed):
    """The table's rows shuffled and dealt into ``parts`` DataFrames."""
    df = spark.read.parquet(src)
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    return [spark.createDataFrame(rows[i::parts], df.schema) for i in range(parts)]


def _land(chunks, folder, start=0):
    for i, chunk in enumerate(chunks, start):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _split_into_files(spark, src, out, parts, seed):
    _land(_chunks(spark, src, parts, seed), out)
    return [f"{out}/part{i:03d}" for i in range(parts)]


def test_refresh_stream_any_order_and_restart(spark, tmp_path):
    src = f"{root('sf0.01')}/vendor_payloads.parquet"
    chunks = _chunks(spark, src, 6, seed=3)
    land = str(tmp_path / "landing")
    table, ckpt = str(tmp_path / "bars"), str(tmp_path / "ckpt")
    _land(chunks[:3], land)
    refresh.start_refresh_stream(spark, f"{land}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(chunks[3:] + chunks[:1], land, start=3)
    refresh.start_refresh_stream(spark, f"{land}/*", table, ckpt, max_files_per_trigger=2).awaitTermination()
    expected = rows_of(vendor.refresh_bars(spark.read.parquet(src)).select(*BAR_COLUMNS))
    assert rows_of(read_bars(spark, table)) == expected
    refresh.start_refresh_stream(spark, f"{land}/*", table, ckpt).awaitTermination()
    assert rows_of(read_bars(spark, table)) == expected


def test_refresh_gaps_counts_each_kind_of_day(spark):
    d = datetime.date
    schema = "symbol string, date date"
    files = spark.createDataFrame(
        [("AAA", d(2024, 1, 1)), ("AAA", d(2024, 1, 2)), ("AAA", d(2024, 1, 2)), ("AAA", d(2024, 1, 4)),
         ("AAA", d(2024, 1, 9)), ("BBB", d(2024, 1, 1))],
        schema,
    )
    refreshed = spark.createDataFrame(
        [("AAA", d(2024, 1, 2)), ("AAA", d(2024, 1, 3)), ("AAA", d(2024, 1, 5)), ("CCC", d(2024, 1, 1))], schema
    )
    got = {r["symbol"]: r.asDict() for r in quality.refresh_gaps(files, refreshed).collect()}
    assert set(got) == {"AAA", "CCC"}
    a = got["AAA"]
    assert (a["first_response_date"], a["last_response_date"]) == (d(2024, 1, 2), d(2024, 1, 5))
    assert (a["response_days"], a["file_days"], a["response_only_days"]) == (3, 4, 2)
    assert (a["file_only_before"], a["file_only_within"], a["file_only_after"]) == (1, 1, 1)
    c = got["CCC"]
    assert (c["response_days"], c["file_days"], c["response_only_days"], c["file_only_before"]) == (1, 0, 1, 0)
