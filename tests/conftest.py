"""Shared fixtures: one local Spark session and DuckDB views over the input tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from barspark.session import local_session

TABLES = (
    "landed_bars",
    "vendor_payloads",
    "prediction_requests",
    "model_runs",
    "epoch_log",
    "model_params",
)


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


def _norm(v, places):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Sums in another order differ in the last bits, so large values are
        # compared to 12 significant digits as well as to ``places`` decimals.
        return round(float(f"{v:.12g}"), places) + 0.0
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise_rows(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_con, sql, places=6):
    got = spark_df.collect()
    exp = duck_con.execute(sql).fetchall()
    g = normalise_rows([tuple(r) for r in got], places)
    e = normalise_rows(exp, places)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
