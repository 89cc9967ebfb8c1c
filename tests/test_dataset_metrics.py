"""Split, scaling, sequences and metrics on small tables the tests build."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barspark import FEATURES
from barspark.operators import dataset


def feature_rows(spark, n, symbol="AAA"):
    rows = []
    for i in range(n):
        vals = {f: float(i + k) for k, f in enumerate(FEATURES)}
        vals["volume"] = 3.0
        rows.append({"symbol": symbol, "row_no": i + 20, "close": float(i) * 2, **vals})
    return spark.createDataFrame(rows).withColumn("date", F.lit(None).cast("date"))


@pytest.mark.parametrize("n,train,test", [(81, 64, 17), (1, 0, 1), (5, 4, 1), (10, 8, 2), (11, 8, 3)])
def test_split_sizes(spark, n, train, test):
    out = dataset.chronological_split(feature_rows(spark, n), order=["row_no"]).groupBy("split").count().collect()
    got = {r["split"]: r["count"] for r in out}
    assert got.get("train", 0) == train and got.get("test", 0) == test


def test_test_rows_are_the_latest(spark):
    out = dataset.chronological_split(feature_rows(spark, 20), order=["row_no"]).collect()
    first_test = min(r["row_no"] for r in out if r["split"] == "test")
    assert all(r["row_no"] < first_test for r in out if r["split"] == "train")


def test_constant_column_scales_to_zero_and_inverse(spark):
    df = feature_rows(spark, 30)
    stats = dataset.collect_stats(dataset.minmax_stats(df))
    out = dataset.minmax_transform(df, stats).collect()
    vol = FEATURES.index("volume")
    assert all(r["features"][vol] == 0.0 for r in out)
    assert min(r["close_scaled"] for r in out) == 0.0 and max(r["close_scaled"] for r in out) == 1.0
    lo, hi = stats["close"]
    back = dataset.minmax_transform(df, stats).select(dataset.unscaled(F.col("close_scaled"), lo, hi).alias("c"))
    assert sorted(r["c"] for r in back.collect()) == pytest.approx(sorted(r["close"] for r in df.collect()))


def test_sequences_never_cross_the_split(spark):
    df = dataset.chronological_split(feature_rows(spark, 81), order=["row_no"])
    stats = dataset.collect_stats(dataset.minmax_stats(df))
    scaled = df.select(
        "symbol", "row_no", "split", F.array(*[dataset.scaled(F.col(c), *stats[c]) for c in FEATURES]).alias("features"),
        dataset.scaled(F.col("close"), *stats["close"]).alias("close_scaled"),
    )
    seq = dataset.lookback_sequences(scaled).collect()
    counts = {s: sum(1 for r in seq if r["split"] == s) for s in ("train", "test")}
    assert counts == {"train": 59, "test": 12}
    assert all(len(r["x"]) == 5 and len(r["x"][0]) == 14 for r in seq)


def test_forecast_features_horizon(spark):
    df = feature_rows(spark, 6)
    out = dataset.forecast_features(df, order=["row_no"], horizon=2).orderBy("row_no").collect()
    assert [r["row_no"] for r in out] == [20, 21, 22, 23]
    assert [r["next_close"] for r in out] == [4.0, 6.0, 8.0, 10.0]
    with pytest.raises(ValueError):
        dataset.forecast_features(df, horizon=0)
