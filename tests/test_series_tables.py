"""Tables stored in buckets by symbol: few files for many symbols, and windows that read them where they lie."""

from __future__ import annotations

import datetime

import pytest

from barspark.plans import history, scoring

LANDED = "file_name string, line_no int, landed_at timestamp, date string, open string, high string, low string, close string, volume string"


@pytest.fixture(scope="module")
def many(spark, tmp_path_factory):
    """Landed bars of 300 symbols, 30 days each, and empty tables of the other sources."""
    root = str(tmp_path_factory.mktemp("many"))
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(days=i) for i in range(30)]
    at = datetime.datetime(2024, 3, 1)
    rows = [(f"S{s}_daily_1.csv", i, at, str(d), "5", "9", "4", str(5 + (s + i) % 4), "7") for s in range(300) for i, d in enumerate(days)]
    spark.createDataFrame(rows, LANDED).write.parquet(f"{root}/landed_bars.parquet")
    spark.createDataFrame([], "file_name string, landed_at timestamp, body string").write.parquet(f"{root}/bar_csv_files.parquet")
    for name in ("vendor_payloads", "vendor_updates"):
        empty = spark.createDataFrame([], "fetch_id bigint, symbol string, fetched_at timestamp, output_size string, payload string")
        empty.write.parquet(f"{root}/{name}.parquet")
    return root


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_number_of_feature_files_does_not_follow_the_symbols(spark, many):
    features = scoring.features_of(spark, many)
    assert features.select("symbol").distinct().count() == 300
    assert len(features.inputFiles()) <= 64
    assert "Exchange" not in plan_of(scoring.chronological_split(spark, many))
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("features_") and t.name in features.inputFiles()[0].replace("-", "_"))
    before = sorted(map(tuple, features.collect()))
    spark.sql(f"DROP TABLE {name}")  # a later session has no such table, but finds the files
    again = scoring.features_of(spark, many)
    assert sorted(map(tuple, again.collect())) == before
    assert "Exchange" not in plan_of(scoring.dataset.chronological_split(again))


def test_sequences_are_built_without_a_shuffle(spark, many):
    assert "Exchange" not in plan_of(scoring.lookback_sequences(spark, many))


def test_sequence_scores_need_no_shuffle(spark, many):
    model = scoring.saved.RecurrentModel(1, 5, dict.fromkeys(scoring.FEATURES, 0.0), dict.fromkeys(scoring.FEATURES, 1.0), 0.0, 1.0, {})
    assert "Exchange" not in plan_of(scoring.sequence_scores(scoring.features_of(spark, many), model))


def test_sequences_are_built_with_one_sort(spark, many):
    assert plan_of(scoring.lookback_sequences(spark, many)).count("Sort [") == 1


def test_history_is_stored_in_few_files_and_in_order(spark, many):
    bars = history.bar_history(spark, many)
    assert bars.count() == 9000 and len(bars.inputFiles()) <= 64
    assert "Exchange" not in plan_of(history.indicators.feature_table(history.history.bars_as_of(bars)))
