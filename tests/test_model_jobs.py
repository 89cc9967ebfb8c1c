"""Training and scoring jobs over the smallest tables."""

from __future__ import annotations

import os

import pytest

from barspark import FEATURES
from barspark.models.saved import load_linear, load_recurrent
from barspark.plans import scoring


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_aligned_predictions_equal_those_of_each_model(spark, small):
    def keyed(df, column):
        return {(r.symbol, r.row_no): r[column] for r in df.collect()}

    both = scoring.align_predictions(spark, small).cache()
    assert keyed(both, "linear") == pytest.approx(keyed(scoring.predict_tabular(spark, small), "predicted"))
    sequences = keyed(scoring.predict_sequences(spark, small), "predicted")
    assert keyed(both.where("sequence is not null"), "sequence") == pytest.approx(sequences)
    symbols = both.select("symbol").distinct().count()
    assert both.where("sequence is null").count() == 5 * symbols
    both.unpersist()
    plan = scoring.align_predictions(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
