"""Linear model, forest and recurrent network."""

from __future__ import annotations

import math
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from barspark import FEATURES
from barspark.models import linear, saved
from barspark.operators import dataset
from barspark.plans import scoring


def test_linear_recovers_the_label_identity(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feats = dataset.chronological_split(scoring.features_of(spark, root)).cache()
    model = linear.fit(feats.where("split = 'train'"))
    expected = {f: 0.0 for f in FEATURES}
    expected.update({"ma5": 5.0, "close_lag_1": -1.0, "close_lag_2": -1.0, "close_lag_3": -1.0, "close_lag_4": -1.0})
    for f in FEATURES:
        assert model.coef[f] == pytest.approx(expected[f], abs=1e-3), f
    r = feats.where("split = 'train'").select(
        F.sqrt(F.avg((F.col("close") - linear.prediction(model)) ** 2)).alias("rmse"), F.avg("close").alias("mean")
    ).first()
    assert r["rmse"] < 1e-4 * r["mean"]
    feats.unpersist()


def test_one_feature_fit_matches_regr_slope(spark):
    rows = [(float(x), 3.0 * x + 2.0 + math.sin(x)) for x in range(50)]
    df = spark.createDataFrame(rows, "x double, y double")
    m = linear.fit(df, features=["x"], label="y")
    slope, icpt = df.select(F.regr_slope("y", "x"), F.regr_intercept("y", "x")).first()
    assert m.coef["x"] == pytest.approx(slope, rel=1e-9)
    assert m.intercept == pytest.approx(icpt, rel=1e-9)


def test_unknown_model_type_is_rejected(spark):
    params = spark.createDataFrame([(1, "linear_regression", "horizon", "horizon", 0.0)], "model_id bigint, model_type string, kind string, name string, value double")
    with pytest.raises(ValueError):
        saved.model_id_for(params, "xgboost")
