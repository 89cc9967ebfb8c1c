"""One next-day model per symbol, each trained on that symbol's own history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from barspark import FEATURES, LABEL
from barspark.operators import dataset
from barspark.plans.bars import feature_table
from barspark.session import work_path

#: Coefficients of a model, the intercept included; fewer training rows do not determine it.
TERMS = len(FEATURES) + 1

METRICS = ("train_rows", "test_rows", "test_rmse", "test_mae", "naive_rmse", "naive_mae")
MODEL_SCHEMA = (
    "symbol string, train_rows bigint, test_rows bigint, test_rmse double, test_mae double, naive_rmse double, "
    "naive_mae double, intercept double, coefficients array<double>"
)


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and coefficients with the least sum of squared errors; features are standardised to solve for them."""
    centre, spread = x.mean(0), x.std(0)
    spread[spread == 0] = 1
    coefficients = np.linalg.lstsq((x - centre) / spread, y - y.mean(), rcond=None)[0] / spread
    return float(y.mean() - centre @ coefficients), coefficients


def _errors(actual: np.ndarray, predicted: np.ndarray) -> tuple[float, float]:
    off = actual - predicted
    return float(np.sqrt(np.mean(off**2))), float(np.mean(np.abs(off)))


def fit_symbol(rows: pd.DataFrame) -> pd.DataFrame:
    """Fit one symbol's model on the first rows and measure it on the last fifth, beside repeating the last close."""
    rows = rows.sort_values("row_no")
    x, y = rows[list(FEATURES)].to_numpy(float), rows[f"next_{LABEL}"].to_numpy(float)
    test = -(-len(rows) // 5)
    train = len(rows) - test
    intercept, coefficients, errors = None, None, (None, None)
    if train >= TERMS:
        intercept, coefficients = least_squares(x[:train], y[:train])
        errors = _errors(y[train:], intercept + x[train:] @ coefficients)
    naive = _errors(y[train:], rows[LABEL].to_numpy(float)[train:])
    row = (rows["symbol"].iloc[0], train, test, *errors, *naive, intercept, coefficients)
    return pd.DataFrame([row], columns=["symbol", *METRICS, "intercept", "coefficients"])


def run_fit_symbol_models(features: DataFrame, out: str) -> str:
    """Fit a model for every symbol of a feature table and write models and metrics to ``out``, a row per symbol.

    A group is one symbol's bars, which the feature windows already sort in one
    task: its size follows the trading calendar, not the number of landed lines.
    """
    labelled = dataset.forecast_features(features).select("symbol", "row_no", *FEATURES, LABEL, f"next_{LABEL}")
    labelled.groupBy("symbol").applyInPandas(fit_symbol, MODEL_SCHEMA).write.mode("overwrite").parquet(out)
    return out


def fit_symbol_models(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the errors of its own next-day model and of repeating the last close."""
    out = run_fit_symbol_models(feature_table(spark, root), work_path(spark, "symbol_models"))
    return spark.read.parquet(out).select("symbol", *METRICS)
