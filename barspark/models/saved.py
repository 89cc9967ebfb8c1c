"""Saved models in long form: one row per scalar or weight tensor.

A model is a few dozen rows whose number is fixed by its architecture (for the
recurrent network about 33,000 weights), never by the data it scores, so it is
read once to the driver, checked, and shipped to executors inside the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark import FEATURES

MODEL_TYPES = ("linear_regression", "random_forest", "lstm")


@dataclass
class LinearModel:
    model_id: int
    intercept: float | None
    coef: dict[str, float | None]
    horizon: int = 0
    features: tuple[str, ...] = FEATURES


@dataclass
class RecurrentModel:
    model_id: int
    lookback: int
    x_min: dict[str, float]
    x_max: dict[str, float]
    y_min: float
    y_max: float
    weights: dict[str, np.ndarray] = field(repr=False)
    horizon: int = 0
    features: tuple[str, ...] = FEATURES


def _rows(params: DataFrame, model_id: int) -> list:
    rows = params.where(F.col("model_id") == model_id).collect()
    if not rows:
        raise KeyError(f"no saved model with id {model_id}")
    return rows


def model_id_for(params: DataFrame, model_type: str, horizon: int = 0) -> int:
    """The smallest saved model id of ``model_type`` with the given ``horizon``; unknown types raise."""
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_TYPES}")
    found = (
        params.where((F.col("model_type") == model_type) & (F.col("kind") == "horizon") & (F.col("value") == horizon))
        .agg(F.min("model_id"))
        .first()[0]
    )
    if found is None:
        raise KeyError(f"no saved {model_type} model with horizon {horizon}")
    return int(found)


def load_linear(params: DataFrame, model_id: int) -> LinearModel:
    rows = _rows(params, model_id)
    kinds: dict[str, dict[str, float]] = {}
    for r in rows:
        kinds.setdefault(r["kind"], {})[r["name"]] = r["value"]
    coef = kinds.get("coef", {})
    intercept = kinds.get("intercept", {}).get("intercept")
    horizon = kinds.get("horizon", {}).get("horizon")
    return LinearModel(
        model_id,
        _opt(intercept),
        {f: _opt(coef.get(f)) for f in FEATURES},
        int(horizon) if horizon is not None else 0,
    )


def _opt(v) -> float | None:
    """A stored scalar; a missing or NULL one stays None, so predictions that use it are NULL."""
    return None if v is None else float(v)


def load_recurrent(params: DataFrame, model_id: int) -> RecurrentModel:
    rows = _rows(params, model_id)
    scalars: dict[str, dict[str, float]] = {}
    weights: dict[str, np.ndarray] = {}
    for r in rows:
        if r["kind"] == "weight":
            if r["weights"] is None or r["shape"] is None:
                raise ValueError(f"model {model_id} has no values for weight {r['name']}")
            weights[r["name"]] = np.asarray(r["weights"], dtype=np.float64).reshape(r["shape"])
        else:
            scalars.setdefault(r["kind"], {})[r["name"]] = r["value"]
    return RecurrentModel(
        model_id=model_id,
        lookback=int(scalars.get("lookback", {}).get("lookback") or 5),
        x_min={f: _opt(scalars.get("x_min", {}).get(f)) for f in FEATURES},
        x_max={f: _opt(scalars.get("x_max", {}).get(f)) for f in FEATURES},
        y_min=_opt(scalars.get("y_min", {}).get("close")),
        y_max=_opt(scalars.get("y_max", {}).get("close")),
        weights=weights,
        horizon=int(scalars.get("horizon", {}).get("horizon", 0)),
    )
