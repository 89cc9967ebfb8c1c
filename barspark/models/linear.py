"""Linear least squares: fitting with MLlib's normal-equation solver, scoring as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark import FEATURES, LABEL
from barspark.models.saved import LinearModel


def prediction(model: LinearModel) -> Column:
    """``intercept + sum(coef_f * f)`` as one codegen-friendly expression; a NULL parameter gives NULL."""
    expr = F.lit(model.intercept).cast("double")
    for f in model.features:
        expr = expr + F.lit(model.coef[f]).cast("double") * F.col(f)
    return expr


def predict(features: DataFrame, model: LinearModel, keys: Sequence[str] = ("symbol", "row_no", "date")) -> DataFrame:
    """Apply a linear model to every feature row: ``actual`` is the label, ``predicted`` the model output."""
    return features.select(*keys, F.col(LABEL).alias("actual"), prediction(model).alias("predicted"))


def fit(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, model_id: int = 0) -> LinearModel:
    """Least squares with an intercept and no penalty over all rows of ``train``.

    MLlib's normal-equation solver aggregates the Gram matrix in one
    distributed pass (features standardised inside the solver), so only a
    15 x 15 system reaches the driver.  Constant features are left out of the
    solve and get a zero coefficient, which keeps the system non-singular.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spread = train.agg(*[(F.max(c) - F.min(c)).alias(c) for c in features]).first()
    used = [c for c in features if spread[c] is not None and spread[c] != 0]
    assembled = VectorAssembler(inputCols=used, outputCol="_x").transform(train.select(*used, label))
    lr = LinearRegression(
        featuresCol="_x",
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        maxIter=100,
    )
    fitted = lr.fit(assembled)
    coefs = dict(zip(used, (float(v) for v in fitted.coefficients)))
    return LinearModel(
        model_id=model_id,
        intercept=float(fitted.intercept),
        coef={c: coefs.get(c, 0.0) for c in features},
        features=tuple(features),
    )
