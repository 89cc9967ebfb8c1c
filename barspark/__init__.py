"""barspark: daily price-bar analytics as composable Spark DataFrame operators.

The library reads landed daily-bar CSV lines, vendor JSON responses and scoring
requests; cleans them into typed bars; derives rolling indicators per symbol;
fits and applies linear, random-forest and recurrent models; and reports data
quality and model metrics.  Every operator is a ``DataFrame -> DataFrame``
function, so plans compose with :meth:`DataFrame.transform` and Catalyst sees
one lazy plan end to end.
"""

FEATURES = (
    "open",
    "high",
    "low",
    "volume",
    "ma5",
    "ma20",
    "rsi",
    "close_lag_1",
    "close_lag_2",
    "close_lag_3",
    "close_lag_4",
    "close_lag_5",
    "volatility",
    "momentum",
)
"""The 14 model features, in the fixed order every model and array uses."""

LABEL = "close"
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")
PRICE_COLUMNS = ("open", "high", "low", "close", "volume")

__all__ = ["FEATURES", "LABEL", "BAR_COLUMNS", "PRICE_COLUMNS"]
