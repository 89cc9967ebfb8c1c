"""Datasets and batch scoring over the feature table, with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barspark import FEATURES, LABEL
from barspark.models import forest, linear, recurrent, saved
from barspark.operators import clean, dataset, indicators, metrics
from barspark.operators.indicators import series_window
from barspark.plans.sql_common import FEATURE_ROWS_CTE
from barspark.session import work_path
from barspark.sources.sinks import FEATURE_SCHEMA, write_partitioned
from barspark.sources.tables import dealt_by_symbol, kept, read_series, read_table, table_version, write_series

LINEAR_MODEL_ID = 101
FORECAST_MODEL_ID = 102
FOREST_MODEL_ID = 301
SEQUENCE_MODEL_ID = 201
SPLIT_SCHEMA = StructType([*FEATURE_SCHEMA.fields, StructField("split", StringType())])


def split_features_of(spark: SparkSession, root: str) -> DataFrame:
    """The kept feature table of the landed bars as they are now, with each row's ``split``; the first job that needs it writes it.

    The split is told from the same order as the indicators, so noting it there
    costs no sort, and the jobs that train or test on it need none.
    """
    def build(path: str) -> None:
        bars = dealt_by_symbol(clean.clean_bars(read_table(spark, root, "landed_bars")))
        rows = dataset.chronological_split(indicators.feature_table(bars))
        write_series(rows.select(*SPLIT_SCHEMA.fieldNames()), path, ["row_no"])

    return read_series(spark, kept(spark, "features-split", table_version(spark, root, "landed_bars"), build), SPLIT_SCHEMA)


def features_of(spark: SparkSession, root: str) -> DataFrame:
    """The rows of :func:`split_features_of` without their split."""
    return split_features_of(spark, root).select(*FEATURE_SCHEMA.fieldNames())


def _params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_params")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's feature rows labelled ``train`` (first 80%) or ``test`` (last 20%)."""
    return split_features_of(spark, root).select("symbol", "row_no", "date", "split")


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the next feature row's close as a leak-free label."""
    return dataset.forecast_features(features_of(spark, root)).select("symbol", "row_no", "date", "close", "next_close")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows packed into a fixed-order feature array and the label."""
    return dataset.assemble_features(features_of(spark, root))


def minmax_fit(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of each feature and the label over all feature rows."""
    return dataset.minmax_stats(features_of(spark, root))


def minmax_transform(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows scaled to 0-1 with the fitted statistics."""
    feats = features_of(spark, root)
    return dataset.minmax_transform(feats, dataset.collect_stats(dataset.minmax_stats(feats)))


def lookback_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Five-step sequences of scaled feature rows within each symbol and split."""
    feats = split_features_of(spark, root)
    stats = dataset.collect_stats(dataset.minmax_stats(feats))
    scaled = _scaled_with_split(feats, stats)
    return dataset.lookback_sequences(scaled).select("symbol", "row_no", "split", "x", "y")


def _scaled_with_split(feats: DataFrame, stats) -> DataFrame:
    arr = F.array(*[dataset.scaled(F.col(c), *stats[c]) for c in FEATURES])
    return feats.select("symbol", "row_no", "split", arr.alias("features"), dataset.scaled(F.col(LABEL), *stats[LABEL]).alias("close_scaled"))


def linear_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the largest deviation of close from 5*ma5 minus lags 1 to 4."""
    return dataset.linear_identity_check(features_of(spark, root))


def linear_predictions(spark: SparkSession, root: str, model_id: int = LINEAR_MODEL_ID) -> DataFrame:
    model = saved.load_linear(_params(spark, root), model_id)
    return linear.predict(features_of(spark, root), model)


def predict_tabular(spark: SparkSession, root: str) -> DataFrame:
    """Saved linear model 101 applied to every feature row."""
    return linear_predictions(spark, root)


def error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Overall MSE, RMSE, MAE and R^2 of model 101 over every feature row."""
    return metrics.error_metrics(linear_predictions(spark, root))


def per_symbol_error(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of model 101 for each symbol."""
    return metrics.error_metrics(
        linear_predictions(spark, root), by=["symbol"], metrics=("rows", "mse", "rmse", "mae", "max_abs_error")
    )


def forecast_scores(spark: SparkSession, root: str) -> DataFrame:
    """Next-day forecast of saved linear model 102, per symbol and overall.

    Each feature row is scored against the close ``horizon`` rows ahead (the
    leak-free label), next to a persistence forecast that repeats today's
    close, so ``skill`` tells whether the model beats carrying the price over.
    """
    model = saved.load_linear(_params(spark, root), FORECAST_MODEL_ID)
    labelled = dataset.forecast_features(features_of(spark, root), horizon=model.horizon)
    preds = labelled.select(
        "symbol",
        F.col(f"next_{LABEL}").alias("actual"),
        linear.prediction(model).alias("predicted"),
        F.col(LABEL).alias("baseline"),
    )
    return metrics.forecast_report(preds)


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and test metrics of model 101 on the chronological split."""
    model = saved.load_linear(_params(spark, root), LINEAR_MODEL_ID)
    split = split_features_of(spark, root)
    preds = split.select("split", F.col(LABEL).alias("actual"), linear.prediction(model).alias("predicted"))
    return metrics.split_metrics(preds).select(F.lit(model.model_id).cast("bigint").alias("model_id"), "*")


def sequence_scores(
    features: DataFrame, model: saved.RecurrentModel, keep_unscored: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Apply a recurrent model to every feature row that has ``lookback`` earlier rows in its symbol.

    Scaling uses the model's own statistics.  Each series streams in order
    through one task, which looks back at rows it has just read.  With
    ``keep_unscored`` the first rows of each symbol stay, with a NULL prediction.
    """
    # The window puts each series together and in order; the forward pass relies on both.
    place = F.row_number().over(series_window()).alias("place")
    x = [dataset.scaled(F.col(c), model.x_min[c], model.x_max[c]).alias(f"x{i}") for i, c in enumerate(FEATURES)]
    rows = features.select("symbol", "row_no", "date", F.col(LABEL).alias("actual"), *extra, place, *x)
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[: -len(x)]]
    scored = rows.mapInArrow(recurrent.predict_series(model.weights, model.lookback, model.y_min, model.y_max), ", ".join([*fields, "predicted double"]))
    return (scored if keep_unscored else scored.where(F.col("place") > model.lookback)).drop("place")


def predict_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Saved recurrent model 201 applied to five-row sequences; predictions in price units."""
    model = saved.load_recurrent(_params(spark, root), SEQUENCE_MODEL_ID)
    return sequence_scores(features_of(spark, root), model)


PREDICTION_KEY = ("symbol", "row_no")


def store_predictions(predictions: DataFrame, name: str, buckets: int) -> str:
    """Write predictions as a table in ``buckets`` by symbol and row; return the table's name.

    Tables with equally many buckets join on that key without a shuffle.  Rows
    of a hot symbol spread over all buckets.
    """
    spark = predictions.sparkSession
    path = work_path(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    dealt = predictions.repartition(buckets, *PREDICTION_KEY)
    dealt.write.bucketBy(buckets, *PREDICTION_KEY).sortBy(*PREDICTION_KEY).option("path", path).saveAsTable(table)
    return table


def joined_predictions(spark: SparkSession, linear_table: str, sequence_table: str) -> DataFrame:
    """Two stored tables side by side; rows that only the linear model scores have a NULL ``sequence``."""
    sequences = spark.table(sequence_table).select(*PREDICTION_KEY, F.col("predicted").alias("sequence"))
    rows = spark.table(linear_table).withColumnRenamed("predicted", "linear")
    return rows.hint("merge").join(sequences, list(PREDICTION_KEY), "left").select("symbol", "row_no", "date", "actual", "linear", "sequence")


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Store both saved models' predictions, then join them to the actual closes by symbol and row."""
    params = _params(spark, root)
    feats = features_of(spark, root)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_linear = linear.predict(feats, saved.load_linear(params, LINEAR_MODEL_ID))
    by_sequence = sequence_scores(feats, saved.load_recurrent(params, SEQUENCE_MODEL_ID))
    return joined_predictions(
        spark, store_predictions(by_linear, "linear_predictions", buckets), store_predictions(by_sequence, "sequence_predictions", buckets)
    )


def run_score_table(
    spark: SparkSession, root: str, model_type: str, out: str
) -> tuple[str, str]:
    """Batch scoring job: load the saved model by type, score every feature row, write two tables.

    Predictions go to ``{out}/predictions`` partitioned by ``model_type``,
    replacing only that type's partition; one metrics row (MSE, RMSE, MAE over
    every scored row) goes to ``{out}/metrics/model_type=...``.  An unknown
    type raises before any work.
    """
    if model_type not in saved.MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {saved.MODEL_TYPES}")
    params = _params(spark, root)
    model_id = FOREST_MODEL_ID if model_type == "random_forest" else saved.model_id_for(params, model_type)
    feats = features_of(spark, root)
    if model_type == "linear_regression":
        preds = linear.predict(feats, saved.load_linear(params, model_id))
    elif model_type == "lstm":
        preds = sequence_scores(feats, saved.load_recurrent(params, model_id))
    else:
        preds = forest.load(read_table(spark, root, "forest_trees"), model_id).predict(feats, ["symbol", "row_no", "date"])
    preds = preds.select(F.lit(model_type).alias("model_type"), "symbol", "row_no", "date", "actual", "predicted")
    pred_path, metric_path = f"{out}/predictions", f"{out}/metrics"
    write_partitioned(preds, pred_path, ["model_type"], sort_by=["symbol", "row_no"])
    written = spark.read.parquet(pred_path).where(F.col("model_type") == model_type)
    m = metrics.error_metrics(written, metrics=("rows", "mse", "rmse", "mae")).withColumn(
        "model_type", F.lit(model_type)
    )
    write_partitioned(m.coalesce(1), metric_path, ["model_type"])
    return pred_path, metric_path


def _scored_table(spark: SparkSession, root: str, model_type: str) -> DataFrame:
    pred_path, _ = run_score_table(spark, root, model_type, work_path(spark, "scores"))
    return (
        spark.read.parquet(pred_path)
        .where(F.col("model_type") == model_type)
        .select("model_type", "symbol", "row_no", "date", "actual", "predicted")
    )


def score_table(spark: SparkSession, root: str) -> DataFrame:
    """Batch scoring with the saved linear model; returns the predictions written."""
    return _scored_table(spark, root, "linear_regression")


def score_table_forest(spark: SparkSession, root: str) -> DataFrame:
    """Score all cleaned bars with the saved random forest; returns the predictions written."""
    return _scored_table(spark, root, "random_forest")


def score_table_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Batch scoring with the saved recurrent model; returns the predictions written."""
    return _scored_table(spark, root, "lstm")


_FEATS = ", ".join(FEATURES)


def _linear_sql_expr() -> str:
    terms = " + ".join(f"c_{f} * {f}" for f in FEATURES)
    return f"i_intercept + {terms}"


_COEF_COLS = ", ".join(
    [f"max(CASE WHEN kind = 'coef' AND name = '{f}' THEN value END) AS c_{f}" for f in FEATURES]
    + ["max(CASE WHEN kind = 'intercept' THEN value END) AS i_intercept"]
)

PREDICTIONS_CTE = f"""{FEATURE_ROWS_CTE},
coef AS (SELECT {_COEF_COLS} FROM model_params WHERE model_id = {LINEAR_MODEL_ID}),
preds AS (SELECT symbol, row_no, date, close AS actual, {_linear_sql_expr()} AS predicted
          FROM feature_rows CROSS JOIN coef),
splits AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY row_no)
                        > count(*) OVER (PARTITION BY symbol)
                          - ceil(0.2 * count(*) OVER (PARTITION BY symbol))
                      THEN 'test' ELSE 'train' END AS split FROM feature_rows)"""


def _r2_sql(filter_: str = "") -> str:
    w = f" FILTER (WHERE {filter_})" if filter_ else ""
    return (
        f"CASE WHEN count(*){w} < 2 THEN NULL "
        f"WHEN var_pop(actual){w} * count(actual){w} = 0 THEN CASE WHEN sum((actual - predicted) ^ 2){w} = 0 "
        f"THEN 1.0 ELSE 0.0 END "
        f"ELSE 1 - sum((actual - predicted) ^ 2){w} / (var_pop(actual){w} * count(actual){w}) END"
    )


CHRONOLOGICAL_SPLIT_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT symbol, row_no, date, split FROM splits"""

FORECAST_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT * FROM (SELECT symbol, row_no, date, close, lead(close) OVER (PARTITION BY symbol ORDER BY row_no)
               AS next_close FROM feature_rows) WHERE next_close IS NOT NULL"""

ASSEMBLE_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT symbol, row_no, [{_FEATS}] AS features, close AS label FROM feature_rows"""

_STAT_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column, min({c}) AS min, max({c}) AS max FROM feature_rows" for c in (*FEATURES, LABEL)
)

MINMAX_FIT_SQL = f"""WITH {FEATURE_ROWS_CTE}
{_STAT_UNION}"""


def _scaled_sql(c: str) -> str:
    return (
        f"CASE WHEN max_{c} = min_{c} THEN 0.0 ELSE ({c} - min_{c}) / (max_{c} - min_{c}) END"
    )


_STAT_COLS = ", ".join(f"min({c}) AS min_{c}, max({c}) AS max_{c}" for c in (*FEATURES, LABEL))
_SCALED_ARRAY = "[" + ", ".join(_scaled_sql(c) for c in FEATURES) + "]"

MINMAX_TRANSFORM_SQL = f"""WITH {FEATURE_ROWS_CTE},
st AS (SELECT {_STAT_COLS} FROM feature_rows)
SELECT symbol, row_no, {_SCALED_ARRAY} AS features, {_scaled_sql(LABEL)} AS close_scaled
FROM feature_rows CROSS JOIN st"""

LOOKBACK_SEQUENCES_SQL = f"""WITH {PREDICTIONS_CTE},
st AS (SELECT {_STAT_COLS} FROM feature_rows),
sc AS (SELECT symbol, row_no, split, {_SCALED_ARRAY} AS features, {_scaled_sql(LABEL)} AS y
       FROM splits CROSS JOIN st),
sq AS (SELECT symbol, row_no, split,
         list(features) OVER (PARTITION BY symbol, split ORDER BY row_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
         AS x, y FROM sc)
SELECT symbol, row_no, split, x, y FROM sq WHERE len(x) = 5"""

LINEAR_IDENTITY_CHECK_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT symbol, count(*) AS rows,
  max(abs(close - (5 * ma5 - close_lag_1 - close_lag_2 - close_lag_3 - close_lag_4))) AS max_abs_residual
FROM feature_rows GROUP BY symbol"""

PREDICT_TABULAR_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT * FROM preds"""

ERROR_METRICS_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT count(*) AS rows, avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  avg(abs(actual - predicted)) AS mae, {_r2_sql()} AS r2
FROM preds"""

PER_SYMBOL_ERROR_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT symbol, count(*) AS rows, avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  avg(abs(actual - predicted)) AS mae, max(abs(actual - predicted)) AS max_abs_error
FROM preds GROUP BY symbol"""

EVALUATE_MODEL_SQL = f"""WITH {PREDICTIONS_CTE},
sp AS (SELECT p.*, s.split FROM preds p JOIN splits s USING (symbol, row_no))
SELECT CAST({LINEAR_MODEL_ID} AS BIGINT) AS model_id,
  sqrt(avg((actual - predicted) ^ 2) FILTER (WHERE split = 'train')) AS train_rmse,
  sqrt(avg((actual - predicted) ^ 2) FILTER (WHERE split = 'test')) AS test_rmse,
  avg(abs(actual - predicted)) FILTER (WHERE split = 'train') AS train_mae,
  avg(abs(actual - predicted)) FILTER (WHERE split = 'test') AS test_mae,
  {_r2_sql("split = 'test'")} AS test_r2
FROM sp"""

SCORE_TABLE_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT 'linear_regression' AS model_type, symbol, row_no, date, actual, predicted FROM preds"""

FORECAST_SCORES_SQL = f"""WITH {FEATURE_ROWS_CTE},
coef AS (SELECT {_COEF_COLS} FROM model_params WHERE model_id = {FORECAST_MODEL_ID}),
h AS (SELECT CAST(max(value) AS INTEGER) AS horizon FROM model_params
      WHERE model_id = {FORECAST_MODEL_ID} AND kind = 'horizon'),
ahead AS (SELECT f.*, lead(close, (SELECT horizon FROM h)) OVER (PARTITION BY symbol ORDER BY row_no) AS next_close
          FROM feature_rows f),
preds AS (SELECT symbol, next_close AS actual, {_linear_sql_expr()} AS predicted, close AS baseline
          FROM ahead CROSS JOIN coef WHERE next_close IS NOT NULL)
SELECT CASE WHEN grouping(symbol) = 1 THEN 'all' ELSE 'symbol' END AS scope, symbol, count(*) AS rows,
  avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  avg(abs(actual - predicted)) AS mae, {_r2_sql()} AS r2,
  sqrt(avg((actual - baseline) ^ 2)) AS baseline_rmse,
  1 - avg((actual - predicted) ^ 2) / nullif(avg((actual - baseline) ^ 2), 0) AS skill
FROM preds GROUP BY GROUPING SETS ((symbol), ())"""
