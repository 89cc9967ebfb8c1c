"""Jobs over landed bar files: cleaning, ordering and per-symbol indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barspark.operators import clean, indicators, quality
from barspark.plans.sql_common import CLEAN_BARS_CTE, FEATURE_ROWS_CTE, W, duck_date, duck_number
from barspark.session import work_path
from barspark.sources import landed
from barspark.sources.sinks import read_features, write_features
from barspark.sources.tables import read_table


def cleaned_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed, distinct bars from every landed line (not written)."""
    return clean.clean_bars(read_table(spark, root, "landed_bars"))


def sort_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's cleaned bars with their 1-based position ``row_no``."""
    return indicators.sort_bars(cleaned_bars(spark, root))


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 5- and 20-row mean close per symbol, NULL until the frame is full."""
    return indicators.moving_average(cleaned_bars(spark, root))


def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in close from the previous bar of the same symbol."""
    return indicators.price_change(cleaned_bars(spark, root))


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Gain and loss parts of each close change, the inputs of RSI."""
    return indicators.gain_loss(cleaned_bars(spark, root))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-row relative strength index per symbol and bar."""
    return indicators.rsi(cleaned_bars(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """The previous five closes of each bar."""
    return indicators.lag_features(cleaned_bars(spark, root))


def volatility(spark: SparkSession, root: str) -> DataFrame:
    """Ten-row sample standard deviation of close."""
    return indicators.volatility(cleaned_bars(spark, root))


def momentum(spark: SparkSession, root: str) -> DataFrame:
    """Five-row fractional change of close."""
    return indicators.momentum(cleaned_bars(spark, root))


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest bars of each symbol."""
    return indicators.latest_rows(cleaned_bars(spark, root), n=10)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Model input rows: every bar with its 14 features, warm-up rows dropped.

    The rows are kept as a table by symbol and returned from there, so that
    training and scoring on them repeat neither parsing nor windows.
    """
    kept = work_path(spark, "features")
    write_features(indicators.feature_table(cleaned_bars(spark, root)), kept)
    return read_features(spark, kept)


SORT_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, row_no, date, open, high, low, close, volume FROM sorted_bars"""

MOVING_AVERAGE_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT symbol, row_no, date, close, ma5, ma20 FROM all_rows"""

PRICE_CHANGE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, row_no, date, close, close - lag(close) OVER ({W}) AS change FROM sorted_bars"""

GAIN_LOSS_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT symbol, row_no, date,
  CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
  CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss
FROM ind1"""

RSI_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT symbol, row_no, date, rsi FROM all_rows"""

LAG_FEATURES_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT symbol, row_no, date, close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5 FROM all_rows"""

VOLATILITY_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT symbol, row_no, date, volatility FROM all_rows"""

MOMENTUM_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT symbol, row_no, date, momentum FROM all_rows"""

LATEST_ROWS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM (
  SELECT symbol, CAST(count(*) OVER (PARTITION BY symbol) - row_no + 1 AS INTEGER) AS recency,
         row_no, date, open, high, low, close, volume
  FROM sorted_bars) WHERE recency <= 10"""

FEATURE_TABLE_SQL = f"""WITH {FEATURE_ROWS_CTE}
SELECT * FROM feature_rows"""


def read_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed line, typed, with a validity flag; nothing dropped."""
    return landed.read_bar_files(read_table(spark, root, "landed_bars"))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """How each distinct raw number text converts."""
    return quality.coerce_numeric(read_table(spark, root, "landed_bars"))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """How each distinct raw date text parses."""
    return quality.parse_dates(read_table(spark, root, "landed_bars"))


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: deliveries, lines, bad lines, date range and order."""
    return quality.file_quality_report(read_table(spark, root, "landed_bars"))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days where landed files disagree."""
    return quality.bar_revisions(cleaned_bars(spark, root))


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes of more than four calendar days in each symbol's history."""
    return quality.calendar_gaps(cleaned_bars(spark, root))


def halted_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Runs of five or more flat, zero-volume bars."""
    return quality.halted_stretches(cleaned_bars(spark, root))


def price_sanity(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned bars whose prices contradict each other or are not positive."""
    return quality.price_sanity(cleaned_bars(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: landed files and lines, and the clean history they yield."""
    lb = read_table(spark, root, "landed_bars")
    return quality.symbol_coverage(lb, clean.clean_bars(lb))


_DISTINCT_LINES = "(SELECT DISTINCT ON (file_name, line_no) * FROM typed_lines)"

READ_BAR_FILES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT file_name, line_no, symbol, landed_at, date, open, high, low, close, volume,
  (date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
   AND volume IS NOT NULL) AS valid
FROM {_DISTINCT_LINES}"""

COERCE_NUMERIC_SQL = f"""WITH texts AS (
  SELECT DISTINCT text FROM (
    SELECT open AS text FROM landed_bars UNION ALL SELECT high FROM landed_bars
    UNION ALL SELECT low FROM landed_bars UNION ALL SELECT close FROM landed_bars
    UNION ALL SELECT volume FROM landed_bars) WHERE text IS NOT NULL)
SELECT text, {duck_number('text')} AS value FROM texts"""

PARSE_DATES_SQL = f"""WITH texts AS (SELECT DISTINCT date AS text FROM landed_bars WHERE date IS NOT NULL)
SELECT text, {duck_date('text')} AS parsed FROM texts"""

FILE_QUALITY_REPORT_SQL = f"""WITH {CLEAN_BARS_CTE},
per_line AS (
  SELECT file_name, line_no, count(*) AS copies, min(landed_at) AS landed_at, any_value(symbol) AS symbol,
    any_value(date) AS date,
    bool_and(date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
             AND close IS NOT NULL AND volume IS NOT NULL) AS valid
  FROM typed_lines GROUP BY file_name, line_no),
per_file AS (
  SELECT file_name, any_value(symbol) AS symbol, min(landed_at) AS landed_at,
    coalesce(sum(CASE WHEN line_no = 1 THEN copies END), 0) AS deliveries,
    count(*) AS lines, count(*) FILTER (WHERE valid) AS good_lines,
    min(date) AS first_date, max(date) AS last_date, count(date) AS dated,
    arg_min(date, line_no) FILTER (WHERE date IS NOT NULL) AS first_line_date,
    arg_max(date, line_no) FILTER (WHERE date IS NOT NULL) AS last_line_date
  FROM per_line GROUP BY file_name)
SELECT file_name, symbol, landed_at, deliveries, lines, good_lines, lines - good_lines AS bad_lines,
  first_date, last_date, coalesce(dated >= 2 AND first_line_date > last_line_date, false) AS newest_first
FROM per_file"""

BAR_REVISIONS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date, count(*) AS versions, min(close) AS min_close, max(close) AS max_close
FROM clean_bars GROUP BY symbol, date HAVING count(*) >= 2"""

CALENDAR_GAPS_SQL = f"""WITH {CLEAN_BARS_CTE},
d AS (SELECT DISTINCT symbol, date FROM clean_bars),
g AS (SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date, date FROM d)
SELECT symbol, prev_date, date, CAST(date - prev_date AS INTEGER) AS days FROM g WHERE date - prev_date > 4"""

HALTED_STRETCHES_SQL = f"""WITH {CLEAN_BARS_CTE},
f AS (
  SELECT *, (open = high AND high = low AND low = close AND volume = 0) AS flat FROM sorted_bars),
r AS (
  SELECT *, sum(CASE WHEN flat THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY row_no) AS run FROM f)
SELECT symbol, arg_min(date, row_no) AS start_date, arg_max(date, row_no) AS end_date,
  CAST(count(*) AS INTEGER) AS bars, arg_min(close, row_no) AS price
FROM r WHERE flat GROUP BY symbol, run HAVING count(*) >= 5"""

PRICE_SANITY_SQL = f"""WITH {CLEAN_BARS_CTE},
rules AS (
  SELECT *, 'non_positive' AS rule FROM clean_bars WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
  UNION ALL SELECT *, 'high_low' FROM clean_bars WHERE high < low
  UNION ALL SELECT *, 'open_close_outside' FROM clean_bars
    WHERE open < low OR open > high OR close < low OR close > high
  UNION ALL SELECT *, 'negative_volume' FROM clean_bars WHERE volume < 0)
SELECT * FROM rules"""

SYMBOL_COVERAGE_SQL = f"""WITH {CLEAN_BARS_CTE},
l AS (SELECT split_part(file_name, '_', 1) AS symbol, count(DISTINCT file_name) AS files,
        count(DISTINCT (file_name, line_no)) AS lines FROM landed_bars GROUP BY 1),
b AS (SELECT symbol, count(*) AS bars, count(DISTINCT date) AS days, min(date) AS first_date,
        max(date) AS last_date FROM clean_bars GROUP BY symbol)
SELECT l.symbol, files, lines, coalesce(bars, 0) AS bars, coalesce(days, 0) AS days, first_date, last_date
FROM l LEFT JOIN b USING (symbol)"""
