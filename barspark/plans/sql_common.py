"""DuckDB statements of the shared cleaning rules, used as test oracles.

They state independently, in plain SQL over the input tables registered as
views, what the Spark operators compute.
"""

DUCK_DATE = (
    "CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    "THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END"
)

_NUM_TEXT = "replace(trim({c}), ',', '')"
DUCK_NUMBER = (
    "CASE WHEN regexp_matches(" + _NUM_TEXT + r", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "AND isfinite(TRY_CAST(" + _NUM_TEXT + " AS DOUBLE)) "
    "THEN TRY_CAST(" + _NUM_TEXT + " AS DOUBLE) END"
)


def duck_date(c: str) -> str:
    return DUCK_DATE.format(c=c)


def duck_number(c: str) -> str:
    return DUCK_NUMBER.format(c=c)


TYPED_LINES_CTE = f"""
typed_lines AS (
  SELECT file_name, line_no, landed_at, split_part(file_name, '_', 1) AS symbol,
         date AS raw_date, close AS raw_close,
         {duck_date('date')} AS date,
         {duck_number('open')} AS open,
         {duck_number('high')} AS high,
         {duck_number('low')} AS low,
         {duck_number('close')} AS close,
         {duck_number('volume')} AS volume
  FROM landed_bars
)"""

CLEAN_BARS_CTE = (
    TYPED_LINES_CTE
    + """,
clean_bars AS (
  SELECT DISTINCT symbol, date, open, high, low, close, volume
  FROM typed_lines
  WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
),
sorted_bars AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date, open, high, low, close, volume) AS INTEGER)
         AS row_no
  FROM clean_bars
)"""
)

W = "PARTITION BY symbol ORDER BY row_no"


def indicator_ctes(src: str, key: str, extra: str = "") -> str:
    """CTEs ``ind1``, ``ind2``, ``all_rows`` and ``feature_rows`` over ``src`` (``key``, ``row_no``, bar columns)."""
    w = f"PARTITION BY {key} ORDER BY row_no"

    def rows(n: int) -> str:
        return f"({w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    lags = ",\n    ".join(f"lag(close, {k}) OVER ({w}) AS close_lag_{k}" for k in range(1, 6))
    return f"""
ind1 AS (
  SELECT {key}, row_no, date, open, high, low, close, volume{extra},
    CASE WHEN count(close) OVER {rows(5)} = 5 THEN avg(close) OVER {rows(5)} END AS ma5,
    CASE WHEN count(close) OVER {rows(20)} = 20 THEN avg(close) OVER {rows(20)} END AS ma20,
    {lags},
    CASE WHEN count(close) OVER {rows(10)} = 10 THEN stddev_samp(close) OVER {rows(10)} END AS volatility,
    CASE WHEN lag(close, 5) OVER ({w}) <> 0 THEN close / lag(close, 5) OVER ({w}) - 1 END AS momentum,
    close - lag(close, 1) OVER ({w}) AS change
  FROM {src}
),
ind2 AS (
  SELECT *,
    avg(CASE WHEN change > 0 THEN change ELSE 0.0 END) OVER {rows(14)} AS g14,
    avg(CASE WHEN change < 0 THEN -change ELSE 0.0 END) OVER {rows(14)} AS l14
  FROM ind1
),
all_rows AS (
  SELECT {key}, row_no, date, open, high, low, close, volume, ma5, ma20,
    CASE WHEN row_no >= 14 THEN 100.0 - 100.0 / (1.0 + g14 / (CASE WHEN l14 = 0 THEN pow(2.0, -52) ELSE l14 END)) END
      AS rsi,
    close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5, volatility, momentum{extra}
  FROM ind2
),
feature_rows AS (
  SELECT * FROM all_rows
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND ma5 IS NOT NULL AND ma20 IS NOT NULL AND rsi IS NOT NULL AND close_lag_1 IS NOT NULL
    AND close_lag_2 IS NOT NULL AND close_lag_3 IS NOT NULL AND close_lag_4 IS NOT NULL
    AND close_lag_5 IS NOT NULL AND volatility IS NOT NULL AND momentum IS NOT NULL
)"""


FEATURE_ROWS_CTE = CLEAN_BARS_CTE + "," + indicator_ctes("sorted_bars", "symbol")
