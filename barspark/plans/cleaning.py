"""The cleaning job: landed lines to the cleaned bar table, with its quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from barspark import BAR_COLUMNS
from barspark.operators.clean import clean_bars, line_outcomes
from barspark.plans.sql_common import CLEAN_BARS_CTE
from barspark.session import work_path
from barspark.sources.landed import file_headers, file_lines, missing_columns
from barspark.sources.sinks import BAR_SCHEMA, read_bars, write_bars
from barspark.sources.tables import read_table


@dataclass(frozen=True)
class CleanOutput:
    bars: str
    quarantine: str
    drop_counts: str


def run_clean_bar_files(landed: DataFrame, out: str) -> CleanOutput:
    """Clean every landed line and write three tables under ``out``.

    * ``bars``: distinct typed bars, partitioned by symbol, each symbol's file
      sorted by date; the whole table is replaced.
    * ``quarantine``: one row per distinct rejected line with its reason and raw cells.
    * ``drop_counts``: lines per outcome (``bad_date``, ``bad_number``,
      ``duplicate``, ``kept``).

    Every line is parsed once: both tables are written from the distinct
    outcomes, which are kept on the executors' disks meanwhile.  Lines are
    counted from the written tables and two columns of the input.
    """
    spark = landed.sparkSession
    paths = CleanOutput(f"{out}/bars", f"{out}/quarantine", f"{out}/drop_counts")
    outcomes = line_outcomes(landed).persist(StorageLevel.DISK_ONLY)
    try:
        write_bars(outcomes.where("reason is null").select(*BAR_COLUMNS), paths.bars, replace="all")
        rejected = outcomes.where("reason is not null").dropDuplicates(["file_name", "line_no"])
        rejected.select("file_name", "line_no", "symbol", "reason", "raw_date", "raw_close").write.mode("overwrite").parquet(
            paths.quarantine
        )
    finally:
        outcomes.unpersist()
    counts = {r.reason: r["count"] for r in spark.read.parquet(paths.quarantine).groupBy("reason").count().collect()}
    counts["kept"] = read_bars(spark, paths.bars).count()
    counts["duplicate"] = landed.select("file_name", "line_no").distinct().count() - sum(counts.values())
    spark.createDataFrame(sorted(counts.items()), "reason string, lines bigint").coalesce(1).write.mode("overwrite").parquet(
        paths.drop_counts
    )
    return paths


def clean_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job into a fresh shared folder and return the written bar table."""
    paths = run_clean_bar_files(read_table(spark, root, "landed_bars"), work_path(spark, "clean_bar_files"))
    return read_bars(spark, paths.bars, BAR_SCHEMA)


def bad_value_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job and return the quarantine it wrote beside the bar table."""
    paths = run_clean_bar_files(read_table(spark, root, "landed_bars"), work_path(spark, "clean_bar_files"))
    return spark.read.parquet(paths.quarantine)


@dataclass(frozen=True)
class ImportOutput:
    bars: str
    incomplete: str
    headers: str


def run_import_csv_files(spark: SparkSession, folder: str, out: str) -> ImportOutput:
    """Clean a folder of CSV files into a bar table by symbol, and list the files that lack a column.

    Files may differ in column order, quoting, line ends and further columns.
    A file that lacks one of the six columns gives no bars and is written to
    ``incomplete`` with the names it lacks.  The headers are written first, so
    that their size is known when the lines, read by any number of tasks per
    file, are joined to them.
    """
    paths = ImportOutput(f"{out}/bars", f"{out}/incomplete", f"{out}/headers")
    file_headers(spark, folder).write.mode("overwrite").parquet(paths.headers)
    headers = spark.read.parquet(paths.headers)
    missing_columns(headers).write.mode("overwrite").parquet(paths.incomplete)
    write_bars(clean_bars(file_lines(spark, folder, headers)), paths.bars, replace="all")
    return paths


_DISTINCT_LINES = "(SELECT DISTINCT ON (file_name, line_no) * FROM typed_lines)"

BAD_VALUE_QUARANTINE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT file_name, line_no, symbol,
  CASE WHEN date IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason, raw_date, raw_close
FROM {_DISTINCT_LINES}
WHERE date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL"""

CLEAN_BAR_FILES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, date, open, high, low, close, volume FROM clean_bars"""
