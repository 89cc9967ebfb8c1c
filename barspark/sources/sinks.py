"""Writers for bar tables, predictions and run logs.

Partitioned tables are written with dynamic partition overwrite, set per write
rather than on the session, so a rerun replaces exactly the partitions it
produces and leaves every other partition untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from barspark import FEATURES

BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)

FEATURE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("row_no", IntegerType()),
        StructField("date", DateType()),
        *[StructField(c, DoubleType()) for c in ("open", "high", "low", "close", "volume")],
        *[StructField(c, DoubleType()) for c in FEATURES if c not in BAR_SCHEMA.fieldNames()],
    ]
)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
    replace: str = "partitions",
    **options: str,
) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    ``replace="partitions"`` overwrites only the partitions present in ``df``;
    ``replace="all"`` overwrites the whole table.  Rows are clustered by the
    partition keys with a ``rebalance`` hint, so a task writes few partition
    folders and keeps one file open at a time, while adaptive execution
    splits a hot key (one symbol holding a large share of the rows) over
    several tasks instead of one.  Each file is sorted by ``sort_by``.
    """
    out = df.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite").partitionBy(*partition_by).format(fmt)
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    elif replace == "all":
        writer = writer.option("partitionOverwriteMode", "static")
    else:
        raise ValueError(f"unknown replace mode {replace!r}")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def write_bars(bars: DataFrame, path: str, replace: str = "all", fmt: str = "parquet") -> None:
    """Write a bar table partitioned by symbol, each symbol's rows in date order."""
    write_partitioned(
        bars.select(*BAR_SCHEMA.fieldNames(), *[c for c in bars.columns if c not in BAR_SCHEMA.fieldNames()]),
        path,
        ["symbol"],
        sort_by=["date", "open", "high", "low", "close", "volume"],
        fmt=fmt,
        replace=replace,
        **({"header": "true"} if fmt == "csv" else {}),
    )


def read_bars(spark: SparkSession, path: str, schema: StructType = BAR_SCHEMA, of: DataFrame | None = None) -> DataFrame:
    """Read a bar table back with an explicit schema, so symbols stay strings.

    A row without a date marks a symbol that was refreshed; it is no bar.  Of a
    table that :func:`add_run` keeps, ``of`` (``symbol`` and
    :func:`symbol_group`) names the only symbols to read.
    """
    rows = spark.read.schema(schema).parquet(path)
    if of is not None:
        rows = rows.join(of, ["symbol", "symbol_group"], "left_semi")
    return _last_runs(rows).where("date is not null").select(*schema.fieldNames())


def write_features(features: DataFrame, path: str) -> None:
    """Write a feature table partitioned by symbol, for training and scoring to read."""
    write_partitioned(features.select(*FEATURE_SCHEMA.fieldNames()), path, ["symbol"], sort_by=["row_no"], replace="all")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a kept feature table back; a row without ``row_no`` only marks a refreshed symbol."""
    rows = _last_runs(spark.read.schema(FEATURE_SCHEMA).parquet(path))
    return rows.where("row_no is not null").select(*FEATURE_SCHEMA.fieldNames())


# ---------------------------------------------------------------- tables kept run by run

#: Folders of each run in a kept table.  One holds many symbols, so the number of files does not follow theirs.
SYMBOL_GROUPS = 32


def symbol_group() -> Column:
    """The folder within a run that holds the rows of ``symbol``."""
    return F.pmod(F.hash("symbol"), F.lit(SYMBOL_GROUPS)).alias("symbol_group")


def add_run(rows: DataFrame, path: str, run: int, sort_by: Sequence[str]) -> None:
    """Add rows to the table kept at ``path``; from now on they are all it holds of their symbols.

    Files of earlier runs stay as they are, so a run that fails harms nothing,
    and readers pass over what a later run replaced.  Run 0 starts the table anew.
    """
    placed = rows.withColumns({"run": F.lit(run), "symbol_group": symbol_group()})
    write_partitioned(placed, path, ["run", "symbol_group"], sort_by=["symbol", *sort_by], replace="partitions" if run else "all")


def _last_runs(rows: DataFrame) -> DataFrame:
    """Each symbol's rows from the last run that has any; a table that is not kept by run stays whole."""
    if "run" not in rows.columns:
        return rows
    last = rows.groupBy(F.col("symbol").alias("of")).agg(F.max("run").alias("last"))
    return rows.join(last, F.col("symbol").eqNullSafe(F.col("of")) & (F.col("run") == F.col("last")), "left_semi")


def last_run_facts(spark: SparkSession, path: str, schema: StructType, **facts: Column) -> DataFrame:
    """Aggregates over each symbol's rows, marks included, from its last run in the table kept at ``path``."""
    by_run = spark.read.schema(schema).parquet(path).groupBy("symbol", "run").agg(*[c.alias(name) for name, c in facts.items()])
    return by_run.groupBy("symbol").agg(F.max_by(F.struct(*facts), "run").alias("own")).select("symbol", "own.*")
