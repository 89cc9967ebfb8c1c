"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barspark.session import checkpoint_root, work_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")



def table_version(spark: SparkSession, root: str, name: str) -> str:
    """A short text that changes with the files of a table: their names, sizes and times."""
    files = read_table(spark, root, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, mixed = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{name}-{count}-{(mixed or 0) % (1 << 64):016x}"


def kept(spark: SparkSession, name: str, version: str, build: Callable[[str], None]) -> str:
    """The folder that ``build`` filled for this ``version`` of its input, now or in an earlier job.

    The folder is noted only once it is complete, so a job that failed half-way
    leaves nothing that a later one would read.
    """
    note = f"{checkpoint_root(spark).rstrip('/')}/barspark/kept/{name}-{version}"
    try:
        noted = spark.read.schema("path string").parquet(note).first()
    except AnalysisException:  # nothing is noted yet
        noted = None
    if noted:
        return noted.path
    path = work_path(spark, name)
    build(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(note)
    return path


#: Buckets of a series table.  One holds many symbols, so the number of files does not grow with theirs.
SERIES_BUCKETS = 64


def dealt_by_symbol(rows: DataFrame) -> DataFrame:
    """Rows dealt out as :func:`write_series` stores them; windows over each symbol and the write then need no further shuffle."""
    return rows.repartition(SERIES_BUCKETS, "symbol")


def _series_name(path: str) -> str:
    return path.rstrip("/").split("barspark/")[-1].replace("/", "_").replace("-", "_")


def write_series(rows: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Write rows that :func:`dealt_by_symbol` dealt out, each bucket's symbols in order, to a new :func:`work_path`."""
    writer = rows.write.format("parquet").bucketBy(SERIES_BUCKETS, "symbol").sortBy("symbol", *sort_by)
    writer.option("path", path).saveAsTable(_series_name(path))


def read_series(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table of :func:`write_series`, written now or by an earlier session; windows over each symbol read it without a shuffle."""
    name = _series_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (symbol) INTO {SERIES_BUCKETS} BUCKETS LOCATION '{place}'")
    return spark.table(name).select(*schema.fieldNames())
