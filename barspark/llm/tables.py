"""Reading inputs and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.session import work_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


#: Most rows of ids that a join may send to every executor (about 32 MB).
BROADCAST_ROWS = 2_000_000


def only_ids(df: DataFrame, ids: DataFrame, column: str, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the saved table ``ids``, or with ``keep`` false all others.

    Up to :data:`BROADCAST_ROWS` ids go to every executor, which spares the wide
    rows of ``df`` a shuffle; more ids are joined by a shuffle of both sides.
    """
    ids = ids.select(column).distinct()
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, column, "left_semi" if keep else "left_anti")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it read back.

    This cuts lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Most bytes of a batch that goes to Python.
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Bound the batches that Python functions of this session get by size, unless the session does so itself.

    Spark's own bound is a number of rows, which lets long texts fill an executor's memory.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, str(BATCH_BYTES))
