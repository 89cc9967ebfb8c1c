"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.tables import saved


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the least of them and itself.

    With ``larger_only`` the neighbours above the node move, else those below it
    and the node itself.  The least is a partial aggregate joined back to the
    links.  The links of one node, two numbers each, stream through one task of
    that join; none is held.
    """
    if larger_only:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its least reachable node) for every node of ``links`` but the least ones.

    ``links`` has the columns ``a`` and ``b``; nulls link nothing.  The number
    of passes grows with the logarithm of the longest chain of links.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    before = state(links)
    while before[0]:
        links = saved(_toward_least(_toward_least(links, True), False), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
