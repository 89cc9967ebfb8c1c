"""Mixing sources to target weights by repeating and thinning documents.

Everything here is DataFrame functions.  Sizes are summed per source, the small
table of sources gets its targets by window functions, and each document then
decides alone how often it is emitted, so a hot source needs no task of its own.
Where few documents make up a source, chance would leave it off its target; so
each source uses that one of a few dozen seeds which brings it closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barspark.llm.tables import read_table, saved

MOST_REPEATS = 3
WEIGHT_CYCLE = (1, 2, 3)
SEED = 20_240_229
#: Seeds tried for each source.
DRAWS = 48


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words each source is to give, to ``source``, ``source_size`` and ``weight``.

    The targets share the total size by weight.  None exceeds ``most_repeats``
    times its source's size; what a source cannot give is shared by the others,
    again by weight.  Equivalently ``target = min(limit, level * weight)`` with
    one level for all, found by going through the sources in the order in which
    a rising level fills them.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("limit", limit)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("left") / F.col("open"))
        # The first source that its level does not fill fixes the level; those of later ones are lower.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "weight", "target")
    )


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``size`` and ``hash``, from which a document's draws follow."""
    return docs.withColumns({"size": word_count(F.col("text")), "hash": F.xxhash64("doc_id", "text", F.lit(seed))})


def _drawn(draw: Column) -> Column:
    """A number from 0 to 1 for each document and draw."""
    return F.pmod(F.xxhash64("hash", draw), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _source_rates(sized: DataFrame, most_repeats: int) -> DataFrame:
    """One row per source: ``of``, ``source_size``, ``target``, ``whole`` copies, the ``chance`` of one more, and the ``draw`` to use."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, WEIGHT_CYCLE))
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(WEIGHT_CYCLE)))
    )
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_repeats)))).otherwise(0.0)
    targets = source_targets(sources, most_repeats).select(
        F.col("source").alias("of"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance")
    )
    # Words that each draw would add, for all draws in one pass.
    added = [F.sum(F.when(_drawn(F.lit(i)) < F.col("chance"), F.col("size")).otherwise(0)).alias(f"added_{i}") for i in range(DRAWS)]
    kept = ["source_size", "target", "whole", "chance"]
    sums = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", *kept).agg(*added)
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"added_{i}") - wanted), F.lit(i).alias("draw")) for i in range(DRAWS)]))
    return saved(sums.select("of", *kept, best["draw"].alias("draw")), "source-rates")


def _planned(sized: DataFrame, rates: DataFrame) -> DataFrame:
    more = (_drawn(F.col("draw")) < F.col("chance")).cast("long")
    return sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", (F.col("whole") + more).cast("int"))


_PLAN = ("size", "source_size", "target", "copies")


def mixing_plan(docs: DataFrame, most_repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes it.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.  A
    document of a source whose target is ``rate`` times its size is taken
    ``floor(rate)`` times, and once more with the probability of the fraction,
    by a hash of its id, text and seed: reruns agree on any cluster.

    Reads ``doc_id``, ``text`` and ``source`` and keeps all other columns, but
    for those with the names of the four new ones.  Null and empty texts
    have size 0.  Equal rows are decided alike.  A table without words has
    targets of 0 and takes nothing.
    """
    given = docs.select([c for c in docs.columns if c not in (*_PLAN, "hash", "of", "whole", "chance", "draw")])
    sizes = saved(_sized(given, seed).select("source", "size", "hash"), "document-sizes")
    return _planned(_sized(given, seed), _source_rates(sizes, most_repeats)).select(*given.columns, *_PLAN)


def mixed(docs: DataFrame, most_repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as :func:`mixing_plan` takes it, numbered by ``copy`` from 1."""
    plan = mixing_plan(docs, most_repeats, seed).where("copies > 0")
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("source_size", "target", "copies")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, beside the target of its source."""
    sizes = saved(_sized(read_table(spark, root, "documents"), SEED).select("doc_id", "source", "size", "hash"), "document-sizes")
    plan = _planned(sizes, _source_rates(sizes, MOST_REPEATS))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
