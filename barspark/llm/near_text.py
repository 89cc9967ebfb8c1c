"""Near-duplicate texts: banded MinHash candidates, sequential Bayesian pruning, exact verification.

Every text becomes a set of distinct five-word shingles.  Texts whose sets
share a MinHash band meet in a bucket.  Comparing all members of a bucket would
be quadratic in a group of copies, so the work goes in two passes:

1. Each member is compared with the bucket's *pivot*, the member that shares
   most buckets with other texts (the common origin of a group of edited
   copies, as a rule).  This joins the bulk of each group in linear work.
2. Members of one bucket that are still in different components are compared
   with each other, so that no link between different texts is lost.

A comparison looks at the signatures a batch of hashes at a time and stops as
soon as the posterior probability of a similarity at the threshold falls below
``miss``.  What survives is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.components import connected_components
from barspark.llm.shingles import mix, shingle_sets
from barspark.llm.tables import limit_batches, only_ids, read_table, saved

BANDS = 20
BAND_ROWS = 5
BATCH = 64
BATCHES = 6
#: Bits kept of each MinHash for the comparison of signatures.
PLANES = 4
MISS = 1e-4

_HASHES = BATCH * BATCHES
_random = np.random.default_rng(17)
_FLIP = _random.integers(0, 1 << 32, _HASHES, np.uint32)
_SCALE = _random.integers(0, 1 << 32, _HASHES, np.uint32) | np.uint32(1)
_BAND_PLACE = _random.integers(0, 1 << 63, BAND_ROWS, np.uint64) | np.uint64(1)

_SKETCH = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.list_(pa.int64())),
    ("bands", pa.list_(pa.int64())), ("planes", pa.list_(pa.int64())),
])


def most_differences(percent: int, miss: float, batch: int = BATCH, batches: int = BATCHES, planes: int = PLANES) -> list[int]:
    """After each batch, the most differing hashes at which a pair stays a candidate.

    The prior of the similarity is uniform.  Unequal MinHashes still agree on
    ``planes`` bits with probability ``2**-planes``.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    agree = similarity + (1 - similarity) * 0.5**planes
    most = []
    for n in range(batch, batch * batches + 1, batch):
        for differ in range(n + 1):
            log = (n - differ) * np.log(agree) + differ * np.log1p(-agree)
            posterior = np.exp(log - log.max())
            if posterior[similarity * 100 >= percent].sum() < miss * posterior.sum():
                break
            last = differ
        most.append(last)
    return most


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), values.reshape(-1).view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, hashes, bounds in shingle_sets(batch.column(1)):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            starts = bounds[:-1][full]
            least = np.zeros((_HASHES, len(sizes)), np.uint32)
            digest = np.zeros((len(sizes), 2), np.uint64)
            if len(full):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k in range(_HASHES):
                    least[k, full] = np.minimum.reduceat((short ^ _FLIP[k]) * _SCALE[k], starts)
                digest[full, 0] = np.add.reduceat(hashes, starts)
                digest[full, 1] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
            rows = least.T.astype(np.uint64)
            bands = rows[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS) * _BAND_PLACE
            bands = mix(bands.sum(axis=2) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            low = (least.T * np.uint32(0x9E3779B1)) >> np.uint32(32 - PLANES)
            planes = np.concatenate([np.packbits((low >> np.uint32(p)) & 1 == 1, axis=1) for p in range(PLANES)], axis=1)
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, len(sizes)).cast(pa.int64()), pa.array(sizes.astype(np.int64)), _lists(digest),
                _lists(bands), _lists(np.ascontiguousarray(planes).view(np.uint64)),
            ], schema=_SKETCH)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, bounds in shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(bounds) - 1).cast(pa.int64()), pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))],
                names=["doc_id", "shingles"],
            )


def _may_link(percent: int, miss: float) -> Column:
    """The sequential test of ``a_planes`` against ``b_planes``; a pair that fails a batch is not compared further."""
    differing = []
    for i in range(BATCHES):
        planes = [F.col("a_planes")[p * BATCHES + i].bitwiseXOR(F.col("b_planes")[p * BATCHES + i]) for p in range(PLANES)]
        differing.append(F.bit_count(reduce(Column.bitwiseOR, planes)))
    tests = [reduce(Column.__add__, differing[: i + 1]) <= most for i, most in enumerate(most_differences(percent, miss))]
    return reduce(Column.__and__, tests)


def _side(df: DataFrame, side: str, *more: str) -> DataFrame:
    return df.select(*more, *[F.col(c).alias(f"{side}_{c}") for c in df.columns if c not in more])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` with their exact ``distance``, where the sets are within twice the linking distance."""
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - common
    return (
        pairs.select("a", "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_shingles")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_shingles")), "b")
        .select("a", "b", common.alias("common"), union.alias("union"))
        .select("a", "b", (F.col("common") * 100 >= F.col("union") * percent).alias("linked"), (1 - F.col("common") / F.col("union")).alias("distance"))
    )


def near_duplicates(docs: DataFrame, percent: int = 80, miss: float = MISS) -> DataFrame:
    """Components of texts whose shingle sets overlap by at least ``percent`` of their union.

    Reads ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns
    a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the least
    ``doc_id`` reachable by links) and ``kept`` (whether that is the row itself).
    Texts that are null or hold no word link with nothing.  Ids are expected to
    be unique; rows with a null id link with nothing and have a null component.
    An empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sketches = saved(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, digest array<long>, bands array<long>, planes array<long>"), "sketches")
    worded = sketches.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one class, so copies cost one row from here on.
    classes = worded.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    firsts = worded.join(classes, "digest").where("doc_id = class_id").select("class_id", "bands", "planes").dropDuplicates(["class_id"])

    members = firsts.select("class_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    members = saved(members.join(shared, "bucket"), "buckets")
    central = members.groupBy("class_id").agg(F.sum(F.log2("count")).alias("central"))
    crowded = saved(firsts.join(central, "class_id").select("class_id", "central", "bands", "planes"), "crowded")
    sets = saved(
        only_ids(texts, crowded.select(F.col("class_id").alias("doc_id")), "doc_id").mapInArrow(_sets, "doc_id long, shingles array<long>"),
        "shingle-sets",
    )

    ranked = members.join(crowded.select("class_id", "central"), "class_id")
    pivots = ranked.groupBy("bucket").agg(F.max(F.struct("central", (-F.col("class_id")).alias("least"))).alias("top"))
    a = crowded.select(F.col("class_id").alias("a"), F.col("planes").alias("a_planes"))
    b = crowded.select(F.col("class_id").alias("b"), F.col("planes").alias("b_planes"))
    to_pivot = (
        members.join(pivots.select("bucket", (-F.col("top.least")).alias("b")), "bucket")
        .select(F.col("class_id").alias("a"), "b").where("a <> b").distinct()
    )
    stars = saved(_verified(to_pivot.join(a, "a").join(b, "b").where(_may_link(percent, miss)), sets, percent), "pivot-links")
    joined = connected_components(stars.where("linked"))

    # One pivot for each text, to rule out pairs by the triangle inequality of the Jaccard distance.
    nearest = stars.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("near"))
    placed = (
        crowded.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
        .join(nearest.withColumnRenamed("a", "class_id"), "class_id", "left")
        .select(
            "class_id", "bands", "planes", F.coalesce("component", "class_id").alias("component"),
            F.coalesce("near.b", "class_id").alias("pivot"), F.coalesce("near.distance", F.lit(0.0)).alias("distance"),
        )
    )
    placed = members.select("bucket", "class_id").join(placed, "class_id")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = saved(placed.join(mixed.select("bucket"), "bucket"), "unjoined")
    far = (F.col("a_pivot") == F.col("b_pivot")) & (F.abs(F.col("a_distance") - F.col("b_distance")) > 1 - percent / 100 + 1e-9)
    # A pair counts in the first bucket that it shares, so it is looked at once.
    first_shared = F.get(F.array_intersect("a_bands", "b_bands"), F.lit(0)) == F.col("bucket")
    left = (
        _side(placed, "a", "bucket").join(_side(placed, "b", "bucket"), "bucket")
        .where((F.col("a_class_id") < F.col("b_class_id")) & (F.col("a_component") != F.col("b_component")) & ~far & _may_link(percent, miss) & first_shared)
        .select(F.col("a_class_id").alias("a"), F.col("b_class_id").alias("b"))
    )
    rest = _verified(left, sets, percent).where("linked").select("a", "b")
    pointers = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(rest.union(pointers))

    of_class = classes.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id")
    )
    linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    grouped = worded.join(of_class, "digest", "left").select("doc_id", "n_shingles", "component_id")
    alone = sketches.where(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents at a similarity of 85%, with the one of each group to keep."""
    return near_duplicates(read_table(spark, root, "documents"), percent=85)
