"""Near-duplicate embeddings: Euclidean p-stable hashing, then exact cosines.

Normalised vectors are projected on random normal directions and the projections
are cut into cells; vectors that share all cells of a table meet in a bucket.
Equal vectors are one class from the start.  Then, as a group of near copies
fills its buckets with pairs, the work goes in three passes:

1. each member is compared with the least member of its bucket, which joins the
   bulk of each group in linear work;
2. bucket mates that are still in different components are compared directly;
3. links within a component are counted by blocked matrix products, which emit a
   row per vector, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.components import connected_components
from barspark.llm.shingles import mix
from barspark.llm.tables import read_table, saved

COSINE = 0.93
#: A vector meets one at the threshold in some table with probability 0.99, and an unrelated one with 0.0006.
TABLES = 60
CELLS = 16
CELL_WIDTH = 2.0
SEED = 11
#: Vectors that one side of a matrix product holds.
BLOCK = 1024
#: Vectors, about, that one task compares when components are small.
PACK = 4096


def directions(size: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Projection directions (size, tables * cells) and their offsets; the same for the same size and seed."""
    r = np.random.default_rng([seed, size])
    return r.standard_normal((size, TABLES * CELLS)), r.uniform(0, CELL_WIDTH, TABLES * CELLS)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale the vectors of the last column to length 1; zero vectors and those with a null or non-finite number go."""
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            values = _matrix(rows.column(2))
            largest = np.abs(values).max(axis=1)
            good = np.isfinite(largest) & (largest > 0)
            # Scaled by the largest part first, so that squares neither overflow nor vanish.
            values = values[good] / largest[good, None]
            values = values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None] + 0.0
            unit = pa.ListArray.from_arrays(np.arange(0, values.size + 1, size, dtype=np.int32), values.reshape(-1))
            rows = rows.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], unit], names=batch.schema.names)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class id and one bucket hash per table, from unit vectors and label hashes; other sizes and labels never meet."""
    place = np.random.default_rng(SEED).integers(1, 1 << 63, CELLS, np.uint64) | np.uint64(1)
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            ways, offsets = directions(int(size))
            cells = np.floor((_matrix(rows.column(1)) @ ways + offsets) / CELL_WIDTH).astype(np.int64).view(np.uint64)
            hashed = mix((cells.reshape(-1, TABLES, CELLS) * place).sum(axis=2) + np.arange(TABLES, dtype=np.uint64))
            hashed = mix(hashed ^ rows.column(2).to_numpy().view(np.uint64)[:, None])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(np.arange(0, hashed.size + 1, TABLES, dtype=np.int32), hashed.reshape(-1).view(np.int64))],
                names=["class_id", "buckets"],
            )


def _linked(pairs: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """The pairs ``a``, ``b`` of equal-sized vectors whose cosine is ``cosine`` or more."""
    both = (
        pairs.join(vectors.select(F.col("class_id").alias("a"), F.col("unit").alias("a_unit")), "a")
        .join(vectors.select(F.col("class_id").alias("b"), F.col("unit").alias("b_unit")), "b")
        .where(F.size("a_unit") == F.size("b_unit"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("a_unit").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                near = np.einsum("ij,ij->i", _matrix(rows.column("a_unit")), _matrix(rows.column("b_unit"))) >= cosine
                yield rows.filter(pa.array(near)).select(["a", "b"])

    return both.select("a", "b", "a_unit", "b_unit").mapInArrow(verify, "a long, b long")


def _links_within(members: DataFrame, cosine: float) -> DataFrame:
    """``class_id`` and ``n``, the vectors linked to it in its component, for ``class_id``, ``component``, ``unit``, ``copies``.

    A component of more than a block is cut into blocks by a hash, and each pair
    of blocks is a group of its own, so no task needs a whole component.  Small
    components share groups.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("members"))
    n_members = sizes.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    packs = max(1, n_members // PACK)
    cut = (
        members.join(sizes, "component")
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
    )
    # A block takes part as rows, which are counted, and as columns, which are compared with.
    dealt = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shared = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component"))
    rows = dealt.select("class_id", "component", "unit", "copies", "blocks", F.lit(True).alias("counted"), F.col("block").alias("i"), F.col("other").alias("j"))
    columns = dealt.where("blocks > 1").select("class_id", "component", "unit", "copies", "blocks", F.lit(False).alias("counted"), F.col("other").alias("i"), F.col("block").alias("j"))
    groups = rows.union(columns).withColumn("pack", shared).withColumn("whole", F.col("blocks") == 1).drop("blocks")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in group.groupby("component"):
            counted = own[own.counted]
            against = own if own.whole.iloc[0] else own[~own.counted]
            if len(counted) and len(against):
                near = np.stack(counted.unit.to_numpy()) @ np.stack(against.unit.to_numpy()).T >= cosine
                near[counted.class_id.to_numpy()[:, None] == against.class_id.to_numpy()] = False
                found.append(pd.DataFrame({"class_id": counted.class_id, "n": near @ against.copies.to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"class_id": [], "n": []}, dtype="int64")

    counts = groups.groupBy("whole", "pack", "i", "j").applyInPandas(count, "class_id long, n long")
    return counts.groupBy("class_id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of one label, as a row per input row.

    Reads ``vec_id`` (integer), ``embedding`` (array of numbers) and ``label``.
    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the least ``vec_id`` reachable) and ``kept`` (whether that
    is the row itself).  Vectors link if their labels are equal and their cosine,
    in double precision, is at least ``cosine``.  Vectors that are null, empty,
    zero, or hold a null or non-finite number, and rows with a null id or label,
    link with nothing.  Ids are expected to be unique.
    """
    given = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("unit"))
    labelled = given.where("vec_id is not null and label is not null and size(unit) > 0")
    usable = labelled.mapInArrow(_unit_vectors, given.schema)
    usable = saved(usable.withColumn("digest", F.xxhash64("label", "unit")), "unit-vectors")
    classes = saved(usable.groupBy("label", "unit", "digest").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector-classes")

    members = classes.select("class_id", "unit", F.xxhash64("label")).mapInArrow(_buckets, "class_id long, buckets array<long>")
    members = members.select("class_id", F.explode("buckets").alias("bucket"))
    least = members.groupBy("bucket").agg(F.min("class_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = saved(members.join(least, "bucket"), "vector-buckets")
    stars = saved(_linked(members.select(F.col("class_id").alias("a"), "b").where("a <> b").distinct(), classes, cosine), "star-links")
    joined = saved(connected_components(stars), "joined")

    placed = members.select("bucket", "class_id").join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class_id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(mixed.select("bucket"), "bucket")
    other = placed.select("bucket", F.col("class_id").alias("b"), F.col("component").alias("b_component"))
    across = placed.join(other, "bucket").where("class_id < b and component <> b_component").select(F.col("class_id").alias("a"), "b").distinct()
    bridges = saved(_linked(across, classes, cosine), "bridges")

    pointers = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(bridges.union(pointers)).select(F.col("node").alias("class_id"), F.col("component").alias("component_id"))

    # Components of the first pass with more than one class: their nodes and, as the table lacks it, their least one.
    grouped = joined.union(joined.select(F.col("component"), "component").distinct()).toDF("class_id", "component")
    within = _links_within(grouped.join(classes.select("class_id", "unit", "copies"), "class_id"), cosine)
    copies = classes.select(F.col("class_id").alias("b"), "copies")
    both_ways = bridges.union(bridges.select("b", "a")).toDF("class_id", "b")
    between = both_ways.join(copies, "b").groupBy("class_id").agg(F.sum("copies").alias("n"))
    links = within.union(between).groupBy("class_id").agg(F.sum("n").alias("n"))

    of_class = classes.join(links, "class_id", "left").join(components, "class_id", "left").select(
        "label", "unit", "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"),
    )
    found = usable.join(of_class, ["digest", "label", "unit"]).select("vec_id", "n_links", "component_id")
    return given.select("vec_id").join(found.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings of one label, and how many others each is linked to."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
