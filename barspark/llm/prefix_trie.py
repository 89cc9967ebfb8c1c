"""The trie of conversations that begin alike: what a prompt cache could share.

A node is a distinct sequence of first turns.  Every conversation contributes a
digest for each of its prefixes.  A count-min sketch over all digests screens
them: its estimate is never too low, so an estimate of one proves that no other
conversation shares the prefix, nor any longer one.  Such tails are written
where they stand; only prefixes that may be shared are shuffled and grouped.

Sums over a node's subtree need no walk through the tree.  The least member of
a node is also the least member of every longer prefix of its own, so each node
belongs to one conversation, and each conversation owns a run of its last
prefixes.  Sums over a subtree are then sums over a node's members.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.tables import saved

#: Cells of a sketch row for each prefix, and the most cells of a row: two rows of so many bytes are sent to
#: executors at most.  A fuller sketch proves fewer prefixes single, so more are shuffled; results stay the same.
CELLS_EACH = 16
MOST_CELLS = 1 << 24

_BLOCK = 1 << 16
_ROOT = bytes(16)
_EMPTY_HASH = hashlib.sha256(b"").hexdigest()

_PREFIX = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("digest", pa.binary()), ("up", pa.binary()),
    ("before", pa.int64()), ("upto", pa.int64()), ("last", pa.bool_()),
])
_PREFIX_DDL = "conv_id long, depth long, digest binary, up binary, before long, upto long, last boolean"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each prefix of each conversation; the turns arrive sorted, and only running totals are kept."""
    rows: list[tuple] = []
    current = None

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PREFIX)], schema=_PREFIX)

    for batch in batches:
        for conv_id, digest, size in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv_id != current[0]:
                if current:
                    rows.append((*current, True))
                current = (conv_id, 0, _ROOT, None, 0, 0)
            if digest is not None:
                rows.append((*current, False))
                _, depth, up, _, _, upto = current
                current = (conv_id, depth + 1, hashlib.blake2b(up + digest, digest_size=16).digest(), up, upto, upto + size)
        if len(rows) > 10_000:
            yield packed()
            rows.clear()
    if current:
        rows.append((*current, True))
    if rows:
        yield packed()


def _cells(digests: pa.Array, width: int) -> np.ndarray:
    """The cell of each 16-byte digest in either row of the sketch; the second row follows the first."""
    digests = pa.concat_arrays([digests])  # without an offset
    words = np.frombuffer(digests.buffers()[2], np.uint64, 2 * len(digests)).reshape(-1, 2)
    return (words % np.uint64(width)).astype(np.int64) + np.array([0, width])


def _sketch(prefixes: DataFrame, width: int) -> np.ndarray:
    """Counts of the digests, up to two, summed block by block on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * width, np.uint8)
        for batch in batches:
            if len(batch):
                cells, times = np.unique(_cells(batch.column(0), width), return_counts=True)
                counts[cells] = np.minimum(counts[cells] + np.minimum(times, 2), 2)
        for block in range(0, 2 * width, _BLOCK):
            part = counts[block : block + _BLOCK]
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "counts": [zlib.compress(part.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        for batch in batches:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(zlib.decompress(packed), np.uint8)
                if block != at:
                    if at is not None:
                        yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int64()), "counts": [zlib.compress(total.tobytes(), 1)]})
                    at, total = block, part
                else:
                    total = np.minimum(total + part, 2)
        if at is not None:
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int64()), "counts": [zlib.compress(total.tobytes(), 1)]})

    parts = prefixes.select("digest").mapInArrow(count, "block long, counts binary")
    sketch = np.zeros(2 * width, np.uint8)
    for row in parts.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block long, counts binary").toLocalIterator():
        part = np.frombuffer(zlib.decompress(row.counts), np.uint8)
        sketch[row.block : row.block + len(part)] = part
    return sketch


def _screened(prefixes: DataFrame, most_cells: int) -> DataFrame:
    """Add ``alone`` (no other conversation has this prefix) and ``inner`` (nor the one before it)."""
    width = _BLOCK
    while width < min(most_cells, CELLS_EACH * prefixes.count()):
        width *= 2
    sketch = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                alone = sketch.value[_cells(batch.column(2), width)].min(axis=1) == 1
                conv_id = batch.column(0).to_numpy()
                inner = np.zeros(len(batch), bool)
                inner[1:] = alone[1:] & alone[:-1] & (conv_id[1:] == conv_id[:-1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone), pa.array(inner)], names=[*_PREFIX.names, "alone", "inner"])

    return prefixes.mapInArrow(screen, _PREFIX_DDL + ", alone boolean, inner boolean")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the id lists of each digest, which arrive sorted and are never held together."""
    at, running = None, None
    for batch in batches:
        digests, hashes = [], []
        for digest, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if digest == at:
                running.update(b"," + ids.encode())
                continue
            if at is not None:
                digests.append(at)
                hashes.append(running.hexdigest())
            at, running = digest, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(hashes, pa.string())], names=["digest", "ends_sha256"])
    if at is not None:
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.binary()), pa.array([running.hexdigest()], pa.string())], names=["digest", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    Reads ``conv_id`` (integer), ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by ``turn``, nulls first, and those with one
    number in a fixed order of their content.  A null role or text counts as empty; rows with a null ``conv_id``
    belong to no conversation.  ``conversations`` may name further ``conv_id``
    that have no turns.  An empty table gives an empty result.

    Columns: ``conv_id`` (least member) and ``depth``, which together are the
    key; ``parent_conv_id``; ``n_convs`` (members); ``n_children``; ``n_leaves``
    (childless nodes in the subtree, itself included); ``saved_tokens`` (UTF-8
    bytes of repeated turns in the subtree, which a cache would spare); and
    ``ends_sha256``, over the ascending ids of members that end here.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    # Turns travel as digests; texts are never shuffled.  Rows without a digest only name a conversation.
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", content.alias("digest"), F.octet_length(text).cast("long").alias("size")
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    prefixes = saved(ordered.select("conv_id", "digest", "size").mapInArrow(_prefixes, _PREFIX_DDL), "prefixes")
    screened = saved(_screened(prefixes, most_cells), "screened-prefixes")
    alone, shared = screened.where("alone"), screened.where("not alone")

    nodes = saved(
        shared.groupBy("digest").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("up").alias("up"), F.first("before").alias("before"),
            F.count("*").alias("n_convs"), F.sum(F.col("last").cast("long")).alias("n_ends"),
        ),
        "shared-prefixes",
    )
    # Where each conversation's own nodes begin, and whether its last node is its own and has no child.
    owned = (
        alone.select("conv_id", "depth", "before", F.col("last").alias("leaf"))
        .union(nodes.select("conv_id", "depth", "before", F.col("n_convs") == F.col("n_ends")))
        .union(shared.where("last").select("conv_id", F.col("depth") + 1, "upto", F.lit(False)))
        .groupBy("conv_id").agg(F.min("depth").alias("own_depth"), F.min("before").alias("own_before"), F.max("leaf").alias("leaf"))
    )
    sums = shared.join(owned, "conv_id").groupBy("digest").agg(
        F.sum((~F.col("last") & (F.col("own_depth") <= F.col("depth") + 1)).cast("long")).alias("n_children"),
        F.sum(F.col("leaf").cast("long")).alias("n_leaves"),
        F.sum(F.greatest(F.col("own_before") - F.col("before"), F.lit(0))).alias("saved_tokens"),
    )
    # Ids of a range of 65,536 make one row, so a node at which very many conversations end is never gathered.
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ends = (
        shared.where("last").groupBy("digest", F.shiftright("conv_id", 16).alias("range")).agg(ids.alias("ids"))
        .repartition("digest").sortWithinPartitions("digest", "range").select("digest", "ids").mapInArrow(_hashed, "digest binary, ends_sha256 string")
    )
    measures = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    one, no = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = alone.select(
        "conv_id", "depth", "up", "inner", one.alias("n_convs"), F.when(F.col("last"), no).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), no.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(_EMPTY_HASH).alias("ends_sha256"),
    )
    grouped = nodes.join(sums, "digest").join(ends, "digest", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY_HASH)))
    parents = nodes.select(F.col("digest").alias("up"), F.col("conv_id").alias("parent"))
    tops = grouped.select("conv_id", "depth", "up", *measures).union(tails.where("not inner").drop("inner")).join(parents, "up", "left")
    # A parent that is not shared belongs to the same conversation.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id")
    return tops.select("conv_id", "depth", parent, *measures).union(
        tails.where("inner").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *measures)
    )
