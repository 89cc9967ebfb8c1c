"""Quality of texts by a vote of their nearest labelled neighbours in a latent-semantic space.

A text is the counts of its byte trigrams, hashed to a fixed number of features,
damped, weighted by rarity and projected to a few latent dimensions.  The
labelled texts of a bounded sample span that space and are sent to every
executor; each document is compared with all of them, a block at a time, and
the most similar ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.shingles import text_slices
from barspark.llm.tables import limit_batches, read_table

FEATURES = 2048
DIMENSIONS = 48
NEIGHBOURS = 7
#: Weight of each scale of form beside the content.
FORM = 1.0
#: Labelled texts of each label that the model holds, about: the bound of what is sent to executors.
SAMPLE_TEXTS = 1500
THRESHOLD = 0.3

_BLOCK = 512


@dataclass
class LabelledSpace:
    """Rarity weights, the projection, and the labelled vectors with their votes."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return latent(counts, self.rarity, self.projection)

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled texts, 0.5 if there are none; 0 for an empty text."""
        scores = np.where(counts.any(axis=1), 0.5, 0.0)
        k = min(neighbours, len(self.vectors))
        for at in range(0, len(counts) if k else 0, _BLOCK):
            similar = self.project(counts[at : at + _BLOCK]) @ self.vectors.T
            near = np.argpartition(similar, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(similar, near, axis=1), 0).astype(np.float64)
            total = weight.sum(axis=1)
            voted = total > 0
            scores[at : at + _BLOCK][voted] = (weight * self.votes[near]).sum(axis=1)[voted] / total[voted]
        return np.clip(scores, 0, 1)


def unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return (rows / np.where(norms > 0, norms, 1)).astype(np.float32)


def latent(counts: np.ndarray, rarity: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Unit vectors of the latent content beside two scales of form: length, and how evenly the trigrams are used.

    Projection alone cannot tell a word repeated a thousand times from a text
    about it; the effective number of distinct trigrams can.
    """
    total = np.maximum(counts.sum(axis=1), 1)
    distinct = total**2 / np.maximum((counts**2).sum(axis=1), 1)
    steps = np.arange(0, 24, 1.5, dtype=np.float32)
    scales = [unit(np.exp(-((np.log2(x)[:, None] - steps) ** 2) / 2)) * FORM for x in (total, distinct)]
    content = unit(unit(np.log1p(counts) * rarity) @ projection)
    return unit(np.concatenate([content, *scales], axis=1) * (counts.any(axis=1))[:, None])


def trigram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed byte trigrams of whole texts, for runs of rows."""
    for first, end, data, bounds in text_slices(column, 1 << 20):
        wide = data.astype(np.uint32)
        counts = np.zeros((end - first, FEATURES), np.float32)
        if len(wide) > 2:
            grams = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(32 - 11)
            for row, (start, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                if stop - start > 2:
                    counts[row] = np.bincount(grams[start : stop - 2], minlength=FEATURES)
        yield counts


def principal_axes(rows: np.ndarray, dimensions: int, rounds: int = 12) -> np.ndarray:
    """The main right singular vectors of ``rows``, by repeated multiplication of a few random ones."""
    axes = np.random.default_rng(3).standard_normal((rows.shape[1], min(dimensions + 16, rows.shape[1])), np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turned = np.linalg.svd(rows @ axes, full_matrices=False)
    return (axes @ turned.T[:, :dimensions]).astype(np.float32)


def fit(counts: np.ndarray, votes: np.ndarray, dimensions: int = DIMENSIONS) -> LabelledSpace:
    """The latent space of labelled texts: truncated SVD of their weighted counts.

    Beside ``counts`` it holds one matrix of that size at a time.
    """
    rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    weighted = np.log1p(counts)
    weighted *= rarity
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    weighted /= np.where(norms > 0, norms, 1)
    projection = principal_axes(weighted, dimensions)
    del weighted
    blocks = [latent(counts[at : at + _BLOCK], rarity, projection) for at in range(0, len(counts), _BLOCK)]
    vectors = np.concatenate(blocks) if blocks else latent(counts, rarity, projection)
    return LabelledSpace(rarity, projection, vectors, votes.astype(np.float64))


def labelled_space(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_TEXTS) -> LabelledSpace:
    """Fit on about ``per_label`` texts of each value of ``quality``, chosen by a hash over all labelled texts.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in
    either, and ids that are labelled both ways, teach nothing.
    """
    clear = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("other")
    ).where("quality = other").select("doc_id", "quality")
    sizes = {r.quality: r["count"] for r in clear.groupBy("quality").count().collect()}
    share = F.when(F.col("quality") == 1, per_label / max(1, sizes.get(1, 0))).otherwise(per_label / max(1, sizes.get(0, 0)))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chosen = docs.select("doc_id", "text").join(F.broadcast(clear.where(drawn < share)), "doc_id").where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for counts in trigram_counts(batch.column(0)):
                places = [np.flatnonzero(row).astype(np.uint16) for row in counts]
                packed = [pa.array([p.tobytes() for p in places], pa.binary()), pa.array([row[p].tobytes() for row, p in zip(counts, places)], pa.binary())]
                yield pa.RecordBatch.from_arrays([*packed, batch.column(1).slice(at, len(counts)).cast(pa.int32())], names=["places", "counts", "quality"])
                at += len(counts)

    # Only counts that aren't 0 travel, which keeps the driver's share small.
    rows = chosen.select("text", F.col("quality").cast("int")).mapInArrow(count, "places binary, counts binary, quality int").collect()
    rows.sort(key=lambda row: (row.quality, row.places, row.counts))
    counts = np.zeros((len(rows), FEATURES), np.float32)
    for row, (places, values, _) in zip(counts, rows):
        row[np.frombuffer(places, np.uint16)] = np.frombuffer(values, np.float32)
    votes = np.array([row.quality for row in rows], int)
    del rows
    return fit(counts, votes)


def scored(docs: DataFrame, space: LabelledSpace) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) to ``docs``, from whole ``text`` alone.

    Null texts and texts of fewer than three bytes hold nothing worth keeping and
    score 0; without labelled texts every other score is 0.5.  An
    input column named ``score`` is replaced; all others stay as they are.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(space)
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(counts) for counts in trigram_counts(batch.column(len(kept)))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(scores)], names=[*kept, "score"])

    schema = docs.select(*kept).withColumn("score", F.lit(0.0)).schema
    return docs.select(*kept, F.col("text").alias("__text")).mapInArrow(score, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the documents, held out of training, shows the accuracy."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    space = labelled_space(docs.where(~F.col("held_out")), read_table(spark, root, "labels"))
    rated = scored(docs, space)
    return rated.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
