"""Language of texts by a bidirectional gated recurrent network over their bytes.

The network reads a text in windows of bytes, forwards and backwards, and gives
every byte a probability for each language.  A text's probabilities are the mean
over all its bytes.  Training is plain NumPy: back-propagation through time with
Adam on windows of a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.shingles import text_slices
from barspark.llm.tables import read_table

UNITS = 8
WINDOW = 128
#: Labelled texts per language that training reads at most, and the windows taken of each.
SAMPLE_TEXTS = 400
SAMPLE_WINDOWS = 2
STEPS = 260
BATCH = 256
UNDETERMINED = "und"

#: Windows that one pass of the network reads together.
_TOGETHER = 2048


@dataclass
class ByteNetwork:
    """Weights of both directions: one gate and one candidate per unit, fed by a table of byte embeddings."""

    languages: list[str]
    table: np.ndarray  # direction, byte, gates then candidates
    recurrent: np.ndarray  # direction, gates then candidates, units
    out: np.ndarray  # direction, languages, units
    bias: np.ndarray  # languages

    @staticmethod
    def random(languages: list[str], units: int = UNITS, seed: int = 3) -> ByteNetwork:
        r = np.random.default_rng(seed)
        scaled = lambda scale, *shape: (r.standard_normal(shape) * scale).astype(np.float32)
        return ByteNetwork(
            languages, scaled(0.3, 2, 256, 2 * units), scaled(units**-0.5, 2, 2 * units, units),
            scaled(units**-0.5, 2, len(languages), units), np.zeros(len(languages), np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.table, self.recurrent, self.out, self.bias]

    def states(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Unit states (direction, position read, units, windows) for byte windows of shape (windows, positions)."""
        count, length = windows.shape
        units = self.recurrent.shape[2]
        steps = np.ascontiguousarray(windows.T)
        h = np.zeros((2, units, count), np.float32)
        states = np.empty((length, 2, units, count), np.float32)
        tables = [np.ascontiguousarray(t.T) for t in self.table]
        both = np.empty((2, 2 * units, count), np.float32)
        for t in range(length):
            np.matmul(self.recurrent, h, out=both)
            both[0] += tables[0].take(steps[t], axis=1)
            both[1] += tables[1].take(steps[length - 1 - t], axis=1)
            np.tanh(both, out=both)
            gate, candidate = both[:, :units], both[:, units:]
            if keep is not None:
                keep.append((h.copy(), gate * 0.5 + 0.5, candidate.copy()))
            gate *= 0.5
            gate += 0.5
            candidate -= h
            candidate *= gate
            h += candidate
            states[t] = h
        return states

    def positions(self, states: np.ndarray) -> np.ndarray:
        """Probabilities (position, languages, windows) of every byte."""
        scores = self.out[0] @ states[:, 0] + self.out[1] @ states[::-1, 1] + self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradients by back-propagation through time."""
        count, length = windows.shape
        units = self.recurrent.shape[2]
        kept: list = []
        states = self.states(windows, kept)
        error = self.positions(states)
        columns = np.arange(count)
        loss = float(-np.log(error[:, labels, columns] + 1e-9).mean())
        error[:, labels, columns] -= 1
        error /= count * length
        ahead = np.stack([states[:, 0], states[::-1, 1]])
        d_out = np.einsum("tln,dtun->dlu", error, ahead, optimize=True)
        d_table, d_recurrent = np.zeros_like(self.table), np.zeros_like(self.recurrent)
        d_h = np.zeros((2, units, count), np.float32)
        d_input = np.empty((2, length, 2 * units, count), np.float32)
        for t in range(length - 1, -1, -1):
            h, gate, candidate = kept[t]
            d_h += self.out.transpose(0, 2, 1) @ np.stack([error[t], error[length - 1 - t]])
            d_gate = d_h * (candidate - h) * gate * (1 - gate) * 2  # the gate is (1 + tanh) / 2
            d_candidate = d_h * gate * (1 - candidate**2)
            d_both = np.concatenate([d_gate, d_candidate], axis=1)
            d_recurrent += d_both @ h.transpose(0, 2, 1)
            d_input[0, t], d_input[1, length - 1 - t] = d_both
            d_h = d_h * (1 - gate) + self.recurrent.transpose(0, 2, 1) @ d_both
        read = windows.T.ravel()
        for way in range(2):
            for unit in range(2 * units):
                d_table[way, :, unit] = np.bincount(read, d_input[way, :, unit].ravel(), 256)
        return loss, [d_table, d_recurrent, d_out, error.sum(axis=(0, 2))]


def _windows(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes in windows padded with spaces; the row and the number of own bytes of each window."""
    sizes = np.diff(bounds)
    counts = -(-sizes // length)
    rows = np.repeat(np.arange(len(sizes)), counts)
    within = (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
    starts = bounds[:-1][rows] + within
    own = np.minimum(length, sizes[rows] - within)
    windows = np.concatenate([data, np.full(length, 32, np.uint8)])[starts[:, None] + np.arange(length)]
    windows[np.arange(length) >= own[:, None]] = 32
    return windows, rows, own


def train(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 3) -> ByteNetwork:
    """Fit a network to labelled texts: Adam on windows drawn evenly from all languages."""
    languages = sorted(set(labels))
    network = ByteNetwork.random(languages, seed=seed)
    if len(languages) < 2:
        return network
    r = np.random.default_rng(seed)
    windows, of = [], []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text.encode(), np.uint8)
        own, _, _ = _windows(data, np.array([0, len(data)]), WINDOW)
        chosen = r.permutation(len(own))[:SAMPLE_WINDOWS]
        windows.append(own[chosen])
        of += [languages.index(label)] * len(chosen)
    windows, of = np.concatenate(windows), np.array(of)
    groups = [g for g in (np.flatnonzero(of == k) for k in range(len(languages))) if len(g)]
    first, second = [np.zeros_like(w) for w in network.weights], [np.zeros_like(w) for w in network.weights]
    for step in range(1, steps + 1):
        drawn = np.concatenate([r.choice(g, BATCH // len(groups) + 1) for g in groups])
        _, gradients = network.gradients(windows[drawn], of[drawn])
        norm = np.sqrt(sum(float((g**2).sum()) for g in gradients))
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(network.weights, gradients, first, second):
            g = g * min(1.0, 1.0 / (norm + 1e-9))
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def pooled(network: ByteNetwork, column: pa.Array) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for an empty one."""
    pools = []
    for first, end, data, bounds in text_slices(column):
        windows, rows, own = _windows(data, bounds, WINDOW)
        pool = np.zeros((end - first, len(network.languages)))
        for at in range(0, len(windows), _TOGETHER):
            part, size = windows[at : at + _TOGETHER], own[at : at + _TOGETHER]
            chances = network.positions(network.states(part))
            chances *= (np.arange(WINDOW)[:, None] < size)[:, None]
            np.add.at(pool, rows[at : at + _TOGETHER], chances.sum(axis=0).T)
        pools.append(pool / np.maximum(1, np.diff(bounds))[:, None])
    return np.concatenate(pools) if pools else np.zeros((0, len(network.languages)))


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_TEXTS) -> pd.DataFrame:
    """Excerpts of about ``per_language`` labelled texts of each language, chosen by a hash over the whole table."""
    labelled = docs.where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], "lang": []})
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, per_language / n)])
    drawn = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    length = WINDOW * 16
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - length, F.lit(0)) + 1) + 1
    excerpt = F.substring(F.col("text"), begin.cast("int"), F.lit(length))
    sample = labelled.where(drawn < share[F.col("lang")]).select(excerpt.alias("text"), "lang")
    return sample.toPandas().sort_values(["lang", "text"], ignore_index=True)


def predicted_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from ``text`` alone.

    The whole text counts, whatever its length.  A text that is null or has no
    letter is ``und`` with score 0, as is every text if the network knows no
    language.  Ties go to the first language by name.  Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "text")]
    given = docs.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("__lettered"), F.col("text").alias("__text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            lettered = batch.column(len(kept)).to_numpy(zero_copy_only=False).astype(bool)
            if network.languages:
                chances = pooled(network, batch.column(len(kept) + 1))
                best = chances.argmax(axis=1)
                names = np.where(lettered, np.array(network.languages, object)[best], UNDETERMINED)
                scores = np.where(lettered, chances[np.arange(len(best)), best], 0.0)
            else:
                names, scores = np.full(len(lettered), UNDETERMINED, object), np.zeros(len(lettered))
            columns = batch.columns[: len(kept)] + [pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return given.mapInArrow(label, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents, held out of training, shows the accuracy."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    sample = labelled_sample(docs.where(~F.col("held_out")))
    network = train(sample.text.tolist(), sample.lang.tolist())
    return predicted_languages(docs.select("doc_id", "held_out", "text"), network).select("doc_id", "held_out", "lang_pred", "score")
