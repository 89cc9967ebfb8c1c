"""Removing passages that other documents, or the same one, already hold.

Texts are cut into units: lines, and within a line its sentences, so that a
passage is found wherever it stands.  Sentences and lines too short to count
alone are joined with their short neighbours: the least stretch with enough
words that begins at each, and the least that ends there, are units too, so that
lists and verse are found wherever a shared part begins.  Each unit is normalised
and hashed.  A digest keeps its earliest occurrence, by document id and then
place; all later ones go.  Digests are counted with partial
aggregation, so a unit that a third of all documents share costs a row per task,
and only digests that occur twice are joined back to their units.  Stock
sentences repeat by chance, so a document loses only passages: neighbouring
repeated units that together reach a certain length.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.tables import limit_batches, read_table, saved

#: Shorter units (headings, list marks, single words) repeat by chance and count only together with short neighbours.
LEAST_WORDS = 5
#: Shorter runs of repeated units stay.  A passage of 50 words or more that begins and ends within sentences still has
#: so many in whole units, as a rule.
PASSAGE_WORDS = 20

# A unit ends behind a line break, or behind the space after a sentence's closing mark.
_BREAK = re.compile(r"(?<=\n)|(?<=[.!?] )(?!\n)")
_WORD = re.compile(r"[^\W_]+")


def digest(words: list[str]) -> bytes:
    return hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()


def joined(short: list[tuple[int, int, list[str]]], least_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Least stretches of at least ``least_words`` words that begin or end with each of the neighbouring ``short`` parts."""
    sums = list(accumulate((len(words) for _, _, words in short), initial=0))
    begun = {(i, bisect_left(sums, total + least_words)) for i, total in enumerate(sums)}
    ended = {(bisect_right(sums, total - least_words) - 1, j) for j, total in enumerate(sums)}
    for i, j in begun | ended:
        if i >= 0 and j < len(sums):
            yield short[i][0], short[j - 1][1], digest([w for _, _, words in short[i:j] for w in words])


def text_units(text: str, least_words: int) -> Iterator[tuple[int, int, bytes]]:
    """``start``, ``end`` and digest of the units of a text; parts without words do not separate short neighbours."""
    end, short = 0, []
    for part in _BREAK.split(text):
        start, end = end, end + len(part)
        words = _WORD.findall(part.lower())
        if len(words) >= least_words:
            yield start, end, digest(words)
            yield from joined(short, least_words)
            short = []
        elif words:
            short.append((start, end, words))
    yield from joined(short, least_words)


def units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """A row per unit of at least ``least_words`` words: ``doc_id``, ``start``, ``end`` (code points) and ``digest``.

    The end is exclusive; the line break or space behind a unit belongs to it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, ends, digests = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for start, end, hashed in text_units(text.as_py(), least_words):
                    ids.append(doc_id)
                    starts.append(start)
                    ends.append(end)
                    digests.append(hashed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "start", "end", "digest"],
            )

    given = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return given.mapInArrow(cut, "doc_id long, start int, end int, digest binary")


def repeated_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every unit to remove: ``doc_id``, ``start``, ``end`` and the occurrence that stays, ``first_doc_id`` and ``first_start``.

    Units are equal if they have the same words in the same order, whatever
    their case and punctuation.  Reads ``doc_id`` and ``text``; null texts and
    rows with a null id have no units.  Repeated
    rows with one id are one document: their equal units all stay.  Joined units
    may overlap; one that overlaps the occurrence that stays, stays too.
    """
    limit_batches(docs.sparkSession)
    found = saved(units(docs, least_words), "units")
    # Written, so that the join reads two plain tables and can split a digest that very many units share.
    firsts = saved(
        found.groupBy("digest").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("times"))
        .where("times > 1").select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"), F.col("first.end").alias("first_end")),
        "repeated-digests",
    )
    return (
        found.join(firsts, "digest")
        .where("doc_id <> first_doc_id or start >= first_end")
        .select("doc_id", "start", "end", "first_doc_id", "first_start")
    )


def passages(text: str, spans: list[tuple[int, int]], least_words: int) -> list[tuple[int, int]]:
    """Runs of ``spans`` (by start; they may overlap) with no word between them, if they hold ``least_words`` words."""
    runs: list[list[int]] = []
    for start, end in spans:
        if runs and (start <= runs[-1][1] or not _WORD.search(text, runs[-1][1], start)):
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(start, end) for start, end in runs if sum(1 for _ in _WORD.finditer(text, start, end)) >= least_words]


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans``, which are given by start and do not overlap."""
    ends = [0, *(end for _, end in spans)]
    return "".join(text[end:start] for end, start in zip(ends, [*(start for start, _ in spans), len(text)]))


def deduplicated(docs: DataFrame, least_words: int = LEAST_WORDS, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents that lose passages: ``doc_id``, the shortened ``text`` and ``removed``, the spans in the original.

    A passage is a run of repeated units of at least ``passage_words`` words.
    Other columns are ignored; documents that lose nothing are left out.
    """
    spans = repeated_units(docs, least_words).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    repeated = docs.select("doc_id", "text").where("text is not null").join(spans, "doc_id").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, removed = [], [], []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text = text.as_py()
                if found := passages(text, [(s["start"], s["end"]) for s in spans.as_py()], passage_words):
                    ids.append(doc_id)
                    texts.append(without_spans(text, found))
                    removed.append([{"start": start, "end": end} for start, end in found])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [pa.array(ids, batch.schema.field(0).type), pa.array(texts, pa.string()), pa.array(removed, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "removed"])

    kind = dict(docs.dtypes)["doc_id"]
    return repeated.mapInArrow(cut, f"doc_id {kind}, text string, removed array<struct<start: int, end: int>>")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages that an earlier document holds already, without those passages."""
    return deduplicated(read_table(spark, root, "documents"))
