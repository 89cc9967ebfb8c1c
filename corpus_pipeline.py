"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, root)`` and works on all that the one before it
kept.  ``root`` holds the tables ``labels`` and ``benchmark``.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm import decontamination, mixing, near_text, personal_data, quality
from barspark.llm.tables import only_ids, read_table, saved

#: Column that tells rows apart within a stage.
ROW = "pipeline_row"


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    space = quality.labelled_space(docs, read_table(spark, root, "labels"))
    return quality.scored(docs, space).where(F.col("score") >= quality.THRESHOLD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, repeated rows and rows without an id included."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        numbered = docs.withColumn(ROW, F.col("doc_id"))
    else:  # a number that is written once tells rows apart whatever their ids
        numbered = saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    found = near_text.near_duplicates(numbered.select(F.col(ROW).alias("doc_id"), "text"))
    dropped = saved(found.where("not kept").select(F.col("doc_id").alias(ROW)), "dropped")
    return only_ids(numbered, dropped, ROW, keep=False).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark; the text alone decides, not the id."""
    keyed = docs.withColumn(ROW, F.unhex(F.md5("text")))
    texts = keyed.select(F.col(ROW).alias("doc_id"), "text")
    leaks = saved(decontamination.contaminated(texts, read_table(spark, root, "benchmark")).select(F.col("doc_id").alias(ROW)), "leaks")
    return only_ids(keyed, leaks, ROW, keep=False).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind, and bring the lengths, if there are any, up to date."""
    redacted = personal_data.redacted(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Emit each document as often as its source's target weight asks for."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and read again by the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"stage-{name}")
    return docs
