"""Embeddings and components against brute force, and the pipeline end to end. All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from barspark.llm import near_vectors
from barspark.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)] + [(r.randrange(400, 500), r.randrange(400, 500)) for _ in range(60)]
    links += [(5, 5), (None, 3), (101, 100)]
    of = {x: x for link in links for x in link if x is not None}
    for _ in of:
        for a, b in links:
            if a is not None:
                of[a] = of[b] = min(of[a], of[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    got = {x.node: x.component for x in found}
    assert len(got) == len(found)
    assert {x: got.get(x, x) for x in of} == of


def test_near_vectors_match_brute_force(spark):
    r = np.random.default_rng(2)
    rows = []
    for _ in range(8):
        centre = r.standard_normal(24)
        for spread in (0, 0, 0.02, 0.05, 0.08, 0.3):
            rows.append((centre + spread * r.standard_normal(24)).tolist())
    labels = [i // 24 for i in range(len(rows))]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, rows[0], [x * 1e200 for x in rows[0]], rows[0], [1.0, 2.0]]
    table = [(i, v, label) for i, (v, label) in enumerate(zip(rows + odd, labels + [0] * 8 + [None, 0]))]
    units = {i: np.array(v) / np.abs(v).max() for i, v, label in table if i < len(rows) or i in (len(rows) + 6, len(rows) + 7)}
    cosine = lambda a, b: float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    linked = [(a, b) for a in units for b in units if a < b and table[a][2] == table[b][2] and cosine(units[a], units[b]) >= near_vectors.COSINE]
    of = {i: i for i, _, _ in table}
    for _ in table:
        for a, b in linked:
            of[a] = of[b] = min(of[a], of[b])
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(table)
    assert {x.vec_id: x.n_links for x in got} == {i: sum(i in link for link in linked) for i in of}
    assert {x.vec_id: x.component_id for x in got} == of


def test_blocks_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    base = np.random.default_rng(3).standard_normal(8)
    rows = [(i, (base + [i * 1e-4] * 8).tolist(), 1) for i in range(100)]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {x.n_links for x in got} == {99} and {x.component_id for x in got} == {0}


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_the_columns_and_the_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, corpus)
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= kept.count(), name
        kept = after
    assert kept.count() > 0.6 * docs.count()


def test_stages_take_an_empty_table(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus).count() == 0


def test_stages_treat_repeated_rows_and_rows_without_an_id(spark, corpus):
    """The texts are made up, but for one that the benchmark holds."""
    item = spark.read.parquet(f"{corpus}/benchmark.parquet").first()["text"]
    long = " ".join(f"word{i}" for i in range(40))
    rows = [(1, long), (1, long), (None, long), (None, f"{long} more"), (None, item), (2, ""), (2, None), (None, "quite another text")]
    docs = spark.createDataFrame([(i, text, "a", "a", "extra") for i, text in rows], "doc_id long, text string, source string, lang string, size string")
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near_duplicates"](spark, docs, corpus)
    assert single.columns == docs.columns
    assert sorted(str(r.text)[:5] for r in single.collect()) == sorted(["", "None", "quite", item[:5], "word0"])
    clean = stages["decontamination"](spark, single, corpus)
    assert clean.count() == 4 and clean.where(clean.text == item).count() == 0
    redacted = stages["personal_data"](spark, clean, corpus)
    assert redacted.columns == docs.columns
    assert stages["mixing"](spark, redacted, corpus).where("lang <> 'a'").count() == 0
    assert "" not in {r.text for r in stages["quality"](spark, docs, corpus).collect()}
