"""Main text of web pages: a linear-chain conditional random field labels the leaf blocks of each page.

A block is described by the elements around it (tags, and the words of their
classes, ids and roles), by its own element, and by the form of its text: its
length, how much of it is linked, how it ends.  Neighbouring blocks tend to have
one label, which the chain learns as well.  The most likely labels of a whole
page are found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barspark.llm.page_blocks import Block, page_blocks
from barspark.llm.sample_pages import sample_pages
from barspark.llm.tables import limit_batches, read_table

#: Made-up pages that the model learns from, steps of training, and the pages a feature must stand on to count.
TRAINING_PAGES = 700
STEPS = 80
LEAST_PAGES = 4

# Stands beside the text of main parts while training, to tell which blocks are main text.
_SIGN = "\ue000"


def _features(block: Block) -> tuple[str, ...]:
    """The surroundings of a block and what its text looks like."""
    words = block.text.count(" ") + 1
    long = f"words {min(words.bit_length(), 7)}"
    linked = f"linked {-(-4 * min(block.linked, len(block.text)) // len(block.text))}"
    end = "full stop" if block.text[-1] in ".!?…:\"”" else "open end"
    sign = ("copyright",) if "©" in block.text else ()
    return (*block.marks, *[f"near {mark}" for mark in block.near], f"in <{block.tag}>", long, linked, end, f"{long} {linked}", *sign)


@dataclass
class PageLabeller:
    """Weights of the two labels (other, main) for each feature, and of each step from one label to the next."""

    weights: dict[str, tuple[float, float]]
    steps: np.ndarray

    @cached_property
    def marks(self) -> frozenset[str]:
        return frozenset(self.weights)

    def main_blocks(self, html: str) -> list[str]:
        """Texts of the blocks that the most likely labelling of the page calls main text."""
        blocks = page_blocks(html, self.marks)
        if not blocks:
            return []
        (oo, om), (mo, mm) = self.steps.tolist()
        none = (0.0, 0.0)
        other = main = 0.0
        back = []
        for i, block in enumerate(blocks):
            a = b = 0.0
            for feature in _features(block):
                x, y = self.weights.get(feature, none)
                a += x
                b += y
            if i:
                back.append((other + oo < main + mo, other + om < main + mm))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            other += a
            main += b
        label = main > other
        labels = [label]
        for came_from in reversed(back):
            label = came_from[label]
            labels.append(label)
        return [block.text for block, label in zip(blocks, reversed(labels)) if label]


def labelled_blocks(parts: Iterable[tuple[str, bool]]) -> list[tuple[Block, bool]]:
    """Blocks of a page that is given as parts of HTML, each main text or not."""
    page = "".join(part.replace(">", f">{_SIGN}") if main else part for part, main in parts)
    found = []
    for block in page_blocks(page):
        main, block.text = _SIGN in block.text, " ".join(block.text.replace(_SIGN, " ").split())
        if block.text:
            found.append((block, main))
    return found


def fit(pages: Iterable[list[tuple[Block, bool]]], steps: int = STEPS, penalty: float = 1e-3) -> PageLabeller:
    """Maximise the likelihood of the labels of whole pages by gradient steps, with a penalty on large weights."""
    pages = [page for page in pages if page]
    described = [[_features(block) for block, _ in page] for page in pages]
    on_pages = Counter(f for page in described for f in {f for block in page for f in block})
    names = sorted(f for f, n in on_pages.items() if n >= LEAST_PAGES)
    number = {f: i for i, f in enumerate(names)}
    # Pages side by side, padded to the longest; a padded feature or block counts for nothing.
    length = max(map(len, pages))
    width = max(len(block) for page in described for block in page)
    features = np.full((length, len(pages), width), len(names))
    truth = np.zeros((length, len(pages)), int)
    real = np.zeros((length, len(pages)), bool)
    for p, (page, blocks) in enumerate(zip(pages, described)):
        for t, block in enumerate(blocks):
            known = [number[f] for f in block if f in number]
            features[t, p, : len(known)] = known
            truth[t, p], real[t, p] = page[t][1], True
    flat, labels = features[real], np.eye(2)[truth]
    changes = np.zeros((2, 2))
    np.add.at(changes, (truth[:-1][real[1:]], truth[1:][real[1:]]), 1)

    weights, between = np.zeros((len(names) + 1, 2)), np.zeros((2, 2))
    moments = [np.zeros((2, *w.shape)) for w in (weights, between)]
    for step in range(1, steps + 1):
        scores = np.zeros((length, len(pages), 2))
        scores[real] = weights[flat].sum(axis=1)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            forward[t] += np.logaddexp(*(forward[t - 1, :, i, None] + between[i] for i in (0, 1)))
        for t in range(length - 2, -1, -1):
            after = scores[t + 1] + backward[t + 1]
            backward[t] = np.where(real[t + 1, :, None], np.logaddexp(*(after[:, i, None] + between[:, i] for i in (0, 1))), 0)
        both = forward + backward
        total = np.logaddexp(both[..., 0], both[..., 1])
        share = np.exp(both - total[..., None])
        pairs = forward[:-1, :, :, None] + between + (scores + backward)[1:, :, None, :] - total[1:, :, None, None]
        error = (labels - share)[real]
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(error[:, i], width), len(names) + 1) for i in (0, 1)], axis=1)
        slope[-1] = 0
        slopes = (slope / len(pages) - penalty * weights, (changes - np.exp(pairs[real[1:]]).sum(axis=0)) / len(pages) - penalty * between)
        for w, slope, moment in zip((weights, between), slopes, moments):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope**2 - moment[1])
            w += 0.15 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return PageLabeller({f: tuple(w) for f, w in zip(names, weights.tolist())}, between)


def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 0) -> PageLabeller:
    """A labeller trained on made-up pages; equal arguments give the same one."""
    return fit(labelled_blocks(parts) for parts in sample_pages(pages, seed))


def main_text(pages: DataFrame, labeller: PageLabeller | None = None) -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Blocks of
    main text stand in page order with an empty line between them, each with its
    white space collapsed.  Null and empty pages, and pages without main text,
    give an empty text.  There is a row per input row, repeated ones included.
    """
    limit_batches(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(labeller or trained_labeller())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(shared.value.main_blocks(html.as_py() or "")) for html in batch.column(2)]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, root, "pages"))
