"""Benchmark passages in training texts, found by spaced seeds; DataFrame functions throughout.

A seed is a fixed mask over consecutive words: some positions count, the others
may hold anything.  Every masked window of the benchmark and of the documents is
hashed.  A common hash proposes an alignment of the document with the item,
which is then compared word by word, together with the alignments a few words
further on.  So a passage with substituted, inserted or missing words is found as
long as one mask falls on words that are unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.tables import only_ids, read_table, saved

#: Word positions that count in each mask.  The last two fall on unchanged words wherever up to 30% of the words are
#: replaced in a pattern that recurs every ten words or sooner, in passages of 20 words or more.
MASKS = ((0, 1, 2, 3, 4, 5, 6), (0, 1, 3, 4, 6, 8, 9), (0, 2, 3, 5, 7, 8, 11), (0, 1, 2, 5, 8, 10), (0, 1, 3, 7, 8, 10))
#: Share of an item's words, and number of words, that must agree.
LEAST_SHARE = 0.7
LEAST_WORDS = 8
#: Items of fewer words count only as a whole document.
SHORTEST_WORDS = 3
#: A part of an item is enough if so many words agree within a stretch of so many.
PART_WORDS, PART_STRETCH = 13, 18
#: Most words inserted or missing between two alignments that are counted together.
MOST_SHIFT = 10

#: Most hashes of benchmark windows that are sent to every executor (16 bytes each).
BROADCAST_SEEDS = 4_000_000


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; marks and white space separate them."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seeds(texts: DataFrame, name: str, masks: dict[int, tuple[int, ...]]) -> DataFrame:
    """``name``, ``at`` (0-based first word) and ``seed`` for every mask at every place of ``words``.

    Each word is hashed once.  The hashes are laid beside themselves, shifted by
    every offset, so that a window is a row and its seeds are plain column
    expressions.  Windows that run past the end of the text are left out.  The
    outer forms of the generators spare an inferred filter, which would work out
    the arrays a second time.
    """
    span = max(mask[-1] for mask in masks.values()) + 1
    hashed = texts.select(name, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    places = F.when(F.size("hashes") > 0, F.sequence(F.lit(0), F.size("hashes") - 1))
    shifted = [F.slice("hashes", p + 1, F.size("hashes")).alias(f"w{p}") for p in range(span)]
    windows = hashed.select(name, F.inline_outer(F.arrays_zip(places.alias("at"), *shifted)).alias("at", *[f"w{p}" for p in range(span)]))
    masked = [
        F.when(F.col(f"w{mask[-1]}").isNotNull(), F.xxhash64(F.lit(number), *[F.col(f"w{p}") for p in mask]))
        for number, mask in masks.items()
    ]
    return windows.select(name, "at", F.explode_outer(F.array(*masked)).alias("seed")).where("seed is not null")


def _best_alignment(places: Column, words: Column, item: Column, least_share: float, least_words: int) -> Column:
    """Of all ``places`` (ascending) where an item may begin, the one where most of it stands, as a struct.

    Each place is compared together with those up to :data:`MOST_SHIFT` words
    further on; all of them look into the one array of the document's words.
    """
    def compared(agreeing: Column, at: Column) -> Column:
        part = F.exists(
            F.transform(agreeing, lambda p, k: F.get(agreeing, k + PART_WORDS - 1) - p), lambda length: F.coalesce(length < PART_STRETCH, F.lit(False))
        )
        whole = (F.size(agreeing) >= F.least(F.size(item), F.lit(least_words))) & (F.size(agreeing) >= F.size(item) * least_share)
        alone = (F.size(item) >= SHORTEST_WORDS) | (F.size(item) == F.size(words))
        return F.struct(((whole & alone) | part).alias("found"), F.size(agreeing).alias("matched"), (-at).alias("before"))

    def at_place(at: Column, k: Column) -> Column:
        near = F.filter(F.slice(places, k + 1, MOST_SHIFT + 1), lambda p: p <= at + MOST_SHIFT)
        # Bound to a variable, so that it is worked out once.
        return F.transform(F.array(near), lambda near: F.transform(F.array(
            F.array_compact(F.transform(item, lambda w, i: F.when(
                F.exists(near, lambda p: F.coalesce((i + p >= 0) & (F.get(words, i + p) == w), F.lit(False))), i
            )))
        ), lambda agreeing: compared(agreeing, at))[0])[0]

    return F.array_max(F.transform(places, at_place))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE, least_words: int = LEAST_WORDS) -> DataFrame:
    """A row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``at``, ``matched`` and ``item_words``.

    An item is found if at least ``least_share`` of its words stand at their places
    in the document, and at least ``least_words`` of them, or if a part of it does:
    :data:`PART_WORDS` words within :data:`PART_STRETCH`.  Places may shift by up to
    :data:`MOST_SHIFT` words within the item.  An item of fewer than ``least_words``
    words is found where all of it stands unchanged; one of fewer than
    :data:`SHORTEST_WORDS` words is ordinary language and must be the whole
    document.  ``at`` is the document's word where the best alignment begins, the
    first of those counted together (negative if the item's beginning is cut off).

    Reads ``doc_id`` (of any type) and ``text`` of ``docs``, ``item_id`` and
    ``text`` of ``benchmark``.  Null texts and ids hold nothing; repeated rows
    count once.
    """
    items = benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0").distinct()
    lengths = [row.n for row in items.select(F.size("words").alias("n")).where(F.col("n") < least_words).distinct().sort("n").collect()]
    spaced = dict(enumerate(MASKS))
    of_items = seeds(items.where(F.size("words") >= least_words), "item_id", spaced)
    exact = {-n: tuple(range(n)) for n in lengths}
    for number, mask in exact.items():
        of_items = of_items.union(seeds(items.where(F.size("words") == len(mask)), "item_id", {number: mask}))
    of_items = saved(of_items.withColumnRenamed("at", "item_at"), "benchmark-seeds")
    known = F.broadcast(of_items) if of_items.count() <= BROADCAST_SEEDS else of_items

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    as_words = lambda df: df.select("doc_id", words(F.col("text")).alias("words"))
    hits = saved(
        seeds(as_words(texts), "doc_id", spaced | exact).join(known, "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("at"))
        .groupBy("doc_id", "item_id").agg(F.sort_array(F.collect_set("at")).alias("places")),
        "seed-hits",
    )
    best = _best_alignment(F.col("places"), F.col("words"), F.col("item_words"), least_share, least_words)
    return (
        hits.join(as_words(only_ids(texts, hits, "doc_id")), "doc_id").join(items.withColumnRenamed("words", "item_words"), "item_id")
        .select("doc_id", "item_id", best.alias("best"), F.size("item_words").alias("item_words")).where("best.found")
        .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("best", "item_words"), "best").alias("top"))
        .select("doc_id", "item_id", (-F.col("top.best.before")).alias("at"), "top.best.matched", "top.item_words")
    )


def documents_with_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, with substituted words or without."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
