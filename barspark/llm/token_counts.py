"""Token counts of texts under a unigram vocabulary, with one score per shared prefix.

A text is cut at white space into pre-tokens.  The distinct pre-tokens of a
batch go into a trie, and the best segmentation of every prefix is worked out
once, however many pre-tokens start with it.  The node where a pre-token ends
stores its number of tokens; a text's count is the sum over its pre-tokens.
Long pre-tokens are scored in the same way, but apart and without being stored.
"""

from __future__ import annotations

import math
import os
from array import array
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.tables import limit_batches, read_table

#: Mark that stands before every pre-token, as the vocabulary's pieces have it.
WORD_START = "▁"
#: Nodes that a worker keeps between batches before it starts a new trie.
MOST_NODES = 1_500_000
#: Longer pre-tokens rarely share a prefix and stay out of the trie.
MOST_CHARACTERS = 256


def vocabulary(path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece model file.

    A unigram model's scores are taken as they are.  Where the file holds merge
    ranks instead, piece number ``r`` gets the probability of rank ``r`` under
    Zipf's law.  Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        total = math.log(sum(1 / (r + 1) for r in range(len(ids))))
        scores = [-math.log(rank + 1) - total for rank in range(len(ids))]
    return {model.id_to_piece(i): s for i, s in zip(ids, scores)}


class TokenTrie:
    """A trie of pre-tokens with the best forward score and its number of tokens at every node.

    A character that no piece covers costs as many tokens as it has UTF-8 bytes.
    Of equal scores the one with fewer tokens wins.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        # Every end of a piece, with the score of those that are pieces themselves:
        # where a stretch of a word is not among them, no longer one is a piece.
        self.ends: dict[str, float | None] = {piece[i:]: None for piece in pieces for i in range(1, len(piece))}
        self.ends.update(pieces)
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.clear()

    def clear(self) -> None:
        self.below: dict[tuple[int, str], int] = {}
        self.scores, self.tokens = array("d", [0.0]), array("l", [0])

    def __len__(self) -> int:
        return len(self.scores)

    def insert(self, word: str) -> int:
        """Add ``word`` and return its number of tokens; only prefixes new to the trie are scored."""
        node, path, below = 0, [0], self.below
        for end, character in enumerate(word, 1):
            following = below.get((node, character))
            if following is None:
                following = below[node, character] = self._scored(word, end, path)
            path.append(following)
            node = following
        return self.tokens[node]

    def count(self, word: str) -> int:
        """Number of tokens of ``word``; a long one leaves nothing in the trie."""
        if len(word) <= MOST_CHARACTERS:
            return self.insert(word)
        # No piece reaches further back than the longest one, so older scores are dropped.
        before = deque([(0.0, 0)], self.longest)
        for end in range(1, len(word) + 1):
            before.append(self._best(word, end, before.__getitem__, len(before)))
        return before[-1][1]

    def _scored(self, word: str, end: int, path: list[int]) -> int:
        score, fewest = self._best(word, end, lambda back: (self.scores[path[back]], self.tokens[path[back]]), end)
        self.scores.append(score)
        self.tokens.append(fewest)
        return len(self.scores) - 1

    def _best(self, word: str, end: int, before: Callable[[int], tuple[float, int]], reach: int) -> tuple[float, int]:
        """Best score of ``word[:end]`` and its number of tokens; ``before(-n)`` has those of the prefix ``n`` characters shorter."""
        ends = self.ends
        size = 1 if word[end - 1] < "\x80" else len(word[end - 1].encode("utf-8", "surrogatepass"))
        score, tokens = before(-1)
        best, fewest = score + self.unknown * size, tokens + size
        for back in range(1, reach + 1):
            piece = ends.get(word[end - back : end], False)
            if piece is False:
                break
            if piece is not None:
                score, tokens = before(-back)
                score += piece
                if score > best or score == best and tokens + 1 < fewest:
                    best, fewest = score, tokens + 1
        return best, fewest


def with_token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Add ``n_tokens`` to ``docs``: tokens of the whole ``text``, 0 if it is null or blank.

    White space separates pre-tokens and costs nothing.  An input column named
    ``n_tokens`` is replaced; all others stay as they are.
    """
    kept = [c for c in docs.columns if c != "n_tokens"]
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = TokenTrie(shared.value), {}
        for batch in batches:
            counts = []
            for value in batch.column(len(kept)):
                words = (value.as_py() or "").split()
                # Long words are many and seldom recur, so they are known for one text only.
                long = {word: trie.count(WORD_START + word) for word in {w for w in words if len(w) >= MOST_CHARACTERS}}
                for word in set(words).difference(known, long):
                    known[word] = trie.count(WORD_START + word)
                counts.append(sum(long[word] if word in long else known[word] for word in words))
                if len(trie) > MOST_NODES:
                    trie.clear()
                    known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(counts, pa.int64())], names=[*kept, "n_tokens"])

    schema = docs.select(*kept).withColumn("n_tokens", F.lit(0).cast("long")).schema
    return docs.select(*kept, F.col("text").alias("__text")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, under the SentencePiece model file ``model``.

    By default that is ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    pieces = vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_token_counts(read_table(spark, root, "documents").select("doc_id", "text"), pieces).select("doc_id", "n_tokens")
