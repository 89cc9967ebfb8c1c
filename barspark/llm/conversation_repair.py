"""The cheapest repair of a conversation's structure, found in one pass over its sorted turns.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  A dynamic program follows the cheapest way to each
of four states while turns stream by: it holds four costs and their order, not
the conversation.  What it must look back at, a byte per state and turn, and the
texts to keep go to a spool, which leaves memory for disk once it is large.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a conversation that stay in memory before its spool moves to disk.
SPOOL_BYTES = 8 << 20

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# Where a conversation may stand: at its start, after a system, a user or an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_SOUND = (0, 3)
_MISSING = {0: "u", 1: "u", 2: "a", 3: "u"}
_ROLES = {"u": "user", "a": "assistant"}
# Edits of one turn, with the turns inserted before it, in ASCII order.
_EDITS = sorted("I" * k + edit for k in range(3) for edit in "DKR")


@cache
def _ways(initial: str, must_go: bool, truncated: bool) -> list[tuple[int, int, int, int]]:
    """Each way to edit a turn: (state before, state after, number of the edit, cost)."""
    ways = []
    for before in range(4):
        for number, edit in enumerate(_EDITS):
            state = before
            for _ in edit[:-1]:
                state = _NEXT[state, _MISSING[state]]
            cost = INSERT * (len(edit) - 1)
            if edit[-1] == "D":
                ways.append((before, state, number, cost + DELETE))
            elif not must_go:
                role = initial if edit[-1] == "K" else _MISSING[state]
                if (state, role) in _NEXT:
                    ways.append((before, _NEXT[state, role], number, cost + (KEEP if edit[-1] == "K" else REROLE) + TRUNCATED * truncated))
    return ways


class _Conversation:
    """Running counts of faults and the state of the search for one conversation.

    ``best`` maps a state to (cost, order): of two ways with one cost, that with
    the lesser order has the lesser audit so far.  All of them cover the same
    turns and end in a turn's own edit, so none is the beginning of another and
    their order can't change later.
    """

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.turns = conv_id, 0
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.least = self.latest = self.initial = None
        self.best = {0: (0, 0)}
        self.back, self.texts = (tempfile.SpooledTemporaryFile(SPOOL_BYTES) for _ in range(2))

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.latest:
            self.least = turn if self.least is None else self.least
            self.latest = turn
            self.distinct += 1
        initial = role[:1]
        self.illegal += self.turns > 0 and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.turns += 1
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        blank, duplicate = not end, bool(end) and seen
        truncated = bool(end) and not seen and end not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        found: dict[int, tuple] = {}
        for before, after, number, cost in _ways(initial, blank or duplicate, truncated):
            if before in self.best:
                so_far, order = self.best[before]
                way = (so_far + cost, order, number, before)
                if after not in found or way < found[after]:
                    found[after] = way
        back = bytearray(4)
        ranked = sorted(found.items(), key=lambda item: item[1][1:3])
        self.best = {after: (way[0], order) for order, (after, way) in enumerate(ranked)}
        for after, (_, _, number, before) in ranked:
            back[after] = number * 4 + before
        self.back.write(back)
        if not (blank or duplicate):
            for part in (role.encode(), text.encode()):
                self.texts.write(len(part).to_bytes(8, "little") + part)
        else:
            self.texts.write((1 << 63).to_bytes(8, "little"))

    def edits(self) -> tuple[int, bytearray, int]:
        """The least cost, the number of each turn's edit, and the turns inserted at the end."""
        ends = []
        for last, (cost, order) in self.best.items():
            state = last
            for added in range(3):
                if state in _SOUND:
                    ends.append((cost + INSERT * added, order, added, last))
                state = _NEXT[state, _MISSING[state]]
        cost, _, added, state = min(ends)
        chosen, block = bytearray(self.turns), 1 << 16
        for start in range((self.turns - 1) // block * block, -1, -block):
            self.back.seek(4 * start)
            back = self.back.read(4 * block)
            for i in range(len(back) // 4 - 1, -1, -1):
                number, state = divmod(back[4 * i + state], 4)
                chosen[start + i] = number
        return cost, chosen, added

    def repaired(self, chosen: bytearray, added: int) -> Iterator[tuple[str, str]]:
        """Role and text of each turn of the repaired conversation."""
        state = 0
        self.texts.seek(0)
        for number in chosen:
            edit = _EDITS[number]
            for _ in edit[:-1]:
                yield _ROLES[_MISSING[state]], ""
                state = _NEXT[state, _MISSING[state]]
            size = int.from_bytes(self.texts.read(8), "little")
            if size >> 63:
                continue
            role = self.texts.read(size).decode()
            text = self.texts.read(int.from_bytes(self.texts.read(8), "little")).decode()
            if edit[-1] != "D":
                role = _ROLES[_MISSING[state]] if edit[-1] == "R" else role
                yield role, text
                state = _NEXT[state, role[0]]
        for _ in range(added):
            yield _ROLES[_MISSING[state]], ""
            state = _NEXT[state, _MISSING[state]]

    def close(self) -> None:
        self.back.close()
        self.texts.close()


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[_Conversation]:
    """Conversations from sorted turns; one that spans frames carries its state from one to the next."""
    at = None
    for frame in frames:
        for conv_id, turn, numbered, role, text, seen, real in frame.itertuples(index=False, name=None):
            if at is None or conv_id != at.conv_id:
                if at:
                    yield at
                    at.close()
                at = _Conversation(conv_id)
            if real:
                at.add(turn if numbered else None, role, text, seen)
    if at:
        yield at
        at.close()


_REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    columns = [part.split()[0] for part in _REPORT.split(", ")]
    for at in _conversations(frames):
        cost, chosen, added = at.edits()
        digest, between = hashlib.sha256(), ""
        for role, text in at.repaired(chosen, added):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        gaps = at.latest - at.least + 1 - at.distinct if at.distinct else 0
        audit = "".join(map(_EDITS.__getitem__, chosen)) + "I" * added
        rows.append((at.conv_id, gaps, at.blank, at.duplicate, at.truncated, at.illegal, cost, audit, digest.hexdigest()))
        if len(rows) == 5_000:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    yield pd.DataFrame(rows, columns=columns)


def _turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    columns = ["conv_id", "turn", "role", "text"]
    for at in _conversations(frames):
        _, chosen, added = at.edits()
        for turn, (role, text) in enumerate(at.repaired(chosen, added)):
            rows.append((at.conv_id, turn, role, text))
            if len(rows) == 5_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
    yield pd.DataFrame(rows, columns=columns)


def _sorted(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns dealt out by conversation and sorted, with ``seen``: whether role and text stood in an earlier turn."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("real"),
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(False).alias("real")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    in_time = F.col("turn").asc_nulls_first()
    alike = Window.partitionBy("conv_id", "content").orderBy(in_time)
    # Both sorts follow one shuffle, since a conversation's turns are already together.
    return (
        rows.withColumn("content", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).repartition("conv_id")
        .withColumn("seen", F.row_number().over(alike) > 1)
        .sortWithinPartitions("conv_id", in_time, "role", "text", "seen")
        .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull(), "role", "text", "seen", "real")
    )


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation, one row each.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, nulls first, then by role and text.
    A null role or text counts as empty; rows with a null ``conv_id`` belong to
    no conversation.  ``conversations`` may name further ``conv_id`` that have no
    turns: they get zeros, an empty audit and the hash of an empty text.

    ``gaps`` counts missing turn numbers.  Each turn counts for its first fault:
    ``blank`` (no visible character), ``duplicate`` (role and text seen earlier)
    or ``truncated`` (no full stop, exclamation or question mark at its end).
    ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` has the edits in order: K keeps a turn, R gives it the role that is
    due (cost 1), D deletes it (2; a must for blank and duplicate ones) and I
    inserts an empty turn (5).  Keeping a truncated turn costs 5 more.  Of equally
    cheap repairs the one whose audit comes first in ASCII order is taken.
    ``repaired_sha256`` is over the lines ``role:text`` of the repaired turns.
    """
    return _sorted(turns, conversations).mapInPandas(_report, _REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the repair that :func:`repair_report` describes, numbered from 0."""
    return _sorted(turns, None).mapInPandas(_turns, "conv_id long, turn long, role string, text string")
