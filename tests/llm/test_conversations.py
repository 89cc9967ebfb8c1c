"""Conversation operators against brute force. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from barspark.llm.conversation_repair import repair_report, repaired_turns
from barspark.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_turns(seed: int, conversations: int, texts: list) -> list[tuple]:
    r = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        for turn in range(r.randrange(1, 7)):
            number = None if r.random() < 0.05 else turn if r.random() < 0.95 else turn + 3
            rows.append((conv_id * 40_000, number, r.choice(["user", "assistant", "system", None, "tool"]), r.choice(texts), "x"))
    r.shuffle(rows)
    return rows


def by_conversation(rows):
    found = {}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            found.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    return found


def plain_trie(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)

    def below(node):
        return [x for x in members if x[: len(node)] == node]

    def children(node):
        return [x for x in members if len(x) == len(node) + 1 and x[:-1] == node]

    return {
        (min(ids), len(node)): (
            min(members[node[:-1]]) if node else None, len(ids), len(children(node)), sum(not children(x) for x in below(node)),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(node) if x),
            sha(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))),
        )
        for node, ids in members.items()
    }


def trie_of(df) -> dict[tuple, tuple]:
    rows = df.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


def test_trie_matches_brute_force(spark):
    r = random.Random(3)
    conversations = {i * 40_000: [(r.choice(["user", None]), r.choice(["a", "bé", None])) for _ in range(r.randrange(0, 6))] for i in range(120)}
    rows = [(c, None if t == 0 and c % 3 else t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "without a conversation", "x"))
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    expected = plain_trie({c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()})
    assert trie_of(prefix_trie(turns, ids)) == expected
    # A sketch with far too few cells only sends more prefixes through the shuffle.
    assert trie_of(prefix_trie(turns.repartition(5), ids, most_cells=1)) == expected


def test_trie_of_unlike_conversations_and_of_none(spark):
    turns = spark.createDataFrame([(7, 0, "user", "alone", "x")], TURNS)
    assert trie_of(prefix_trie(turns)) == plain_trie({7: [("user", "alone")]})
    assert prefix_trie(turns.where("false")).count() == 0


def plain_repair(turns: list[tuple]) -> tuple:
    """All ways to edit the turns, cheapest first, then by audit."""
    seen, faults, kinds = set(), [0, 0, 0], []
    for _, _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = 0 if not visible else 1 if (role, text) in seen else 2 if visible[-1] not in ".!?" else None
        seen.add((role, text))
        kinds.append(fault)
        if fault is not None:
            faults[fault] += 1
    ways = {(0, "", ())}
    for (_, _, role, text), fault in zip(turns, kinds):
        grown = set()
        for cost, audit, out in ways:
            for added in ([], ["u"], ["a"], ["u", "a"], ["a", "u"]):
                start = (cost + 5 * len(added), audit + "I" * len(added), out + tuple((a, {"u": "user", "a": "assistant"}[a], "") for a in added))
                grown.add((start[0] + 2, start[1] + "D", start[2]))
                if fault not in (0, 1):
                    more = start[0] + 5 * (fault == 2)
                    grown.add((more, start[1] + "K", start[2] + ((role[:1], role, text),)))
                    for other in ("user", "assistant"):
                        grown.add((more + 1, start[1] + "R", start[2] + ((other[0], other, text),)))
        # Only beginnings of sound conversations can still become one.
        ways = {w for w in grown if re.fullmatch("s?(ua)*u?", "".join(x[0] or "?" for x in w[2]))}
        least = min(w[0] for w in ways)
        ways = {w for w in ways if w[0] <= least + 12}
    ends = [(c + 5 * len(e), a + "I" * len(e), o + tuple((x, {"u": "user", "a": "assistant"}[x], "") for x in e)) for c, a, o in ways for e in ("", "a", "ua")]
    cost, audit, out = min(e for e in ends if re.fullmatch("(s?(ua)+)?", "".join(x[0] or "?" for x in e[2])))
    numbers = sorted({n for known, n, _, _ in turns if known})
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    lines = [(role, text) for _, role, text in out]
    return (gaps, *faults, illegal, cost, audit, sha("\n".join(f"{r}:{t}" for r, t in lines))), lines


def test_repair_matches_brute_force(spark):
    rows = made_up_turns(5, 150, ["Yes.", "Why?", "Go on", "No! ", "", " \t", None, "é.", "One. Two"])
    rows.append((None, 1, "user", "without a conversation", "x"))
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(0,), (-1,)], "conv_id long")
    expected = {c: plain_repair(sorted(t)) for c, t in by_conversation(rows).items()}
    report = {r[0]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert report == {c: x[0] for c, x in expected.items()} | {-1: (0, 0, 0, 0, 0, 0, "", sha(""))}
    repaired = {}
    for r in sorted(repaired_turns(turns).collect()):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {c: x[1] for c, x in expected.items() if x[1]}


def test_long_conversation_spans_batches_and_spools(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        n = 30_000
        turns = spark.range(n).selectExpr(
            "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(repeat('long ', 100), id, '.') as text"
        )
        row = repair_report(turns).collect()[0]
        assert (row.cost, row.illegal, row.audit) == (0, 0, "K" * n)
        whole = "\n".join(f"{'assistant' if i % 2 else 'user'}:{'long ' * 100}{i}." for i in range(n))
        assert row.repaired_sha256 == sha(whole)
        assert repair_report(turns.where("false")).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
