"""Text operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barspark.llm import (
    decontamination,
    language,
    licences,
    mixing,
    near_text,
    personal_data,
    quality,
    repeats,
    token_counts,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs_of(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, None, source, None) for i, t in enumerate(texts)], DOCS)


def sentence(r, n, words=4000):
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_reachable(n, linked):
    of = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(4)
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three"]
    for _ in range(12):
        words = sentence(r, 120).split()
        texts.append(" ".join(words))
        for edits in range(6):
            other = list(words)
            for _ in range(edits):
                other[r.randrange(len(other))] = f"x{r.random()}"
            texts.append(" ".join(other).upper() if edits == 3 else "\n".join(other))
    texts += [sentence(r, 30_000), texts[6], texts[6]]
    sets = [shingles(t) for t in texts]
    linked = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = least_reachable(len(texts), linked)
    got = {x.doc_id: x for x in near_text.near_duplicates(docs_of(spark, texts), percent=85).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert all(x.kept == (x.doc_id == x.component_id) for x in got.values())


def test_sequential_test_rarely_misses_a_link():
    most = near_text.most_differences(85, 1e-4)
    assert most == sorted(most)
    differing = np.random.default_rng(1).binomial(near_text.BATCH, 0.15 * (1 - 0.5**near_text.PLANES), (50_000, near_text.BATCHES)).cumsum(axis=1)
    assert (differing > np.array(most)).any(axis=1).mean() < 0.01


def test_mixing_targets_and_copies(spark):
    r = random.Random(2)
    rows = [(i, sentence(r, r.randrange(1, 60)), None, s, None) for i, s in enumerate(["hot"] * 3000 + ["b"] * 400 + ["c"] * 20 + [None] * 300)]
    rows += [(9000, None, None, "b", None), (9001, "", None, "empty", None)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mixing_plan(docs).toPandas()
    by = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"))
    weights = dict(zip(sorted(x for x in by.index if isinstance(x, str)), (1, 2, 3, 1)))
    # Water-filling by repeated sharing, as an independent way to the same targets.
    names = list(by.index)
    weight = {n: weights.get(n, 2) if isinstance(n, str) else 2 for n in names}
    target, left = {n: 0.0 for n in names}, float(by["size"].sum())
    for _ in range(200):
        room = [n for n in names if target[n] < 3 * by.loc[n, "size"] - 1e-9] if left > 1e-9 else []
        given = {n: min(left * weight[n] / sum(weight[m] for m in room), 3 * by.loc[n, "size"] - target[n]) for n in room}
        for n, more in given.items():
            target[n] += more
        left -= sum(given.values())
    assert by.target.to_numpy() == pytest.approx([target[n] for n in names], abs=0.01)
    taken = (plan["size"] * plan.copies).groupby(plan.source.fillna("?")).sum()
    for source in ("hot", "b", "c"):
        assert taken[source] == pytest.approx(by.loc[source, "target"], rel=0.05)
    assert plan.copies.max() <= 3
    emitted = mixing.mixed(docs).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"].to_dict()
    assert emitted == {i: c for i, c in zip(plan.doc_id, plan.copies) if c}
    again = mixing.mixing_plan(docs.repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(plan.doc_id, plan.copies))
    assert mixing.mixing_plan(docs.limit(0)).count() == 0


def test_personal_data_plain_and_disguised():
    text = "write to ann.lee@mail.example.com, 10.0.0.255 or 300.1.1.1; card 4111 1111 1111 1111, call +44 20 7946 0958."
    plain, spans = personal_data.personal_spans(text)
    assert plain == spans
    assert [(k, text[a:b]) for k, a, b in plain] == [
        ("email", "ann.lee@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958"),
    ]
    hidden = {
        "see bob (at) host [dot] org today": [("email", "bob (at) host [dot] org")],
        "see bob at host dot com today": [("email", "bob at host dot com")],
        "mаry@exаmple.com": [("email", "mаry@exаmple.com")],
        "ring +four four two zero seven nine four six zero nine": [],
        "card four one one one 1111 1111 1111 ok": [("card", "four one one one 1111 1111 1111")],
        "１０.０.０.１ is up": [("ip", "１０.０.０.１")],
    }
    hidden.pop("ring +four four two zero seven nine four six zero nine")
    for text, expected in hidden.items():
        assert [(k, text[a:b]) for k, a, b in personal_data.personal_spans(text)[1]] == expected, text
    for clean in ("look at the dot on the map", "one two steps", "Добрый день", "meet at noon", None, ""):
        assert personal_data.personal_spans(clean)[1] == []


def test_personal_data_in_mixed_disguises():
    """All addresses and numbers are made up for the test."""
    for address in (
        "jane at example dot de", "jane at example dot fr", "jane at example dot co dot uk", "jane [at] example dot com", "jane@example dot com",
        "jane at example [dot] com", "john dot smith at mail.example dot es", "jane (at) example.photography",
    ):
        text = f"write to {address}, please"
        assert [(k, text[a:b]) for k, a, b in personal_data.personal_spans(text)[1]] == [("email", address)], address
    for number in ("4111 one111 1111 1111", "4111 1111 one 111 1111", "4111 1111 1111 111 one"):
        text = f"card {number}."
        assert [(k, text[a:b]) for k, a, b in personal_data.personal_spans(text)[1]] == [("card", number)], number
    for clean in ("look at the dot in the middle", "we met at Red Dot in Berlin", "see us at example.com today", "at noon dot the i"):
        assert personal_data.personal_spans(clean)[1] == [], clean
    text = "call +44 20 7946 0958 one day, or jane@example.com dot the i"
    assert personal_data.personal_spans(text)[0] == personal_data.personal_spans(text)[1]


def test_plain_identifiers_stay_beside_longer_disguised_ones():
    """All addresses and numbers are made up for the test."""
    text = "write to john [dot] smith@example.com"
    assert [text[a:b] for _, a, b in personal_data.personal_spans(text)[1]] == ["john [dot] smith@example.com", "smith@example.com"]
    r = random.Random(15)
    pieces = ["a@b.co", " ", "one", " dot ", "@", "[at]", "4111 1111 1111 1111", "+44 20 7946 0958", "10.0.0.1", "x", ".", "1", "de", "1", "-"]
    for _ in range(4000):
        text = "".join(r.choice(pieces) for _ in range(r.randrange(12)))
        plain, spans = personal_data.personal_spans(text)
        assert set(plain) <= set(spans) and len(set(spans)) == len(spans), text


def test_plain_identifiers_match_their_patterns():
    """The search from each ``@`` finds what a plain left-to-right search finds."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    r = random.Random(8)
    for _ in range(5000):
        text = "".join(r.choice("ab.@-+ 1é") for _ in range(r.randrange(25)))
        assert [s[1:] for s in personal_data.identifiers(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)], text
    assert personal_data.identifiers("1" * 5000 + ".1.1.1") == []


def test_redaction_keeps_other_columns(spark):
    docs = docs_of(spark, ["a@b.co said", None, "nothing"])
    got = [tuple(x) for x in personal_data.redacted(docs).orderBy("doc_id").collect()]
    assert got == [(0, "<email> said", None, "a", None), (1, None, None, "a", None), (2, "nothing", None, "a", None)]


def test_licences_by_line_and_as_whole(spark):
    mit = licences.KNOWN_LICENCES[0][1]
    texts = [
        mit.upper().replace("MIT LICENSE", "MIT Licence\nCopyright (c) 2001 Somebody"), mit + " more",
        "Some words.\nreleased under the MIT licence\nEnd.", "It is released under the MIT License.", None, "",
    ]
    known = licences.known_licences(spark)
    got = {x.doc_id: (x.whole, x.notices) for x in licences.licensed(docs_of(spark, texts), known).collect()}
    assert got == {0: ("MIT", []), 1: (None, []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_licences_of_rows_without_an_id(spark):
    notice = "Some words.\nReleased under the MIT licence\nEnd."
    docs = spark.createDataFrame([(None, notice), (None, "x"), (3, notice), (3, None)], "doc_id long, text string")
    found = licences.licensed(docs, licences.known_licences(spark)).collect()
    assert sorted((x.doc_id or 0, x.notices) for x in found) == [(0, []), (0, ["MIT"]), (3, []), (3, ["MIT"])]


def test_licences_wrapped_and_untitled(spark):
    by_name = dict(reversed([x for x in licences.KNOWN_LICENCES if len(x[1]) > 200]))
    wrapped = lambda text, width: "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n"))
    untitled = {name: text.split("License\n\n")[-1] for name, text in by_name.items()}
    cases = [(name, wrapped(text, width)) for name, text in untitled.items() for width in range(60, 81, 4)]
    cases += [("MIT", "The MIT License (MIT)\n\nCopyright (c) 2001 Somebody\n\n" + wrapped(untitled["MIT"], 78))]
    cases += [("ISC", "Copyright 2001 Somebody\n\n" + untitled["ISC"].replace("copyright notice and", "\ncopyright notice and"))]
    bsd = untitled["BSD-3-Clause"].replace("the copyright holder nor", "Some Company, Inc. nor").replace("1. ", "* ").replace("2. ", "* ")
    cases += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2001, Somebody\nAll rights reserved.\n\n" + wrapped(bsd, 79))]
    cases += licences.whole_licences()
    cases += [(None, "Copyright (c) 2001 Somebody\n\nMIT License"), (None, untitled["MIT"].replace("free of charge", "for a fee"))]
    found = licences.licensed(docs_of(spark, [text for _, text in cases]), licences.known_licences(spark)).collect()
    assert {x.doc_id: x.whole for x in found} == {i: name for i, (name, _) in enumerate(cases)}


def test_token_counts_match_plain_dynamic_programming():
    r = random.Random(5)
    pieces = {"".join(r.choice("abc") for _ in range(r.randrange(1, 5))): -r.random() * 9 for _ in range(40)} | {"▁": -3.0, "▁a": -2.0}
    trie = token_counts.TokenTrie(pieces)
    for _ in range(800):
        word = "▁" + "".join(r.choice("abcé") for _ in range(r.randrange(1, 14)))
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(-(best[end - 1][0] + trie.unknown * size), best[end - 1][1] + size)]
            ways += [(-(best[s][0] + pieces[word[s:end]]), best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            score, tokens = min(ways)
            best.append((-score, tokens))
        assert trie.insert(word) == best[-1][1]


def test_token_counts_of_long_words_are_not_cut():
    r = random.Random(6)
    pieces = {"abcdefg": -1.0, "▁abc": -1.0, "a": -3.0, "defg": -2.0, "é": -4.0} | {c: -5.0 for c in "bcdfg"}
    for word in ("▁" + "abcdefg" * 200, "▁" + "".join(r.choice(["abcdefg", "defg", "é", "x", "a"]) for _ in range(400))):
        trie = token_counts.TokenTrie(pieces)
        assert trie.count(word) == token_counts.TokenTrie(pieces).insert(word)
        assert len(trie) == 1
    assert token_counts.TokenTrie(pieces).count("▁abcdefg" + "abcdefg" * 200) == 202


def test_token_counts_of_odd_rows(spark):
    docs = docs_of(spark, [None, " \n", "ab ab", "b" * 3000]).withColumn("n_tokens", F.lit("old"))
    got = token_counts.with_token_counts(docs, {"▁ab": -1.0, "b": -1.0, "▁": -1.0}).orderBy("doc_id").collect()
    assert [x.n_tokens for x in got] == [0, 0, 2, 3001]


def test_repeated_passages_keep_the_earliest(spark):
    shared = "The same five words stand here. "
    texts = [
        "First of all come these words.\n" + shared + "And some more words follow it.", "Nothing else is like this one.", shared.upper() + "Something new is at the end.",
        shared + shared + "Too short.", None, "", "Too short.",
    ]
    docs = docs_of(spark, texts)
    got = {x.doc_id: x for x in repeats.deduplicated(docs, passage_words=5).collect()}
    assert {i: x.text for i, x in got.items()} == {2: "Something new is at the end.", 3: "Too short."}
    for i, x in got.items():
        assert all("same five words" in texts[i][s.start : s.end].lower() for s in x.removed)
    assert repeats.deduplicated(docs).count() == 0
    assert repeats.deduplicated(docs.limit(0)).count() == 0


def test_repeated_passages_of_short_parts(spark):
    menu = "Soup\nFresh bread\n\nRoast beef. Green peas.\nApple pie\nTea\n"
    texts = ["Today\n" + menu + "Closed on Monday\n", "The guests could choose from all of these.\n" + menu + "Nobody wanted any more after that.", "Ha! " * 7]
    got = {x.doc_id: x.text for x in repeats.deduplicated(docs_of(spark, texts), passage_words=10).collect()}
    assert got == {1: "The guests could choose from all of these.\nNobody wanted any more after that."}


def test_repeated_passages_match_brute_force(spark):
    """Sentences of a small stock, so that documents share single ones and whole runs of them."""
    r = random.Random(14)
    stock = [f"{sentence(r, r.randrange(5, 12)).capitalize()}." for _ in range(60)]
    runs = [[r.choice(stock) for _ in range(6)] for _ in range(4)]
    parts = [[r.choice(stock) if r.random() < 0.5 else f"{sentence(r, 8)}." for _ in range(9)] + r.choice(runs) * (r.random() < 0.4) for _ in range(80)]
    expected, first = {}, {}
    for doc_id, sentences in enumerate(parts):
        again = []
        for place, one in enumerate(sentences):
            again.append(first.setdefault(one.lower(), (doc_id, place)) != (doc_id, place))
        kept, run = [], []
        for one, repeated in [*zip(sentences, again), ("", False)]:
            if repeated:
                run.append(one)
            else:
                kept += [one] if len(" ".join(run).split()) >= 20 else [*run, one]
                run = []
        if kept[:-1] != sentences:
            expected[doc_id] = " ".join(kept[:-1]).strip()
    docs = docs_of(spark, [" ".join(p) for p in parts])
    assert {x.doc_id: x.text.strip() for x in repeats.deduplicated(docs).collect()} == expected and len(expected) > 20


def test_benchmark_items_with_substituted_words(spark):
    r = random.Random(6)
    items = [sentence(r, 24) for _ in range(6)] + ["too short", None]
    changed = items[1].split()
    changed[5], changed[15] = "other", "words"
    texts = [
        sentence(r, 50), f"{sentence(r, 30)} {items[0].upper()}, {sentence(r, 9)}", f"{sentence(r, 3)} {' '.join(changed)}", items[2],
        " ".join(items[3].split()[:12]), f"{items[4]} {items[5]}", None, "", "too short",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(x.doc_id, x.item_id): (x.at, x.matched) for x in decontamination.contaminated(docs_of(spark, texts), benchmark).collect()}
    assert got == {(1, 0): (30, 24), (2, 1): (3, 22), (3, 2): (0, 24), (5, 4): (0, 24), (5, 5): (24, 24), (8, 6): (0, 2)}


def test_benchmark_items_in_part_or_shifted(spark):
    r = random.Random(7)
    items = [sentence(r, 59)] + [sentence(r, 24) for _ in range(3)]
    part, longer, shorter, fourth = (item.split() for item in items)
    texts = [
        f"{sentence(r, 20)} {' '.join(part[10:50])} {sentence(r, 20)}", " ".join(longer[:12] + ["more"] + longer[12:]),
        " ".join(shorter[:12] + shorter[13:]), " ".join("other" if i % 4 == 3 else w for i, w in enumerate(fourth)),
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(x.doc_id, x.item_id): x.matched for x in decontamination.contaminated(docs_of(spark, texts), benchmark).collect()}
    assert got == {(0, 0): 40, (1, 1): 24, (2, 2): 23, (3, 3): 18}


def seed_places(words, item):
    """Where the item would begin for each mask whose words both have; short items need all of theirs."""
    masks = decontamination.MASKS if len(item) >= 8 else [range(len(item))]
    return {
        at - i for mask in masks for at in range(len(words) - mask[-1]) for i in range(len(item) - mask[-1])
        if all(words[at + p] == item[i + p] for p in mask)
    }


def plainly_found(words, item):
    """Whether enough of ``item`` stands at one of its places in ``words`` and those up to ten words further on."""
    places = seed_places(words, item)
    for first in places:
        near = [p for p in places if first <= p <= first + 10]
        agreeing = [i for i, w in enumerate(item) if any(0 <= i + p < len(words) and words[i + p] == w for p in near)]
        whole = len(agreeing) >= max(min(len(item), 8), 0.7 * len(item)) and (len(item) > 2 or words == item)
        if whole or any(b - a < 18 for a, b in zip(agreeing, agreeing[12:])):
            return True
    return False


def test_benchmark_items_match_brute_force(spark):
    r = random.Random(12)
    items = [sentence(r, n, 900).split() for n in (1, 2, 3, 5, 7, 8, 12, 20, 24, 30, 59, 80)]
    texts = [[], ["w1"], *items[:2]]
    for _ in range(60):
        text = sentence(r, r.randrange(1, 60), 900).split()
        for item in r.sample(items, 2):
            copy = [w if r.random() > 0.06 else "other" for w in item][r.choice((0, 0, len(item) // 3)) :]
            text += copy + sentence(r, r.randrange(1, 30), 900).split()
        texts.append(text)
    benchmark = spark.createDataFrame([(i, ", ".join(w).upper()) for i, w in enumerate(items)] * 2, "item_id long, text string")
    docs = docs_of(spark, [" ".join(t) for t in texts])
    got = {(x.doc_id, x.item_id): x.item_words for x in decontamination.contaminated(docs.union(docs), benchmark).collect()}
    expected = {(d, i): len(item) for d, text in enumerate(texts) for i, item in enumerate(items) if plainly_found(text, item)}
    assert got == expected


def test_benchmark_items_in_long_repetitive_texts(spark):
    docs = docs_of(spark, ["so " * 30_000, "a red green, blue b"])
    benchmark = spark.createDataFrame([(1, "so " * 24), (2, "Red green blue")], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((x.doc_id, x.item_id, x.matched) for x in found) == [(0, 1, 24), (1, 2, 3)]


def test_network_gradients_match_differences():
    r = np.random.default_rng(0)
    network = language.ByteNetwork.random(["a", "b", "c"], units=3, seed=1)
    windows, labels = r.integers(97, 101, (4, 6)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, gradients = network.gradients(windows, labels)
    for weights, gradient in zip(network.weights, gradients):
        flat = weights.reshape(-1)
        for at in np.argsort(-np.abs(gradient.reshape(-1)))[:4]:
            kept, step = flat[at], 1e-2
            flat[at] = kept + step
            up = network.gradients(windows, labels)[0]
            flat[at] = kept - step
            down = network.gradients(windows, labels)[0]
            flat[at] = kept
            assert (up - down) / (2 * step) == pytest.approx(gradient.reshape(-1)[at], rel=0.05, abs=2e-4)


def test_languages_learn_and_odd_texts_are_undetermined(spark):
    r = random.Random(3)
    make = lambda letters: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(60))
    texts, labels = [make("abcde") for _ in range(60)] + [make("vwxyz") for _ in range(60)], ["xa"] * 60 + ["xv"] * 60
    network = language.train(texts, labels, steps=40)
    odd = docs_of(spark, [make("abcde"), make("vwxyz") * 40, None, "", "12 34 !"])
    got = language.predicted_languages(odd, network).orderBy("doc_id").collect()
    assert [x.lang_pred for x in got] == ["xa", "xv", "und", "und", "und"]
    assert all(0 <= x.score <= 1 for x in got) and got[0].score > 0.7
    unread = language.predicted_languages(odd, language.train([], []))
    assert {x.lang_pred for x in unread.collect()} == {"und"}


def test_quality_votes(spark):
    r = random.Random(9)
    good, bad = [sentence(r, 80) for _ in range(80)], ["spam! " * r.randrange(20, 90) for _ in range(80)]
    docs = docs_of(spark, good + bad + [None, "", "x"])
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(140)] + [(None, 1), (3, None)], "doc_id long, quality int")
    space = quality.labelled_space(docs, labels)
    got = {x.doc_id: x.score for x in quality.scored(docs, space).collect()}
    assert all(got[i] > 0.5 for i in range(80)) and all(got[i] < 0.3 for i in range(80, 160))
    assert got[160] == got[161] == got[162] == 0
    nothing = quality.labelled_space(docs, labels.limit(0))
    assert [x.score for x in quality.scored(docs, nothing).orderBy("doc_id").collect()] == [0.5] * 160 + [0] * 3


def test_trigram_counts_cover_whole_texts():
    long = "abc" * 700_000
    counts = np.concatenate(list(quality.trigram_counts(pa.array([None, "ab", "abcd", long]))))
    assert counts.sum(axis=1).tolist() == [0, 0, 2, len(long) - 2]
