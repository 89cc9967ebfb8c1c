r"""Personal data in texts: e-mail and IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are found in the text as it stands.  Then a chain of small
transducers rewrites disguises: look-alike letters and digits of other scripts
become ASCII, spelled digits become digits, and ``(at)`` or `` dot `` become
``@`` and ``.``, in any mix.  Each keeps the source position of every character it
writes, so what is found in the rewritten text is reported at its place in the
original.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.llm.tables import limit_batches, read_table

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like the Latin letter or digit beside them.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I",
    "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "․": ".", "‐": "-", "‑": "-",
}
SPELLED_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
#: Ends of domains that make ``name at host dot end`` an address without brackets, whatever the words around it.
PLAIN_ENDS = frozenset("com org net edu gov info io".split())
#: Country ends that are English words too; they count only if no further word follows.
WORD_ENDS = frozenset("am as at be by do in is it me my no so to us".split())
DOMAIN_ENDS = PLAIN_ENDS | WORD_ENDS | frozenset(
    "ac ad ae af ag ai al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bw bz ca cc cd cf cg ch ci ck cl cm cn co cr "
    "cu cv cw cx cy cz de dj dk dm dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk "
    "hm hn hr ht hu id ie il im iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md mg mh mk "
    "ml mm mn mo mp mq mr ms mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro "
    "rs ru rw sa sb sc sd se sg sh si sk sl sm sn sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk uy uz "
    "va vc ve vg vi vn vu wf ws ye yt za zm zw "
    "aero agency app arpa asia berlin biz blog cat cloud club coop dev digital email gmbh guru int jobs live mil mobi museum name news "
    "online page paris post pro shop site solutions space store systems tech tel top travel website wiki work world xyz zone".split()
)
#: Words before `` dot `` that speak of a dot, not of a host.
NOT_HOSTS = frozenset("a an any each every her his its my one our some that the their this your".split())

# Greek, Cyrillic, dots and hyphens of other kinds, mathematical and full-width forms, digits of other scripts.
_FOREIGN = re.compile("[Ͱ-ԯ٠-٩۰-۹०-९‐‑․！-～\U0001d400-\U0001d7ff]")
_ONE_DIGIT = rf"(?:{'|'.join(SPELLED_DIGITS)})"
# Two or more in a row, or one beside figures; behind the last figure only if no further word follows.
_SPELLED = re.compile(
    rf"\b{_ONE_DIGIT}(?:[\x20-]+{_ONE_DIGIT}\b)+|\b{_ONE_DIGIT}(?=[\x20-]?[0-9])|(?:(?<=[0-9])|(?<=[0-9][\x20-])){_ONE_DIGIT}\b(?!\x20*[^\W\d_])",
    re.IGNORECASE,
)
_DIGIT_WORD = re.compile(r"[A-Za-z]+")
_BRACKETED = re.compile(r"[\x20]*[\[({<][\x20]*(at|dot)[\x20]*[\])}>][\x20]*", re.IGNORECASE)
_ADDRESS = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?P<local>[A-Za-z0-9._%+-]+(?:\x20+dot\x20+[A-Za-z0-9._%+-]+)*)(?P<at>@|\x20+at\x20+)"
    r"(?P<host>[A-Za-z0-9-]+)(?:(?:\x20+dot\x20+|\.)[A-Za-z0-9-]+)+",
    re.IGNORECASE,
)
_DOT = re.compile(r"(?P<dot>\x20+dot\x20+|\.)(?P<label>[A-Za-z0-9-]+)", re.IGNORECASE)
_PLAIN_DOT = re.compile(r"\x20+dot\x20+", re.IGNORECASE)
_DOT_IN_NUMBER = re.compile(r"(?<=[0-9])\x20+dot\x20+(?=[0-9])", re.IGNORECASE)
_WORD_FOLLOWS = re.compile(r"\x20+[^\W\d_]")
# One cheap look for each disguise; a text without any is not rewritten.
_DISGUISES = re.compile(r"[\[({<]\x20*(?:at|dot)\x20*[\])}>]|\x20dot\x20", re.IGNORECASE)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, looked up from each ``@`` instead of from every letter."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (c := text[start - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_ip(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def identifiers(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of plain identifiers, by kind and place.

    Matches of a kind are leftmost and do not overlap; one that fails its test
    (parts of an IP address, length and check digit of a card, length of a phone
    number) is dropped and not retried at a later start.
    """
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


class Rewritten:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Put new text in place of spans, given in order; each new character stands for the whole span."""
        text, starts, ends, at = [], [], [], 0
        for start, end, new in changes:
            text += [self.text[at:start], new]
            starts += self.starts[at:start] + [self.starts[start]] * len(new)
            ends += self.ends[at:start] + [self.ends[end - 1]] * len(new)
            at = end
        self.text = "".join([*text, self.text[at:]])
        self.starts = starts + self.starts[at:]
        self.ends = ends + self.ends[at:]


def _latin(c: str) -> str:
    plain = LOOK_ALIKES.get(c) or unicodedata.normalize("NFKC", c)
    if not plain.isascii() and (digit := unicodedata.digit(c, None)) is not None:
        return str(digit)
    return plain if len(plain) == 1 and plain.isascii() else c


def _spelled(m: re.Match) -> list[tuple[int, int, str]]:
    words = list(_DIGIT_WORD.finditer(m[0]))
    changes = []
    for i, w in enumerate(words):  # each digit takes the gap before the next one with it
        end = words[i + 1].start() if i + 1 < len(words) else w.end()
        changes.append((m.start() + w.start(), m.start() + end, SPELLED_DIGITS[w[0].lower()]))
    return changes


def _spelled_addresses(new: Rewritten) -> list[tuple[int, int, str]]:
    """Changes that turn spelled addresses into plain ones, once brackets are undone."""
    text, changes, at = new.text, [], 0
    while m := _ADDRESS.search(text, at):
        explicit = m["at"] == "@"
        dots = list(_DOT.finditer(text, m.end("host"), m.end()))
        while dots and dots[-1]["dot"] != "." and not _ends_domain(text, m["host"].lower(), dots, explicit):
            dots.pop()
        # A plain `` at `` before a plain domain is how prose names a site.
        hidden = any(d["dot"] != "." or new.ends[d.start()] - new.starts[d.start()] > 1 for d in dots)
        if not dots or not (explicit or hidden):
            at = m.end("at")
            continue
        changes += [(*d.span(), ".") for d in _PLAIN_DOT.finditer(text, m.start(), m.end("local"))]
        changes += [] if explicit else [(*m.span("at"), "@")]
        changes += [(*d.span("dot"), ".") for d in dots if d["dot"] != "."]
        at = dots[-1].end()
    return changes


def _ends_domain(text: str, host: str, dots: list[re.Match], explicit: bool) -> bool:
    end = dots[-1]["label"].lower()
    if explicit and len(dots) == 1:
        return len(end) > 1 and end.isalpha()
    if end in PLAIN_ENDS:
        return True
    return end in DOMAIN_ENDS and host not in NOT_HOSTS and not (end in WORD_ENDS and _WORD_FOLLOWS.match(text, dots[-1].end()))


def disguised(text: str) -> list[Span]:
    """Identifiers that show only once disguises are undone, at their place in ``text``."""
    foreign = not text.isascii() and _FOREIGN.search(text)
    spelled = _SPELLED.search(text)
    if not (foreign or spelled or _DISGUISES.search(text)):
        return []
    new = Rewritten(text)
    if foreign:
        new.replace([(m.start(), m.end(), _latin(m[0])) for m in _FOREIGN.finditer(new.text)])
    new.replace([change for m in _SPELLED.finditer(new.text) for change in _spelled(m)])
    new.replace([(m.start(), m.end(), "@" if m[1].lower() == "at" else ".") for m in _BRACKETED.finditer(new.text)])
    new.replace([(*m.span(), ".") for m in _DOT_IN_NUMBER.finditer(new.text)])
    new.replace(_spelled_addresses(new))
    if new.text == text:
        return []
    return [(kind, new.starts[start], max(new.ends[start:end])) for kind, start, end in identifiers(new.text)]


def personal_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones with those that only undoing a disguise shows.

    A disguised span that overlaps plain ones of its kind counts if it covers
    them and more; they stay beside it.
    """
    if not text:
        return [], []
    plain = identifiers(text)
    more = disguised(text)
    if not more:
        return plain, plain
    # Disguised spans come in order, so one walk per kind finds the overlaps.
    spans = list(plain)
    for kind in KINDS:
        own = [s for s in plain if s[0] == kind]
        at = 0
        for span in (s for s in more if s[0] == kind):
            while at < len(own) and own[at][2] <= span[1]:
                at += 1
            last = at
            while last < len(own) and own[last][1] < span[2]:
                last += 1
            if all(span[1] <= start and end <= span[2] and (start, end) != span[1:] for _, start, end in own[at:last]):
                spans.append(span)
    return plain, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def with_personal_spans(docs: DataFrame) -> DataFrame:
    """Add ``plain_spans`` and ``spans`` to ``docs``: ``kind:start:end``, comma-joined, by kind and then start.

    Offsets count code points; the end is exclusive.  ``plain_spans`` holds what
    stands undisguised in ``text``; ``spans`` adds the disguised ones.  Null and
    empty texts have none.  Input columns with these names are replaced.
    """
    limit_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("plain_spans", "spans")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, spans = [], []
            for text in batch.column(len(kept)):
                of_text = personal_spans(text.as_py())
                plain.append(_joined(of_text[0]))
                spans.append(_joined(of_text[1]))
            columns = [*batch.columns[: len(kept)], pa.array(plain, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "plain_spans", "spans"])

    schema = docs.select(*kept).withColumns({"plain_spans": F.lit(""), "spans": F.lit("")}).schema
    return docs.select(*kept, F.col("text").alias("__text")).mapInArrow(find, schema)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in angle brackets; null texts stay null.

    Where spans of different kinds overlap, they are replaced together, by the
    kind of the one that starts first.
    """
    limit_batches(docs.sparkSession)
    columns = docs.columns

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index("text")
        for batch in batches:
            texts = []
            for value in batch.column(at):
                text = value.as_py()
                parts, end = [], 0
                for kind, start, stop in sorted(personal_spans(text)[1], key=lambda s: s[1:]):
                    if start >= end:
                        parts += [text[end:start], f"<{kind}>"]
                    end = max(end, stop)
                texts.append("".join([*parts, text[end:]]) if parts else text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 :]], names=columns)

    return docs.mapInArrow(redact, docs.schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers in every document: counts of all spans by kind, a digest of the plain ones, and the spans."""
    found = with_personal_spans(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [F.regexp_count("spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
