"""Landed vendor responses to daily-series requests.

A valid body is a JSON object whose ``Time Series (Daily)`` key holds an
object of date keys, each mapping to an object of ``"1. open"`` ..
``"5. volume"`` string values.  Rate-limit notes, error bodies, NULLs and
truncated JSON are not valid; they get a status instead of failing a job.

The body is parsed with ``from_json`` into maps, entirely in the JVM.  Only
the newest valid response per symbol is exploded for a refresh: the choice is a
``max_by`` aggregate with map-side partial aggregation, so a hot symbol's many
fetches collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark import PRICE_COLUMNS
from barspark.functions import normalise_symbol, parse_day, to_number
from barspark.operators.clean import distinct_valid

SERIES_KEY = "Time Series (Daily)"
FIELD_KEYS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
"""The vendor's field keys, in the order of the bar columns they name."""

_TEXT_MAP = "map<string,string>"
_DAY_MAPS = "map<string,map<string,string>>"
# Stands for no day in a series; a JSON key cannot be this.
_MARK = "\x00"


def strip_prefix(key: Column) -> Column:
    """A vendor field key without its first three characters: ``'1. open'`` gives ``'open'``."""
    return F.substring(key, 4, 1 << 30)


def _series_text(top: Column) -> Column:
    return top[SERIES_KEY]


# The key with an object behind it; a text that holds an object is not a series.
_SERIES_OBJECT = r'"Time Series \(Daily\)"\s*:\s*\{'


def json_object(body: Column) -> Column:
    """A body's top-level keys and values; NULL unless the body is one JSON object and nothing else.

    Inside brackets, text behind the closing brace makes the whole malformed or
    a second element.
    """
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{_TEXT_MAP}>")
    return F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))


def with_status(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct ``fetch_id`` with ``symbol`` normalised and the response ``status``.

    ``status`` is ``invalid`` for a NULL body or one that is not a JSON object,
    ``no_data`` for an object without an object under the series key (notes
    and error bodies), else ``ok``.  Adds ``_series`` (the raw series object
    text) and ``days`` (its number of date keys, for ``ok`` only).  Repeated
    deliveries of one ``fetch_id`` count once unless ``dedupe`` is false, as in
    a stream where repeats are harmless to the newest-response choice.
    """
    top = json_object(F.col("payload"))
    keys = F.when(F.col("payload").rlike(_SERIES_OBJECT), F.json_object_keys(_series_text(F.col("_top"))))
    return (
        (payloads.dropDuplicates(["fetch_id"]) if dedupe else payloads)
        .withColumn("symbol", normalise_symbol("symbol"))
        .withColumn("_top", top)
        .withColumn("_days", keys)
        .select(
            "*",
            F.when(F.col("_top").isNull(), "invalid")
            .when(F.col("_days").isNull(), "no_data")
            .otherwise("ok")
            .alias("status"),
        )
        .select(
            *[c for c in payloads.columns if c != "symbol"],
            "symbol",
            "status",
            F.when(F.col("status") == "ok", F.size("_days")).alias("days"),
            F.when(F.col("status") == "ok", _series_text(F.col("_top"))).alias("_series"),
        )
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Every distinct response with its status and, for ``ok``, its number of days.

    Copies of a response are removed after parsing, on the small status
    columns, so response bodies are never shuffled.
    """
    return (
        with_status(payloads, dedupe=False)
        .select("fetch_id", "symbol", "fetched_at", "status", "days")
        .dropDuplicates(["fetch_id"])
    )


def _day_objects(series_text: Column) -> Column:
    """The series object as date key to field map; a non-object day gives an empty-field NULL."""
    fast = F.from_json(series_text, _DAY_MAPS)
    slow = F.transform_values(F.from_json(series_text, _TEXT_MAP), lambda _k, v: F.from_json(v, _TEXT_MAP))
    return F.coalesce(fast, slow)


def explode_days(responses: DataFrame) -> DataFrame:
    """One row per valid response and date key: ``date_key`` and its ``fields`` map.

    Responses that are not ``ok`` carry a NULL series and explode to no rows,
    so no filter over the parsed body is needed (a filter there would be
    pushed down and parse every body a second time).  ``explode_outer`` with a
    filter on its output keeps Catalyst from inferring such a filter itself.
    """
    return responses.select(
        *[c for c in responses.columns if c not in ("_series", "payload")],
        F.explode_outer(_day_objects(F.col("_series"))).alias("date_key", "fields"),
    ).where(F.col("date_key").isNotNull())


def _field(name: str) -> Column:
    """The text of one bar column, under the vendor's full key for it; other keys of a day are ignored."""
    return F.col("fields")[FIELD_KEYS[PRICE_COLUMNS.index(name)]]


def raw_bars(payloads: DataFrame) -> DataFrame:
    """Valid responses reshaped into raw daily bar rows with plain field names, values as text."""
    days = explode_days(with_status(payloads))
    return days.select(
        "fetch_id", "symbol", F.col("date_key").alias("date"), *[_field(c).alias(c) for c in PRICE_COLUMNS]
    )


def parse_daily_payloads(payloads: DataFrame) -> DataFrame:
    """Valid responses flattened to typed bars, one row per response and day; NULL values kept."""
    days = explode_days(with_status(payloads))
    return days.select(
        "fetch_id",
        "symbol",
        "fetched_at",
        parse_day("date_key").alias("date"),
        *[to_number(_field(c)).alias(c) for c in PRICE_COLUMNS],
    )


def field_key_counts(payloads: DataFrame) -> DataFrame:
    """Each distinct key inside the per-day objects, its plain name and how many day objects hold it."""
    days = explode_days(with_status(payloads))
    keys = days.select(F.explode(F.map_keys("fields")).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("occurrences")).select(
        "key", strip_prefix(F.col("key")).alias("name"), "occurrences"
    )


def newest_valid(payloads: DataFrame, dedupe: bool = False) -> DataFrame:
    """Per symbol, the valid response with the latest ``fetched_at`` (ties to the larger ``fetch_id``).

    Responses that are not ``ok`` have a NULL ordering key, which ``max_by``
    skips; symbols without any ``ok`` response are dropped after the aggregate.
    Copies of one ``fetch_id`` are equal rows and cannot change the choice, so
    they are not removed first: the only shuffle is the partial ``max_by``
    aggregate, which keeps one body per symbol and task before it.
    """
    status = with_status(payloads, dedupe)
    ok = F.col("status") == "ok"
    order = F.when(ok, F.struct("fetched_at", "fetch_id"))
    winners = status.groupBy("symbol").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "days", "_series"), order).alias("w")
    )
    return winners.where(F.col("w").isNotNull()).select("symbol", "w.fetch_id", "w.fetched_at", "w.days", "w._series")


def latest_valid_payload(payloads: DataFrame) -> DataFrame:
    """Per symbol: the newest usable response, its size, last day, and later invalid fetches."""
    status = with_status(payloads, dedupe=False)
    winners = newest_valid(payloads).select(
        "symbol",
        "fetch_id",
        "fetched_at",
        "days",
        F.array_max(F.transform(F.json_object_keys("_series"), lambda k: parse_day(k))).alias("last_date"),
    )
    bad = (
        status.select("symbol", F.col("fetch_id").alias("bad_id"), F.col("fetched_at").alias("bad_at"), "status")
        .dropDuplicates(["bad_id"])
        .where(F.col("status") != "ok")
        .drop("status")
    )
    later = (
        winners.select("symbol", F.col("fetched_at").alias("win_at"))
        .join(bad, "symbol")
        .where(F.col("bad_at") > F.col("win_at"))
        .groupBy("symbol")
        .agg(F.count_distinct("bad_id").alias("invalid_after"))
    )
    return winners.join(later, "symbol", "left").select(
        "symbol",
        "fetch_id",
        "fetched_at",
        "days",
        "last_date",
        F.coalesce(F.col("invalid_after"), F.lit(0)).alias("invalid_after"),
    )


def bars_of(responses: DataFrame, mark_symbols: bool = False) -> DataFrame:
    """Clean bars from chosen responses (``symbol`` and ``_series``): rows with any NULL are dropped.

    With ``mark_symbols`` every symbol also has one row without a date, so that a
    write by partitions replaces the bars of a symbol that has none any more.
    """
    days = _day_objects(F.col("_series"))
    if mark_symbols:
        days = F.map_concat(days, F.create_map(F.lit(_MARK), F.lit(None).cast(_TEXT_MAP)))
    exploded = responses.select("symbol", F.explode_outer(days).alias("date_key", "fields")).where(F.col("date_key").isNotNull())
    typed = exploded.select(
        "symbol", parse_day("date_key").alias("date"), *[to_number(_field(c)).alias(c) for c in PRICE_COLUMNS],
        (F.col("date_key") == _MARK).alias("marked"),
    )
    valid = F.col("date").isNotNull()
    for c in PRICE_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    return distinct_valid(typed.withColumn("valid", valid | F.col("marked")).drop("marked"), ("symbol", "date", *PRICE_COLUMNS))


def refresh_bars(payloads: DataFrame, mark_symbols: bool = False) -> DataFrame:
    """Per symbol, the cleaned bars of its newest valid response; symbols without one have none."""
    return bars_of(newest_valid(payloads), mark_symbols)
