"""Parsing of raw text cells into typed values.

All functions return Catalyst expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date cell, once trimmed, must be written yyyy-MM-dd and be a real calendar day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A number cell, once trimmed and stripped of every comma, must be a plain decimal:
# optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text to a DATE; anything else, impossible days included, is NULL.

    The pattern admits one way to write a day, so the plain cast reads it, in
    half the time of a date format.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def to_number(c: Column | str) -> Column:
    """Text to a finite DOUBLE after trimming and removing every comma, else NULL.

    ``'1,234.5'`` gives 1234.5 and ``'1,5'`` gives 15; ``'N/A'``, ``'$5'``,
    ``'NaN'``, ``'inf'`` and ``'1d'`` give NULL.  The pattern guard stops the
    cast from accepting Java literals such as ``1d`` or ``Infinity``; the finite
    check drops overflow such as ``1e999``.  Each use of the value may read the
    text anew, so there are few.
    """
    t = F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def json_number(c: Column | str) -> Column:
    """A parsed JSON number as a finite DOUBLE, NaN and infinities made NULL."""
    v = _col(c).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def symbol_from_file(c: Column | str) -> Column:
    """The symbol of a landed file: its name up to the first underscore."""
    return F.substring_index(_col(c), "_", 1)


def normalise_symbol(c: Column | str) -> Column:
    """A requested symbol trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / micros_per_day).cast("int"))
