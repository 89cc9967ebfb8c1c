"""Column expressions shared by every operator: cell parsing and keys."""

from barspark.functions.cells import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    json_number,
    normalise_symbol,
    parse_day,
    symbol_from_file,
    to_number,
    utc_day,
)

__all__ = [
    "DATE_PATTERN",
    "NUMBER_PATTERN",
    "json_number",
    "normalise_symbol",
    "parse_day",
    "symbol_from_file",
    "to_number",
    "utc_day",
]
