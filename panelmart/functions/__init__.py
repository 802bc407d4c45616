"""Column expressions shared by the operators: strict parsing and averages."""

from panelmart.functions.parsing import (
    NUMERAL,
    PLAIN_DECIMAL,
    is_iso_date_text,
    is_blank,
    parse_iso_date,
    parse_numeral,
    parse_plain_decimal,
    parse_series_date,
    strip_ws,
)
from panelmart.functions.aggregates import int_avg

__all__ = [
    "NUMERAL",
    "PLAIN_DECIMAL",
    "is_iso_date_text",
    "is_blank",
    "parse_iso_date",
    "parse_numeral",
    "parse_plain_decimal",
    "parse_series_date",
    "strip_ws",
    "int_avg",
]
