"""Column expressions shared by the operators: dates, rounding, text and JSON."""

from tillstar.functions.dates import date_key, iso_date, month_label, week_day_name
from tillstar.functions.numbers import margin_pct, round_half_away, to_money
from tillstar.functions.text import (
    cut_trailing_excess,
    exceeds_length,
    normalize_header,
)
from tillstar.functions.jsonfmt import hhmmss, json_object, json_string

__all__ = [
    "date_key",
    "iso_date",
    "month_label",
    "week_day_name",
    "margin_pct",
    "round_half_away",
    "to_money",
    "cut_trailing_excess",
    "exceeds_length",
    "normalize_header",
    "hhmmss",
    "json_object",
    "json_string",
]
