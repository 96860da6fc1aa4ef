"""Column expressions shared by the operators (all built-in Spark functions)."""

from freshlane.functions.dates import iso_date, week_start
from freshlane.functions.numbers import (
    dec,
    exact_mean,
    lenient_decimal,
    narrow,
    round_mean,
    strict_decimal,
)
from freshlane.functions.text import is_missing_cell, missing_to_null, normalize_missing, trim_spaces

__all__ = [
    "dec", "exact_mean", "iso_date", "is_missing_cell", "lenient_decimal",
    "missing_to_null", "narrow", "normalize_missing", "round_mean", "strict_decimal", "trim_spaces",
    "week_start",
]
