"""Date expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column) -> Column:
    """A yyyy-MM-dd calendar date; null for other text or impossible dates."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def date_text(text: Column, patterns: str | Sequence[str] | None = None) -> Column:
    """A date written in the first of ``patterns`` that gives one (default: yyyy-MM-dd); null for anything else."""
    if patterns is None:
        return iso_date(text)
    tried = [patterns] if isinstance(patterns, str) else patterns
    return F.coalesce(*(_date_in(text, pattern) for pattern in tried))


def _date_in(text: Column, pattern: str) -> Column:
    parsed = F.try_to_timestamp(text, F.lit(pattern)).cast("date")
    if set(re.findall("[A-Za-z]+", pattern)) != {"yyyy", "MM", "dd"}:
        return parsed
    # Spark also takes years of more digits.
    digits = re.sub("[yMd]", "[0-9]", re.sub("[^A-Za-z]+", lambda sign: re.escape(sign[0]), pattern))
    return F.when(text.rlike(rf"\A{digits}\z"), parsed)


def week_start(date: Column) -> Column:
    """Monday on or before the date (weeks run Monday to Sunday)."""
    return F.trunc(date, "week")
