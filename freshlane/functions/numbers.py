"""Exact decimal parsing, rounding and narrowing.

Spark's ``round`` on decimals rounds half away from zero, and decimal
arithmetic on decimal(18,6) operands keeps enough digits for the two-place
results the layers store.  Constants are written as ``Decimal`` literals so
an expression never falls back to binary doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain or exponent decimal written in ASCII digits.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

BRONZE_DECIMAL = T.DecimalType(18, 6)


def dec(value) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def narrow(col: Column, dtype: T.DataType) -> Column:
    """Round half away from zero to the type's scale; null if it does not fit."""
    return col.try_cast(dtype)


def strict_decimal(text: Column, strip_spaces: bool = True) -> Column:
    """Parse number text exactly into decimal(18,6); null when unparsable.

    Accepts an optional sign, ASCII digits with an optional fraction and an
    optional exponent.  Values are rounded half away from zero to 6 places
    and must fit 12 integer digits.  ``strip_spaces`` removes ASCII spaces
    (only) around the text first.
    """
    t = F.trim(text) if strip_spaces else text
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(BRONZE_DECIMAL))


def lenient_decimal(text: Column, default=Decimal("0")) -> Column:
    """Like :func:`strict_decimal`, but anything unparsable becomes ``default``."""
    parsed = strict_decimal(text, strip_spaces=False)
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(Decimal(str(default))).cast(BRONZE_DECIMAL))


def exact_mean(total: Column, count: Column) -> Column:
    """sum / count in exact decimal arithmetic; null when count is 0."""
    return F.try_divide(total, count.cast(T.DecimalType(20, 0)))


def round_mean(total: Column, count: Column, dtype: T.DecimalType) -> Column:
    """Exact mean rounded half away from zero and stored as ``dtype``."""
    return narrow(F.round(exact_mean(total, count), dtype.scale), dtype)
