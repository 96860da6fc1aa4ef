"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlane.rules import MISSING_MARKERS


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing spaces only; tabs, case and empty text stay."""
    return F.trim(col)


def is_missing_cell(col: Column, markers=MISSING_MARKERS) -> Column:
    """True for a null cell or one holding exactly a missing-value marker."""
    return col.isNull() | col.isin(list(markers))


def missing_to_null(col: Column, markers=MISSING_MARKERS) -> Column:
    """Null for a missing cell, else the cell text unchanged."""
    return F.when(~is_missing_cell(col, markers), col)


def normalize_missing(df: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Null every missing value of a frame: marker texts in string columns,
    NaN in floating-point columns.  Other columns pass unchanged."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = missing_to_null(c, markers)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
