"""Shift report dates onto a recent window, keeping their relative spacing.

The earliest and latest dates come from one global aggregate (a single
row), joined to every line, so the whole input is rebased in one pass.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.functions.dates import iso_date
from freshlane.functions.text import missing_to_null


def rebase_dates(df: DataFrame, date_col: str, end: date | str = "2025-01-01",
                 days: int = 365) -> DataFrame:
    """Add ``original_date`` and the rebased ``rebased_date`` for rows with a date.

    offset = floor(((d - lo) / (hi - lo)) * days), in doubles, divide first;
    0 when every date is the same.  rebased = end - days + offset.  Rows
    whose date is null are left out.
    """
    dated = df.where(F.col(date_col).isNotNull())
    bounds = dated.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    span = F.datediff(F.col("_hi"), F.col("_lo")).cast("double")
    pos = F.datediff(F.col(date_col), F.col("_lo")).cast("double")
    offset = F.when(span == 0, F.lit(0)).otherwise(F.floor((pos / span) * F.lit(float(days))))
    start = F.date_sub(F.lit(str(end)).cast("date"), days)
    # The bounds are one row: broadcasting it is safe at any input size.
    return dated.crossJoin(F.broadcast(bounds)).select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col(date_col).alias("original_date"),
        F.date_add(start, offset.cast("int")).alias("rebased_date"),
    )


def rebase_report_lines(cells: DataFrame, end: date | str = "2025-01-01",
                        days: int = 365) -> DataFrame:
    """Report file lines with a yyyy-MM-dd date, rebased onto [end - days, end]."""
    with_date = cells.withColumn("_d", iso_date(missing_to_null(F.col("Report_Date"))))
    return rebase_dates(with_date, "_d", end, days).drop("_d")


# Reference SQL (DuckDB) of the rebase of ``report_csv`` onto the year before 2025-01-01.
REBASE_REPORT_DATES_SQL = """
WITH d AS (
  SELECT source_file, line_number,
         CASE WHEN regexp_full_match(Report_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(Report_Date AS DATE) END AS d
  FROM report_csv
), b AS (SELECT min(d) AS lo, max(d) AS hi FROM d)
SELECT source_file, line_number, d AS original_date,
       (DATE '2025-01-01' - 365) + CASE WHEN hi = lo THEN 0
           ELSE CAST(floor(CAST(d - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) * CAST(365 AS DOUBLE))
                     AS INTEGER) END AS report_date
FROM d, b WHERE d IS NOT NULL
"""
