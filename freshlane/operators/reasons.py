"""Why produce is wasted, from the reasons that report files state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.functions.numbers import strict_decimal
from freshlane.functions.text import missing_to_null, trim_spaces
from freshlane.sources.csv_reports import REPORT_HEADER, line_key


def wastage_reasons(cells: DataFrame) -> DataFrame:
    """Per vegetable and stated reason: the reports that name it and the kilograms they wasted.

    Lines that agree in every cell are one report, so files sent again and repeated lines
    change nothing. A report counts in full for each of its reasons, once. Reasons are
    separated by semicolons. A missing vegetable is a group of its own; weights that are
    missing or unparsable are skipped.
    """
    named = F.transform(F.split(missing_to_null(F.col("Wastage_Reasons")), ";"), trim_spaces)
    reports = cells.select(
        line_key(cells).alias("line"), trim_spaces(missing_to_null(F.col("Vegetable"))).alias("vegetable"),
        F.array_distinct(F.filter(named, lambda reason: reason != "")).alias("reasons"),
        strict_decimal(missing_to_null(F.col("Wasted_KG"))).alias("wasted"),
    ).where(F.size("reasons") > 0).dropDuplicates(["line"])
    return reports.select("vegetable", F.explode("reasons").alias("reason"), "wasted").groupBy("vegetable", "reason").agg(
        F.count("*").alias("reports"), F.sum("wasted").cast("decimal(28,6)").alias("wasted_kg")
    )


def _reasons_sql() -> str:
    from freshlane.sources.csv_reports import _number, _present

    return f"""
WITH l AS (SELECT DISTINCT {', '.join(REPORT_HEADER)} FROM report_csv),
r AS (
  SELECT CASE WHEN {_present('Vegetable')} THEN trim(Vegetable, ' ') END AS vegetable,
         CASE WHEN {_present('Wasted_KG')} THEN {_number('Wasted_KG')} END AS wasted,
         unnest(list_distinct([trim(x, ' ') FOR x IN string_split(Wastage_Reasons, ';') IF trim(x, ' ') <> ''])) AS reason
  FROM l WHERE {_present('Wastage_Reasons')}
)
SELECT vegetable, reason, count(*) AS reports, CAST(sum(wasted) AS DECIMAL(28,6)) AS wasted_kg
FROM r GROUP BY vegetable, reason
"""


# Reference SQL (DuckDB) of the report over ``report_csv``.
WASTAGE_REASONS_SQL = _reasons_sql()
