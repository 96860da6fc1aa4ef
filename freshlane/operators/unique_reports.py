"""One raw row for each report, however often it was loaded.

Rows are copies of one report if their dates, names (outer spaces aside), weights, percent
and prices agree; null equals null. Only these narrow columns are shuffled to find copies.
Raw records move only if many rows turn out to be copies; otherwise the few copies are
sent to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlane.functions.text import trim_spaces
from freshlane.schemas import BRONZE_COLUMNS, NUMBER_FIELDS, TEXT_FIELDS


def _content() -> list[Column]:
    """What a report says; rows that agree in it are copies."""
    return [F.col("report_date"), *(trim_spaces(F.col(c)).alias(c) for c in TEXT_FIELDS.values()), *map(F.col, NUMBER_FIELDS.values())]


def distinct_reports(bronze: DataFrame) -> DataFrame:
    """What each report says, once, with its lowest id; enough for cleaning, without the raw records."""
    return bronze.groupBy(*_content()).agg(F.min("id").alias("id"))


def report_copies(bronze: DataFrame) -> DataFrame:
    """id, kept_id (lowest id of the report) and copies, for rows of reports that are held more than once."""
    rows = bronze.select("id", F.struct(*_content()).alias("report"))
    repeated = rows.groupBy("report").agg(F.min("id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1")
    return rows.join(repeated, "report").select("id", "kept_id", "copies")


def unique_reports(bronze: DataFrame, copies: DataFrame) -> DataFrame:
    """The row with the lowest id of each report, unchanged, with the number of rows that it stands for."""
    return (
        bronze.join(copies, "id", "left").where("kept_id is null or kept_id = id")
        .select(*BRONZE_COLUMNS, F.coalesce("copies", F.lit(1)).cast("long").alias("copies"))
    )


# Reference SQL (DuckDB) of the reduced raw layer.
_REPORT = ", ".join(["report_date", *(f"trim({c}, ' ')" for c in TEXT_FIELDS.values()), *NUMBER_FIELDS.values()])


def first_of_each_sql(source: str) -> str:
    """Reference SQL (DuckDB) of the row with the lowest id of each report in ``source``."""
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {_REPORT} ORDER BY id) = 1"


UNIQUE_REPORTS_SQL = first_of_each_sql(f"(SELECT *, count(*) OVER (PARTITION BY {_REPORT}) AS copies FROM bronze_reports)")
