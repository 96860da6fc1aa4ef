"""Rebuild all three layers from the report files and the topic alone.

A report counts once, whether it came in a file, on the topic or both, and however often.
The weekly table is replaced last, so readers keep the old one until everything before it
has been written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlane.operators.checks import BASIC, row_violations
from freshlane.operators.gold import threshold_gold
from freshlane.operators.silver import RECOMPUTED, narrow_to_silver, unnarrowed_silver
from freshlane.operators.unique_reports import distinct_reports
from freshlane.sources.csv_reports import bronze_rows, unparsable_cells
from freshlane.sources.layers import append_by_month, append_layer, read_layer, refresh_layer
from freshlane.sources.topic import bronze_from_messages, malformed


@dataclass
class Rebuild:
    published: DataFrame
    raw: int
    accepted: int
    rejected: int


def rebuild_layers(cells: DataFrame, messages: DataFrame, root: str, stamp: Column, database: str | None = None,
                   view: str | None = None) -> Rebuild:
    """Write every layer and its quarantine under the new folder ``root`` and publish the weekly table.

    ``bronze_reports`` keeps all records that could be read. ``silver_reports`` has one row for
    each report that keeps the basic rules; the others go to ``silver_quarantine`` with the names of the
    rules they break. Keys are new and unique, so no key rule can be broken.
    """
    spark = cells.sparkSession
    received = bronze_rows(cells).unionByName(bronze_from_messages(messages))
    raw = append_layer(received.withColumn("id", F.monotonically_increasing_id() + 1), f"{root}/bronze_reports", "bronze")
    unparsable_cells(cells).write.parquet(f"{root}/csv_quarantine")
    malformed(messages).write.parquet(f"{root}/topic_quarantine")

    cleaned = unnarrowed_silver(distinct_reports(read_layer(spark, f"{root}/bronze_reports")), RECOMPUTED)
    cleaned.withColumn("violations", row_violations(cleaned, BASIC)).write.parquet(f"{root}/staging")
    batch = spark.read.parquet(f"{root}/staging")
    broken = F.size("violations") > 0
    rejected = append_layer(batch.where(broken).select("bronze_id", "violations"), f"{root}/silver_quarantine", "quarantine")
    accepted = append_by_month(narrow_to_silver(batch.where(~broken), stamp), f"{root}/silver_reports", "silver")

    # Read from the staged rows: a table without any accepted row has no files to read.
    weekly = threshold_gold(narrow_to_silver(batch.where(~broken), stamp), stamp)
    published, _ = refresh_layer(weekly, root, "gold_metrics", database, view)
    return Rebuild(published, raw, accepted, rejected)


def _rebuild_sql() -> str:
    from freshlane.operators.checks import violations_sql
    from freshlane.operators.gold import weekly_sql
    from freshlane.operators.silver import narrowed_sql, unnarrowed_sql
    from freshlane.operators.unique_reports import first_of_each_sql
    from freshlane.sources.csv_reports import CSV_TO_BRONZE_SQL
    from freshlane.sources.topic import TOPIC_TO_BRONZE_SQL

    accepted = narrowed_sql(f"SELECT * FROM ({unnarrowed_sql(RECOMPUTED, 'u')}) AS c WHERE bronze_id NOT IN (SELECT bronze_id FROM x)")
    return f"""
WITH bronze_reports AS MATERIALIZED (
  SELECT row_number() OVER () AS id, * FROM (({CSV_TO_BRONZE_SQL}) UNION ALL BY NAME ({TOPIC_TO_BRONZE_SQL})) AS r
), u AS MATERIALIZED ({first_of_each_sql("bronze_reports")}), x AS MATERIALIZED ({violations_sql(source="u")})
SELECT * FROM ({weekly_sql(f"({accepted}) AS a")}) AS w
"""


# Reference SQL (DuckDB) of the published weekly table, from ``report_csv`` and ``report_messages``.
REBUILD_SQL = _rebuild_sql()
