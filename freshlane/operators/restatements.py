"""How final weekly figures are: what reports changed that arrived after their week had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.functions.dates import week_start
from freshlane.functions.numbers import narrow
from freshlane.operators.gold import GRAIN, threshold_risk
from freshlane.operators.silver import RECOMPUTED, silver_from_bronze
from freshlane.schemas import D22


def weekly_restatements(bronze: DataFrame) -> DataFrame:
    """Per week, vegetable and district with late reports: waste and risk at the close of the week and now.

    A week closes at midnight (UTC) on the Monday after it. Reports loaded before count as
    known at the close; later ones, and those without a load time, are late. Waste and risk
    at the close are null where nothing was known. Rows without a date belong to no week.
    """
    # The load time is carried through the cleaning as the row's key.
    cleaned = silver_from_bronze(bronze.withColumn("id", F.col("ingested_at_utc")), RECOMPUTED)
    monday, loaded = week_start(F.col("report_date")), F.col("bronze_id")
    known = F.coalesce(loaded < F.date_add(monday, 7).cast("timestamp"), F.lit(False))
    rows = cleaned.where("report_date is not null").select(
        monday.alias("report_date"), "vegetable", "top_district", "wasted_kg", "wastage_percent",
        loaded.alias("loaded"), known.alias("known"),
    )
    percent, known_percent = F.col("wastage_percent"), F.when(F.col("known"), F.col("wastage_percent"))
    groups = rows.groupBy(*GRAIN).agg(
        F.count_if("known").alias("known_records"), F.count_if(~F.col("known")).alias("late_records"),
        F.sum(F.when(F.col("known"), F.col("wasted_kg"))).alias("waste_then"), F.sum("wasted_kg").alias("waste_now"),
        threshold_risk(F.sum(known_percent), F.count(known_percent)).alias("risk_then"),
        threshold_risk(F.sum(percent), F.count(percent)).alias("risk_now"),
        F.max("loaded").alias("last_arrival"),
    )
    return groups.where("late_records > 0").select(
        *GRAIN, "known_records", "late_records",
        narrow(F.col("waste_then"), D22).alias("wasted_kg_at_close"), narrow(F.col("waste_now"), D22).alias("wasted_kg_now"),
        F.when(F.col("known_records") > 0, F.col("risk_then")).alias("risk_at_close"), "risk_now", "last_arrival",
    )


def _restatements_sql() -> str:
    from freshlane.operators.gold import weekly_sql
    from freshlane.operators.silver import SILVER_RECOMPUTED_SQL

    same = " AND ".join(f"k.{c} IS NOT DISTINCT FROM a.{c}" for c in GRAIN)
    return f"""
WITH s AS MATERIALIZED (
  SELECT c.*, b.ingested_at_utc AS loaded,
         coalesce(b.ingested_at_utc < CAST(date_trunc('week', c.report_date) + INTERVAL 7 DAY AS TIMESTAMPTZ), false) AS known
  FROM ({SILVER_RECOMPUTED_SQL}) AS c JOIN bronze_reports AS b ON b.id = c.bronze_id WHERE c.report_date IS NOT NULL
), a AS ({weekly_sql("s")}), k AS ({weekly_sql("(SELECT * FROM s WHERE known) AS s")}),
l AS (SELECT CAST(date_trunc('week', report_date) AS DATE) AS report_date, vegetable, top_district, max(loaded) AS last_arrival
      FROM s GROUP BY ALL)
SELECT a.report_date, a.vegetable, a.top_district, coalesce(k.records_aggregated, 0) AS known_records,
       a.records_aggregated - coalesce(k.records_aggregated, 0) AS late_records, k.total_wasted_kg AS wasted_kg_at_close,
       a.total_wasted_kg AS wasted_kg_now, k.risk_level AS risk_at_close, a.risk_level AS risk_now, last_arrival
FROM a LEFT JOIN k ON {same} JOIN l ON {same.replace("k.", "l.")}
WHERE a.records_aggregated > coalesce(k.records_aggregated, 0)
"""


# Reference SQL (DuckDB) of the report over ``bronze_reports``.
WEEKLY_RESTATEMENTS_SQL = _restatements_sql()
