"""Bring the published weekly table up to date without rebuilding all of it.

A week of a pair keeps its published row if it is the only one and no report of the week
was cleaned after it was calculated. Everything else is rolled up again from all of its
reports, so a late report changes its own week alone, however old.

What changed is found on key columns and times. The reports themselves are then read for
changed weeks only, from the first to the last of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlane.functions.dates import week_start
from freshlane.operators.gold import GRAIN, threshold_gold
from freshlane.schemas import GOLD_COLUMNS
from freshlane.sources.layers import number_densely, refresh_layer

KEPT, REBUILT, DROPPED = "kept", "rebuilt", "dropped"


@dataclass
class WeeklyUpdate:
    published: DataFrame
    kept: int
    rebuilt: int
    dropped: int


def _same_week(left: DataFrame, right: DataFrame) -> Column:
    same = [left[c].eqNullSafe(right[c]) for c in GRAIN]
    return same[0] & same[1] & same[2]


def _in_week(silver: DataFrame) -> DataFrame:
    return silver.withColumn("_day", F.col("report_date")).withColumn("report_date", week_start(F.col("report_date")))


def week_changes(silver: DataFrame, published: DataFrame) -> DataFrame:
    """Every week and pair of either table, and whether its row is kept, rebuilt or dropped."""
    reports = _in_week(silver).groupBy(*GRAIN).agg(
        F.max("cleaned_at").alias("newest"), F.bool_and(F.col("cleaned_at").isNotNull()).alias("timed")
    )
    rows = published.groupBy(*GRAIN).agg(F.count("*").alias("rows"), F.max("calculated_at").alias("calculated_at"))
    both = reports.join(rows, _same_week(reports, rows), "full")
    current = F.col("timed") & (F.col("rows") == 1) & (F.col("newest") <= F.col("calculated_at"))
    return both.select(
        *[F.when(F.col("timed").isNotNull(), reports[c]).otherwise(rows[c]).alias(c) for c in GRAIN],
        F.when(F.col("timed").isNull(), DROPPED).when(current, KEPT).otherwise(REBUILT).alias("change"),
    )


def update_weekly(silver: DataFrame, published: DataFrame, root: str, calculated_at: Column,
                  view: str | None = None, database: str | None = None) -> WeeklyUpdate:
    """Publish the updated weekly table under the same name; readers see the old or the new one.

    Rebuilt rows get ids above all published ones. ``published`` may be read through the
    very name that is updated: it goes on pointing at the old version until the new one is
    complete.
    """
    spark = silver.sparkSession
    work = f"{root.rstrip('/')}/weekly-changes"
    week_changes(silver, published).write.parquet(work)
    changes = spark.read.parquet(work)
    counts = {row.change: row["count"] for row in changes.groupBy("change").count().collect()}
    kept = changes.where(F.col("change") == KEPT)
    table = published.join(kept, _same_week(published, kept), "left_semi").select(*GOLD_COLUMNS)
    if counts.get(REBUILT):
        rebuilt = changes.where(F.col("change") == REBUILT)
        first, last, undated = rebuilt.agg(
            F.min("report_date"), F.date_add(F.max("report_date"), 6), F.bool_or(F.col("report_date").isNull())
        ).first()
        near = F.col("report_date").between(first, last) if first else F.lit(False)
        weeks = _in_week(silver.where(near | F.col("report_date").isNull() if undated else near))
        changed = weeks.join(rebuilt, _same_week(weeks, rebuilt), "left_semi").drop("report_date").withColumnRenamed("_day", "report_date")
        next_id = (published.agg(F.max("id")).first()[0] or 0) + 1
        table = table.unionByName(number_densely(threshold_gold(changed, calculated_at), f"{root.rstrip('/')}/rebuilt-weeks", next_id))
    result, _ = refresh_layer(table, root, "gold_metrics", database, view)
    return WeeklyUpdate(result, counts.get(KEPT, 0), counts.get(REBUILT, 0), counts.get(DROPPED, 0))


def _update_sql() -> str:
    from freshlane.operators.gold import GOLD_THRESHOLD_SQL

    same = " AND ".join(f"{{0}}.{c} IS NOT DISTINCT FROM {{1}}.{c}" for c in GRAIN)
    values = ", ".join(c for c in GOLD_COLUMNS if c not in ("id", "calculated_at"))
    return f"""
WITH s AS (
  SELECT CAST(date_trunc('week', report_date) AS DATE) AS report_date, vegetable, top_district,
         max(cleaned_at) AS newest, count(*) = count(cleaned_at) AS timed
  FROM silver_reports GROUP BY ALL
), p AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(GRAIN)}) AS copies FROM gold_metrics),
k AS (SELECT p.* FROM p JOIN s ON {same.format('p', 's')} WHERE copies = 1 AND timed AND newest <= calculated_at)
SELECT {values} FROM k
UNION ALL BY NAME
SELECT {values} FROM ({GOLD_THRESHOLD_SQL}) AS g WHERE NOT EXISTS (SELECT 1 FROM k WHERE {same.format('k', 'g')})
"""


# Reference SQL (DuckDB) of the updated table, without generated ids and times.
WEEKLY_UPDATE_SQL = _update_sql()
