"""Test of the next-week forecast against what then happened.

A week's forecast may use only the rows that were dated up to its Sunday. The last two of
them are the week's own last two, or its only one and the last one of the pair's week
before. So two rows a week are enough, and what a pair sends to one task grows with
its number of weeks, not of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlane.functions.dates import week_start
from freshlane.operators.forecast import forecast_value, trend_of
from freshlane.operators.gold import GRAIN, PAIR, weekly_rollup
from freshlane.schemas import D5


def weekly_last_two(silver: DataFrame) -> DataFrame:
    """Per week and pair: the last wastage percent, the one before, and whether there is one."""
    newest_first = Window.partitionBy(*GRAIN).orderBy(
        F.col("day").desc(), F.col("bronze_id").desc_nulls_last(), F.col("id").desc_nulls_last()
    )
    top = silver.select(
        week_start(F.col("report_date")).alias("report_date"), *PAIR, F.col("report_date").alias("day"),
        "bronze_id", "id", "wastage_percent",
    ).withColumn("place", F.row_number().over(newest_first)).where("place <= 2")
    return top.groupBy(*GRAIN).agg(
        F.max(F.when(F.col("place") == 1, F.col("wastage_percent"))).alias("last"),
        F.max(F.when(F.col("place") == 2, F.col("wastage_percent"))).alias("previous"),
        F.count("*").alias("rows"),
    )


def forecast_backtest(silver: DataFrame) -> DataFrame:
    """Forecast made at the end of each week, the percent of the week after, and the error.

    Weeks in which a pair has fewer than two rows so far give no row; rows without a date
    are left out. A forecast is null if its week has no percent, the actual value if the
    pair has none in the following week.
    """
    dated = silver.where(F.col("report_date").isNotNull())
    means = weekly_rollup(dated).select(*GRAIN, "avg_wastage_percent")
    last = weekly_last_two(dated)
    same = [means[c].eqNullSafe(last[c]) for c in GRAIN]
    weeks = means.join(last, same).select(*[means[c] for c in GRAIN], "avg_wastage_percent", "last", "previous", "rows")
    order = Window.partitionBy(*PAIR).orderBy("report_date")
    follows = F.lead("report_date").over(order) == F.date_add("report_date", 7)
    judged = weeks.select(
        *GRAIN, "avg_wastage_percent", "last",
        F.when(F.col("rows") == 2, F.col("previous")).otherwise(F.lag("last").over(order)).alias("previous"),
        F.when(F.col("rows") == 2, 2).otherwise(1 + F.count("*").over(order.rowsBetween(Window.unboundedPreceding, -1))).alias("rows"),
        F.when(follows, F.lead("avg_wastage_percent").over(order)).alias("actual_percent"),
    ).where("rows >= 2")
    trend = trend_of(F.col("last"), F.col("previous"), F.col("rows"))
    return judged.select(
        *GRAIN, trend.alias("wastage_trend"),
        forecast_value(F.col("avg_wastage_percent").cast("double"), trend).alias("predicted_percent"),
        F.col("actual_percent").cast(D5).alias("actual_percent"),
    ).withColumn("error", (F.col("predicted_percent") - F.col("actual_percent")).cast("decimal(6,2)"))


def _backtest_sql() -> str:
    from freshlane.operators.gold import GOLD_THRESHOLD_SQL

    return f"""
WITH g AS MATERIALIZED ({GOLD_THRESHOLD_SQL}),
h AS (
  SELECT g.report_date, g.vegetable, g.top_district, g.avg_wastage_percent AS x,
         list(s.wastage_percent ORDER BY s.report_date DESC, s.bronze_id DESC NULLS LAST, s.id DESC NULLS LAST) AS p
  FROM g JOIN silver_reports s
    ON s.vegetable IS NOT DISTINCT FROM g.vegetable AND s.top_district IS NOT DISTINCT FROM g.top_district
   AND s.report_date <= g.report_date + 6
  GROUP BY ALL
), t AS (
  SELECT *, CAST(x AS DOUBLE) AS d,
         CASE WHEN CAST(p[1] AS DOUBLE) > CAST(p[2] AS DOUBLE) * CAST(1.1 AS DOUBLE) THEN 'increasing'
              WHEN CAST(p[1] AS DOUBLE) < CAST(p[2] AS DOUBLE) * CAST(0.9 AS DOUBLE) THEN 'decreasing'
              ELSE 'stable' END AS wastage_trend
  FROM h WHERE len(p) >= 2
), f AS (
  SELECT t.*, CAST(CAST(CASE wastage_trend WHEN 'increasing' THEN least(d * CAST(1.05 AS DOUBLE), CAST(100 AS DOUBLE))
                WHEN 'decreasing' THEN greatest(d * CAST(0.95 AS DOUBLE), CAST(0 AS DOUBLE)) ELSE d END
              AS VARCHAR) AS DECIMAL(5,2)) AS predicted_percent
  FROM t
)
SELECT f.report_date, f.vegetable, f.top_district, f.wastage_trend, f.predicted_percent,
       n.avg_wastage_percent AS actual_percent,
       CAST(f.predicted_percent - n.avg_wastage_percent AS DECIMAL(6,2)) AS error
FROM f LEFT JOIN g n
  ON n.vegetable IS NOT DISTINCT FROM f.vegetable AND n.top_district IS NOT DISTINCT FROM f.top_district
 AND n.report_date = f.report_date + 7
"""


# Reference SQL (DuckDB): every week's history gathered anew from all earlier rows.
FORECAST_BACKTEST_SQL = _backtest_sql()
