"""Pair trends and the rule-based next-week forecast.

A pair's trend compares its last two silver rows over all history.  The
last two rows come from ``row_number() <= 2`` over the pair, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle: each map task
sends at most two rows per pair, so a pair holding a third of all rows does
not become one giant sort.  Row counts come from a separate partial
aggregate; both results are one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlane import rules
from freshlane.operators.gold import PAIR, gold_id, recommendation, weekly_rollup
from freshlane.schemas import D5, GOLD_COLUMNS


def _pair_match(left: DataFrame, right: DataFrame) -> Column:
    return (left["vegetable"].eqNullSafe(right["vegetable"])
            & left["top_district"].eqNullSafe(right["top_district"]))


def trend_of(last: Column, previous: Column, rows: Column,
             up=rules.TREND_UP_FACTOR, down=rules.TREND_DOWN_FACTOR) -> Column:
    """increasing / decreasing / stable from the last two values, in doubles."""
    last_d, prev_d = last.cast("double"), previous.cast("double")
    return (
        F.when(rows < 2, F.lit(rules.TREND_STABLE))
        .when(last_d > prev_d * F.lit(up), F.lit(rules.TREND_UP))
        .when(last_d < prev_d * F.lit(down), F.lit(rules.TREND_DOWN))
        .otherwise(F.lit(rules.TREND_STABLE))
    )


def last_two(silver: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per pair: row count, last date and the last two wastage percents.

    History is ordered by report_date, then bronze_id, then id, nulls first.
    ``counts`` (pair, rows) may be passed when already known, to save an
    aggregation over the silver rows.
    """
    newest_first = Window.partitionBy(*PAIR).orderBy(
        F.col("report_date").desc_nulls_last(),
        F.col("bronze_id").desc_nulls_last(),
        F.col("id").desc_nulls_last(),
    )
    top = (
        silver.select(*PAIR, "report_date", "bronze_id", "id", "wastage_percent")
        .withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= 2)
        .groupBy(*PAIR)
        .agg(
            F.max(F.when(F.col("_rn") == 1, F.col("report_date"))).alias("last_date"),
            F.max(F.when(F.col("_rn") == 1, F.col("wastage_percent"))).alias("last_percent"),
            F.max(F.when(F.col("_rn") == 2, F.col("wastage_percent"))).alias("previous_percent"),
        )
    )
    if counts is None:
        counts = silver.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows"))
    joined = counts.join(top, _pair_match(counts, top), "inner")
    return joined.select(
        counts["vegetable"], counts["top_district"], F.col("rows"),
        F.col("last_date"), F.col("last_percent"), F.col("previous_percent"),
    )


def pair_trends(silver: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """:func:`last_two` plus the pair's trend."""
    lt = last_two(silver, counts)
    return lt.withColumn(
        "trend", trend_of(F.col("last_percent"), F.col("previous_percent"), F.col("rows"))
    )


def forecast_value(x: Column, trend: Column, up=rules.FORECAST_UP_FACTOR,
                   down=rules.FORECAST_DOWN_FACTOR, cap=rules.FORECAST_CAP) -> Column:
    """Next-week percent from the rounded weekly mean ``x`` (a double).

    The double is stored through its decimal text, rounded half away from
    zero to 2 places.  A null mean gives a null forecast.
    """
    value = (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(trend == rules.TREND_UP, F.least(x * F.lit(up), F.lit(cap)))
        .when(trend == rules.TREND_DOWN, F.greatest(x * F.lit(down), F.lit(0.0)))
        .otherwise(x)
    )
    return value.cast("string").try_cast(D5)


def trend_risk(x: Column, trend: Column, high=float(rules.HIGH_RISK_PERCENT),
               medium=float(rules.MEDIUM_RISK_PERCENT)) -> Column:
    """high above 40; medium above 25 only while increasing; else low."""
    return (
        F.when(x > F.lit(high), F.lit(rules.RISK_HIGH))
        .when((x > F.lit(medium)) & (trend == rules.TREND_UP), F.lit(rules.RISK_MEDIUM))
        .otherwise(F.lit(rules.RISK_LOW))
    )


def predictions(x: Column, trend: Column, rows: Column) -> dict[str, Column]:
    """Forecast, trend and risk for a weekly row of a pair with ``rows`` history."""
    enough = rows >= 2
    return {
        "predicted_wastage_next_week": F.when(enough, forecast_value(x, trend))
        .otherwise(F.lit("0.00").cast(D5)),
        "wastage_trend": F.when(enough, trend).otherwise(F.lit(rules.TREND_STABLE)),
        "risk_level": F.when(enough, trend_risk(x, trend)).otherwise(F.lit(rules.RISK_LOW)),
    }


def forecast_gold(silver: DataFrame, calculated_at: Column | None = None) -> DataFrame:
    """Weekly gold under the hand-run rules: latest pair trend, forecast, trend risk.

    Every week of a pair gets the pair's latest trend.
    """
    rolled = weekly_rollup(silver)
    # A pair's row count is the sum of its weekly counts (rows without a
    # date form a week of their own), so silver is not counted twice.
    counts = rolled.groupBy(*PAIR).agg(F.sum("records_aggregated").alias("rows"))
    trends = pair_trends(silver, counts).select(
        F.col("vegetable").alias("_veg"), F.col("top_district").alias("_district"),
        "rows", "trend",
    )
    joined = rolled.join(
        trends,
        rolled["vegetable"].eqNullSafe(trends["_veg"])
        & rolled["top_district"].eqNullSafe(trends["_district"]),
        "left",
    )
    x = F.col("avg_wastage_percent").cast("double")
    preds = predictions(x, F.col("trend"), F.coalesce(F.col("rows"), F.lit(0)))
    stamp = calculated_at if calculated_at is not None else F.localtimestamp()
    values = {
        "id": gold_id(),
        **preds,
        "recommendation_text": recommendation(F.col("_pct_sum"), F.col("_pct_n")),
        "calculated_at": stamp.cast("timestamp_ntz"),
    }
    return joined.select(*[(values[c] if c in values else F.col(c)).alias(c) for c in GOLD_COLUMNS])


def apply_predictions(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Update trend, forecast and risk of published weekly rows by pair.

    Rows of pairs with at least two silver rows are recomputed from their
    stored ``avg_wastage_percent``; all other rows keep their stored values.
    Adds ``_updated`` (true for recomputed rows) for counting.
    """
    trends = pair_trends(silver).where(F.col("rows") >= 2).select(
        F.col("vegetable").alias("_veg"), F.col("top_district").alias("_district"),
        F.col("trend").alias("_trend"),
    )
    joined = gold.join(
        trends,
        gold["vegetable"].eqNullSafe(trends["_veg"])
        & gold["top_district"].eqNullSafe(trends["_district"]),
        "left",
    )
    matched = F.col("_trend").isNotNull()
    x = F.col("avg_wastage_percent").cast("double")
    new = {
        "predicted_wastage_next_week": forecast_value(x, F.col("_trend")),
        "wastage_trend": F.col("_trend"),
        "risk_level": trend_risk(x, F.col("_trend")),
    }
    cols = [
        (F.when(matched, new[c]).otherwise(F.col(c)) if c in new else F.col(c)).alias(c)
        for c in GOLD_COLUMNS
    ]
    return joined.select(*cols, matched.alias("_updated"))


# Reference SQL (DuckDB) of the pair history summary over ``silver_reports``.
PAIR_LAST_TWO_TREND_SQL = """
WITH r AS (
  SELECT vegetable, top_district, report_date, wastage_percent,
         row_number() OVER (PARTITION BY vegetable, top_district
                            ORDER BY report_date DESC NULLS LAST, bronze_id DESC NULLS LAST,
                                     id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY vegetable, top_district) AS n
  FROM silver_reports
), p AS (
  SELECT vegetable, top_district, CAST(max(n) AS BIGINT) AS rows,
         max(CASE WHEN rn = 1 THEN report_date END) AS last_date,
         max(CASE WHEN rn = 1 THEN wastage_percent END) AS last_percent,
         max(CASE WHEN rn = 2 THEN wastage_percent END) AS previous_percent
  FROM r GROUP BY vegetable, top_district
)
SELECT *,
       CASE WHEN rows < 2 THEN 'stable'
            WHEN CAST(last_percent AS DOUBLE) > CAST(previous_percent AS DOUBLE) * CAST(1.1 AS DOUBLE)
              THEN 'increasing'
            WHEN CAST(last_percent AS DOUBLE) < CAST(previous_percent AS DOUBLE) * CAST(0.9 AS DOUBLE)
              THEN 'decreasing'
            ELSE 'stable' END AS trend
FROM p
"""


def _forecast_sql() -> str:
    from freshlane.operators.gold import GOLD_THRESHOLD_SQL

    return f"""
WITH g AS ({GOLD_THRESHOLD_SQL}),
t AS ({PAIR_LAST_TWO_TREND_SQL}),
j AS (
  SELECT g.*, t.rows AS pair_rows, t.trend AS pair_trend,
         CAST(g.avg_wastage_percent AS DOUBLE) AS x
  FROM g LEFT JOIN t
    ON g.vegetable IS NOT DISTINCT FROM t.vegetable
   AND g.top_district IS NOT DISTINCT FROM t.top_district
)
SELECT report_date, vegetable, top_district, total_production_kg, total_wasted_kg,
       avg_wastage_percent, total_wastage_cost, avg_farmer_price, avg_market_price, avg_price_gap,
       CASE WHEN coalesce(pair_rows, 0) < 2 THEN CAST(0 AS DECIMAL(5,2))
            WHEN x IS NULL THEN NULL
            WHEN pair_trend = 'increasing'
              THEN CAST(CAST(least(x * CAST(1.05 AS DOUBLE), CAST(100 AS DOUBLE)) AS VARCHAR) AS DECIMAL(5,2))
            WHEN pair_trend = 'decreasing'
              THEN CAST(CAST(greatest(x * CAST(0.95 AS DOUBLE), CAST(0 AS DOUBLE)) AS VARCHAR) AS DECIMAL(5,2))
            ELSE CAST(CAST(x AS VARCHAR) AS DECIMAL(5,2)) END AS predicted_wastage_next_week,
       CASE WHEN coalesce(pair_rows, 0) < 2 THEN 'stable' ELSE pair_trend END AS wastage_trend,
       CASE WHEN coalesce(pair_rows, 0) < 2 THEN 'low'
            WHEN x > 40 THEN 'high'
            WHEN x > 25 AND pair_trend = 'increasing' THEN 'medium' ELSE 'low' END AS risk_level,
       utilization_potential_kg, potential_savings, recommendation_text, records_aggregated
FROM j
"""


# Reference SQL (DuckDB) of the forecast rebuild from ``silver_reports``.
GOLD_FORECAST_SQL = _forecast_sql()

# Reference SQL (DuckDB) of the by-key update of the published ``gold_metrics``.
FORECAST_UPDATE_SQL = f"""
WITH t AS ({PAIR_LAST_TWO_TREND_SQL}),
j AS (
  SELECT g.*, t.trend AS pair_trend, CAST(g.avg_wastage_percent AS DOUBLE) AS x
  FROM gold_metrics g LEFT JOIN (SELECT * FROM t WHERE rows >= 2) t
    ON g.vegetable IS NOT DISTINCT FROM t.vegetable
   AND g.top_district IS NOT DISTINCT FROM t.top_district
)
SELECT id, report_date, vegetable, top_district, total_production_kg, total_wasted_kg,
       avg_wastage_percent, total_wastage_cost, avg_farmer_price, avg_market_price, avg_price_gap,
       CASE WHEN pair_trend IS NULL THEN predicted_wastage_next_week
            WHEN x IS NULL THEN NULL
            WHEN pair_trend = 'increasing'
              THEN CAST(CAST(least(x * CAST(1.05 AS DOUBLE), CAST(100 AS DOUBLE)) AS VARCHAR) AS DECIMAL(5,2))
            WHEN pair_trend = 'decreasing'
              THEN CAST(CAST(greatest(x * CAST(0.95 AS DOUBLE), CAST(0 AS DOUBLE)) AS VARCHAR) AS DECIMAL(5,2))
            ELSE CAST(CAST(x AS VARCHAR) AS DECIMAL(5,2)) END AS predicted_wastage_next_week,
       coalesce(pair_trend, wastage_trend) AS wastage_trend,
       CASE WHEN pair_trend IS NULL THEN risk_level
            WHEN x > 40 THEN 'high'
            WHEN x > 25 AND pair_trend = 'increasing' THEN 'medium' ELSE 'low' END AS risk_level,
       utilization_potential_kg, potential_savings, recommendation_text, calculated_at,
       records_aggregated
FROM j
"""
