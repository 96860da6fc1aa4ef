"""Silver -> gold weekly rollup with threshold risk levels.

One ``groupBy`` on (Monday week, vegetable, district): Spark aggregates
partially on the map side, so a hot vegetable or district never lands
whole in one task.  Means are exact ``sum / count`` in decimals (``avg`` on
decimals rounds early), and the risk and advice bands compare the sum with
``threshold * count`` so the unrounded mean decides them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlane import rules
from freshlane.functions.dates import week_start
from freshlane.functions.numbers import dec, narrow, round_mean
from freshlane.schemas import D5, D8, D22, GOLD_COLUMNS

PAIR = ["vegetable", "top_district"]
GRAIN = ["report_date", "vegetable", "top_district"]


def _mean_above(total: Column, count: Column, threshold) -> Column:
    """Unrounded mean > threshold, tested exactly as total > threshold * count."""
    return (count > 0) & (total > count.cast("decimal(20,0)") * dec(threshold))


def weekly_rollup(silver: DataFrame, share=rules.RECOVERABLE_SHARE) -> DataFrame:
    """Per (week, vegetable, district): totals, rounded means, recoverable shares.

    Keeps the percent sum and count (``_pct_sum``, ``_pct_n``) for the bands.
    """
    grouped = silver.groupBy(
        week_start(F.col("report_date")).alias("report_date"),
        F.col("vegetable"),
        F.col("top_district"),
    ).agg(
        F.sum("production_kg").alias("_prod_sum"),
        F.sum("wasted_kg").alias("_waste_sum"),
        F.sum("total_wastage_cost").alias("_cost_sum"),
        F.sum("wastage_percent").alias("_pct_sum"),
        F.count("wastage_percent").alias("_pct_n"),
        F.sum("farmer_price").alias("_farmer_sum"),
        F.count("farmer_price").alias("_farmer_n"),
        F.sum("market_price").alias("_market_sum"),
        F.count("market_price").alias("_market_n"),
        F.sum("price_gap_market_farmer").alias("_gap_sum"),
        F.count("price_gap_market_farmer").alias("_gap_n"),
        F.count(F.lit(1)).alias("records_aggregated"),
    )
    s = dec(share)
    return grouped.select(
        *GRAIN,
        narrow(F.col("_prod_sum"), D22).alias("total_production_kg"),
        narrow(F.col("_waste_sum"), D22).alias("total_wasted_kg"),
        round_mean(F.col("_pct_sum"), F.col("_pct_n"), D5).alias("avg_wastage_percent"),
        narrow(F.col("_cost_sum"), D22).alias("total_wastage_cost"),
        round_mean(F.col("_farmer_sum"), F.col("_farmer_n"), D8).alias("avg_farmer_price"),
        round_mean(F.col("_market_sum"), F.col("_market_n"), D8).alias("avg_market_price"),
        round_mean(F.col("_gap_sum"), F.col("_gap_n"), D8).alias("avg_price_gap"),
        narrow(F.round(F.col("_waste_sum") * s, 2), D22).alias("utilization_potential_kg"),
        narrow(F.round(F.col("_cost_sum") * s, 2), D22).alias("potential_savings"),
        F.col("records_aggregated"),
        F.col("_pct_sum"),
        F.col("_pct_n"),
    )


def recommendation(total: Column, count: Column, high=rules.HIGH_RISK_PERCENT,
                   medium=rules.MEDIUM_RISK_PERCENT) -> Column:
    """Advice text by the unrounded mean; a null mean reads as low wastage."""
    return (
        F.when(_mean_above(total, count, high), F.lit(rules.RECOMMEND_HIGH))
        .when(_mean_above(total, count, medium), F.lit(rules.RECOMMEND_MEDIUM))
        .otherwise(F.lit(rules.RECOMMEND_LOW))
    )


def threshold_risk(total: Column, count: Column, high=rules.HIGH_RISK_PERCENT,
                   medium=rules.MEDIUM_RISK_PERCENT) -> Column:
    """high above 40, medium above 25, else low, on the unrounded mean."""
    return (
        F.when(_mean_above(total, count, high), F.lit(rules.RISK_HIGH))
        .when(_mean_above(total, count, medium), F.lit(rules.RISK_MEDIUM))
        .otherwise(F.lit(rules.RISK_LOW))
    )


def gold_id() -> Column:
    """Display key of a weekly row: a 64-bit hash of its grain.

    The hash skips nulls, so each key is followed by whether it is null.
    """
    return F.xxhash64(*[part for c in GRAIN for part in (F.col(c), F.col(c).isNull())])


def threshold_gold(silver: DataFrame, calculated_at: Column | None = None,
                   with_keys: bool = True, **bands) -> DataFrame:
    """Weekly gold under the scheduled rules: threshold risk, no forecast.

    ``with_keys=False`` leaves out ``id`` and ``calculated_at``.
    """
    rolled = weekly_rollup(silver)
    stamp = calculated_at if calculated_at is not None else F.localtimestamp()
    values = {
        "id": gold_id(),
        "predicted_wastage_next_week": dec("0.00").cast(D5),
        "wastage_trend": F.lit(rules.TREND_STABLE),
        "risk_level": threshold_risk(F.col("_pct_sum"), F.col("_pct_n"), **bands),
        "recommendation_text": recommendation(F.col("_pct_sum"), F.col("_pct_n"), **bands),
        "calculated_at": stamp.cast("timestamp_ntz"),
    }
    cols = []
    for c in GOLD_COLUMNS:
        if not with_keys and c in ("id", "calculated_at"):
            continue
        cols.append(values[c].alias(c) if c in values else F.col(c))
    return rolled.select(*cols)


def weekly_sql(source: str) -> str:
    """Reference SQL (DuckDB) of the threshold weekly rollup over ``source``.

    Means are computed on integer hundredths and rounded half away from zero.
    """
    return f"""
WITH g AS (
  SELECT CAST(date_trunc('week', report_date) AS DATE) AS report_date, vegetable, top_district,
         sum(production_kg) AS prod, sum(wasted_kg) AS waste, sum(total_wastage_cost) AS cost,
         sum(CAST(wastage_percent * 100 AS BIGINT)) AS pct_i, count(wastage_percent) AS pct_n,
         sum(CAST(farmer_price * 100 AS BIGINT)) AS fp_i, count(farmer_price) AS fp_n,
         sum(CAST(market_price * 100 AS BIGINT)) AS mp_i, count(market_price) AS mp_n,
         sum(CAST(price_gap_market_farmer * 100 AS BIGINT)) AS gap_i,
         count(price_gap_market_farmer) AS gap_n,
         count(*) AS records_aggregated
  FROM {source}
  GROUP BY ALL
)
SELECT report_date, vegetable, top_district,
       CAST(prod AS DECIMAL(22,2)) AS total_production_kg,
       CAST(waste AS DECIMAL(22,2)) AS total_wasted_kg,
       CAST(CASE WHEN pct_n > 0 THEN CAST(sign(pct_i) * ((2 * abs(pct_i) + pct_n) // (2 * pct_n)) AS DECIMAL(38,0)) * 0.01 END
            AS DECIMAL(5,2)) AS avg_wastage_percent,
       CAST(cost AS DECIMAL(22,2)) AS total_wastage_cost,
       CAST(CASE WHEN fp_n > 0 THEN CAST(sign(fp_i) * ((2 * abs(fp_i) + fp_n) // (2 * fp_n)) AS DECIMAL(38,0)) * 0.01 END
            AS DECIMAL(8,2)) AS avg_farmer_price,
       CAST(CASE WHEN mp_n > 0 THEN CAST(sign(mp_i) * ((2 * abs(mp_i) + mp_n) // (2 * mp_n)) AS DECIMAL(38,0)) * 0.01 END
            AS DECIMAL(8,2)) AS avg_market_price,
       CAST(CASE WHEN gap_n > 0 THEN CAST(sign(gap_i) * ((2 * abs(gap_i) + gap_n) // (2 * gap_n)) AS DECIMAL(38,0)) * 0.01 END
            AS DECIMAL(8,2)) AS avg_price_gap,
       CAST(0 AS DECIMAL(5,2)) AS predicted_wastage_next_week,
       'stable' AS wastage_trend,
       CASE WHEN pct_n > 0 AND pct_i > 4000 * pct_n THEN 'high'
            WHEN pct_n > 0 AND pct_i > 2500 * pct_n THEN 'medium' ELSE 'low' END AS risk_level,
       CAST(round(CAST(waste AS DECIMAL(38,2)) * 0.7, 2) AS DECIMAL(22,2)) AS utilization_potential_kg,
       CAST(round(CAST(cost AS DECIMAL(38,2)) * 0.7, 2) AS DECIMAL(22,2)) AS potential_savings,
       CASE WHEN pct_n > 0 AND pct_i > 4000 * pct_n
              THEN 'Immediate action needed: High wastage detected'
            WHEN pct_n > 0 AND pct_i > 2500 * pct_n
              THEN 'Optimization opportunity: Moderate wastage'
            ELSE 'Good performance: Low wastage levels' END AS recommendation_text,
       CAST(records_aggregated AS BIGINT) AS records_aggregated
FROM g
"""


# Reference SQL (DuckDB) of the threshold rebuild from ``silver_reports``.
GOLD_THRESHOLD_SQL = weekly_sql("silver_reports")


def _weekly_from_bronze_sql() -> str:
    from freshlane.operators.silver import SILVER_RECOMPUTED_SQL

    return weekly_sql(f"({SILVER_RECOMPUTED_SQL}) AS cleaned")


# Reference SQL (DuckDB): bronze cleaned by the recomputed rules, rolled up by week.
WEEKLY_RISK_FROM_BRONZE_SQL = _weekly_from_bronze_sql()
