"""Quality reports, dashboard queries and monitoring KPIs over the layers.

Each report is one aggregation (partial on the map side, then a final
merge of a few rows), so only its small result ever reaches the driver.
Means are exact ``sum / count`` in decimals, rounded half away from zero.
Descending orders put nulls first, as the warehouse did, and break ties on
the group key so that results are deterministic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlane import rules
from freshlane.functions.dates import week_start
from freshlane.functions.numbers import exact_mean, round_mean
from freshlane.schemas import D5, D8, D22

LAYERS = ("bronze", "silver", "gold")


def _percent_present(col: str) -> Column:
    present = F.count(F.col(col)).cast("decimal(20,0)") * F.lit(100)
    return F.round(F.try_divide(present, F.count(F.lit(1)).cast("decimal(20,0)")), 2).try_cast(D5)


def layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Row count of each layer, duplicates included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        for name, df in zip(LAYERS, (bronze, silver, gold))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def layers_populated(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Layer counts with ``ok``: bronze and silver must hold rows; gold may be empty."""
    counts = layer_counts(bronze, silver, gold)
    return counts.withColumn(
        "ok", F.when(F.col("layer") == "gold", F.lit(True)).otherwise(F.col("row_count") > 0)
    )


def distinct_counts(bronze: DataFrame) -> DataFrame:
    """Exact distinct non-null vegetables and districts, text compared as stored."""
    return bronze.agg(
        F.count_distinct("vegetable").alias("vegetables"),
        F.count_distinct("top_district").alias("districts"),
    )


def date_span(bronze: DataFrame) -> DataFrame:
    """Earliest and latest report date and the days between them."""
    agg = bronze.agg(F.min("report_date").alias("min_date"), F.max("report_date").alias("max_date"))
    return agg.withColumn("days", F.datediff("max_date", "min_date").cast("int"))


def mean_wastage(bronze: DataFrame) -> DataFrame:
    """Unweighted mean reported wastage percent, two places."""
    return bronze.agg(
        round_mean(F.sum("wastage_percent"), F.count("wastage_percent"), D8).alias("avg_wastage")
    )


def completeness(bronze: DataFrame) -> DataFrame:
    """Percent of rows with vegetable, wastage percent and market price present."""
    return bronze.agg(
        _percent_present("vegetable").alias("vegetable_complete"),
        _percent_present("wastage_percent").alias("wastage_complete"),
        _percent_present("market_price").alias("price_complete"),
    )


def load_verification(bronze: DataFrame, expected: int = rules.EXPECTED_LOAD_ROWS) -> DataFrame:
    """Row count against ``expected``, distinct counts and mean wastage of a load."""
    agg = bronze.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("vegetable").alias("unique_vegetables"),
        F.count_distinct("top_district").alias("unique_districts"),
        round_mean(F.sum("wastage_percent"), F.count("wastage_percent"), D8).alias("avg_wastage"),
    )
    return agg.withColumn("matches_expected", F.col("total_records") == F.lit(expected).cast("long"))


def quality_report(bronze: DataFrame) -> DataFrame:
    """One-pass profile: rows, distinct counts, date range, mean wastage, completeness."""
    return bronze.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("vegetable").alias("unique_vegetables"),
        F.count_distinct("top_district").alias("unique_districts"),
        F.min("report_date").alias("min_date"),
        F.max("report_date").alias("max_date"),
        round_mean(F.sum("wastage_percent"), F.count("wastage_percent"), D8).alias("avg_wastage"),
        _percent_present("vegetable").alias("vegetable_complete"),
        _percent_present("wastage_percent").alias("wastage_complete"),
        _percent_present("market_price").alias("price_complete"),
    )


def item_profile(bronze: DataFrame) -> DataFrame:
    """Per vegetable as stored (null is a group): rows, mean wastage and market price."""
    return (
        bronze.groupBy("vegetable")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            round_mean(F.sum("wastage_percent"), F.count("wastage_percent"), D8).alias("avg_wastage"),
            round_mean(F.sum("market_price"), F.count("market_price"), D8).alias("avg_price"),
        )
        .orderBy(F.col("record_count").desc(), F.col("vegetable").asc_nulls_first())
    )


def item_counts(bronze: DataFrame) -> DataFrame:
    """Rows per non-null vegetable, most frequent first."""
    return (
        bronze.where(F.col("vegetable").isNotNull())
        .groupBy("vegetable")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col("record_count").desc(), F.col("vegetable").asc())
    )


def item_shares(bronze: DataFrame) -> DataFrame:
    """Each vegetable's share of all rows that have a vegetable.

    The total is a one-row aggregate joined to every group, so no
    unpartitioned window is needed.
    """
    counts = (
        bronze.where(F.col("vegetable").isNotNull())
        .groupBy("vegetable")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    total = counts.agg(F.sum("record_count").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "vegetable", "record_count",
        (F.col("record_count").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def daily_volume(bronze: DataFrame) -> DataFrame:
    """Rows per non-null report date; missing days are not filled."""
    return (
        bronze.where(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy("report_date")
    )


def distinct_items(bronze: DataFrame) -> DataFrame:
    """Distinct non-null vegetables as stored, in code point order."""
    return (
        bronze.select("vegetable").where(F.col("vegetable").isNotNull())
        .distinct().orderBy("vegetable")
    )


def preview(df: DataFrame, n: int = 15, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest key, ordered by it.

    Two steps keep a wide table from being read whole: a top-``n`` over the
    key column alone, then a fetch of those keys, whose ``IN`` filter reaches
    the Parquet scan and skips row groups by their min/max statistics.  Only
    the ``n`` keys (a fixed, small number) pass through the driver.
    """
    keys = [r[0] for r in df.select(key).where(F.col(key).isNotNull())
            .orderBy(F.col(key)).limit(n).collect()]
    if len(keys) < n:
        # Fewer non-null keys than asked for: null keys follow, in any order.
        return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
    return df.where(F.col(key).isin(keys)).orderBy(F.col(key)).limit(n)


def filter_item(df: DataFrame, item: str = "All",
                candidates=("vegetable", "Vegetable", "item_name", "product")) -> DataFrame:
    """Rows whose item column equals ``item`` exactly; ``All`` keeps every row."""
    if item == "All":
        return df
    for name in candidates:
        if name in df.columns:
            return df.where(F.col(name) == F.lit(item))
    return df


def filter_dates(df: DataFrame, start: date | str, end: date | str,
                 column: str = "report_date") -> DataFrame:
    """Rows whose date lies in [start, end], both inclusive."""
    lo = F.lit(str(start)).cast("date")
    hi = F.lit(str(end)).cast("date")
    picked = df.where(F.col(column).between(lo, hi))
    if column == "report_date" and "report_month" in df.columns:
        # Month-partitioned table: the same range on the folder column prunes folders.
        picked = picked.where(F.col("report_month").between(
            F.date_format(lo, "yyyy-MM"), F.date_format(hi, "yyyy-MM")))
    return picked


def filtered_view(silver: DataFrame, item: str = "Tomato", start="2024-01-01",
                  end="2024-03-31") -> DataFrame:
    """Cleaned rows for one vegetable within a date range, columns unchanged."""
    return filter_dates(filter_item(silver, item), start, end)


def top_districts(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Districts with the most wasted kilograms, with row count and mean percent."""
    return (
        bronze.groupBy("top_district")
        .agg(
            F.round(F.sum("wasted_kg"), 2).try_cast(D22).alias("total_wasted_kg"),
            F.count(F.lit(1)).alias("record_count"),
            round_mean(F.sum("wastage_percent"), F.count("wastage_percent"), D8).alias("avg_wastage"),
        )
        .orderBy(F.col("total_wasted_kg").desc_nulls_first(), F.col("top_district").asc_nulls_first())
        .limit(k)
    )


def silver_stats(silver: DataFrame) -> DataFrame:
    """Total, complete and high-wastage rows and the mean quality score."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_silver"),
        F.count_if(F.coalesce(F.col("is_data_complete"), F.lit(False))).alias("complete_records"),
        F.count_if(F.coalesce(F.col("is_high_wastage"), F.lit(False))).alias("high_wastage_records"),
        exact_mean(F.sum("data_quality_score").cast("decimal(20,0)"),
                   F.count("data_quality_score")).cast("double").alias("avg_quality_score"),
    )


def wastage_sanity(silver: DataFrame) -> DataFrame:
    """Every non-null percent and the mean of positive ones must lie in [0, 100]."""
    pct = F.col("wastage_percent")
    agg = silver.agg(
        F.count(pct).alias("checked"),
        F.count_if((pct < 0) | (pct > 100)).alias("out_of_range"),
        exact_mean(F.sum(F.when(pct > 0, pct)), F.count(F.when(pct > 0, pct)))
        .cast("double").alias("positive_mean"),
    )
    mean = F.col("positive_mean")
    return agg.withColumn(
        "passed",
        (F.col("out_of_range") == 0) & (mean.isNull() | mean.between(0.0, 100.0)),
    )


def wastage_kpis(silver: DataFrame) -> DataFrame:
    """Mean and max percent and total cost over rows with positive wastage.

    With no such row (or a zero mean) the mean and cost are 0 and the max null.
    """
    positive = silver.where(F.col("wastage_percent") > 0)
    agg = positive.agg(
        exact_mean(F.sum("wastage_percent"), F.count("wastage_percent"))
        .cast("double").alias("_mean"),
        F.max("wastage_percent").alias("_max"),
        F.sum("total_wastage_cost").alias("_cost"),
    )
    return _kpi_row(agg)


def _kpi_row(agg: DataFrame, *others: str) -> DataFrame:
    """The business KPIs from one row of mean, maximum and cost over positive wastage, with its ``others``."""
    has_mean = F.coalesce(F.col("_mean"), F.lit(0.0)) != 0.0
    return agg.select(
        F.when(has_mean, F.col("_mean")).otherwise(F.lit(0.0)).alias("avg_wastage_percent"),
        F.when(has_mean, F.col("_max")).cast(D5).alias("max_wastage_percent"),
        F.when(has_mean, F.coalesce(F.col("_cost"), F.lit(0).cast(D22)))
        .otherwise(F.lit(0).cast(D22)).try_cast(D22).alias("total_wastage_cost"),
        *others,
    )


def top_items(silver: DataFrame, k: int = 3) -> DataFrame:
    """Vegetables with the highest mean cleaned percent (zeros included)."""
    means = silver.groupBy("vegetable").agg(
        exact_mean(F.sum("wastage_percent"), F.count("wastage_percent")).cast("double").alias("avg_wastage"))
    return _highest(means, k)


def _highest(means: DataFrame, k: int) -> DataFrame:
    return means.orderBy(F.col("avg_wastage").desc_nulls_first(), F.col("vegetable").asc_nulls_first()).limit(k)


def gold_stats(gold: DataFrame) -> DataFrame:
    """Rows, mean of weekly means, and high- and medium-risk row counts."""
    return gold.agg(
        F.count(F.lit(1)).alias("total_metrics"),
        round_mean(F.sum("avg_wastage_percent"), F.count("avg_wastage_percent"), D5)
        .alias("avg_wastage"),
        F.count_if(F.col("risk_level") == rules.RISK_HIGH).alias("high_risk_records"),
        F.count_if(F.col("risk_level") == rules.RISK_MEDIUM).alias("medium_risk_records"),
    )


KPI_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def kpi_snapshot(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """All monitoring gauges as (metric, label, value) rows, built afresh.

    The cleaned layer's values are read once, into sums per vegetable, and those are
    combined into one row that holds all of its gauges.
    """
    pct = F.col("wastage_percent")
    positive = F.when(pct > 0, pct)
    items = silver.groupBy("vegetable").agg(
        exact_mean(F.sum(pct), F.count(pct)).cast("double").alias("avg_wastage"),
        F.sum(positive).alias("positive"), F.count(positive).alias("positive_rows"),
        F.max(positive).alias("highest"), F.sum(F.when(pct > 0, F.col("total_wastage_cost"))).alias("cost"),
    )
    # Highest mean first; vegetables without a mean come before all others.
    order = F.struct(F.col("avg_wastage").isNotNull().alias("known"), (-F.col("avg_wastage")).alias("below"), "vegetable")
    # The sum keeps its first type, so that the mean has as many places as one taken directly.
    total = F.sum("positive").cast(items.schema["positive"].dataType)
    overall = items.agg(
        exact_mean(total, F.sum("positive_rows")).cast("double").alias("_mean"),
        F.max("highest").alias("_max"), F.sum("cost").alias("_cost"),
        F.slice(F.sort_array(F.collect_list(order)), 1, 3).alias("_top"),
    )
    counts = layer_counts(bronze, silver, gold).select(
        F.concat(F.col("layer"), F.lit("_layer_row_count")).alias("metric"),
        F.lit(None).cast("string").alias("label"),
        F.col("row_count").cast("double").alias("value"),
    )
    def gauge(metric: str, label: Column, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), label.cast("string").alias("label"), value.cast("double").alias("value"))

    highest = F.transform("_top", lambda item: gauge("top_vegetable_wastage", item["vegetable"], -item["below"]))
    gauges = _kpi_row(overall, "_top").select(F.explode(F.concat(
        F.array(
            gauge("total_wastage_percentage", F.lit(None), F.col("avg_wastage_percent")),
            gauge("avoidable_loss_cost", F.lit(None), F.col("total_wastage_cost")),
        ),
        highest,
    )).alias("gauge"))
    return counts.unionByName(gauges.select("gauge.*"))


def price_anomaly_weekly(silver: DataFrame) -> DataFrame:
    """Per Monday week, vegetable and district: rows, rows flagged as price anomalies, and their share."""
    anomalies = F.count_if(F.col("is_price_anomaly"))
    return silver.groupBy(week_start(F.col("report_date")).alias("report_date"), "vegetable", "top_district").agg(
        F.count(F.lit(1)).alias("records"), anomalies.alias("anomalies"),
        (anomalies / F.count(F.lit(1))).alias("anomaly_share"),
    )


def district_weekly_wastage(silver: DataFrame) -> DataFrame:
    """Per Monday week and district: production, waste and the wastage percent weighted by waste.

    Rows without percent or waste carry no weight.  The mean is taken on whole
    hundredths, so it rounds half away from zero exactly.
    """
    weight = F.when(F.col("wastage_percent").isNotNull() & (F.col("wasted_kg") > 0), F.col("wasted_kg") * 100)
    sums = silver.groupBy(week_start(F.col("report_date")).alias("report_date"), "top_district").agg(
        F.sum("production_kg").cast(D22).alias("total_production_kg"),
        F.sum("wasted_kg").cast(D22).alias("total_wasted_kg"),
        F.sum((F.col("wastage_percent") * 100 * weight).cast("decimal(28,0)")).alias("_n"),
        F.sum(weight.cast("decimal(22,0)")).alias("_d"),
    )
    hundredths = F.expr("sign(_n) * ((2 * abs(_n) + _d) div (2 * _d))").cast("decimal(20,0)")
    return sums.select(
        "report_date", "top_district", "total_production_kg", "total_wasted_kg",
        (hundredths / 100).cast(D5).alias("weighted_wastage_percent"),
    )


# --- Reference SQL (DuckDB dialect) over the layer tables --------------------
# Means and percents are computed on integers and rounded half away from
# zero, because DuckDB divides decimals in doubles.

def _mean2(col: str) -> str:
    """Exact mean of a decimal(18,6) column rounded to 2 places, as DuckDB SQL."""
    s = f"sum(CAST(CAST({col} AS DECIMAL(38,6)) * 1000000 AS HUGEINT))"
    d = f"(count({col}) * 10000)"
    return (f"CAST(CASE WHEN count({col}) > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {d}) "
            f"// (2 * {d})) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(8,2))")


def _complete2(col: str) -> str:
    return (f"CAST(CASE WHEN count(*) > 0 THEN CAST((2 * count({col}) * 10000 + count(*)) "
            f"// (2 * count(*)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(5,2))")


LAYER_COUNTS_SQL = """
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_reports
UNION ALL SELECT 'silver', count(*) FROM silver_reports
UNION ALL SELECT 'gold', count(*) FROM gold_metrics
"""

LAYERS_POPULATED_SQL = f"""
SELECT layer, row_count, CASE WHEN layer = 'gold' THEN true ELSE row_count > 0 END AS ok
FROM ({LAYER_COUNTS_SQL}) AS c
"""

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT vegetable) AS vegetables, count(DISTINCT top_district) AS districts
FROM bronze_reports
"""

DATE_SPAN_SQL = """
SELECT min(report_date) AS min_date, max(report_date) AS max_date,
       CAST(max(report_date) - min(report_date) AS INTEGER) AS days
FROM bronze_reports
"""

MEAN_WASTAGE_SQL = f"SELECT {_mean2('wastage_percent')} AS avg_wastage FROM bronze_reports"

COMPLETENESS_SQL = f"""
SELECT {_complete2('vegetable')} AS vegetable_complete,
       {_complete2('wastage_percent')} AS wastage_complete,
       {_complete2('market_price')} AS price_complete
FROM bronze_reports
"""

LOAD_VERIFICATION_SQL = f"""
SELECT count(*) AS total_records, count(DISTINCT vegetable) AS unique_vegetables,
       count(DISTINCT top_district) AS unique_districts,
       {_mean2('wastage_percent')} AS avg_wastage, count(*) = 600 AS matches_expected
FROM bronze_reports
"""

QUALITY_REPORT_SQL = f"""
SELECT count(*) AS total_records, count(DISTINCT vegetable) AS unique_vegetables,
       count(DISTINCT top_district) AS unique_districts,
       min(report_date) AS min_date, max(report_date) AS max_date,
       {_mean2('wastage_percent')} AS avg_wastage,
       {_complete2('vegetable')} AS vegetable_complete,
       {_complete2('wastage_percent')} AS wastage_complete,
       {_complete2('market_price')} AS price_complete
FROM bronze_reports
"""

ITEM_PROFILE_SQL = f"""
SELECT vegetable, count(*) AS record_count, {_mean2('wastage_percent')} AS avg_wastage,
       {_mean2('market_price')} AS avg_price
FROM bronze_reports GROUP BY vegetable
ORDER BY record_count DESC, vegetable ASC NULLS FIRST
"""

ITEM_COUNTS_SQL = """
SELECT vegetable, count(*) AS record_count FROM bronze_reports
WHERE vegetable IS NOT NULL GROUP BY vegetable ORDER BY record_count DESC, vegetable
"""

ITEM_SHARES_SQL = """
SELECT vegetable, count(*) AS record_count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM bronze_reports WHERE vegetable IS NOT NULL GROUP BY vegetable
"""

DAILY_VOLUME_SQL = """
SELECT report_date, count(*) AS record_count FROM bronze_reports
WHERE report_date IS NOT NULL GROUP BY report_date ORDER BY report_date
"""

DISTINCT_ITEMS_SQL = """
SELECT DISTINCT vegetable FROM bronze_reports WHERE vegetable IS NOT NULL ORDER BY vegetable
"""

PREVIEW_ROWS_SQL = "SELECT * FROM bronze_reports ORDER BY id LIMIT 15"

TOP_DISTRICTS_SQL = f"""
SELECT top_district, TRY_CAST(round(sum(CAST(wasted_kg AS DECIMAL(38,6))), 2) AS DECIMAL(22,2))
         AS total_wasted_kg,
       count(*) AS record_count, {_mean2('wastage_percent')} AS avg_wastage
FROM bronze_reports GROUP BY top_district
ORDER BY total_wasted_kg DESC NULLS FIRST, top_district ASC NULLS FIRST LIMIT 5
"""

FILTERED_VIEW_SQL = """
SELECT * FROM silver_reports
WHERE vegetable = 'Tomato' AND report_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

SILVER_STATS_SQL = """
SELECT count(*) AS total_silver, count(*) FILTER (WHERE is_data_complete) AS complete_records,
       count(*) FILTER (WHERE is_high_wastage) AS high_wastage_records,
       avg(data_quality_score) AS avg_quality_score
FROM silver_reports
"""

WASTAGE_SANITY_SQL = """
SELECT checked, out_of_range, positive_mean,
       out_of_range = 0 AND (positive_mean IS NULL OR positive_mean BETWEEN 0 AND 100) AS passed
FROM (
  SELECT count(wastage_percent) AS checked,
         count(*) FILTER (WHERE wastage_percent < 0 OR wastage_percent > 100) AS out_of_range,
         avg(CAST(wastage_percent AS DOUBLE)) FILTER (WHERE wastage_percent > 0) AS positive_mean
  FROM silver_reports
) AS s
"""

WASTAGE_KPIS_SQL = """
SELECT CASE WHEN coalesce(m, 0) <> 0 THEN m ELSE 0 END AS avg_wastage_percent,
       CASE WHEN coalesce(m, 0) <> 0 THEN mx END AS max_wastage_percent,
       CAST(CASE WHEN coalesce(m, 0) <> 0 THEN coalesce(c, 0) ELSE 0 END AS DECIMAL(22,2))
         AS total_wastage_cost
FROM (
  SELECT avg(CAST(wastage_percent AS DOUBLE)) AS m, max(wastage_percent) AS mx,
         sum(total_wastage_cost) AS c
  FROM silver_reports WHERE wastage_percent > 0
) AS k
"""

TOP_ITEMS_SQL = """
SELECT vegetable, avg(CAST(wastage_percent AS DOUBLE)) AS avg_wastage
FROM silver_reports GROUP BY vegetable
ORDER BY avg_wastage DESC NULLS FIRST, vegetable ASC NULLS FIRST LIMIT 3
"""

GOLD_STATS_SQL = """
SELECT total_metrics,
       CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01
            END AS DECIMAL(5,2)) AS avg_wastage,
       high_risk_records, medium_risk_records
FROM (
  SELECT count(*) AS total_metrics, sum(CAST(avg_wastage_percent * 100 AS BIGINT)) AS s,
         count(avg_wastage_percent) AS n,
         count(*) FILTER (WHERE risk_level = 'high') AS high_risk_records,
         count(*) FILTER (WHERE risk_level = 'medium') AS medium_risk_records
  FROM gold_metrics
) AS g
"""

KPI_SNAPSHOT_SQL = f"""
SELECT layer || '_layer_row_count' AS metric, CAST(NULL AS VARCHAR) AS label,
       CAST(row_count AS DOUBLE) AS value
FROM ({LAYER_COUNTS_SQL}) AS c
UNION ALL
SELECT 'total_wastage_percentage', NULL, avg_wastage_percent FROM ({WASTAGE_KPIS_SQL}) AS k
UNION ALL
SELECT 'avoidable_loss_cost', NULL, CAST(total_wastage_cost AS DOUBLE) FROM ({WASTAGE_KPIS_SQL}) AS k
UNION ALL
SELECT 'top_vegetable_wastage', vegetable, avg_wastage FROM ({TOP_ITEMS_SQL}) AS t
"""


# --- Published weekly table: duplicate weeks left by reruns ------------------

GOLD_GRAIN = ["report_date", "vegetable", "top_district"]


def gold_duplicate_weeks(gold: DataFrame) -> DataFrame:
    """Weeks of a pair that the published weekly table holds more than once.

    A rerun that appended instead of replacing leaves a second copy; this
    lists each such (week, vegetable, district) with its number of copies and
    the first and last calculation times.
    """
    return (
        gold.groupBy(*GOLD_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("calculated_at").alias("first_calculated_at"),
            F.max("calculated_at").alias("last_calculated_at"),
        )
        .where(F.col("copies") > 1)
    )


def gold_latest(gold: DataFrame) -> DataFrame:
    """The published weekly table with one row per (week, vegetable, district):
    the copy calculated last (the larger id breaks ties).

    One partial aggregation (``max_by``), so repeated weeks never need a sort.
    """
    cols = gold.columns
    latest = gold.groupBy(*GOLD_GRAIN).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]),
                 F.struct(F.col("calculated_at"), F.col("id"))).alias("_row")
    )
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


GOLD_DUPLICATE_WEEKS_SQL = """
SELECT report_date, vegetable, top_district, count(*) AS copies,
       min(calculated_at) AS first_calculated_at, max(calculated_at) AS last_calculated_at
FROM gold_metrics GROUP BY report_date, vegetable, top_district HAVING count(*) > 1
"""

GOLD_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date, vegetable, top_district
                               ORDER BY calculated_at DESC NULLS LAST, id DESC) AS rn
  FROM gold_metrics
) AS g WHERE rn = 1
"""

PRICE_ANOMALY_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', report_date) AS DATE) AS report_date, vegetable, top_district,
       count(*) AS records, count(*) FILTER (WHERE is_price_anomaly) AS anomalies,
       CAST(count(*) FILTER (WHERE is_price_anomaly) AS DOUBLE) / count(*) AS anomaly_share
FROM silver_reports GROUP BY ALL
"""

DISTRICT_WEEKLY_WASTAGE_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', report_date) AS DATE) AS report_date, top_district, production_kg, wasted_kg,
         CASE WHEN wastage_percent IS NOT NULL AND wasted_kg > 0 THEN CAST(wasted_kg * 100 AS HUGEINT) END AS weight,
         CAST(wastage_percent * 100 AS HUGEINT) AS hundredths
  FROM silver_reports
), s AS (
  SELECT report_date, top_district, sum(production_kg) AS production, sum(wasted_kg) AS waste,
         sum(hundredths * weight) AS n, sum(weight) AS d
  FROM w GROUP BY ALL
)
SELECT report_date, top_district, CAST(production AS DECIMAL(22,2)) AS total_production_kg,
       CAST(waste AS DECIMAL(22,2)) AS total_wasted_kg,
       CAST(CASE WHEN d > 0 THEN CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) * 0.01 END
            AS DECIMAL(5,2)) AS weighted_wastage_percent
FROM s
"""
