"""Descriptive statistics of numeric columns: moments and quartiles.

Quartiles follow linear interpolation between the two neighbouring ranks
(position ``(count - 1) * p`` among the sorted non-null values).

The exact version never gathers a column into one task.  Values are first
compacted to (column, value, count) by a partial aggregate, then range
partitioned on (column, value) and checkpointed so that the partition
boundaries stay fixed.  Per-partition totals (one row per partition) give
each partition's rank offset, a running sum inside each partition gives
every value's rank interval, and the few target ranks are joined onto
those intervals.  The approximate version reads the table once, with
``percentile_approx``, whose memory per column is bounded by its accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlane.session import checkpoint_root

SILVER_MEASURES = [
    "production_kg", "wasted_kg", "wastage_percent", "farmer_price", "market_price",
    "buyer_price", "price_gap_market_farmer", "price_gap_market_buyer",
    "total_wastage_cost", "data_quality_score",
]
QUARTILES = (0.25, 0.5, 0.75)
STAT_COLUMNS = ["column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def long_values(df: DataFrame, columns) -> DataFrame:
    """(column, value) rows of the non-null values of ``columns``, as doubles."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column", "value").where(F.col("value").isNotNull())


def _summary(df: DataFrame, columns, **more) -> DataFrame:
    """One row per column from a single wide aggregate: count, moments, extremes and
    ``more`` aggregates, each a function of the column as a double."""
    cells = []
    for c in columns:
        v = F.col(c).cast("double")
        cells.append(F.struct(
            F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
            *[build(v).alias(name) for name, build in more.items()],
        ))
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def exact_quantiles(values: DataFrame, counts: DataFrame, probs=QUARTILES) -> DataFrame:
    """Interpolated quantiles per column, by exact ranks over a range-partitioned sort.

    ``values`` holds (column, value); ``counts`` holds (column, count).
    Returns one row per column with ``q<100*p>`` columns.
    """
    checkpoint_root(values.sparkSession)
    compact = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = (
        compact.repartitionByRange("column", "value")
        .withColumn("pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("column", "pid").agg(F.sum("cnt").alias("ptotal"))
    before = Window.partitionBy("column").orderBy("pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("ptotal").over(before), F.lit(0)))
    running = Window.partitionBy("column", "pid").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("cum", F.sum("cnt").over(running))
    ranks = local.join(offsets.select("column", "pid", "offset"), ["column", "pid"]).select(
        "column", "value",
        (F.col("offset") + F.col("cum") - F.col("cnt")).alias("first_rank"),
        (F.col("offset") + F.col("cum")).alias("end_rank"),
    )
    # Two target ranks (floor and ceiling of the position) per quantile.
    targets = counts.where(F.col("count") > 0).select(
        "column",
        F.explode(F.array(*[
            F.struct(
                F.lit(i).alias("qi"),
                F.floor((F.col("count") - 1) * F.lit(p)).alias("lo"),
                F.ceil((F.col("count") - 1) * F.lit(p)).alias("hi"),
                ((F.col("count") - 1) * F.lit(p)
                 - F.floor((F.col("count") - 1) * F.lit(p))).alias("frac"),
            )
            for i, p in enumerate(probs)
        ])).alias("t"),
    ).select("column", "t.*")
    wanted = targets.select(F.col("column").alias("_column"), "qi", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("lo").alias("rank")),
        F.struct(F.lit("hi").alias("side"), F.col("hi").alias("rank")),
    )).alias("w")).select("_column", "qi", "frac", "w.side", "w.rank")
    # The target table has two rows per quantile and column: a proven small side.
    hits = ranks.join(
        F.broadcast(wanted),
        (F.col("column") == F.col("_column"))
        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
    ).select("column", "qi", "frac", "side", "value")
    per_q = hits.groupBy("column", "qi").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("v_hi"),
        F.max("frac").alias("frac"),
    ).withColumn("q", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
    return per_q.groupBy("column").agg(*[
        F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{int(round(p * 100))}")
        for i, p in enumerate(probs)
    ])


def describe_numeric(df: DataFrame, columns=None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles, max.

    Columns without values get a row of nulls (count 0).  With ``exact=False`` the
    quartiles are values present in the column, found in the same single pass.
    """
    columns = list(columns or SILVER_MEASURES)
    if exact:
        checkpoint_root(df.sparkSession)
        # One row per column, used twice below.
        moments = _summary(df, columns).checkpoint()
        out = moments.join(exact_quantiles(long_values(df, columns), moments), "column", "left")
    else:
        found = _summary(df, columns, quartiles=lambda v: F.percentile_approx(v, list(QUARTILES), accuracy))
        out = found.select("*", *[F.col("quartiles")[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))])
    return out.select("column", "count", *[F.col(c).cast("double").alias(c) for c in STAT_COLUMNS[2:]])


def _describe_sql() -> str:
    parts = []
    for c in SILVER_MEASURES:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
            f"quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, max({v}) AS max "
            f"FROM silver_reports"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) of the exact descriptive statistics of ``silver_reports``.
DESCRIBE_NUMERIC_SQL = _describe_sql()
