"""Named jobs over a folder of layer tables.

Each job takes a ``SparkSession`` and a folder holding the tables as
``<name>.parquet`` (``bronze_reports``, ``silver_reports``,
``gold_metrics``, ``report_csv``, ``report_messages``), runs one operator
or pipeline step on the whole tables and returns the result as a lazy
DataFrame.  Jobs that write (loads, refreshes, streams) write into a new
folder under the session's ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freshlane.operators import (
    backtest,
    checks,
    forecast,
    gold,
    names,
    raw_fields,
    reasons,
    rebase,
    reports,
    restatements,
    silver,
    stats,
    unique_reports,
    wastage_model,
)
from freshlane.plans import deliveries, incremental, rebuild, weekly_update
from freshlane.schemas import SILVER_COLUMNS
from freshlane.session import configure, new_run_folder
from freshlane.sources import csv_reports, layers, publish, topic
from freshlane.sources.layers import (
    append_by_month,
    append_layer,
    read_layer,
    read_table,
    refresh_layer,
)
from freshlane.streaming import alerts, bronze_to_silver, prices, topic_ingest

log = logging.getLogger(__name__)

# Catalog view through which the jobs publish a rebuilt weekly table to all sessions.
PUBLISHED = {"database": "freshlane_published", "view": "gold_metrics"}
# Topic files read in one batch of a stream.
FILES_PER_BATCH = 500


def _run_clock() -> Column:
    """One timestamp (UTC, without zone) for every row a job run writes."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(now).cast("timestamp_ntz")


def _tables(spark: SparkSession, tables_dir: str):
    configure(spark)

    def load(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    return load


# --- bronze -> silver -------------------------------------------------------

def _write_silver(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a silver table partitioned by report month; return it as written."""
    path = f"{new_run_folder(spark, name)}/silver_reports"
    append_by_month(df, path, "silver")
    return read_layer(spark, path, "silver_reports")


def silver_recomputed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every bronze row (percent from the weights) and write silver in full."""
    t = _tables(spark, tables_dir)
    cleaned = silver.silver_recomputed(t("bronze_reports"), cleaned_at=_run_clock())
    return _write_silver(spark, cleaned, "silver_recomputed_load")


def silver_validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every bronze row (reported percent, out-of-range values nulled)."""
    t = _tables(spark, tables_dir)
    cleaned = silver.silver_validated(t("bronze_reports"), cleaned_at=_run_clock())
    return _write_silver(spark, cleaned, "silver_validated_load")


# --- silver -> gold ---------------------------------------------------------

def gold_threshold_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the weekly layer with threshold risk and swap it in atomically."""
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, "gold_threshold_rebuild")
    built = gold.threshold_gold(t("silver_reports"), calculated_at=_run_clock())
    published, written = refresh_layer(built, work, "gold_metrics", **PUBLISHED)
    log.info("gold_threshold_rebuild wrote %d weekly rows", written)
    return published


def gold_forecast_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the weekly layer with pair trends, forecasts and trend risk."""
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, "gold_forecast_rebuild")
    built = forecast.forecast_gold(t("silver_reports"), calculated_at=_run_clock())
    published, written = refresh_layer(built, work, "gold_metrics", **PUBLISHED)
    # Pairs with two rows or more have a forecast; the weekly table holds their row counts.
    pairs = published.groupBy(*forecast.PAIR).agg(F.sum("records_aggregated").alias("rows"), F.count(F.lit(1)).alias("weeks"))
    forecasted = pairs.where("rows >= 2").agg(F.coalesce(F.sum("weeks"), F.lit(0))).first()[0]
    log.info("gold_forecast_rebuild wrote %d rows, %d with a forecast", written, forecasted)
    return published


def weekly_risk_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bronze rows and roll them up by week with threshold risk."""
    t = _tables(spark, tables_dir)
    cleaned = silver.silver_recomputed(t("bronze_reports"))
    return gold.threshold_gold(cleaned, with_keys=False)


def pair_last_two_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: row count, last date, last two percents and the trend."""
    t = _tables(spark, tables_dir)
    return forecast.pair_trends(t("silver_reports"))


def forecast_update_existing_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply trend, forecast and risk to the published weekly table by pair."""
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, "forecast_update_existing_gold")
    updated = forecast.apply_predictions(t("gold_metrics"), t("silver_reports"))
    staged = f"{work}/staging"
    updated.write.mode("overwrite").parquet(staged)
    staged_df = spark.read.parquet(staged)
    count = staged_df.where("_updated").count()
    published, _ = refresh_layer(staged_df.drop("_updated"), work, "gold_metrics",
                                 **PUBLISHED)
    log.info("forecast_update_existing_gold updated %d rows", count)
    return published


# --- reports ----------------------------------------------------------------

def _layers(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return t("bronze_reports"), t("silver_reports"), t("gold_metrics")


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each layer (bronze, silver, gold), duplicates included."""
    return reports.layer_counts(*_layers(spark, tables_dir))


def layers_populated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health check: bronze and silver must hold rows; gold may be empty."""
    return reports.layers_populated(*_layers(spark, tables_dir))


def kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All monitoring gauges as (metric, label, value) rows, built afresh."""
    return reports.kpi_snapshot(*_layers(spark, tables_dir))


def load_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify a load: row count against 600, distinct items and districts, mean wastage."""
    return reports.load_verification(_tables(spark, tables_dir)("bronze_reports"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass data-quality profile of the raw layer."""
    return reports.quality_report(_tables(spark, tables_dir)("bronze_reports"))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct vegetables and districts, text as stored."""
    return reports.distinct_counts(_tables(spark, tables_dir)("bronze_reports"))


def date_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest report date and the days between them."""
    return reports.date_span(_tables(spark, tables_dir)("bronze_reports"))


def mean_wastage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean reported wastage percent, two places."""
    return reports.mean_wastage(_tables(spark, tables_dir)("bronze_reports"))


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of raw rows with vegetable, wastage percent and market price present."""
    return reports.completeness(_tables(spark, tables_dir)("bronze_reports"))


def item_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vegetable: rows, mean wastage and mean market price, largest first."""
    return reports.item_profile(_tables(spark, tables_dir)("bronze_reports"))


def item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per vegetable, most frequent first, without the null vegetable."""
    return reports.item_counts(_tables(spark, tables_dir)("bronze_reports"))


def item_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vegetable's share of all raw rows that name one."""
    return reports.item_shares(_tables(spark, tables_dir)("bronze_reports"))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per report date, for a volume-over-time chart."""
    return reports.daily_volume(_tables(spark, tables_dir)("bronze_reports"))


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct vegetables, for a selection list."""
    return reports.distinct_items(_tables(spark, tables_dir)("bronze_reports"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 raw rows with the smallest id."""
    return reports.preview(_tables(spark, tables_dir)("bronze_reports"), 15)


def top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five districts with the most wasted kilograms."""
    return reports.top_districts(_tables(spark, tables_dir)("bronze_reports"))


def filtered_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned Tomato rows from 2024-01-01 to 2024-03-31, as the dashboard filters them."""
    return reports.filtered_view(_tables(spark, tables_dir)("silver_reports"))


def silver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned layer summary: rows, complete rows, high-wastage rows, mean score."""
    return reports.silver_stats(_tables(spark, tables_dir)("silver_reports"))


def wastage_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned percent and the mean of positive ones lie in [0, 100]."""
    return reports.wastage_sanity(_tables(spark, tables_dir)("silver_reports"))


def wastage_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and max percent and total cost over cleaned rows with positive wastage."""
    return reports.wastage_kpis(_tables(spark, tables_dir)("silver_reports"))


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three vegetables with the highest mean cleaned wastage percent."""
    return reports.top_items(_tables(spark, tables_dir)("silver_reports"))


def gold_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly layer summary: rows, mean weekly mean, high- and medium-risk rows."""
    return reports.gold_stats(_tables(spark, tables_dir)("gold_metrics"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per cleaned measure."""
    return stats.describe_numeric(_tables(spark, tables_dir)("silver_reports"))


def describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics with approximate quartiles, for very large tables."""
    return stats.describe_numeric(_tables(spark, tables_dir)("silver_reports"), exact=False)


# --- checks -----------------------------------------------------------------

def violations_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows breaking the basic profile, with the rule names."""
    return checks.violations(_tables(spark, tables_dir)("bronze_reports"), checks.BASIC)


def violations_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows breaking the strict profile, with the rule names."""
    return checks.violations(_tables(spark, tables_dir)("bronze_reports"), checks.STRICT)


def violations_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows breaking the tolerant profile, with the rule names."""
    return checks.violations(_tables(spark, tables_dir)("bronze_reports"), checks.TOLERANT)


def silver_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows whose raw-row reference matches no raw row."""
    t = _tables(spark, tables_dir)
    return checks.orphan_rows(t("silver_reports"), t("bronze_reports")).select("id", "bronze_id")


def silver_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values (id, bronze_id) found in more than one cleaned row."""
    return checks.duplicate_keys(_tables(spark, tables_dir)("silver_reports"))


def unprocessed_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that no cleaned row points to yet, however old their date.

    The new ids are found on key columns and written first, then the rows
    are fetched by a size-checked join, so wide raw rows are not shuffled.
    """
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, "unprocessed_bronze")
    return incremental.staged_new_rows(t("bronze_reports"), t("silver_reports"), f"{work}/keys")


# --- incremental silver and the scheduled run --------------------------------

def _increment(spark: SparkSession, tables_dir: str, name: str, mode: str,
               on_violation: str) -> DataFrame:
    """Run one increment against the stored silver table; return the rows appended.

    The stored table is read-only here, so the increment is appended to a
    folder of its own; together they form the new silver table.
    """
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, name)
    appended = f"{work}/silver_reports_increment"
    result = incremental.silver_increment(
        t("bronze_reports"), t("silver_reports"), appended, f"{work}/staging", mode,
        checks.BASIC, on_violation, f"{work}/silver_quarantine", _run_clock(),
        by_month=True,
    )
    log.info("%s appended %d rows, quarantined %d", name, result.accepted_count,
             result.rejected_count)
    if result.accepted_count == 0:
        return spark.createDataFrame([], t("silver_reports").schema).select(*SILVER_COLUMNS)
    return read_layer(spark, appended, "silver_reports")


def silver_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly increment: clean unprocessed rows; any violation raises an error and nothing is written."""
    return _increment(spark, tables_dir, "silver_incremental", silver.RECOMPUTED,
                      incremental.FAIL)


def silver_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increment that appends good rows and quarantines violating ones."""
    return _increment(spark, tables_dir, "silver_quarantine", silver.RECOMPUTED,
                      incremental.QUARANTINE)


def silver_incremental_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increment under the validated rules, with quarantine."""
    return _increment(spark, tables_dir, "silver_incremental_validated", silver.VALIDATED,
                      incremental.QUARANTINE)


def scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver increment with quarantine, then the threshold gold rebuild."""
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, "scheduled_refresh")
    stored = t("silver_reports")
    clock = _run_clock()
    published, result = incremental.scheduled_refresh(
        t("bronze_reports"), stored, f"{work}/silver_reports_increment", work,
        cleaned_at=clock, calculated_at=clock, base=stored, by_month=True,
        **PUBLISHED,
    )
    log.info("scheduled_refresh appended %d silver rows, quarantined %d",
             result.accepted_count, result.rejected_count)
    return published


# --- report files, topic and streams ----------------------------------------

def csv_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load report file lines into bronze; quarantine lines with unparsable cells."""
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, "csv_to_bronze")
    cells = t("report_csv")
    rows = layers.number_densely(csv_reports.bronze_rows(cells), f"{work}/staging",
                                 layers.next_file_id(t("bronze_reports")))
    written = append_layer(rows, f"{work}/bronze_reports", "bronze")
    held = append_layer(csv_reports.unparsable_cells(cells), f"{work}/csv_quarantine", "quarantine")
    log.info("csv_to_bronze wrote %d rows; %d unparsable cells held back", written, held)
    return spark.read.parquet(f"{work}/bronze_reports")


def csv_unparsable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report file cells that are present but cannot be parsed."""
    return csv_reports.unparsable_cells(_tables(spark, tables_dir)("report_csv"))


def rebase_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines with dates shifted onto the year before 2025-01-01."""
    lines = rebase.rebase_report_lines(_tables(spark, tables_dir)("report_csv"))
    return lines.select("source_file", "line_number", "original_date",
                        F.col("rebased_date").alias("report_date"))


def publish_reports_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay report lines as rebased JSON messages onto an offline topic folder."""
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, "publish_reports_topic")
    sent_at = datetime.now(timezone.utc).replace(tzinfo=None)
    staged = f"{work}/messages"
    publish.report_messages(t("report_csv"), sent_at).write.parquet(staged)
    messages = spark.read.parquet(staged)
    sent = publish.publish(messages, {"kind": "files", "path": f"{work}/topic"})
    log.info("publish_reports_topic sent %d messages", sent)
    return messages


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that are not UTF-8 or not a JSON object."""
    return topic.malformed(_tables(spark, tables_dir)("report_messages"))


def _topic_source(tables_dir: str):
    # Files named report_messages*.parquet in the folder stand in for the topic.
    return topic.TopicSource(kind="files", path=f"{tables_dir.rstrip('/')}/report_messages*.parquet")


def topic_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset into bronze (checkpointed)."""
    configure(spark)
    work = new_run_folder(spark, "topic_to_bronze")
    paths = topic_ingest.IngestPaths(f"{work}/bronze_reports", f"{work}/topic_quarantine",
                                     f"{work}/checkpoint")
    topic_ingest.topic_to_bronze(spark, _topic_source(tables_dir), paths, FILES_PER_BATCH)
    return topic_ingest.read_batches(spark, paths.bronze)


def topic_backfill_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-shot backfill of bronze from whatever the topic holds, then stop."""
    configure(spark)
    work = new_run_folder(spark, "topic_backfill_bounded")
    paths = topic_ingest.IngestPaths(f"{work}/bronze_reports", f"{work}/topic_quarantine",
                                     f"{work}/checkpoint")
    taken = topic_ingest.backfill_topic(spark, _topic_source(tables_dir), paths)
    log.info("topic_backfill_bounded consumed %d messages", taken)
    return topic_ingest.read_batches(spark, paths.bronze)


def ingest_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running (messages, ingested, quarantined) counts over the topic stream."""
    configure(spark)
    work = new_run_folder(spark, "ingest_running_count")
    out = f"{work}/counts"
    topic_ingest.running_counts(spark, _topic_source(tables_dir), out, f"{work}/checkpoint")
    return spark.read.parquet(out)


def bronze_stream_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the bronze table as a stream into silver (checkpointed file sink)."""
    configure(spark)
    work = new_run_folder(spark, "bronze_stream_to_silver")
    silver_path = f"{work}/silver_reports"
    bronze_to_silver.bronze_stream_to_silver(
        spark, f"{tables_dir.rstrip('/')}/bronze_reports*.parquet", silver_path,
        f"{work}/checkpoint", max_files_per_trigger=FILES_PER_BATCH)
    return read_layer(spark, silver_path, "silver_reports")


def create_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the three layer tables with comments over the given files, and drop them again.

    Returns one row per table: its column count and its rows. No file is copied or changed.
    """
    configure(spark)
    work = new_run_folder(spark, "create_layers")
    database = "freshlane_" + work.rsplit("-", 1)[-1]
    existing = {table: layers.table_path(tables_dir, table) for table in layers.LAYER_SCHEMAS}
    try:
        columns = layers.create_layers(spark, work, database, existing=existing)
        per_table = {row.table: row["count"] for row in columns.groupBy("table").count().collect()}
        rows = [(table, per_table[table], spark.table(f"{database}.{table}").count()) for table in existing]
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    return spark.createDataFrame(rows, "table string, columns long, rows_loaded long")


def price_anomaly_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, vegetable and district: cleaned rows flagged for their market price, and their share."""
    return reports.price_anomaly_weekly(_tables(spark, tables_dir)("silver_reports"))


def district_weekly_wastage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and district: production, waste and the waste-weighted wastage percent."""
    return reports.district_weekly_wastage(_tables(spark, tables_dir)("silver_reports"))


# --- published weekly table ---------------------------------------------------

def gold_duplicate_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks of a pair held more than once in the published weekly table."""
    return reports.gold_duplicate_weeks(_tables(spark, tables_dir)("gold_metrics"))


def gold_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published weekly table keeping only the latest copy of each week."""
    return reports.gold_latest(_tables(spark, tables_dir)("gold_metrics"))


def gold_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the published weekly table: only new and changed weeks are rolled up again."""
    t = _tables(spark, tables_dir)
    work = new_run_folder(spark, "gold_incremental")
    update = weekly_update.update_weekly(t("silver_reports"), t("gold_metrics"), work, _run_clock(), **PUBLISHED)
    log.info("gold_incremental kept %d weekly rows, rebuilt %d and dropped %d weeks", update.kept, update.rebuilt, update.dropped)
    return update.published


# --- forecasts and models -----------------------------------------------------

def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's forecast from what was known then, and what happened in the week after."""
    t = _tables(spark, tables_dir)
    path = f"{new_run_folder(spark, 'forecast_backtest')}/forecasts"
    seen = Observation()
    judged = backtest.forecast_backtest(t("silver_reports"))
    judged.observe(seen, F.avg(F.abs("error")).alias("error"), F.count("error").alias("weeks")).write.parquet(path)
    log.info("forecast_backtest: mean absolute error %s over %d weeks", seen.get["error"], seen.get["weeks"])
    return spark.read.parquet(path)


def score_wastage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each report's wastage percent by a model of older reports, which is saved for new ones."""
    stored = _tables(spark, tables_dir)("silver_reports")
    work = new_run_folder(spark, "wastage_model")
    model = wastage_model.fit_wastage_model(stored)
    model.save(f"{work}/model")
    scored = wastage_model.predict(model, stored)
    seen = Observation()
    missed = F.when(~F.col("is_training"), F.col("predicted_percent") - F.col("actual_percent").cast("double"))
    scored.observe(seen, F.sqrt(F.avg(missed * missed)).alias("error"), F.count(missed).alias("rows")).write.parquet(f"{work}/scores")
    log.info("wastage_model %s/model: root mean squared error %s over %d later reports", work, seen.get["error"], seen.get["rows"])
    return spark.read.parquet(f"{work}/scores")


# --- reports that arrive more than once -----------------------------------------

def bronze_unique_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row for each report, written beside the raw layer with a list of the rows left out."""
    stored = _tables(spark, tables_dir)("bronze_reports")
    work = new_run_folder(spark, "bronze_unique_reports")
    unique_reports.report_copies(stored).write.parquet(f"{work}/copies")
    copies = spark.read.parquet(f"{work}/copies")
    removed = append_layer(copies.where("id <> kept_id").select("id", "kept_id"), f"{work}/removed", "removed")
    written = append_layer(unique_reports.unique_reports(stored, copies), f"{work}/bronze_reports", "unique")
    log.info("bronze_unique_reports kept %d rows and left out %d", written, removed)
    return spark.read.parquet(f"{work}/bronze_reports")


def csv_deliveries_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each delivery of report files once; returns the ledger of files."""
    t = _tables(spark, tables_dir)
    ledger = deliveries.load_deliveries(t("report_csv"), t("bronze_reports"), new_run_folder(spark, "csv_deliveries_load"))
    return ledger.drop("fingerprint", "load")


def wastage_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vegetable and stated reason: reports that name it and the kilograms they wasted."""
    return reasons.wastage_reasons(_tables(spark, tables_dir)("report_csv"))


def wastage_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into alerts, one for each distinct message with high wastage."""
    configure(spark)
    work = new_run_folder(spark, "wastage_alerts_stream")
    alerts.alerts_stream(spark, _topic_source(tables_dir), f"{work}/alerts", f"{work}/checkpoint", FILES_PER_BATCH)
    return spark.read.parquet(f"{work}/alerts")


def latest_prices_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a board of the latest prices per vegetable and district."""
    configure(spark)
    work = new_run_folder(spark, "latest_prices_stream")
    prices.prices_stream(spark, _topic_source(tables_dir), f"{work}/prices", f"{work}/checkpoint", FILES_PER_BATCH)
    return prices.price_board(spark, f"{work}/prices")


def rebuild_from_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all layers from report files and topic, each report once; returns the published weekly table."""
    t = _tables(spark, tables_dir)
    built = rebuild.rebuild_layers(t("report_csv"), t("report_messages"), new_run_folder(spark, "rebuild_from_sources"),
                                   _run_clock(), **PUBLISHED)
    log.info("rebuild_from_sources read %d records, accepted %d reports, rejected %d", built.raw, built.accepted, built.rejected)
    return built.published


# --- corrections of the raw layer -------------------------------------------------

def bronze_fill_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with weather, transport cost, item type and the like taken from the record, written beside the raw layer."""
    stored = _tables(spark, tables_dir)("bronze_reports")
    path = f"{new_run_folder(spark, 'bronze_fill_from_raw')}/bronze_reports"
    append_layer(raw_fields.fill_from_raw(stored), path, "filled")
    return spark.read.parquet(path)


def official_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spelling of a vegetable or district with its official name; raw rows under these names are written beside the raw layer."""
    stored = _tables(spark, tables_dir)("bronze_reports")
    work = new_run_folder(spark, "official_names")
    names.official_names(stored).write.parquet(f"{work}/names")
    found = spark.read.parquet(f"{work}/names")
    append_layer(names.with_official_names(stored, found), f"{work}/bronze_reports", "renamed")
    return found


def weekly_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks that late reports changed: waste and risk level at the close of the week and now."""
    return restatements.weekly_restatements(_tables(spark, tables_dir)("bronze_reports"))
