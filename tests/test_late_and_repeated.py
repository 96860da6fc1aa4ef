"""Reports that arrive late, twice or in pieces: what must change, and what must not."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from freshlane.operators import backtest, unique_reports, wastage_model
from freshlane.operators.gold import GRAIN
from freshlane.plans import deliveries, weekly_update
from freshlane.sources.layers import read_table
from freshlane.sources.topic import TopicSource
from freshlane.streaming import alerts


@pytest.fixture
def work() -> str:
    return tempfile.mkdtemp(prefix="freshlane-late-")


def rows(df, *order):
    return df.orderBy(*order).collect() if order else sorted(map(tuple, df.collect()), key=str)


def test_alerts_once_over_batches_and_restarts(spark, small_dir, work):
    """Messages come in files of mixed age, half of them after a restart, and some once more at the end."""
    messages = read_table(spark, small_dir, "report_messages")
    parts = [messages.where(F.pmod(F.hash("offset"), F.lit(4)) == i) for i in range(4)]
    source = TopicSource(path=f"{work}/topic/*.parquet")
    for i in (3, 0):
        parts[i].coalesce(1).write.parquet(f"{work}/topic/{i}.parquet")
    alerts.alerts_stream(spark, source, f"{work}/alerts", f"{work}/checkpoint", max_per_trigger=1)
    early = spark.read.parquet(f"{work}/alerts").count()
    for i in (2, 1):
        parts[i].coalesce(1).write.parquet(f"{work}/topic/{i}.parquet")
    parts[0].withColumn("offset", F.col("offset") + 10**6).coalesce(1).write.parquet(f"{work}/topic/again.parquet")
    for _ in range(2):
        alerts.alerts_stream(spark, source, f"{work}/alerts", f"{work}/checkpoint", max_per_trigger=1)
    found = spark.read.parquet(f"{work}/alerts")
    assert 0 < early < found.count() == found.select("value").distinct().count()
    assert rows(found) == rows(alerts.high_wastage_alerts(messages))


def test_late_report_changes_its_own_week_only(spark, small_dir, work):
    silver, gold = read_table(spark, small_dir, "silver_reports"), read_table(spark, small_dir, "gold_metrics")
    name = {"view": "weekly_update", "database": "freshlane_late_reports"}
    first = weekly_update.update_weekly(silver, gold, f"{work}/1", F.localtimestamp(), **name)
    before = rows(first.published, *GRAIN)
    groups = silver.select(F.trunc("report_date", "week"), "vegetable", "top_district").distinct().count()
    assert first.kept + first.rebuilt == len(before) == groups and first.dropped > 0
    again = weekly_update.update_weekly(silver, first.published, f"{work}/2", F.localtimestamp(), **name)
    assert (again.kept, again.rebuilt, again.dropped) == (groups, 0, 0)
    # Read through another session, as a dashboard would.
    assert rows(spark.newSession().table("freshlane_late_reports.weekly_update"), *GRAIN) == before

    old = silver.orderBy("report_date", "id").limit(1).withColumns(
        {"id": F.lit(-1).cast("long"), "cleaned_at": F.localtimestamp(), "wastage_percent": F.lit(99).cast("decimal(5,2)")}
    )
    late = weekly_update.update_weekly(silver.unionByName(old), again.published, f"{work}/3", F.localtimestamp(), **name)
    after = rows(late.published, *GRAIN)
    changed = [(a, b) for a, b in zip(before, after) if a != b]
    assert (late.rebuilt, len(after), len(changed)) == (1, len(before), 1)
    assert changed[0][1].records_aggregated == changed[0][0].records_aggregated + 1
    assert len({row.id for row in after}) == len(after)
    spark.sql("DROP VIEW freshlane_late_reports.weekly_update")
    spark.sql("DROP DATABASE freshlane_late_reports")


def test_later_reports_change_no_forecast(spark, data_root):
    silver = read_table(spark, os.path.join(data_root, "sf0.01"), "silver_reports")
    values = [*GRAIN, "wastage_trend", "predicted_percent"]
    known = backtest.forecast_backtest(silver).where("report_date <= '2024-01-01'").select(*values)
    then = backtest.forecast_backtest(silver.where("report_date <= '2024-01-07'")).select(*values)
    assert rows(then) == rows(known) and known.count() > 20


def test_forecast_cases(spark):
    """One pair: a single report, then a rise in the next week, a gap, and two reports in one week."""
    percents = [("2024-01-01", 10), ("2024-01-10", 20), ("2024-01-22", 10), ("2024-01-28", 30)]
    silver = spark.createDataFrame(
        [(i, i, date.fromisoformat(day), "Leek", None, p) for i, (day, p) in enumerate(percents)],
        "id long, bronze_id long, report_date date, vegetable string, top_district string, p int",
    ).withColumn("wastage_percent", F.col("p").cast("decimal(5,2)"))
    for name, kind in {"production_kg": "12,2", "wasted_kg": "12,2", "total_wastage_cost": "12,2", "farmer_price": "8,2",
                       "market_price": "8,2", "price_gap_market_farmer": "8,2"}.items():
        silver = silver.withColumn(name, F.lit(1).cast(f"decimal({kind})"))
    found = [(str(r.report_date), r.wastage_trend, float(r.predicted_percent), r.actual_percent) for r in rows(backtest.forecast_backtest(silver), "report_date")]
    assert found == [("2024-01-08", "increasing", 21.0, None), ("2024-01-22", "increasing", 21.0, None)]


def test_wastage_model(spark, small_dir, work):
    silver = read_table(spark, small_dir, "silver_reports")
    model = wastage_model.fit_wastage_model(silver)
    scored = {r.id: r for r in wastage_model.predict(model, silver).collect()}
    assert len(scored) == silver.where("wastage_percent between 0 and 100").count()
    assert all(0 <= r.predicted_percent <= 100 for r in scored.values())
    train = [(r.predicted_percent, float(r.actual_percent)) for r in scored.values() if r.is_training]
    mean = sum(y for _, y in train) / len(train)
    assert sum((p - y) ** 2 for p, y in train) < sum((mean - y) ** 2 for _, y in train)

    model.save(f"{work}/model")
    changed = silver.withColumns({
        "wasted_kg": F.lit(0).cast("decimal(12,2)"), "total_wastage_cost": F.lit(None).cast("decimal(12,2)"), "is_high_wastage": F.lit(True),
        "wastage_percent": F.when(wastage_model.is_training(), F.col("wastage_percent")).otherwise(F.lit(50).cast("decimal(5,2)")),
    })
    same = wastage_model.predict(PipelineModel.load(f"{work}/model"), changed).collect()
    refit = wastage_model.predict(wastage_model.fit_wastage_model(changed), changed).collect()
    for r in same + refit:
        assert r.id not in scored or r.predicted_percent == pytest.approx(scored[r.id].predicted_percent, abs=1e-6)

    strange = silver.limit(1).withColumns({"vegetable": F.lit("Moon cheese"), "season": F.lit(""), "market_price": F.lit(None).cast("decimal(8,2)"),
                                           "wastage_percent": F.lit(5).cast("decimal(5,2)")})
    assert wastage_model.predict(model, strange).first().predicted_percent is not None
    with pytest.raises(ValueError, match="no report before"):
        wastage_model.fit_wastage_model(silver, cutoff="1999-01-01")


def test_each_delivery_is_loaded_once(spark, small_dir, work):
    cells, bronze = read_table(spark, small_dir, "report_csv"), read_table(spark, small_dir, "bronze_reports")
    name = cells.agg(F.min("source_file")).first()[0]
    slashes = cells.where(F.col("source_file") == name).withColumns({"source_file": F.lit("new.csv"), "Report_Date": F.lit("2024/02/29")})
    ledger = deliveries.load_deliveries(cells, bronze, work)
    first, loaded = rows(ledger), deliveries.loaded_rows(spark, work)
    count = loaded.count()
    assert count == ledger.agg(F.sum("written_rows")).first()[0] == loaded.select("id").distinct().count()
    assert rows(deliveries.load_deliveries(cells, bronze, work)) == first

    # The same lines in another order, under another name and with one of them twice; and a file that is new.
    mixed = cells.where(F.col("source_file") == name).withColumns({"source_file": F.lit("mixed.csv"), "line_number": -F.col("line_number")})
    more = mixed.unionByName(mixed.limit(1)).unionByName(slashes)
    second = {r.source_file: r for r in deliveries.load_deliveries(more, bronze, work).collect()}
    assert (second["mixed.csv"].status, second["mixed.csv"].written_rows) == ("resent", 0)
    assert second["mixed.csv"].original_file == second[name].original_file
    assert second["new.csv"].status == "loaded" and second["new.csv"].written_rows > 0
    every = deliveries.loaded_rows(spark, work)
    assert every.count() == count + second["new.csv"].written_rows == every.select("id").distinct().count()
    assert every.where("report_date = '2024-02-29'").count() >= second["new.csv"].written_rows


def test_unfinished_load_is_invisible(spark, small_dir, work):
    """Rows of a load that never reached the ledger are neither read nor missed by the next run."""
    cells, bronze = read_table(spark, small_dir, "report_csv"), read_table(spark, small_dir, "bronze_reports")
    deliveries.load_deliveries(cells, bronze, work)
    count = deliveries.loaded_rows(spark, work).count()
    bronze.limit(5).write.parquet(f"{work}/bronze_reports/load=broken")
    assert deliveries.loaded_rows(spark, work).count() == count


def test_one_row_for_each_report(spark, data_root):
    bronze = read_table(spark, os.path.join(data_root, "sf0.001"), "bronze_reports")
    doubled = bronze.unionByName(bronze.withColumns({"id": F.col("id") + 10**9, "vegetable": F.concat(F.lit(" "), "vegetable")}))
    copies = unique_reports.report_copies(doubled)
    kept = unique_reports.unique_reports(doubled, copies)
    assert kept.agg(F.sum("copies")).first()[0] == doubled.count()
    assert rows(kept.select("id")) == rows(unique_reports.unique_reports(bronze, unique_reports.report_copies(bronze)).select("id"))
    assert unique_reports.report_copies(kept).count() == 0
