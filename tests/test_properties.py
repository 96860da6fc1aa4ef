"""Reruns, restarts, batch splits and repartitioning do not change results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from freshlane.operators import forecast, gold
from freshlane.sources.layers import read_table
from freshlane.sources.topic import TopicSource, bronze_from_messages
from freshlane.streaming.bronze_to_silver import bronze_stream_to_silver
from freshlane.streaming.topic_ingest import IngestPaths, read_batches, topic_to_bronze


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _scratch():
    return tempfile.mkdtemp(prefix="freshlane-prop-")


def test_records_aggregated_sum_to_silver_rows(spark, small_dir):
    s = read_table(spark, small_dir, "silver_reports")
    total = gold.threshold_gold(s).agg(F.sum("records_aggregated")).first()[0]
    assert total == s.count()


def test_partitioning_changes_nothing(spark, small_dir):
    s = read_table(spark, small_dir, "silver_reports")
    cols = ["report_date", "vegetable", "top_district", "avg_wastage_percent",
            "predicted_wastage_next_week", "wastage_trend", "risk_level", "records_aggregated"]
    one = _rows(forecast.forecast_gold(s.coalesce(1)), cols)
    many = _rows(forecast.forecast_gold(s.repartition(13, "id")), cols)
    assert one == many


BRONZE_KEYS = ["id", "raw", "report_date", "vegetable", "production_kg", "farmer_price"]


def test_topic_stream_restart_and_split(spark, small_dir):
    messages = read_table(spark, small_dir, "report_messages")
    # Spread the topic over several files so that triggers can split it.
    landing = _scratch() + "/topic"
    messages.repartition(4).write.parquet(landing)
    source = TopicSource(kind="files", path=landing)
    expected = _rows(bronze_from_messages(messages), BRONZE_KEYS)

    work = _scratch()
    paths = IngestPaths(f"{work}/bronze", f"{work}/quarantine", f"{work}/ckpt")
    topic_to_bronze(spark, source, paths, max_per_trigger=1)
    assert _rows(read_batches(spark, paths.bronze), BRONZE_KEYS) == expected
    # A restart from the same checkpoint finds nothing new.
    topic_to_bronze(spark, source, paths)
    assert read_batches(spark, paths.bronze).count() == len(expected)
    bad = read_batches(spark, paths.quarantine).count()
    assert bad + len(expected) == messages.count()


def test_csv_scan_reads_by_header_name(spark):
    from freshlane.sources.csv_reports import bronze_rows, csv_scan, unparsable_cells

    folder = _scratch()
    # Made-up report lines for the test, with columns in an unusual order.
    text = (
        'Vegetable,Report_Date,Production_KG,Wasted_KG,Top_District,Farmer_Price\n'
        '"Okra ""fresh""",2024-01-05, 7.25 ,1.2E2,Salem,NA\n'
        'Okra,2024-02-30,abc,1,Salem,10\n'
    )
    with open(os.path.join(folder, "r.csv"), "w") as fh:
        fh.write(text)
    cells = csv_scan(spark, folder)
    rows = bronze_rows(cells).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["vegetable"] == 'Okra "fresh"'
    assert str(r["production_kg"]) == "7.250000" and str(r["wasted_kg"]) == "120.000000"
    assert r["farmer_price"] is None and r["top_district"] == "Salem"
    bad = sorted((b["column"], b["value"]) for b in unparsable_cells(cells).collect())
    assert bad == [("Production_KG", "abc"), ("Report_Date", "2024-02-30")]
