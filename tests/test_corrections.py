"""Rebuilt layers, the price board, and corrections of names, empty columns and closed weeks."""

import json
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freshlane.operators.names import official_names, with_official_names
from freshlane.operators.raw_fields import fill_from_raw
from freshlane.operators.restatements import weekly_restatements
from freshlane.plans.rebuild import rebuild_layers
from freshlane.schemas import BRONZE
from freshlane.sources.layers import read_table
from freshlane.sources.topic import TopicSource
from freshlane.streaming import prices


@pytest.fixture
def work() -> str:
    return tempfile.mkdtemp(prefix="freshlane-corrections-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def bronze(spark, *reports):
    return spark.createDataFrame([{"id": i, **report} for i, report in enumerate(reports)], BRONZE)


def test_price_board_in_any_order(spark, small_dir, work):
    """Files arrive newest first, some after a restart and some twice; the board equals one made in a single batch."""
    messages = read_table(spark, small_dir, "report_messages")
    parts = [messages.where(F.pmod(F.hash("offset"), F.lit(3)) == i) for i in range(3)]
    source = TopicSource(path=f"{work}/topic/*.parquet")

    def run():
        prices.prices_stream(spark, source, f"{work}/prices", f"{work}/checkpoint", max_per_trigger=1)
        return rows(prices.price_board(spark, f"{work}/prices"))

    parts[2].coalesce(1).write.parquet(f"{work}/topic/2.parquet")
    early = run()
    assert early == rows(prices.latest_prices(parts[2]))
    for i in (1, 0):
        parts[i].coalesce(1).write.parquet(f"{work}/topic/{i}.parquet")
    parts[2].withColumn("offset", F.col("offset") + 10**6).coalesce(1).write.parquet(f"{work}/topic/again.parquet")
    whole = run()
    assert whole == rows(prices.latest_prices(messages)) != early
    assert run() == whole


def test_price_board_ties(spark):
    """Made-up messages: equal dates are settled by send time, then by text; a missing price never wins."""
    def message(day, price, **more):
        return json.dumps({"Report_Date": day, "Vegetable": " Leek", "Top_District": "North", "Market_Price": price, **more})

    texts = [
        message("2024-01-02", 5), message("2024-01-02", 6, kafka_timestamp="2024-01-02T08", Buyer_Price=4),
        message("2024-01-02", 7, kafka_timestamp=20250101), message("2024-01-01", 8, kafka_timestamp="2024-01-03"),
        message("2024-01-09", 0), message("2024-01-09", "none"), message("2024-02-30", 9), "[]",
    ]
    messages = spark.createDataFrame([("t", 0, i, bytearray(text.encode())) for i, text in enumerate(texts)],
                                     "topic string, partition int, offset long, value binary")
    assert rows(prices.latest_prices(messages)) == [("Leek", "North", date(2024, 1, 2), Decimal("6.00"), Decimal("4.00"), None)]


def test_rebuild_counts_each_report_once(spark, small_dir, work):
    cells, messages = read_table(spark, small_dir, "report_csv"), read_table(spark, small_dir, "report_messages")
    first = rebuild_layers(cells, messages, f"{work}/1", F.localtimestamp(), view="rebuilt_1")
    assert first.accepted == first.published.agg(F.sum("records_aggregated")).first()[0] > 0 < first.rejected
    raw = spark.read.parquet(f"{work}/1/bronze_reports")
    assert raw.count() == raw.select("id").distinct().count() == first.raw >= first.accepted + first.rejected

    again = cells.unionByName(cells.withColumn("source_file", F.lit("resent.csv"))).orderBy(F.desc("line_number"))
    retried = messages.withColumn("offset", F.col("offset") + 10**6).unionByName(messages)
    second = rebuild_layers(again, retried, f"{work}/2", F.localtimestamp(), view="rebuilt_2")
    assert (second.accepted, second.rejected) == (first.accepted, first.rejected) and second.raw == 2 * first.raw
    assert rows(second.published.drop("id", "calculated_at")) == rows(first.published.drop("id", "calculated_at"))


def test_rebuild_from_nothing(spark, small_dir, work):
    cells, messages = read_table(spark, small_dir, "report_csv"), read_table(spark, small_dir, "report_messages")
    built = rebuild_layers(cells.limit(0), messages.limit(0), work, F.localtimestamp(), view="rebuilt_0")
    assert (built.raw, built.accepted, built.rejected, built.published.count()) == (0, 0, 0, 0)


def test_columns_filled_from_the_record(spark):
    """Made-up records: each kind of JSON value, markers for missing values, and records that are no object."""
    record = {"Avg_Temp_C": 31.5, "Avg_Humidity": " 60 ", "Transport_Cost_per_KG": "N/A", "Wastage_Cost": True, "Is_Monsoon": "TRUE",
              "Item_Type": "None", "Price_Source": 7, "Export_Demand": "-", "wastage_reasons": "heat", "Validation_Links": " a "}
    stored = bronze(spark, {"raw": json.dumps(record), "item_type": None}, {"raw": json.dumps(record), "item_type": "Root"},
                    {"raw": json.dumps([record])}, {"raw": json.dumps(record) + "{}"}, {"raw": None}, {"raw": '{"Is_Monsoon": false}'})
    filled = fill_from_raw(stored)
    found = filled.orderBy("id").collect()
    assert (found[0].avg_temp_c, found[0].avg_humidity, found[0].transport_cost_per_kg, found[0].wastage_cost) == (Decimal("31.5"), 60, None, None)
    assert (found[0].is_monsoon, found[0].item_type, found[0].price_source, found[0].export_demand) == (True, "None", None, None)
    assert (found[0].wastage_reasons, found[0].validation_links) == (None, " a ")
    assert found[1].item_type == "Root" and found[1].is_monsoon is True and found[5].is_monsoon is False
    assert found[2:5] == stored.orderBy("id").collect()[2:5]
    assert fill_from_raw(filled).orderBy("id").collect() == found


def test_official_names(spark):
    spellings = ["Bitter Gourd", "bitter  gourd\t", "BITTER GOURD", "BITTER  GOURD ", "Éndive", "éndive", "Endive", " 　", "", None]
    stored = bronze(spark, *({"vegetable": spelling, "top_district": "North"} for spelling in spellings))
    names = official_names(stored)
    official = {r.spelling: r.official_name for r in names.where("field = 'vegetable'").collect()}
    assert {official[s] for s in spellings[:4]} == {"BITTER GOURD"}
    assert [official[s] for s in spellings[4:9]] == ["Éndive", "Éndive", "Endive", None, None]
    assert names.where("field = 'vegetable'").agg(F.sum("records")).first()[0] == 9
    renamed = with_official_names(stored, names)
    assert renamed.count() == stored.count() and renamed.columns == stored.columns
    assert official_names(renamed).where("spelling <> official_name or official_name is null").count() == 0


def test_late_reports_restate_closed_weeks(spark):
    """One week with a report before its close, one at the very moment of the close and one without a load time."""
    def report(day, wasted, loaded, vegetable="Leek"):
        return {"report_date": date.fromisoformat(day), "vegetable": vegetable, "production_kg": Decimal(100), "wasted_kg": Decimal(wasted),
                "ingested_at_utc": loaded and datetime.fromisoformat(loaded).replace(tzinfo=timezone.utc)}

    stored = bronze(
        spark, report("2024-01-01", 10, "2024-01-07T23:59:59"), report("2024-01-07", 60, "2024-01-08T00:00:00"), report("2024-01-03", 80, None),
        report("2024-01-08", 10, "2024-01-09T00:00:00"), report("2024-01-09", 30, None, "Okra"),
    )
    found = {r.vegetable: r for r in weekly_restatements(stored).collect()}
    leek, okra = found["Leek"], found["Okra"]
    assert len(found) == 2 and (leek.report_date, leek.known_records, leek.late_records) == (date(2024, 1, 1), 1, 2)
    assert (leek.wasted_kg_at_close, leek.wasted_kg_now, leek.risk_at_close, leek.risk_now) == (10, 150, "low", "high")
    assert (okra.known_records, okra.wasted_kg_at_close, okra.risk_at_close, okra.risk_now, okra.last_arrival) == (0, None, None, "medium", None)
