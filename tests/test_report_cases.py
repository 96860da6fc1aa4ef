"""Hand-worked reports over a few rows with nulls, blanks, ties and repeats."""

from datetime import date
from decimal import Decimal

import pytest

from freshlane.operators import reports

RAW = (
    "id long, report_date date, vegetable string, top_district string, "
    "wasted_kg decimal(18,6), wastage_percent decimal(18,6), market_price decimal(18,6)"
)
CLEANED = (
    "id long, bronze_id long, vegetable string, wastage_percent decimal(5,2), total_wastage_cost decimal(12,2), "
    "is_data_complete boolean, is_high_wastage boolean, data_quality_score int"
)
NEW_YEAR, THIRD, FEBRUARY = date(2024, 1, 1), date(2024, 1, 3), date(2024, 2, 1)


def amounts(*values):
    return tuple(None if v is None else Decimal(v) for v in values)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([
        (1, NEW_YEAR, "Tomato", "Salem", *amounts("10", "20", "10")),
        (2, NEW_YEAR, "Tomato", "Salem", *amounts("10", "20", "10")),
        (3, THIRD, "tomato", "Erode", *amounts("20.005", None, None)),
        (4, None, "", None, *amounts("5", "0", "20")),
        (5, THIRD, None, "", *amounts(None, "50", "30")),
        (6, FEBRUARY, "Onion", "Ariyalur", *amounts("20", None, None)),
    ], RAW)


@pytest.fixture(scope="module")
def cleaned(spark):
    return spark.createDataFrame([
        (1, 1, "Tomato", *amounts("30", "100"), True, True, 100),
        (2, 2, "Tomato", *amounts("0", "7"), True, None, 50),
        (3, 2, "Onion", *amounts("15", None), False, False, None),
        (4, 99, "Okra", *amounts(None, "9"), None, True, 75),
        (5, None, "Beans", *amounts("15", "50.50"), True, False, 75),
        (6, 99, "Carrot", *amounts("1", "1"), False, False, 0),
    ], CLEANED)


@pytest.fixture(scope="module")
def weekly(spark):
    rows = [(*amounts("10.01"), "high"), (*amounts("10.02"), "medium"), (None, "High"), (None, None)]
    return spark.createDataFrame(rows, "avg_wastage_percent decimal(5,2), risk_level string")


def found(df):
    return [tuple(row) for row in df.collect()]


def test_layer_counts(raw, cleaned, weekly):
    assert found(reports.layer_counts(raw, cleaned, weekly)) == [("bronze", 6), ("silver", 6), ("gold", 4)]
    empty = found(reports.layers_populated(raw, cleaned.limit(0), weekly.limit(0)))
    assert empty == [("bronze", 6, True), ("silver", 0, False), ("gold", 0, True)]


def test_whole_table_reports(raw):
    mean, shares = Decimal("22.50"), amounts("83.33", "66.67", "66.67")
    assert found(reports.distinct_counts(raw)) == [(4, 4)]
    assert found(reports.date_span(raw)) == [(NEW_YEAR, FEBRUARY, 31)]
    assert found(reports.mean_wastage(raw)) == [(mean,)]
    assert found(reports.completeness(raw)) == [shares]
    assert found(reports.load_verification(raw, 6)) == [(6, 4, 4, mean, True)]
    assert found(reports.load_verification(raw, 7)) == [(6, 4, 4, mean, False)]
    assert found(reports.quality_report(raw)) == [(6, 4, 4, NEW_YEAR, FEBRUARY, mean, *shares)]


def test_whole_table_reports_of_an_empty_table(raw):
    none = raw.limit(0)
    assert found(reports.date_span(none)) == [(None, None, None)]
    assert found(reports.completeness(none)) == [(None, None, None)]
    assert found(reports.load_verification(none, 0)) == [(0, 0, 0, None, True)]


def test_reports_by_vegetable(raw):
    assert found(reports.item_profile(raw)) == [
        ("Tomato", 2, *amounts("20", "10")), (None, 1, *amounts("50", "30")), ("", 1, *amounts("0", "20")),
        ("Onion", 1, None, None), ("tomato", 1, None, None),
    ]
    assert found(reports.item_counts(raw)) == [("Tomato", 2), ("", 1), ("Onion", 1), ("tomato", 1)]
    assert sorted(found(reports.item_shares(raw))) == [
        ("", 1, 0.2), ("Onion", 1, 0.2), ("Tomato", 2, 0.4), ("tomato", 1, 0.2)
    ]
    assert found(reports.distinct_items(raw)) == [("",), ("Onion",), ("Tomato",), ("tomato",)]


def test_daily_volume_and_preview(raw):
    assert found(reports.daily_volume(raw)) == [(NEW_YEAR, 2), (THIRD, 2), (FEBRUARY, 1)]
    assert [row["id"] for row in reports.preview(raw, 3).collect()] == [1, 2, 3]
    assert reports.preview(raw, 15).count() == 6


def test_top_districts(raw):
    # No known waste ranks first; equal waste ranks by name; half a hundredth rounds up.
    assert found(reports.top_districts(raw, 4)) == [
        ("", None, 1, Decimal(50)), ("Erode", Decimal("20.01"), 1, None),
        ("Ariyalur", Decimal(20), 1, None), ("Salem", Decimal(20), 2, Decimal(20)),
    ]


def test_cleaned_layer_summaries(cleaned):
    assert found(reports.silver_stats(cleaned)) == [(6, 3, 2, 60.0)]
    assert found(reports.wastage_sanity(cleaned)) == [(5, 0, 15.25, True)]
    assert found(reports.wastage_kpis(cleaned)) == [(15.25, Decimal(30), Decimal("151.50"))]
    assert found(reports.wastage_kpis(cleaned.where("wastage_percent = 0"))) == [(0.0, None, Decimal(0))]


def test_wastage_sanity_fails_on_one_value_above_a_hundred(spark):
    rows = spark.createDataFrame([amounts("100.01"), amounts("1")], "wastage_percent decimal(5,2)")
    assert found(reports.wastage_sanity(rows)) == [(2, 1, 50.505, False)]


def test_top_items_and_snapshot(raw, cleaned, weekly):
    top = [("Okra", None), ("Beans", 15.0), ("Onion", 15.0)]
    assert found(reports.top_items(cleaned)) == top
    assert sorted(found(reports.kpi_snapshot(raw, cleaned, weekly)), key=str) == sorted([
        ("bronze_layer_row_count", None, 6.0), ("silver_layer_row_count", None, 6.0),
        ("gold_layer_row_count", None, 4.0), ("total_wastage_percentage", None, 15.25),
        ("avoidable_loss_cost", None, 151.5), *(("top_vegetable_wastage", *item) for item in top),
    ], key=str)


def test_weekly_layer_summary(weekly):
    # 10.015 rounds away from zero; risk names are compared exactly.
    assert found(reports.gold_stats(weekly)) == [(4, Decimal("10.02"), 1, 1)]
