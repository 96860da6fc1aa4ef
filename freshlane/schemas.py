"""Column layouts of the three layers and of the report inputs.

Types follow the warehouse: bronze keeps measures as decimal(18,6), silver
narrows them to the stored precision, gold widens totals to decimal(22,2)
so that large sums do not overflow.
"""

from __future__ import annotations

from pyspark.sql import types as T

D18 = T.DecimalType(18, 6)
D12 = T.DecimalType(12, 2)
D8 = T.DecimalType(8, 2)
D5 = T.DecimalType(5, 2)
D22 = T.DecimalType(22, 2)

# The eleven report fields, under the header names of the report files.
REPORT_FIELDS = [
    "Report_Date", "Vegetable", "Quality_Grade", "Season", "Top_District",
    "Production_KG", "Wasted_KG", "Wastage_Percent", "Market_Price",
    "Buyer_Price", "Farmer_Price",
]

# Header names the report files carry beyond the eleven report fields.
EXTRA_REPORT_FIELDS = [
    "Actual_Price_Diff", "Avg_Temp_C", "Avg_Humidity", "Transport_Cost_per_KG",
    "Wastage_Cost", "Avoidable_Wastage_KG_10pct", "Avoidable_Loss_INR_10pct",
    "Is_Monsoon", "Item_Type", "Price_Source", "Export_Demand",
    "Wastage_Reasons", "Validation_Links",
]

# Report field -> bronze column, for the text and number fields.
TEXT_FIELDS = {
    "Vegetable": "vegetable",
    "Quality_Grade": "quality_grade",
    "Season": "season",
    "Top_District": "top_district",
}
NUMBER_FIELDS = {
    "Production_KG": "production_kg",
    "Wasted_KG": "wasted_kg",
    "Wastage_Percent": "wastage_percent",
    "Market_Price": "market_price",
    "Buyer_Price": "buyer_price",
    "Farmer_Price": "farmer_price",
}


def _fields(spec):
    return T.StructType([T.StructField(n, t, True) for n, t, _ in spec])


BRONZE_SPEC = [
    ("id", T.LongType(), "Surrogate key, rising with ingestion order"),
    ("raw", T.StringType(), "The record as received, as JSON text"),
    ("report_date", T.DateType(), "Date the report describes"),
    ("vegetable", T.StringType(), "Vegetable name as received"),
    ("quality_grade", T.StringType(), "Quality grade as received (A, B, C)"),
    ("season", T.StringType(), "Season as received"),
    ("top_district", T.StringType(), "District that produced most of it"),
    ("production_kg", D18, "Kilograms produced"),
    ("wasted_kg", D18, "Kilograms wasted"),
    ("wastage_percent", D18, "Wastage percent as reported"),
    ("market_price", D18, "Market price, rupees per kg"),
    ("buyer_price", D18, "Buyer price, rupees per kg"),
    ("farmer_price", D18, "Farmer price, rupees per kg"),
    ("ingested_at_utc", T.TimestampType(), "Load time"),
    ("actual_price_diff", D18, "Not filled by the loaders"),
    ("avg_temp_c", D18, "Not filled by the loaders"),
    ("avg_humidity", D18, "Not filled by the loaders"),
    ("transport_cost_per_kg", D18, "Not filled by the loaders"),
    ("wastage_cost", D18, "Not filled by the loaders"),
    ("avoidable_wastage_kg_10pct", D18, "Not filled by the loaders"),
    ("avoidable_loss_inr_10pct", D18, "Not filled by the loaders"),
    ("is_monsoon", T.BooleanType(), "Not filled by the loaders"),
    ("item_type", T.StringType(), "Not filled by the loaders"),
    ("price_source", T.StringType(), "Not filled by the loaders"),
    ("export_demand", T.StringType(), "Not filled by the loaders"),
    ("wastage_reasons", T.StringType(), "Not filled by the loaders"),
    ("validation_links", T.StringType(), "Not filled by the loaders"),
]

SILVER_SPEC = [
    ("id", T.LongType(), "Surrogate key of the cleaned row"),
    ("bronze_id", T.LongType(), "The bronze row this row was cleaned from"),
    ("report_date", T.DateType(), "Date the report describes"),
    ("vegetable", T.StringType(), "Vegetable, spaces trimmed"),
    ("top_district", T.StringType(), "District, spaces trimmed"),
    ("season", T.StringType(), "Season, spaces trimmed"),
    ("quality_grade", T.StringType(), "Grade, spaces trimmed"),
    ("production_kg", D12, "Kilograms produced"),
    ("wasted_kg", D12, "Kilograms wasted"),
    ("wastage_percent", D5, "Wastage percent"),
    ("farmer_price", D8, "Farmer price, rupees per kg"),
    ("market_price", D8, "Market price, rupees per kg"),
    ("buyer_price", D8, "Buyer price, rupees per kg"),
    ("price_gap_market_farmer", D8, "Market minus farmer price"),
    ("price_gap_market_buyer", D8, "Market minus buyer price"),
    ("total_wastage_cost", D12, "Wasted kg times farmer price"),
    ("is_high_wastage", T.BooleanType(), "Wastage above 30 percent"),
    ("is_price_anomaly", T.BooleanType(), "Market above twice the farmer price"),
    ("is_data_complete", T.BooleanType(), "Required fields present"),
    ("cleaned_at", T.TimestampNTZType(), "Time the row was cleaned"),
    ("data_quality_score", T.IntegerType(), "0 to 100, by missing fields"),
]

GOLD_SPEC = [
    ("id", T.LongType(), "Display key of the weekly row"),
    ("report_date", T.DateType(), "Monday of the week"),
    ("vegetable", T.StringType(), "Vegetable"),
    ("top_district", T.StringType(), "District"),
    ("total_production_kg", D22, "Kilograms produced in the week"),
    ("total_wasted_kg", D22, "Kilograms wasted in the week"),
    ("avg_wastage_percent", D5, "Unweighted mean wastage percent"),
    ("total_wastage_cost", D22, "Wastage cost in the week"),
    ("avg_farmer_price", D8, "Mean farmer price"),
    ("avg_market_price", D8, "Mean market price"),
    ("avg_price_gap", D8, "Mean market minus farmer price"),
    ("predicted_wastage_next_week", D5, "Rule-based forecast of next week's percent"),
    ("wastage_trend", T.StringType(), "stable, increasing or decreasing"),
    ("risk_level", T.StringType(), "low, medium or high"),
    ("utilization_potential_kg", D22, "Recoverable share of the wasted kg"),
    ("potential_savings", D22, "Recoverable share of the wastage cost"),
    ("recommendation_text", T.StringType(), "Advice by mean wastage"),
    ("calculated_at", T.TimestampNTZType(), "Time the row was computed"),
    ("records_aggregated", T.LongType(), "Silver rows in the group"),
]

BRONZE = _fields(BRONZE_SPEC)
SILVER = _fields(SILVER_SPEC)
GOLD = _fields(GOLD_SPEC)

LAYER_SPECS = {
    "bronze_reports": (BRONZE_SPEC, "Raw reports, one row per received record, append-only"),
    "silver_reports": (SILVER_SPEC, "Cleaned reports, at most one row per bronze row"),
    "gold_metrics": (GOLD_SPEC, "Weekly metrics per vegetable and district"),
}

BRONZE_COLUMNS = [n for n, _, _ in BRONZE_SPEC]
SILVER_COLUMNS = [n for n, _, _ in SILVER_SPEC]
GOLD_COLUMNS = [n for n, _, _ in GOLD_SPEC]

# Bronze columns that no loader fills; they stay null.
UNFILLED_BRONZE = BRONZE_SPEC[14:]

# Report file cells as read, before any parsing.
REPORT_CSV = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in REPORT_FIELDS + EXTRA_REPORT_FIELDS]
)

# A topic as read from the broker.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
