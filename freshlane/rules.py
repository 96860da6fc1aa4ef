"""Business thresholds and fixed texts of the pipeline.

Thresholds are defaults; operators take them as parameters.
"""

from __future__ import annotations

from decimal import Decimal

# Silver flags.
HIGH_WASTAGE_PERCENT = Decimal("30")
PRICE_ANOMALY_FACTOR = Decimal("2")

# Gold recommendation and threshold risk bands, on the unrounded weekly mean.
HIGH_RISK_PERCENT = Decimal("40")
MEDIUM_RISK_PERCENT = Decimal("25")

# Share of the wasted kilograms and of the wastage cost counted as recoverable.
RECOVERABLE_SHARE = Decimal("0.7")

# Trend bands (last against previous value) and forecast factors, in doubles.
TREND_UP_FACTOR = 1.1
TREND_DOWN_FACTOR = 0.9
FORECAST_UP_FACTOR = 1.05
FORECAST_DOWN_FACTOR = 0.95
FORECAST_CAP = 100.0

# Recommendation texts, from most to least urgent.
RECOMMEND_HIGH = "Immediate action needed: High wastage detected"
RECOMMEND_MEDIUM = "Optimization opportunity: Moderate wastage"
RECOMMEND_LOW = "Good performance: Low wastage levels"

TREND_STABLE = "stable"
TREND_UP = "increasing"
TREND_DOWN = "decreasing"

RISK_LOW = "low"
RISK_MEDIUM = "medium"
RISK_HIGH = "high"

# Cell texts that mean "no value" in report files.
MISSING_MARKERS = ["", "NA", "N/A", "nan", "-"]

# Constraint profile tolerances.
PERCENT_TOLERANCE = Decimal("0.5")
PRICE_FLOOR_RATIO = Decimal("0.8")

# Expected row count of a full report load.
EXPECTED_LOAD_ROWS = 600

# Text length limits of the silver columns.
TEXT_LIMITS = {"vegetable": 100, "top_district": 100, "season": 50, "quality_grade": 10}
