"""Hand-worked cases for cleaning, constraint profiles, weekly rollup and forecasts."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freshlane.operators import forecast, gold
from freshlane.schemas import BRONZE, SILVER

BASE = dict(report_date=date(2024, 1, 1), vegetable="Tomato", top_district="Salem",
            production_kg="1000", wasted_kg="200", wastage_percent="20",
            farmer_price="10", market_price="15", buyer_price="12")

T, F_, N = True, False, None
ALL = {"basic", "strict", "tolerant"}

# (case, change to the base row,
#  validated: percent, cost, high, anomaly, complete, score; profiles rejecting it,
#  recomputed: the same)
SILVER_CASES = [
    (1, {}, ("20.00", "2000.00", F_, F_, T, 100), set(), ("20.00", "2000.00", F_, F_, T, 100), set()),
    (2, {"wasted_kg": "300", "wastage_percent": "30", "market_price": "20"},
     ("30.00", "3000.00", F_, F_, T, 100), set(), ("30.00", "3000.00", F_, F_, T, 100), set()),
    (3, {"wasted_kg": "300.04", "wastage_percent": "30", "market_price": "20.01"},
     ("30.00", "3000.40", F_, T, T, 100), set(), ("30.00", "3000.40", T, T, T, 100), set()),
    (4, {"production_kg": "0"}, ("20.00", "2000.00", F_, F_, T, 100), set(),
     ("0.00", "2000.00", F_, F_, T, 100), {"strict"}),
    (5, {"production_kg": None}, ("20.00", "2000.00", F_, F_, F_, 50), set(),
     ("0.00", "2000.00", F_, F_, T, 75), set()),
    (6, {"wasted_kg": None}, ("20.00", None, F_, F_, T, 50), set(), (None, None, None, F_, T, 75), set()),
    (7, {"wasted_kg": "1200", "wastage_percent": "120"}, (None, "12000.00", T, F_, T, 75), set(),
     ("120.00", "12000.00", T, F_, T, 100), ALL),
    (8, {"wastage_percent": None}, (None, "2000.00", None, F_, T, 100), set(),
     ("20.00", "2000.00", F_, F_, T, 100), set()),
    (9, {"farmer_price": "-1"}, ("20.00", "-200.00", F_, T, T, 100), set(),
     ("20.00", "-200.00", F_, T, T, 100), ALL),
    (10, {"vegetable": None}, ("20.00", "2000.00", F_, F_, F_, 0), ALL,
     ("20.00", "2000.00", F_, F_, F_, 50), ALL),
    (11, {"top_district": None}, ("20.00", "2000.00", F_, F_, F_, 0), ALL,
     ("20.00", "2000.00", F_, F_, T, 100), ALL),
    (12, {"market_price": "8"}, ("20.00", "2000.00", F_, F_, T, 100), {"strict"},
     ("20.00", "2000.00", F_, F_, T, 100), {"strict"}),
    (13, {"market_price": "7.99"}, ("20.00", "2000.00", F_, F_, T, 100), {"strict", "tolerant"},
     ("20.00", "2000.00", F_, F_, T, 100), {"strict", "tolerant"}),
    (14, {"wastage_percent": "20.5"}, ("20.50", "2000.00", F_, F_, T, 100), {"strict"},
     ("20.00", "2000.00", F_, F_, T, 100), set()),
    (15, {"wastage_percent": "20.51"}, ("20.51", "2000.00", F_, F_, T, 100), {"strict", "tolerant"},
     ("20.00", "2000.00", F_, F_, T, 100), set()),
]


def _bronze(spark, rows):
    data = []
    for i, change in rows:
        r = {**BASE, **change}
        data.append({
            **{c: None for c in BRONZE.fieldNames()},
            **{k: (Decimal(v) if k.endswith(("_kg", "_percent", "_price")) and v is not None else v)
               for k, v in r.items()},
            "id": i,
        })
    return spark.createDataFrame(data, BRONZE)


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.fixture(scope="module")
def bronze(spark):
    return _bronze(spark, [(c[0], c[1]) for c in SILVER_CASES])


# Gold cases: one pair's whole history as (day of January 2024, percent), the
# week asked for, and the expected mean, trend, forecast, risk in the
# forecast rules and risk in the threshold rules.
GOLD_CASES = [
    ("a", [(1, "30"), (7, "20"), (8, "30")], 1, "25.00", "increasing", "26.25", "low", "low"),
    ("b", [(1, "30"), (7, "20"), (8, "30")], 8, "30.00", "increasing", "31.50", "medium", "medium"),
    ("c", [(1, "50"), (8, "30")], 8, "30.00", "decreasing", "28.50", "low", "medium"),
    ("d", [(1, "45")], 1, "45.00", "stable", "0.00", "low", "high"),
    ("e", [(1, "20"), (2, "22")], 1, "21.00", "stable", "21.00", "low", "low"),
    ("f", [(1, "13"), (2, "11.7")], 1, "12.35", "decreasing", "11.73", "low", "low"),
    ("g", [(1, "1"), (8, "1.9")], 8, "1.90", "increasing", "1.99", "low", "low"),
    ("h", [(1, "40"), (2, "40"), (3, "40.01")], 1, "40.00", "stable", "40.00", "low", "high"),
    ("i", [(1, "50"), (8, "98")], 8, "98.00", "increasing", "100.00", "high", "high"),
]


@pytest.fixture(scope="module")
def history(spark):
    rows, key = [], 0
    for case, points, *_ in GOLD_CASES:
        for day, pct in points:
            key += 1
            rows.append({**{c: None for c in SILVER.fieldNames()}, "id": key, "bronze_id": key,
                         "report_date": date(2024, 1, day), "vegetable": f"veg-{case}",
                         "top_district": "Salem", "wastage_percent": Decimal(pct)})
    return spark.createDataFrame(rows, SILVER)


def _week(df, case, day):
    monday = date(2024, 1, 1) if day < 8 else date(2024, 1, 8)
    rows = df.where((F.col("vegetable") == f"veg-{case}") & (F.col("report_date") == monday)).collect()
    assert len(rows) == 1
    return rows[0]


def test_forecast_rules(history):
    built = forecast.forecast_gold(history)
    for case, _, day, mean, trend, fc, risk, _ in GOLD_CASES:
        r = _week(built, case, day)
        got = (r["avg_wastage_percent"], r["wastage_trend"], r["predicted_wastage_next_week"],
               r["risk_level"])
        assert got == (Decimal(mean), trend, Decimal(fc), risk), f"case {case}: {got}"


def test_threshold_rules(history):
    built = gold.threshold_gold(history)
    for case, _, day, mean, _, _, _, risk in GOLD_CASES:
        r = _week(built, case, day)
        assert (r["avg_wastage_percent"], r["risk_level"], r["wastage_trend"],
                r["predicted_wastage_next_week"]) == (Decimal(mean), risk, "stable", Decimal("0.00"))


def test_recommendation_follows_unrounded_mean(history):
    r = _week(gold.threshold_gold(history), "h", 1)
    assert r["recommendation_text"] == "Immediate action needed: High wastage detected"
    r = _week(gold.threshold_gold(history), "a", 1)
    assert r["recommendation_text"] == "Good performance: Low wastage levels"


def test_forecast_text_rounding_matches_python(spark):
    """The forecast goes through the double's decimal text, as Python's str() does."""
    from decimal import ROUND_HALF_UP

    xs = [Decimal(i) / 100 for i in range(0, 10001, 7)]
    df = spark.createDataFrame([(x,) for x in xs], "x decimal(5,2)")
    for trend, factor in (("increasing", 1.05), ("decreasing", 0.95)):
        got = df.select("x", forecast.forecast_value(F.col("x").cast("double"), F.lit(trend))
                        .alias("f")).collect()
        for r in got:
            v = float(r["x"]) * factor
            v = min(v, 100.0) if trend == "increasing" else max(v, 0.0)
            want = Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert r["f"] == want, (r["x"], trend, r["f"], want)
