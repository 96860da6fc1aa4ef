"""Number parsing and percent rounding against a brute-force Python version."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshlane.functions.numbers import lenient_decimal, strict_decimal

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SIX = Decimal("0.000001")


def python_parse(text, strip=True):
    """The parsing rule written out with Python's Decimal."""
    if text is None:
        return None
    t = text.strip(" ") if strip else text
    if not PLAIN.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(SIX, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 12 else None


number_text = st.one_of(
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,14}(\.[0-9]{0,9})?([eE][+-]?[0-9]{1,3})?[ ]?\Z"),
    st.sampled_from(["", "-", "NA", "nan", "inf", "1_000", "12,5", "12.5kg", "1e400",
                     "١٢", " 7.25 ", "\t7.25", ".5", "5.", "+.5e1", "999999999999.9999995",
                     "-0.0000005", "0.0000005"]),
)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(number_text, min_size=300, max_size=300))
def test_strict_and_lenient_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", strict_decimal(F.col("t")).alias("s"),
                    lenient_decimal(F.col("t")).alias("l")).collect()
    for r in got:
        assert r["s"] == python_parse(r["t"]), r["t"]
        lenient = python_parse(r["t"], strip=False)
        assert r["l"] == (lenient if lenient is not None else Decimal("0")), r["t"]


amounts = st.decimals(min_value=Decimal("-1000000"), max_value=Decimal("1000000"), places=6,
                      allow_nan=False, allow_infinity=False)
