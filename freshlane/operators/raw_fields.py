"""Fill raw-layer columns that the loaders leave empty from the record kept as received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlane.functions.numbers import strict_decimal
from freshlane.functions.text import missing_to_null
from freshlane.schemas import BRONZE_COLUMNS, EXTRA_REPORT_FIELDS, UNFILLED_BRONZE
from freshlane.sources.topic import is_json_object

# Column -> its header name in report files, which is also its key in the record.
RECORD_KEYS = dict(zip((name for name, _, _ in UNFILLED_BRONZE), EXTRA_REPORT_FIELDS))


def fill_from_raw(bronze: DataFrame) -> DataFrame:
    """Raw rows with each null among the unfilled columns taken from ``raw``; values already there stay.

    Number columns take JSON numbers and number texts, the yes-or-no column true and false
    in either form, text columns JSON texts only. Missing-value markers, other values and
    records that are not one JSON object leave null. The record is parsed once for all columns.
    """
    fields = T.StructType([T.StructField(key, T.VariantType()) for key in RECORD_KEYS.values()])
    record = F.when(is_json_object(F.col("raw")), F.from_json("raw", fields))
    parsed = bronze.withColumn("_record", record)
    values = {}
    for name, dtype, _ in UNFILLED_BRONZE:
        node = F.col("_record")[RECORD_KEYS[name]]
        text = missing_to_null(F.try_variant_get(node, "$", "string"))
        if isinstance(dtype, T.DecimalType):
            value = strict_decimal(text)
        elif isinstance(dtype, T.BooleanType):
            value = F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
        else:
            value = F.when(F.schema_of_variant(node) == "STRING", text)
        values[name] = F.coalesce(F.col(name), value)
    return parsed.select(*(values.get(c, F.col(c)).alias(c) for c in BRONZE_COLUMNS))


def _fill_sql() -> str:
    from freshlane.sources.csv_reports import _number, _present

    columns = []
    for name, dtype, _ in UNFILLED_BRONZE:
        path = f"'$.{RECORD_KEYS[name]}'"
        kind, text = f"json_type(record, {path})", f"json_extract_string(record, {path})"
        if isinstance(dtype, T.DecimalType):
            value = f"CASE WHEN {kind} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND {_present(text)} THEN {_number(text)} END"
        elif isinstance(dtype, T.BooleanType):
            value = f"CASE WHEN {kind} IN ('VARCHAR', 'BOOLEAN') AND lower({text}) IN ('true', 'false') THEN lower({text}) = 'true' END"
        else:
            value = f"CASE WHEN {kind} = 'VARCHAR' AND {_present(text)} THEN {text} END"
        columns.append(f"coalesce({name}, {value}) AS {name}")
    return f"""
SELECT * EXCLUDE (record) REPLACE ({", ".join(columns)})
FROM (SELECT *, CASE WHEN json_valid(raw) AND json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT' THEN raw END AS record
      FROM bronze_reports)
"""


# Reference SQL (DuckDB) of the filled raw layer.
FILL_FROM_RAW_SQL = _fill_sql()
