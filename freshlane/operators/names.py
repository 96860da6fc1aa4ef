"""One official spelling for each vegetable and district.

Spellings that differ only in case and white space name the same thing. Rows are first
counted by spelling, so everything after that works on distinct spellings, and a name that
most rows share costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_FIELDS = ("vegetable", "top_district")


def tidy(name: Column) -> Column:
    """The name without outer white space and with one space for each inner run of it (any Unicode white space)."""
    return F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " "))


def official_names(bronze: DataFrame, fields=NAME_FIELDS) -> DataFrame:
    """field, spelling, official_name and records, for each distinct text in each of ``fields``.

    The official name is the tidy form that most rows of the thing have; ties go to the first
    in code point order. A spelling of nothing but white space has none.
    """
    stored = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("spelling")) for f in fields)))
    spellings = (
        bronze.select(stored.alias("stored")).select("stored.*").where("spelling is not null")
        .groupBy("field", "spelling").agg(F.count("*").alias("records"))
        .withColumn("tidy", tidy(F.col("spelling"))).withColumn("thing", F.lower("tidy"))
    )
    forms = spellings.groupBy("field", "thing", "tidy").agg(F.sum("records").alias("rows"))
    official = forms.groupBy("field", "thing").agg(F.min_by("tidy", F.struct(-F.col("rows"), "tidy")).alias("official"))
    return spellings.join(official, ["field", "thing"]).select(
        "field", "spelling", F.nullif("official", F.lit("")).alias("official_name"), "records"
    )


def with_official_names(bronze: DataFrame, names: DataFrame) -> DataFrame:
    """Raw rows with each spelling of ``names`` replaced by its official name; only spellings that change are joined."""
    columns = bronze.columns
    for field in NAME_FIELDS:
        changes = names.where((F.col("field") == field) & ~F.col("spelling").eqNullSafe(F.col("official_name"))).select(
            F.col("spelling").alias("_spelling"), F.col("official_name").alias("_official")
        )
        renamed = F.when(F.col("_spelling").isNull(), F.col(field)).otherwise(F.col("_official"))
        bronze = bronze.join(changes, F.col(field) == F.col("_spelling"), "left").withColumn(field, renamed).select(*columns)
    return bronze


def _names_sql() -> str:
    # Unicode white space: tab to carriage return, space, next line, no-break space and the spaces of other scripts.
    space = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    stored = " UNION ALL ".join(f"SELECT '{f}' AS field, {f} AS spelling FROM bronze_reports" for f in NAME_FIELDS)
    return f"""
WITH s AS (
  SELECT field, spelling, count(*) AS records, trim(regexp_replace(spelling, '{space}', ' ', 'g'), ' ') AS tidy
  FROM ({stored}) WHERE spelling IS NOT NULL GROUP BY field, spelling
), o AS (
  SELECT field, lower(tidy) AS thing, tidy FROM s GROUP BY field, tidy
  QUALIFY row_number() OVER (PARTITION BY field, lower(tidy) ORDER BY sum(records) DESC, tidy) = 1
)
SELECT s.field, spelling, nullif(o.tidy, '') AS official_name, records
FROM s JOIN o ON o.field = s.field AND o.thing = lower(s.tidy)
"""


# Reference SQL (DuckDB) of the names in ``bronze_reports``.
OFFICIAL_NAMES_SQL = _names_sql()
