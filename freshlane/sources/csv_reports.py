"""Report files: scan by header name, parse strictly, load into bronze.

A report line becomes a bronze row only when every cell parses; lines with
an unparsable cell are held back and reported cell by cell.  Parsing is a
projection (no shuffle), so files load in parallel on every executor.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlane.functions.dates import date_text
from freshlane.functions.numbers import strict_decimal
from freshlane.functions.text import missing_to_null
from freshlane.schemas import (
    BRONZE_COLUMNS,
    EXTRA_REPORT_FIELDS,
    NUMBER_FIELDS,
    REPORT_FIELDS,
    TEXT_FIELDS,
    UNFILLED_BRONZE,
)
from freshlane.session import new_run_folder

REPORT_HEADER = REPORT_FIELDS + EXTRA_REPORT_FIELDS


def csv_scan(spark: SparkSession, paths, header=REPORT_HEADER, multiline: bool = False) -> DataFrame:
    """Read report CSV files as text cells, selected by each file's own header names.

    Files may differ in columns and their order: a first pass finds their header
    lines and writes them to the shared folder, a second one reads the cells of all
    files.  Only distinct headers pass through the driver.  Quotes are escaped by
    doubling, as spreadsheet exports write them.  ``multiline=True`` lets quoted
    cells span lines, but each file is then read by one task.  Every cell stays
    text; a header missing from a file gives null cells.  ``source_file`` is the
    file's path; ``line_number`` is not known to the reader and is left null.
    """
    path = F.col("_metadata.file_path")
    lines = spark.read.text(paths).where("_metadata.file_block_start = 0")
    found = f"{new_run_folder(spark, 'csv_scan')}/headers"
    (
        lines.select(path.alias("source_file"), F.monotonically_increasing_id().alias("line"), "value")
        .groupBy("source_file").agg(F.min_by("value", "line").alias("header")).write.parquet(found)
    )
    headers = spark.read.parquet(found)
    names = {
        line: [name.strip() for name in next(csv.reader([line.removeprefix("\ufeff")]), [])]
        for (line,) in headers.select("header").distinct().collect()
    }
    if not names:
        return spark.createDataFrame([], "source_file string, line_number long, " + ", ".join(f"`{h}` string" for h in header))
    width = max(1, *map(len, names.values()))
    cells = (
        spark.read.schema(", ".join(f"_c{i} string" for i in range(width)))
        .option("header", True).option("escape", '"').option("multiLine", multiline).csv(paths)
        .withColumn("source_file", path)
    )
    cells = cells.join(headers, "source_file") if len(names) > 1 else cells.withColumn("header", F.lit(next(iter(names))))

    def cell(name: str) -> Column:
        places = (F.when(F.col("header") == line, F.col(f"_c{own.index(name)}")) for line, own in names.items() if name in own)
        return F.coalesce(*places, F.lit(None).cast("string"))

    return cells.select("source_file", F.lit(None).cast("long").alias("line_number"), *(cell(h).alias(h) for h in header))


def _header_columns(cells: DataFrame) -> list[str]:
    return [c for c in cells.columns if c not in ("source_file", "line_number")]


def line_key(cells: DataFrame) -> Column:
    """Digest of all cells of a line as written; null and empty cells differ, file and line number play no part."""
    return F.md5(raw_json(_header_columns(cells)))


def parsed_cells(cells: DataFrame, date_format: str | Sequence[str] | None = None) -> DataFrame:
    """Cells with missing markers nulled, plus parsed date, numbers and per-cell errors.

    Adds ``_date``, one ``_n_<field>`` per number field, ``_bad_<field>``
    (present but unparsable) per parsed field and ``_ok`` (no bad cell).
    Plain boolean columns keep the line filter inside generated code.
    """
    header = _header_columns(cells)
    present = {c: missing_to_null(F.col(f"`{c}`")) for c in header}
    date = date_text(present["Report_Date"], date_format) if "Report_Date" in present else F.lit(None).cast("date")
    numbers = {f: strict_decimal(present[f]) for f in NUMBER_FIELDS if f in present}
    failed = {}
    if "Report_Date" in present:
        failed["Report_Date"] = present["Report_Date"].isNotNull() & date.isNull()
    for f, parsed in numbers.items():
        failed[f] = present[f].isNotNull() & parsed.isNull()
    ok = F.lit(True)
    for cond in failed.values():
        ok = ok & ~cond
    return cells.select(
        "source_file", "line_number",
        *[present[c].alias(c) for c in header],
        date.alias("_date"),
        *[numbers[f].alias(f"_n_{f}") for f in numbers],
        ok.alias("_ok"),
        *[cond.alias(f"_bad_{f}") for f, cond in failed.items()],
    )


def unparsable_cells(cells: DataFrame, date_format: str | Sequence[str] | None = None) -> DataFrame:
    """One row per (line, column) whose cell is present but cannot be parsed."""
    parsed = parsed_cells(cells, date_format).where(~F.col("_ok"))
    fields = [c[len("_bad_"):] for c in parsed.columns if c.startswith("_bad_")]
    # A bad cell is present, so its column still holds the text as written.
    bad = F.array_compact(F.array(*[
        F.when(F.col(f"_bad_{f}"), F.struct(F.lit(f).alias("column"), F.col(f"`{f}`").alias("value")))
        for f in fields
    ]))
    return parsed.select("source_file", "line_number", F.explode(bad).alias("b")).select(
        "source_file", "line_number", F.col("b.column").alias("column"),
        F.col("b.value").alias("value"))


def raw_json(columns) -> Column:
    """Every input column under its header name, missing cells as JSON null."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]),
                     {"ignoreNullFields": "false"})


def bronze_rows(cells: DataFrame, first_id: int = 1, loaded_at: Column | None = None,
                date_format: str | Sequence[str] | None = None) -> DataFrame:
    """Bronze rows for the lines whose cells all parse; dates are yyyy-MM-dd unless ``date_format`` says otherwise.

    ``id`` is unique and at least ``first_id``; text cells are copied
    unchanged; numbers keep 6 places; the 13 unfilled columns are null.
    """
    header = _header_columns(cells)
    parsed = parsed_cells(cells, date_format).where(F.col("_ok"))
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    values = {
        "id": F.lit(first_id).cast("long") + F.monotonically_increasing_id(),
        "raw": raw_json(header),
        "report_date": F.col("_date"),
        "ingested_at_utc": stamp.cast("timestamp"),
    }
    for field, col in TEXT_FIELDS.items():
        values[col] = F.col(f"`{field}`") if field in header else F.lit(None).cast("string")
    for field, col in NUMBER_FIELDS.items():
        values[col] = F.col(f"_n_{field}") if field in header else F.lit(None).cast("decimal(18,6)")
    for name, dtype, _ in UNFILLED_BRONZE:
        values[name] = F.lit(None).cast(dtype)
    return parsed.select(*[values[c].alias(c) for c in BRONZE_COLUMNS])


# --- Reference SQL (DuckDB dialect) over ``report_csv`` ----------------------

def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ('', 'NA', 'N/A', 'nan', '-'))"


def _number(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,6)) END")


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _bad_cells_sql() -> str:
    parts = [f"SELECT source_file, line_number, 'Report_Date' AS \"column\", Report_Date AS value "
             f"FROM report_csv WHERE {_present('Report_Date')} AND {_date('Report_Date')} IS NULL"]
    for f in NUMBER_FIELDS:
        parts.append(f"SELECT source_file, line_number, '{f}', {f} FROM report_csv "
                     f"WHERE {_present(f)} AND {_number(f)} IS NULL")
    return "\nUNION ALL\n".join(parts)


def _bronze_sql() -> str:
    def cell(c):
        return f"CASE WHEN {_present(c)} THEN {c} END"

    raw = "json_object(" + ", ".join(f"'{c}', {cell(c)}" for c in REPORT_HEADER) + ")"
    good = " AND ".join(
        [f"NOT ({_present('Report_Date')} AND {_date('Report_Date')} IS NULL)"]
        + [f"NOT ({_present(f)} AND {_number(f)} IS NULL)" for f in NUMBER_FIELDS]
    )
    cols = [f"{raw} AS raw",
            f"CASE WHEN {_present('Report_Date')} THEN {_date('Report_Date')} END AS report_date"]
    cols += [f"{cell(field)} AS {col}" for field, col in TEXT_FIELDS.items()]
    cols += [f"CASE WHEN {_present(field)} THEN {_number(field)} END AS {col}"
             for field, col in NUMBER_FIELDS.items()]
    return "SELECT " + ",\n       ".join(cols) + f"\nFROM report_csv\nWHERE {good}"


# Reference SQL: cells that are present but unparsable, and the rows a load appends.
CSV_UNPARSABLE_ROWS_SQL = _bad_cells_sql()
CSV_TO_BRONZE_SQL = _bronze_sql()
