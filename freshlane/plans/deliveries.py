"""Deliveries of report files: each is loaded once, whatever its files are called.

Files that hold the same set of distinct lines are one delivery. A file is known by a
fingerprint of that set: the number of its lines and the exclusive or of their digests,
which neither order nor repeats change. Lines are compared by digest, so whole lines
move only within files that repeat some.

A ledger keeps one row for each file. It is written last and names the load that each row
came from, and :func:`loaded_rows` reads complete loads only. A load that failed half-way
is therefore invisible, and the next run takes its files again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlane.sources.csv_reports import bronze_rows, line_key, parsed_cells, unparsable_cells
from freshlane.sources.layers import next_file_id, number_densely

DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy")
LEDGER = (
    "source_file string, status string, original_file string, lines long, repeated_lines long, rejected_lines long, "
    "written_rows long, fingerprint string, load string"
)


def fingerprints(cells: DataFrame) -> DataFrame:
    """source_file, its number of lines and of distinct ones, and the fingerprint of the latter."""
    lines = cells.select("source_file", line_key(cells).alias("line")).groupBy("source_file", "line").agg(F.count("*").alias("n"))
    parts = [F.bit_xor(F.conv(F.substring("line", start, 8), 16, 10).cast("long")) for start in (1, 9, 17, 25)]
    return lines.groupBy("source_file").agg(
        F.sum("n").alias("lines"), F.count("*").alias("distinct_lines"),
        F.concat_ws("-", F.count("*"), *(F.hex(part) for part in parts)).alias("fingerprint"),
    )


def distinct_lines(cells: DataFrame) -> DataFrame:
    """Each distinct line of each file once; only lines that are repeated are shuffled whole."""
    keyed = cells.withColumn("line", line_key(cells))
    repeated = keyed.groupBy("source_file", "line").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    once = keyed.join(repeated, ["source_file", "line"], "left_anti")
    several = keyed.join(repeated, ["source_file", "line"], "left_semi").dropDuplicates(["source_file", "line"])
    return once.unionByName(several).select(*cells.columns)


def load_deliveries(cells: DataFrame, bronze: DataFrame, root: str, date_formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Load deliveries that are new to the ledger under ``root``; returns the whole ledger.

    Of the files of one delivery, the first by name is loaded and the others count as
    resent, also if it was loaded by an earlier run. Lines with an unparsable cell go to
    ``<root>/quarantine``, the others to ``<root>/bronze_reports``. A date may be written
    in any of ``date_formats``; the first that gives a calendar date counts. Row ids go on
    from those that file loads gave in ``bronze`` and in earlier loads here.
    """
    spark = cells.sparkSession
    load = uuid.uuid4().hex
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(f"{root}/ledger")
    ledger = spark.read.schema(LEDGER).parquet(f"{root}/ledger")
    work = f"{root}/loads/{load}"
    files = fingerprints(cells).join(ledger.select("source_file", "fingerprint"), ["source_file", "fingerprint"], "left_anti")
    files.write.parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")
    known = ledger.where("status = 'loaded'").select("fingerprint", F.col("original_file").alias("before"))
    firsts = files.groupBy("fingerprint").agg(F.min("source_file").alias("first")).join(known, "fingerprint", "left")
    judged = files.join(firsts, "fingerprint").withColumn("original_file", F.coalesce("before", "first")).withColumn(
        "status", F.when(F.col("before").isNull() & (F.col("source_file") == F.col("first")), "loaded").otherwise("resent")
    )
    new = judged.where("status = 'loaded'").select("source_file")
    if not new.isEmpty():
        distinct_lines(cells.join(new, "source_file", "left_semi").select(*cells.columns)).write.parquet(f"{work}/lines")
        lines = spark.read.schema(cells.schema).parquet(f"{work}/lines")
        first_id = max(next_file_id(bronze), next_file_id(loaded_rows(spark, root)) if not ledger.isEmpty() else 1)
        rows = number_densely(bronze_rows(lines, date_format=date_formats), f"{work}/numbered", first_id)
        rows.write.parquet(f"{root}/bronze_reports/load={load}")
        unparsable_cells(lines, date_formats).write.parquet(f"{root}/quarantine/load={load}")
        results = parsed_cells(lines, date_formats).groupBy("source_file").agg(
            F.count_if(~F.col("_ok")).alias("rejected_lines"), F.count_if("_ok").alias("written_rows")
        )
        judged = judged.join(results, "source_file", "left")
    else:
        judged = judged.withColumns({"rejected_lines": F.lit(0), "written_rows": F.lit(0)})
    judged.select(
        "source_file", "status", "original_file", "lines", (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("rejected_lines", "written_rows")),
        "fingerprint", F.lit(load).alias("load"),
    ).write.mode("append").parquet(f"{root}/ledger")
    return spark.read.schema(LEDGER).parquet(f"{root}/ledger")


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of all complete loads under ``root``."""
    complete = spark.read.schema(LEDGER).parquet(f"{root}/ledger").where("status = 'loaded'").select("load").distinct()
    return spark.read.parquet(f"{root}/bronze_reports").join(complete, "load", "left_semi").drop("load")


def _deliveries_sql() -> str:
    from freshlane.schemas import NUMBER_FIELDS
    from freshlane.sources.csv_reports import REPORT_HEADER, _number, _present

    tries = " WHEN ".join(
        f"regexp_full_match(Report_Date, '{form}') AND try_strptime(Report_Date, '{pattern}') IS NOT NULL THEN true"
        for form, pattern in (
            ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
            ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
        )
    )
    bad = " OR ".join(
        [f"({_present('Report_Date')} AND NOT CASE WHEN {tries} ELSE false END)"]
        + [f"({_present(f)} AND {_number(f)} IS NULL)" for f in NUMBER_FIELDS]
    )
    return f"""
WITH l AS (
  SELECT source_file, {', '.join(REPORT_HEADER)}, count(*) AS n, {bad} AS bad FROM report_csv GROUP BY ALL
), f AS (
  SELECT source_file, CAST(sum(n) AS BIGINT) AS lines, count(*) AS kinds, count(*) FILTER (WHERE bad) AS rejected,
         list_sort(list(to_json(struct_pack({', '.join(f'{c} := {c}' for c in REPORT_HEADER)})))) AS held
  FROM l GROUP BY source_file
), o AS (SELECT *, min(source_file) OVER (PARTITION BY held) AS original_file FROM f)
SELECT source_file, CASE WHEN source_file = original_file THEN 'loaded' ELSE 'resent' END AS status, original_file,
       lines, lines - kinds AS repeated_lines,
       CASE WHEN source_file = original_file THEN rejected ELSE 0 END AS rejected_lines,
       CASE WHEN source_file = original_file THEN kinds - rejected ELSE 0 END AS written_rows
FROM o
"""


# Reference SQL (DuckDB) of the ledger after a first load of ``report_csv``.
DELIVERIES_SQL = _deliveries_sql()
