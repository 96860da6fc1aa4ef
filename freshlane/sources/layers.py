"""Layer tables: scan, create, append and atomically refresh.

Layers are Parquet folders.  A refresh writes a new version folder and
then repoints a view, so readers see the old or the new table and never a
mix; appends add files in one write job and report the rows written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshlane.schemas import BRONZE, GOLD, LAYER_SPECS, SILVER

LAYER_SCHEMAS = {"bronze_reports": BRONZE, "silver_reports": SILVER, "gold_metrics": GOLD}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def read_layer(spark: SparkSession, path: str, name: str | None = None,
               keep_month: bool = False) -> DataFrame:
    """Read a whole layer table, conformed to the layer's column order.

    ``keep_month=True`` keeps the ``report_month`` folder column of a
    month-partitioned table, so that date filters can prune folders.
    """
    df = spark.read.parquet(path)
    if name in LAYER_SCHEMAS:
        extra = [MONTH] if keep_month and MONTH in df.columns else []
        df = df.select(*[F.col(f.name) for f in LAYER_SCHEMAS[name].fields], *extra)
    return df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df``'s columns by name into the layer's schema."""
    schema = LAYER_SCHEMAS[name]
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# Defaults of the cleaned layer for columns a writer leaves out.
SILVER_DEFAULTS = {
    "is_high_wastage": False,
    "is_price_anomaly": False,
    "is_data_complete": True,
    "data_quality_score": 100,
}


def stamp_rows(df: DataFrame, name: str, first_id: int | None = None) -> DataFrame:
    """Conform ``df`` to a layer and fill what the writer left out.

    Adds the surrogate ``id`` (``first_id`` plus a unique offset) when it is
    missing, the audit time (bronze load time, silver cleaning time, gold
    calculation time) and, for silver, the column defaults: flags false,
    complete true, score 100.
    """
    stamped = df
    if "id" not in df.columns and first_id is not None:
        stamped = stamped.withColumn("id", F.lit(first_id).cast("long") + F.monotonically_increasing_id())
    audit = {"bronze_reports": ("ingested_at_utc", F.current_timestamp()),
             "silver_reports": ("cleaned_at", F.localtimestamp()),
             "gold_metrics": ("calculated_at", F.localtimestamp())}[name]
    if audit[0] not in stamped.columns:
        stamped = stamped.withColumn(audit[0], audit[1])
    if name == "silver_reports":
        for col, default in SILVER_DEFAULTS.items():
            if col not in stamped.columns:
                stamped = stamped.withColumn(col, F.lit(default))
    return conform(stamped, name)


# Ids from here on belong to topic messages; file loads count up from 1 below it.
FIRST_TOPIC_ID = 1 << 40


def next_file_id(bronze: DataFrame) -> int:
    """One past the largest id that a file load has given (1 if there is none)."""
    return (bronze.where(F.col("id") < FIRST_TOPIC_ID).agg(F.max("id")).first()[0] or 0) + 1


def number_densely(df: DataFrame, staging: str, first_id: int) -> DataFrame:
    """Replace ``id`` by consecutive numbers from ``first_id``.

    The rows are written to ``staging`` first, with the id of the task that wrote
    them and their place in it.  Only the number of rows of each task is summed up.
    """
    df.withColumn("id", F.monotonically_increasing_id()).write.parquet(staging)
    staged = df.sparkSession.read.parquet(staging)
    task, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    sizes = staged.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_task", before.alias("_before"))
    return staged.join(F.broadcast(starts), task == F.col("_task")).withColumn(
        "id", F.lit(first_id) + F.col("_before") + place
    ).select(*df.columns)


# Folder column of month-partitioned layer tables (yyyy-MM of report_date).
MONTH = "report_month"


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``report_month`` folder column (null dates get a folder of their own)."""
    return df.withColumn(MONTH, F.date_format(F.col("report_date"), "yyyy-MM"))


def append_by_month(df: DataFrame, path: str, name: str = "rows") -> int:
    """Append rows to a month-partitioned table, dates ordered inside each file.

    Date-range readers then skip whole month folders, and row groups inside
    a month by their min/max dates.  Rows are first gathered by month, so that a
    month gets few files; adaptive execution splits large months and merges small ones.
    """
    gathered = with_month(df).hint("rebalance", F.col(MONTH))
    return append_layer(gathered.sortWithinPartitions(MONTH, "report_date"), path, name, partition_by=[MONTH])


def chronological(df: DataFrame, keys=("report_date",)) -> DataFrame:
    """Order rows by date inside each partition before a write.

    Files then hold narrow date ranges, so date filters skip row groups by
    their min/max statistics; no global sort (and no shuffle) is needed.
    """
    return df.sortWithinPartitions(*keys)


def append_layer(df: DataFrame, path: str, name: str = "rows", partition_by=None) -> int:
    """Append ``df`` to the Parquet table at ``path``; return the rows written.

    The count is observed during the write itself, not by a second scan.
    ``partition_by`` lays the table out in folders (for example by month).
    """
    from pyspark.sql import Observation

    obs = Observation(f"append_{name}_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def refresh_layer(df: DataFrame, root: str, name: str, database: str | None = None,
                  view: str | None = None) -> tuple[DataFrame, int]:
    """Replace a layer in one step: write a new version, then repoint its view.

    Readers of the view see the old version until the new one is complete.
    The view is called ``view`` (default: the layer name).  With
    ``database`` it lives in that catalog database, created if absent, where
    other sessions read it too; otherwise it is a view of this session.
    Returns the new layer (read through the view) and the rows written.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/{name}/version={uuid.uuid4().hex}"
    written = append_layer(chronological(df), version, name)
    view = view or name
    target = f"{database}.{view}" if database else view
    kind = "VIEW" if database else "TEMPORARY VIEW"
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE {kind} {target} AS SELECT * FROM parquet.`{version}`")
    return spark.table(target), written


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def create_layers(spark: SparkSession, location: str, database: str = "freshlane",
                  replace: bool = False, existing: dict[str, str] | None = None) -> DataFrame:
    """Create the bronze, silver and gold tables, with comments, if absent.

    ``replace=True`` drops existing tables first.  ``existing`` names folders of Parquet
    files that a table is laid over as they are; other tables start empty.  Returns one row per
    created column: table, column, type and comment.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}/{database}.db'")
    for table, (spec, comment) in LAYER_SPECS.items():
        folder = (existing or {}).get(table, f"{location.rstrip('/')}/{database}.db/{table}")
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        cols = ",\n  ".join(
            f"`{n}` {t.simpleString()} COMMENT '{_quote(c)}'" for n, t, c in spec
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} (\n  {cols}\n) USING parquet "
            f"COMMENT '{_quote(comment)}' LOCATION '{_quote(folder)}'"
        )
    rows = []
    for table in LAYER_SPECS:
        for col in spark.catalog.listColumns(f"{database}.{table}"):
            rows.append((table, col.name, col.dataType, col.description))
    return spark.createDataFrame(rows, "table string, column string, type string, comment string")


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str = "id",
              partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a warehouse table in parallel slices of ``partition_column``.

    The column's bounds come from one small query; each slice is read by its
    own task and connection.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}) bounds", properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, partitions: int = 8,
               properties: dict | None = None, mode: str = "append") -> int:
    """Copy a layer into a relational warehouse table, in parallel partitions.

    Each partition opens its own connection and inserts in batches.  Returns
    the rows written.
    """
    from pyspark.sql import Observation

    obs = Observation(f"jdbc_{table}_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    # numPartitions caps the concurrent connections (Spark coalesces above it).
    opts = {"batchsize": "10000", "isolationLevel": "READ_COMMITTED",
            "numPartitions": str(partitions), **(properties or {})}
    counted.write.mode(mode).options(**opts).jdbc(url, table)
    return int(obs.get.get("rows", 0))
