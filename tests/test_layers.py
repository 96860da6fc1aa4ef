"""Layer tables: defaults, missing values, creation and atomic refresh."""

import math
import tempfile

from pyspark.sql import functions as F

from freshlane.functions.text import normalize_missing
from freshlane.plans import jobs
from freshlane.sources.layers import LAYER_SCHEMAS, create_layers, refresh_layer, stamp_rows, table_path


def test_stamp_rows_fills_silver_defaults(spark):
    df = spark.createDataFrame([(7, "Tomato")], "bronze_id long, vegetable string")
    row = stamp_rows(df, "silver_reports", first_id=100).first()
    assert row["id"] >= 100 and row["bronze_id"] == 7
    assert (row["is_high_wastage"], row["is_price_anomaly"], row["is_data_complete"],
            row["data_quality_score"]) == (False, False, True, 100)
    assert row["cleaned_at"] is not None and row["production_kg"] is None


def test_normalize_missing(spark):
    df = spark.createDataFrame([("NA", float("nan"), 1), ("x", 2.0, None), ("-", None, 3)],
                               "s string, d double, n int")
    rows = normalize_missing(df).collect()
    assert [r["s"] for r in rows] == [None, "x", None]
    assert rows[0]["d"] is None and rows[1]["d"] == 2.0
    assert not any(isinstance(r["d"], float) and math.isnan(r["d"]) for r in rows)


def test_create_layers_has_typed_commented_columns(spark):
    cols = create_layers(spark, tempfile.mkdtemp(prefix="freshlane-layers-"), "layers_test")
    assert cols.count() == 67
    assert cols.where(F.col("comment").isNull()).count() == 0
    again = create_layers(spark, tempfile.mkdtemp(prefix="freshlane-layers-"), "layers_test",
                          replace=True)
    assert again.count() == 67


def test_layers_over_existing_files(spark, small_dir):
    """The tables read the given files as they are, in the declared types, and leave nothing behind."""
    existing = {name: table_path(small_dir, name) for name in LAYER_SCHEMAS}
    create_layers(spark, tempfile.mkdtemp(prefix="freshlane-layers-"), "layers_over_files", existing=existing)
    for name, path in existing.items():
        given, table = spark.read.parquet(path), spark.table(f"layers_over_files.{name}")
        assert table.schema.simpleString() == LAYER_SCHEMAS[name].simpleString()
        assert table.exceptAll(given.select(*table.columns)).isEmpty() and table.count() == given.count()
    spark.sql("DROP DATABASE layers_over_files CASCADE")
    databases = spark.sql("SHOW DATABASES").count()
    found = {row.table: row.rows_loaded for row in jobs.create_layers(spark, small_dir).collect()}
    assert found == {name: spark.read.parquet(path).count() for name, path in existing.items()}
    assert spark.sql("SHOW DATABASES").count() == databases


def test_refresh_swaps_the_whole_table(spark):
    root = tempfile.mkdtemp(prefix="freshlane-refresh-")
    first, n1 = refresh_layer(spark.range(5).withColumn("report_date", F.current_date()), root, "t_swap")
    assert n1 == 5 and spark.table("t_swap").count() == 5
    second, n2 = refresh_layer(spark.range(3).withColumn("report_date", F.current_date()), root, "t_swap")
    assert n2 == 3 and spark.table("t_swap").count() == 3


def test_silver_load_returns_layer_columns(spark, small_dir):
    from freshlane.plans import jobs
    from freshlane.schemas import SILVER_COLUMNS

    assert jobs.silver_recomputed_load(spark, small_dir).columns == SILVER_COLUMNS
    assert jobs.bronze_stream_to_silver(spark, small_dir).columns == SILVER_COLUMNS


def test_refresh_into_a_catalog_database(spark):
    root = tempfile.mkdtemp(prefix="freshlane-refresh-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS refresh_db LOCATION '{root}/refresh_db.db'")
    _, n = refresh_layer(spark.range(4).withColumn("report_date", F.current_date()), root,
                         "gold_view", database="refresh_db")
    assert n == 4 and spark.table("refresh_db.gold_view").count() == 4
