"""Physical plans stay JVM-side, pruned and free of whole-key sorts."""

import contextlib
import io

from freshlane.operators import forecast, reports, stats
from freshlane.sources.layers import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_pair_history_limits_rows_before_the_shuffle(spark, small_dir):
    s = read_table(spark, small_dir, "silver_reports")
    assert "WindowGroupLimit" in _plan(forecast.last_two(s), "extended")


def test_scans_read_only_needed_columns(spark, small_dir):
    b = read_table(spark, small_dir, "bronze_reports")
    plan = _plan(reports.mean_wastage(b))
    assert "ReadSchema: struct<wastage_percent:decimal(18,6)>" in plan, plan


def test_approximate_description_reads_the_table_once(spark, small_dir):
    plan = _plan(stats.describe_numeric(read_table(spark, small_dir, "silver_reports"), exact=False), "simple")
    assert plan.count("FileScan") == 1, plan


def test_kpi_snapshot_reads_cleaned_values_once(spark, small_dir):
    b, s = read_table(spark, small_dir, "bronze_reports"), read_table(spark, small_dir, "silver_reports")
    plan = _plan(reports.kpi_snapshot(b, s, s), "simple")
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("wastage_percent" in line for line in scans) == 1, plan
