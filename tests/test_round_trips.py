"""Queries without reference SQL, checked by round trips and brute force."""

import json
import math
import tempfile
from datetime import datetime

from freshlane.operators import stats
from freshlane.sources.csv_reports import REPORT_HEADER
from freshlane.sources.layers import read_table
from freshlane.sources.publish import publish, report_messages

MISSING = {"", "NA", "N/A", "nan", "-"}


def test_published_messages_round_trip(spark, small_dir):
    cells = read_table(spark, small_dir, "report_csv")
    sent_at = datetime(2026, 1, 1, 9, 30, 0, 123456)
    msgs = report_messages(cells, sent_at)
    folder = tempfile.mkdtemp(prefix="freshlane-topic-") + "/topic"
    sent = publish(msgs, {"kind": "files", "path": folder})
    by_line = {(r["source_file"], r["line_number"]): r.asDict() for r in cells.collect()}
    lines = spark.read.text(folder).collect()
    assert sent == len(lines) == msgs.count()
    for row in msgs.collect():
        value = json.loads(row["value"])
        cell = by_line[(row["source_file"], row["line_number"])]
        assert list(value)[:len(REPORT_HEADER)] == REPORT_HEADER
        for name in REPORT_HEADER:
            if name == "Report_Date":
                continue
            expected = None if cell[name] is None or cell[name] in MISSING else cell[name]
            assert value[name] == expected, (name, value[name], cell[name])
        assert value["Report_Date"] == value["Streaming_Date"] == row["report_date"].isoformat()
        assert value["Original_Date"] == row["original_date"].isoformat() == cell["Report_Date"]
        assert value["kafka_timestamp"] == "2026-01-01T09:30:00.123456"
        assert value["streaming_batch_id"] == "batch_20260101_093000"
        assert value["is_simulated_live"] is True


def test_approximate_quartiles_within_rank_tolerance(spark, small_dir):
    silver = read_table(spark, small_dir, "silver_reports")
    approx = {r["column"]: r for r in stats.describe_numeric(silver, exact=False).collect()}
    exact = {r["column"]: r for r in stats.describe_numeric(silver).collect()}
    rows = silver.collect()
    for col in stats.SILVER_MEASURES:
        values = sorted(float(r[col]) for r in rows if r[col] is not None)
        n = len(values)
        assert approx[col]["count"] == exact[col]["count"] == n
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = approx[col][q]
            # Some value equal to v must have a 1-based rank within 1% of p * n.
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = math.ceil(0.01 * n)
            assert any(abs(rank - p * n) <= slack for rank in ranks), (col, q, v)
            pos = (n - 1) * p
            lo, hi = math.floor(pos), math.ceil(pos)
            brute = values[lo] + (values[hi] - values[lo]) * (pos - lo)
            assert math.isclose(exact[col][q], brute, rel_tol=1e-12, abs_tol=1e-9), (col, q)
