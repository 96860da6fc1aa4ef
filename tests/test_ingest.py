"""Loads into the raw layer: limits, ids, file headers and malformed cells and messages.

All reports and messages here are made up for the tests.
"""

import json
import os
from datetime import datetime

import pytest

from freshlane.functions.dates import date_text
from freshlane.functions.numbers import lenient_decimal, strict_decimal
from freshlane.operators.gold import gold_id
from freshlane.schemas import MESSAGES
from freshlane.sources.csv_reports import bronze_rows, csv_scan
from freshlane.sources.layers import append_by_month, next_file_id, number_densely, read_table, refresh_layer
from freshlane.sources.topic import TopicSource, bronze_from_messages, decoded
from freshlane.streaming.topic_ingest import IngestPaths, backfill_topic, read_batches


def messages(spark, values, partition=0, first=0):
    at = datetime(2024, 1, 1)
    rows = [("reports", partition, first + i, at, 0, None, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame([(t, p, o, ts, k, key, bytearray(v)) for t, p, o, ts, k, key, v in rows],
                                 "topic string, partition int, offset long, timestamp timestamp, "
                                 "timestamp_type int, key binary, value binary").select(*[f.name for f in MESSAGES.fields])


def test_limited_backfill_goes_on_where_it_stopped(spark, tmp_path):
    topic = str(tmp_path / "topic")
    good = [json.dumps({"Vegetable": f"v{i}"}) for i in range(140)]
    messages(spark, good).write.parquet(topic)
    messages(spark, ["broken"] * 30 + good[:32], 3, 500).write.mode("append").parquet(topic)
    paths = IngestPaths(*(str(tmp_path / name) for name in ("bronze", "quarantine", "ranges")))

    def consumed():
        offsets = [r.id for r in read_batches(spark, paths.bronze).select("id").collect()]
        bad = read_batches(spark, paths.quarantine).select("partition", "offset").collect()
        assert len(set(offsets)) == len(offsets) and len(set(bad)) == len(bad)
        return len(offsets) + len(bad)

    source = TopicSource(kind="files", path=topic)
    for limit, taken, total in ((50, 50, 50), (100, 100, 150), (None, 52, 202), (None, 0, 202), (5, 0, 202)):
        assert backfill_topic(spark, source, paths, limit) == taken
        assert consumed() == total
    messages(spark, good[:7], 0, 900).write.mode("append").parquet(topic)
    assert backfill_topic(spark, source, paths) == 7 and consumed() == 209


def test_file_and_topic_ids_never_meet(spark, tmp_path):
    rows = bronze_from_messages(messages(spark, ["{}"] * 3))
    cells = spark.createDataFrame([("f", i, "Okra") for i in range(500)], "source_file string, line_number long, Vegetable string")
    for turn in range(2):
        first = next_file_id(rows)
        assert first == 1 + 500 * turn
        loaded = number_densely(bronze_rows(cells.repartition(150)), str(tmp_path / f"staging{turn}"), first)
        assert sorted(r.id for r in loaded.select("id").collect()) == list(range(first, first + 500))
        rows = rows.unionByName(loaded)
    rows = rows.unionByName(bronze_from_messages(messages(spark, ["{}"] * 3, first=3)))
    assert rows.select("id").distinct().count() == rows.count() == 1006


def test_files_with_different_headers(spark, tmp_path):
    files = {
        "a b.csv": "Report_Date,Vegetable,Top_District,Production_KG,Wasted_KG\n05/01/2024,Tomato,Erode,90,2\n",
        "b.csv": "\ufeffWasted_KG,Top_District,Vegetable,Production_KG,Extra\n3,Salem,Okra,80,x\n4,Salem,,70,y\n",
        "c.csv": "Report_Date,Vegetable,Top_District,Production_KG,Wasted_KG\n2024-01-05,Bean,Erode,60,1\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    cells = csv_scan(spark, str(tmp_path))
    found = {(r.Vegetable, r.Top_District, r.Production_KG, r.Wasted_KG) for r in cells.collect()}
    assert found == {("Tomato", "Erode", "90", "2"), ("Okra", "Salem", "80", "3"), (None, "Salem", "70", "4"), ("Bean", "Erode", "60", "1")}
    assert {r.vegetable for r in bronze_rows(cells).collect()} == {"Okra", None, "Bean"}
    dated = {r.vegetable: str(r.report_date) for r in bronze_rows(cells, date_format="dd/MM/yyyy").collect()}
    assert dated == {"Tomato": "2024-01-05", "Okra": "None", None: "None"}


@pytest.mark.parametrize("text,usable", [
    ('{"a":1}', True), (' {"a": {"b": [1, "}"]}} ', True), ("{}", True), ('{"a":1,"a":2}', True),
    ('{"a":1} xyz', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ("{'Vegetable':'x'}", False),
    ('{"a":"x\ty"}', False), ('{"a":1', False), ("[1]", False), ("3", False), ("", False), ("null", False), ('{"a":1}]', False),
])
def test_messages_hold_one_json_object(spark, text, usable):
    assert (decoded(messages(spark, [text])).first().reason is None) == usable


def test_cells_end_where_the_number_or_date_ends(spark):
    df = spark.createDataFrame([("12\n", "2024-01-05\n"), ("12", "2024-01-05")], "n string, d string")
    rows = df.select(strict_decimal(df.n), lenient_decimal(df.n, None), date_text(df.d)).collect()
    assert list(rows[0]) == [None] * 3 and None not in list(rows[1])


def test_few_files_a_month(spark, small_dir, tmp_path):
    silver = read_table(spark, small_dir, "silver_reports").repartition(40)
    path = str(tmp_path / "silver")
    assert append_by_month(silver, path) == silver.count()
    months = [d for d in os.listdir(path) if d.startswith("report_month=")]
    files = [f for d in months for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]
    assert len(files) <= len(months) + 8


def test_other_sessions_see_the_published_table(spark, tmp_path):
    other = spark.newSession()
    for value in (1, 2):
        refresh_layer(spark.sql(f"SELECT {value} AS value, DATE'2024-01-01' AS report_date"), str(tmp_path), "weekly", "published_test")
        assert [r.value for r in other.table("published_test.weekly").collect()] == [value]


def test_null_keys_have_ids_of_their_own(spark):
    rows = spark.sql("SELECT DATE'2024-01-01' report_date, a vegetable, b top_district FROM VALUES (null, 'Salem'), ('Salem', null) t(a, b)")
    assert rows.select(gold_id()).distinct().count() == 2


def test_weekly_reports_by_hand(spark):
    from freshlane.operators.reports import district_weekly_wastage, price_anomaly_weekly

    rows = spark.sql("""
        SELECT DATE'2024-01-03' report_date, veg vegetable, 'Salem' top_district, CAST(p AS DECIMAL(12,2)) production_kg,
               CAST(w AS DECIMAL(12,2)) wasted_kg, CAST(pct AS DECIMAL(5,2)) wastage_percent, flag is_price_anomaly
        FROM VALUES ('Okra', 10, 1, 10.01, true), ('Okra', 10, 1, 10.00, null), ('Bean', null, 0, 99, false), ('Bean', 5, 4, null, false)
             t(veg, p, w, pct, flag)""")
    weekly = district_weekly_wastage(rows).collect()
    assert [tuple(map(str, r)) for r in weekly] == [("2024-01-01", "Salem", "25.00", "6.00", "10.01")]
    flagged = {r.vegetable: (r.records, r.anomalies, r.anomaly_share) for r in price_anomaly_weekly(rows).collect()}
    assert flagged == {"Okra": (2, 1, 0.5), "Bean": (2, 0, 0.0)}
