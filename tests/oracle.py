"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = ["bronze_reports", "silver_reports", "gold_metrics", "report_csv", "report_messages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(columns, rows):
    return [tuple(_norm(r[c]) for c in columns) for r in rows]


def diff(spark_df, con, sql: str, ignore=()):
    """Multiset difference between a Spark DataFrame and a DuckDB query.

    Compares the columns they share, minus ``ignore``.  Returns a pair of
    lists: rows only in Spark and rows only in DuckDB.
    """
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = [dict(zip(duck_cols, r)) for r in rel.fetchall()]
    cols = [c for c in spark_df.columns if c in duck_cols and c not in ignore]
    spark_rows = [r.asDict() for r in spark_df.collect()]
    a = Counter(rows_of(cols, spark_rows))
    b = Counter(rows_of(cols, duck_rows))
    return cols, list((a - b).elements()), list((b - a).elements())
