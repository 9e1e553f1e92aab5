"""Helpers to compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SHOP_VIEWS = ("customers", "products", "shop_orders", "order_items", "order_status_events", "landing_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return ("n", str(v.quantize(Decimal("0.01"))))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(Decimal(v).quantize(Decimal("0.01"))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result, ordered: bool = False):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(norm(v) for v in r) for r in s_rows]
    d = [tuple(norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d, _diff(s, d)
    else:
        assert Counter(s) == Counter(d), _diff(s, d)


def _diff(s, d):
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    return f"rows {len(s)} vs {len(d)}; only spark: {only_s}; only duckdb: {only_d}"
