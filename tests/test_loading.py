"""CSV ingest from landing lines, CSV round trips and warehouse loads."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest

from orderlens.model import CUSTOMERS_SCHEMA, LANDING_LINES_SCHEMA, read_table
from orderlens.sources import landing
from orderlens.sources.csv_files import csv_export, csv_ingest

# ---- a plain Python reading of the landing rules, line by line ------------------


def split_fields(text):
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                j = k + 1
                break
            if j < n and text[j] != ",":
                return None
            fields.append("".join(buf))
            i = j
        else:
            k = text.find(",", i)
            field = text[i:] if k < 0 else text[i:k]
            if field.startswith('"'):
                return None
            fields.append(field)
            i = n if k < 0 else k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def typed(raw, kind):
    if raw == "":
        return None
    if kind in ("long", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", raw):
            return "BAD"
        v = int(raw)
        limit = 2**63 if kind == "long" else 2**31
        return v if -limit <= v < limit else "BAD"
    if kind == "money":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", raw):
            return "BAD"
        v = Decimal(raw)
        return v.quantize(Decimal("0.01")) if abs(v) < Decimal(10) ** 10 else "BAD"
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            return "BAD"
        try:
            return dt.date.fromisoformat(raw)
        except ValueError:
            return "BAD"
    return raw


def strip(s):
    return s[:-1] if s.endswith("\r") else s


def python_ingest(rows):
    """(loaded rows per target, quarantined line ids) from landing rows."""
    headers = {}
    for r in rows:
        if r["line_no"] == 1:
            headers[r["file_name"]] = strip(r["line"])
    loaded = {t: [] for t in landing.TARGETS}
    quarantined = set()
    for r in rows:
        m = re.fullmatch(r"drop/([^/]+)/[^/]+\.csv", r["file_name"])
        target = m.group(1) if m else None
        if target not in landing.TARGETS or headers.get(r["file_name"]) != landing.HEADERS[target]:
            quarantined.add(r["line_id"])
            continue
        if r["line_no"] == 1:
            continue
        fields = split_fields(strip(r["line"]))
        spec = landing.TARGETS[target]
        if fields is None or len(fields) != len(spec) or strip(r["line"]) == "":
            quarantined.add(r["line_id"])
            continue
        values = [typed(f, s.kind) for f, s in zip(fields, spec)]
        if any(v == "BAD" for v in values) or values[0] is None:
            quarantined.add(r["line_id"])
            continue
        loaded[target].append(tuple(values))
    return loaded, quarantined


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_landing_ingest_matches_line_by_line_reading(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    lines = read_table(spark, folder, "landing_lines")
    classified = landing.classify_lines(lines).cache()
    expected_loaded, expected_quarantine = python_ingest(lines.collect())
    for target in landing.TARGETS:
        got = Counter(tuple(r) for r in landing.typed_table(classified, target).collect())
        assert got == Counter(expected_loaded[target]), target
    got_q = {r["line_id"] for r in landing.quarantine(classified).collect()}
    assert got_q == expected_quarantine
    # every line is loaded, an accepted header, or quarantined
    assert classified.count() == lines.count()


def test_landing_edge_lines(spark):
    # made-up drop files for the test
    rows = [
        (1, "drop/customers/a.csv", 1, "customer_id,customer_name,country,segment,signup_date\r"),
        (2, "drop/customers/a.csv", 2, '7," Ann, ""A"" ",DE,Consumer,2024-02-29\r'),
        (3, "drop/customers/a.csv", 3, "8,Bo,,,\r"),
        (4, "drop/customers/a.csv", 4, "9,Cy,FR,Business,2023-02-29"),
        (5, "drop/customers/a.csv", 5, ",Dee,FR,Business,2023-02-01"),
        (6, "drop/customers/a.csv", 6, ""),
        (7, "drop/products/b.csv", 1, "product_id,category,product_name,price,cost"),
        (8, "drop/products/b.csv", 2, "1,x,y,1,2"),
        (9, "drop/other/c.csv", 1, "x"),
        (10, "drop/orders/d.csv", 1, "order_id,customer_id,order_date,status"),
        (11, "drop/orders/d.csv", 2, "5,,31/01/2024,Pending"),
        (12, "drop/orders/d.csv", 3, "6,3,,delivered "),
        (13, "drop/order_items/e.csv", 1, "order_item_id,order_id,product_id,quantity,unit_price"),
        (14, "drop/order_items/e.csv", 2, "1,2,3,4,12.5"),
        (15, "drop/order_items/e.csv", 3, "2,2,3,4,12.555"),
        (16, "drop/order_items/e.csv", 4, '3,2,3,"4",7'),
    ]
    classified = landing.classify_lines(spark.createDataFrame(rows, LANDING_LINES_SCHEMA)).cache()
    status = {r["line_id"]: (r["status"], r["reason"]) for r in classified.collect()}
    assert status[1] == ("header", None)
    assert status[2][0] == "loaded"
    assert status[3][0] == "loaded"
    assert status[4] == ("quarantined", "bad_signup_date")
    assert status[5] == ("quarantined", "bad_customer_id")
    assert status[6] == ("quarantined", "empty_line")
    assert status[7] == ("quarantined", "bad_header") and status[8] == ("quarantined", "bad_header")
    assert status[9] == ("quarantined", "unknown_target")
    assert status[11] == ("quarantined", "bad_order_date")
    assert status[12][0] == "loaded"
    assert status[14][0] == "loaded" and status[15] == ("quarantined", "bad_unit_price")
    assert status[16][0] == "loaded"
    customers = {r["customer_id"]: r for r in landing.typed_table(classified, "customers").collect()}
    assert customers[7]["customer_name"] == ' Ann, "A" '
    assert customers[7]["signup_date"] == dt.date(2024, 2, 29)
    assert customers[8]["country"] is None and customers[8]["signup_date"] is None
    items = landing.typed_table(classified, "order_items").collect()
    assert sorted(r["unit_price"] for r in items) == [Decimal("7.00"), Decimal("12.50")]


def test_csv_round_trip_keeps_text_and_nulls(spark, scratch_dir):
    # made-up customer rows with awkward text
    rows = [
        (1, ' Ann, "A" ', "DE ", None, dt.date(2024, 1, 2)),
        (2, "", "x\ny", "Consumer", None),
        (3, None, '"', "  ", dt.date(2023, 5, 6)),
        (3, None, '"', "  ", dt.date(2023, 5, 6)),
        (4, "Zoë", "a,b", 'c""d', None),
    ]
    df = spark.createDataFrame(rows, CUSTOMERS_SCHEMA)
    path = f"{scratch_dir}/customers_csv"
    assert csv_export(df, path) == len(rows)
    back = csv_ingest(spark, CUSTOMERS_SCHEMA, path)
    assert Counter(back.collect()) == Counter(df.collect())
    assert csv_export(df.where("customer_id > 9"), f"{scratch_dir}/no_customers_csv") == 0


def test_csv_ingest_rejects_swapped_header(spark, scratch_dir):
    path = f"{scratch_dir}/swapped.csv"
    with open(path, "w") as f:
        f.write("customer_id,country,customer_name,segment,signup_date\n1,DE,Ann,Consumer,2024-01-01\n")
    with pytest.raises(Exception):
        csv_ingest(spark, CUSTOMERS_SCHEMA, path).collect()


SCHEMAS_ORDER = ("customers", "products", "shop_orders", "order_items")


def test_landing_takes_long_quoted_fields_and_one_carriage_return(spark):
    """Made-up lines: a very long quoted name, and a name that ends in a carriage return of its own."""
    name = 'a ""b"", ' * 20_000
    file = "drop/customers/long.csv"
    rows = [
        (1, file, 1, landing.HEADERS["customers"]),
        (2, file, 2, f'7,"{name}",UK,Consumer,2024-01-01\r'),
        (3, file, 3, "8,Ann,UK,Consumer,2024-01-01\r\r"),
    ]
    classified = landing.classify_lines(spark.createDataFrame(rows, LANDING_LINES_SCHEMA))
    loaded = landing.typed_table(classified, "customers").collect()
    assert [(r["customer_id"], r["customer_name"]) for r in loaded] == [(7, name.replace('""', '"'))]
    assert [r["reason"] for r in landing.quarantine(classified).collect()] == ["bad_signup_date"]
