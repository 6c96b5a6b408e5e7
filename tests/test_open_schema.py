"""Ingest with the fields found in the files."""

import json

from tillroll.plans import open_schema

# Made-up orders: unknown fields on every level, odd names, an object beside plain values, a repeated key.
ORDERS = [
    {"order_id": "a", "order_timestamp": "2025-01-02T00:00:00Z", "order_total": 12.50, "gift.note": "", "Notes": "x", "notes": None,
     "customer": {"customer_id": "c1", "tier": {"name": "gold", "since": {"year": 2020}}}, "payment": None, "extra": {"a": [1, 2]},
     "items": [{"product_id": "p", "quantity": "2.5", "unit_price": 4, "pack": {"of 2": True}}, {"quantity": "two"}, 7]},
    {"order_id": "b", "order_timestamp": "1735776000000", "customer": {"tier": "none"}, "items": [], "notes": "n"},
    {"order_id": "c", "order_timestamp": "never", "lost": 1, "items": [{"lost": 1}]},
]
REPEATED = '[{"order_id": "old", "order_id": "d", "order_timestamp": "2025-02-01", "customer": {"customer_id": "1", "customer_id": "c2"}}]'


def test_all_fields_become_columns(spark, tmp_path):
    files = spark.createDataFrame([("a.json", json.dumps(ORDERS)), ("b.json", REPEATED), ("c.json", "[")], "file_path string, body string")
    orders_path, items_path = str(tmp_path / "o"), str(tmp_path / "i")
    found = {(r.table_name, r.column_name): r.filled_rows
             for r in open_schema.ingest_inferred_facts(spark, files, orders_path, items_path).collect()}
    orders = {c: n for (table, c), n in found.items() if table == "fact_orders"}
    assert orders == {"order_id": 3, "order_timestamp": 3, "order_date": 3, "order_year": 3, "order_month": 3, "order_total": 1, "gift.note": 1,
                      "Notes": 1, "notes": 1, "customer_customer_id": 2, "customer_tier": 1, "customer_tier.name": 1,
                      "customer_tier.since.year": 1, "extra": 1}
    items = {c: n for (table, c), n in found.items() if table == "fact_order_items"}
    assert items == {"order_id": 4, "order_timestamp": 4, "order_date": 4, "order_year": 4, "order_month": 4, "product_id": 1,
                     "quantity": 1, "unit_price": 1, "line_total": 1, "pack.of 2": 1}
    with open_schema.exact_names(spark):
        rows = {r.order_id: r.asDict() for r in spark.read.option("mergeSchema", "true").parquet(orders_path).collect()}
        line = spark.read.parquet(items_path).where("line_total is not null").first()
    assert rows["a"]["extra"] == '{"a":["1","2"]}' or json.loads(rows["a"]["extra"]) == {"a": [1, 2]}
    assert (rows["a"]["order_total"], rows["a"]["gift.note"], rows["a"]["customer_tier.since.year"]) == (12.5, "", "2020")
    assert rows["d"]["customer_customer_id"] == "c2"
    assert (line.quantity, line.line_total, line["pack.of 2"]) == (2.5, 10.0, "true")
