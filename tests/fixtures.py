"""Small inputs made up for the tests: the seven-order history and helpers to build documents."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.schemas import ORDER_DOC_WITH_SOURCE

DOC_SCHEMA = ORDER_DOC_WITH_SOURCE


def doc(order_id, ts, customer=None, country=None, items=(), total=None, source="raw/shop/orders_2025_01_aa.json", **extra):
    cust = None if customer is None and country is None else (customer, country, "consumer")
    return (
        order_id,
        ts,
        cust,
        extra.get("channel", "online"),
        ("credit_card", extra.get("status", "paid")),
        None if items is None else [tuple(i) for i in items],
        total,
        "USD",
        extra.get("promo"),
        extra.get("notes"),
        source,
    )


def item(category, quantity, price, product=None):
    return (product or f"PRD-{abs(hash(category)) % 90000 + 10000}", category, str(quantity), str(price))


# Seven orders across a year end, with a zero-revenue month, a missing month
# (February 2025), a returning customer, a category tie and three timestamp
# encodings (ISO with offset, epoch milliseconds, epoch nanoseconds).
SEVEN_ORDERS = [
    doc("O1", "2024-11-05T10:00:00Z", "A", "US", [item("electronics", 1, "100.00"), item("accessories", 2, "10.00")], "120.00"),
    doc("O2", "2024-11-20T09:00:00Z", "B", "DE", [item("furniture", 1, "50.00"), item("office_supplies", 4, "5.00")], "70.00"),
    doc("O3", "2024-12-01T00:00:00Z", "A", "US", [item("accessories", 1, "0.00")], "0.00"),
    doc("O4", "2024-12-31T23:30:00-02:00", "A", "US", [item("electronics", 2, "100.00")], "200.00"),
    doc("O5", "1736942400000", "C", "DE", [item("furniture", 1, "50.00")], "50.00"),
    doc("O6", "1737374400000000000", "C", "DE", [item("accessories", 3, "10.00")], "30.00"),
    doc("O7", "2025-03-10T08:00:00Z", "B", "DE", [item("electronics", 1, "80.00")], "80.00"),
]


def docs_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)
