"""Schemas of the raw order documents and of the two fact tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw order document as read from a landing file.  Every leaf is text so that
# timestamp and number conversion happens under our own rules, not the reader's.
CUSTOMER_TEXT = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
])
PAYMENT_TEXT = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()),
])
ITEM_TEXT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
])
ORDER_DOC = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.StringType()),
    T.StructField("customer", CUSTOMER_TEXT),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("payment", PAYMENT_TEXT),
    T.StructField("items", T.ArrayType(ITEM_TEXT)),
    T.StructField("order_total", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("promo_code", T.StringType()),
    T.StructField("notes", T.StringType()),
])

# An order document together with the path of the file it came from.
ORDER_DOC_WITH_SOURCE = T.StructType([*ORDER_DOC.fields, T.StructField("source_file", T.StringType())])

# Field names a landing document is expected to carry, per level.
EXPECTED_ORDER_KEYS = tuple(f.name for f in ORDER_DOC.fields)
EXPECTED_CUSTOMER_KEYS = tuple(f.name for f in CUSTOMER_TEXT.fields)
EXPECTED_PAYMENT_KEYS = tuple(f.name for f in PAYMENT_TEXT.fields)
EXPECTED_ITEM_KEYS = tuple(f.name for f in ITEM_TEXT.fields)

PARTITION_COLUMNS = ("order_year", "order_month")

FACT_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.TimestampType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("order_total", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_customer_id", T.StringType()),
    T.StructField("customer_country", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("promo_code", T.StringType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
])
FACT_ORDER_COLUMNS = tuple(f.name for f in FACT_ORDERS.fields)

# fact_orders as stored by the ingest jobs: the fact columns plus the path of
# the landing file each order came from.
FACT_ORDERS_WITH_SOURCE = T.StructType([*FACT_ORDERS.fields, T.StructField("source_file", T.StringType())])

FACT_ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.TimestampType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("line_total", T.DoubleType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
])
FACT_ITEM_COLUMNS = tuple(f.name for f in FACT_ORDER_ITEMS.fields)

# A landing file as a row: its path and its whole text.
LANDING_FILE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("body", T.StringType()),
])


def without_partitions(schema: T.StructType) -> T.StructType:
    """The schema of the data files of a month-partitioned table."""
    return T.StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS])
