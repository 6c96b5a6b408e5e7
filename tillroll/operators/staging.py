"""Typed staging tables and the reporting layer's base order view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, yyyymm


def month_keys(year: str = "order_year", month: str = "order_month") -> list:
    return [yyyymm(year, month).alias("order_yyyymm"), month_start(year, month).alias("order_month_start")]


def stage_orders(fact_orders: DataFrame) -> DataFrame:
    """fact_orders with integer month keys and month start; timestamp and
    date dropped, nothing filtered."""
    return fact_orders.select(
        "order_id", "customer_customer_id", "customer_country", "customer_segment", "sales_channel",
        "currency", "payment_method", "payment_status",
        F.col("order_total").cast("double").alias("order_total"),
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        *month_keys(),
    )


def orders_base(fact_orders: DataFrame) -> DataFrame:
    """Base view of the report layer: partition values as unpadded text plus
    integer month keys and month start."""
    return fact_orders.select(
        "order_id", "customer_customer_id", "customer_country", "customer_segment", "sales_channel",
        "payment_method", "payment_status", "currency",
        F.col("order_total").cast("double").alias("order_total"),
        F.col("order_year").cast("string").alias("order_year"),
        F.col("order_month").cast("string").alias("order_month"),
        F.col("order_year").cast("int").alias("order_year_int"),
        F.col("order_month").cast("int").alias("order_month_int"),
        *month_keys(),
    )


def stage_order_items(fact_items: DataFrame) -> DataFrame:
    """fact_order_items with integer year and month and double measures."""
    return fact_items.select(
        "order_id",
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        "category", "product_id",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("line_total").cast("double").alias("line_total"),
    )


STAGE_ORDERS_SQL = """
SELECT order_id, customer_customer_id, customer_country, customer_segment, sales_channel, currency,
       payment_method, payment_status, order_total, order_year::INTEGER AS order_year,
       order_month::INTEGER AS order_month, (order_year * 100 + order_month)::INTEGER AS order_yyyymm,
       make_timestamp(order_year, order_month, 1, 0, 0, 0) AS order_month_start
FROM fact_orders
"""

ORDERS_BASE_SQL = """
SELECT order_id, customer_customer_id, customer_country, customer_segment, sales_channel,
       payment_method, payment_status, currency, order_total,
       order_year::VARCHAR AS order_year, order_month::VARCHAR AS order_month,
       order_year::INTEGER AS order_year_int, order_month::INTEGER AS order_month_int,
       (order_year * 100 + order_month)::INTEGER AS order_yyyymm,
       make_timestamp(order_year, order_month, 1, 0, 0, 0) AS order_month_start
FROM fact_orders
"""

STAGE_ORDER_ITEMS_SQL = """
SELECT order_id, order_year::INTEGER AS order_year, order_month::INTEGER AS order_month, category,
       product_id, quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price,
       line_total::DOUBLE AS line_total
FROM fact_order_items
"""
