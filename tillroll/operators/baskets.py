"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(items: DataFrame) -> DataFrame:
    """Each pair of products that share an order, with how often they do and the lift.

    ``lift`` compares the orders that hold both with what independent purchases
    would give; above 1 means together more often than chance.  Rows without an
    order or a product are ignored, and repeats change nothing: pairs are built
    from distinct products of an order, so the catalogue bounds their number."""
    basket = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    sold = basket.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = (basket.withColumnRenamed("product_id", "product_a")
             .join(basket.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = basket.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket) / (any_value(sa.orders)::DOUBLE * any_value(sb.orders)) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold sa ON sa.product_id = a.product_id JOIN sold sb ON sb.product_id = b.product_id
GROUP BY 1, 2
"""
