"""Orders that were loaded more than once: their latest state, and their items counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_date, yyyymm
from tillroll.functions.numbers import exact_money_sum, money


def refund_rate_monthly(loads: DataFrame) -> DataFrame:
    """Refunded share of each month's orders and revenue, from the latest load of each order.

    ``loads`` is the load log.  An order's latest row gives its month, total and
    status; rows without an order id are left out.  The latest row is found by an
    aggregate, so an order loaded very often is reduced before the shuffle."""
    row = F.struct("order_year", "order_month", "order_total", "payment_status")
    latest = (loads.where("order_id IS NOT NULL").groupBy("order_id")
              .agg(F.max_by(row, F.struct("loaded_at", "load_id")).alias("latest")).select("latest.*"))
    refunded = F.col("payment_status") == "refunded"
    monthly = latest.groupBy(yyyymm("order_year", "order_month").alias("order_yyyymm")).agg(
        F.count("*").alias("total_orders"),
        F.count_if(refunded).alias("refunded_orders"),
        exact_money_sum("order_total").cast("double").alias("revenue"),
        F.coalesce(exact_money_sum(F.when(refunded, F.col("order_total"))).cast("double"), F.lit(0.0)).alias("refunded_revenue"),
    )
    return monthly.select(
        F.col("order_yyyymm").cast("int").alias("order_yyyymm"), "total_orders", "refunded_orders",
        (F.col("refunded_orders") / F.col("total_orders")).alias("refunded_order_share"),
        "revenue", "refunded_revenue", F.try_divide("refunded_revenue", "revenue").alias("refunded_revenue_share"),
    )


def dedupe_fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows as if each order had been loaded once.

    Items have no key, and an order can truly hold equal rows, so the number of
    loads decides: of m equal rows of an order loaded n times, m / n stay, rounded
    up.  Rows without an order id, or of orders that are not loaded, all stay."""
    loads = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.count("*").alias("_loads"))
    equal = items.where("order_id IS NOT NULL").groupBy(*items.columns).agg(F.count("*").alias("_rows"))
    copies = F.ceil(F.col("_rows") / F.coalesce("_loads", F.lit(1))).cast("int")
    once = equal.join(loads, "order_id", "left").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    return once.select(*items.columns).unionByName(items.where("order_id IS NULL"))


def monthly_revenue_as_known(loads: DataFrame) -> DataFrame:
    """Orders, revenue and refunds of each month as they were known at the end of every month of loads.

    Each order counts with its latest row so far.  When a later load replaces that row,
    its figures are taken back in the month of that load; running sums over the
    changes then give the figures at each month's end, without reading orders once per month."""
    known = yyyymm(F.year(utc_date("loaded_at")), F.month(utc_date("loaded_at"))).alias("known_yyyymm")
    row = F.struct(yyyymm("order_year", "order_month").alias("order_yyyymm"), money("order_total").alias("total"), "payment_status")
    latest = loads.where("order_id IS NOT NULL").groupBy("order_id", known).agg(F.max_by(row, F.struct("loaded_at", "load_id")).alias("row"))
    after = F.lead("known_yyyymm").over(Window.partitionBy("order_id").orderBy("known_yyyymm"))  # one row per order and month of loads
    change = lambda at, sign: F.struct(at.alias("known_yyyymm"), F.lit(sign).alias("sign"))
    changes = latest.withColumn("after", after).select("row.*", F.explode(F.array(change(F.col("known_yyyymm"), 1), change(F.col("after"), -1))).alias("c"))
    refunded = F.col("payment_status") == "refunded"
    sums = changes.select("*", "c.*").where("known_yyyymm IS NOT NULL").groupBy("order_yyyymm", "known_yyyymm").agg(
        F.sum("sign").alias("total_orders"), F.sum(F.when(F.col("total").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.when(F.col("sign") > 0, F.col("total")).otherwise(-F.col("total"))).alias("revenue"),
        F.sum(F.when(refunded, F.when(F.col("sign") > 0, F.col("total")).otherwise(-F.col("total")))).alias("refunded_revenue"))
    # From here on a row per two months at most.
    ends = loads.select(known).distinct()
    every = sums.select("order_yyyymm").distinct().crossJoin(F.broadcast(ends)).join(sums, ["order_yyyymm", "known_yyyymm"], "left")
    so_far = Window.partitionBy("order_yyyymm").orderBy("known_yyyymm")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    figures = every.select("order_yyyymm", "known_yyyymm", *[total(c).alias(c) for c in ("total_orders", "priced", "revenue", "refunded_revenue")])
    return figures.where("total_orders > 0").select(
        "order_yyyymm", "known_yyyymm", F.col("total_orders").cast("bigint").alias("total_orders"),
        F.when(F.col("priced") > 0, F.col("revenue").cast("double")).alias("revenue"), F.col("refunded_revenue").cast("double").alias("refunded_revenue"))


REFUND_RATE_MONTHLY_SQL = """
WITH latest AS (
  SELECT * FROM order_loads WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, load_id DESC) = 1
), m AS (
  SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm, count(*) AS total_orders,
         count(*) FILTER (payment_status = 'refunded') AS refunded_orders,
         sum(order_total::DECIMAL(28, 2))::DOUBLE AS revenue,
         coalesce(sum(order_total::DECIMAL(28, 2)) FILTER (payment_status = 'refunded'), 0)::DOUBLE AS refunded_revenue
  FROM latest GROUP BY 1
)
SELECT order_yyyymm, total_orders, refunded_orders, refunded_orders / total_orders AS refunded_order_share,
       revenue, refunded_revenue, refunded_revenue / nullif(revenue, 0) AS refunded_revenue_share
FROM m
"""

DEDUPE_FACT_ORDER_ITEMS_SQL = """
WITH loads AS (SELECT order_id, count(*) AS n FROM fact_orders WHERE order_id IS NOT NULL GROUP BY 1),
numbered AS (
  SELECT i.*, coalesce(n, 1) AS n, count(*) OVER same AS m, row_number() OVER same AS k
  FROM fact_order_items i LEFT JOIN loads USING (order_id)
  WINDOW same AS (PARTITION BY i.order_id, order_timestamp, order_date, product_id, category, quantity, unit_price,
                  line_total, order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT order_id, order_timestamp, order_date, product_id, category, quantity, unit_price, line_total, order_year, order_month
FROM numbered WHERE order_id IS NULL OR k <= ceil(m / n)
"""

MONTHLY_REVENUE_AS_KNOWN_SQL = """
WITH l AS (SELECT *, (year(loaded_at AT TIME ZONE 'UTC') * 100 + month(loaded_at AT TIME ZONE 'UTC'))::INTEGER AS k FROM order_loads),
latest AS (
  SELECT l.*, ends.k AS known_yyyymm FROM (SELECT DISTINCT k FROM l) ends JOIN l ON l.k <= ends.k WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ends.k, order_id ORDER BY loaded_at DESC, load_id DESC) = 1
)
SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm, known_yyyymm, count(*) AS total_orders,
       sum(order_total::DECIMAL(28, 2))::DOUBLE AS revenue,
       coalesce(sum(order_total::DECIMAL(28, 2)) FILTER (payment_status = 'refunded'), 0)::DOUBLE AS refunded_revenue
FROM latest GROUP BY 1, 2
"""
