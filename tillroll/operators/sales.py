"""Revenue, order value and category reports, in both layers.

The report layer (``*_report``) formats numbers as text and counts order
rows; the mart layer returns numbers and counts distinct order ids.  Money
is summed as exact two-decimal numbers and returned as doubles.  Every
aggregate is a partial (map-side) plus final hash aggregate, so a hot
customer or product never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.calendar import month_start, yyyymm
from tillroll.functions.formatting import comma_whole_number, millions_label
from tillroll.functions.numbers import exact_money_sum, exact_price_sum, money

MONTH = ("order_year", "order_month")
# Wide enough for exact sums of cents and a 12-digit exact mean.
EXACT = DecimalType(38, 12)


def _rounded_mean(total: Column, count: Column, digits: int) -> Column:
    """Exact mean of a decimal sum over a count, rounded half away from zero."""
    return F.round(F.try_divide(total.cast(EXACT), count), digits)


def monthly_order_totals(fact_orders: DataFrame) -> DataFrame:
    """Per month: row count, distinct order ids, exact revenue and the count
    of non-NULL totals; the shared base of the revenue reports."""
    return fact_orders.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_money_sum("order_total").alias("revenue_exact"),
        F.count("order_total").alias("priced_orders"),
    )


def monthly_revenue_report(fact_orders: DataFrame) -> DataFrame:
    """Monthly order rows, revenue, a ``25.50M`` label and the rounded AOV."""
    monthly = monthly_order_totals(fact_orders)
    return monthly.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        yyyymm(*MONTH).alias("order_yyyymm"),
        "orders",
        F.col("revenue_exact").cast("double").alias("raw_revenue"),
        millions_label(F.col("revenue_exact")).alias("revenue_millions"),
        _rounded_mean(F.col("revenue_exact"), F.col("priced_orders"), 2).cast("double").alias("avg_order_value"),
    ).orderBy(*MONTH)


def monthly_revenue_columns(parts: DataFrame) -> DataFrame:
    """The monthly revenue mart from per-month parts: ``total_orders``,
    ``revenue_exact`` and ``priced_orders`` (non-NULL totals)."""
    return parts.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        yyyymm(*MONTH).alias("order_yyyymm"),
        month_start(*MONTH).alias("order_month_start"),
        "total_orders",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.try_divide(F.col("revenue_exact").cast("double"), F.col("priced_orders").cast("double")).alias("avg_order_value"),
        (F.round(F.col("revenue_exact").cast(DecimalType(38, 2)), -4) / F.lit(1_000_000)).cast("double").alias("revenue_millions"),
    ).orderBy("order_yyyymm")


def monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    """Monthly revenue mart: distinct orders, revenue, unrounded AOV, millions."""
    parts = fact_orders.groupBy(*MONTH).agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_money_sum("order_total").alias("revenue_exact"),
        F.count("order_total").alias("priced_orders"),
    )
    return monthly_revenue_columns(parts)


def _previous_month_measures(monthly: DataFrame, revenue: Column) -> DataFrame:
    """Adds previous-present-month revenue and the running total.

    The window has no partition key: it runs over one row per month after
    the aggregate, so it stays one small task at any data size."""
    by_month = Window.orderBy("order_yyyymm")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.withColumn("rev", revenue)
        .withColumn("prev", F.lag("rev").over(by_month))
        .withColumn("running", F.sum("rev").over(running))
    )


def _growth(change: Column, previous: Column) -> Column:
    return F.when(previous != 0, change.cast("double") / previous.cast("double"))


def revenue_mom_report(fact_orders: DataFrame) -> DataFrame:
    """Month-over-month revenue as formatted whole numbers plus growth ratio."""
    monthly = monthly_order_totals(fact_orders).select(
        yyyymm(*MONTH).alias("order_yyyymm"), "revenue_exact"
    )
    measured = _previous_month_measures(monthly, F.col("revenue_exact"))
    change = F.col("rev") - F.col("prev")
    return measured.select(
        "order_yyyymm",
        comma_whole_number(F.col("rev")).alias("revenue"),
        comma_whole_number(change).alias("revenue_change"),
        _growth(change, F.col("prev")).alias("revenue_growth_rate"),
        comma_whole_number(F.col("running")).alias("running_revenue"),
    ).orderBy("order_yyyymm")


def with_growth(monthly: DataFrame) -> DataFrame:
    """Adds ``revenue_change_mom``, ``revenue_growth_rate`` and
    ``cumulative_revenue`` to a monthly frame with ``order_yyyymm`` and a
    ``revenue`` double, keeping its other columns.

    Revenue doubles are read back as exact two-decimal numbers, so change
    and cumulative revenue carry no floating-point drift."""
    measured = _previous_month_measures(monthly, money("revenue").cast(DecimalType(38, 2)))
    change = F.col("rev") - F.col("prev")
    return measured.withColumn("revenue_change_mom", change.cast("double")).withColumn(
        "revenue_growth_rate", _growth(change, F.col("prev"))
    ).withColumn("cumulative_revenue", F.col("running").cast("double")).drop("rev", "prev", "running")


def revenue_mom(monthly: DataFrame) -> DataFrame:
    """Month-over-month mart built on the monthly revenue mart's rows."""
    return with_growth(monthly).select(
        "order_yyyymm", "order_month_start", "revenue", "revenue_change_mom", "revenue_growth_rate",
        "cumulative_revenue",
    ).orderBy("order_yyyymm")


def category_parts() -> list[Column]:
    """Mergeable per-category measures: exact revenue, units, and the sum and
    count of non-NULL unit prices (their ratio is the unweighted mean).  Unit
    prices may have fractions of a cent, so more decimals are kept for their sum."""
    return [
        exact_money_sum("line_total").alias("revenue_exact"),
        F.sum("quantity").alias("units"),
        exact_price_sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("priced_rows"),
    ]


def category_sales_columns(parts: DataFrame) -> DataFrame:
    return parts.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        "category",
        F.col("revenue_exact").cast("double").alias("category_revenue"),
        F.col("units").cast("double").alias("units_sold"),
        F.try_divide(F.col("price_sum").cast("double"), F.col("priced_rows").cast("double")).alias("avg_unit_price"),
    ).orderBy(*MONTH, "category")


def category_sales_report(fact_items: DataFrame) -> DataFrame:
    """Category revenue as a formatted whole number and units, most units first."""
    totals = fact_items.groupBy(*MONTH, "category").agg(
        exact_money_sum("line_total").alias("revenue_exact"),
        F.sum("quantity").alias("units"),
    )
    return totals.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        "category",
        comma_whole_number(F.col("revenue_exact")).alias("category_revenue"),
        F.col("units").cast("bigint").alias("units_sold"),
    ).orderBy(F.col("units_sold").desc_nulls_last())


def category_sales_monthly(fact_items: DataFrame) -> DataFrame:
    """Category mart: revenue, units and the unweighted mean unit price."""
    return category_sales_columns(fact_items.groupBy(*MONTH, "category").agg(*category_parts()))


def top_categories_monthly(fact_items: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue categories of each month.

    Ties break by category in binary order; NULL revenue and NULL category
    sort last.  The rank filter plans as a per-month group limit."""
    totals = fact_items.groupBy(*MONTH, "category").agg(exact_money_sum("line_total").alias("revenue_exact"))
    rank = F.row_number().over(
        Window.partitionBy(*MONTH).orderBy(F.col("revenue_exact").desc_nulls_last(), F.col("category").asc_nulls_last())
    )
    return (
        totals.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(
            F.col("order_year").cast("int").alias("order_year"),
            F.col("order_month").cast("int").alias("order_month"),
            "category",
            F.col("revenue_exact").cast("double").alias("revenue"),
        )
        .orderBy(*MONTH, F.col("revenue").desc_nulls_last())
    )


MONTHLY_REVENUE_REPORT_SQL = """
SELECT order_year::INTEGER AS order_year, order_month::INTEGER AS order_month,
       (order_year * 100 + order_month)::INTEGER AS order_yyyymm,
       count(*) AS orders,
       sum(order_total::DECIMAL(18,2))::DOUBLE AS raw_revenue,
       CASE WHEN sum(order_total) IS NOT NULL
            THEN printf('%.2fM', round(sum(order_total::DECIMAL(18,2)), -4)::DOUBLE / 1000000) END AS revenue_millions,
       round(sum(order_total::DECIMAL(18,2))::DECIMAL(38,12) / count(order_total), 2)::DOUBLE AS avg_order_value
FROM fact_orders GROUP BY order_year, order_month
"""

MONTHLY_REVENUE_SQL = """
SELECT order_year::INTEGER AS order_year, order_month::INTEGER AS order_month,
       (order_year * 100 + order_month)::INTEGER AS order_yyyymm,
       make_timestamp(order_year, order_month, 1, 0, 0, 0) AS order_month_start,
       count(DISTINCT order_id) AS total_orders,
       sum(order_total::DECIMAL(18,2))::DOUBLE AS revenue,
       avg(order_total) AS avg_order_value,
       round(sum(order_total::DECIMAL(18,2)), -4)::DOUBLE / 1000000 AS revenue_millions
FROM fact_orders GROUP BY order_year, order_month
"""

REVENUE_MOM_SQL = """
WITH m AS (
  SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm,
         make_timestamp(order_year, order_month, 1, 0, 0, 0) AS order_month_start,
         sum(order_total::DECIMAL(18,2)) AS revenue
  FROM fact_orders GROUP BY ALL
), w AS (
  SELECT *, lag(revenue) OVER (ORDER BY order_yyyymm) AS prev,
         sum(revenue) OVER (ORDER BY order_yyyymm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM m
)
SELECT order_yyyymm, order_month_start, revenue::DOUBLE AS revenue,
       (revenue - prev)::DOUBLE AS revenue_change_mom,
       (revenue - prev)::DOUBLE / nullif(prev, 0)::DOUBLE AS revenue_growth_rate,
       running::DOUBLE AS cumulative_revenue
FROM w
"""

REVENUE_MOM_REPORT_SQL = """
WITH m AS (
  SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm,
         sum(order_total::DECIMAL(18,2)) AS revenue
  FROM fact_orders GROUP BY ALL
), w AS (
  SELECT *, lag(revenue) OVER (ORDER BY order_yyyymm) AS prev,
         sum(revenue) OVER (ORDER BY order_yyyymm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM m
)
SELECT order_yyyymm,
       coalesce(format('{:,}', round(revenue, 0)::BIGINT), '') AS revenue,
       coalesce(format('{:,}', round(revenue - prev, 0)::BIGINT), '') AS revenue_change,
       (revenue - prev)::DOUBLE / nullif(prev, 0)::DOUBLE AS revenue_growth_rate,
       coalesce(format('{:,}', round(running, 0)::BIGINT), '') AS running_revenue
FROM w
"""

CATEGORY_SALES_REPORT_SQL = """
SELECT order_year::INTEGER AS order_year, order_month::INTEGER AS order_month, category,
       coalesce(format('{:,}', round(sum(line_total::DECIMAL(18,2)), 0)::BIGINT), '') AS category_revenue,
       sum(quantity)::BIGINT AS units_sold
FROM fact_order_items GROUP BY order_year, order_month, category
"""

CATEGORY_SALES_MONTHLY_SQL = """
SELECT order_year::INTEGER AS order_year, order_month::INTEGER AS order_month, category,
       sum(line_total::DECIMAL(18,2))::DOUBLE AS category_revenue,
       sum(quantity)::DOUBLE AS units_sold,
       avg(unit_price) AS avg_unit_price
FROM fact_order_items GROUP BY order_year, order_month, category
"""

TOP_CATEGORIES_MONTHLY_SQL = """
WITH t AS (
  SELECT order_year::INTEGER AS order_year, order_month::INTEGER AS order_month, category,
         sum(line_total::DECIMAL(18,2)) AS revenue
  FROM fact_order_items GROUP BY ALL
)
SELECT order_year, order_month, category, revenue::DOUBLE AS revenue FROM t
QUALIFY row_number() OVER (PARTITION BY order_year, order_month
                           ORDER BY revenue DESC NULLS LAST, category COLLATE "C" ASC NULLS LAST) <= 3
"""


def product_sales_monthly(fact_items: DataFrame) -> DataFrame:
    """Per month and product: exact revenue, units, item rows and distinct
    orders.  The hot product's rows are combined inside each task first,
    and its distinct orders are spread over tasks by order id."""
    grouped = fact_items.where(F.col("product_id").isNotNull()).groupBy(*MONTH, "product_id").agg(
        exact_money_sum("line_total").alias("revenue_exact"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
    )
    return grouped.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        "product_id",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("units").cast("bigint").alias("units_sold"),
        "item_rows",
        "orders",
    )


def channel_payment_mix(fact_orders: DataFrame) -> DataFrame:
    """Per month, sales channel, payment method and payment status: order
    rows, distinct orders and exact revenue, with the status share of the
    month's rows; every value is compared as stored."""
    keys = [*MONTH, "sales_channel", "payment_method", "payment_status"]
    grouped = fact_orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("orders"),
        exact_money_sum("order_total").alias("revenue_exact"),
    )
    month_rows = F.sum("order_rows").over(Window.partitionBy(*MONTH))
    return grouped.select(
        yyyymm(*MONTH).alias("order_yyyymm"),
        "sales_channel",
        "payment_method",
        "payment_status",
        "order_rows",
        "orders",
        F.col("revenue_exact").cast("double").alias("revenue"),
        (F.col("order_rows") / month_rows).alias("share_of_month_rows"),
    )


PRODUCT_SALES_MONTHLY_SQL = """
SELECT order_year::INTEGER AS order_year, order_month::INTEGER AS order_month, product_id,
       sum(line_total::DECIMAL(18,2))::DOUBLE AS revenue, sum(quantity)::BIGINT AS units_sold,
       count(*) AS item_rows, count(DISTINCT order_id) AS orders
FROM fact_order_items WHERE product_id IS NOT NULL GROUP BY order_year, order_month, product_id
"""

CHANNEL_PAYMENT_MIX_SQL = """
SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm, sales_channel, payment_method, payment_status,
       count(*) AS order_rows, count(DISTINCT order_id) AS orders,
       sum(order_total::DECIMAL(18,2))::DOUBLE AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY order_year, order_month) AS share_of_month_rows
FROM fact_orders GROUP BY order_year, order_month, sales_channel, payment_method, payment_status
"""
