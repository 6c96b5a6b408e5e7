"""One dashboard row per month combining the revenue and customer marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import customers, sales


def monthly_kpi_summary(fact_orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders, AOV, growth over the previous month present,
    active customers and backward churn, one row per month.

    Growth is a window over the monthly revenue rows themselves, and the
    customer measures come from one customer-month pass; the single join is
    one row per month on each side, whatever the size of the facts."""
    revenue = sales.with_growth(sales.monthly_revenue(fact_orders))
    # Backward churn counts the same distinct non-NULL customers per month as
    # the active-customer report, so one customer-month pass serves both.
    churn = customers.churn_backward(fact_orders).select(
        (F.year("order_month_start") * 100 + F.month("order_month_start")).cast("int").alias("order_yyyymm"),
        "active_customers",
        "churn_rate",
    )
    return (
        revenue.join(churn, "order_yyyymm", "left")
        .select(
            "order_yyyymm", "revenue", "total_orders", "avg_order_value", "revenue_growth_rate",
            "active_customers", "churn_rate",
        )
        .orderBy("order_yyyymm")
    )


MONTHLY_KPI_SUMMARY_SQL = """
WITH m AS (
  SELECT order_year * 100 + order_month AS order_yyyymm, order_year * 12 + order_month - 1 AS idx,
         sum(order_total::DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS total_orders,
         avg(order_total) AS avg_order_value, count(DISTINCT customer_customer_id) AS active_customers
  FROM fact_orders GROUP BY order_year, order_month
), g AS (
  SELECT *, lag(revenue) OVER (ORDER BY order_yyyymm) AS prev FROM m
), cm AS (
  SELECT DISTINCT customer_customer_id, order_year * 12 + order_month - 1 AS idx
  FROM fact_orders WHERE customer_customer_id IS NOT NULL
), r AS (
  SELECT a.idx, count(*) AS active, count(b.idx) AS retained
  FROM cm a LEFT JOIN cm b ON a.customer_customer_id = b.customer_customer_id AND b.idx = a.idx - 1
  GROUP BY a.idx
)
SELECT g.order_yyyymm::INTEGER AS order_yyyymm, g.revenue::DOUBLE AS revenue, g.total_orders, g.avg_order_value,
       (g.revenue - g.prev)::DOUBLE / nullif(g.prev, 0)::DOUBLE AS revenue_growth_rate,
       g.active_customers,
       (r.active - r.retained) / nullif(r.active, 0) AS churn_rate
FROM g LEFT JOIN r ON r.idx = g.idx
"""
