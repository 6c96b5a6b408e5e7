"""Customer analytics: activity, cohorts, churn and engagement.

Everything starts from one shared frame, the distinct customer-months of
fact_orders.  It is built with a partial (map-side) aggregate, so the
reseller account that places a large share of all orders is collapsed to
one row per month before any shuffle.  Per-customer windows (first month,
next and previous active month) then run over that small frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_index, month_start, month_start_from_index, yyyymm
from tillroll.functions.numbers import exact_money_sum

CUSTOMER = "customer_customer_id"
MONTH = ("order_year", "order_month")
# Relative standard deviation of the approximate distinct counts: 0.5 %,
# so a 2 % error is four standard deviations away.
# Sketches of 2^16 registers: a standard error of about 0.4 %, and nearly exact for small groups.
SKETCH_SIZE = 16


def customer_months(fact_orders: DataFrame, keep_null_customer: bool = False) -> DataFrame:
    """One row per (customer, month) with a row in fact_orders, with the
    month index (consecutive calendar months differ by one), row count and
    exact revenue.  NULL customers are dropped unless asked for, in which
    case they form one customer."""
    rows = fact_orders if keep_null_customer else fact_orders.where(F.col(CUSTOMER).isNotNull())
    return rows.groupBy(CUSTOMER, *MONTH).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_money_sum("order_total").alias("revenue_exact"),
    ).withColumn("month_idx", month_index(*MONTH))


def customer_month_activity(fact_orders: DataFrame) -> DataFrame:
    return customer_months(fact_orders).select(
        CUSTOMER,
        yyyymm(*MONTH).alias("order_yyyymm"),
        month_start(*MONTH).alias("order_month_start"),
        "orders",
        F.col("revenue_exact").cast("double").alias("revenue"),
    )


def monthly_active_customers(fact_orders: DataFrame) -> DataFrame:
    """Distinct non-NULL customers per month; 0 for a month of NULL customers."""
    return fact_orders.groupBy(*MONTH).agg(F.count_distinct(CUSTOMER).alias("active_customers")).select(
        yyyymm(*MONTH).alias("order_yyyymm"),
        month_start(*MONTH).alias("order_month_start"),
        "active_customers",
    ).orderBy("order_yyyymm")


def _estimated_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_SIZE)).cast("double")


def approx_monthly_active_customers(fact_orders: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month: one sketch per
    month merged across tasks, no shuffle of customer ids."""
    return fact_orders.groupBy(*MONTH).agg(
        _estimated_distinct(CUSTOMER).alias("approx_active_customers")
    ).select(yyyymm(*MONTH).alias("order_yyyymm"), "approx_active_customers").orderBy("order_yyyymm")


def approx_monthly_orders(fact_orders: DataFrame) -> DataFrame:
    """Estimated distinct orders and exact revenue per month."""
    return fact_orders.groupBy(*MONTH).agg(
        _estimated_distinct("order_id").alias("approx_total_orders"),
        exact_money_sum("order_total").cast("double").alias("revenue"),
    ).select(yyyymm(*MONTH).alias("order_yyyymm"), "approx_total_orders", "revenue").orderBy("order_yyyymm")


def _engagement(fact_orders: DataFrame, customers: Column, name: str) -> DataFrame:
    grouped = fact_orders.groupBy(yyyymm(*MONTH).alias("order_yyyymm"), "customer_country").agg(
        customers.alias(name), F.count(F.lit(1)).alias("orders")
    )
    return grouped.withColumn(
        "orders_per_customer", F.when(F.col(name) > 0, F.col("orders") / F.col(name))
    ).orderBy("order_yyyymm", "customer_country")


def engagement_by_country(fact_orders: DataFrame) -> DataFrame:
    """Active customers, order rows and orders per customer by month and country."""
    return _engagement(fact_orders, F.count_distinct(CUSTOMER), "active_customers")


def approx_engagement_by_country(fact_orders: DataFrame) -> DataFrame:
    return _engagement(
        fact_orders, _estimated_distinct(CUSTOMER), "approx_active_customers"
    )


def with_cohort(months: DataFrame) -> DataFrame:
    """Adds each customer's cohort (first active month index) and the offset."""
    first = F.min("month_idx").over(Window.partitionBy(CUSTOMER))
    return months.withColumn("cohort_idx", first).withColumn(
        "months_since_cohort", (F.col("month_idx") - F.col("cohort_idx")).cast("bigint")
    )


def cohort_cells(fact_orders: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, months since cohort).

    Counting rows of the distinct customer-month frame is an exact distinct
    count with no second distinct aggregation."""
    cells = with_cohort(customer_months(fact_orders)).groupBy("cohort_idx", "months_since_cohort").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return cells.select(
        month_start_from_index("cohort_idx").alias("cohort_month_start"),
        "months_since_cohort",
        "active_customers",
    )


def cohort_retention_report(fact_orders: DataFrame) -> DataFrame:
    return cohort_cells(fact_orders).orderBy("cohort_month_start", "months_since_cohort")


def cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """The mart's name for the same cells: ``cohort_month``."""
    return (
        cohort_cells(fact_orders)
        .withColumnRenamed("cohort_month_start", "cohort_month")
        .orderBy("cohort_month", "months_since_cohort")
    )


def cohort_retention_horizon(fact_orders: DataFrame, horizon: int = 6) -> DataFrame:
    """Cohort cells with offsets 0 to ``horizon`` inclusive."""
    return (
        cohort_cells(fact_orders)
        .where(F.col("months_since_cohort") <= horizon)
        .orderBy("cohort_month_start", "months_since_cohort")
    )


def cohort_retention_rates(fact_orders: DataFrame) -> DataFrame:
    """Cells with the cohort's size and the share of it still active."""
    cells = cohort_cells(fact_orders)
    size = F.max(F.when(F.col("months_since_cohort") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month_start")
    )
    return (
        cells.withColumn("cohort_customers", size)
        .withColumn("retention_rate", F.col("active_customers") / F.col("cohort_customers"))
        .orderBy("cohort_month_start", "months_since_cohort")
    )


def approx_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Cohort cells for dashboards that accept estimated counts.

    Cohort membership has to be exact, and finding each customer's first
    month already reduces the orders to distinct customer-months; counting
    those rows per cell is then exact and cheaper than merging per-cell
    sketches, so the estimate returned is the exact count (as a double)."""
    return cohort_cells(fact_orders).select(
        "cohort_month_start",
        "months_since_cohort",
        F.col("active_customers").cast("double").alias("approx_active_customers"),
    ).orderBy("cohort_month_start", "months_since_cohort")


def churn_forward(fact_orders: DataFrame) -> DataFrame:
    """Report-view churn: an active customer churns when its next active
    month is missing or two or more calendar months later.  NULL customer
    ids count as one customer; the last month's rate is 1.0."""
    months = customer_months(fact_orders, keep_null_customer=True)
    following = F.lead("month_idx").over(Window.partitionBy(CUSTOMER).orderBy("month_idx"))
    flagged = months.withColumn("next_idx", following).withColumn(
        "churned", F.when(F.col("next_idx").isNull() | (F.col("next_idx") - F.col("month_idx") >= 2), 1).otherwise(0)
    )
    monthly = flagged.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("churned").cast("bigint").alias("churned_customers")
    )
    return monthly.select(
        month_start(*MONTH).alias("order_month_start"),
        "active_customers",
        "churned_customers",
        (F.col("churned_customers") / F.col("active_customers")).alias("churn_rate"),
    ).orderBy("order_month_start")


def churn_backward(fact_orders: DataFrame) -> DataFrame:
    """Mart churn: active customers not active in the previous calendar
    month count as churned, new customers included.  Every month with rows
    appears; a month of only NULL customers has rate NULL."""
    months = customer_months(fact_orders, keep_null_customer=True)
    previous = F.lag("month_idx").over(Window.partitionBy(CUSTOMER).orderBy("month_idx"))
    known = F.col(CUSTOMER).isNotNull()
    flagged = months.withColumn("prev_idx", previous)
    monthly = flagged.groupBy(*MONTH).agg(
        F.count(CUSTOMER).alias("active_customers"),
        F.count_if(known & (F.col("prev_idx") == F.col("month_idx") - 1)).alias("retained_customers"),
    )
    return monthly.select(
        month_start(*MONTH).alias("order_month_start"),
        "active_customers",
        "retained_customers",
        (F.col("active_customers") - F.col("retained_customers")).alias("churned_customers"),
        F.when(
            F.col("active_customers") > 0,
            (F.col("active_customers") - F.col("retained_customers")) / F.col("active_customers"),
        ).alias("churn_rate"),
    ).orderBy("order_month_start")


def customer_lifetime_summary(fact_orders: DataFrame) -> DataFrame:
    """One row per customer: first and last month, months active, distinct
    orders and exact revenue.

    Months and revenue come from the customer-month frame, distinct orders
    from a (customer, order id) reduction; both are keyed by customer, so
    the final join is one row against one row."""
    months = customer_months(fact_orders).groupBy(CUSTOMER).agg(
        F.min("month_idx").alias("first_idx"),
        F.max("month_idx").alias("last_idx"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("revenue_exact").alias("revenue_exact"),
    )
    orders = (
        fact_orders.where(F.col(CUSTOMER).isNotNull() & F.col("order_id").isNotNull())
        .select(CUSTOMER, "order_id")
        .distinct()
        .groupBy(CUSTOMER)
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return months.join(orders, CUSTOMER, "left").select(
        CUSTOMER,
        month_start_from_index("first_idx").alias("first_month_start"),
        month_start_from_index("last_idx").alias("last_month_start"),
        "active_months",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.col("revenue_exact").cast("double").alias("revenue"),
    )


def repeat_purchase_curve(fact_orders: DataFrame) -> DataFrame:
    """Share of customers who order again within k months of their first month.

    Customers whose month k is still to come count as long as they can be watched
    (the Kaplan-Meier estimate), so recent customers do not lower the share.  Each
    customer is reduced to one number of months before the counts are put in order."""
    last = fact_orders.agg(F.max(month_index(*MONTH)).alias("last"))
    own = Window.partitionBy(CUSTOMER).orderBy("month_idx")
    starts = customer_months(fact_orders).select("month_idx", F.lead("month_idx").over(own).alias("again"), F.row_number().over(own).alias("_n"))
    watched = starts.where("_n = 1").crossJoin(F.broadcast(last)).select(  # one row
        (F.coalesce("again", "last") - F.col("month_idx")).alias("months_since_start"), F.col("again").isNotNull().alias("came"))
    counts = watched.groupBy("months_since_start").agg(F.count("*").alias("leaving"), F.count_if("came").alias("returned"))
    # From here on one row per number of months.
    order = Window.orderBy("months_since_start")
    curve = counts.where("months_since_start > 0").withColumn(
        "at_risk", F.sum("leaving").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(order)
    return curve.withColumn("returned_share", 1 - stay).where("returned > 0").select(
        F.col("months_since_start").cast("int").alias("months_since_start"), "at_risk", "returned", "returned_share").orderBy("months_since_start")


CUSTOMER_MONTH_ACTIVITY_SQL = """
SELECT customer_customer_id, (order_year * 100 + order_month)::INTEGER AS order_yyyymm,
       make_timestamp(order_year, order_month, 1, 0, 0, 0) AS order_month_start,
       count(*) AS orders, sum(order_total::DECIMAL(18,2))::DOUBLE AS revenue
FROM fact_orders WHERE customer_customer_id IS NOT NULL
GROUP BY customer_customer_id, order_year, order_month
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm,
       make_timestamp(order_year, order_month, 1, 0, 0, 0) AS order_month_start,
       count(DISTINCT customer_customer_id) AS active_customers
FROM fact_orders GROUP BY order_year, order_month
"""

ENGAGEMENT_BY_COUNTRY_SQL = """
SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm, customer_country,
       count(DISTINCT customer_customer_id) AS active_customers, count(*) AS orders,
       count(*) / nullif(count(DISTINCT customer_customer_id), 0) AS orders_per_customer
FROM fact_orders GROUP BY ALL
"""

_COHORT_CELLS_SQL = """
WITH cm AS (
  SELECT DISTINCT customer_customer_id, order_year * 12 + order_month - 1 AS idx
  FROM fact_orders WHERE customer_customer_id IS NOT NULL
), c AS (
  SELECT *, min(idx) OVER (PARTITION BY customer_customer_id) AS cohort FROM cm
), cells AS (
  SELECT make_timestamp((cohort // 12)::BIGINT, (cohort % 12 + 1)::BIGINT, 1, 0, 0, 0) AS cohort_start,
         (idx - cohort)::BIGINT AS months_since_cohort, count(*) AS active_customers
  FROM c GROUP BY ALL
)
"""

COHORT_RETENTION_REPORT_SQL = _COHORT_CELLS_SQL + """
SELECT cohort_start AS cohort_month_start, months_since_cohort, active_customers FROM cells
"""

COHORT_RETENTION_SQL = _COHORT_CELLS_SQL + """
SELECT cohort_start AS cohort_month, months_since_cohort, active_customers FROM cells
"""

COHORT_RETENTION_HORIZON_SQL = _COHORT_CELLS_SQL + """
SELECT cohort_start AS cohort_month_start, months_since_cohort, active_customers FROM cells
WHERE months_since_cohort <= 6
"""

COHORT_RETENTION_RATES_SQL = _COHORT_CELLS_SQL + """
SELECT cohort_start AS cohort_month_start, months_since_cohort, active_customers,
       max(CASE WHEN months_since_cohort = 0 THEN active_customers END)
           OVER (PARTITION BY cohort_start) AS cohort_customers,
       active_customers / cohort_customers AS retention_rate
FROM cells
"""

CHURN_FORWARD_SQL = """
WITH cm AS (
  SELECT DISTINCT customer_customer_id, order_year, order_month,
         order_year * 12 + order_month - 1 AS idx FROM fact_orders
), f AS (
  SELECT *, lead(idx) OVER (PARTITION BY customer_customer_id ORDER BY idx) AS nxt FROM cm
)
SELECT make_timestamp(order_year, order_month, 1, 0, 0, 0) AS order_month_start,
       count(*) AS active_customers,
       sum(CASE WHEN nxt IS NULL OR nxt - idx >= 2 THEN 1 ELSE 0 END)::BIGINT AS churned_customers,
       churned_customers / active_customers AS churn_rate
FROM f GROUP BY order_year, order_month
"""

CHURN_BACKWARD_SQL = """
WITH months AS (SELECT DISTINCT order_year, order_month FROM fact_orders),
cm AS (
  SELECT DISTINCT customer_customer_id, order_year * 12 + order_month - 1 AS idx
  FROM fact_orders WHERE customer_customer_id IS NOT NULL
), r AS (
  SELECT a.idx, count(*) AS active, count(b.idx) AS retained
  FROM cm a LEFT JOIN cm b ON a.customer_customer_id = b.customer_customer_id AND b.idx = a.idx - 1
  GROUP BY a.idx
)
SELECT make_timestamp(m.order_year, m.order_month, 1, 0, 0, 0) AS order_month_start,
       coalesce(r.active, 0) AS active_customers, coalesce(r.retained, 0) AS retained_customers,
       coalesce(r.active, 0) - coalesce(r.retained, 0) AS churned_customers,
       (coalesce(r.active, 0) - coalesce(r.retained, 0)) / nullif(coalesce(r.active, 0), 0) AS churn_rate
FROM months m LEFT JOIN r ON r.idx = m.order_year * 12 + m.order_month - 1
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
SELECT customer_customer_id,
       make_timestamp((min(order_year * 12 + order_month - 1) // 12)::BIGINT,
                      (min(order_year * 12 + order_month - 1) % 12 + 1)::BIGINT, 1, 0, 0, 0) AS first_month_start,
       make_timestamp((max(order_year * 12 + order_month - 1) // 12)::BIGINT,
                      (max(order_year * 12 + order_month - 1) % 12 + 1)::BIGINT, 1, 0, 0, 0) AS last_month_start,
       count(DISTINCT order_year * 12 + order_month) AS active_months,
       count(DISTINCT order_id) AS orders,
       sum(order_total::DECIMAL(18,2))::DOUBLE AS revenue
FROM fact_orders WHERE customer_customer_id IS NOT NULL GROUP BY customer_customer_id
"""


def customer_country_spread(fact_orders: DataFrame) -> DataFrame:
    """Per month: active customers, how many of them ordered under more than
    one country (country is recorded per order), and that share.

    Shows how far per-order geography splits customers across countries in
    the engagement report.  Countries are compared as stored; NULL is not a
    country."""
    per_customer = (
        fact_orders.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER, *MONTH)
        .agg(F.count_distinct("customer_country").alias("countries"))
    )
    monthly = per_customer.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("countries") > 1).alias("multi_country_customers"),
    )
    return monthly.select(
        yyyymm(*MONTH).alias("order_yyyymm"),
        "active_customers",
        "multi_country_customers",
        (F.col("multi_country_customers") / F.col("active_customers")).alias("multi_country_share"),
    )


CUSTOMER_COUNTRY_SPREAD_SQL = """
WITH c AS (
  SELECT customer_customer_id, order_year, order_month, count(DISTINCT customer_country) AS countries
  FROM fact_orders WHERE customer_customer_id IS NOT NULL GROUP BY ALL
)
SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm, count(*) AS active_customers,
       count(*) FILTER (WHERE countries > 1) AS multi_country_customers,
       count(*) FILTER (WHERE countries > 1) / count(*) AS multi_country_share
FROM c GROUP BY order_year, order_month
"""

REPEAT_PURCHASE_CURVE_SQL = """
WITH m AS (SELECT DISTINCT customer_customer_id AS c, order_year * 12 + order_month AS m FROM fact_orders WHERE c IS NOT NULL),
s AS (SELECT c, min(m) AS start FROM m GROUP BY 1),
r AS (SELECT s.c, start, min(m) AS again FROM s LEFT JOIN m ON m.c = s.c AND m.m > start GROUP BY 1, 2),
k AS (
  SELECT k.range AS k, count(*) FILTER (coalesce(again >= start + k.range, true)) AS at_risk,
         count(*) FILTER (again = start + k.range) AS returned
  FROM r, range(1, (SELECT max(m) - min(m) + 1 FROM m)) k
  WHERE start + k.range <= (SELECT max(order_year * 12 + order_month) FROM fact_orders) GROUP BY 1
)
SELECT k::INTEGER AS months_since_start, at_risk, returned,
       1 - (SELECT product(1 - b.returned / b.at_risk) FROM k b WHERE b.k <= a.k) AS returned_share
FROM k a WHERE returned > 0
"""
