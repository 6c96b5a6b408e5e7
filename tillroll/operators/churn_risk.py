"""How likely recently active customers are to order nothing in the next month.

A logistic regression on how often and how recently a customer ordered.  Customers
are counted by these few whole numbers in Spark; the fit only reads the counts,
so its cost does not grow with the number of customers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import yyyymm
from tillroll.operators.customers import CUSTOMER, MONTH, customer_months

HISTORY = 12  # months looked back
MOST_ORDERS = 4  # more orders in a month count as so many
CELL = ("active", "loaded", "gap", "often")
SHRINK = 1.0


def customer_history(fact_orders: DataFrame) -> DataFrame:
    """One row per customer and active month, with what was known by then and what followed.

    ``active`` and ``loaded`` count the months with an order, and with any data, among
    the last ``HISTORY``; ``gap`` is the months since the last active one, and ``often`` the
    orders of the month.  ``churned`` is NULL where the next month has no data."""
    rows = customer_months(fact_orders)
    # One row per calendar month of data: a few hundred at most.
    calendar = Window.orderBy("month_idx")
    months = fact_orders.select((F.col("order_year") * 12 + F.col("order_month") - 1).cast("int").alias("month_idx")).distinct().select(
        "month_idx", F.count("*").over(calendar.rangeBetween(-HISTORY, -1)).cast("int").alias("loaded"),
        F.coalesce(F.lead("month_idx").over(calendar) == F.col("month_idx") + 1, F.lit(False)).alias("followed"))
    own = Window.partitionBy(CUSTOMER).orderBy("month_idx")
    gap = F.col("month_idx") - F.lag("month_idx").over(own)
    back = F.lead("month_idx").over(own) == F.col("month_idx") + 1
    known = rows.select(
        CUSTOMER, *MONTH, "month_idx", F.count("*").over(own.rangeBetween(-HISTORY, -1)).cast("int").alias("active"),
        F.least(F.coalesce(gap, F.lit(HISTORY + 1)), F.lit(HISTORY + 1)).cast("int").alias("gap"),
        F.least("orders", F.lit(MOST_ORDERS)).cast("int").alias("often"), F.coalesce(back, F.lit(False)).alias("back"))
    return known.join(months, "month_idx").withColumn("churned", F.when(F.col("followed"), (~F.col("back")).cast("int"))).drop("followed", "back")


def _measures(active, loaded, gap, often, log, lesser) -> list:
    """What the regression weighs, for numbers and for columns alike."""
    share = (active + 1.0) / (loaded + 2.0)
    return [log(share), log(1.0 - share), 1.0 / gap, lesser(often * 1.0, 2.0)]


def fit_churn(history: DataFrame) -> np.ndarray:
    """Weights of the measures, from all rows of ``history`` whose outcome is known.

    The counts are whole numbers and sorted, so equal data give equal weights."""
    counted = history.where("churned IS NOT NULL").groupBy(*CELL).agg(F.count("*").alias("n"), F.sum("churned").alias("left"))
    cells = sorted(tuple(r) for r in counted.collect())  # at most a few thousand combinations
    weights = np.zeros(5)
    if not cells:
        return weights
    table = np.array(cells, float)
    x = np.column_stack([np.ones(len(table)), *_measures(*table[:, :4].T, np.log, np.minimum)])
    n, left = table[:, 4], table[:, 5]
    pull = np.diag([1e-6, *[SHRINK] * 4])
    for _ in range(25):  # Newton's method; a handful of steps is enough
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (left - n * chance) - pull @ weights
        weights = weights + np.linalg.solve(x.T @ (x * (n * chance * (1 - chance))[:, None]) + pull, slope)
    return weights


def churn_chance(weights: np.ndarray) -> Column:
    measures = _measures(*(F.col(c) for c in CELL), F.log, lambda c, most: F.least(c, F.lit(most)))
    total = F.lit(float(weights[0]))
    for weight, measure in zip(weights[1:], measures):
        total = total + F.lit(float(weight)) * measure
    return 1 / (1 + F.exp(-total))


def predict_customer_churn(fact_orders: DataFrame) -> DataFrame:
    """Chance of no order in the next month, for the customers of the last two months.

    The month before the last shows how good the estimates are: its ``churned`` is known,
    yet its estimates rest only on rows up to that month.  For the last month ``churned``
    is NULL.  An empty table gives no rows."""
    last = fact_orders.agg(F.max(F.col("order_year") * 12 + F.col("order_month") - 1).alias("m")).first()["m"]
    if last is None:
        last = 0
    results = []
    for month in (last - 1, last):
        known = customer_history(fact_orders.where(F.col("order_year") * 12 + F.col("order_month") - 1 <= month))
        chance = churn_chance(fit_churn(known))
        results.append(known.where(F.col("month_idx") == month).select(CUSTOMER, *MONTH, chance.alias("churn_probability")))
    came_back = fact_orders.where(F.col("order_year") * 12 + F.col("order_month") - 1 == last).select(CUSTOMER).distinct().withColumn("_back", F.lit(0))
    checked = results[0].join(came_back, CUSTOMER, "left").withColumn("churned", F.coalesce("_back", F.lit(1)))
    both = checked.drop("_back").unionByName(results[1].withColumn("churned", F.lit(None).cast("int")))
    return both.select(CUSTOMER, yyyymm(*MONTH).alias("order_yyyymm"), "churn_probability", "churned")
