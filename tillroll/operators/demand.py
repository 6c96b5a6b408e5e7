"""How many units of each product will sell in the next month.

A forecast weighs a product's last month, last quarter and last year of sales.  The weights
are fitted by least squares on all months whose sales are known; Spark sums the
products of the measures, so the fit itself reads one row whatever the size of the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.loads import dedupe_fact_order_items
from tillroll.session import reliable_checkpoint

HISTORY = 12  # months looked back
MEASURES = ("one", "last_month", "last_quarter", "last_year")
# Before any month is known, a product is expected to sell its mean of the last year.
USUAL = np.array([0.0, 0.0, 0.0, 1.0])


def _month_index() -> Column:
    return (F.col("order_year") * 12 + F.col("order_month") - 1).cast("int")


def monthly_units(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """(product_id, month, units) of each product and month with a row, repeated loads of an order counted once."""
    sold = dedupe_fact_order_items(fact_order_items, fact_orders).where("product_id IS NOT NULL")
    return sold.groupBy("product_id", _month_index().alias("month")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def sales_history(units: DataFrame) -> DataFrame:
    """One row per product and month that follows up to ``HISTORY`` months after one of its sales.

    The measures are units a month before that month; ``sold`` is what the month itself sold."""
    first = units.agg(F.min("month").alias("first"))  # one row
    ahead = units.select("product_id", "units", "month", F.explode(F.sequence(F.lit(0), F.lit(HISTORY))).alias("ahead"))
    total = lambda least, most: F.coalesce(F.sum(F.when(F.col("ahead").between(least, most), F.col("units"))), F.lit(0))
    known = ahead.groupBy("product_id", (F.col("month") + F.col("ahead")).alias("month")).agg(
        total(0, 0).alias("sold"), total(1, 1).alias("m1"), total(1, 3).alias("m3"), total(1, HISTORY).alias("m12"), F.max("ahead").alias("oldest"))
    mean = lambda c, months: F.col(c) / F.least(F.lit(months), F.col("month") - F.col("first"))
    return known.where("oldest > 0").crossJoin(F.broadcast(first)).select(
        "product_id", "month", "sold", F.lit(1.0).alias("one"), F.col("m1").cast("double").alias("last_month"),
        mean("m3", 3).alias("last_quarter"), mean("m12", HISTORY).alias("last_year"))


def fit_demand(history: DataFrame) -> np.ndarray:
    """Weights of the measures.

    Sales scatter the more, the more a product sells, so its rows weigh the less.  The
    weights are rounded, as sums over doubles depend on the order of rows in the last digits."""
    weight = 1 / (1 + F.col("last_year"))
    pairs = [(a, b) for a in MEASURES for b in (*MEASURES, "sold")]
    sums = history.agg(*[F.coalesce(F.sum(weight * F.col(a) * F.col(b)), F.lit(0.0)) for a, b in pairs]).first()
    table = np.array(list(sums), float).reshape(len(MEASURES), len(MEASURES) + 1)
    pull = np.eye(len(MEASURES))
    return np.round(np.linalg.solve(table[:, :-1] + pull, table[:, -1] + pull @ USUAL), 6)


def forecast_month(units: DataFrame, month: int) -> DataFrame:
    """(product_id, expected_units) for every product in ``units``, which holds earlier months only."""
    history = sales_history(units)
    weights = fit_demand(history.where(F.col("month") < month))
    expected = sum((F.lit(float(w)) * F.coalesce(F.col(c), F.lit(float(c == "one"))) for w, c in zip(weights, MEASURES)), F.lit(0.0))
    recent = history.where(F.col("month") == month).select("product_id", *MEASURES)
    return units.select("product_id").distinct().join(recent, "product_id", "left").select("product_id", F.greatest(expected, F.lit(0.0)).alias("expected_units"))


def forecast_product_demand(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Expected units of each product in the last month with data and in the month after it.

    The last month shows how good forecasts are: ``sold_units`` is known, yet its forecasts
    rest only on rows of earlier months.  For the month after it ``sold_units`` is NULL.
    An empty table gives no rows."""
    last = fact_order_items.agg(F.max(_month_index()).alias("m")).first()["m"]
    if last is None:
        last = 0
    before = lambda rows: rows.where(_month_index() < last)
    # Both are stored, as fitting and forecasting read them several times and repeated loads are costly to find.
    units = reliable_checkpoint(monthly_units(fact_order_items, fact_orders))
    earlier = reliable_checkpoint(monthly_units(before(fact_order_items), before(fact_orders)))
    sold = units.where(F.col("month") == last).select("product_id", F.col("units").alias("sold_units"))
    checked = forecast_month(earlier, last).join(sold, "product_id", "left")
    checked = checked.withColumn("sold_units", F.coalesce("sold_units", F.lit(0)).cast("bigint"))
    coming = forecast_month(units, last + 1).withColumn("sold_units", F.lit(None).cast("bigint"))
    label = lambda month: F.lit(month // 12 * 100 + month % 12 + 1).cast("int").alias("order_yyyymm")
    return (checked.select("product_id", label(last), "expected_units", "sold_units")
            .unionByName(coming.select("product_id", label(last + 1), "expected_units", "sold_units")))
