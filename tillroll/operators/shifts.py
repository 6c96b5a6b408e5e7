"""Months whose amounts are distributed differently from the month before.

Each month's values are kept as a quantile sketch of bounded size, which Spark merges
from all tasks.  Two months are compared by the largest gap between their shares
of values up to any amount (the Kolmogorov-Smirnov distance).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import yyyymm

WATCHED_ORDERS = ("order_total",)
WATCHED_ITEMS = ("quantity", "unit_price", "line_total")
# Ranks read from a sketch of this size are off by about 0.1 %.
SKETCH_SIZE = 4000
# Each month is described by the amounts at so many evenly spaced shares of its values.
STEPS = 1000
LEAST_SHIFT, CHANCE = 0.05, 1.63


def month_sketches(facts: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column_name, order_yyyymm, filled_rows, sketch) of each month with a value; NaN is none."""
    value = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    rows = facts.select(yyyymm("order_year", "order_month").alias("order_yyyymm"), F.explode(F.array(*value)).alias("v"))
    present = rows.select("v.*", "order_yyyymm").where("value is not null and not isnan(value)")
    return present.groupBy("column_name", "order_yyyymm").agg(
        F.count("*").alias("filled_rows"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def compare_months(sketches: DataFrame) -> DataFrame:
    """The distance of each month from the latest earlier one of its column, and whether it is
    larger than chance explains.  A column's first month has nothing to compare with."""
    amounts = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)]))
    earlier = Window.partitionBy("column_name").orderBy("order_yyyymm")  # a row per month
    months = sketches.withColumn("amounts", amounts)
    before = lambda c: F.lag(c).over(earlier)
    pairs = months.select("column_name", "order_yyyymm", before("order_yyyymm").alias("previous_yyyymm"), "filled_rows",
                          before("filled_rows").alias("previous_rows"), "amounts", before("amounts").alias("previous"))
    steps = F.concat(F.transform("amounts", lambda x: F.struct(x.alias("amount"), F.lit(1).alias("step"))),
                     F.transform("previous", lambda x: F.struct(x.alias("amount"), F.lit(-1).alias("step"))))
    key = ("column_name", "order_yyyymm", "previous_yyyymm", "filled_rows", "previous_rows")
    upward = Window.partitionBy("column_name", "order_yyyymm").orderBy("amount")  # equal amounts count together
    gaps = pairs.select(*key, F.explode_outer(steps).alias("s")).select(*key, "s.*").withColumn("gap", F.abs(F.sum("step").over(upward)) / STEPS)
    compared = gaps.groupBy(*key).agg(F.max("gap").alias("distance"))
    limit = LEAST_SHIFT + CHANCE * F.sqrt(1 / F.col("filled_rows") + 1 / F.col("previous_rows"))
    return compared.select(*key[:4], "distance", (F.col("distance") > limit).alias("shifted"))


def monitor_value_shifts(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Compares order totals, quantities, unit prices and line totals of each month with the month before."""
    return compare_months(month_sketches(fact_orders, WATCHED_ORDERS).unionByName(month_sketches(fact_items, WATCHED_ITEMS)))
