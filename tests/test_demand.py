"""Forecasts of units sold, against simple forecasts and on histories made up for the test."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import demand
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS


@pytest.fixture(scope="module")
def facts(spark, sf001):
    read = lambda name, schema: spark.read.parquet(f"{sf001}/{name}.parquet").select(*schema.fieldNames()).cache()
    return read("fact_order_items", FACT_ORDER_ITEMS), read("fact_orders", FACT_ORDERS)


def month(year_month):
    return (F.col("order_year") * 100 + F.col("order_month")) <= year_month


@pytest.mark.parametrize("last", [202504, 202507])
def test_forecasts_beat_last_month_and_the_mean(facts, last):
    items, orders = (t.where(month(last)) for t in facts)
    rows = [r for r in demand.forecast_product_demand(items, orders).collect() if r.order_yyyymm == last]
    before = {r.product_id: r.units for r in demand.monthly_units(items, orders).where(F.col("month") == last // 100 * 12 + last % 100 - 2).collect()}
    mean = sum(r.sold_units for r in rows) / len(rows)
    error = lambda guess: sum((guess(r) - r.sold_units) ** 2 for r in rows) / len(rows)
    assert len(rows) > 1000
    assert error(lambda r: r.expected_units) < min(error(lambda r: before.get(r.product_id, 0)), error(lambda r: mean))


def test_forecasts_of_the_last_month_do_not_read_it(facts):
    items, orders = facts
    altered = items.withColumn("quantity", F.when(month(202506), F.col("quantity")).otherwise(F.col("quantity") * 7 + 1))
    expected = lambda i: {r.product_id: r.expected_units for r in demand.forecast_product_demand(i, orders).where("order_yyyymm = 202507").collect()}
    assert expected(items) == expected(altered)


def test_few_rows(spark):
    row = lambda product, year, month, quantity: ("o", None, None, product, None, quantity, None, None, year, month)
    frame = lambda rows: spark.createDataFrame(rows, FACT_ORDER_ITEMS)
    orders = spark.createDataFrame([], FACT_ORDERS)
    assert demand.forecast_product_demand(frame([]), orders).collect() == []
    one = demand.forecast_product_demand(frame([row("a", 2024, 12, 6), row(None, 2024, 12, 5), row("b", 2024, 12, None)]), orders).collect()
    assert {(r.product_id, r.order_yyyymm, r.expected_units, r.sold_units) for r in one} == {("a", 202501, 6.0, None), ("b", 202501, 0.0, None)}
    two = demand.forecast_product_demand(frame([row("a", 2024, 11, 6), row("b", 2024, 12, 3)]), orders).collect()
    assert {(r.product_id, r.order_yyyymm, r.sold_units) for r in two} == {("a", 202412, 0), ("a", 202501, None), ("b", 202501, None)}


def test_forecasts_read_the_facts_before_they_are_collected(spark, tmp_path):
    """Stored monthly units stand between the facts and the many steps that read them."""
    spark.createDataFrame([("o", "p", 2.0, 2024, m) for m in (1, 2, 3)], "order_id string, product_id string, quantity double, order_year int, order_month int").write.parquet(f"{tmp_path}/items")
    spark.createDataFrame([("o", 2024, 1)], "order_id string, order_year int, order_month int").write.parquet(f"{tmp_path}/orders")
    found = demand.forecast_product_demand(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("items", "orders")))
    assert found.inputFiles() == [] and found.count() == 2
