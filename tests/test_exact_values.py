"""Values at the edge of number formats: large totals, fractions of a cent, single rounding, number text and CSV text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.formatting import millions_label
from tillroll.functions.numbers import exact_money_sum
from tillroll.operators import sales
from tillroll.sources import exports, facts
from tillroll.schemas import FACT_ORDERS


def test_large_totals_stay_in_the_sum(spark):
    rows = spark.createDataFrame([(2e16,), (10.0,), (float("nan"),), (None,)], "v double")
    assert float(rows.agg(exact_money_sum("v")).first()[0]) == 2e16 + 10


def test_fractions_of_a_cent_in_mean_unit_price(spark):
    items = spark.createDataFrame([(2025, 1, "a", 1, 0.004, 0.0)] * 2,
                                  "order_year int, order_month int, category string, quantity long, unit_price double, line_total double")
    assert sales.category_sales_monthly(items).first()["avg_unit_price"] == pytest.approx(0.004)


def test_millions_are_rounded_once(spark):
    assert spark.range(1).select(millions_label(F.lit(25_004_999.70))).first()[0] == "25.00M"


def test_csv_reads_back_unchanged(spark, scratch):
    rows = spark.createDataFrame([(" a ", 'q"uo,te', "line\nbreak", "", None, "\\")], "a string, b string, c string, d string, e double, f string")
    assert exports.export_report_csv(spark, {"report": rows}, scratch).first()["rows"] == 1
    assert exports.read_report_csv(spark, f"{scratch}/report", rows.schema).collect() == rows.collect()


def test_streams_read_tables_of_several_files(spark, sf001, scratch):
    for name in ("fact_orders", "fact_order_items"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    expected = jobs.monthly_revenue(spark, sf001).collect()
    assert jobs.stream_monthly_revenue(spark, scratch).collect() == expected
    assert jobs.stream_monthly_revenue(spark, sf001).collect() == expected


def test_appended_months_show_in_registered_tables_and_managed_tables_are_safe(spark, scratch):
    row = lambda month: spark.createDataFrame([("o", month)], "order_id string, order_month int").select(
        *[F.col(f.name).cast(f.dataType) if f.name in ("order_id", "order_month") else F.lit(2025 if f.name == "order_year" else None)
          .cast(f.dataType).alias(f.name) for f in FACT_ORDERS.fields])
    facts.write_partitioned_facts(row(1), f"{scratch}/orders")
    facts.register_fact_tables(spark, {"appended_orders": (f"{scratch}/orders", FACT_ORDERS)})
    spark.sql("CREATE OR REPLACE VIEW appended_view AS SELECT count(*) AS n FROM appended_orders")
    assert spark.table("appended_view").first()["n"] == 1
    facts.write_partitioned_facts(row(1), f"{scratch}/orders")
    facts.write_partitioned_facts(row(2), f"{scratch}/orders")
    assert spark.table("appended_view").first()["n"] == 3
    spark.sql("DROP VIEW appended_view")
    spark.sql("DROP TABLE appended_orders")
    spark.range(3).write.saveAsTable("managed_numbers")
    with pytest.raises(ValueError):
        facts.register_fact_tables(spark, {"managed_numbers": (f"{scratch}/orders", FACT_ORDERS)})
    assert spark.table("managed_numbers").count() == 3
    spark.sql("DROP TABLE managed_numbers")


def test_mean_unit_price_does_not_depend_on_the_order_of_rows(spark, sf001):
    items = spark.read.parquet(f"{sf001}/fact_order_items.parquet")
    results = [sorted(map(tuple, sales.category_sales_monthly(items.orderBy(F.rand(seed)).repartition(seed)).collect()), key=str) for seed in (3, 7)]
    assert results[0] == results[1]
