"""Fact folders (write, read by month, replace months, register) and exports."""

import csv
import glob
import os

from pyspark.sql import functions as F

from tillroll.operators import customers, sales
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS
from tillroll.sources import exports, facts


def orders_of(spark, folder):
    return spark.read.parquet(f"{folder}/fact_orders.parquet").select(*FACT_ORDERS.fieldNames())


def items_of(spark, folder):
    return spark.read.parquet(f"{folder}/fact_order_items.parquet").select(*FACT_ORDER_ITEMS.fieldNames())


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_then_read_round_trip(spark, sf001, tmp_path):
    orders = orders_of(spark, sf001)
    target = str(tmp_path / "orders")
    counts = {(r.order_year, r.order_month): r.rows for r in facts.write_partitioned_facts(orders, target).collect()}
    expected = {(r.order_year, r.order_month): r["count"] for r in orders.groupBy("order_year", "order_month").count().collect()}
    assert counts == expected
    assert same_rows(facts.read_fact_orders(spark, target), orders)
    assert not glob.glob(f"{target}/order_year=*/order_month=0*")
    assert facts.write_partitioned_facts(orders.limit(0), str(tmp_path / "empty")).count() == 0
    assert not os.path.exists(tmp_path / "empty")


def test_read_months_prunes_and_accepts_padded_folders(spark, sf001, tmp_path):
    orders = orders_of(spark, sf001)
    target = str(tmp_path / "orders")
    facts.write_partitioned_facts(orders, target)
    # A folder written by another tool with a zero-padded month.
    os.rename(f"{target}/order_year=2025/order_month=1", f"{target}/order_year=2025/order_month=01")
    window = facts.read_fact_orders(spark, target, first=(2024, 11), last=(2025, 2))
    months = F.col("order_year") * 100 + F.col("order_month")
    assert same_rows(window, orders.where(months.between(202411, 202502)))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_year" in plan


def test_replace_only_batch_months(spark, sf001, tmp_path):
    orders = orders_of(spark, sf001)
    target = str(tmp_path / "orders")
    facts.write_partitioned_facts(orders, target)
    batch = orders.where((F.col("order_year") == 2025) & (F.col("order_month") == 3)).limit(1)
    facts.replace_months(batch, target)
    stored = facts.read_fact_orders(spark, target)
    in_march = (F.col("order_year") == 2025) & (F.col("order_month") == 3)
    assert stored.where(in_march).count() == 1
    assert same_rows(stored.where(~in_march), orders.where(~in_march))


def test_register_and_refresh(spark, sf001, tmp_path):
    orders = orders_of(spark, sf001)
    target = str(tmp_path / "orders")
    later = (F.col("order_year") == 2025) & (F.col("order_month") == 7)
    facts.write_partitioned_facts(orders.where(~later), target)
    names = {"reg_orders": (target, FACT_ORDERS)}
    facts.register_fact_tables(spark, names)
    facts.write_partitioned_facts(orders.where(later), target)
    facts.refresh_fact_tables(spark, names)
    assert spark.table("reg_orders").count() == orders.count()
    rows = {(r.order_year, r.order_month): r.rows for r in facts.table_partition_rows(spark, names).collect()}
    assert rows[(2025, 7)] == orders.where(later).count()


def test_csv_export_round_trip(spark, sf001, tmp_path):
    orders = orders_of(spark, sf001)
    reports = {"monthly_churn": customers.churn_forward(orders), "revenue_mom": sales.revenue_mom_report(orders)}
    written = {r.report: r.rows for r in exports.export_report_csv(spark, reports, str(tmp_path)).collect()}
    assert written == {"monthly_churn": reports["monthly_churn"].count(), "revenue_mom": reports["revenue_mom"].count()}
    part = glob.glob(f"{tmp_path}/monthly_churn/*.csv")[0]
    with open(part) as handle:
        header = handle.readline().strip()
        first = handle.readline().strip()
    assert header == '"order_month_start","active_customers","churned_customers","churn_rate"'
    assert first.startswith('"') and first.split(",")[0].endswith(':00:00.000"')
    back = exports.read_report_csv(spark, f"{tmp_path}/monthly_churn", reports["monthly_churn"].schema)
    assert same_rows(back, reports["monthly_churn"])
    with open(glob.glob(f"{tmp_path}/revenue_mom/*.csv")[0]) as handle:
        rows = list(csv.reader(handle))
    assert rows[1][2] == ""
