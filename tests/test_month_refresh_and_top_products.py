"""Marts kept current by month, and top products over a stream."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import marts, month_refresh
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS
from tillroll.sources import facts
from tillroll.streaming import aggregates, top_products


def same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_marts_equal_a_full_rebuild_after_each_change(spark, odd, tmp_path):
    orders = spark.read.parquet(f"{odd}/fact_orders.parquet").select(*FACT_ORDERS.fieldNames())
    items = spark.read.parquet(f"{odd}/fact_order_items.parquet").select(*FACT_ORDER_ITEMS.fieldNames())
    months = sorted({(r.order_year, r.order_month) for r in orders.select("order_year", "order_month").distinct().collect()})
    orders_path, items_path, root = (str(tmp_path / name) for name in ("o", "i", "marts"))
    held_back = (F.col("order_year") == months[-1][0]) & (F.col("order_month") == months[-1][1])
    facts.write_partitioned_facts(orders.where(~held_back), orders_path)
    facts.write_partitioned_facts(items, items_path)

    def refresh():
        changed = month_refresh.refresh_changed_months(spark, orders_path, items_path, root).collect()
        full = marts.build_models(facts.read_fact_orders(spark, orders_path), facts.read_fact_order_items(spark, items_path))
        for name in month_refresh.MARTS:
            assert same_rows(full[name], spark.table(name)), name
        return {(r.table_name, r.order_year, r.order_month) for r in changed}

    assert len(refresh()) >= len(months)
    assert refresh() == set()
    facts.write_partitioned_facts(orders.where(held_back), orders_path)  # a month appears
    assert refresh() == {("fact_orders", *months[-1])}
    year, month = months[len(months) // 2]
    part = lambda df: df.where((F.col("order_year") == year) & (F.col("order_month") == month))
    facts.replace_months(part(orders).limit(3), orders_path)
    facts.write_partitioned_facts(part(items), items_path)
    assert refresh() == {("fact_orders", year, month), ("fact_order_items", year, month)}
    assert month_refresh.month_overview(spark, root).count() == len(months)


def true_revenue(items):
    rows = {}
    for r in items.where("product_id is not null and line_total > 0").groupBy("order_year", "order_month", "product_id").agg(
            F.sum(F.col("line_total").cast("decimal(28,2)")).alias("r")).collect():
        rows.setdefault((r.order_year, r.order_month), {})[r.product_id] = float(r.r)
    return rows


def check_bounds(found, rows, slack):
    listed = {(r.order_year, r.order_month, r.product_id): r.approx_revenue for r in found.collect()}
    for month, products in rows.items():
        total = sum(products.values())
        assert {p for p, v in products.items() if v >= 0.01 * total} <= {p for *m, p in listed if tuple(m) == month}
        for (year, mon, product), value in listed.items():
            if (year, mon) == month:
                assert products[product] >= (0.01 - slack) * total and abs(value - products[product]) <= slack * total


def test_top_products_over_several_batches_and_a_restart(spark, sf001, tmp_path):
    items = spark.read.parquet(f"{sf001}/fact_order_items.parquet").select(*FACT_ORDER_ITEMS.fieldNames())
    source, path, checkpoint = (str(tmp_path / name) for name in ("in", "out", "check"))
    for seed in (1, 2):  # the second run goes on from the first one's checkpoint
        wave = items.where(F.pmod(F.xxhash64("order_id", "product_id"), F.lit(2)) == seed - 1)
        wave.repartition(3).write.mode("append").parquet(source)
        stream = aggregates.fact_stream(spark, source, FACT_ORDER_ITEMS, max_files_per_trigger=2)
        top_products.start_top_products(stream, path, checkpoint)
    check_bounds(top_products.read_top_products(spark, path), true_revenue(items), 0.001)


@pytest.mark.parametrize("seed", [1, 2])
def test_bounds_hold_with_far_fewer_counters_than_products(spark, seed):
    # A few large products among thousands of small ones, in five batches of any order.
    rows = spark.range(40_000).select(
        F.lit(2025).alias("order_year"), F.lit(1).alias("order_month"), F.lit(10.0).alias("line_total"),
        F.when(F.rand(seed) < 0.3, F.concat(F.lit("big"), F.floor(F.rand(seed + 5) * 12))).otherwise(F.concat(F.lit("p"), F.floor(F.rand(seed + 9) * 9000)))
        .alias("product_id"), F.floor(F.rand(seed + 3) * 5).alias("batch")).cache()
    summary = spark.createDataFrame([], top_products.SUMMARY)
    for batch in range(5):
        merged = top_products.merge_revenue(summary, rows.where(F.col("batch") == batch), counters=200)
        summary = spark.createDataFrame(merged.withColumn("batch_id", F.lit(0)).select(*summary.columns).collect(), top_products.SUMMARY)
        assert summary.count() <= 201
    whole = summary.where("product_id is null").first()
    assert whole.revenue == 400_000 and 0 < whole.lost <= whole.revenue / 201
    truth = true_revenue(rows)[2025, 1]
    for r in summary.where("product_id is not null").collect():
        assert float(r.revenue) <= truth[r.product_id] <= float(r.revenue + whole.lost)
    kept = {r.product_id for r in summary.collect()}
    assert all(p in kept for p, v in truth.items() if v > whole.lost)
