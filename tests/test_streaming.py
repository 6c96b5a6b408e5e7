"""Streaming queries: restart without loss or repeats, and the same final
result as the batch operators however the input is split."""

import json
import os

from pyspark.sql import functions as F
from tillroll.operators import customers, flatten, quality, sales
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS
from tillroll.streaming import aggregates


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_into_files(df, folder, parts):
    """Writes ``df`` as ``parts`` separate appends, each its own file set."""
    chunks = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def test_aggregate_streams_survive_restart(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/fact_orders.parquet").select(*FACT_ORDERS.fieldNames())
    items = spark.read.parquet(f"{sf001}/fact_order_items.parquet").select(*FACT_ORDER_ITEMS.fieldNames())
    src_orders, src_items = str(tmp_path / "src_orders"), str(tmp_path / "src_items")
    first, rest = orders.randomSplit([0.5, 0.5], seed=7)
    split_into_files(first, src_orders, 2)
    split_into_files(items, src_items, 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = aggregates.fact_stream(spark, src_orders, FACT_ORDERS, max_files_per_trigger=1)
        aggregates.start_monthly_revenue(stream, f"{out}/rev", f"{ck}/rev")
        aggregates.start_active_customers(stream, f"{out}/act", f"{ck}/act")
        aggregates.start_quality_counts(stream, f"{out}/nul", f"{ck}/nul")
        aggregates.start_dedup_orders(stream, f"{out}/dedup", f"{ck}/dedup")

    run()
    # A repeat of already-seen rows arriving later adds nothing to dedup.
    split_into_files(rest.unionByName(first.limit(50)), src_orders, 2)
    run()
    assert same_rows(aggregates.read_monthly_revenue(spark, f"{out}/rev"), sales.monthly_revenue(orders.unionByName(first.limit(50))))
    assert same_rows(aggregates.read_active_customers(spark, f"{out}/act"), customers.monthly_active_customers(orders))
    assert same_rows(spark.read.schema(FACT_ORDERS).parquet(f"{out}/dedup"), orders.distinct())
    nulls = aggregates.read_quality_counts(spark, f"{out}/nul")
    expected = quality.null_counts(orders.unionByName(first.limit(50)))
    assert same_rows(nulls.select("column_name", "null_count"), expected)
    assert {r.total_rows for r in nulls.collect()} == {orders.count() + 50}

    stream = aggregates.fact_stream(spark, src_items, FACT_ORDER_ITEMS, max_files_per_trigger=1)
    aggregates.start_category_sales(stream, f"{out}/cat", f"{ck}/cat")
    assert same_rows(aggregates.read_category_sales(spark, f"{out}/cat"), sales.category_sales_monthly(items))


def write_landing(folder, name, body, mtime):
    path = os.path.join(folder, "shop", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(body)
    os.utime(path, (mtime, mtime))
