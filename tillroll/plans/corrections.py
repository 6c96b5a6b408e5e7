"""Merging re-sent and corrected orders into both fact tables by order id.

The months that hold a changed order are first written anew next to the orders table, for both
tables; only then does Spark overwrite these months from that copy.  If a run stops
before the copy is complete, the tables are as they were.  If it stops later, the
next run writes the same months from the same copy again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import yyyymm
from tillroll.functions.numbers import exact_money_sum
from tillroll.functions.timestamps import parse_order_timestamp
from tillroll.operators.flatten import build_fact_order_items, build_fact_orders
from tillroll.sources.facts import MONTH, _store, _write, path_exists

COPIES = "_corrections"  # ends the name of the folder beside the orders table
PASSED_ON = ("promo_code",)


def latest_documents(docs: DataFrame) -> DataFrame:
    """One timed document per order id: that of the greatest source file, then the latest order time.

    Equal ones are told apart by their content, so that every run picks the same."""
    time = parse_order_timestamp(F.col("order_timestamp"))
    rank = F.struct("source_file", time, F.xxhash64(*docs.columns))
    named = docs.where(F.col("order_id").isNotNull() & time.isNotNull())
    return named.groupBy("order_id").agg(F.max_by(F.struct(*docs.columns), rank).alias("doc")).select("doc.*")


def _stored_rows(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """All rows of a fact folder with all columns that any load had; none if there is no folder yet."""
    empty = new.limit(0)
    if not path_exists(spark, path):
        return empty
    return spark.read.option("mergeSchema", "true").parquet(path).unionByName(empty, allowMissingColumns=True)


def _changed_orders(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of orders in ``new`` whose stored rows are not the same rows.

    New rows count up and stored ones down, so that equal sets of rows come to zero."""
    values = [*new.columns, *(F.col(c).isNull() for c in new.columns)]  # the hash alone passes over NULLs
    signed = lambda rows, sign: rows.select("order_id", F.lit(sign).alias("n"), (F.xxhash64(*values).cast("decimal(20,0)") * sign).alias("h"))
    held = stored.join(new.select("order_id").distinct(), "order_id", "left_semi")
    sums = signed(new, 1).union(signed(held, -1)).groupBy("order_id").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    return sums.where("n <> 0 OR h <> 0").select("order_id")


def _in_months(rows: DataFrame, months: list[int]) -> DataFrame:
    return rows.where(yyyymm(*MONTH).isin(months))


def _prepare(spark: SparkSession, docs: DataFrame, paths: dict[str, str], copy: str) -> None:
    """Writes the changed months of both tables to ``copy``, and last the list of these months."""
    latest_documents(docs).write.parquet(f"{copy}/documents")
    latest = spark.read.schema(docs.schema).parquet(f"{copy}/documents")
    new = {"orders": build_fact_orders(latest, PASSED_ON), "items": build_fact_order_items(latest)}
    stored = {name: _stored_rows(spark, paths[name], new[name]) for name in new}
    reduce(DataFrame.union, (_changed_orders(stored[name], new[name]) for name in new)).distinct().write.parquet(f"{copy}/changed")
    changed = spark.read.schema("order_id string").parquet(f"{copy}/changed")
    listed = []
    for name, rows in new.items():
        rows = rows.join(changed, "order_id", "left_semi")
        held = stored[name].select("order_id", *MONTH).join(changed, "order_id", "left_semi")
        touched = held.select(*MONTH).union(rows.select(*MONTH)).distinct()
        months = sorted(r[0] for r in touched.select(yyyymm(*MONTH)).collect())  # a number per month
        kept = _in_months(stored[name], months).join(changed, "order_id", "left_anti")
        _store(kept.unionByName(rows, allowMissingColumns=True), f"{copy}/{name}", "overwrite")
        filled = set()
        if months and path_exists(spark, f"{copy}/{name}"):
            found = spark.read.schema("order_id string, order_year int, order_month int").parquet(f"{copy}/{name}")
            filled = {r[0] for r in found.select(yyyymm(*MONTH)).distinct().collect()}
        listed += [(name, month, month in filled) for month in months]
    spark.createDataFrame(listed, "name string, month int, filled boolean").coalesce(1).write.parquet(f"{copy}/months")


def _publish(spark: SparkSession, name: str, path: str, copy: str) -> None:
    """Overwrites the changed months of one table from the copy; doing so again gives the same."""
    months = spark.read.parquet(f"{copy}/months").where(F.col("name") == name).collect()
    if any(r["filled"] for r in months):
        _write(spark.read.parquet(f"{copy}/{name}"), path, "overwrite", by_month=True)
    for month in (r["month"] for r in months if not r["filled"]):
        # All orders of this month moved to others: it keeps a file without rows.
        empty = spark.read.parquet(path).drop(*MONTH).limit(0)
        empty.write.mode("overwrite").parquet(f"{path}/order_year={month // 100}/order_month={month % 100}")


def _finish(spark: SparkSession, paths: dict[str, str], copy: str) -> None:
    for name, path in paths.items():
        _publish(spark, name, path, copy)
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{copy}/_done")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()


def finish_interrupted(spark: SparkSession, orders_path: str, items_path: str) -> None:
    """Completes a merge that stopped while it was overwriting months."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{orders_path}{COPIES}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        copy = f"{orders_path}{COPIES}/{status.getPath().getName()}"
        if path_exists(spark, f"{copy}/months/_SUCCESS") and not path_exists(spark, f"{copy}/_done"):
            _finish(spark, {"orders": orders_path, "items": items_path}, copy)


def merge_order_corrections(spark: SparkSession, docs: DataFrame, orders_path: str, items_path: str, set_aside_path: str, batch: str) -> None:
    """Merges a batch of order documents into both month-partitioned fact folders.

    An order's rows replace all stored rows of its id, in whatever month they are; new ids
    are added, and all other rows stay.  Months without a changed order are not written,
    so merging a batch again changes nothing.  Documents without a usable time are left out;
    those without an order id go to ``set_aside_path``, under the name of the ``batch``.
    After a failure, call this again with the same batch.  Nothing else may write to the
    folders meanwhile."""
    orders_path, items_path = orders_path.rstrip("/"), items_path.rstrip("/")
    paths = {"orders": orders_path, "items": items_path}
    finish_interrupted(spark, orders_path, items_path)
    unnamed = docs.where("order_id IS NULL").withColumn("batch", F.lit(batch))
    unnamed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(set_aside_path)
    copy = f"{orders_path}{COPIES}/{uuid.uuid4().hex[:12]}"
    _prepare(spark, docs, paths, copy)
    _finish(spark, paths, copy)
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def stored_month_totals(fact_orders: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Rows of both tables and revenue of every month in either."""
    orders = fact_orders.groupBy(*MONTH).agg(F.count("*").alias("order_rows"), exact_money_sum("order_total").cast("double").alias("revenue"))
    items = fact_order_items.groupBy(*MONTH).agg(F.count("*").alias("item_rows"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return orders.join(items, list(MONTH), "full").select(*MONTH, count("order_rows"), count("item_rows"), "revenue")
