"""Keeps the stored marts current by month.

For each month the marts' mergeable parts are stored: order totals, category totals and
the customers who ordered.  Facts are read again only for months whose files changed
since the last run; the marts themselves are put together from the parts, which are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import yyyymm
from tillroll.functions.numbers import exact_money_sum
from tillroll.operators import customers, sales
from tillroll.session import reliable_checkpoint
from tillroll.sources.compaction import month_files
from tillroll.sources.facts import MONTH, path_exists, read_fact_order_items, read_fact_orders, register_table

MARTS = ("mart_monthly_revenue", "mart_revenue_mom", "mart_category_sales_monthly", "mart_cohort_retention", "mart_monthly_churn")
FACTS = ("fact_orders", "fact_order_items")


def order_parts(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*MONTH).agg(F.count_distinct("order_id").alias("total_orders"), exact_money_sum("order_total").alias("revenue_exact"),
                                      F.count("order_total").alias("priced_orders"))


def customer_parts(orders: DataFrame) -> DataFrame:
    return orders.select(customers.CUSTOMER, *MONTH).distinct()


def category_parts(items: DataFrame) -> DataFrame:
    return items.groupBy(*MONTH, "category").agg(*sales.category_parts())


def month_versions(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, order_year, order_month, version): the version changes with the month's files."""
    found = None
    for name, path in paths.items():
        version = month_files(spark, path).groupBy(*MONTH).agg(F.expr("concat(count(*), ':', bit_xor(xxhash64(name, length)))").alias("version"))
        version = version.select(F.lit(name).alias("table_name"), *MONTH, "version")
        found = version if found is None else found.unionByName(version)
    return found


def _store_parts(parts: DataFrame, path: str) -> None:
    """Replaces the months that ``parts`` holds; a month's parts fit one file."""
    parts.repartition(*MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH).parquet(path)


def refresh_changed_months(spark: SparkSession, orders_path: str, items_path: str, root: str) -> DataFrame:
    """Brings the five marts under ``root`` up to date with two month-partitioned fact folders.

    The first run builds everything.  Later runs read only months that were added,
    appended to, replaced or removed; every mart then equals a full rebuild.  A run that
    stopped is repeated by calling this again.  The marts are registered under their
    names.  Returns the months read again as (table_name, order_year, order_month)."""
    root = root.rstrip("/")
    known_path = f"{root}/month_versions"
    now = reliable_checkpoint(month_versions(spark, dict(zip(FACTS, (orders_path, items_path)))))
    changed = now
    if path_exists(spark, f"{known_path}/_SUCCESS"):
        changed = now.join(spark.read.parquet(known_path), now.columns, "left_anti")
    changed = reliable_checkpoint(changed.drop("version"))
    months = {name: [] for name in FACTS}  # a short entry per month
    for row in changed.collect():
        months[row["table_name"]].append(row["order_year"] * 100 + row["order_month"])
    if months["fact_orders"]:
        orders = read_fact_orders(spark, orders_path).where(yyyymm(*MONTH).isin(months["fact_orders"]))
        _store_parts(order_parts(orders), f"{root}/order_parts")
        _store_parts(customer_parts(orders), f"{root}/customer_parts")
    if months["fact_order_items"]:
        items = read_fact_order_items(spark, items_path).where(yyyymm(*MONTH).isin(months["fact_order_items"]))
        _store_parts(category_parts(items), f"{root}/category_parts")
    _build_marts(spark, root, now)
    now.write.mode("overwrite").parquet(known_path)  # last, so that a stopped run is repeated
    return changed


def _build_marts(spark: SparkSession, root: str, now: DataFrame) -> None:
    def parts(name: str, table: str) -> DataFrame:
        present = now.where(F.col("table_name") == table).select(*MONTH)  # leaves out months that were removed
        return spark.read.parquet(f"{root}/{name}").join(present, list(MONTH), "left_semi")

    def store(name: str, mart: DataFrame) -> None:
        mart.write.mode("overwrite").parquet(f"{root}/{name}")
        register_table(spark, name, f"{root}/{name}", mart.schema)

    active = parts("customer_parts", "fact_orders").withColumn("order_total", F.lit(None).cast("double"))
    store("mart_monthly_revenue", sales.monthly_revenue_columns(parts("order_parts", "fact_orders")))
    store("mart_revenue_mom", sales.revenue_mom(spark.read.parquet(f"{root}/mart_monthly_revenue")))
    store("mart_category_sales_monthly", sales.category_sales_columns(parts("category_parts", "fact_order_items")))
    store("mart_cohort_retention", customers.cohort_retention(active))
    store("mart_monthly_churn", customers.churn_backward(active))


def month_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per month from the five stored marts: orders, revenue, running revenue,
    retained and new customers, and category revenue."""
    mart = lambda name: spark.read.parquet(f"{root.rstrip('/')}/{name}")
    month = lambda c: F.date_format(c, "yyyyMM").cast("int").alias("order_yyyymm")
    kept = mart("mart_monthly_churn").select(month("order_month_start"), "retained_customers")
    new = mart("mart_cohort_retention").where("months_since_cohort = 0").select(month("cohort_month"), F.col("active_customers").alias("new_customers"))
    category = mart("mart_category_sales_monthly").groupBy(yyyymm(*MONTH).alias("order_yyyymm")).agg(
        exact_money_sum("category_revenue").cast("double").alias("category_revenue"))
    total = mart("mart_revenue_mom").select("order_yyyymm", "cumulative_revenue")
    rows = mart("mart_monthly_revenue").select("order_yyyymm", "total_orders", "revenue")
    for part in (total, kept, new, category):
        rows = rows.join(part, "order_yyyymm", "left")
    return rows.select("order_yyyymm", "total_orders", "revenue", "cumulative_revenue", "retained_customers",
                       F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"), "category_revenue").orderBy("order_yyyymm")
