"""Runnable jobs: each takes a session and a folder of Parquet tables
(``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that store tables write them under a fresh folder inside the shared
folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    audits, baskets, churn_risk, customers, dashboard, demand, documents, flatten, loads, quality, sales, shifts, staging,
)
from tillroll.plans import ingest, marts, open_schema, refresh
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS
from tillroll.session import new_run_folder
from tillroll.sources import exports, facts, landing
from tillroll.streaming import aggregates, top_products
from tillroll.tables import load_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "fact_orders").select(*FACT_ORDERS.fieldNames())


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "fact_order_items").select(*FACT_ORDER_ITEMS.fieldNames())


# Order rows as reported by lookups, reads and batch unions: the partition
# columns before the pass-through fields.
REPORTED_ORDER_COLUMNS = (
    "order_id", "order_timestamp", "sales_channel", "order_total", "currency", "order_date",
    "customer_customer_id", "customer_country", "customer_segment", "payment_method", "payment_status",
    "order_year", "order_month", "promo_code",
)


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "order_docs")


# Staging and base view
def stage_orders(spark, folder):
    return staging.stage_orders(_orders(spark, folder))


def orders_base(spark, folder):
    return staging.orders_base(_orders(spark, folder))


def stage_order_items(spark, folder):
    return staging.stage_order_items(_items(spark, folder))


# Revenue and categories
def monthly_revenue_report(spark, folder):
    return sales.monthly_revenue_report(_orders(spark, folder))


def monthly_revenue(spark, folder):
    return sales.monthly_revenue(_orders(spark, folder))


def revenue_mom_report(spark, folder):
    return sales.revenue_mom_report(_orders(spark, folder))


def revenue_mom(spark, folder):
    return sales.revenue_mom(sales.monthly_revenue(_orders(spark, folder)))


def category_sales_report(spark, folder):
    return sales.category_sales_report(_items(spark, folder))


def category_sales_monthly(spark, folder):
    return sales.category_sales_monthly(_items(spark, folder))


def top_categories_monthly(spark, folder):
    return sales.top_categories_monthly(_items(spark, folder))


# Customers
def customer_month_activity(spark, folder):
    return customers.customer_month_activity(_orders(spark, folder))


def monthly_active_customers(spark, folder):
    return customers.monthly_active_customers(_orders(spark, folder))


def engagement_by_country(spark, folder):
    return customers.engagement_by_country(_orders(spark, folder))


def cohort_retention_report(spark, folder):
    return customers.cohort_retention_report(_orders(spark, folder))


def cohort_retention(spark, folder):
    return customers.cohort_retention(_orders(spark, folder))


def cohort_retention_horizon(spark, folder):
    return customers.cohort_retention_horizon(_orders(spark, folder), horizon=6)


def cohort_retention_rates(spark, folder):
    return customers.cohort_retention_rates(_orders(spark, folder))


def churn_forward(spark, folder):
    return customers.churn_forward(_orders(spark, folder))


def churn_backward(spark, folder):
    return customers.churn_backward(_orders(spark, folder))


def customer_lifetime_summary(spark, folder):
    return customers.customer_lifetime_summary(_orders(spark, folder))


def approx_monthly_active_customers(spark, folder):
    return customers.approx_monthly_active_customers(_orders(spark, folder))


def approx_monthly_orders(spark, folder):
    return customers.approx_monthly_orders(_orders(spark, folder))


def approx_engagement_by_country(spark, folder):
    return customers.approx_engagement_by_country(_orders(spark, folder))


def approx_cohort_retention(spark, folder):
    return customers.approx_cohort_retention(_orders(spark, folder))


# Documents to facts
def normalize_timestamps(spark, folder):
    return flatten.normalize_timestamps(_docs(spark, folder))


def drop_untimed_orders(spark, folder):
    return flatten.drop_untimed_orders(_docs(spark, folder))


def derive_calendar_columns(spark, folder):
    return flatten.derive_calendar_columns(_docs(spark, folder))


def flatten_structs(spark, folder):
    return flatten.flatten_structs(_docs(spark, folder))


def coerce_numeric(spark, folder):
    return flatten.coerce_numeric(_docs(spark, folder))


def explode_items(spark, folder):
    return flatten.explode_items(_docs(spark, folder))


def build_fact_orders(spark, folder):
    return flatten.build_fact_orders(_docs(spark, folder))


def build_fact_order_items(spark, folder):
    return flatten.build_fact_order_items(_docs(spark, folder))


def order_totals_from_items(spark, folder):
    return flatten.order_totals_from_items(_docs(spark, folder))


def list_partitions(spark, folder):
    return flatten.list_partitions(_docs(spark, folder))


def ingest_summary(spark, folder):
    return flatten.ingest_summary(_docs(spark, folder))


def numeric_coercion_failures(spark, folder):
    return flatten.numeric_coercion_failures(_docs(spark, folder))


def untimed_order_quarantine(spark, folder):
    """Quarantines untimed documents whole into a table, then reports them from it."""
    target = new_run_folder(spark, "quarantine")
    flatten.untimed_documents(_docs(spark, folder)).write.parquet(target)
    return spark.read.parquet(target).select(
        "order_id", "source_file", F.col("order_timestamp").alias("raw_timestamp"), "reason"
    )


# Quality and audits
def check_not_null(spark, folder):
    return quality.check_not_null({"fact_orders": _orders(spark, folder), "fact_order_items": _items(spark, folder)})


def check_unique(spark, folder):
    return quality.check_unique(_orders(spark, folder))


def quality_report(spark, folder):
    return marts.quality_report_on_facts(_orders(spark, folder), _items(spark, folder))


def monthly_duplicate_profile(spark, folder):
    return audits.monthly_duplicate_profile(_orders(spark, folder))


def orders_without_items(spark, folder):
    return audits.orders_without_items(_orders(spark, folder), _items(spark, folder))


def partition_row_counts(spark, folder):
    return audits.partition_row_counts(_orders(spark, folder), _items(spark, folder))


def reconcile_order_totals(spark, folder):
    return audits.reconcile_order_totals(_orders(spark, folder), _items(spark, folder))


def late_arrival_report(spark, folder):
    return audits.late_arrival_report(_docs(spark, folder))


def category_variants(spark, folder):
    return audits.category_variants(_items(spark, folder))


def monthly_kpi_summary(spark, folder):
    return dashboard.monthly_kpi_summary(_orders(spark, folder))


# Documents and lookups
def nest_orders(spark, folder):
    return documents.nest_orders(_orders(spark, folder), _items(spark, folder))


def lookup_orders(spark, folder):
    found = documents.lookup_orders(_orders(spark, folder), load_table(spark, folder, "order_lookups"))
    return found.select(*REPORTED_ORDER_COLUMNS)


def union_batches(spark, folder):
    stacked = documents.union_batches(_orders(spark, folder), _docs(spark, folder))
    return stacked.select(*REPORTED_ORDER_COLUMNS, "notes", "source_file")


def dedupe_fact_orders(spark, folder):
    return documents.dedupe_fact_orders(_orders(spark, folder))


# Landing files
def _files(spark, folder):
    return load_table(spark, folder, "order_files").select("file_path", "body")


def validate_order_files(spark, folder):
    return landing.validate_order_files(_files(spark, folder))


def read_orders_json(spark, folder):
    return landing.read_orders_json(_files(spark, folder))


def schema_drift_report(spark, folder):
    documents_ = landing.file_documents(landing.classify_files(_files(spark, folder)))
    return audits.schema_drift_report(documents_)


def ingest_order_files(spark, folder):
    root = new_run_folder(spark, "ingest")
    return ingest.ingest_order_files(spark, _files(spark, folder), f"{root}/fact_orders", f"{root}/fact_order_items")


def ingest_with_inferred_schema(spark, folder):
    return ingest.ingest_with_inferred_schema(spark, _files(spark, folder))


# Fact folders
def write_partitioned_facts(spark, folder):
    return facts.write_partitioned_facts(_orders(spark, folder), new_run_folder(spark, "fact_orders"))


def read_facts(spark, folder):
    target = new_run_folder(spark, "fact_orders")
    facts.write_partitioned_facts(_orders(spark, folder), target)
    months = facts.read_fact_orders(spark, target, first=(2024, 11), last=(2025, 2))
    return months.select(*REPORTED_ORDER_COLUMNS)


def replace_month_partitions(spark, folder):
    root = new_run_folder(spark, "replace")
    orders_path, items_path = f"{root}/fact_orders", f"{root}/fact_order_items"
    facts.write_partitioned_facts(_orders(spark, folder), orders_path)
    facts.write_partitioned_facts(_items(spark, folder), items_path)
    batch = _docs(spark, folder)
    facts.replace_months(flatten.build_fact_orders(batch, passthrough=("promo_code",)), orders_path)
    facts.replace_months(flatten.build_fact_order_items(batch), items_path)
    return facts.read_fact_orders(spark, orders_path)


def publish_views(spark, folder):
    root = new_run_folder(spark, "published")
    orders_path, items_path = f"{root}/fact_orders", f"{root}/fact_order_items"
    facts.write_partitioned_facts(_orders(spark, folder), orders_path)
    facts.write_partitioned_facts(_items(spark, folder), items_path)
    facts.register_fact_tables(
        spark, {"fact_orders": (orders_path, FACT_ORDERS), "fact_order_items": (items_path, FACT_ORDER_ITEMS)}
    )
    return marts.publish_views(spark, "fact_orders", "fact_order_items")


def materialize_marts(spark, folder):
    return marts.materialize_marts(spark, _orders(spark, folder), _items(spark, folder), new_run_folder(spark, "marts"))


def refresh_analytics(spark, folder):
    root = new_run_folder(spark, "refresh")
    orders_path, items_path = f"{root}/fact_orders", f"{root}/fact_order_items"
    facts.write_partitioned_facts(_orders(spark, folder), orders_path)
    facts.write_partitioned_facts(_items(spark, folder), items_path)
    return refresh.refresh_analytics(
        spark, _files(spark, folder), orders_path, items_path, f"{root}/marts", f"{root}/quality_report"
    )


# Exports
def export_report_csv(spark, folder):
    orders, items = _orders(spark, folder), _items(spark, folder)
    reports = {
        "monthly_revenue": sales.monthly_revenue_report(orders),
        "revenue_mom": sales.revenue_mom_report(orders),
        "monthly_active_customers": customers.monthly_active_customers(orders),
        "top_3_category_revenue_monthly": sales.top_categories_monthly(items),
        "cohort_retention_first_6_months": customers.cohort_retention_horizon(orders, 6),
        "monthly_churn": customers.churn_forward(orders),
    }
    return exports.export_report_csv(spark, reports, new_run_folder(spark, "reports"))


EXPORT_REPORT_CSV_SQL = marts.row_count_sql(
    "report",
    {
        "monthly_revenue": sales.MONTHLY_REVENUE_REPORT_SQL,
        "revenue_mom": sales.REVENUE_MOM_REPORT_SQL,
        "monthly_active_customers": customers.MONTHLY_ACTIVE_CUSTOMERS_SQL,
        "top_3_category_revenue_monthly": sales.TOP_CATEGORIES_MONTHLY_SQL,
        "cohort_retention_first_6_months": customers.COHORT_RETENTION_HORIZON_SQL,
        "monthly_churn": customers.CHURN_FORWARD_SQL,
    },
)


def export_monthly_json(spark, folder):
    docs = documents.nest_orders(_orders(spark, folder), _items(spark, folder), keep_month=True)
    return exports.export_monthly_json(spark, docs, new_run_folder(spark, "landing"))


# Streams over appended fact rows
# A table may be one file or a folder of part files.  Written as a pattern (the braces match just
# this name), its path is accepted as either; a plain path to a single file is not.
def _order_stream(spark, folder):
    return aggregates.fact_stream(spark, f"{folder}/{{fact_orders}}.parquet", FACT_ORDERS)


def _item_stream(spark, folder):
    return aggregates.fact_stream(spark, f"{folder}/{{fact_order_items}}.parquet", FACT_ORDER_ITEMS)


def stream_monthly_revenue(spark, folder):
    root = new_run_folder(spark, "stream-revenue")
    aggregates.start_monthly_revenue(_order_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return aggregates.read_monthly_revenue(spark, f"{root}/out")


def stream_active_customers(spark, folder):
    root = new_run_folder(spark, "stream-active")
    aggregates.start_active_customers(_order_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return aggregates.read_active_customers(spark, f"{root}/out")


def stream_category_sales(spark, folder):
    root = new_run_folder(spark, "stream-categories")
    aggregates.start_category_sales(_item_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return aggregates.read_category_sales(spark, f"{root}/out")


def stream_dedup_orders(spark, folder):
    root = new_run_folder(spark, "stream-dedup")
    aggregates.start_dedup_orders(_order_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(FACT_ORDERS).parquet(f"{root}/out")


def stream_quality_counts(spark, folder):
    root = new_run_folder(spark, "stream-nulls")
    aggregates.start_quality_counts(_order_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return aggregates.read_quality_counts(spark, f"{root}/out")


def product_sales_monthly(spark, folder):
    return sales.product_sales_monthly(_items(spark, folder))


def channel_payment_mix(spark, folder):
    return sales.channel_payment_mix(_orders(spark, folder))


def lookup_resolution(spark, folder):
    return documents.lookup_resolution(
        _orders(spark, folder), _docs(spark, folder), load_table(spark, folder, "order_lookups")
    )


def customer_country_spread(spark, folder):
    return customers.customer_country_spread(_orders(spark, folder))


def refund_rate_monthly(spark, folder):
    return loads.refund_rate_monthly(load_table(spark, folder, "order_loads"))


def dedupe_fact_order_items(spark, folder):
    return loads.dedupe_fact_order_items(_items(spark, folder), _orders(spark, folder))


def products_bought_together(spark, folder):
    return baskets.products_bought_together(_items(spark, folder))


def monthly_revenue_as_known(spark, folder):
    return loads.monthly_revenue_as_known(load_table(spark, folder, "order_loads"))


def predict_customer_churn(spark, folder):
    return churn_risk.predict_customer_churn(_orders(spark, folder))


def forecast_product_demand(spark, folder):
    return demand.forecast_product_demand(_items(spark, folder), _orders(spark, folder))


def repeat_purchase_curve(spark, folder):
    return customers.repeat_purchase_curve(_orders(spark, folder))


def monitor_value_shifts(spark, folder):
    return shifts.monitor_value_shifts(_orders(spark, folder), _items(spark, folder))


def ingest_inferred_facts(spark, folder):
    root = new_run_folder(spark, "inferred")
    return open_schema.ingest_inferred_facts(spark, _files(spark, folder), f"{root}/fact_orders", f"{root}/fact_order_items")


def stream_top_products(spark, folder):
    root = new_run_folder(spark, "stream-top-products")
    top_products.start_top_products(_item_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return top_products.read_top_products(spark, f"{root}/out")
