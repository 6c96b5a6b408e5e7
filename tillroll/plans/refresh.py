"""The scheduled end-to-end run: ingest landing files into the stored
facts, refresh their partitions, rebuild the marts, run and store the
quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.plans.ingest import ingest_order_files
from tillroll.plans.marts import materialize_marts, stored_models
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS
from tillroll.session import reliable_checkpoint
from tillroll.sources.facts import register_fact_tables, refresh_fact_tables


def refresh_analytics(
    spark: SparkSession,
    files: DataFrame,
    orders_path: str,
    items_path: str,
    marts_root: str,
    report_path: str,
    table_names: tuple[str, str] = ("fact_orders", "fact_order_items"),
) -> DataFrame:
    """Runs the whole refresh and returns the stored quality report.

    A failing check is reported, never undoes the build."""
    orders_name, items_name = table_names
    register_fact_tables(spark, {orders_name: (orders_path, FACT_ORDERS), items_name: (items_path, FACT_ORDER_ITEMS)})
    # The per-file report is small; materialising it runs the ingest now.
    reliable_checkpoint(ingest_order_files(spark, files, orders_path, items_path))
    refresh_fact_tables(spark, table_names)
    materialize_marts(spark, spark.table(orders_name), spark.table(items_name), marts_root)
    report = quality.quality_report(stored_models(spark, marts_root))
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)




def _refresh_analytics_sql() -> str:
    from tillroll.plans.ingest import INGESTED_DOCS_SQL, INGESTED_ITEMS_SQL, INGESTED_ORDERS_SQL
    from tillroll.plans.marts import QUALITY_REPORT_SQL
    from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS

    order_columns = ", ".join(FACT_ORDERS.fieldNames())
    item_columns = ", ".join(FACT_ORDER_ITEMS.fieldNames())
    checks = QUALITY_REPORT_SQL[len("WITH "):]
    checks = checks.replace("FROM fact_order_items", "FROM combined_items").replace("FROM fact_orders", "FROM combined_orders")
    return f"""
WITH {INGESTED_DOCS_SQL.strip()},
combined_orders AS (
  SELECT {order_columns} FROM fact_orders
  UNION ALL SELECT {order_columns} FROM ({INGESTED_ORDERS_SQL})
),
combined_items AS (
  SELECT {item_columns} FROM fact_order_items
  UNION ALL SELECT {item_columns} FROM ({INGESTED_ITEMS_SQL})
),
{checks}
"""


REFRESH_ANALYTICS_SQL = _refresh_analytics_sql()
