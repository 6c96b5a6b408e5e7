"""The mart build (staging tables and marts stored as tables) and the
published report views (recomputed from the facts on every read)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import customers, quality, sales, staging
from tillroll.sources.facts import register_table

# Stored models in build order: staging first, monthly revenue before the
# month-over-month mart that reads it.
MART_ORDER = (
    "stg_fact_orders",
    "stg_fact_order_items",
    "mart_monthly_revenue",
    "mart_revenue_mom",
    "mart_category_sales_monthly",
    "mart_cohort_retention",
    "mart_monthly_churn",
)

VIEW_ORDER = (
    "v_fact_orders_base",
    "v_monthly_revenue",
    "v_revenue_mom",
    "v_category_sales_monthly",
    "v_cohort_retention",
    "v_monthly_churn",
)


def build_models(orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """The seven models as lazy DataFrames over the facts."""
    monthly = sales.monthly_revenue(orders)
    return {
        "stg_fact_orders": staging.stage_orders(orders),
        "stg_fact_order_items": staging.stage_order_items(items),
        "mart_monthly_revenue": monthly,
        "mart_revenue_mom": sales.revenue_mom(monthly),
        "mart_category_sales_monthly": sales.category_sales_monthly(items),
        "mart_cohort_retention": customers.cohort_retention(orders),
        "mart_monthly_churn": customers.churn_backward(orders),
    }


def materialize_marts(
    spark: SparkSession, orders: DataFrame, items: DataFrame, root: str, register: bool = True
) -> DataFrame:
    """Rebuilds every model as a Parquet table under ``<root>/<model>``,
    replacing earlier versions completely, staging before marts and the
    month-over-month mart after the monthly revenue mart it reads.

    Models that do not depend on each other are written as concurrent Spark
    jobs, so small models do not wait for large ones.  With ``register`` the
    stored tables are also registered in the catalog under their model
    names.  Returns ``(model, rows)`` counted from the stored tables."""
    root = root.rstrip("/")

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}")

    def write(name: str, model: DataFrame) -> None:
        model.write.mode("overwrite").parquet(f"{root}/{name}")

    models = build_models(orders, items)
    staging_models = ("stg_fact_orders", "stg_fact_order_items")
    independent = ("mart_monthly_revenue", "mart_category_sales_monthly", "mart_cohort_retention", "mart_monthly_churn")
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda n: write(n, models[n]), staging_models))
        list(pool.map(lambda n: write(n, models[n]), independent))
    write("mart_revenue_mom", sales.revenue_mom(stored("mart_monthly_revenue")))
    if register:
        for name in MART_ORDER:
            register_table(spark, name, f"{root}/{name}", models[name].schema)
    counts = [stored(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows") for name in MART_ORDER]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def stored_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in MART_ORDER}


def quality_report_on_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The declared checks, each model built from the facts first."""
    return quality.quality_report(build_models(orders, items))


def publish_views(spark: SparkSession, orders_table: str = "fact_orders", items_table: str = "fact_order_items") -> DataFrame:
    """Registers the six report views over the named fact tables.

    The views are defined over the catalog tables, so rows inserted into
    them (or partitions recovered) show up on the next query.  Returns
    ``(view_name, rows)`` read through SQL."""
    orders = spark.table(orders_table)
    items = spark.table(items_table)
    base = staging.orders_base(orders)
    base.createOrReplaceTempView("v_fact_orders_base")
    views = {
        "v_monthly_revenue": sales.monthly_revenue_report(orders),
        "v_revenue_mom": sales.revenue_mom_report(orders),
        "v_category_sales_monthly": sales.category_sales_report(items),
        "v_cohort_retention": customers.cohort_retention_report(orders),
        "v_monthly_churn": customers.churn_forward(orders),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS `rows` FROM {name}") for name in VIEW_ORDER
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def _quality_report_sql() -> str:
    from tillroll.operators.quality import DECLARED_CHECKS

    models = {
        "stg_fact_orders": staging.STAGE_ORDERS_SQL,
        "stg_fact_order_items": staging.STAGE_ORDER_ITEMS_SQL,
        "mart_monthly_revenue": sales.MONTHLY_REVENUE_SQL,
        "mart_revenue_mom": sales.REVENUE_MOM_SQL,
        "mart_category_sales_monthly": sales.CATEGORY_SALES_MONTHLY_SQL,
        "mart_cohort_retention": customers.COHORT_RETENTION_SQL,
        "mart_monthly_churn": customers.CHURN_BACKWARD_SQL,
    }
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in models.items())
    checks = []
    for name, (not_null, unique) in DECLARED_CHECKS.items():
        for column in not_null:
            checks.append(
                f"SELECT '{name}' AS model, '{column}' AS column_name, 'not_null' AS \"check\", "
                f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS failures FROM {name}"
            )
        for column in unique:
            checks.append(
                f"SELECT '{name}', '{column}', 'unique', count(*) FROM "
                f"(SELECT \"{column}\" FROM {name} WHERE \"{column}\" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
            )
    body = "\nUNION ALL\n".join(checks)
    return f"WITH {ctes},\nchecks AS (\n{body}\n)\nSELECT model, column_name, \"check\", failures, failures = 0 AS passed FROM checks"


QUALITY_REPORT_SQL = _quality_report_sql()


def row_count_sql(label: str, queries: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, count(*) AS rows FROM ({sql})" for name, sql in queries.items()
    )


MATERIALIZE_MARTS_SQL = row_count_sql(
    "model",
    {
        "stg_fact_orders": staging.STAGE_ORDERS_SQL,
        "stg_fact_order_items": staging.STAGE_ORDER_ITEMS_SQL,
        "mart_monthly_revenue": sales.MONTHLY_REVENUE_SQL,
        "mart_revenue_mom": sales.REVENUE_MOM_SQL,
        "mart_category_sales_monthly": sales.CATEGORY_SALES_MONTHLY_SQL,
        "mart_cohort_retention": customers.COHORT_RETENTION_SQL,
        "mart_monthly_churn": customers.CHURN_BACKWARD_SQL,
    },
)

PUBLISH_VIEWS_SQL = row_count_sql(
    "view_name",
    {
        "v_fact_orders_base": staging.ORDERS_BASE_SQL,
        "v_monthly_revenue": sales.MONTHLY_REVENUE_REPORT_SQL,
        "v_revenue_mom": sales.REVENUE_MOM_REPORT_SQL,
        "v_category_sales_monthly": sales.CATEGORY_SALES_REPORT_SQL,
        "v_cohort_retention": customers.COHORT_RETENTION_REPORT_SQL,
        "v_monthly_churn": customers.CHURN_FORWARD_SQL,
    },
)
