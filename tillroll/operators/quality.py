"""Data-quality checks: not-null counts, uniqueness, and the declared
checks on the staging tables and marts.

Each check is an aggregate; all checks of one model are computed in one
pass over it, and the report is the union of those small results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared checks: model -> (not-null columns, unique columns).
DECLARED_CHECKS = {
    "stg_fact_orders": (("order_id", "order_year", "order_month"), ("order_id",)),
    "stg_fact_order_items": (("order_id", "category", "quantity"), ()),
    "mart_monthly_revenue": (("order_yyyymm", "revenue"), ("order_yyyymm",)),
    "mart_revenue_mom": (("order_yyyymm", "revenue"), ("order_yyyymm",)),
    "mart_category_sales_monthly": (("category", "category_revenue"), ()),
    "mart_cohort_retention": (("cohort_month",), ()),
    "mart_monthly_churn": (("order_month_start", "churn_rate"), ()),
}


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` for the given (default: all) columns,
    from one aggregation.  Empty text and NaN are values, not NULL."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every named table."""
    parts = [null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "null_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` occurring in two or more rows, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_unique(fact_orders: DataFrame) -> DataFrame:
    """Order ids loaded more than once, with how often."""
    return duplicate_values(fact_orders, "order_id")


def _row(model: str, column: str, check: str, failures) -> DataFrame:
    return F.struct(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check"),
        failures.cast("bigint").alias("failures"),
    )


def model_checks(model: str, df: DataFrame, not_null: Sequence[str], unique: Sequence[str]) -> DataFrame:
    """Rows ``(model, column_name, check, failures)`` for one model.

    With a unique column, one grouping by it yields every check: the group
    sizes give the repeated values and the NULL group, and per-group NULL
    counts of the other columns add up to theirs.  The model is scanned once
    either way."""
    if not unique:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        rows = [_row(model, c, "not_null", F.col(c)) for c in not_null]
        return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    key = unique[0]
    others = [c for c in not_null if c != key]
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in others]
    )
    totals = grouped.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("_key_nulls"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("_repeated"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in others],
    )
    rows = [
        _row(model, c, "not_null", F.col("_key_nulls") if c == key else F.col(c)) for c in not_null
    ] + [_row(model, key, "unique", F.col("_repeated"))]
    out = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    for column in unique[1:]:
        out = out.unionByName(
            duplicate_values(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("check"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    return out


def quality_report(models: Mapping[str, DataFrame], checks: Mapping = DECLARED_CHECKS) -> DataFrame:
    """All declared checks over the given models; every check reports even
    when others fail.  ``passed`` is true exactly when failures is 0."""
    parts = [model_checks(name, models[name], *checks[name]) for name in checks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )


CHECK_UNIQUE_SQL = """
SELECT order_id, count(*) AS occurrences FROM fact_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def _null_count_sql() -> str:
    from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS

    parts = [
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS null_count FROM {table}"
        for table, schema in (("fact_orders", FACT_ORDERS), ("fact_order_items", FACT_ORDER_ITEMS))
        for column in schema.fieldNames()
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _null_count_sql()
