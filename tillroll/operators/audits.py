"""Audits of loads and landing files: duplicates, late files, schema drift,
category spelling variants, orders without items, totals that disagree."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import StringType
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_index, yyyymm
from tillroll.functions.numbers import exact_money_sum, money
from tillroll.functions.timestamps import parse_order_timestamp
from tillroll.schemas import (
    EXPECTED_CUSTOMER_KEYS,
    EXPECTED_ITEM_KEYS,
    EXPECTED_ORDER_KEYS,
    EXPECTED_PAYMENT_KEYS,
)
from tillroll.operators.flatten import calendar_columns

MONTH = ("order_year", "order_month")
FILE_MONTH = r"orders_([0-9]{4})_([0-9]{2})_"


def monthly_duplicate_profile(fact_orders: DataFrame) -> DataFrame:
    """Per month: all rows, distinct rows (NULL equals NULL), exact repeats
    and distinct order ids.  A month loaded twice shows about half its rows
    repeated.  Rows are first reduced to distinct rows with counts (a
    partial aggregate), then summed per month."""
    columns = fact_orders.columns
    distinct_rows = fact_orders.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    monthly = distinct_rows.groupBy(*MONTH).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("order_id").alias("distinct_order_ids"),
    )
    return monthly.select(
        yyyymm(*MONTH).alias("order_yyyymm"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "distinct_order_ids",
    ).orderBy("order_yyyymm")


def orders_without_items(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Order ids with no item row that names a product, with their row count."""
    counted = fact_orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    real = fact_items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select("order_id")
    return counted.join(real, "order_id", "left_anti")


def partition_row_counts(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Rows of both facts per month partition, 0 where a table has none."""
    orders = fact_orders.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("order_rows"))
    items = fact_items.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("item_rows"))
    return orders.join(items, list(MONTH), "full").select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
        F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
    ).orderBy(*MONTH)


def reconcile_order_totals(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Stated total against the sum of line totals, for orders loaded once."""
    single = (
        fact_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(money("order_total")).alias("order_total"))
        .where(F.col("n") == 1)
        .drop("n")
    )
    items = fact_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        exact_money_sum("line_total").alias("items_total")
    )
    joined = single.join(items, "order_id", "left")
    difference = F.col("order_total") - F.col("items_total")
    return joined.select(
        "order_id",
        F.col("order_total").cast("double").alias("order_total"),
        F.col("items_total").cast("double").alias("items_total"),
        difference.cast("double").alias("difference"),
        (F.abs(difference) < F.lit(0.005)).alias("matches"),
    )


def late_arrival_report(docs: DataFrame) -> DataFrame:
    """Documents that sit in a file of a later month than their own order
    month, counted by (file month, order month)."""
    ts = parse_order_timestamp("order_timestamp")
    file_year = F.regexp_extract("source_file", FILE_MONTH, 1)
    file_month = F.regexp_extract("source_file", FILE_MONTH, 2)
    named = docs.select(
        F.when(file_year != "", file_year.cast("int")).alias("file_year"),
        F.when(file_month != "", file_month.cast("int")).alias("file_month"),
        ts.alias("order_timestamp"),
    ).where(F.col("order_timestamp").isNotNull() & F.col("file_year").isNotNull())
    dated = named.select("file_year", "file_month", *calendar_columns()[1:])
    late = dated.withColumn(
        "months_late", month_index("file_year", "file_month") - month_index(*MONTH)
    ).where(F.col("months_late") >= 1)
    return late.groupBy(
        yyyymm("file_year", "file_month").alias("file_yyyymm"),
        yyyymm(*MONTH).alias("order_yyyymm"),
        F.col("months_late").cast("int").alias("months_late"),
    ).agg(F.count(F.lit(1)).alias("documents")).orderBy("file_yyyymm", "order_yyyymm")


def _object_keys(value) -> F.Column:
    return F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))


def _unexpected(keys, expected, prefix: str) -> F.Column:
    allowed = F.array(*[F.lit(k) for k in expected])
    extra = F.array_except(F.coalesce(keys, F.array().cast("array<string>")), allowed)
    return F.transform(extra, lambda k: F.concat(F.lit(prefix), k))


def schema_drift_report(documents: DataFrame) -> DataFrame:
    """Keys beyond the expected order shape, per file, with how many order
    elements carry each at least once (a key holding null counts).

    ``documents`` are the object elements of valid landing files
    (:func:`tillroll.sources.landing.file_documents`), with ``element`` the
    parsed variant."""
    e = F.col("element")
    item_keys = F.flatten(
        F.transform(
            F.coalesce(F.try_variant_get(e, "$.items", "array<variant>"), F.array().cast("array<variant>")),
            lambda x: F.coalesce(_object_keys(x), F.array().cast("array<string>")),
        )
    )
    drift = F.array_distinct(
        F.concat(
            _unexpected(_object_keys(e), EXPECTED_ORDER_KEYS, ""),
            _unexpected(_object_keys(F.try_variant_get(e, "$.customer", "variant")), EXPECTED_CUSTOMER_KEYS, "customer."),
            _unexpected(_object_keys(F.try_variant_get(e, "$.payment", "variant")), EXPECTED_PAYMENT_KEYS, "payment."),
            _unexpected(item_keys, EXPECTED_ITEM_KEYS, "items."),
        )
    )
    return (
        documents.select("file_path", F.explode(drift).alias("field_path"))
        .groupBy("file_path", "field_path")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("file_path", "field_path")
    )


@F.pandas_udf(StringType())
def canonical_category(texts: pd.Series) -> pd.Series:
    """NFC-normalised, stripped, lower-cased category text."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def category_variants(fact_items: DataFrame) -> DataFrame:
    """Stored category texts that share a canonical form with another text.

    Rows are reduced to distinct texts with counts first (a partial
    aggregate); only those few texts go through the normalising helper."""
    texts = fact_items.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("item_rows")
    )
    canon = texts.withColumn("canonical", canonical_category("category"))
    spread = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        canon.withColumn("texts", spread)
        .where(F.col("texts") > 1)
        .select("category", "canonical", "item_rows")
        .orderBy("canonical", "category")
    )


MONTHLY_DUPLICATE_PROFILE_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM fact_orders GROUP BY ALL)
SELECT (order_year * 100 + order_month)::INTEGER AS order_yyyymm, sum(copies)::BIGINT AS rows,
       count(*) AS distinct_rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(DISTINCT order_id) AS distinct_order_ids
FROM d GROUP BY order_year, order_month
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, count(*) AS order_rows FROM fact_orders o
WHERE order_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM fact_order_items i WHERE i.order_id = o.order_id AND i.product_id IS NOT NULL)
GROUP BY order_id
"""

PARTITION_ROW_COUNTS_SQL = """
WITH o AS (SELECT order_year, order_month, count(*) AS n FROM fact_orders GROUP BY ALL),
     i AS (SELECT order_year, order_month, count(*) AS n FROM fact_order_items GROUP BY ALL)
SELECT coalesce(o.order_year, i.order_year)::INTEGER AS order_year,
       coalesce(o.order_month, i.order_month)::INTEGER AS order_month,
       coalesce(o.n, 0) AS order_rows, coalesce(i.n, 0) AS item_rows
FROM o FULL JOIN i ON o.order_year = i.order_year AND o.order_month = i.order_month
"""

RECONCILE_ORDER_TOTALS_SQL = """
WITH s AS (
  SELECT order_id, max(order_total::DECIMAL(18,2)) AS order_total FROM fact_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1
), i AS (
  SELECT order_id, sum(line_total::DECIMAL(18,2)) AS items_total FROM fact_order_items GROUP BY order_id
)
SELECT s.order_id, s.order_total::DOUBLE AS order_total, i.items_total::DOUBLE AS items_total,
       (s.order_total - i.items_total)::DOUBLE AS difference,
       abs(s.order_total - i.items_total) < 0.005 AS matches
FROM s LEFT JOIN i ON s.order_id = i.order_id
"""

CATEGORY_VARIANTS_SQL = """
WITH t AS (
  SELECT category, lower(trim(nfc_normalize(category), ' ' || chr(9) || chr(10) || chr(13))) AS canonical,
         count(*) AS item_rows
  FROM fact_order_items WHERE category IS NOT NULL GROUP BY category
)
SELECT category, canonical, item_rows FROM t
QUALIFY count(*) OVER (PARTITION BY canonical) > 1
"""


def _late_arrival_sql() -> str:
    from tillroll.operators.flatten import TIMESTAMP_SQL

    return f"""
WITH d AS (
  SELECT regexp_extract(source_file, 'orders_([0-9]{{4}})_([0-9]{{2}})_', 1) AS fy,
         regexp_extract(source_file, 'orders_([0-9]{{4}})_([0-9]{{2}})_', 2) AS fm,
         {TIMESTAMP_SQL} AS ts
  FROM order_docs
), m AS (
  SELECT fy::INTEGER * 100 + fm::INTEGER AS file_yyyymm, fy::INTEGER * 12 + fm::INTEGER AS fidx,
         year(ts AT TIME ZONE 'UTC') * 100 + month(ts AT TIME ZONE 'UTC') AS order_yyyymm,
         year(ts AT TIME ZONE 'UTC') * 12 + month(ts AT TIME ZONE 'UTC') AS oidx
  FROM d WHERE ts IS NOT NULL AND fy <> ''
)
SELECT file_yyyymm::INTEGER AS file_yyyymm, order_yyyymm::INTEGER AS order_yyyymm,
       (fidx - oidx)::INTEGER AS months_late, count(*) AS documents
FROM m WHERE fidx > oidx GROUP BY ALL
"""


LATE_ARRIVAL_REPORT_SQL = _late_arrival_sql()


def _schema_drift_sql() -> str:
    from tillroll.sources.landing import VALIDATE_ORDER_FILES_SQL

    def expected(keys):
        return "[" + ", ".join(f"'{k}'" for k in keys) + "]"

    def extra(expr, keys, prefix):
        keyed = f"CASE WHEN json_type({expr}) = 'OBJECT' THEN json_keys({expr}) ELSE []::VARCHAR[] END"
        return (
            f"list_transform(list_filter({keyed}, lambda k: NOT list_contains({expected(keys)}, k)), "
            f"lambda k: '{prefix}' || k)"
        )

    item_keys = (
        "flatten(list_transform(CASE WHEN json_type(doc -> 'items') = 'ARRAY' "
        "THEN json_extract(doc, '$.items[*]') ELSE []::JSON[] END, "
        "lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN json_keys(x) ELSE []::VARCHAR[] END))"
    )
    items_extra = (
        f"list_transform(list_filter({item_keys}, lambda k: NOT list_contains({expected(EXPECTED_ITEM_KEYS)}, k)), "
        "lambda k: 'items.' || k)"
    )
    return f"""
WITH v AS ({VALIDATE_ORDER_FILES_SQL}),
e AS (
  SELECT o.file_path, unnest(CASE WHEN v.status = 'ok' THEN json_extract(o.body::JSON, '$[*]') END) AS doc
  FROM order_files o JOIN v USING (file_path) WHERE v.status = 'ok'
),
k AS (
  SELECT file_path, list_distinct(list_concat(
    {extra('doc', EXPECTED_ORDER_KEYS, '')},
    {extra("doc -> 'customer'", EXPECTED_CUSTOMER_KEYS, 'customer.')},
    {extra("doc -> 'payment'", EXPECTED_PAYMENT_KEYS, 'payment.')},
    {items_extra})) AS keys
  FROM e WHERE json_type(doc) = 'OBJECT'
)
SELECT file_path, field_path, count(*) AS records
FROM (SELECT file_path, unnest(keys) AS field_path FROM k) GROUP BY ALL
"""


SCHEMA_DRIFT_REPORT_SQL = _schema_drift_sql()
