"""Order documents and order rows: nesting, lookups, batch unions, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import yyyymm
from tillroll.operators.flatten import build_fact_orders
from tillroll.schemas import FACT_ORDER_COLUMNS

ITEM_FIELDS = ("product_id", "category", "quantity", "unit_price")


def nest_orders(fact_orders: DataFrame, fact_items: DataFrame, keep_month: bool = False) -> DataFrame:
    """Nested order documents from the two facts, the inverse of flattening.

    Item rows are grouped per order id (bounded by the size of one order),
    sorted by their fields with NULLs first, and joined to every order row
    with that id; an order without real items gets an empty array.
    ``keep_month`` adds the order's ``order_yyyymm``."""
    item_arrays = (
        fact_items.where(F.col("order_id").isNotNull())
        .where(F.greatest(*[F.col(c).isNotNull() for c in ITEM_FIELDS]))
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items"))
    )
    orders = fact_orders.where(F.col("order_id").isNotNull())
    joined = orders.join(item_arrays, "order_id", "left")
    empty = F.array().cast("array<struct<product_id:string,category:string,quantity:bigint,unit_price:double>>")
    return joined.select(
        "order_id",
        "order_timestamp",
        F.struct(
            F.col("customer_customer_id").alias("customer_id"),
            F.col("customer_country").alias("country"),
            F.col("customer_segment").alias("segment"),
        ).alias("customer"),
        "sales_channel",
        F.struct(F.col("payment_method").alias("method"), F.col("payment_status").alias("status")).alias("payment"),
        F.coalesce(F.col("items"), empty).alias("items"),
        "order_total",
        "currency",
        *([yyyymm("order_year", "order_month").alias("order_yyyymm")] if keep_month else []),
    )


def lookup_orders(fact_orders: DataFrame, lookups: DataFrame, ref_col: str = "order_ref") -> DataFrame:
    """Fact rows whose order id equals a requested reference exactly.

    A semi join: each fact row appears once however often it was asked
    for; the planner broadcasts the requests only when their measured size
    allows it."""
    refs = lookups.where(F.col(ref_col).isNotNull()).select(F.col(ref_col).alias("order_id"))
    return fact_orders.join(refs, "order_id", "left_semi")


def union_batches(loaded: DataFrame, batch_docs: DataFrame) -> DataFrame:
    """Loaded order rows plus a newly flattened batch, matched by column
    name; nothing is deduplicated."""
    return loaded.unionByName(build_fact_orders(batch_docs), allowMissingColumns=True)


def dedupe_fact_orders(fact_orders: DataFrame) -> DataFrame:
    """One row per order id (the largest of its rows, all fields from that
    row) and one copy of each distinct row without an id.

    ``max`` over the row struct is a partial aggregate, so repeated loads
    collapse before the shuffle."""
    columns = [c for c in FACT_ORDER_COLUMNS if c in fact_orders.columns]
    keyed = (
        fact_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select("row.*")
    )
    unkeyed = fact_orders.where(F.col("order_id").isNull()).select(*columns).distinct()
    return keyed.unionByName(unkeyed)


LOOKUP_ORDERS_SQL = """
SELECT order_id, order_timestamp, sales_channel, order_total, currency, order_date, customer_customer_id, customer_country, customer_segment, payment_method, payment_status, order_year, order_month, promo_code FROM fact_orders f
WHERE EXISTS (SELECT 1 FROM order_lookups l WHERE l.order_ref = f.order_id)
"""


def _union_batches_sql() -> str:
    from tillroll.operators.flatten import BUILD_FACT_ORDERS_SQL

    return f"""
SELECT order_id, order_timestamp, sales_channel, order_total, currency, order_date, customer_customer_id, customer_country, customer_segment, payment_method, payment_status, order_year, order_month, promo_code, notes, source_file FROM (
  SELECT *, NULL::VARCHAR AS notes, NULL::VARCHAR AS source_file FROM fact_orders
  UNION ALL BY NAME
  ({BUILD_FACT_ORDERS_SQL})
)
"""


UNION_BATCHES_SQL = _union_batches_sql()


def _ref_key(c) -> F.Column:
    """A reference with all white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"\s+", ""))


def lookup_resolution(fact_orders: DataFrame, docs: DataFrame, lookups: DataFrame) -> DataFrame:
    """How each support lookup resolves: ``exact`` (equals a loaded order id),
    ``normalized`` (equals one after removing white space and ignoring
    case), ``pending_document`` (names a document not loaded yet),
    ``unknown``, or ``missing_ref``; ``matched_order_id`` is the id it
    names (the smallest when several share the normalised form).

    Loaded ids and document ids are reduced to one row per normalised key
    with plain partial aggregates before they meet the lookups."""
    loaded = fact_orders.where(F.col("order_id").isNotNull()).select("order_id", F.lit(1).alias("loaded"))
    sent = docs.where(F.col("order_id").isNotNull()).select("order_id", F.lit(0).alias("loaded"))
    ids = loaded.unionByName(sent).groupBy("order_id").agg(F.max("loaded").alias("loaded"))
    candidates = ids.groupBy(_ref_key(F.col("order_id")).alias("ref_key")).agg(
        F.min(F.when(F.col("loaded") == 1, F.col("order_id"))).alias("loaded_id"),
        F.min(F.when(F.col("loaded") == 0, F.col("order_id"))).alias("pending_id"),
    )
    exact_ids = ids.where(F.col("loaded") == 1).select(F.col("order_id").alias("order_ref"), F.lit(True).alias("exact"))
    joined = (
        lookups.withColumn("ref_key", _ref_key(F.col("order_ref")))
        .join(candidates, "ref_key", "left")
        .join(exact_ids, "order_ref", "left")
    )
    exact = F.coalesce(F.col("exact"), F.lit(False))
    resolution = (
        F.when(F.col("order_ref").isNull(), F.lit("missing_ref"))
        .when(exact, F.lit("exact"))
        .when(F.col("loaded_id").isNotNull(), F.lit("normalized"))
        .when(F.col("pending_id").isNotNull(), F.lit("pending_document"))
        .otherwise(F.lit("unknown"))
    )
    matched = F.when(exact, F.col("order_ref")).otherwise(F.coalesce("loaded_id", "pending_id"))
    return joined.select(
        "lookup_id", "order_ref", "requested_at", resolution.alias("resolution"), matched.alias("matched_order_id")
    )


LOOKUP_RESOLUTION_SQL = """
WITH loaded AS (SELECT DISTINCT order_id FROM fact_orders WHERE order_id IS NOT NULL),
pending AS (
  SELECT DISTINCT order_id FROM order_docs d
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded l WHERE l.order_id = d.order_id)
),
keyed AS (
  SELECT lower(regexp_replace(order_id, '\\s+', '', 'g')) AS k, order_id, true AS is_loaded FROM loaded
  UNION ALL
  SELECT lower(regexp_replace(order_id, '\\s+', '', 'g')), order_id, false FROM pending
),
c AS (
  SELECT k, list_sort(list(order_id) FILTER (WHERE is_loaded)) AS loaded_ids,
         list_sort(list(order_id) FILTER (WHERE NOT is_loaded)) AS pending_ids
  FROM keyed GROUP BY k
)
SELECT l.lookup_id, l.order_ref, l.requested_at,
  CASE WHEN l.order_ref IS NULL THEN 'missing_ref'
       WHEN list_contains(c.loaded_ids, l.order_ref) THEN 'exact'
       WHEN len(c.loaded_ids) > 0 THEN 'normalized'
       WHEN len(c.pending_ids) > 0 THEN 'pending_document'
       ELSE 'unknown' END AS resolution,
  CASE WHEN list_contains(c.loaded_ids, l.order_ref) THEN l.order_ref
       WHEN len(c.loaded_ids) > 0 THEN c.loaded_ids[1]
       WHEN len(c.pending_ids) > 0 THEN c.pending_ids[1] END AS matched_order_id
FROM order_lookups l LEFT JOIN c ON c.k = lower(regexp_replace(l.order_ref, '\\s+', '', 'g'))
"""
