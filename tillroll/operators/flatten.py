"""Order documents (nested, all text) to the two flat fact tables.

The same functions serve batch and streaming inputs: they only add
projections, one filter and one generator to the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.calendar import utc_date
from tillroll.functions.numbers import decimal_text_to_double, whole_number_text_to_long
from tillroll.functions.timestamps import parse_order_timestamp

ORDER_STRUCTS = ("customer", "payment")


def with_order_instant(docs: DataFrame, raw_col: str = "order_timestamp") -> DataFrame:
    """Replaces the raw timestamp text by the parsed UTC instant, keeping the
    text as ``raw_timestamp``."""
    return docs.withColumn("raw_timestamp", F.col(raw_col)).withColumn(
        "order_timestamp", parse_order_timestamp(F.col(raw_col))
    )


def calendar_columns(ts: Column | str = "order_timestamp") -> list[Column]:
    """``order_date`` (``yyyy-MM-dd``), ``order_year`` and ``order_month`` of the UTC instant."""
    day = utc_date(ts)
    return [
        F.date_format(day, "yyyy-MM-dd").alias("order_date"),
        F.year(day).cast("int").alias("order_year"),
        F.month(day).cast("int").alias("order_month"),
    ]


def normalize_timestamps(docs: DataFrame) -> DataFrame:
    """Every document with its raw timestamp text and the parsed instant (or NULL)."""
    return docs.select(
        "order_id",
        "source_file",
        F.col("order_timestamp").alias("raw_timestamp"),
        parse_order_timestamp("order_timestamp").alias("order_timestamp"),
    )


def timed_documents(docs: DataFrame) -> DataFrame:
    """Documents whose timestamp parses, with ``order_timestamp`` the instant.

    This is the only row filter at ingest: NULL ids, missing customers, bad
    numbers and repeated documents all stay."""
    return with_order_instant(docs).where(F.col("order_timestamp").isNotNull())


def drop_untimed_orders(docs: DataFrame) -> DataFrame:
    return timed_documents(docs).select("order_id", "source_file", "order_timestamp")


def derive_calendar_columns(docs: DataFrame) -> DataFrame:
    """Order date, year and month from the UTC instant; the file name plays no part."""
    return timed_documents(docs).select("order_id", "source_file", "order_timestamp", *calendar_columns())


def struct_fields(df: DataFrame, structs=ORDER_STRUCTS) -> dict[str, Column]:
    """``<struct>_<field>`` columns for every field of the named struct columns,
    read from the frame's schema so that extra fields pass through."""
    out = {}
    for field in df.schema.fields:
        if field.name in structs and isinstance(field.dataType, StructType):
            for sub in field.dataType.fields:
                name = f"{field.name}_{sub.name}"
                out[name] = F.col(field.name).getField(sub.name).alias(name)
    return out


def flatten_structs(docs: DataFrame) -> DataFrame:
    """Customer and payment fields lifted to top-level columns, text unchanged."""
    return docs.select("order_id", "source_file", *struct_fields(docs).values())


def coerce_numeric(docs: DataFrame) -> DataFrame:
    """The order total text and its numeric value (NULL when it is not a decimal number)."""
    return docs.select(
        "order_id",
        "source_file",
        F.col("order_total").alias("order_total_text"),
        decimal_text_to_double("order_total").alias("order_total"),
    )


def explode_items(docs: DataFrame) -> DataFrame:
    """One row per items element with its 0-based position; a document with
    NULL or empty items keeps one row of NULLs."""
    exploded = docs.select("order_id", "source_file", F.posexplode_outer("items").alias("item_index", "item"))
    return exploded.select(
        "order_id",
        "source_file",
        F.col("item_index").cast("int").alias("item_index"),
        *[F.col(f"item.{name}").alias(name) for name in ("product_id", "category", "quantity", "unit_price")],
    )


FACT_ORDER_OUTPUT = (
    "order_id", "order_timestamp", "sales_channel", "order_total", "currency", "order_date",
    "customer_customer_id", "customer_country", "customer_segment", "payment_method",
    "payment_status", "order_year", "order_month",
)


def build_fact_orders(docs: DataFrame, passthrough: tuple[str, ...] = ("promo_code", "notes", "source_file")) -> DataFrame:
    """fact_orders rows for all timed documents; no deduplication.

    ``passthrough`` columns present in the input are copied after the fact
    columns, unchanged."""
    timed = timed_documents(docs)
    lifted = struct_fields(timed)
    extra = [c for c in passthrough if c in docs.columns]
    columns = {
        "order_id": F.col("order_id"),
        "order_timestamp": F.col("order_timestamp"),
        "sales_channel": F.col("sales_channel"),
        "order_total": decimal_text_to_double("order_total").alias("order_total"),
        "currency": F.col("currency"),
    }
    day = calendar_columns()
    out = [columns[name].alias(name) for name in columns]
    out.append(day[0])
    for name in ("customer_customer_id", "customer_country", "customer_segment", "payment_method", "payment_status"):
        out.append(lifted.get(name, F.lit(None).cast("string")).alias(name))
    out.extend(day[1:])
    out.extend(F.col(c) for c in extra)
    return timed.select(*out)


def item_value_columns(item: Column) -> dict[str, Column]:
    quantity = whole_number_text_to_long(item.getField("quantity"))
    unit_price = decimal_text_to_double(item.getField("unit_price"))
    return {
        "product_id": item.getField("product_id"),
        "category": item.getField("category"),
        "quantity": quantity,
        "unit_price": unit_price,
        "line_total": F.round(quantity * unit_price, 2),
    }


def build_fact_order_items(docs: DataFrame) -> DataFrame:
    """fact_order_items rows: one per items element of every timed document,
    one row of NULL item fields when items is NULL or empty."""
    timed = timed_documents(docs).select("order_id", "order_timestamp", *calendar_columns(), "items")
    exploded = timed.select(
        "order_id", "order_timestamp", "order_date", "order_year", "order_month",
        F.explode_outer("items").alias("item"),
    )
    values = item_value_columns(F.col("item"))
    return exploded.select(
        "order_id", "order_timestamp", "order_date",
        *[values[name].alias(name) for name in ("product_id", "category", "quantity", "unit_price", "line_total")],
        "order_year", "order_month",
    )


def order_totals_from_items(docs: DataFrame) -> DataFrame:
    """Supplied total beside the total recomputed from the items.

    The recomputed total sums quantity times unit price over the elements
    where both parse, rounded once after summing; NULL when none qualifies."""
    priced = F.filter(
        F.transform(
            "items",
            lambda x: F.struct(
                whole_number_text_to_long(x.getField("quantity")).alias("q"),
                decimal_text_to_double(x.getField("unit_price")).alias("p"),
            ),
        ),
        lambda x: x.getField("q").isNotNull() & x.getField("p").isNotNull(),
    )
    total = F.aggregate(priced, F.lit(0.0), lambda acc, x: acc + x.getField("q") * x.getField("p"))
    return docs.select(
        "order_id",
        "source_file",
        decimal_text_to_double("order_total").alias("order_total"),
        F.when(F.size(priced) > 0, F.round(total, 2)).alias("items_total"),
    )


def list_partitions(docs: DataFrame) -> DataFrame:
    """Distinct (order_year, order_month) that timed documents fall in."""
    return derive_calendar_columns(docs).select("order_year", "order_month").distinct()


def ingest_summary(docs: DataFrame) -> DataFrame:
    """Row counts the flattening gives, in one aggregation and without exploding."""
    timed = timed_documents(docs)
    item_rows = F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(1))
    return timed.agg(
        F.count(F.lit(1)).alias("fact_orders"),
        F.coalesce(F.sum(item_rows), F.lit(0)).cast("bigint").alias("fact_order_items"),
    )


def numeric_coercion_failures(docs: DataFrame) -> DataFrame:
    """Numeric fields whose text is present but does not convert, one row each.

    The facts keep such values as NULL; this is the side report.  Built as
    one array of failures per document and one explode, so the documents are
    scanned once."""
    def failure(field: str, index: Column, raw: Column, converted: Column) -> Column:
        return F.when(
            raw.isNotNull() & converted.isNull(),
            F.struct(F.lit(field).alias("field"), index.cast("int").alias("item_index"), raw.alias("raw_value")),
        )

    total_failure = failure("order_total", F.lit(None), F.col("order_total"), decimal_text_to_double("order_total"))
    item_failures = F.flatten(
        F.transform(
            F.coalesce(F.col("items"), F.array()),
            lambda x, i: F.array(
                failure("quantity", i, x.getField("quantity"), whole_number_text_to_long(x.getField("quantity"))),
                failure("unit_price", i, x.getField("unit_price"), decimal_text_to_double(x.getField("unit_price"))),
            ),
        )
    )
    failures = F.filter(F.concat(F.array(total_failure), item_failures), lambda f: f.isNotNull())
    return docs.select("order_id", "source_file", F.explode(failures).alias("f")).select(
        "order_id", "source_file", "f.field", "f.item_index", "f.raw_value"
    )


def untimed_documents(docs: DataFrame) -> DataFrame:
    """Whole documents whose timestamp does not parse, with ``reason``
    ``missing`` (NULL text) or ``unparseable``."""
    parsed = parse_order_timestamp("order_timestamp")
    return docs.where(parsed.isNull()).withColumn(
        "reason", F.when(F.col("order_timestamp").isNull(), F.lit("missing")).otherwise(F.lit("unparseable"))
    )


def untimed_order_quarantine(docs: DataFrame) -> DataFrame:
    return untimed_documents(docs).select(
        "order_id", "source_file", F.col("order_timestamp").alias("raw_timestamp"), "reason"
    )


# DuckDB SQL stating the same rules, used to test the operators.
_TS_PATTERN = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)
_TS_CANDIDATE = f"""(CASE
  WHEN regexp_full_match(order_timestamp, '[0-9]+') THEN
    CASE WHEN try_cast(order_timestamp AS BIGINT) IS NULL THEN NULL
         WHEN order_timestamp::BIGINT < 1000000000000000
           THEN CASE WHEN order_timestamp::BIGINT <= 9223372036854
                     THEN timezone('UTC', make_timestamp(order_timestamp::BIGINT * 1000)) END
         ELSE timezone('UTC', make_timestamp(order_timestamp::BIGINT // 1000)) END
  WHEN regexp_full_match(order_timestamp, '{_TS_PATTERN}') THEN
    try_strptime(
      regexp_extract(order_timestamp, '{_TS_PATTERN}', 1) || ' ' ||
      coalesce(nullif(regexp_extract(order_timestamp, '{_TS_PATTERN}', 2), ''), '00:00:00') || '.' ||
      rpad(left(regexp_extract(order_timestamp, '{_TS_PATTERN}', 3), 6), 6, '0') ||
      CASE WHEN regexp_extract(order_timestamp, '{_TS_PATTERN}', 4) IN ('', 'Z') THEN '+00:00'
           ELSE regexp_extract(order_timestamp, '{_TS_PATTERN}', 4) END,
      '%Y-%m-%d %H:%M:%S.%f%z')
END)"""
TIMESTAMP_SQL = f"(CASE WHEN epoch_us({_TS_CANDIDATE}) <= 9223372036854775 THEN {_TS_CANDIDATE} END)"


def _decimal_sql(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({expr} AS DOUBLE) END)"
    )


def _whole_sql(expr: str) -> str:
    d = _decimal_sql(expr)
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)"


_TIMED = f"(SELECT *, {TIMESTAMP_SQL} AS ts FROM order_docs) t WHERE ts IS NOT NULL"
_CALENDAR = (
    "strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS order_date, "
    "year(ts AT TIME ZONE 'UTC')::INTEGER AS order_year, month(ts AT TIME ZONE 'UTC')::INTEGER AS order_month"
)

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT order_id, source_file, order_timestamp AS raw_timestamp, {TIMESTAMP_SQL} AS order_timestamp FROM order_docs
"""

DROP_UNTIMED_ORDERS_SQL = f"SELECT order_id, source_file, ts AS order_timestamp FROM {_TIMED}"

DERIVE_CALENDAR_COLUMNS_SQL = f"SELECT order_id, source_file, ts AS order_timestamp, {_CALENDAR} FROM {_TIMED}"

LIST_PARTITIONS_SQL = f"""
SELECT DISTINCT year(ts AT TIME ZONE 'UTC')::INTEGER AS order_year, month(ts AT TIME ZONE 'UTC')::INTEGER AS order_month
FROM {_TIMED}
"""

FLATTEN_STRUCTS_SQL = """
SELECT order_id, source_file, customer.customer_id AS customer_customer_id, customer.country AS customer_country,
       customer.segment AS customer_segment, payment.method AS payment_method, payment.status AS payment_status
FROM order_docs
"""

COERCE_NUMERIC_SQL = f"""
SELECT order_id, source_file, order_total AS order_total_text, {_decimal_sql('order_total')} AS order_total
FROM order_docs
"""

EXPLODE_ITEMS_SQL = """
SELECT order_id, source_file, (i - 1)::INTEGER AS item_index, items[i].product_id AS product_id,
       items[i].category AS category, items[i].quantity AS quantity, items[i].unit_price AS unit_price
FROM (SELECT *, generate_subscripts(items, 1) AS i FROM order_docs WHERE len(items) > 0)
UNION ALL
SELECT order_id, source_file, NULL, NULL, NULL, NULL, NULL FROM order_docs WHERE items IS NULL OR len(items) = 0
"""

BUILD_FACT_ORDERS_SQL = f"""
SELECT order_id, ts AS order_timestamp, sales_channel, {_decimal_sql('order_total')} AS order_total, currency,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS order_date,
       customer.customer_id AS customer_customer_id, customer.country AS customer_country,
       customer.segment AS customer_segment, payment.method AS payment_method, payment.status AS payment_status,
       year(ts AT TIME ZONE 'UTC')::INTEGER AS order_year, month(ts AT TIME ZONE 'UTC')::INTEGER AS order_month,
       promo_code, notes, source_file
FROM {_TIMED}
"""

_ITEM_ROWS = f"""
  SELECT order_id, ts, items[i] AS it FROM (SELECT *, generate_subscripts(items, 1) AS i FROM {_TIMED} AND len(items) > 0)
  UNION ALL
  SELECT order_id, ts, NULL FROM {_TIMED} AND (items IS NULL OR len(items) = 0)
"""

BUILD_FACT_ORDER_ITEMS_SQL = f"""
SELECT order_id, ts AS order_timestamp, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS order_date,
       it.product_id AS product_id, it.category AS category,
       {_whole_sql('it.quantity')} AS quantity, {_decimal_sql('it.unit_price')} AS unit_price,
       round({_whole_sql('it.quantity')} * {_decimal_sql('it.unit_price')}, 2) AS line_total,
       year(ts AT TIME ZONE 'UTC')::INTEGER AS order_year, month(ts AT TIME ZONE 'UTC')::INTEGER AS order_month
FROM ({_ITEM_ROWS})
"""

INGEST_SUMMARY_SQL = f"""
SELECT count(*) AS fact_orders, coalesce(sum(greatest(coalesce(len(items), 0), 1)), 0)::BIGINT AS fact_order_items
FROM {_TIMED}
"""

ORDER_TOTALS_FROM_ITEMS_SQL = f"""
SELECT d.order_id, d.source_file, {_decimal_sql('d.order_total')} AS order_total, s.items_total
FROM (SELECT row_number() OVER () AS rid, * FROM order_docs) d
LEFT JOIN (
  SELECT rid, round(sum(q * p), 2) AS items_total FROM (
    SELECT rid, {_whole_sql('it.quantity')} AS q, {_decimal_sql('it.unit_price')} AS p
    FROM (SELECT rid, unnest(items) AS it FROM (SELECT row_number() OVER () AS rid, * FROM order_docs))
  ) WHERE q IS NOT NULL AND p IS NOT NULL GROUP BY rid
) s USING (rid)
"""

NUMERIC_COERCION_FAILURES_SQL = f"""
SELECT order_id, source_file, 'order_total' AS field, NULL::INTEGER AS item_index, order_total AS raw_value
FROM order_docs WHERE order_total IS NOT NULL AND {_decimal_sql('order_total')} IS NULL
UNION ALL
SELECT order_id, source_file, 'quantity', (i - 1)::INTEGER, items[i].quantity
FROM (SELECT *, generate_subscripts(items, 1) AS i FROM order_docs WHERE len(items) > 0)
WHERE items[i].quantity IS NOT NULL AND {_whole_sql('items[i].quantity')} IS NULL
UNION ALL
SELECT order_id, source_file, 'unit_price', (i - 1)::INTEGER, items[i].unit_price
FROM (SELECT *, generate_subscripts(items, 1) AS i FROM order_docs WHERE len(items) > 0)
WHERE items[i].unit_price IS NOT NULL AND {_decimal_sql('items[i].unit_price')} IS NULL
"""

UNTIMED_ORDER_QUARANTINE_SQL = f"""
SELECT order_id, source_file, order_timestamp AS raw_timestamp,
       CASE WHEN order_timestamp IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM order_docs WHERE {TIMESTAMP_SQL} IS NULL
"""
