"""Ingest of landing files with the fields found in the files.

Every field that any order carries becomes a column of the fact tables, whoever
added it.  Values are kept as text as they were written, apart from the order
timestamp and the numbers that the reports add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import decimal_text_to_double
from tillroll.functions.timestamps import parse_order_timestamp
from tillroll.operators.flatten import ORDER_STRUCTS, calendar_columns
from tillroll.plans.ingest import classify_with_items_flag
from tillroll.schemas import PARTITION_COLUMNS
from tillroll.session import reliable_checkpoint
from tillroll.sources.facts import write_partitioned_facts
from tillroll.sources.landing import file_documents

NUMBERS = ("order_total", "quantity", "unit_price")
CALENDAR = ("order_date", *PARTITION_COLUMNS)
OBJECT = "map<string,variant>"


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Tells columns apart by case meanwhile: files may hold both ``Notes`` and ``notes``."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _fields(value: Column) -> Column:
    """The fields of a variant as (key, value) entries; none unless it is an object."""
    return F.coalesce(F.map_entries(F.try_variant_get(value, "$", OBJECT)), F.array().cast("array<struct<key:string,value:variant>>"))


def _prefixed(entries: Column, prefix: Column) -> Column:
    return F.transform(entries, lambda e: F.struct(F.concat(prefix, e["key"]).alias("key"), e["value"].alias("value")))


def _is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", OBJECT).isNotNull()


def _unfold(entries: Column) -> Column:
    """Puts the fields of objects in their place, named ``<object>.<field>``."""

    def inner(entry: Column) -> Column:
        named = _prefixed(_fields(entry["value"]), F.concat(entry["key"], F.lit(".")))
        return F.when(_is_object(entry["value"]), named).otherwise(F.array(entry))

    return F.flatten(F.transform(entries, inner))


def _unfolded(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Unfolds entry columns until no object is left; one pass for each level that the data nests."""
    while not rows.filter(" or ".join(f"exists({c}, e -> try_variant_get(e.value, '$', '{OBJECT}') is not null)" for c in columns)).isEmpty():
        rows = rows.withColumns({c: _unfold(F.col(c)) for c in columns})
    return rows


def _texts(entries: Column) -> Column:
    """Entries as a map from key to text.  Where two fields end in one name, the first counts."""
    keys = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    text = lambda v: F.when(~F.is_variant_null(v), F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v)))
    return F.map_from_entries(F.transform(first, lambda e: F.struct(e["key"], text(e["value"]).alias("value"))))


def _names(rows: DataFrame, column: str) -> list[str]:
    """All keys of a map column in order; they become columns, so their list is short."""
    return [r["name"] for r in rows.select(F.explode(F.map_keys(column)).alias("name")).distinct().orderBy("name").collect()]


def _columns(fields: str, names: list[str], computed: tuple[str, ...]) -> list[Column]:
    found = []
    for name in names:
        if name not in computed:
            value = F.col(fields)[name]
            found.append((decimal_text_to_double(value) if name in NUMBERS else value).alias(name))
    return found


def flatten_open_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(order rows, item rows) of parsed orders with all their fields.

    ``docs`` holds each order as the variant ``doc`` and the flag ``has_items`` of its
    file.  Fields of customer and payment become ``customer_<field>`` and
    ``payment_<field>``, objects inside them and inside items ``<field>.<sub-field>``;
    other objects and lists stay whole, as JSON text.  Orders without a usable
    timestamp are left out; an order without items has one row of NULLs."""
    top = _fields(F.col("doc"))
    apart = (*ORDER_STRUCTS, "items")
    plain = F.filter(top, lambda e: ~e["key"].isin(*apart))
    parts = [_prefixed(_fields(F.try_variant_get("doc", f"$.{part}", "variant")), F.lit(f"{part}_")) for part in ORDER_STRUCTS]
    instant = parse_order_timestamp(F.try_variant_get("doc", "$.order_timestamp", "string"))
    timed = docs.select("has_items", "doc", instant.alias("order_timestamp")).where("order_timestamp is not null")
    lifted = _unfolded(timed.select("*", F.concat(*parts).alias("parts")), ["parts"])
    orders = lifted.select("order_timestamp", _texts(F.concat(plain, "parts")).alias("fields"))
    own = ("order_timestamp", *CALENDAR)
    order_rows = orders.select("order_timestamp", *_columns("fields", _names(orders, "fields"), own), *calendar_columns())

    listed = timed.where("has_items").select("order_timestamp", F.try_variant_get("doc", "$.order_id", "string").alias("order_id"),
                                             F.explode_outer(F.try_variant_get("doc", "$.items", "array<variant>")).alias("item"))
    items = _unfolded(listed.select("order_timestamp", "order_id", _fields(F.col("item")).alias("parts")), ["parts"]).select(
        "order_timestamp", "order_id", _texts(F.col("parts")).alias("fields"))
    total = F.round(decimal_text_to_double(F.col("fields")["quantity"]) * decimal_text_to_double(F.col("fields")["unit_price"]), 2)
    own = ("order_id", "order_timestamp", "line_total", *CALENDAR)
    item_rows = items.select("order_id", "order_timestamp", *_columns("fields", _names(items, "fields"), own), total.alias("line_total"),
                             *calendar_columns())
    return order_rows, item_rows


def ingest_inferred_facts(spark: SparkSession, files: DataFrame, orders_path: str, items_path: str) -> DataFrame:
    """Appends the orders and items of landing files to two fact folders by month, all fields kept.

    Files count as in the ingest with fixed columns.  Later loads may bring other
    fields; read the folders with ``mergeSchema``.  Returns :func:`filled_columns` of
    the rows of this load."""
    with exact_names(spark):
        docs = file_documents(classify_with_items_flag(files), schema="variant", keep=("has_items",)).select("doc", "has_items")
        docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            order_rows, item_rows = flatten_open_documents(docs)
            write_partitioned_facts(order_rows, orders_path)
            write_partitioned_facts(item_rows, items_path)
            return reliable_checkpoint(filled_columns(order_rows, "fact_orders").unionByName(filled_columns(item_rows, "fact_order_items")))
        finally:
            docs.unpersist()


def filled_columns(rows: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, filled_rows) of each column that holds any value."""
    counts = rows.agg(*[F.count(_quoted(c)).alias(f"c{i}") for i, c in enumerate(rows.columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("filled_rows")) for i, c in enumerate(rows.columns)]
    return counts.select(F.explode(F.array(*pairs)).alias("c")).select(F.lit(table).alias("table_name"), "c.*").filter("filled_rows > 0")
