"""Aggregates kept current over a stream of appended fact rows.

Each aggregate is a stateful streaming query in complete mode; its small
result (one row per month, or per month and category) replaces a Parquet
table on every micro-batch, which makes a replayed batch harmless.  Exact
distinct counts first drop repeated keys in the state store (no
watermark, so a repeat arriving months later is still recognised) and then
count what is left.  The final reports are batch reads of those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.calendar import month_start, yyyymm
from tillroll.functions.numbers import exact_money_sum
from tillroll.operators import customers, sales

MONTH = ("order_year", "order_month")
# Slots a hot key's rows of one micro-batch are spread over before the
# final deduplication.
SPREAD = 16


def fact_stream(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appended Parquet files of a fact table under ``folder`` as a stream."""
    # Files copied in late keep their old times; by default those over a week old are passed over.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_keys(stream: DataFrame, keys) -> DataFrame:
    """Each distinct combination of ``keys`` once over the whole stream.

    Rows are first deduplicated per key and input-split slot, so a key that
    holds a large share of a micro-batch is reduced in up to ``SPREAD`` tasks
    instead of one; the second deduplication then sees at most ``SPREAD``
    rows per key and batch.  Both keep their keys in the state store, with
    no watermark, so a repeat arriving months later is still recognised."""
    keys = list(keys)
    slot = F.pmod(F.spark_partition_id(), F.lit(SPREAD)).alias("_slot")
    return (
        stream.select(*keys, slot)
        .dropDuplicates([*keys, "_slot"])
        .dropDuplicates(keys)
        .select(*keys)
    )


def _replace_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run_complete(df: DataFrame, result_path: str, checkpoint: str, available_now: bool):
    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(result_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def start_monthly_revenue(stream: DataFrame, result_root: str, checkpoint_root: str, available_now: bool = True):
    """Two queries: exact revenue sums per month, and distinct order ids
    per month (deduplicated in state, then counted)."""
    sums = stream.groupBy(*MONTH).agg(
        exact_money_sum("order_total").alias("revenue_exact"),
        F.count("order_total").alias("priced_orders"),
    )
    ids = distinct_keys(stream, [*MONTH, "order_id"]).groupBy(*MONTH).agg(
        F.count("order_id").alias("total_orders")
    )
    return (
        _run_complete(sums, f"{result_root}/sums", f"{checkpoint_root}/sums", available_now),
        _run_complete(ids, f"{result_root}/ids", f"{checkpoint_root}/ids", available_now),
    )


def read_monthly_revenue(spark: SparkSession, result_root: str) -> DataFrame:
    sums = spark.read.parquet(f"{result_root}/sums")
    ids = spark.read.parquet(f"{result_root}/ids")
    parts = sums.join(ids, list(MONTH), "left").withColumn(
        "total_orders", F.coalesce("total_orders", F.lit(0)).cast("bigint")
    )
    return sales.monthly_revenue_columns(parts)


def start_active_customers(stream: DataFrame, result_root: str, checkpoint_root: str, available_now: bool = True):
    counts = distinct_keys(stream, [*MONTH, "customer_customer_id"]).groupBy(*MONTH).agg(
        F.count("customer_customer_id").alias("active_customers")
    )
    return _run_complete(counts, f"{result_root}/active", f"{checkpoint_root}/active", available_now)


def read_active_customers(spark: SparkSession, result_root: str) -> DataFrame:
    return spark.read.parquet(f"{result_root}/active").select(
        yyyymm(*MONTH).alias("order_yyyymm"),
        month_start(*MONTH).alias("order_month_start"),
        "active_customers",
    )


def start_category_sales(stream: DataFrame, result_root: str, checkpoint_root: str, available_now: bool = True):
    totals = stream.groupBy(*MONTH, "category").agg(*sales.category_parts())
    return _run_complete(totals, f"{result_root}/categories", f"{checkpoint_root}/categories", available_now)


def read_category_sales(spark: SparkSession, result_root: str) -> DataFrame:
    return sales.category_sales_columns(spark.read.parquet(f"{result_root}/categories"))


def start_dedup_orders(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Each distinct row once (NULL equals NULL) into an append-only sink;
    rows of one order id that differ anywhere are both kept."""
    writer = (
        distinct_keys(stream, stream.columns)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def start_quality_counts(stream: DataFrame, result_root: str, checkpoint_root: str, available_now: bool = True):
    counts = stream.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in stream.columns],
        F.count(F.lit(1)).alias("_total_rows"),
    )
    return _run_complete(counts, f"{result_root}/nulls", f"{checkpoint_root}/nulls", available_now)


def read_quality_counts(spark: SparkSession, result_root: str) -> DataFrame:
    wide = spark.read.parquet(f"{result_root}/nulls")
    columns = [c for c in wide.columns if c != "_total_rows"]
    return wide.unpivot(["_total_rows"], columns, "column_name", "null_count").select(
        "column_name", "null_count", F.col("_total_rows").alias("total_rows")
    )




# The streams end with exactly the batch results.
STREAM_MONTHLY_REVENUE_SQL = sales.MONTHLY_REVENUE_SQL
STREAM_CATEGORY_SALES_SQL = sales.CATEGORY_SALES_MONTHLY_SQL
STREAM_ACTIVE_CUSTOMERS_SQL = customers.MONTHLY_ACTIVE_CUSTOMERS_SQL
STREAM_DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM fact_orders"


def _stream_quality_sql() -> str:
    from tillroll.schemas import FACT_ORDERS

    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS total_rows "
        "FROM fact_orders"
        for c in FACT_ORDERS.fieldNames()
    )


STREAM_QUALITY_COUNTS_SQL = _stream_quality_sql()
