"""Each month's highest-revenue products over a stream of item rows, in bounded memory.

A month keeps the revenue of at most ``COUNTERS`` products.  When a batch brings more, the
revenue of the first product beyond that number is taken off all of them and those
left with nothing are dropped (the Misra-Gries summary).  What a product lost this way is
at most the month's revenue divided by the number of counters, however the rows
are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_money_sum
from tillroll.sources.facts import MONTH, path_exists

COUNTERS = 2000
LEAST_SHARE = 0.01
AMOUNT = "decimal(38,2)"
# A row without product_id holds the month's whole revenue, and what its products may have lost.
SUMMARY = f"order_year int, order_month int, product_id string, revenue {AMOUNT}, lost {AMOUNT}, batch_id long"


def _latest(spark: SparkSession, path: str, before: int | None = None) -> tuple[int | None, DataFrame]:
    """The newer of the two stored summaries and its slot, passing over those from batch ``before`` on."""
    found = []
    for slot in (0, 1):
        if path_exists(spark, f"{path}/slot={slot}/_SUCCESS"):
            rows = spark.read.schema(SUMMARY).parquet(f"{path}/slot={slot}")
            batch = rows.agg(F.max("batch_id").alias("b")).first()["b"]
            if batch is not None and (before is None or batch < before):
                found.append((batch, slot, rows))
    if not found:
        return None, spark.createDataFrame([], SUMMARY)
    _, slot, rows = max(found, key=lambda f: f[0])
    return slot, rows


def merge_revenue(summary: DataFrame, items: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Adds item rows to the summary of each month; returns it without ``batch_id``.

    Products are summed before they are ranked, and each task only passes on its own
    highest ones, so a month with most of the rows is no burden to a single task."""
    sold = items.where("product_id IS NOT NULL AND line_total > 0").groupBy(*MONTH, "product_id").agg(exact_money_sum("line_total").alias("revenue"))
    known = summary.where("product_id IS NOT NULL").select(*MONTH, "product_id", "revenue")
    revenue = known.unionByName(sold).groupBy(*MONTH, "product_id").agg(F.sum("revenue").cast(AMOUNT).alias("revenue"))
    highest = revenue.withColumn("_place", F.row_number().over(Window.partitionBy(*MONTH).orderBy(F.col("revenue").desc(), "product_id"))).where(
        F.col("_place") <= counters + 1)
    beyond = F.max(F.when(F.col("_place") == counters + 1, F.col("revenue"))).over(Window.partitionBy(*MONTH))
    cut = highest.withColumn("lost", F.coalesce(beyond, F.lit(0)).cast(AMOUNT))
    left = cut.where("revenue > lost").select(*MONTH, "product_id", (F.col("revenue") - F.col("lost")).cast(AMOUNT).alias("revenue"),
                                              F.lit(0).cast(AMOUNT).alias("lost"))
    whole = summary.where("product_id IS NULL").select(*MONTH, "revenue", "lost").unionByName(
        sold.select(*MONTH, "revenue", F.lit(0).cast(AMOUNT).alias("lost"))).unionByName(
        cut.where(F.col("_place") == 1).select(*MONTH, F.lit(0).cast(AMOUNT).alias("revenue"), "lost"))
    totals = whole.groupBy(*MONTH).agg(F.sum("revenue").cast(AMOUNT).alias("revenue"), F.sum("lost").cast(AMOUNT).alias("lost"))
    return left.unionByName(totals.withColumn("product_id", F.lit(None).cast("string")))


def start_top_products(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, counters: int = COUNTERS):
    """Keeps the summaries under ``path`` current.  Two versions take turns, so a batch that is
    repeated after a failure starts again from the version before it.  No month is ever closed."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slot, summary = _latest(spark, path, batch_id)
        merged = merge_revenue(summary, batch, counters).withColumn("batch_id", F.lit(batch_id).cast("long"))
        merged.write.mode("overwrite").parquet(f"{path}/slot={1 if slot == 0 else 0}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_top_products(spark: SparkSession, path: str, share: float = LEAST_SHARE) -> DataFrame:
    """(order_year, order_month, product_id, approx_revenue) of all products with at least ``share`` of
    their month's revenue; products just below it may be listed as well."""
    summary = _latest(spark, path)[1]
    months = summary.where("product_id IS NULL").select(*MONTH, F.col("revenue").cast("double").alias("_all"), F.col("lost").cast("double").alias("_lost"))
    products = summary.where("product_id IS NOT NULL").select(*MONTH, "product_id", F.col("revenue").cast("double").alias("_least"))
    listed = products.join(months, list(MONTH)).where(F.col("_least") + F.col("_lost") >= F.col("_all") * share)
    return listed.select(*MONTH, "product_id", (F.col("_least") + F.col("_lost") / 2).alias("approx_revenue"))
