"""Exports: report results as CSV, nested orders as monthly JSON-array files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    # Quotes are doubled and outer spaces stay.
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}
# NULL and empty text are both written as an empty field.  Reading takes it as
# empty text in text columns, which the reports use for "no value", else as NULL.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\u0000"}


def export_report_csv(spark: SparkSession, reports: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Writes each report to ``<folder>/<name>/`` as CSV with a header, every
    value quoted and timestamps to the millisecond.

    Returns ``(report, rows)`` counted from the written files."""
    counts = []
    for name, df in reports.items():
        target = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(target)
        counts.append(
            spark.read.options(**CSV_READ_OPTIONS).csv(target).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), "rows"
            )
        )
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads an exported report back under its schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(conf), target


def export_monthly_json(
    spark: SparkSession, docs: DataFrame, folder: str, max_docs_per_file: int = 5000, month_col: str = "order_yyyymm"
) -> DataFrame:
    """Writes nested order documents as JSON-array files named
    ``orders_<yyyy>_<mm>_<bucket>_<part>.json``, each holding at most
    ``max_docs_per_file`` documents of one order month.

    ``docs`` carries the month key in ``month_col``; it is not written.
    Documents are spread over hash buckets sized from each month's count,
    then numbered within their bucket to enforce the bound exactly, so every
    group that becomes a file is bounded, never a whole month.  Spark writes
    the files; moving them to their names is a metadata step.  Returns
    ``(order_yyyymm, files, orders)`` per month."""
    doc_columns = [c for c in docs.columns if c != month_col]
    keyed = docs.withColumnRenamed(month_col, "order_yyyymm")
    sizes = keyed.groupBy("order_yyyymm").agg(F.count(F.lit(1)).alias("month_docs"))
    # Twice as many buckets as the bound needs, so buckets rarely overflow.
    buckets = sizes.withColumn(
        "buckets", F.greatest(F.lit(1), F.ceil(F.col("month_docs") * 2 / max_docs_per_file)).cast("bigint")
    )
    placed = keyed.join(buckets.select("order_yyyymm", "buckets"), "order_yyyymm").withColumn(
        "bucket", F.pmod(F.xxhash64(*doc_columns), F.col("buckets"))
    )
    position = F.row_number().over(Window.partitionBy("order_yyyymm", "bucket").orderBy(*doc_columns[:2])) - 1
    placed = placed.withColumn("part", F.floor(position / max_docs_per_file))
    files = placed.groupBy("order_yyyymm", "bucket", "part").agg(
        F.to_json(F.collect_list(F.struct(*doc_columns)), {"timestampFormat": ISO_UTC, "timeZone": "UTC"}).alias("value"),
        F.count(F.lit(1)).alias("docs"),
    )
    files = files.withColumn(
        "file_name",
        F.format_string(
            "orders_%04d_%02d_%d_%d.json",
            (F.col("order_yyyymm") / 100).cast("int"),
            (F.col("order_yyyymm") % 100).cast("int"),
            F.col("bucket").cast("int"),
            F.col("part").cast("int"),
        ),
    ).persist(StorageLevel.MEMORY_AND_DISK)

    root = folder.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    files.select("file_name", "value").repartition("file_name").write.partitionBy("file_name").text(staging)
    fs, staging_path = _hadoop_fs(spark, staging)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for status in fs.listStatus(staging_path):
        name = status.getPath().getName()
        if not name.startswith("file_name="):
            continue
        written = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        fs.rename(written[0], hadoop_path(f"{root}/{name[len('file_name='):]}"))
    fs.delete(staging_path, True)
    summary = reliable_checkpoint(
        files.groupBy("order_yyyymm").agg(F.count(F.lit(1)).alias("files"), F.sum("docs").cast("bigint").alias("orders"))
    )
    files.unpersist()
    return summary.orderBy("order_yyyymm")
