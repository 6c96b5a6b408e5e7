"""Merging the small files that appended loads leave in each month of a fact folder.

A month is replaced as a whole: its rows are first copied next to the table,
then Spark overwrites the month from the copy with few files.  If a run stops while a
month is being replaced, the next run finds the copy and puts the month back,
so no row is lost, and a month that was already replaced is not written twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint
from tillroll.sources.facts import MONTH, _refresh_registered, path_exists

FILE_BYTES = 128 << 20
# Files written by one Spark job at most; more months go into further jobs.
FILES_PER_JOB = 4096
COPIES = "_merging"  # Spark's readers pass over folders that start with an underscore
SOURCE = ("_source_file", "_source_row")


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """(order_year, order_month, name, length) of every data file of a fact folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.select(*[F.col(c).cast("int").alias(c) for c in MONTH], F.element_at(F.split("path", "/"), -1).alias("name"), "length")


def _planned(files: DataFrame, file_bytes: int) -> list[tuple[int, int, int]]:
    """(year, month, files wanted) of the months worth merging; one short row per month.

    A month of one file, or of hardly more files than its size asks for, stays as
    it is, and so does one that only holds the files of an earlier merge."""
    wanted = F.greatest(F.ceil(F.sum("length") / file_bytes), F.lit(1))
    months = files.groupBy(*MONTH).agg(F.count("*").alias("files"), wanted.alias("wanted"),
                                       F.bool_and(F.col("name").startswith("merged-")).alias("merged"))
    due = months.filter("files > wanted + floor(wanted / 4) and not merged").orderBy(*MONTH)
    return [(r["order_year"], r["order_month"], r["wanted"]) for r in due.collect()]


def _jobs(months: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    job, files = [], 0
    for month in months:
        if job and files + month[2] > FILES_PER_JOB:
            yield job
            job, files = [], 0
        job.append(month)
        files += month[2]
    if job:
        yield job


def _months_table(spark: SparkSession, months: list[tuple[int, int, int]]) -> DataFrame:
    rows, first = [], 0
    for year, month, files in months:
        rows.append((year, month, files, first))
        first += files
    # A row per month, so small enough to send everywhere.
    return F.broadcast(spark.createDataFrame(rows, "order_year int, order_month int, _files long, _first long"))


def _copy(spark: SparkSession, path: str, months: list[tuple[int, int, int]], copy: str) -> None:
    """Writes the rows of the months to ``copy``, each with the file and place it came from."""
    # Loads can differ in their columns; all are kept.
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    rows = stored.select("*", F.col("_metadata.file_name").alias(SOURCE[0]), F.col("_metadata.row_index").alias(SOURCE[1]))
    wanted = F.concat_ws("-", *MONTH).isin([f"{year}-{month}" for year, month, _ in months])
    rows.filter(wanted).write.partitionBy(*MONTH).parquet(copy)


def _publish(spark: SparkSession, path: str, months: list[tuple[int, int, int]], copy: str, mode: str) -> None:
    """Writes the copied months into the table, each as the wanted number of files.

    Rows are dealt by where they came from, so that equal rows spread as well."""
    placed = spark.read.parquet(copy).join(_months_table(spark, months), list(MONTH))
    number = F.col("_first") + F.pmod(F.xxhash64(*SOURCE), F.col("_files"))
    dealt = placed.withColumn("_number", number.cast("int")).repartitionById(sum(m[2] for m in months), "_number")
    (
        dealt.drop("_number", "_first", "_files", *SOURCE).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.output.basename", f"merged-{copy.rsplit('/', 1)[-1]}")
        .partitionBy(*MONTH).parquet(path)
    )


def _restore(spark: SparkSession, path: str, copy: str) -> None:
    """Puts back months that a stopped run removed but did not write.

    Such a month has neither a file that was copied nor one made from the copy."""
    copied = spark.read.parquet(copy).select(*[F.col(c).cast("int").alias(c) for c in MONTH], F.col(SOURCE[0]).alias("name")).distinct()
    run = copy.rsplit("/", 1)[-1]
    present = month_files(spark, path).select(*MONTH, "name")
    safe = present.join(copied, [*MONTH, "name"], "left_semi").union(present.filter(F.col("name").startswith(f"merged-{run}")))
    lost = copied.select(*MONTH).distinct().join(safe, list(MONTH), "left_anti").orderBy(*MONTH)
    months = [(r["order_year"], r["order_month"], 1) for r in lost.collect()]
    if months:
        _publish(spark, path, months, copy, "append")


def finish_interrupted(spark: SparkSession, path: str) -> None:
    """Completes what earlier, stopped runs of :func:`compact_months` left open."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/{COPIES}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        copy = f"{path}/{COPIES}/{status.getPath().getName()}"
        # A copy without _SUCCESS was never used: the table is as it was.
        if path_exists(spark, f"{copy}/_SUCCESS") and not path_exists(spark, f"{copy}/_done"):
            _restore(spark, path, copy)
            fs.create(jvm.org.apache.hadoop.fs.Path(f"{copy}/_done")).close()


def compact_months(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merges the files of each month of a fact folder that has too many.

    A month below ``file_bytes`` ends as one file, a larger one as files of about
    that size; other months are not touched, and a second run changes nothing.
    Rows keep all their values, repeats and NULLs.  Nothing else may write to the
    folder meanwhile.  Returns (order_year, order_month, files_before, files_after)."""
    path = path.rstrip("/")
    finish_interrupted(spark, path)
    files = month_files(spark, path)
    before = reliable_checkpoint(files.groupBy(*MONTH).agg(F.count("*").alias("files_before")))
    for months in _jobs(_planned(files, file_bytes)):
        copy = f"{path}/{COPIES}/{uuid.uuid4().hex[:12]}"
        _copy(spark, path, months, copy)
        _publish(spark, path, months, copy, "overwrite")
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
    _refresh_registered(spark, path)
    after = month_files(spark, path).groupBy(*MONTH).agg(F.count("*").alias("files_after"))
    return before.join(after, list(MONTH), "left").orderBy(*MONTH)
