"""Merging the files of fact folders, also after interruptions."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tillroll.schemas import FACT_ORDERS
from tillroll.sources import compaction, facts


@pytest.fixture
def table(spark, odd, tmp_path):
    """A fact folder of five loads, the last with one more column."""
    path = str(tmp_path / "orders")
    rows = spark.read.parquet(f"{odd}/fact_orders.parquet").select(*FACT_ORDERS.fieldNames())
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(5))).cache()
    for part in range(5):
        load = rows.where(F.col("part") == part).drop("part")
        facts.write_partitioned_facts(load.withColumn("extra", F.col("order_id")) if part == 4 else load, path)
    return path


def rows_of(spark, path):
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    return sorted(map(str, stored.select(*sorted(stored.columns)).collect()))


def data_files(path):
    return sorted(glob.glob(f"{path}/order_year=*/order_month=*/*.parquet"))


def test_each_month_ends_as_one_file_with_the_same_rows(spark, table):
    rows, files = rows_of(spark, table), data_files(table)
    report = compaction.compact_months(spark, table).collect()
    assert rows_of(spark, table) == rows
    assert sum(r.files_before for r in report) == len(files) > len(report)
    assert all(r.files_after == 1 for r in report) and len(data_files(table)) == len(report)
    merged = data_files(table)
    assert all(r.files_before == 1 for r in compaction.compact_months(spark, table).collect())
    assert data_files(table) == merged


def test_large_months_keep_several_files(spark, table):
    rows = rows_of(spark, table)
    sizes = {(r.order_year, r.order_month): r.n for r in compaction.month_files(spark, table).groupBy("order_year", "order_month").agg(
        F.sum("length").alias("n")).collect()}
    limit = max(sizes.values()) // 2
    report = {(r.order_year, r.order_month): r for r in compaction.compact_months(spark, table, limit).collect()}
    assert rows_of(spark, table) == rows
    for month, size in sizes.items():
        assert report[month].files_after <= max(1, -(-size // limit)) * 1.25 or report[month].files_after == report[month].files_before
    assert max(r.files_after for r in report.values()) > 1
    files = data_files(table)
    compaction.compact_months(spark, table, limit)
    assert data_files(table) == files


class Stopped(Exception):
    pass


@pytest.mark.parametrize("moment", ["while copying", "before replacing", "between removing and writing a month", "after replacing"])
def test_a_stopped_run_loses_and_doubles_nothing(spark, table, monkeypatch, moment):
    rows, publish, copy_rows = rows_of(spark, table), compaction._publish, compaction._copy

    def stop(spark, path, months, copy, mode):
        if moment == "after replacing":
            publish(spark, path, months, copy, mode)
        elif moment.startswith("between"):
            publish(spark, path, months[1:], copy, mode)
            shutil.rmtree(f"{path}/order_year={months[0][0]}/order_month={months[0][1]}")
        raise Stopped

    def stop_early(spark, path, months, copy):
        copy_rows(spark, path, months[:1], copy)
        os.remove(copy + "/_SUCCESS")
        raise Stopped

    monkeypatch.setattr(compaction, "_publish", stop)
    if moment == "while copying":
        monkeypatch.setattr(compaction, "_copy", stop_early)
    with pytest.raises(Stopped):
        compaction.compact_months(spark, table)
    monkeypatch.undo()
    if not moment.startswith("between"):
        assert rows_of(spark, table) == rows
    later = spark.createDataFrame([("ORD-late", *[None] * 11, 2024, 1)], FACT_ORDERS)  # a load between the two runs
    facts.write_partitioned_facts(later, table)
    compaction.compact_months(spark, table)
    assert spark.read.parquet(table).where("order_id = 'ORD-late'").count() == 1
    assert len(rows_of(spark, table)) == len(rows) + 1
    assert [r for r in rows_of(spark, table) if "ORD-late" not in r] == rows


def test_tables_registered_by_name_follow(spark, table):
    facts.register_fact_tables(spark, {"compacted_orders": (table, FACT_ORDERS)})
    count = spark.table("compacted_orders").count()
    compaction.compact_months(spark, table)
    assert spark.table("compacted_orders").count() == count
