"""Month-partitioned fact folders: ``<root>/order_year=Y/order_month=M/*.parquet``.

Partition values live only in folder names.  Writes rebalance rows by the
partition columns, and adaptive execution splits a hot month into several
files and merges small months, so neither one huge task nor thousands of
tiny files come out of a write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint
from pyspark.sql.types import StructType

from tillroll.functions.calendar import yyyymm
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS, PARTITION_COLUMNS

MONTH = list(PARTITION_COLUMNS)
# Tables registered in this process by folder; a write to the folder refreshes them.
_registered: dict[str, set[str]] = {}


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per (order_year, order_month), computed now and kept in the
    checkpoint folder so that later writes to the same folders cannot change it."""
    counts = df.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        "rows",
    )
    return reliable_checkpoint(counts)


def _store(df: DataFrame, path: str, mode: str, replaces: str = "dynamic", by_month: bool = False) -> None:
    """``by_month`` says that the rows come from files of one month each, so they need not be moved."""
    rows = df.withColumn("order_year", F.col("order_year").cast("int")).withColumn("order_month", F.col("order_month").cast("int"))
    (
        (rows if by_month else rows.hint("rebalance", *MONTH))
        .write.mode(mode)
        .option("partitionOverwriteMode", replaces)
        .partitionBy(*MONTH)
        .parquet(path)
    )


def _refresh_registered(spark: SparkSession, path: str) -> None:
    names = _registered.get(path.rstrip("/"), ())
    refresh_fact_tables(spark, [name for name in names if spark.catalog.tableExists(name)])


def _write(df: DataFrame, path: str, mode: str, by_month: bool = False) -> None:
    _store(df, path, mode, by_month=by_month)
    _refresh_registered(df.sparkSession, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _move_files(spark: SparkSession, staged: str, path: str) -> None:
    """Moves the data files under ``staged`` to the same months under ``path``."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source = new_path(staged)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(source).toString()
    listing, found = fs.listFiles(source, True), []
    while listing.hasNext():
        found.append(listing.next().getPath())
    for file in found:
        if file.getName().startswith("part-"):
            target = new_path(path.rstrip("/") + file.toString()[len(root):])
            fs.mkdirs(target.getParent())
            if not fs.rename(file, target):
                raise OSError(f"could not move {file.toString()} to {target.toString()}")


def append_once(df: DataFrame, path: str, staged: str) -> None:
    """Appends ``df`` under ``path`` by month, once for each ``staged`` folder.

    Rows are first written to ``staged``, which must lie on the same file system,
    then their files move into the months.  A repeated call with the same folder
    goes on where the first one stopped: files that moved are not written again."""
    spark = df.sparkSession
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        _store(df, staged, "overwrite", replaces="static")
    _move_files(spark, staged, path)
    _refresh_registered(spark, path)


def write_partitioned_facts(df: DataFrame, path: str) -> DataFrame:
    """Appends ``df`` under ``path`` by month; existing files stay.

    Returns the rows each month received.  An empty input writes nothing."""
    counts = partition_counts(df)
    if not counts.isEmpty():
        _write(df, path, "append")
    return counts.orderBy(*MONTH)


def replace_months(df: DataFrame, path: str) -> DataFrame:
    """Replaces exactly the months present in ``df``; other month folders
    are left untouched (dynamic partition overwrite)."""
    counts = partition_counts(df)
    if not counts.isEmpty():
        _write(df, path, "overwrite")
    return counts.orderBy(*MONTH)


def read_facts(
    spark: SparkSession,
    path: str,
    schema: StructType = FACT_ORDERS,
    first: tuple[int, int] | None = None,
    last: tuple[int, int] | None = None,
) -> DataFrame:
    """Reads a fact folder under an explicit schema, with year and month
    from the folder names (``order_month=1`` or ``order_month=01``).

    ``first`` and ``last`` bound the months read, inclusive; the bound is a
    filter on partition columns only, so the scan skips other folders."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    key = yyyymm("order_year", "order_month")
    if first is not None:
        df = df.where(key >= first[0] * 100 + first[1])
    if last is not None:
        df = df.where(key <= last[0] * 100 + last[1])
    return df


def read_fact_orders(spark: SparkSession, path: str, **months) -> DataFrame:
    return read_facts(spark, path, FACT_ORDERS, **months)


def read_fact_order_items(spark: SparkSession, path: str, **months) -> DataFrame:
    return read_facts(spark, path, FACT_ORDER_ITEMS, **months)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType, partition_by=()) -> None:
    """Registers the Parquet folder ``path`` as table ``name`` with a known
    schema, replacing an earlier registration of that name (files stay).

    A managed table of that name is an error, as dropping it would delete its files."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; choose another name")
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE `{name}` ({_ddl(schema)}) USING parquet{partitioned} LOCATION '{path}'")


def register_fact_tables(spark: SparkSession, locations: Mapping[str, tuple[str, StructType]]) -> None:
    """Registers each folder as a partitioned Parquet table under its name
    and loads the partitions present now."""
    for name, (path, schema) in locations.items():
        register_table(spark, name, path, schema, MONTH)
        spark.catalog.recoverPartitions(name)
        _registered.setdefault(path.rstrip("/"), set()).add(name)


def refresh_fact_tables(spark: SparkSession, names) -> None:
    """Picks up month folders added since registration."""
    for name in names:
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)


def table_partition_rows(spark: SparkSession, names) -> DataFrame:
    """Rows per partition of each named table, read through the name."""
    parts = [
        spark.table(name).groupBy(*MONTH).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("order_year").cast("int").alias("order_year"),
            F.col("order_month").cast("int").alias("order_month"),
            "rows",
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("table_name", *MONTH)


_ORDER_COLUMNS = ", ".join(FACT_ORDERS.fieldNames())

WRITE_PARTITIONED_FACTS_SQL = """
SELECT order_year::INTEGER AS order_year, order_month::INTEGER AS order_month, count(*) AS rows
FROM fact_orders GROUP BY ALL
"""

READ_FACTS_SQL = """
SELECT order_id, order_timestamp, sales_channel, order_total, currency, order_date, customer_customer_id, customer_country, customer_segment, payment_method, payment_status, order_year, order_month, promo_code FROM fact_orders WHERE order_year * 100 + order_month BETWEEN 202411 AND 202502
"""


def _replace_month_partitions_sql() -> str:
    from tillroll.operators.flatten import BUILD_FACT_ORDERS_SQL, LIST_PARTITIONS_SQL

    return f"""
WITH batch AS ({BUILD_FACT_ORDERS_SQL}), months AS ({LIST_PARTITIONS_SQL})
SELECT {_ORDER_COLUMNS} FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM months m WHERE m.order_year = f.order_year AND m.order_month = f.order_month)
UNION ALL
SELECT {_ORDER_COLUMNS} FROM batch
"""


REPLACE_MONTH_PARTITIONS_SQL = _replace_month_partitions_sql()
