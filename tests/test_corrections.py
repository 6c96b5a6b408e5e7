"""Merging corrected orders into stored facts, also after interruptions.  All orders are made up for the test."""

import glob

import pytest
from pyspark.sql import functions as F

from tillroll.plans import corrections
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS
from tillroll.sources import facts

DOC = ("order_id string, order_timestamp string, order_total string, currency string, sales_channel string, "
       "customer struct<customer_id string, country string, segment string>, payment struct<method string, status string>, "
       "items array<struct<product_id string, category string, quantity string, unit_price string>>, promo_code string, source_file string")


def doc(order_id, day, total, items=1, file="a.json"):
    return (order_id, f"{day}T10:00:00Z", total, "EUR", "web", ("c", "DE", None), ("card", "paid"), [("p", "toys", "1", total)] * items, None, file)


FIRST = [doc("a", "2024-01-05", "10"), doc("b", "2024-01-06", "20", 2), doc("c", "2024-02-01", "30"), doc("d", "2024-03-01", "40"), doc("e", "2024-04-01", "50")]
# Order a is corrected twice, c moves to another month and leaves its own empty, e is sent again unchanged.
SECOND = [doc("a", "2024-01-05", "11", file="a.json"), doc("a", "2024-01-05", "12", 3, file="b.json"), doc("c", "2024-03-02", "30"),
          doc("e", "2024-04-01", "50", file="b.json"), doc("f", "2024-05-01", "60"), doc(None, "2024-01-01", "70"), doc("g", "never", "80")]
MERGED = {("a", 1, 12.0), ("b", 1, 20.0), ("c", 3, 30.0), ("d", 3, 40.0), ("e", 4, 50.0), ("f", 5, 60.0)}


class Tables:
    def __init__(self, spark, root):
        self.spark, self.root, self.paths = spark, root, (f"{root}/orders", f"{root}/items")

    def merge(self, docs, batch):
        corrections.merge_order_corrections(self.spark, self.spark.createDataFrame(docs, DOC), *self.paths, f"{self.root}/set_aside", batch)

    def orders(self):
        rows = facts.read_facts(self.spark, self.paths[0], FACT_ORDERS).collect()
        return sorted(((r.order_id, r.order_month, r.order_total) for r in rows), key=str)

    def items(self):
        return sorted((r.order_id, r.order_month) for r in facts.read_facts(self.spark, self.paths[1], FACT_ORDER_ITEMS).collect())

    def files(self, month="*"):
        return sorted(glob.glob(f"{self.root}/*/order_year=*/order_month={month}/*.parquet"))


@pytest.fixture
def tables(spark, tmp_path):
    made = Tables(spark, str(tmp_path))
    made.merge(FIRST, "first")
    return made


def check_merged(tables):
    assert tables.orders() == sorted(MERGED)
    assert tables.items() == sorted([("a", 1)] * 3 + [("b", 1)] * 2 + [("c", 3), ("d", 3), ("e", 4), ("f", 5)])
    aside = tables.spark.read.parquet(f"{tables.root}/set_aside").collect()
    assert [(r.order_total, r.batch) for r in aside] == [("70", "second")]


def test_corrected_orders_replace_their_older_rows(tables):
    april = tables.files(4)
    tables.merge(SECOND, "second")
    check_merged(tables)
    assert tables.files(4) == april
    files = tables.files()
    tables.merge(SECOND, "second")
    check_merged(tables)
    assert tables.files() == files
    months = corrections.stored_month_totals(facts.read_facts(tables.spark, tables.paths[0], FACT_ORDERS),
                                             facts.read_facts(tables.spark, tables.paths[1], FACT_ORDER_ITEMS)).collect()
    assert {(r.order_month, r.order_rows, r.item_rows, r.revenue) for r in months} == {(1, 2, 5, 32.0), (3, 2, 2, 70.0), (4, 1, 1, 50.0), (5, 1, 1, 60.0)}


def test_rows_without_id_and_repeated_rows_stay(tables):
    stored = facts.read_facts(tables.spark, tables.paths[0], FACT_ORDERS)
    more = stored.where("order_id = 'b'").withColumn("order_id", F.lit(None).cast("string"))
    facts.write_partitioned_facts(more.union(more), tables.paths[0])
    tables.merge(SECOND, "second")
    assert sorted(map(str, tables.orders())) == sorted(map(str, [*MERGED, (None, 1, 20.0), (None, 1, 20.0)]))


@pytest.mark.parametrize("moment", ["before any month", "between the tables", "after both tables"])
def test_a_stopped_merge_is_repeated_without_loss(tables, monkeypatch, moment):
    publish = corrections._publish

    def stop(spark, name, path, copy):
        if moment == "before any month":
            raise InterruptedError
        publish(spark, name, path, copy)
        if moment == "between the tables" or name == "items":
            raise InterruptedError

    monkeypatch.setattr(corrections, "_publish", stop)
    with pytest.raises(InterruptedError):
        tables.merge(SECOND, "second")
    monkeypatch.setattr(corrections, "_publish", publish)
    tables.merge(SECOND, "second")
    check_merged(tables)


def test_rows_are_rearranged_by_month_once_a_merge(spark, tmp_path, monkeypatch):
    tables, hints = Tables(spark, str(tmp_path)), []
    kind = type(spark.range(1))
    hint = kind.hint
    monkeypatch.setattr(kind, "hint", lambda rows, name, *args: hints.append(name) or hint(rows, name, *args))
    tables.merge(FIRST, "first")
    assert hints.count("rebalance") == 2  # orders and items
    assert len(tables.orders()) == len(FIRST)
