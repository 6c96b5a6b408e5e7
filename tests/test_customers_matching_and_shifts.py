"""Churn estimates, repeat purchases, mistyped references and value shifts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillroll.operators import churn_risk, customers, shifts
from tillroll.schemas import FACT_ORDERS


def orders(spark, rows):
    """Order rows from (customer, year, month)."""
    frame = spark.createDataFrame(rows, "customer_customer_id string, order_year int, order_month int")
    return frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_ORDERS.fields])


def test_churn_estimates_beat_the_true_share_and_ignore_later_rows(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/fact_orders.parquet")
    rows = churn_risk.predict_customer_churn(facts).collect()
    last = max(r.order_yyyymm for r in rows)
    checked = {r.customer_customer_id: r for r in rows if r.order_yyyymm < last}
    left = np.array([r.churned for r in checked.values()])
    chance = np.array([r.churn_probability for r in checked.values()])
    assert ((chance - left) ** 2).mean() < left.mean() * (1 - left.mean())
    assert all(r.churned is None and 0 < r.churn_probability < 1 for r in rows if r.order_yyyymm == last)
    in_last = F.col("order_year") * 100 + F.col("order_month") == last
    changed = facts.where(~in_last | (F.crc32(F.coalesce("customer_customer_id", F.lit(""))) % 3 == 0))
    again = {r.customer_customer_id: r for r in churn_risk.predict_customer_churn(changed).collect() if r.order_yyyymm < last}
    assert {c: r.churn_probability for c, r in again.items()} == {c: r.churn_probability for c, r in checked.items()}
    assert sum(r.churned for r in again.values()) > left.sum()


def test_churn_of_small_histories(spark):
    assert churn_risk.predict_customer_churn(orders(spark, [])).count() == 0
    found = {(r.customer_customer_id, r.order_yyyymm): r.churned for r in churn_risk.predict_customer_churn(
        orders(spark, [("a", 2024, 12), ("a", 2024, 12), ("b", 2024, 12), ("b", 2025, 1), (None, 2025, 1), ("c", 2020, 1)])).collect()}
    assert found == {("a", 202412): 1, ("b", 202412): 0, ("b", 202501): None}


def test_repeat_purchases_by_hand(spark):
    # "a" returns after 1 month, "b" after 2, "c" is only watched for 1 month, "d" for none.
    rows = [("a", 2024, 11), ("a", 2024, 12), ("a", 2025, 1), ("b", 2024, 11), ("b", 2025, 1), ("c", 2024, 12), ("d", 2025, 1), ("d", 2025, 1), (None, 2025, 1)]
    found = [tuple(r) for r in customers.repeat_purchase_curve(orders(spark, rows)).collect()]
    assert found == [(1, 3, 1, pytest.approx(1 / 3)), (2, 1, 1, 1.0)]


def test_repeat_purchases_match_sql(spark, tables):
    assert_same(customers.repeat_purchase_curve(spark.read.parquet(f"{tables}/fact_orders.parquet")), duck(tables), customers.REPEAT_PURCHASE_CURVE_SQL)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def largest_gap(a, b):
    at = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def test_shifts_equal_the_exact_distance(spark, tables):
    facts, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("fact_orders", "fact_order_items"))
    values = {}
    for table, columns in ((facts, shifts.WATCHED_ORDERS), (items, shifts.WATCHED_ITEMS)):
        for r in table.select("order_year", "order_month", *columns).collect():
            for c in columns:
                if r[c] is not None and r[c] == r[c]:
                    values.setdefault((c, r.order_year * 100 + r.order_month), []).append(r[c])
    rows = shifts.monitor_value_shifts(facts, items).collect()
    assert {(r.column_name, r.order_yyyymm): r.filled_rows for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        earlier = [m for c, m in values if c == r.column_name and m < r.order_yyyymm]
        assert r.previous_yyyymm == (max(earlier) if earlier else None)
        if earlier:
            assert abs(r.distance - largest_gap(np.array(values[r.column_name, r.order_yyyymm]), np.array(values[r.column_name, max(earlier)]))) <= 0.01
        else:
            assert r.distance is None and r.shifted is None


def test_a_price_error_is_reported_and_normal_months_are_not(spark):
    rows = spark.range(60_000).select(F.lit(2025).alias("order_year"), (F.col("id") % 6 + 1).cast("int").alias("order_month"), F.rand(3).alias("v"))
    wrong = rows.select("order_year", "order_month", F.when(F.col("order_month") == 4, F.col("v") * 0.8).otherwise(F.col("v")).alias("v"))
    found = {r.order_yyyymm: r.shifted for r in shifts.compare_months(shifts.month_sketches(wrong, ("v",))).collect()}
    assert found == {202501: None, 202502: False, 202503: False, 202504: True, 202505: True, 202506: False}
