"""The seven-order history: every report and mart checked value by value."""

import datetime as dt

import pytest

from tests.fixtures import SEVEN_ORDERS, docs_frame
from tillroll.operators import customers, flatten, quality, sales


@pytest.fixture(scope="module")
def facts(spark):
    docs = docs_frame(spark, SEVEN_ORDERS)
    orders = flatten.build_fact_orders(docs).cache()
    items = flatten.build_fact_order_items(docs).cache()
    return orders, items


def by_month(rows, key="order_yyyymm"):
    return {r[key]: r for r in rows}


def test_fact_shapes(facts):
    orders, items = facts
    assert orders.count() == 7
    assert items.count() == 9
    assert {(r.order_year, r.order_month) for r in orders.collect()} == {(2024, 11), (2024, 12), (2025, 1), (2025, 3)}


def test_revenue_reports(facts):
    orders, _ = facts
    report = by_month(sales.monthly_revenue_report(orders).collect())
    assert [report[m].orders for m in (202411, 202412, 202501, 202503)] == [2, 1, 3, 1]
    assert [report[m].raw_revenue for m in (202411, 202412, 202501, 202503)] == [190, 0, 280, 80]
    assert [report[m].avg_order_value for m in (202411, 202412, 202501, 202503)] == [95, 0, 93.33, 80]
    assert report[202411].revenue_millions == "0.00M"
    mom = by_month(sales.revenue_mom(sales.monthly_revenue(orders)).collect())
    assert [mom[m].revenue_change_mom for m in (202411, 202412, 202501, 202503)] == [None, -190, 280, -200]
    assert mom[202411].revenue_growth_rate is None
    assert mom[202412].revenue_growth_rate == -1.0
    assert mom[202501].revenue_growth_rate is None
    assert mom[202503].revenue_growth_rate == pytest.approx(-0.7142857142857143)
    assert [mom[m].cumulative_revenue for m in (202411, 202412, 202501, 202503)] == [190, 190, 470, 550]
    text = by_month(sales.revenue_mom_report(orders).collect())
    assert text[202411].revenue_change == "" and text[202412].revenue_change == "-190"
    assert text[202503].running_revenue == "550"


def test_customer_measures(facts):
    orders, _ = facts
    months = (202411, 202412, 202501, 202503)
    active = by_month(customers.monthly_active_customers(orders).collect())
    assert [active[m].active_customers for m in months] == [2, 1, 2, 1]

    def month_key(r):
        return r.order_month_start.year * 100 + r.order_month_start.month

    forward = {month_key(r): r for r in customers.churn_forward(orders).collect()}
    assert [forward[m].churned_customers for m in months] == [1, 0, 2, 1]
    assert forward[202503].churn_rate == 1.0
    backward = {month_key(r): r for r in customers.churn_backward(orders).collect()}
    assert [backward[m].retained_customers for m in months] == [0, 1, 1, 0]
    assert [backward[m].churned_customers for m in months] == [2, 0, 1, 1]
    assert backward[202411].churn_rate == 1.0


def test_cohorts(facts):
    orders, _ = facts
    cells = {(r.cohort_month_start, r.months_since_cohort): r.active_customers for r in customers.cohort_retention_report(orders).collect()}
    nov, jan = dt.datetime(2024, 11, 1), dt.datetime(2025, 1, 1)
    assert cells == {(nov, 0): 2, (nov, 1): 1, (nov, 2): 1, (nov, 4): 1, (jan, 0): 1}
    rates = {(r.cohort_month_start, r.months_since_cohort): r.retention_rate for r in customers.cohort_retention_rates(orders).collect()}
    assert rates[(nov, 1)] == 0.5 and rates[(jan, 0)] == 1.0
    horizon = customers.cohort_retention_horizon(orders, horizon=2).collect()
    assert {r.months_since_cohort for r in horizon} == {0, 1, 2}


def test_top_categories_break_ties_by_name(facts):
    _, items = facts
    november = [(r.category, r.revenue) for r in sales.top_categories_monthly(items).collect() if (r.order_year, r.order_month) == (2024, 11)]
    assert november == [("electronics", 100.0), ("furniture", 50.0), ("accessories", 20.0)]


def test_loading_twice(spark, facts):
    orders, _ = facts
    twice = orders.unionByName(orders)
    report = by_month(sales.monthly_revenue_report(twice).collect())
    assert report[202501].orders == 6 and report[202501].raw_revenue == 560
    mart = by_month(sales.monthly_revenue(twice).collect())
    assert mart[202501].total_orders == 3 and mart[202501].avg_order_value == pytest.approx(280 / 3)
    active = by_month(customers.monthly_active_customers(twice).collect())
    assert active[202501].active_customers == 2
    assert quality.check_unique(twice).count() == 7
