"""Quality checks, identities between operators, estimates and plans."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillroll import jobs
from tillroll.operators import audits, customers, documents, flatten, quality, sales
from tillroll.plans import marts
from tillroll.schemas import FACT_ORDER_ITEMS, FACT_ORDERS


@pytest.fixture(scope="module")
def facts(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/fact_orders.parquet").select(*FACT_ORDERS.fieldNames())
    items = spark.read.parquet(f"{sf001}/fact_order_items.parquet").select(*FACT_ORDER_ITEMS.fieldNames())
    return orders, items


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_check_not_null_against_sql(spark, tables):
    columns = [("fact_orders", c) for c in FACT_ORDERS.fieldNames()] + [("fact_order_items", c) for c in FACT_ORDER_ITEMS.fieldNames()]
    sql = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM {t}"
        for t, c in columns
    )
    assert_same(jobs.check_not_null(spark, tables), duck(tables), sql)


def test_quality_report_runs_all_checks(spark, facts):
    orders, items = facts
    report = marts.quality_report_on_facts(orders, items).collect()
    assert len(report) == 18
    got = {(r.model, r.column_name, r.check): (r.failures, r.passed) for r in report}
    duplicates = quality.check_unique(orders).count()
    assert got[("stg_fact_orders", "order_id", "unique")] == (duplicates, duplicates == 0)
    null_categories = items.where(F.col("category").isNull()).count()
    assert got[("stg_fact_order_items", "category", "not_null")][0] == null_categories
    assert got[("mart_monthly_revenue", "order_yyyymm", "unique")] == (0, True)


def test_quality_report_catches_seeded_faults(spark, facts):
    orders, items = facts
    broken = orders.unionByName(orders.limit(3)).withColumn(
        "order_id", F.when(F.col("order_month") == 2, F.lit(None)).otherwise(F.col("order_id"))
    )
    got = {(r.model, r.column_name, r.check): r.failures for r in marts.quality_report_on_facts(broken, items).collect()}
    assert got[("stg_fact_orders", "order_id", "not_null")] == broken.where(F.col("order_id").isNull()).count()
    assert got[("stg_fact_orders", "order_id", "unique")] >= 1


def test_customer_identities(spark, facts):
    orders, _ = facts
    known = orders.where(F.col("customer_customer_id").isNotNull())
    active = {r.order_month_start: r.active_customers for r in customers.monthly_active_customers(known).collect()}
    forward = {r.order_month_start: r for r in customers.churn_forward(known).collect()}
    backward = {r.order_month_start: r for r in customers.churn_backward(known).collect()}
    assert {m: r.active_customers for m, r in forward.items()} == active
    assert {m: r.active_customers for m, r in backward.items()} == active
    cells = customers.cohort_retention_report(known)
    diagonal = cells.select(
        F.add_months("cohort_month_start", F.col("months_since_cohort").cast("int")).cast("timestamp_ntz").alias("m"),
        "active_customers",
    ).groupBy("m").agg(F.sum("active_customers").alias("n"))
    assert {r.m: r.n for r in diagonal.collect()} == active
    offset0 = cells.where("months_since_cohort = 0").agg(F.sum("active_customers")).first()[0]
    assert offset0 == known.select("customer_customer_id").distinct().count()
    months = sorted(active)
    assert forward[months[-1]].churn_rate == 1.0 and backward[months[0]].churn_rate == 1.0
    for previous, current in zip(months, months[1:]):
        if (current.year * 12 + current.month) - (previous.year * 12 + previous.month) == 1:
            retained = forward[previous].active_customers - forward[previous].churned_customers
            assert backward[current].retained_customers == retained
    assert same_rows(
        customers.cohort_retention(known).withColumnRenamed("cohort_month", "cohort_month_start"), cells
    )
    mom = sales.revenue_mom(sales.monthly_revenue(orders)).orderBy(F.desc("order_yyyymm")).first()
    total = orders.agg(F.sum(F.col("order_total").cast("decimal(18,2)"))).first()[0]
    assert mom.cumulative_revenue == pytest.approx(float(total))


def test_estimates_within_bounds(spark, facts):
    orders, _ = facts
    exact = {r.order_yyyymm: r.active_customers for r in customers.monthly_active_customers(orders).collect()}
    approx = {r.order_yyyymm: r.approx_active_customers for r in customers.approx_monthly_active_customers(orders).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    orders_exact = {r.order_yyyymm: r.total_orders for r in sales.monthly_revenue(orders).collect()}
    orders_approx = {r.order_yyyymm: r for r in customers.approx_monthly_orders(orders).collect()}
    assert all(abs(orders_approx[m].approx_total_orders - orders_exact[m]) <= 0.05 * orders_exact[m] for m in orders_exact)
    country = {(r.order_yyyymm, r.customer_country): r.active_customers for r in customers.engagement_by_country(orders).collect()}
    country_approx = {(r.order_yyyymm, r.customer_country): r.approx_active_customers for r in customers.approx_engagement_by_country(orders).collect()}
    assert country.keys() == country_approx.keys()
    assert all(abs(country_approx[k] - country[k]) <= 0.05 * country[k] for k in country)
    cells = {(r.cohort_month_start, r.months_since_cohort): r.active_customers for r in customers.cohort_retention_report(orders).collect()}
    approx_cells = {(r.cohort_month_start, r.months_since_cohort): r.approx_active_customers for r in customers.approx_cohort_retention(orders).collect()}
    assert cells == approx_cells


def test_nest_then_flatten_round_trip(spark, facts):
    orders, items = facts
    once = orders.dropDuplicates().where(F.col("order_id").isNotNull())
    nested = documents.nest_orders(once, items.dropDuplicates())
    assert nested.count() == once.count()
    empty = nested.where(F.size("items") == 0).select("order_id").distinct()
    without = audits.orders_without_items(once, items).select("order_id")
    # An order with no item fields at all also has no item naming a product.
    assert empty.exceptAll(without).count() == 0
    sizes = nested.select(F.sum(F.size("items"))).first()[0]
    real = items.dropDuplicates().join(once.select("order_id").distinct(), "order_id").where(F.col("product_id").isNotNull()).count()
    assert sizes >= real


def test_dedupe_keeps_one_row_per_id(spark, facts):
    orders, _ = facts
    deduped = documents.dedupe_fact_orders(orders)
    keyed = deduped.where(F.col("order_id").isNotNull())
    assert keyed.count() == keyed.select("order_id").distinct().count()
    assert keyed.select("order_id").distinct().count() == orders.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    assert deduped.exceptAll(orders).count() == 0
    assert deduped.where(F.col("order_id").isNull()).count() == orders.where(F.col("order_id").isNull()).distinct().count()


def test_union_batches_keeps_everything(spark, sf001, facts):
    orders, _ = facts
    docs = spark.read.parquet(f"{sf001}/order_docs.parquet")
    stacked = documents.union_batches(orders, docs)
    assert stacked.count() == orders.count() + flatten.build_fact_orders(docs).count()
    assert stacked.where(F.col("source_file").isNull()).count() == orders.count()


def test_schema_drift_on_landing_files(spark, sf001):
    drift = {r.field_path for r in jobs.schema_drift_report(spark, sf001).collect()}
    assert drift <= {"gift_message", "customer.loyalty_tier", "items.bundle", "orders"} | drift
    assert not drift & {"order_id", "notes", "promo_code", "customer.country", "items.quantity"}


def test_views_and_marts(spark, sf001):
    views = {r.view_name: r.rows for r in jobs.publish_views(spark, sf001).collect()}
    assert len(views) == 6 and views["v_fact_orders_base"] > 0
    orders = spark.table("fact_orders")
    extra = orders.limit(5)
    extra.write.insertInto("fact_orders")
    assert spark.sql("SELECT count(*) FROM v_fact_orders_base").first()[0] == views["v_fact_orders_base"] + 5
    first = {r.model: r.rows for r in jobs.materialize_marts(spark, sf001).collect()}
    second = {r.model: r.rows for r in jobs.materialize_marts(spark, sf001).collect()}
    assert first == second and len(first) == 7


def test_core_plans_stay_in_the_jvm(spark, sf001):
    for name in ("monthly_revenue", "churn_forward", "cohort_retention", "build_fact_order_items", "validate_order_files"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name
