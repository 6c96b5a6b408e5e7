"""Reports, marts and customer analytics against DuckDB SQL stating the same result."""

import pytest

from tests.oracle import assert_same, duck
from tillroll import jobs
from tillroll.operators import baskets, customers, loads, sales, staging

CASES = {
    "stage_orders": staging.STAGE_ORDERS_SQL,
    "orders_base": staging.ORDERS_BASE_SQL,
    "stage_order_items": staging.STAGE_ORDER_ITEMS_SQL,
    "monthly_revenue_report": sales.MONTHLY_REVENUE_REPORT_SQL,
    "monthly_revenue": sales.MONTHLY_REVENUE_SQL,
    "revenue_mom": sales.REVENUE_MOM_SQL,
    "revenue_mom_report": sales.REVENUE_MOM_REPORT_SQL,
    "category_sales_report": sales.CATEGORY_SALES_REPORT_SQL,
    "category_sales_monthly": sales.CATEGORY_SALES_MONTHLY_SQL,
    "top_categories_monthly": sales.TOP_CATEGORIES_MONTHLY_SQL,
    "product_sales_monthly": sales.PRODUCT_SALES_MONTHLY_SQL,
    "channel_payment_mix": sales.CHANNEL_PAYMENT_MIX_SQL,
    "customer_month_activity": customers.CUSTOMER_MONTH_ACTIVITY_SQL,
    "monthly_active_customers": customers.MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "engagement_by_country": customers.ENGAGEMENT_BY_COUNTRY_SQL,
    "cohort_retention_report": customers.COHORT_RETENTION_REPORT_SQL,
    "cohort_retention": customers.COHORT_RETENTION_SQL,
    "cohort_retention_horizon": customers.COHORT_RETENTION_HORIZON_SQL,
    "cohort_retention_rates": customers.COHORT_RETENTION_RATES_SQL,
    "churn_forward": customers.CHURN_FORWARD_SQL,
    "churn_backward": customers.CHURN_BACKWARD_SQL,
    "customer_lifetime_summary": customers.CUSTOMER_LIFETIME_SUMMARY_SQL,
    "customer_country_spread": customers.CUSTOMER_COUNTRY_SPREAD_SQL,
    "refund_rate_monthly": loads.REFUND_RATE_MONTHLY_SQL,
    "dedupe_fact_order_items": loads.DEDUPE_FACT_ORDER_ITEMS_SQL,
    "monthly_revenue_as_known": loads.MONTHLY_REVENUE_AS_KNOWN_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, duck(tables), CASES[name])
