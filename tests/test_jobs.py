"""End-to-end jobs over the sample tables."""

from pyspark.sql import functions as F

from tillroll import jobs


def test_replace_month_partitions_job(spark, sf001):
    final = jobs.replace_month_partitions(spark, sf001)
    batch_months = {(r.order_year, r.order_month) for r in jobs.list_partitions(spark, sf001).collect()}
    kept = spark.read.parquet(f"{sf001}/fact_orders.parquet").where(
        ~F.struct("order_year", "order_month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in batch_months])
    )
    assert final.count() == kept.count() + jobs.build_fact_orders(spark, sf001).count()


def test_views_match_their_reports(spark, sf001):
    jobs.publish_views(spark, sf001)
    orders = spark.table("fact_orders")
    assert spark.table("v_monthly_churn").exceptAll(jobs.churn_forward(spark, sf001)).count() == 0
    assert spark.sql("SELECT * FROM v_monthly_revenue").count() == orders.select("order_year", "order_month").distinct().count()
