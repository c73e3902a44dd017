import pytest
from pyspark.sql import functions as F

from orderlens.plans import reports
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_five_percent(spark, scale):
    d = data_dir(scale)
    approx = {r.state: r for r in reports.approx_unique_customers_by_state(spark, d).collect()}
    exact = {r.state: r for r in reports.revenue_by_state(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.total_revenue, a.order_count) == (e.total_revenue, e.order_count)
        assert abs(a.approx_unique_customers - e.unique_customers) <= 0.05 * e.unique_customers
    months = {r.year_month: r for r in reports.approx_monthly_unique_customers(spark, d).collect()}
    fact = reports.fact(spark, d)
    for r in fact.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c")).collect():
        assert months[r.year_month].order_count == r.n
        assert abs(months[r.year_month].approx_customers - r.c) <= 0.05 * r.c
