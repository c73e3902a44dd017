"""Reports against their DuckDB statements on the smallest tables and the odd ones."""

import pytest

from orderlens.operators import duckdb_statements as sql
from orderlens.plans import reports
from tests.compare import rows_match
from tests.conftest import data_dir, duck_views

CASES = {
    "clean_customers": (reports.clean_customers, sql.CLEAN_CUSTOMERS_SQL, False),
    "clean_orders": (reports.clean_orders, sql.CLEAN_ORDERS_SQL, False),
    "rejected_orders": (reports.rejected_orders, sql.REJECTED_ORDERS_SQL, False),
    "rejected_customers": (reports.rejected_customers, sql.REJECTED_CUSTOMERS_SQL, False),
    "rejected_products": (reports.rejected_products, sql.REJECTED_PRODUCTS_SQL, False),
    "duplicate_report": (reports.duplicate_report, sql.DUPLICATE_REPORT_SQL, False),
    "orphan_orders": (reports.orphan_orders, sql.ORPHAN_ORDERS_SQL, False),
    "star_fact": (reports.star_fact, sql.STAR_FACT_SQL, False),
    "revenue_by_category": (reports.revenue_by_category, sql.REVENUE_BY_CATEGORY_SQL, True),
    "revenue_by_state": (reports.revenue_by_state, sql.REVENUE_BY_STATE_SQL, True),
    "monthly_growth": (reports.monthly_growth, sql.MONTHLY_GROWTH_SQL, True),
    "daily_sales": (reports.daily_sales, sql.DAILY_SALES_SQL, True),
    "customer_spend": (reports.customer_spend, sql.CUSTOMER_SPEND_SQL, False),
    "customer_lifetime_summary": (reports.customer_lifetime_summary, sql.CUSTOMER_LIFETIME_SUMMARY_SQL, True),
    "weekly_revenue": (reports.weekly_revenue, sql.WEEKLY_REVENUE_SQL, True),
    "discount_level_summary": (reports.discount_level_summary, sql.DISCOUNT_LEVEL_SUMMARY_SQL, True),
    "top_customers_per_state": (reports.top_customers_per_state, sql.TOP_CUSTOMERS_PER_STATE_SQL, True),
    "calendar_mom_growth": (reports.calendar_mom_growth, sql.CALENDAR_MOM_GROWTH_SQL, True),
    "period_comparison": (reports.period_comparison, sql.PERIOD_COMPARISON_SQL, True),
    "category_share": (reports.category_share, sql.CATEGORY_SHARE_SQL, True),
    "trailing_months": (reports.trailing_months, sql.TRAILING_MONTHS_SQL, True),
    "products_never_sold": (reports.products_never_sold, sql.PRODUCTS_NEVER_SOLD_SQL, True),
    "summary_statistics": (reports.summary_statistics, sql.SUMMARY_STATISTICS_SQL, False),
    "category_revenue_shared": (reports.category_revenue_shared, sql.CATEGORY_REVENUE_SHARED_SQL, True),
    "order_batch_audit": (reports.order_batch_audit, sql.ORDER_BATCH_AUDIT_SQL, True),
    "hot_key_report": (reports.hot_key_report, sql.HOT_KEY_REPORT_SQL, True),
    "cleaning_audit": (reports.cleaning_audit, sql.CLEANING_AUDIT_SQL, False),
    "monthly_category_revenue": (reports.monthly_category_revenue, sql.MONTHLY_CATEGORY_REVENUE_SQL, True),
    "monthly_state_revenue": (reports.monthly_state_revenue, sql.MONTHLY_STATE_REVENUE_SQL, True),
    "state_category_revenue": (reports.state_category_revenue, sql.STATE_CATEGORY_REVENUE_SQL, False),
    "registration_cohort_revenue": (reports.registration_cohort_revenue, sql.REGISTRATION_COHORT_REVENUE_SQL, False),
    "top_products_per_category": (reports.top_products_per_category, sql.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    "revenue_by_weekday": (reports.revenue_by_weekday, sql.REVENUE_BY_WEEKDAY_SQL, True),
    "top_products_detail": (reports.top_products_detail, sql.TOP_PRODUCTS_DETAIL_SQL, True),
    "top_customers": (reports.top_customers, sql.TOP_CUSTOMERS_SQL, True),
    "top_products": (reports.top_products, sql.TOP_PRODUCTS_SQL, True),
    "slicer_cube": (reports.slicer_cube, sql.SLICER_CUBE_SQL, False),
    "customer_rfm_scores": (reports.customer_rfm_scores, sql.CUSTOMER_RFM_SCORES_SQL, False),
    "customer_retention": (reports.customer_retention, sql.CUSTOMER_RETENTION_SQL, True),
    "data_quality_checks": (reports.data_quality_checks, sql.DATA_QUALITY_CHECKS_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, scale, name):
    report, statement, ordered = CASES[name]
    directory = data_dir(scale)
    got = [tuple(r) for r in report(spark, directory).collect()]
    want = duck_views(directory).sql(statement).fetchall()
    ok, msg = rows_match(got, want, ordered=ordered)
    assert ok, msg
