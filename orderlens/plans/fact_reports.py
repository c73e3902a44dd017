"""Reports over any order fact: of the raw tables, of raw CSV exports, or of a finished run."""

from __future__ import annotations

from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import customers as customer_reports
from orderlens.operators import dashboard, enrich, kpis
from orderlens.plans import pipeline, stages
from orderlens.plans.workspace import frees_shuffles
from orderlens.sources import sinks

#: What the five dashboard pages and the star schema read.
DASHBOARD_REPORTS = (
    dashboard.headline_measures, dashboard.period_comparison, dashboard.category_share, dashboard.top_states,
    dashboard.trailing_months, kpis.daily_sales, kpis.monthly_growth, dashboard.calendar_mom_growth,
    dashboard.revenue_by_weekday, dashboard.revenue_waterfall, kpis.top_customers, kpis.customer_spend,
    dashboard.inactivity_counts, dashboard.orders_per_customer_bins, kpis.revenue_by_state, kpis.top_products,
    dashboard.top_products_detail, kpis.category_units, dashboard.star_fact, dashboard.customer_dimension,
    dashboard.product_dimension, dashboard.date_dimension,
)
FACT_REPORTS = {report.__name__: report for report in (
    *DASHBOARD_REPORTS, kpis.total_revenue, kpis.monthly_revenue, kpis.revenue_by_category, kpis.average_order_value,
    kpis.customers_without_orders, kpis.products_never_sold, kpis.summary_statistics, kpis.monthly_category_revenue,
    kpis.monthly_state_revenue, kpis.state_category_revenue, kpis.customer_lifetime_summary, kpis.weekly_revenue,
    kpis.registration_cohort_revenue, kpis.discount_level_summary, kpis.top_customers_per_state,
    kpis.top_products_per_category, kpis.approx_unique_customers_by_state, kpis.approx_monthly_unique_customers,
    dashboard.sliced_measures, dashboard.slicer_cube, enrich.customer_order_timeline,
    customer_reports.customer_rfm_scores, customer_reports.customer_retention,
)}


def fact_report(name: str, customers: DataFrame, products: DataFrame, fact: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """The named report with its default parameters; ``sales`` is an optional cheaper plan of the fact, without customer columns."""
    report = FACT_REPORTS[name]
    tables = {"customers": customers, "products": products, "fact": fact, "sales": fact if sales is None else sales}
    return report(**{p: tables[p] for p in signature(report).parameters if p in tables})


def report_of_run(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """The named report over the tables a finished run wrote."""
    return fact_report(name, *pipeline.read_finished_run(spark, run_dir))


@frees_shuffles
def write_dashboard(spark: SparkSession, run_dir: str, out_dir: str) -> DataFrame:
    """Write every dashboard table from a finished run, replacing earlier ones, as
    Parquet under ``out_dir``; (dataset, row_count, revenue) of each read back."""
    written = pipeline.read_finished_run(spark, run_dir)

    def write(name: str) -> tuple:
        path = stages.path_of(out_dir, name)
        sinks.write_parquet(fact_report(name, *written), path)
        return name, *pipeline.rows_and_revenue(spark.read.parquet(path))

    rows = stages.run_concurrently([lambda n=report.__name__: write(n) for report in DASHBOARD_REPORTS])
    return spark.createDataFrame(rows, "dataset string, row_count bigint, revenue decimal(38,2)")
