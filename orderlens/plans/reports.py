"""One function per report: ``report(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw tables (``shop_customers``, ``shop_products``,
``shop_orders``, ``shop_order_batch`` as Parquet). Reports over the order fact
clean the raw tables and build the fact lazily in one plan, so Spark prunes
columns down to what each report reads. Reports that write (cleaning, runs,
exports) write into a fresh folder under ``spark.checkpoint.dir`` and return
what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import affinity, cleaning, customers, dashboard, enrich, forecast, kpis, merge, quality, standin
from orderlens.plans import comparison, delivery, fact_reports, merge_run, pipeline, stages, stream_run
from orderlens.plans.workspace import frees_shuffles, new_run_dir
from orderlens.sources import month_tables, readers, sinks
from orderlens.streaming import orders as stream_jobs

log = logging.getLogger("orderlens")


def raw_tables(spark: SparkSession, data_dir: str):
    return readers.read_raw_inputs(spark, data_dir)


def clean_tables(spark: SparkSession, data_dir: str):
    """(customers, products, orders) cleaned, lazily."""
    c, p, o = raw_tables(spark, data_dir)
    return cleaning.clean_customers(c), cleaning.clean_products(p), cleaning.clean_orders(o)


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact without window columns, which no aggregate report needs."""
    return enrich.order_fact(*clean_tables(spark, data_dir))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact for reports that read no customer column but the id."""
    _, products, orders = clean_tables(spark, data_dir)
    return enrich.sales_fact(products, orders)


# ---- cleaning and quality -----------------------------------------------------

def _clean_one(spark: SparkSession, data_dir: str, name: str, cleaner) -> DataFrame:
    raw = readers.read_raw(spark, data_dir, name)
    target = f"{new_run_dir(spark, 'clean')}/{name}_clean"
    sinks.write_parquet(cleaner(raw), target)
    out = spark.read.parquet(target)
    before, after = raw.count(), out.count()
    log.info("cleaned %s: %d rows before, %d after, %d removed", name, before, after, before - after)
    return out


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_one(spark, data_dir, "customers", cleaning.clean_customers)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_one(spark, data_dir, "products", cleaning.clean_products)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_one(spark, data_dir, "orders", cleaning.clean_orders)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.clean_stage(spark, data_dir, new_run_dir(spark, "audit"))


def clean_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written type, row count and NULL count of every column of the clean tables, to compare with ``raw_inspection``."""
    out_dir = new_run_dir(spark, "profile")
    stages.clean_stage(spark, data_dir, out_dir)
    return quality.raw_inspection(dict(zip(stages.CLEAN_TABLES, stages.read_clean(spark, out_dir))))


def raw_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    c, p, o = raw_tables(spark, data_dir)
    return quality.raw_inspection({"shop_customers": c, "shop_products": p, "shop_orders": o})


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    c, p, o = raw_tables(spark, data_dir)
    b = readers.read_order_batch(spark, data_dir)
    return quality.duplicate_report(
        {"shop_customers": c, "shop_products": p, "shop_orders": o, "shop_order_batch": b})


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every raw table that break a cleaning rule or name an unknown customer or product."""
    c, p, o = raw_tables(spark, data_dir)
    return quality.data_quality_checks(
        c, p, {"shop_orders": o, "shop_order_batch": readers.read_order_batch(spark, data_dir)})


def state_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.state_spelling_map(readers.read_raw(spark, data_dir, "customers"))


def category_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_spelling_map(readers.read_raw(spark, data_dir, "products"))


def _quarantine(spark: SparkSession, data_dir: str, name: str, reject, clean) -> DataFrame:
    raw = readers.read_raw(spark, data_dir, name)
    run = new_run_dir(spark, f"quarantine-{name}")
    sinks.write_parquet(clean(raw), f"{run}/{name}_clean")
    sinks.write_parquet(reject(raw), f"{run}/{name}_rejected")
    return spark.read.parquet(f"{run}/{name}_rejected")


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantine(spark, data_dir, "orders", cleaning.rejected_orders, cleaning.clean_orders)


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantine(spark, data_dir, "customers", cleaning.rejected_customers, cleaning.clean_customers)


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantine(spark, data_dir, "products", cleaning.rejected_products, cleaning.clean_products)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c, p, o = clean_tables(spark, data_dir)
    return quality.orphan_orders(o, p, c)


# ---- the enriched fact ----------------------------------------------------------

def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write the clean tables, build the enriched fact from them and write
    it partitioned by year and month; return it read back."""
    run = new_run_dir(spark, "enriched")
    stages.clean_stage(spark, data_dir, run)
    stages.enrich_stage(spark, run)
    return spark.read.parquet(stages.path_of(run, stages.ENRICHED)).select(*enrich.ENRICHED_COLUMNS)


def customer_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.customer_order_timeline(sales(spark, data_dir))


def star_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.star_fact(sales(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.customer_dimension(fact(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.product_dimension(sales(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.date_dimension(sales(spark, data_dir))


# ---- KPIs ------------------------------------------------------------------------

def total_revenue(spark, data_dir):
    return kpis.total_revenue(sales(spark, data_dir))


def monthly_revenue(spark, data_dir):
    return kpis.monthly_revenue(sales(spark, data_dir))


def revenue_by_state(spark, data_dir):
    return kpis.revenue_by_state(fact(spark, data_dir))


def revenue_by_category(spark, data_dir):
    return kpis.revenue_by_category(sales(spark, data_dir))


def top_customers(spark, data_dir):
    return kpis.top_customers(fact(spark, data_dir))


def top_products(spark, data_dir):
    return kpis.top_products(sales(spark, data_dir))


def category_units(spark, data_dir):
    return kpis.category_units(sales(spark, data_dir))


def average_order_value(spark, data_dir):
    return kpis.average_order_value(sales(spark, data_dir))


def customer_spend(spark, data_dir):
    return kpis.customer_spend(sales(spark, data_dir))


def customers_without_orders(spark, data_dir):
    c, p, o = clean_tables(spark, data_dir)
    return kpis.customers_without_orders(c, enrich.sales_fact(p, o))


def products_never_sold(spark, data_dir):
    _, p, o = clean_tables(spark, data_dir)
    return kpis.products_never_sold(p, enrich.sales_fact(p, o))


def monthly_growth(spark, data_dir):
    return kpis.monthly_growth(sales(spark, data_dir))


def daily_sales(spark, data_dir):
    return kpis.daily_sales(sales(spark, data_dir))


def summary_statistics(spark, data_dir):
    return kpis.summary_statistics(sales(spark, data_dir))


def monthly_category_revenue(spark, data_dir):
    return kpis.monthly_category_revenue(sales(spark, data_dir))


def monthly_state_revenue(spark, data_dir):
    return kpis.monthly_state_revenue(fact(spark, data_dir))


def state_category_revenue(spark, data_dir):
    return kpis.state_category_revenue(fact(spark, data_dir))


def customer_lifetime_summary(spark, data_dir):
    c, p, o = clean_tables(spark, data_dir)
    return kpis.customer_lifetime_summary(enrich.sales_fact(p, o), c)


def weekly_revenue(spark, data_dir):
    return kpis.weekly_revenue(sales(spark, data_dir))


def registration_cohort_revenue(spark, data_dir):
    return kpis.registration_cohort_revenue(fact(spark, data_dir))


def discount_level_summary(spark, data_dir):
    return kpis.discount_level_summary(sales(spark, data_dir))


def top_customers_per_state(spark, data_dir, n: int = 10):
    return kpis.top_customers_per_state(fact(spark, data_dir), n)


def top_products_per_category(spark, data_dir, n: int = 10):
    return kpis.top_products_per_category(sales(spark, data_dir), n)


def customer_rfm_scores(spark, data_dir):
    return customers.customer_rfm_scores(fact(spark, data_dir))


def customer_retention(spark, data_dir):
    return customers.customer_retention(fact(spark, data_dir))


def approx_unique_customers_by_state(spark, data_dir):
    return kpis.approx_unique_customers_by_state(fact(spark, data_dir))


def approx_monthly_unique_customers(spark, data_dir):
    return kpis.approx_monthly_unique_customers(sales(spark, data_dir))


def unique_customers_any_period(spark, data_dir):
    """Orders and distinct customers of every span of months, from written monthly summaries."""
    path = f"{new_run_dir(spark, 'monthly-customers')}/summaries"
    sinks.write_parquet(customers.monthly_customer_summaries(sales(spark, data_dir)), path)
    return customers.unique_customers_any_period(spark.read.parquet(path))


# ---- dashboard ------------------------------------------------------------------

def headline_measures(spark, data_dir, by=()):
    return dashboard.headline_measures((fact if by else sales)(spark, data_dir), by)


def sliced_measures(spark, data_dir, years=(), months=(), states=(), categories=()):
    return dashboard.sliced_measures((fact if states else sales)(spark, data_dir), years, months, states, categories)


def slicer_cube(spark, data_dir):
    return dashboard.slicer_cube(fact(spark, data_dir))


def calendar_mom_growth(spark, data_dir):
    return dashboard.calendar_mom_growth(sales(spark, data_dir))


def revenue_waterfall(spark, data_dir):
    return dashboard.revenue_waterfall(sales(spark, data_dir))


def period_comparison(spark, data_dir, grain: str = "month"):
    return dashboard.period_comparison(sales(spark, data_dir), grain)


def category_share(spark, data_dir):
    return dashboard.category_share(sales(spark, data_dir))


def top_states(spark, data_dir, n: int = 10):
    return dashboard.top_states(fact(spark, data_dir), n)


def trailing_months(spark, data_dir, n: int = 12):
    return dashboard.trailing_months(sales(spark, data_dir), n)


def revenue_by_weekday(spark, data_dir):
    return dashboard.revenue_by_weekday(sales(spark, data_dir))


def orders_per_customer_bins(spark, data_dir, width: int = 5):
    return dashboard.orders_per_customer_bins(sales(spark, data_dir), width)


def top_products_detail(spark, data_dir, n: int = 10):
    return dashboard.top_products_detail(sales(spark, data_dir), n)


def inactivity_counts(spark, data_dir):
    c, p, o = clean_tables(spark, data_dir)
    return dashboard.inactivity_counts(c, p, enrich.sales_fact(p, o))


def product_affinity(spark, data_dir, n: int = affinity.LISTED):
    """For every product the ``n`` others whose buyers overlap most with its own."""
    path = f"{new_run_dir(spark, 'affinity')}/product_buyers"
    sinks.write_parquet(affinity.product_buyers(sales(spark, data_dir)), path)
    products = cleaning.clean_products(readers.read_raw(spark, data_dir, "products"))
    return affinity.product_affinity(spark.read.parquet(path), products, n)


def sales_forecast(spark, data_dir):
    """Daily revenue per category: forecast for the next 90 days, and forecast against actual for the last 90."""
    path = f"{new_run_dir(spark, 'forecast')}/daily_category_revenue"
    sinks.write_parquet(forecast.daily_category_revenue(sales(spark, data_dir)), path)
    return forecast.sales_forecast(spark.read.parquet(path))


# ---- runs, exports and checks ---------------------------------------------------------

def kpi_run(spark, data_dir):
    """Clean, enrich, then write the thirteen KPI CSV files; (kpi_file, row_count)."""
    run = new_run_dir(spark, "kpis")
    stages.clean_stage(spark, data_dir, run)
    stages.enrich_stage(spark, run)
    return stages.kpi_stage(spark, run)


def master_export(spark, data_dir):
    """Clean, enrich, then write the master table as CSV and Parquet; the Parquet copy read back."""
    run = new_run_dir(spark, "export")
    stages.clean_stage(spark, data_dir, run)
    stages.enrich_stage(spark, run)
    return stages.export_stage(spark, run)


def end_to_end_run(spark, data_dir, out_dir: str | None = None):
    """The whole run; pass the same ``out_dir`` again to resume a stopped run."""
    return pipeline.run_pipeline(spark, data_dir, out_dir or new_run_dir(spark, "run"))


def verify_outputs(spark, data_dir, out_dir: str | None = None):
    """Run (or resume) the pipeline, then read every expected output back."""
    out_dir = out_dir or new_run_dir(spark, "run")
    pipeline.run_pipeline(spark, data_dir, out_dir)
    status = pipeline.verify_outputs(spark, out_dir)
    rows = status.collect()  # one row per expected dataset
    out = spark.createDataFrame(rows, status.schema)
    pipeline.assert_outputs_ok(out)
    return out


@frees_shuffles
def run_summary(spark, data_dir, out_dir: str | None = None):
    """Run (or resume) the pipeline and write its summary table beside the outputs."""
    out_dir = out_dir or new_run_dir(spark, "run")
    pipeline.run_pipeline(spark, data_dir, out_dir)
    status = pipeline.verify_outputs(spark, out_dir)
    fact_df = spark.read.parquet(stages.path_of(out_dir, stages.ENRICHED))
    target = stages.path_of(out_dir, "run_summary")
    sinks.write_parquet(pipeline.run_summary(spark, fact_df, status).coalesce(1), target)
    return spark.read.parquet(target)


def kpi_reconciliation(spark, data_dir):
    """Run the pipeline and cross-check what it wrote; fails when a check does not hold."""
    out_dir = new_run_dir(spark, "run")
    pipeline.run_pipeline(spark, data_dir, out_dir)
    checks = pipeline.kpi_reconciliation(spark, out_dir)
    pipeline.assert_reconciled(checks)
    return checks


def dashboard_run(spark, data_dir):
    """Run the pipeline, then write every dashboard table from what it wrote."""
    out_dir = new_run_dir(spark, "run")
    pipeline.run_pipeline(spark, data_dir, out_dir)
    return fact_reports.write_dashboard(spark, out_dir, stages.path_of(out_dir, "dashboard"))


def incremental_run(spark, data_dir):
    """Run the pipeline, then bring its outputs up to date with the later order batch."""
    out_dir = new_run_dir(spark, "run")
    pipeline.run_pipeline(spark, data_dir, out_dir)
    return delivery.apply_delivery(spark, out_dir, readers.read_order_batch(spark, data_dir))


def run_comparison(spark, data_dir):
    """What the later order batch alters in a run's outputs, against the same run without it."""
    base = new_run_dir(spark, "comparison")
    for run in ("before", "after"):
        pipeline.run_pipeline(spark, data_dir, f"{base}/{run}")
    delivery.apply_delivery(spark, f"{base}/after", readers.read_order_batch(spark, data_dir))
    return comparison.compare_runs(spark, f"{base}/before", f"{base}/after", f"{base}/differences")


def report_from_csv(spark, csv_dir, report: str = "customer_lifetime_summary"):
    """Any report over the order fact, from the raw tables as CSV files in ``csv_dir``."""
    c, p, o = readers.read_raw_inputs(spark, csv_dir, "csv")
    c, p, o = cleaning.clean_customers(c), cleaning.clean_products(p), cleaning.clean_orders(o)
    return fact_reports.fact_report(report, c, p, enrich.order_fact(c, p, o), enrich.sales_fact(p, o))


# ---- streams of raw order files ---------------------------------------------------------

def _stream_run(spark, data_dir, label: str) -> tuple[str, str, DataFrame]:
    """(the order files to stream, a folder for the run, the written clean products)."""
    run = new_run_dir(spark, label)
    sinks.write_parquet(cleaning.clean_products(readers.read_raw(spark, data_dir, "products")), f"{run}/products_clean")
    # A pattern matches the table both as a single file and as a folder of files.
    return readers.raw_path(data_dir, "shop_orders") + "*", run, spark.read.parquet(f"{run}/products_clean")


def streaming_clean_orders(spark, data_dir):
    """Stream the raw order files into a table of clean orders; the table read back."""
    source, run = readers.raw_path(data_dir, "shop_orders") + "*", new_run_dir(spark, "stream-clean")
    stream_jobs.run_clean_orders(spark, source, f"{run}/out", f"{run}/checkpoint", files_per_batch=None)
    return stream_jobs.read_stream_table(spark, f"{run}/out/orders_clean", stream_jobs.CLEAN_ORDERS_SCHEMA)


def streaming_daily_revenue(spark, data_dir):
    """Stream the raw order files into the daily sales table; the table read back."""
    source, run, products = _stream_run(spark, data_dir, "stream-daily")
    stream_jobs.run_daily_revenue(spark, source, products, f"{run}/daily", f"{run}/checkpoint", files_per_batch=None)
    return stream_jobs.read_daily_revenue(spark, f"{run}/daily")


def streaming_category_revenue(spark, data_dir):
    """Stream the raw order files into revenue per category; the table read back."""
    source, run, products = _stream_run(spark, data_dir, "stream-category")
    stream_jobs.run_category_revenue(spark, source, products, f"{run}/category", f"{run}/checkpoint", files_per_batch=None)
    return stream_jobs.read_category_revenue(spark, f"{run}/category")


def streaming_run(spark, data_dir):
    """Stream the order files and the later batch, which supersedes them, into all outputs of a run; each read back."""
    run = new_run_dir(spark, "stream-run")
    customers, products, _ = clean_tables(spark, data_dir)
    sources = [readers.raw_path(data_dir, table) + "*" for table in ("shop_orders", "shop_order_batch")]
    stream_run.run_stream(spark, sources, customers, products, run, files_per_batch=None)
    return stream_run.outcome(spark, run)


# ---- shared benchmark tables ---------------------------------------------------------------

def category_revenue_shared(spark, data_dir):
    """Revenue per category over stand-in orders from lineitem, orders and part."""
    def read(name):
        return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

    lines = standin.standin_order_lines(read("lineitem"), read("orders"), read("part"))
    return kpis.revenue_by_category(lines)


# ---- late order batches --------------------------------------------------------------

def _merged_orders(spark, data_dir, label: str) -> str:
    """The clean orders as a table kept by month, and the cleaned later batch merged into it."""
    root = f"{new_run_dir(spark, label)}/orders_clean"
    merge_run.write_orders(spark, cleaning.clean_orders(readers.read_raw(spark, data_dir, "orders")), root)
    merge_run.apply_order_batch(spark, root, readers.read_order_batch(spark, data_dir), f"{root}_rejected")
    return root


def merge_order_batch(spark, data_dir):
    """Clean the orders, then upsert the cleaned later batch; the merged table read back."""
    return month_tables.read_version(spark, _merged_orders(spark, data_dir, "merge"))


def order_history(spark, data_dir):
    """Every clean order before and after the later batch, with the versions that hold it."""
    return month_tables.history(spark, _merged_orders(spark, data_dir, "history"))


def report_as_of(spark, data_dir, orders_root: str, version: int, report: str = "monthly_revenue"):
    """Any report over the order fact with the orders as they were in an earlier version."""
    c, p, _ = clean_tables(spark, data_dir)
    orders = month_tables.read_version(spark, orders_root, version)
    return fact_reports.fact_report(report, c, p, enrich.order_fact(c, p, orders), enrich.sales_fact(p, orders))


def monthly_revenue_after_merge(spark, data_dir):
    """Monthly revenue kept as a table by month, refreshed after the batch merge
    for only the months the batch adds to, removes from or changes."""
    run = new_run_dir(spark, "merge-monthly")
    products_path, root, monthly = f"{run}/products_clean", f"{run}/orders_clean", f"{run}/monthly_revenue"
    sinks.write_parquet(cleaning.clean_products(readers.read_raw(spark, data_dir, "products")), products_path)
    products = spark.read.parquet(products_path)
    merge_run.write_orders(spark, cleaning.clean_orders(readers.read_raw(spark, data_dir, "orders")), root)
    merge_run.refresh_monthly(spark, monthly, root, products)
    merge_run.apply_order_batch(spark, root, readers.read_order_batch(spark, data_dir), f"{run}/batch_rejected")
    merge_run.refresh_monthly(spark, monthly, root, products)
    return merge_run.read_monthly(spark, monthly)


def order_batch_audit(spark, data_dir):
    """Outcome counts of applying the later batch to the clean orders."""
    current = cleaning.clean_orders(readers.read_raw(spark, data_dir, "orders"))
    return merge.batch_audit(current, readers.read_order_batch(spark, data_dir))


def hot_key_report(spark, data_dir):
    """The busiest customers, products and days of the raw orders, with their share of rows."""
    return quality.hot_key_report(readers.read_raw(spark, data_dir, "orders"))
