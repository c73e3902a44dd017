"""The batch pipeline's stages. Each reads what the previous one wrote.

clean -> ``customers_clean``, ``products_clean``, ``orders_clean`` (Parquet)
enrich -> ``orders_enriched`` (Parquet partitioned by order_year, order_month)
kpis -> thirteen ``kpi_*`` CSV files
export -> ``master_export`` CSV and Parquet

Every write replaces earlier output. A stage whose outputs all carry Spark's
``_SUCCESS`` marker is complete; ``run_pipeline`` skips it on a restart and
redoes any stage that was stopped half way, so a restarted run ends with the
same outputs as an uninterrupted one.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.operators import cleaning, enrich, kpi_summary
from orderlens.plans.workspace import frees_shuffles
from orderlens.schemas import MASTER_COLUMNS
from orderlens.sources import readers, sinks

log = logging.getLogger("orderlens")

CLEAN_TABLES = ("customers_clean", "products_clean", "orders_clean")
ENRICHED = "orders_enriched"
MASTER = "master_export"
MASTER_CSV = "master_export_csv"

# Output file name of each KPI, in run order.
KPI_FILES = (
    "kpi_01_total_revenue",
    "kpi_02_monthly_revenue",
    "kpi_03_revenue_by_state",
    "kpi_04_revenue_by_category",
    "kpi_05_top10_customers",
    "kpi_06_top10_products",
    "kpi_07_highest_selling_category",
    "kpi_08_average_order_value",
    "kpi_09_avg_customer_spend",
    "kpi_10_customers_no_orders",
    "kpi_11_products_never_sold",
    "kpi_12_monthly_growth_rate",
    "kpi_13_daily_sales_trend",
)
# These grow with the customers and products: many tasks write them, in result order.
LONG_KPIS = ("kpi_10_customers_no_orders", "kpi_11_products_never_sold")
PARQUET_OUTPUTS = (*CLEAN_TABLES, ENRICHED, MASTER)
KPI_JOB_THREADS = 4


def path_of(out_dir: str, dataset: str) -> str:
    return f"{out_dir.rstrip('/')}/{dataset}"


def kpi_path(out_dir: str, kpi_file: str) -> str:
    return path_of(out_dir, f"kpis/{kpi_file}.csv")


def read_clean(spark: SparkSession, out_dir: str):
    """The clean tables written by ``clean_stage`` as (customers, products, orders)."""
    return tuple(spark.read.parquet(path_of(out_dir, t)) for t in CLEAN_TABLES)


@frees_shuffles
def clean_stage(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean the three raw tables, write them, and report rows before, after and removed."""
    raws = readers.read_raw_inputs(spark, raw_dir, fmt)
    cleaners = (cleaning.clean_customers, cleaning.clean_products, cleaning.clean_orders)
    for table, raw, clean in zip(CLEAN_TABLES, raws, cleaners):
        sinks.write_parquet(clean(raw), path_of(out_dir, table))
    return cleaning_audit_of(spark, raws, out_dir)


def cleaning_audit_of(spark: SparkSession, raws, out_dir: str) -> DataFrame:
    """Rows before (raw, repeats included), after (read back from the written table) and removed."""
    rows = []
    for name, table, raw in zip(("customers", "products", "orders"), CLEAN_TABLES, raws):
        before = raw.count()
        after = spark.read.parquet(path_of(out_dir, table)).count()
        log.info("cleaned %s: %d rows before, %d after, %d removed", name, before, after, before - after)
        rows.append((name, before, after, before - after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint")


PRICED_LINES, RANKED_LINES = "_work/priced_lines", "_work/ranked_lines"


@frees_shuffles
def enrich_stage(spark: SparkSession, out_dir: str) -> int:
    """Build the enriched fact from the written clean tables; write it partitioned by month.

    The orders with their products are written once as a work table in the run
    folder, and once more with their ranks: the rank and neighbour steps each read their
    rows twice (rows and per-chunk counts), and reading a written columnar table is
    cheaper than redoing the join, which at scale is a shuffle join. It also cuts the
    lineage, so a lost executor recomputes from the work table, and the shuffles of the
    two steps never lie on disk together.
    """
    customers, products, orders = read_clean(spark, out_dir)
    lines = _work_table(spark, enrich.priced_lines(products, orders), path_of(out_dir, PRICED_LINES))
    ranked = _work_table(spark, enrich.add_category_ranks(lines), path_of(out_dir, RANKED_LINES))
    _empty(spark, lines, path_of(out_dir, PRICED_LINES))
    target = path_of(out_dir, ENRICHED)
    sinks.write_partitioned(enrich.fact_of_ranked(ranked, customers), target, ["order_year", "order_month"])
    n = spark.read.parquet(target).count()
    log.info("enriched fact: %d rows", n)
    _empty(spark, ranked, path_of(out_dir, RANKED_LINES))
    return n


def _work_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    sinks.write_parquet(rows, path)
    return spark.read.parquet(path)


def _empty(spark: SparkSession, table: DataFrame, path: str) -> None:
    """Give a work table's space back once what was made of it is committed."""
    spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(path)


def kpi_frames(summary: DataFrame, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The thirteen KPI results from the one-pass summary, keyed by output file name."""
    k = kpi_summary
    return {
        "kpi_01_total_revenue": k.total_revenue(summary),
        "kpi_02_monthly_revenue": k.monthly_revenue(summary),
        "kpi_03_revenue_by_state": k.revenue_by_state(summary),
        "kpi_04_revenue_by_category": k.revenue_by_category(summary),
        "kpi_05_top10_customers": k.top_customers(summary),
        "kpi_06_top10_products": k.top_products(summary),
        "kpi_07_highest_selling_category": k.category_units(summary),
        "kpi_08_average_order_value": k.average_order_value(summary),
        "kpi_09_avg_customer_spend": k.customer_spend(summary),
        "kpi_10_customers_no_orders": k.customers_without_orders(customers, summary),
        "kpi_11_products_never_sold": k.products_never_sold(products, summary),
        "kpi_12_monthly_growth_rate": k.monthly_growth(summary),
        "kpi_13_daily_sales_trend": k.daily_sales(summary),
    }


KPI_SUMMARY = "_work/kpi_summary"
KPI_FACT_COLUMNS = (
    "customer_id", "customer_name", "state", "product_id", "product_name", "category", "order_date",
    "order_year", "order_month", "order_day", "year_month", "month_name", "quantity", "revenue",
)


@frees_shuffles
def kpi_stage(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compute all thirteen KPIs from one read of the enriched fact and write each as CSV.

    The fact is read once, with only the columns the KPIs use, into a single
    aggregation with three grouping sets (per customer, per product, per day
    and state). That summary, bounded by customers + products + days x states,
    is what the thirteen small jobs read, from a work table in the run folder.
    """
    fact = spark.read.parquet(path_of(out_dir, ENRICHED)).select(*KPI_FACT_COLUMNS)
    summary = _work_table(spark, kpi_summary.kpi_summary(fact), path_of(out_dir, KPI_SUMMARY))
    customers = spark.read.parquet(path_of(out_dir, "customers_clean"))
    products = spark.read.parquet(path_of(out_dir, "products_clean"))
    frames = kpi_frames(summary, customers, products)
    run_concurrently([lambda n=n, df=df: sinks.write_csv(df, kpi_path(out_dir, n), single_file=n not in LONG_KPIS)
                       for n, df in frames.items()])
    _empty(spark, summary, path_of(out_dir, KPI_SUMMARY))
    return kpi_counts(spark, out_dir)


def run_concurrently(jobs, workers: int = KPI_JOB_THREADS):
    """Submit independent Spark jobs from a few driver threads so their small
    stages overlap on the executors; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(j) for j in jobs]]


def kpi_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = run_concurrently([lambda k=k: sinks.read_csv(spark, kpi_path(out_dir, k)).count() for k in KPI_FILES])
    rows = [(f"{k}.csv", n) for k, n in zip(KPI_FILES, counts)]
    return spark.createDataFrame(rows, "kpi_file string, row_count bigint")


def master_table(fact: DataFrame) -> DataFrame:
    """The eighteen reporting columns of the enriched fact."""
    return fact.select(*MASTER_COLUMNS)


@frees_shuffles
def export_stage(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the master table as CSV and as Parquet; both hold the same rows."""
    master = master_table(spark.read.parquet(path_of(out_dir, ENRICHED)))
    sinks.write_csv(master, path_of(out_dir, MASTER_CSV))
    sinks.write_parquet(master, path_of(out_dir, MASTER))
    return spark.read.parquet(path_of(out_dir, MASTER))
