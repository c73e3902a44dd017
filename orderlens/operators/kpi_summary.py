"""All thirteen KPIs from one pass over the order fact.

One aggregation with three grouping sets reads the fact once and produces a
small summary: totals per customer, per product, and per (day, state). Every
KPI is then derived from that summary, which is bounded by customers +
products + days x states rather than by orders, so it is the summary, not the
fact, that a run keeps in memory while it writes the thirteen outputs.

Customer name and state depend only on the customer id, and product name and
category only on the product id, so grouping by them as well keeps one row per
id. ``grouping()`` tells a real NULL (an unknown customer's state) from a
column rolled up by another set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from orderlens.functions.money import money_ratio, money_sum, percent_change
from orderlens.schemas import TOTAL

CUSTOMER_SET = ("customer_id", "customer_name", "state")
PRODUCT_SET = ("product_id", "product_name", "category")
DAY_SET = ("order_date", "order_year", "order_month", "order_day", "year_month", "month_name", "state")
SUMMARY_COLUMNS = tuple(dict.fromkeys(CUSTOMER_SET + PRODUCT_SET + DAY_SET))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Revenue, orders and units per customer, per product and per (day, state), in one aggregation."""
    agg = fact.groupingSets(
        [list(CUSTOMER_SET), list(PRODUCT_SET), list(DAY_SET)], *SUMMARY_COLUMNS
    ).agg(
        money_sum(F.col("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.grouping("customer_id").alias("__no_customer"),
        F.grouping("product_id").alias("__no_product"),
        F.grouping("order_date").alias("__no_day"),
    )
    level = (F.when(F.col("__no_customer") == 0, F.lit("customer"))
             .when(F.col("__no_product") == 0, F.lit("product"))
             .otherwise(F.lit("day")))
    return agg.withColumn("level", level).drop("__no_customer", "__no_product", "__no_day")


def _level(summary: DataFrame, name: str, cols) -> DataFrame:
    return summary.where(F.col("level") == name).select(*cols, "revenue", "orders", "units")


def customers_of(summary):
    return _level(summary, "customer", CUSTOMER_SET)


def products_of(summary):
    return _level(summary, "product", PRODUCT_SET)


def days_of(summary):
    return _level(summary, "day", DAY_SET)


def _sum_orders():
    return F.coalesce(F.sum("orders"), F.lit(0)).cast("long")


def total_revenue(summary):
    return days_of(summary).agg(money_sum(F.col("revenue")).alias("total_revenue"), _sum_orders().alias("total_orders"))


def monthly_revenue(summary):
    return (days_of(summary).groupBy("year_month", "month_name")
            .agg(money_sum(F.col("revenue")).alias("monthly_revenue"), _sum_orders().alias("order_count"))
            .orderBy("year_month"))


def revenue_by_state(summary):
    # One grouping of both levels: in a join of the summary with itself, a side would miss its cached rows.
    of_day, of_customer = F.col("level") == "day", F.col("level") == "customer"
    return (summary.where(F.col("state").isNotNull() & (of_day | of_customer)).groupBy("state")
            .agg(money_sum(F.when(of_day, F.col("revenue"))).alias("total_revenue"),
                 F.sum(F.when(of_day, F.col("orders"))).cast("long").alias("order_count"),
                 F.count(F.when(of_customer, 1)).alias("unique_customers"))
            .orderBy(F.desc("total_revenue"), "state"))


def revenue_by_category(summary):
    agg = products_of(summary).groupBy("category").agg(
        money_sum(F.col("revenue")).alias("total_revenue"), _sum_orders().alias("order_count"))
    return agg.withColumn("avg_order_revenue", money_ratio(F.col("total_revenue"), F.col("order_count"))).orderBy(
        F.desc("total_revenue"), F.asc_nulls_first("category"))


def top_customers(summary, n: int = 10):
    return (customers_of(summary).where(F.col("customer_name").isNotNull())
            .select("customer_id", "customer_name", "state", F.col("revenue").alias("total_revenue"),
                    F.col("orders").alias("order_count"),
                    money_ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"))
            .orderBy(F.desc("total_revenue"), "customer_id").limit(n))


def top_products(summary, n: int = 10):
    return (products_of(summary)
            .select("product_id", "product_name", "category", F.col("revenue").alias("total_revenue"),
                    F.col("units").alias("units_sold"),
                    money_ratio(F.col("revenue"), F.col("orders")).alias("avg_revenue_per_order"))
            .orderBy(F.desc("total_revenue"), "product_id").limit(n))


def category_units(summary):
    return (products_of(summary).groupBy("category")
            .agg(F.sum("units").cast("long").alias("total_units_sold"), money_sum(F.col("revenue")).alias("total_revenue"))
            .orderBy(F.desc("total_units_sold"), F.asc_nulls_first("category")))


def average_order_value(summary):
    return total_revenue(summary).select(
        money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
        "total_revenue", "total_orders")


def customer_spend(summary):
    return customers_of(summary).agg(
        money_ratio(money_sum(F.col("revenue")), F.count(F.lit(1))).alias("avg_customer_spend"),
        F.min("revenue").cast(TOTAL).alias("min_customer_spend"),
        F.max("revenue").cast(TOTAL).alias("max_customer_spend"))


def customers_without_orders(customers: DataFrame, summary):
    return (customers.join(customers_of(summary).select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "customer_name", "state", "registration_date")
            .orderBy("registration_date", "customer_id"))


def products_never_sold(products: DataFrame, summary):
    return (products.join(products_of(summary).select("product_id"), "product_id", "left_anti")
            .select("product_id", "product_name", "category", "price")
            .orderBy(F.asc_nulls_first("category"), F.asc_nulls_first("product_name"), "product_id"))


def monthly_growth(summary):
    prev = F.lag("monthly_revenue").over(Window.orderBy("year_month"))
    return (monthly_revenue(summary).withColumn("prev_month_revenue", prev)
            .withColumn("growth_rate_pct", percent_change(F.col("monthly_revenue"), F.col("prev_month_revenue")))
            .select("year_month", "month_name", "monthly_revenue", "prev_month_revenue", "growth_rate_pct")
            .orderBy("year_month"))


def daily_sales(summary):
    agg = days_of(summary).groupBy("order_date", "order_year", "order_month", "order_day").agg(
        money_sum(F.col("revenue")).alias("daily_revenue"), _sum_orders().alias("daily_orders"))
    return agg.withColumn("avg_daily_order_value", money_ratio(F.col("daily_revenue"), F.col("daily_orders"))).orderBy(
        "order_date")
