"""Business KPIs over the order fact.

Every KPI is an aggregation with a map-side partial step, so a customer or
product holding a large share of the orders collapses to one partial row per
task before any shuffle. Sums of money are exact ``decimal(38,2)``; averages are
exact quotients rounded half away from zero to cents. Result orders break ties
on the group key so reruns return identical files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from orderlens.functions.calendar import iso_year, week_start
from orderlens.functions.money import gross_value, money_ratio, money_sum, percent_change
from orderlens.schemas import TOTAL

def _rows():
    return F.count(F.lit(1))


def _units(c: str = "quantity"):
    return F.sum(c).cast("long")


def total_revenue(fact: DataFrame) -> DataFrame:
    """One row: total_revenue (NULL on an empty fact) and total_orders."""
    return fact.agg(money_sum(F.col("revenue")).alias("total_revenue"), _rows().alias("total_orders"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and orders per calendar month that has orders, in month order."""
    return (
        fact.groupBy("year_month", "month_name")
        .agg(money_sum(F.col("revenue")).alias("monthly_revenue"), _rows().alias("order_count"))
        .orderBy("year_month")
    )


def revenue_by_state(fact: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per state of known customers."""
    return (
        fact.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            money_sum(F.col("revenue")).alias("total_revenue"),
            _rows().alias("order_count"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.desc("total_revenue"), "state")
    )


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue, orders and average order revenue per category (NULL is a category)."""
    agg = fact.groupBy("category").agg(money_sum(F.col("revenue")).alias("total_revenue"), _rows().alias("order_count"))
    return agg.withColumn(
        "avg_order_revenue", money_ratio(F.col("total_revenue"), F.col("order_count"))
    ).orderBy(F.desc("total_revenue"), F.asc_nulls_first("category"))


def top_customers(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` known customers with the highest revenue."""
    agg = (
        fact.where(F.col("customer_name").isNotNull())
        .groupBy("customer_id", "customer_name", "state")
        .agg(money_sum(F.col("revenue")).alias("total_revenue"), _rows().alias("order_count"))
    )
    return (
        agg.withColumn("avg_order_value", money_ratio(F.col("total_revenue"), F.col("order_count")))
        .orderBy(F.desc("total_revenue"), "customer_id")
        .limit(n)
    )


def top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, with units and revenue per order."""
    agg = fact.groupBy("product_id", "product_name", "category").agg(
        money_sum(F.col("revenue")).alias("total_revenue"), _units().alias("units_sold"), _rows().alias("__orders")
    )
    return (
        agg.withColumn("avg_revenue_per_order", money_ratio(F.col("total_revenue"), F.col("__orders")))
        .drop("__orders")
        .orderBy(F.desc("total_revenue"), "product_id")
        .limit(n)
    )


def category_units(fact: DataFrame) -> DataFrame:
    """Units and revenue for every category, best seller by units first."""
    return (
        fact.groupBy("category")
        .agg(_units().alias("total_units_sold"), money_sum(F.col("revenue")).alias("total_revenue"))
        .orderBy(F.desc("total_units_sold"), F.asc_nulls_first("category"))
    )


def average_order_value(fact: DataFrame) -> DataFrame:
    """One row: average_order_value, total_revenue, total_orders."""
    t = total_revenue(fact)
    return t.select(
        money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
        "total_revenue", "total_orders",
    )


def customer_spend(fact: DataFrame) -> DataFrame:
    """Mean, lowest and highest total spend over every customer id in the fact."""
    per_customer = fact.groupBy("customer_id").agg(money_sum(F.col("revenue")).alias("spend"))
    return per_customer.agg(
        money_ratio(money_sum(F.col("spend")), _rows()).alias("avg_customer_spend"),
        F.min("spend").cast(TOTAL).alias("min_customer_spend"),
        F.max("spend").cast(TOTAL).alias("max_customer_spend"),
    )


def customers_without_orders(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Clean customers whose id is in no fact row, oldest registration first."""
    ordered = fact.select("customer_id").distinct()
    return (
        customers.join(ordered, "customer_id", "left_anti")
        .select("customer_id", "customer_name", "state", "registration_date")
        .orderBy("registration_date", "customer_id")
    )


def products_never_sold(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Clean products whose id is in no fact row, by category and name."""
    sold = fact.select("product_id").distinct()
    return (
        products.join(sold, "product_id", "left_anti")
        .select("product_id", "product_name", "category", "price")
        .orderBy(F.asc_nulls_first("category"), F.asc_nulls_first("product_name"), "product_id")
    )


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Growth in percent against the previous month that has orders.

    The window has no partition key, but it runs on the monthly aggregate, a
    table bounded by the calendar, never on the fact.
    """
    months = monthly_revenue(fact)
    prev = F.lag("monthly_revenue").over(Window.orderBy("year_month"))
    return (
        months.withColumn("prev_month_revenue", prev)
        .withColumn("growth_rate_pct", percent_change(F.col("monthly_revenue"), F.col("prev_month_revenue")))
        .select("year_month", "month_name", "monthly_revenue", "prev_month_revenue", "growth_rate_pct")
        .orderBy("year_month")
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Revenue, orders and average order value per day that has orders."""
    agg = fact.groupBy("order_date", "order_year", "order_month", "order_day").agg(
        money_sum(F.col("revenue")).alias("daily_revenue"), _rows().alias("daily_orders")
    )
    return agg.withColumn(
        "avg_daily_order_value", money_ratio(F.col("daily_revenue"), F.col("daily_orders"))
    ).orderBy("order_date")


def summary_statistics(fact: DataFrame, columns=("quantity", "price", "discount", "revenue")) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per measure column, in one pass."""
    stats = []
    for c in columns:
        v = F.col(c).cast("double")
        stats += [
            F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    one = fact.agg(*stats)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
        )
        for c in columns
    ])
    return one.select(F.inline(rows))


# ---- further sales analyses over the same fact -----------------------------

def monthly_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and units per (month, category): the sales-trend matrix."""
    return (
        fact.groupBy("year_month", "category")
        .agg(money_sum(F.col("revenue")).alias("total_revenue"), _rows().alias("order_count"), _units().alias("units_sold"))
        .orderBy("year_month", F.desc("total_revenue"), F.asc_nulls_first("category"))
    )


def monthly_state_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per (month, state) of known customers."""
    return (
        fact.where(F.col("state").isNotNull())
        .groupBy("year_month", "state")
        .agg(
            money_sum(F.col("revenue")).alias("total_revenue"),
            _rows().alias("order_count"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
        .orderBy("year_month", F.desc("total_revenue"), "state")
    )


def state_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and units for every (state, category) of known customers."""
    return (
        fact.where(F.col("state").isNotNull())
        .groupBy("state", "category")
        .agg(money_sum(F.col("revenue")).alias("total_revenue"), _rows().alias("order_count"), _units().alias("units_sold"))
        .orderBy("state", F.asc_nulls_first("category"))
    )


def customer_lifetime_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id in the fact: first and last order, orders, revenue, AOV, active months.

    Names and states are joined to one row per customer, so ``sales`` needs no customer column but the id.
    """
    agg = sales.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        _rows().alias("order_count"),
        money_sum(F.col("revenue")).alias("total_revenue"),
        # A customer has few months; counting them distinct would shuffle all orders once more.
        F.size(F.collect_set("year_month")).cast("long").alias("active_months"),
    )
    return agg.join(customers.select("customer_id", "customer_name", "state"), "customer_id", "left").select(
        "customer_id", "customer_name", "state", "first_order_date", "last_order_date", "order_count",
        "total_revenue", money_ratio(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
        "active_months",
    ).orderBy("customer_id")


def weekly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and orders per ISO week (Monday to Sunday) that has orders."""
    agg = fact.groupBy(week_start(F.col("order_date")).alias("week_start")).agg(
        money_sum(F.col("revenue")).alias("total_revenue"), _rows().alias("order_count")
    )
    return agg.select(
        "week_start", iso_year(F.col("week_start")).alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"), "total_revenue", "order_count",
    ).orderBy("week_start")


def registration_cohort_revenue(fact: DataFrame) -> DataFrame:
    """Customers, orders and revenue by year of registration and year of order."""
    return (
        fact.where(F.col("registration_date").isNotNull())
        .groupBy(F.year("registration_date").alias("cohort_year"), "order_year")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            _rows().alias("order_count"),
            money_sum(F.col("revenue")).alias("total_revenue"),
        )
        .orderBy("cohort_year", "order_year")
    )


def discount_level_summary(fact: DataFrame) -> DataFrame:
    """Orders, units, gross value, revenue and discount given per discount level."""
    agg = fact.groupBy("discount").agg(
        _rows().alias("order_count"),
        _units().alias("units_sold"),
        money_sum(gross_value(F.col("quantity"), F.col("price"))).alias("gross_revenue"),
        money_sum(F.col("revenue")).alias("total_revenue"),
    )
    return agg.withColumn(
        "discount_given", (F.col("gross_revenue") - F.col("total_revenue")).cast(TOTAL)
    ).orderBy("discount")


def _top_per_group(agg: DataFrame, group: str, key: str, n: int, rank_name: str) -> DataFrame:
    # row_number <= n over a group becomes a WindowGroupLimit: each map task keeps
    # only its own top n per group before the shuffle, so a hot group ships n rows
    # per task instead of all of its members.
    w = Window.partitionBy(group).orderBy(F.desc("total_revenue"), key)
    return agg.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_customers_per_state(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue within each state."""
    agg = (
        fact.where(F.col("state").isNotNull())
        .groupBy("state", "customer_id", "customer_name")
        .agg(money_sum(F.col("revenue")).alias("total_revenue"), _rows().alias("order_count"))
    )
    return _top_per_group(agg, "state", "customer_id", n, "state_rank").select(
        "state", "state_rank", "customer_id", "customer_name", "total_revenue", "order_count"
    ).orderBy("state", "state_rank")


def top_products_per_category(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue within each category (NULL is a category)."""
    agg = fact.groupBy("category", "product_id", "product_name").agg(
        money_sum(F.col("revenue")).alias("total_revenue"), _units().alias("units_sold")
    )
    return _top_per_group(agg, "category", "product_id", n, "category_rank").select(
        "category", "category_rank", "product_id", "product_name", "total_revenue", "units_sold"
    ).orderBy(F.asc_nulls_first("category"), "category_rank")


def approx_unique_customers_by_state(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Revenue by state with a HyperLogLog++ estimate of distinct customers.

    The sketch keeps a fixed-size register set per state, so the distinct count
    needs no shuffle of (state, customer) pairs however many customers there are.
    """
    return (
        fact.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            money_sum(F.col("revenue")).alias("total_revenue"),
            _rows().alias("order_count"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_unique_customers"),
        )
        .orderBy(F.desc("total_revenue"), "state")
    )


def approx_monthly_unique_customers(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct customers per month."""
    return (
        fact.groupBy("year_month")
        .agg(_rows().alias("order_count"), F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
        .orderBy("year_month")
    )
