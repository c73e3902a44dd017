"""The order fact: clean orders joined to products and customers, with revenue,
calendar fields, category ranks and each customer's neighbouring orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlens.functions.calendar import date_fields
from orderlens.functions.money import line_revenue
from orderlens.operators.ordering import neighbours, rank_desc

FACT_COLUMNS = (
    "customer_id", "product_id", "order_id", "quantity", "discount", "order_date",
    "product_name", "category", "price", "customer_name", "city", "state",
    "registration_date", "revenue", "order_year", "order_month", "order_day",
    "order_dayofweek", "order_week", "year_month", "month_name",
)
CUSTOMER_COLUMNS = ("customer_name", "city", "state", "registration_date")
ENRICHED_COLUMNS = FACT_COLUMNS + (
    "rank_in_category", "dense_rank_in_category", "row_num_in_category",
    "prev_order_revenue", "next_order_revenue",
)


def _new_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with its text key computed anew, so that Spark no longer takes the rows as partitioned by it.

    Adaptive execution splits a hot key only in a join whose two sides were shuffled for
    that join. A side just grouped by the key would be joined where it lies, and a
    grouping right after the join would ask for the join's partitions as they are.
    """
    return df.withColumn(key, F.concat(F.col(key), F.lit("")))


def join_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join: orders for unknown or rejected products disappear."""
    known = _new_key(products.select("product_id", "product_name", "category", "price"), "product_id")
    return _new_key(orders.join(known, "product_id", "inner"), "product_id")


def join_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join: orders of unknown customers stay with NULL customer columns."""
    known = _new_key(customers.select("customer_id", *CUSTOMER_COLUMNS), "customer_id")
    return _new_key(df.join(known, "customer_id", "left"), "customer_id")


def add_revenue(df: DataFrame) -> DataFrame:
    """revenue = quantity x price x (1 - discount), exact, rounded half away from zero to cents per row."""
    return df.withColumn("revenue", line_revenue(F.col("quantity"), F.col("price"), F.col("discount")))


def add_date_features(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Year, month, day, weekday (Sunday 1), ISO week, 'yyyy-MM' and 'MMM yyyy' of a date column."""
    return df.withColumns(date_fields(F.col(column)))


def sales_fact(products: DataFrame, orders: DataFrame) -> DataFrame:
    """The fact without the customers' own columns, for reports that don't read them.

    Every order stays whether its customer is known or not, so these reports need no
    join of all orders by the skewed customer id.
    """
    f = add_date_features(add_revenue(join_products(orders, products)))
    return f.select(*[c for c in FACT_COLUMNS if c not in CUSTOMER_COLUMNS])


def order_fact(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """The fact every KPI reads: joins, exact revenue and calendar fields, no windows.

    The inner product join runs first so the customer join sees fewer rows. No
    join is forced to broadcast: the dimensions grow with the data, and adaptive
    execution broadcasts one only when its measured size is under the threshold,
    and splits a hot customer's partition when it does not.
    """
    f = join_customers(join_products(orders, products), customers)
    return add_date_features(add_revenue(f)).select(*FACT_COLUMNS)


def add_category_ranks(fact: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """rank, dense rank and row number of each order in its category by revenue descending."""
    return rank_desc(
        fact, "category", "revenue", "order_id",
        names=("rank_in_category", "dense_rank_in_category", "row_num_in_category"),
        salt_buckets=salt_buckets,
    )


def add_customer_columns(lines: DataFrame, customers: DataFrame, salt_buckets: int | None = None,
                         same_rows: DataFrame | None = None) -> DataFrame:
    """The customer's own columns (NULL if unknown), and the revenue of the customer's
    previous and next order by date (NULL at the ends)."""
    return neighbours(
        lines, "customer_id", "order_date", "order_id", "revenue", salt_buckets,
        prev_name="prev_order_revenue", next_name="next_order_revenue", same_rows=same_rows,
        details=customers.select("customer_id", *CUSTOMER_COLUMNS),
    )


def priced_lines(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of known products with the product's columns and revenue: all that ranks and neighbours need."""
    return add_revenue(join_products(orders, products))


def enriched_fact(lines: DataFrame, customers: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """The enriched fact from ``priced_lines`` output, best read from a written table since it is read several times.

    Rows are shuffled for the ranks and for the customers while they are narrow. Customer
    columns come with the last shuffle and calendar fields after it.
    """
    return fact_of_ranked(add_category_ranks(lines, salt_buckets), customers, salt_buckets, same_rows=lines)


def fact_of_ranked(ranked: DataFrame, customers: DataFrame, salt_buckets: int | None = None,
                   same_rows: DataFrame | None = None) -> DataFrame:
    """The enriched fact from lines that have their category ranks; ``same_rows`` as in ``neighbours``."""
    return add_date_features(add_customer_columns(ranked, customers, salt_buckets, same_rows)).select(*ENRICHED_COLUMNS)


def orders_enriched(customers: DataFrame, products: DataFrame, orders: DataFrame,
                    salt_buckets: int | None = None) -> DataFrame:
    """The 26-column enriched fact from the three clean tables."""
    return enriched_fact(priced_lines(products, orders), customers, salt_buckets)


def customer_order_timeline(fact: DataFrame, salt_buckets: int | None = None) -> DataFrame:
    """Each customer's orders in date order: sequence number, days since the
    customer's latest strictly earlier order date, neighbouring revenues."""
    out = neighbours(
        fact.select("order_id", "customer_id", "order_date", "revenue"),
        "customer_id", "order_date", "order_id", "revenue", salt_buckets,
        prev_name="prev_order_revenue", next_name="next_order_revenue",
        seq_name="order_seq", gap_name="days_since_prev_date",
    )
    return out.select(
        "order_id", "customer_id", "order_date", "revenue", "order_seq",
        "days_since_prev_date", "prev_order_revenue", "next_order_revenue",
    )
