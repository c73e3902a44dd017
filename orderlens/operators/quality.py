"""Profiling and data-quality reports over raw and clean tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.functions import parse
from orderlens.functions.money import rounded_quotient
from orderlens.functions.text import category_name, state_name

def _rows():
    return F.count(F.lit(1))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: its type as read, the table's row count and the column's NULL count.

    One aggregation pass over the table whatever its width; an empty or blank
    string is not NULL.
    """
    cols = df.columns
    one = df.agg(_rows().alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    rows = F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("column_type"),
            F.col("__rows").alias("row_count"), F.col(f"__null_{i}").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(rows))


def raw_inspection(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_profile`` of several named tables, one row per table and column."""
    out = None
    for name, df in tables.items():
        p = table_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """One row with the NULL count of every column, under the column's own name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows, for a printed preview."""
    return df.limit(n)


def duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, NULL ids, distinct ids and ids with conflicting rows.

    The id is the table's first column. Two aggregations, each combined map-side:
    distinct rows with their copies, then per id the number of distinct rows.
    """
    out = None
    for name, df in tables.items():
        key = df.columns[0]
        distinct = df.groupBy(*df.columns).agg(_rows().alias("__copies"))
        per_id = distinct.groupBy(key).agg(_rows().alias("__variants"), F.sum("__copies").alias("__rows"))
        has_id = F.col(key).isNotNull()
        rep = per_id.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum("__variants"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.coalesce(F.sum(F.when(~has_id, F.col("__rows"))), F.lit(0)).cast("long").alias("null_ids"),
            F.count_if(has_id).alias("distinct_ids"),
            F.count_if(has_id & (F.col("__variants") >= 2)).alias("conflicting_ids"),
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def state_spelling_map(raw_customers: DataFrame) -> DataFrame:
    """Every raw state spelling with its cleaned value and how many raw rows hold it."""
    return (
        raw_customers.groupBy(F.col("state").alias("raw_state"))
        .agg(_rows().alias("raw_rows"))
        .select("raw_state", state_name(F.col("raw_state")).alias("clean_state"), "raw_rows")
        .orderBy(F.asc_nulls_first("raw_state"))
    )


def category_spelling_map(raw_products: DataFrame) -> DataFrame:
    """Every raw category spelling with its cleaned value and how many raw rows hold it."""
    return (
        raw_products.groupBy(F.col("category").alias("raw_category"))
        .agg(_rows().alias("raw_rows"))
        .select("raw_category", category_name(F.col("raw_category")).alias("clean_category"), "raw_rows")
        .orderBy(F.asc_nulls_first("raw_category"))
    )


def orphan_orders(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders whose product or customer id is unknown to the clean tables.

    Each clean table has one row per id, so the left joins never multiply orders;
    a hot customer's partition is split by adaptive skew-join handling.
    """
    known_p = products.select("product_id", F.lit(True).alias("__p"))
    known_c = customers.select("customer_id", F.lit(True).alias("__c"))
    flagged = orders.join(known_p, "product_id", "left").join(known_c, "customer_id", "left")
    return flagged.select(
        "order_id", "customer_id", "product_id", "order_date",
        F.col("__p").isNull().alias("unknown_product"), F.col("__c").isNull().alias("unknown_customer"),
    ).where(F.col("unknown_product") | F.col("unknown_customer"))


def hot_key_report(orders: DataFrame, columns=("customer_id", "product_id", "order_date"), n: int = 10) -> DataFrame:
    """The ``n`` busiest values of each column with their rows and share of all rows.

    Run before a job to size skew handling: a value holding a large share of
    the rows is the one that salting and adaptive skew splits must absorb. Each
    column is one aggregation (combined map-side) followed by a top-n; the
    column's total travels as an extra row, so the share needs no join.
    """
    out = None
    for c in columns:
        counts = orders.groupBy(F.col(c).cast("string").alias("key")).agg(_rows().alias("rows"))
        w = Window.partitionBy(F.lit(c)).orderBy(F.desc("rows"), F.asc_nulls_first("key"))
        top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        total = counts.agg(F.sum("rows").alias("rows")).select(
            F.lit(0).cast("int").alias("rank"), F.lit(None).cast("string").alias("key"), "rows")
        part = top.select(F.col("rank").cast("int"), "key", "rows").unionByName(total).withColumn(
            "column_name", F.lit(c))
        out = part if out is None else out.unionByName(part)
    # At most n + 1 rows per column from here on.
    whole = F.max(F.when(F.col("rank") == 0, F.col("rows"))).over(Window.partitionBy("column_name"))
    share = (rounded_quotient(F.col("rows") * 10000, whole).cast("decimal(36,0)")
             * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(38,2)")
    return (
        out.withColumn("share_pct", share).where(F.col("rank") > 0)
        .select("column_name", "rank", "key", "rows", "share_pct")
        .orderBy("column_name", "rank")
    )


def _failed_rows(df: DataFrame, table_name: str, checks: Mapping[str, Column]) -> DataFrame:
    """(table_name, check_name, rows_checked, rows_failed) of checks on single rows, in one pass."""
    one = df.agg(_rows().alias("n"), *[F.count_if(failed).alias(name) for name, failed in checks.items()])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(name).alias("check_name"),
                 F.col("n").alias("rows_checked"), F.col(name).alias("rows_failed")) for name in checks])))


def _unknown_ids(df: DataFrame, table_name: str, check_name: str, key: str, known: DataFrame) -> DataFrame:
    """The rows whose id isn't NULL and not among the known ones. Rows are counted per id before the join."""
    ids = known.select(F.col(key).alias("known_id")).where(F.col("known_id").isNotNull()).distinct()
    per_id = df.groupBy(key).agg(_rows().alias("n")).join(ids, F.col(key) == F.col("known_id"), "left")
    failed = F.when(F.col(key).isNotNull() & F.col("known_id").isNull(), F.col("n"))
    return per_id.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_checked"), F.coalesce(F.sum(failed), F.lit(0)).alias("rows_failed")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"), "rows_checked", "rows_failed")


def data_quality_checks(customers: DataFrame, products: DataFrame, deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and cleaning rule, the rows that break it; for the order tables
    also the rows that name an unknown customer or product. Every row counts by itself."""
    bad_id = F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull()
    parts = [
        _failed_rows(customers, "shop_customers", {
            "missing_id": F.col("customer_id").isNull(), "missing_name": F.col("customer_name").isNull(),
            "bad_date": parse.strict_date(F.col("registration_date")).isNull()}),
        _failed_rows(products, "shop_products", {
            "missing_id": F.col("product_id").isNull(), "bad_price": parse.price_value(F.col("price")).isNull()}),
    ]
    for name, orders in deliveries.items():
        parts += [
            _failed_rows(orders, name, {
                "missing_id": bad_id, "bad_quantity": parse.quantity_value(F.col("quantity")).isNull(),
                "bad_discount": ~parse.discount_ok(parse.discount_value(F.col("discount"))),
                "bad_date": parse.strict_date(F.col("order_date")).isNull()}),
            _unknown_ids(orders, name, "unknown_customer", "customer_id", customers),
            _unknown_ids(orders, name, "unknown_product", "product_id", products),
        ]
    return reduce(DataFrame.unionByName, parts)
