"""Stand-in orders built from a TPC-H style lineitem, orders and part schema.

This lets the category revenue report run on the shared benchmark tables: one
order line per lineitem row that has its order and part, priced from the part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlens.functions.money import line_revenue


def standin_order_lines(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """category, quantity, price, discount and revenue per matching lineitem row.

    Price and discount are taken as two-place decimals before the revenue rule.
    Both joins are on unique keys, so lineitem rows (repeats included) each count once.
    """
    lines = (
        lineitem.select("l_orderkey", "l_partkey", "l_quantity", "l_discount")
        .join(orders.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "inner")
        .join(part.select(F.col("p_partkey").alias("l_partkey"), "p_type", "p_retailprice"), "l_partkey", "inner")
    )
    price = F.col("p_retailprice").cast("decimal(12,2)")
    discount = F.col("l_discount").cast("decimal(4,2)")
    return lines.select(
        F.col("p_type").alias("category"),
        F.col("l_quantity").alias("quantity"),
        price.alias("price"),
        discount.alias("discount"),
        line_revenue(F.col("l_quantity"), price, discount).alias("revenue"),
    )
