"""Column lists and schemas of the raw and clean tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city", "state", "registration_date")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price")
ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "discount", "order_date")

# Money: one order line fits in 18 digits; any sum over lines gets the full 38.
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def all_text(columns) -> StructType:
    """Raw tables are read exactly as received: every column nullable text."""
    return StructType([StructField(c, StringType(), True) for c in columns])


RAW_CUSTOMERS = all_text(CUSTOMER_COLUMNS)
RAW_PRODUCTS = all_text(PRODUCT_COLUMNS)
RAW_ORDERS = all_text(ORDER_COLUMNS)

CLEAN_CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("registration_date", DateType()),
    ]
)
CLEAN_PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
    ]
)
CLEAN_ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("discount", DoubleType()),
        StructField("order_date", DateType()),
    ]
)

# The three raw inputs of a run: logical name -> (file stem, raw schema).
RAW_INPUTS = {
    "customers": ("shop_customers", RAW_CUSTOMERS),
    "products": ("shop_products", RAW_PRODUCTS),
    "orders": ("shop_orders", RAW_ORDERS),
}
ORDER_BATCH = ("shop_order_batch", RAW_ORDERS)

# Reporting columns of the master export, in output order.
MASTER_COLUMNS = (
    "order_id", "order_date", "year_month", "order_year", "order_month", "order_day",
    "order_dayofweek", "customer_id", "customer_name", "city", "state", "product_id",
    "product_name", "category", "quantity", "price", "discount", "revenue",
)
