"""SQL access: the clean tables and the enriched fact as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, enriched: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Expose ``orders_enriched``, ``customers`` and ``products`` to ``spark.sql``."""
    enriched.createOrReplaceTempView("orders_enriched")
    customers.createOrReplaceTempView("customers")
    products.createOrReplaceTempView("products")
