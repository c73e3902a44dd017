"""Readers for the raw and clean tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.schemas import ORDER_BATCH, RAW_INPUTS
from orderlens.sources.sinks import RAW_CSV_OPTIONS


def read_table(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read one table. A missing input fails with FileNotFoundError naming the path.

    With ``schema`` the reader never infers types, so one odd value (``N/A`` in a
    date column) cannot change a column's type. In a CSV file an empty field is
    NULL, quoted or not.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**RAW_CSV_OPTIONS)
    if options:
        reader = reader.options(**options)
    try:
        return reader.load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input table not found: {path}") from exc
        raise


def raw_path(data_dir: str, stem: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{stem}.{fmt}"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw ``customers``, ``products`` or ``orders`` from ``data_dir`` as all text."""
    stem, schema = RAW_INPUTS[name]
    return read_table(spark, raw_path(data_dir, stem, fmt), schema, fmt)


def read_raw_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet"):
    """The three raw inputs as (customers, products, orders)."""
    return tuple(read_raw(spark, data_dir, n, fmt) for n in ("customers", "products", "orders"))


def read_order_batch(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The later delivery of order rows, same all-text columns as the orders."""
    stem, schema = ORDER_BATCH
    return read_table(spark, raw_path(data_dir, stem, fmt), schema, fmt)
