"""orderlens: a PySpark engine for retail order data.

It cleans dirty customer, product and order tables, joins them into one order
fact with revenue, calendar and ranking features, computes business KPIs and
the tables behind a BI dashboard, merges late order batches, keeps live
aggregates over a stream of raw orders, and writes everything as Parquet and CSV.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions. Money is exact decimal, rows never travel through the
driver, and hot keys (one customer holding a large share of the orders) are
split before any per-key ordering.
"""

__version__ = "0.1.0"
