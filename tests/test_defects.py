from pyspark.sql import functions as F

from orderlens.functions.text import STATE_CODES
from orderlens.operators import cleaning
from orderlens.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tests import defects


def _orders(spark, n=4000):
    # Made-up clean orders to corrupt.
    return spark.range(n).select(
        F.format_string("ORD%08d", "id").alias("order_id"),
        F.format_string("CUST%05d", F.col("id") % 300).alias("customer_id"),
        F.format_string("PROD%05d", F.col("id") % 40).alias("product_id"),
        (F.col("id") % 9 + 1).cast("string").alias("quantity"),
        F.lit("0.1").alias("discount"),
        F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 365).cast("int")), "yyyy-MM-dd")
        .alias("order_date"),
    )


def test_injection_is_deterministic_and_partition_independent(spark):
    base = _orders(spark)
    a = defects.inject_nulls(base, "quantity", 0.05)
    b = defects.inject_nulls(base.repartition(7), "quantity", 0.05)
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.where(F.col("quantity").isNull()).count()
    assert 100 < n < 300


def test_cleaning_removes_injected_defects(spark):
    base = spark.createDataFrame(_orders(spark).collect(), RAW_ORDERS)
    dirty = defects.inject_duplicates(base, 0.03)
    dirty = defects.inject_invalid_values(dirty, "quantity", ["0", "-3", "two"], 0.02)
    dirty = defects.inject_invalid_values(dirty, "discount", ["1.5", "-0.1"], 0.01)
    dirty = defects.inject_invalid_values(dirty, "order_date", ["N/A", "2023-02-30"], 0.01)
    dirty = defects.inject_orphan_keys(dirty, "customer_id", "CUSTX", 0.02)
    assert dirty.count() > base.count()
    clean = cleaning.clean_orders(dirty)
    bad = dirty.where(F.col("quantity").isin("0", "-3", "two") | F.col("discount").isin("1.5", "-0.1")
                      | F.col("order_date").isin("N/A", "2023-02-30")).select("order_id").distinct()
    assert clean.count() == base.count() - bad.count()
    assert clean.where(F.col("customer_id").startswith("CUSTX")).count() > 0


def test_format_noise_is_undone_by_state_cleaning(spark):
    names = sorted(STATE_CODES.values())
    rows = [(f"C{i:04d}", "A B", "X", names[i % len(names)], "2020-01-01") for i in range(600)]
    df = spark.createDataFrame(rows, RAW_CUSTOMERS)
    noisy = defects.inject_format_noise(df, "state", 0.5, aliases={v: k for k, v in STATE_CODES.items()})
    assert noisy.where(F.length("state") == 2).count() > 0
    back = {r.customer_id: r.state for r in cleaning.clean_customers(noisy).collect()}
    assert back == {r[0]: r[3] for r in rows}
