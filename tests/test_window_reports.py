"""The registered window reports against plain windows over the same fact."""

from pyspark.sql import Window, functions as F
from orderlens.plans import reports
from tests.conftest import data_dir


def _tie():
    return F.xxhash64("order_id")


def test_customer_order_timeline(spark):
    d = data_dir("sf0.001")
    got = reports.customer_order_timeline(spark, d)
    fact = reports.fact(spark, d)
    w = Window.partitionBy("customer_id").orderBy("order_date", _tie(), "order_id")
    day = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    earlier = Window.partitionBy("customer_id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    brute = fact.select(
        "order_id", F.row_number().over(w).alias("s"), (day - F.max(day).over(earlier)).alias("g"),
        F.lag("revenue").over(w).alias("p"), F.lead("revenue").over(w).alias("x"),
    )
    a = sorted(tuple(r) for r in got.select("order_id", "order_seq", "days_since_prev_date",
                                            "prev_order_revenue", "next_order_revenue").collect())
    b = sorted(tuple(r) for r in brute.collect())
    assert a == b
