import shutil
import tempfile
from collections import defaultdict
from orderlens.plans import reports
from tests.conftest import data_dir

# Made-up later delivery for the hand-made shop.
BATCH = [
    ("O01", "C1", "P1", "5", "0.10", "2023-01-01"),   # restated quantity
    ("O02", "C1", "P2", "1", "0.05", "2023-01-01"),   # repeated unchanged
    ("O20", "C2", "P3", "1", "0", "2023-07-01"),      # new order
    ("O21", "C2", "P3", "two", "0", "2023-07-01"),    # rejected by cleaning
    ("O05", "C4", "P1", "1", "0", "2023-08-01"),      # moved to another month
]


def test_unique_customers_of_any_period(spark):
    shop = data_dir("sf0.001")
    exact = defaultdict(set)
    orders = reports.sales(spark, shop).select("year_month", "customer_id").collect()
    for month, customer in orders:
        exact[month].add(customer)
    months = sorted(exact)
    got = reports.unique_customers_any_period(spark, shop).collect()
    assert [(r.from_month, r.to_month) for r in got] == [(a, b) for i, a in enumerate(months) for b in months[i:]]
    for r in got:
        customers = set().union(*[exact[m] for m in months if r.from_month <= m <= r.to_month]) - {None}
        assert abs(r.approx_customers - len(customers)) <= 0.05 * len(customers)
        assert r.order_count == sum(r.from_month <= m <= r.to_month for m, _ in orders)
