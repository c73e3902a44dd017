"""KPIs derived from the one-pass summary equal the KPIs computed on the fact."""

import pytest

from orderlens.operators import cleaning, enrich, kpi_summary, kpis
from orderlens.plans import reports
from tests.conftest import data_dir
from tests.fixtures import frames

PAIRS = [
    ("total_revenue", False), ("monthly_revenue", False), ("revenue_by_state", False),
    ("revenue_by_category", False), ("top_customers", False), ("top_products", False),
    ("category_units", False), ("average_order_value", False), ("customer_spend", False),
    ("customers_without_orders", True), ("products_never_sold", True), ("monthly_growth", False),
    ("daily_sales", False),
]


def _check(cc, cp, fact):
    summary = kpi_summary.kpi_summary(fact).cache()
    for name, needs_dim in PAIRS:
        direct, derived = getattr(kpis, name), getattr(kpi_summary, name)
        if needs_dim:
            dim = cc if name == "customers_without_orders" else cp
            a, b = direct(dim, fact), derived(dim, summary)
        else:
            a, b = direct(fact), derived(summary)
        assert a.columns == b.columns, name
        assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()], name
    summary.unpersist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_kpis_equal_direct(spark, scale):
    cc, cp, co = reports.clean_tables(spark, data_dir(scale))
    _check(cc, cp, enrich.order_fact(cc, cp, co))


def test_summary_kpis_on_hand_made_and_empty(spark):
    c, p, o = frames(spark)
    cc, cp, co = cleaning.clean_customers(c), cleaning.clean_products(p), cleaning.clean_orders(o)
    fact = enrich.order_fact(cc, cp, co)
    _check(cc, cp, fact)
    _check(cc, cp, fact.where("false"))


def test_every_kpi_reads_the_cached_summary(spark):
    c, p, o = frames(spark)
    cc, cp, co = cleaning.clean_customers(c), cleaning.clean_products(p), cleaning.clean_orders(o)
    summary = kpi_summary.kpi_summary(enrich.order_fact(cc, cp, co)).cache()
    for name in [name for name, needs_dim in PAIRS if not needs_dim]:
        leaves = getattr(kpi_summary, name)(summary)._jdf.queryExecution().withCachedData().collectLeaves()
        assert {leaves.apply(n).nodeName() for n in range(leaves.size())} == {"InMemoryRelation"}, name
    summary.unpersist()
