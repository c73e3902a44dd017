import datetime
from decimal import Decimal as D

import pytest

from orderlens.operators import cleaning, dashboard, enrich, kpis, quality
from tests.fixtures import frames


@pytest.fixture(scope="module")
def shop(spark):
    c, p, o = frames(spark)
    cc, cp, co = cleaning.clean_customers(c), cleaning.clean_products(p), cleaning.clean_orders(o)
    return cc, cp, co, enrich.order_fact(cc, cp, co)


def test_fact_rows(shop):
    *_, fact = shop
    rows = {r.order_id: r for r in fact.collect()}
    assert sorted(rows) == ["O01", "O02", "O03", "O04", "O05", "O06", "O07"]
    assert [rows[k].revenue for k in sorted(rows)] == [D("270.00"), D("9.60"), D("270.00"), D("20.20"),
                                                         D("100.00"), D("0.00"), D("150.00")]
    assert [rows[k].order_dayofweek for k in sorted(rows)] == [1, 1, 4, 3, 2, 6, 6]
    assert [rows[k].order_week for k in sorted(rows)] == [52, 52, 7, 9, 15, 18, 26]
    assert rows["O05"].customer_name is None and rows["O06"].state is None
    assert rows["O01"].month_name == "Jan 2023" and rows["O01"].year_month == "2023-01"


def test_enriched_windows(shop):
    cc, cp, co, _ = shop
    rows = {r.order_id: r for r in enrich.orders_enriched(cc, cp, co).collect()}
    ranks = {k: (r.rank_in_category, r.dense_rank_in_category) for k, r in rows.items()}
    assert ranks == {"O01": (1, 1), "O03": (1, 1), "O07": (3, 2), "O05": (4, 3), "O06": (5, 4),
                     "O04": (1, 1), "O02": (2, 2)}
    assert sorted([rows["O01"].row_num_in_category, rows["O03"].row_num_in_category]) == [1, 2]
    assert [rows[k].row_num_in_category for k in ("O07", "O05", "O06", "O04", "O02")] == [3, 4, 5, 1, 2]
    assert (rows["O03"].prev_order_revenue, rows["O03"].next_order_revenue) == (None, D("150.00"))
    assert (rows["O07"].prev_order_revenue, rows["O07"].next_order_revenue) == (D("270.00"), None)
    # O01 and O02 share a date; either order is allowed.
    c1 = {(rows[k].prev_order_revenue, rows[k].next_order_revenue) for k in ("O01", "O02")}
    assert c1 in ({(None, D("9.60")), (D("270.00"), None)}, {(None, D("270.00")), (D("9.60"), None)})


def test_kpis(shop):
    cc, cp, _, fact = shop
    assert kpis.total_revenue(fact).collect()[0] == (D("819.80"), 7)
    assert kpis.average_order_value(fact).collect()[0] == (D("117.11"), D("819.80"), 7)
    assert [(r.year_month, r.monthly_revenue) for r in kpis.monthly_revenue(fact).collect()] == [
        ("2023-01", D("279.60")), ("2023-02", D("290.20")), ("2023-04", D("100.00")),
        ("2023-05", D("0.00")), ("2023-06", D("150.00"))]
    assert [(r.state, r.total_revenue) for r in kpis.revenue_by_state(fact).collect()] == [
        ("New York", D("420.00")), ("Texas", D("279.60")), ("Unknown", D("20.20"))]
    assert [tuple(r) for r in kpis.revenue_by_category(fact).collect()] == [
        ("Electronics", D("790.00"), 5, D("158.00")), ("Home & Kitchen", D("29.80"), 2, D("14.90"))]
    assert [tuple(r) for r in kpis.category_units(fact).collect()] == [
        ("Electronics", 10, D("790.00")), ("Home & Kitchen", 3, D("29.80"))]
    assert [r.customer_id for r in kpis.top_customers(fact).collect()] == ["C2", "C1", "C3"]
    assert [r.product_id for r in kpis.top_products(fact).collect()] == ["P1", "P2"]
    assert kpis.customer_spend(fact).collect()[0] == (D("163.96"), D("0.00"), D("420.00"))
    assert [r.customer_id for r in kpis.customers_without_orders(cc, fact).collect()] == ["C6"]
    assert [r.product_id for r in kpis.products_never_sold(cp, fact).collect()] == ["P3"]
    assert [r.growth_rate_pct for r in kpis.monthly_growth(fact).collect()] == [
        None, D("3.79"), D("-65.54"), D("-100.00"), None]
    assert kpis.daily_sales(fact).count() == 6
    stats = {r.column_name: r for r in kpis.summary_statistics(fact).collect()}
    assert stats["revenue"].n == 7 and stats["revenue"].mean == pytest.approx(819.8 / 7)
    assert stats["quantity"].max_value == 3.0


def test_dashboard(shop):
    cc, cp, _, fact = shop
    assert [(r.year_month, r.growth_pct) for r in dashboard.calendar_mom_growth(fact).collect()] == [
        ("2023-01", D("0.00")), ("2023-02", D("3.79")), ("2023-03", D("-100.00")), ("2023-04", D("0.00")),
        ("2023-05", D("-100.00")), ("2023-06", D("0.00"))]
    water = dashboard.revenue_waterfall(fact).collect()
    assert sum(r.change for r in water) == water[-1].closing_revenue
    assert dashboard.headline_measures(fact).collect()[0] == (D("819.80"), 7, 13, D("117.11"))
    sliced = dashboard.sliced_measures(fact, states=["Texas"]).collect()[0]
    assert sliced == (D("279.60"), 2, 4, D("139.80"))
    nothing = dashboard.sliced_measures(fact, years=[1999]).collect()[0]
    assert nothing == (D("0.00"), 0, 0, D("0.00"))
    unknown = dashboard.sliced_measures(fact, states=[None]).collect()[0]
    assert unknown.total_orders == 2
    assert dashboard.inactivity_counts(cc, cp, fact).collect()[0] == (1, 1)
    shares = {r.category: r.share_pct for r in dashboard.category_share(fact).collect()}
    assert shares == {"Electronics": D("96.36"), "Home & Kitchen": D("3.64")}
    assert [r.state for r in dashboard.top_states(fact, 1).collect()] == ["New York"]
    dates = dashboard.date_dimension(fact).collect()
    assert dates[0].order_date == datetime.date(2023, 1, 1) and len(dates) == 181
    prev = {r.period_start: r.prev_revenue for r in dashboard.period_comparison(fact, "quarter").collect()}
    assert prev[datetime.date(2023, 4, 1)] == D("569.80")
    bins = dashboard.orders_per_customer_bins(fact, 2).collect()
    assert sum(r.customers for r in bins) == 5
    orphans = {r.order_id: (r.unknown_product, r.unknown_customer)
               for r in quality.orphan_orders(cleaning.clean_orders(frames(fact.sparkSession)[2]), cp, cc).collect()}
    assert orphans == {"O05": (False, True), "O06": (False, True), "O08": (True, False), "O09": (True, False)}


def test_empty_fact(spark, shop):
    *_, fact = shop
    empty = fact.where("false")
    assert kpis.total_revenue(empty).collect()[0] == (None, 0)
    assert kpis.average_order_value(empty).collect()[0] == (None, None, 0)
    assert dashboard.headline_measures(empty).collect()[0] == (D("0.00"), 0, 0, D("0.00"))
    assert dashboard.date_dimension(empty).count() == 0
    assert dashboard.calendar_mom_growth(empty).count() == 0


def test_star_schema_keys(spark):
    from pyspark.sql import functions as F

    from orderlens.plans import reports
    from tests.conftest import data_dir

    star = dashboard.star_schema(reports.fact(spark, data_dir("odd")))
    fact = star["star_fact"]
    assert fact.count() == fact.select("order_id").distinct().count()
    for dim, key in (("customer_dimension", "customer_id"), ("product_dimension", "product_id"),
                     ("date_dimension", "order_date")):
        d = star[dim]
        assert d.count() == d.select(key).distinct().count(), dim
        assert fact.join(d, key, "left_anti").count() == 0, dim
    assert star["date_dimension"].agg(F.count(F.lit(1))).collect()[0][0] >= fact.select("order_date").distinct().count()
