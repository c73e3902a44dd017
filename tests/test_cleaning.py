import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning, quality
from orderlens.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from tests.fixtures import frames


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_clean_customers(spark, ansi):
    c, _, _ = frames(spark)
    rows = {r.customer_id: r for r in cleaning.clean_customers(c).collect()}
    assert sorted(rows) == ["C1", "C2", "C3", "C6"]
    assert rows["C1"].customer_name == "Ann Lee" and rows["C1"].state == "Texas" and rows["C1"].city == "Austin"
    assert rows["C2"].customer_name == "Bo O'neil" and rows["C2"].city == "Unknown" and rows["C2"].state == "New York"
    assert rows["C3"].state == "Unknown"
    assert rows["C6"].state == "Oklahoma"
    assert rows["C1"].registration_date == datetime.date(2020, 1, 15)


def test_clean_products(spark, ansi):
    _, p, _ = frames(spark)
    rows = {r.product_id: r for r in cleaning.clean_products(p).collect()}
    assert sorted(rows) == ["P1", "P2", "P3"]
    assert (rows["P1"].product_name, rows["P1"].category, rows["P1"].price) == ("Usb-c Hub", "Electronics", 100.0)
    assert (rows["P2"].product_name, rows["P2"].category, rows["P2"].price) == ("Unknown Product", "Home & Kitchen", 10.1)


def test_clean_orders(spark, ansi):
    _, _, o = frames(spark)
    rows = {r.order_id: r for r in cleaning.clean_orders(o).collect()}
    assert sorted(rows) == [f"O0{i}" for i in range(1, 10)]
    assert rows["O03"].quantity == 3
    assert rows["O04"].discount == 0.0
    assert rows["O06"].discount == 1.0


def test_rejections_account_for_every_raw_row(spark):
    c, p, o = frames(spark)
    for raw, clean, reject in (
        (c, cleaning.clean_customers, cleaning.rejected_customers),
        (p, cleaning.clean_products, cleaning.rejected_products),
        (o, cleaning.clean_orders, cleaning.rejected_orders),
    ):
        assert reject(raw).count() + clean(raw).count() == raw.count()
    reasons = {r.order_id: r.reason for r in cleaning.rejected_orders(o).collect()}
    assert reasons == {"O01": "duplicate_row", "O10": "bad_quantity", "O11": "bad_quantity",
                       "O12": "bad_discount", "O13": "bad_date", "O14": "missing_id"}
    creasons = sorted((r.customer_id or "", r.reason) for r in cleaning.rejected_customers(c).collect())
    assert creasons == [("", "missing_id"), ("C1", "duplicate_row"), ("C4", "missing_name"), ("C5", "bad_date")]


def test_single_purpose_cases(spark):
    # Made-up rows, one odd case each.
    customers = spark.createDataFrame([
        ("K1", "a", "x", "NC", "2023-02-30"),
        ("K2", "b", "x", " nc ", "2020-01-01"),
        ("K3", "", "", "N/A", "2020-01-01"),
        ("K4", "c", "x", "dc", "2022-1-5"),
        ("K5", "d", "x", "ca", "2021-12-31"),
        ("K5", "e", "x", "ca", "2021-12-31"),
    ], RAW_CUSTOMERS)
    rows = {r.customer_id: r for r in cleaning.clean_customers(customers).collect()}
    assert sorted(rows) == ["K2", "K3", "K5"]
    assert rows["K2"].state == "Nc"
    assert (rows["K3"].customer_name, rows["K3"].city, rows["K3"].state) == ("", "", "N/a")
    assert rows["K5"].customer_name == "D" and rows["K5"].state == "California"

    products = spark.createDataFrame([
        ("Q1", "a", None, "5"), ("Q2", "b", "x", "NaN"), ("Q3", "c", "x", "Infinity"),
        ("Q4", "d", "x", "1,299.00"), ("Q5", "e", "x", "$45.00"), ("Q6", "  ", "\tGarden\t\tTools ", "1e2"),
    ], RAW_PRODUCTS)
    rows = {r.product_id: r for r in cleaning.clean_products(products).collect()}
    assert sorted(rows) == ["Q1", "Q6"]
    assert rows["Q1"].category is None
    assert (rows["Q6"].product_name, rows["Q6"].category, rows["Q6"].price) == ("", "Garden Tools", 100.0)

    orders = spark.createDataFrame([
        ("R1", "c", "p", " 3", "10%", "2023-01-01"), ("R2", "c", "p", "1e2", "n/a", "2023-01-01"),
        ("R3", "c", "p", "3.7", "0,1", "2023-01-01"), ("R4", "c", "p", "two", "0", "2023-01-01"),
        ("R5", "c", "p", "99999999999", "0", "2023-01-01"), ("R6", "c", "p", "-1", "0", "2023-01-01"),
        ("R7", "c ", "p", "4 ", ".1", "2023-01-01"), ("R8", "c", "p", "1", "-0.1", "2023-01-01"),
    ], RAW_ORDERS)
    rows = {r.order_id: r for r in cleaning.clean_orders(orders).collect()}
    assert sorted(rows) == ["R1", "R2", "R3", "R7"]
    assert [rows[k].quantity for k in ("R1", "R2", "R3", "R7")] == [3, 100, 3, 4]
    assert rows["R7"].customer_id == "c " and rows["R7"].discount == pytest.approx(0.1)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], RAW_ORDERS)
    assert cleaning.clean_orders(empty).count() == 0
    assert cleaning.rejected_orders(empty).count() == 0
    rep = quality.duplicate_report({"t": empty}).collect()[0]
    assert (rep.row_count, rep.distinct_rows, rep.conflicting_ids) == (0, 0, 0)


def test_cleaning_is_idempotent(spark):
    c, p, o = frames(spark)
    once = cleaning.clean_customers(c)
    again = cleaning.clean_customers(once.select(*[F.col(x).cast("string") for x in once.columns]))
    assert sorted(once.collect()) == sorted(again.collect())


def test_profile_and_spelling_maps(spark):
    c, p, o = frames(spark)
    prof = {(r.table_name, r.column_name): r for r in quality.raw_inspection({"c": c, "o": o}).collect()}
    assert prof[("c", "customer_name")].null_count == 1 and prof[("c", "customer_name")].row_count == 8
    assert prof[("o", "discount")].null_count == 1 and prof[("o", "discount")].column_type == "string"
    states = {r.raw_state: (r.clean_state, r.raw_rows) for r in quality.state_spelling_map(c).collect()}
    assert states["tx"] == ("Texas", 2) and states[None] == ("Unknown", 1)
    cats = {r.raw_category: r.clean_category for r in quality.category_spelling_map(p).collect()}
    assert cats["home  &  kitchen"] == "Home & Kitchen"
    dup = {r.table_name: r for r in quality.duplicate_report({"o": o}).collect()}["o"]
    assert (dup.row_count, dup.distinct_rows, dup.null_ids, dup.distinct_ids, dup.conflicting_ids) == (15, 14, 0, 14, 0)


def test_revenue_rounds_per_line(spark):
    from orderlens.functions.money import line_revenue, money_ratio
    df = spark.createDataFrame([(1, 10.10, 0.05), (3, 100.0, 0.1)], "q int, p double, d double")
    got = [r.r for r in df.select(line_revenue(F.col("q"), F.col("p"), F.col("d")).alias("r")).collect()]
    assert got == [Decimal("9.60"), Decimal("270.00")]
    ratio = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("1.00"), 3)], "t decimal(38,2), n long")
    assert [r.a for r in ratio.select(money_ratio(F.col("t"), F.col("n")).alias("a")).collect()] == [
        Decimal("0.03"), Decimal("0.33")]


def test_reusable_steps(spark):
    # Made-up rows for the small cleaning steps.
    df = spark.createDataFrame([("a", None, 1.0), ("a", None, 1.0), ("b", "x", float("nan")), (None, "y", -2.0)],
                               "k string, s string, v double")
    assert cleaning.dedup_rows(df).count() == 3
    filled = cleaning.fill_defaults(df, {"s": "Unknown", "v": 0.0}).collect()
    assert {r.s for r in filled} == {"Unknown", "x", "y"} and 0.0 in {r.v for r in filled}
    assert cleaning.require_columns(df, ["k", "s"]).count() == 1
    assert cleaning.range_filter(df, "v", low=0, low_inclusive=False).count() == 3
    assert cleaning.range_filter(df, "v", low=-5, high=0).count() == 1


def test_dataframe_level_steps(spark):
    # Made-up raw values for the single-column steps.
    df = spark.createDataFrame([("  a\t\tb  ", "3.9", "-2", "2023-01-31"), ("x", "1e2", "99999999999", "2023-02-30"),
                                (None, "two", "7", "2022-1-5")], "t string, q string, n string, d string")
    t = [r.t for r in cleaning.normalize_text(df, "t", collapse=True, title=True).collect()]
    assert t == ["A B", "X", None]
    nums = cleaning.coerce_numeric(df, {"q": "double", "n": "int"}).collect()
    assert [r.q for r in nums] == [3.9, 100.0, None] and [r.n for r in nums] == [-2, None, 7]
    assert [r.d.isoformat() for r in cleaning.parse_dates(df, "d").collect()] == ["2023-01-31"]
