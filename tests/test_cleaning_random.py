"""Random dirty order and customer rows, cleaned by Spark and by the DuckDB statements."""

import duckdb
import pandas as pd
from hypothesis import given, settings, strategies as st

from orderlens.operators import cleaning, duckdb_statements as sql
from orderlens.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tests.compare import rows_match

# Made-up raw values, chosen to sit on the edges of the parsing rules.
IDS = ["O1", "O2", "O3", "o1", "O1 ", None]
QUANTITIES = ["1", "3.0", " 3", "4 ", "1e2", "3.7", "two", "0", "-1", "99999999999", None, "NaN", "Infinity",
              "+5", ".5", "5.", "1E1", "--1", "", "2147483647", "2147483648"]
DISCOUNTS = ["0.1", ".1", "0", "10%", "n/a", "0,1", "1.5", "-0.1", "1", "1.0", None, "NaN", "0.30", "", " 0.2"]
DATES = ["2023-01-01", "2023-02-30", "2022-1-5", "2023/03/04", "N/A", "", "0000-00-00", "2024-02-29",
         "2023-02-29", None, "2023-12-31 ", "13/32/2022"]
NAMES = ["  ann LEE ", "Bo O'NEIL", "", "  ", None, "émile ÇA", "a  b"]
STATES = ["tx", "NC", " nc ", "N/A", "Tex.", "--", "District of Columbia", None, "", "new york", "CA "]
REG = ["2020-01-15", "2021-02-30", "2020-1-5", None, "N/A", "2019/07/04"]

orders = st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from(["C1", "C2", None]), st.sampled_from(["P1", None]),
                            st.sampled_from(QUANTITIES), st.sampled_from(DISCOUNTS), st.sampled_from(DATES)),
                  min_size=1, max_size=120)
customers = st.lists(st.tuples(st.sampled_from(["C1", "C2", "C3", None]), st.sampled_from(NAMES),
                               st.sampled_from(["Austin", None, "", "Reno "]), st.sampled_from(STATES),
                               st.sampled_from(REG)), min_size=1, max_size=60)


def _duck(table, columns, rows):
    con = duckdb.connect()
    con.register(table, pd.DataFrame(rows, columns=columns, dtype=object).astype("string"))
    return con


@settings(max_examples=5, deadline=None)
@given(orders)
def test_orders_agree(spark, rows):
    cols = [f.name for f in RAW_ORDERS.fields]
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    con = _duck("shop_orders", cols, rows)
    ok, msg = rows_match([tuple(r) for r in cleaning.clean_orders(raw).collect()], con.sql(sql.CLEAN_ORDERS_SQL).fetchall())
    assert ok, msg
    ok, msg = rows_match([tuple(r) for r in cleaning.rejected_orders(raw).collect()],
                         con.sql(sql.REJECTED_ORDERS_SQL).fetchall())
    assert ok, msg


@settings(max_examples=5, deadline=None)
@given(customers)
def test_customers_agree(spark, rows):
    cols = [f.name for f in RAW_CUSTOMERS.fields]
    raw = spark.createDataFrame(rows, RAW_CUSTOMERS)
    con = _duck("shop_customers", cols, rows)
    ok, msg = rows_match([tuple(r) for r in cleaning.clean_customers(raw).collect()],
                         con.sql(sql.CLEAN_CUSTOMERS_SQL).fetchall())
    assert ok, msg
    ok, msg = rows_match([tuple(r) for r in cleaning.rejected_customers(raw).collect()],
                         con.sql(sql.REJECTED_CUSTOMERS_SQL).fetchall())
    assert ok, msg


PRICES = ["1,299.00", "$45.00", "free", "NaN", "Infinity", "1e999", "0", "-1.0", "12.345", ".5", "5.", " 7 ",
          None, "19.99", "-99.99", "1e2", ""]
CATEGORIES = ["Audio & Video", "AUDIO & VIDEO", "  audio  &  video  ", "Audio\t&\tVideo", "home\ndecor",
              "home\r\n decor", None, "", "  ", "TOYS"]
PRODUCT_NAMES = ["USB-C hub", None, "", "  ", "lamp  ÉCLAIR", "x"]
products = st.lists(st.tuples(st.sampled_from(["P1", "P2", "p1", None]), st.sampled_from(PRODUCT_NAMES),
                              st.sampled_from(CATEGORIES), st.sampled_from(PRICES)), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(products)
def test_products_agree(spark, rows):
    from orderlens.schemas import RAW_PRODUCTS

    cols = [f.name for f in RAW_PRODUCTS.fields]
    raw = spark.createDataFrame(rows, RAW_PRODUCTS)
    con = _duck("shop_products", cols, rows)
    ok, msg = rows_match([tuple(r) for r in cleaning.clean_products(raw).collect()],
                         con.sql(sql.CLEAN_PRODUCTS_SQL).fetchall())
    assert ok, msg
    ok, msg = rows_match([tuple(r) for r in cleaning.rejected_products(raw).collect()],
                         con.sql(sql.REJECTED_PRODUCTS_SQL).fetchall())
    assert ok, msg
