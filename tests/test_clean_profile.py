import pytest

from orderlens.plans import reports
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_agrees_with_the_audit(spark, scale):
    rows = reports.clean_table_profile(spark, data_dir(scale)).collect()
    audit = {f"{r.table_name}_clean": r.rows_after for r in reports.cleaning_audit(spark, data_dir(scale)).collect()}
    assert {r.table_name for r in rows} == set(audit)
    for r in rows:
        assert r.row_count == audit[r.table_name]
        assert r.null_count == 0 or (r.table_name, r.column_name) == ("products_clean", "category")
    types = {(r.table_name, r.column_name): r.column_type for r in rows}
    assert types["orders_clean", "quantity"] == "int"
    assert types["orders_clean", "order_date"] == "date"
    assert types["products_clean", "price"] == "double"
