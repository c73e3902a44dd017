"""A small hand-made shop, built by the tests. Every row is made up for the
test; None stands for an empty field in the delivered file."""

from orderlens.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS

CUSTOMERS = [
    ("C1", "  ann LEE ", "Austin", "tx", "2020-01-15"),
    ("C1", "  ann LEE ", "Austin", "tx", "2020-01-15"),
    ("C2", "Bo O'NEIL", None, "NEW YORK", "2019-06-01"),
    ("C3", "Cy Diaz", "Reno", None, "2021-03-09"),
    ("C4", None, "Miami", "FL", "2020-02-02"),
    ("C5", "Di Fox", "Salem", "OR", "13/32/2022"),
    ("C6", "Ed Gray", "Tulsa", "oklahoma", "2018-11-30"),
    (None, "No Key", "Boise", "ID", "2020-01-01"),
]

PRODUCTS = [
    ("P1", "USB-C Hub", "ELECTRONICS", "100.00"),
    ("P1", "USB-C Hub", "ELECTRONICS", "100.00"),
    ("P2", None, "home  &  kitchen", "10.10"),
    ("P3", "Desk Lamp", "Office Supplies", "50.00"),
    ("P4", "Stapler", "Office Supplies", "-1.0"),
    ("P5", "Blender", "Home & Kitchen", None),
]

ORDERS = [
    ("O01", "C1", "P1", "3", "0.10", "2023-01-01"),
    ("O01", "C1", "P1", "3", "0.10", "2023-01-01"),
    ("O02", "C1", "P2", "1", "0.05", "2023-01-01"),
    ("O03", "C2", "P1", "3.0", "0.1", "2023-02-15"),
    ("O04", "C3", "P2", "2", None, "2023-02-28"),
    ("O05", "C4", "P1", "1", "0", "2023-04-10"),
    ("O06", "C99", "P1", "1", "1.0", "2023-05-05"),
    ("O07", "C2", "P1", "2", "0.25", "2023-06-30"),
    ("O08", "C6", "P4", "1", "0", "2023-03-01"),
    ("O09", "C1", "P99", "1", "0", "2023-03-02"),
    ("O10", "C1", "P1", "0", "0", "2023-03-03"),
    ("O11", "C1", "P1", None, "0", "2023-03-04"),
    ("O12", "C1", "P1", "1", "1.5", "2023-03-05"),
    ("O13", "C1", "P1", "1", "0", "N/A"),
    ("O14", None, "P1", "1", "0", "2023-03-06"),
]


def frames(spark):
    return (
        spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS),
        spark.createDataFrame(PRODUCTS, RAW_PRODUCTS),
        spark.createDataFrame(ORDERS, RAW_ORDERS),
    )
