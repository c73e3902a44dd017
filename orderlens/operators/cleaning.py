"""Cleaning of the raw customer, product and order tables.

Each table goes through the same three steps, in this order:

1. exact repeated rows collapse and one row per id survives (``keys.survivors``);
2. the survivor's text is normalised and typed, and a reason is attached if it
   fails a check;
3. survivors without a reason form the clean table.

Deduplication comes before validation on purpose: an invalid row can displace a
valid one with the same id, and the id then vanishes. ``rejected_rows`` accounts
for every raw row that does not reach the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlens.functions import parse, text
from orderlens.operators.keys import join_null_safe, replicate, survivors
from orderlens.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS

REASON = "reason"

CUSTOMER_REASONS = ("missing_id", "missing_name", "bad_date")
PRODUCT_REASONS = ("bad_price", "missing_id")
ORDER_REASONS = ("bad_quantity", "bad_discount", "bad_date", "missing_id")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows (NULLs compare equal)."""
    return df.dropDuplicates()


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL (and, for doubles, NaN) in each named column with its default."""
    return df.fillna(defaults)


def require_columns(df: DataFrame, columns) -> DataFrame:
    """Keep rows where every named column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def range_filter(df: DataFrame, column: str, low=None, high=None, low_inclusive: bool = True,
                 high_inclusive: bool = True) -> DataFrame:
    """Keep rows whose ``column`` lies within the bounds; NULL never passes."""
    c = F.col(column)
    cond = c.isNotNull()
    if low is not None:
        cond = cond & ((c >= low) if low_inclusive else (c > low))
    if high is not None:
        cond = cond & ((c <= high) if high_inclusive else (c < high))
    return df.where(cond)


def normalize_text(df: DataFrame, column: str, collapse: bool = False, title: bool = False) -> DataFrame:
    """Trim spaces from ``column``; optionally squeeze white-space runs first and
    title-case after."""
    c = F.col(column)
    if collapse:
        c = text.squeeze_whitespace(c)
    c = text.trim_spaces(c)
    if title:
        c = text.title_case(c)
    return df.withColumn(column, c)


def coerce_numeric(df: DataFrame, types: dict) -> DataFrame:
    """Type text columns as numbers: ``double`` keeps the value, ``int`` and
    ``long`` truncate toward zero. Text not written as a number, and whole
    numbers out of the type's range, become NULL."""
    cols = {}
    for column, kind in types.items():
        v = parse.number(F.col(column))
        if kind in ("int", "long"):
            limit = parse.INT_MAX if kind == "int" else 2 ** 63 - 1
            v = F.when((v > -limit - 2) & (v < limit + 1), v.try_cast(kind))
        cols[column] = v
    return df.withColumns(cols)


def parse_dates(df: DataFrame, column: str) -> DataFrame:
    """Type ``column`` as a date written yyyy-MM-dd and drop rows where it is not one."""
    return df.withColumn(column, parse.strict_date(F.col(column))).where(F.col(column).isNotNull())


def _first_reason(*checks) -> F.Column:
    """The first failing check's name, NULL when every check passes."""
    expr = None
    for failed, name in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def assess_customers(raw: DataFrame) -> DataFrame:
    """Survivor per customer_id with its typed clean values (``clean_*``) and reason."""
    s = survivors(raw, "customer_id", CUSTOMER_COLUMNS)
    name = text.trim_spaces(F.col("customer_name"))
    reg = parse.strict_date(F.col("registration_date"))
    return s.withColumns(
        {
            "clean_customer_name": text.title_case(name),
            "clean_city": F.coalesce(text.trim_spaces(F.col("city")), F.lit(text.UNKNOWN)),
            "clean_state": text.state_name(F.col("state")),
            "clean_registration_date": reg,
            REASON: _first_reason(
                (F.col("customer_id").isNull(), "missing_id"),
                (name.isNull(), "missing_name"),
                (reg.isNull(), "bad_date"),
            ),
        }
    )


def assess_products(raw: DataFrame) -> DataFrame:
    """Survivor per product_id with its typed clean values (``clean_*``) and reason."""
    s = survivors(raw, "product_id", PRODUCT_COLUMNS)
    price = parse.price_value(F.col("price"))
    return s.withColumns(
        {
            "clean_product_name": text.title_case(
                text.trim_spaces(F.coalesce(F.col("product_name"), F.lit(text.UNKNOWN_PRODUCT)))
            ),
            "clean_category": text.category_name(F.col("category")),
            "clean_price": price,
            REASON: _first_reason(
                (price.isNull(), "bad_price"),
                (F.col("product_id").isNull(), "missing_id"),
            ),
        }
    )


def check_orders(rows: DataFrame) -> DataFrame:
    """Typed clean values (``clean_*``) and the first failing reason of order rows
    that are already one per order_id (batch survivors or first arrivals of a stream)."""
    qty = parse.quantity_value(F.col("quantity"))
    disc = parse.discount_value(F.col("discount"))
    day = parse.strict_date(F.col("order_date"))
    missing_id = F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull()
    return rows.withColumns(
        {
            "clean_quantity": qty,
            "clean_discount": disc,
            "clean_order_date": day,
            REASON: _first_reason(
                (qty.isNull(), "bad_quantity"),
                (~parse.discount_ok(disc), "bad_discount"),
                (day.isNull(), "bad_date"),
                (missing_id, "missing_id"),
            ),
        }
    )


def assess_orders(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """Survivor per order_id with its typed clean values (``clean_*``) and reason, and optionally the id's row count."""
    return check_orders(survivors(raw, "order_id", ORDER_COLUMNS, count_as))


def _passing(assessed: DataFrame, key: str, columns) -> DataFrame:
    # Ids are kept exactly as received; other columns take their clean value.
    typed = set(assessed.columns)
    return assessed.where(F.col(REASON).isNull()).select(
        *[F.col(f"clean_{c}").alias(c) if f"clean_{c}" in typed else F.col(c) for c in columns]
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One clean row per surviving customer_id:
    customer_id, customer_name, city, state, registration_date."""
    return _passing(assess_customers(raw), "customer_id", CUSTOMER_COLUMNS)


def clean_products(raw: DataFrame) -> DataFrame:
    """One clean row per surviving product_id: product_id, product_name, category, price."""
    return _passing(assess_products(raw), "product_id", PRODUCT_COLUMNS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """One clean row per surviving order_id:
    order_id, customer_id, product_id, quantity, discount, order_date."""
    return _passing(assess_orders(raw), "order_id", ORDER_COLUMNS)


def passing_orders(checked: DataFrame) -> DataFrame:
    """The clean order rows of ``check_orders`` output."""
    return _passing(checked, "order_id", ORDER_COLUMNS)


def rejected_rows(raw: DataFrame, assessed: DataFrame, key: str, columns, repeated: DataFrame | None = None) -> DataFrame:
    """Every raw row that does not reach the clean table, with the reason.

    Within a group of identical raw rows one copy is the candidate and the others
    are ``duplicate_row``; candidates that lose the survivor choice for their id
    are ``duplicate_key``; a survivor that fails a check carries its reason.
    Rejected rows plus clean rows equal the raw rows. Most ids come once, so only the
    rows of repeated ids are told apart. Identical rows are counted by aggregation and
    re-expanded by ``replicate``, so a heavily repeated row never sits on one task.
    ``repeated`` optionally has the keys that come more than once, to save counting them.
    """
    columns = list(columns)
    others = [c for c in columns if c != key]
    failed = assessed.where(F.col(REASON).isNotNull()).select(*columns, REASON)
    if repeated is None:
        repeated = raw.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1).select(key)
    distinct = join_null_safe(raw, repeated, [key], "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    chosen = survivors(distinct, key, columns).select(key, F.struct(*others).alias("__survivor"))
    marked = join_null_safe(distinct, chosen, [key], "left")
    repeats = replicate(
        marked.select(*columns, (F.col("__copies") - 1).alias("__n")), "__n"
    ).withColumn(REASON, F.lit("duplicate_row"))
    losers = marked.where(~F.struct(*others).eqNullSafe(F.col("__survivor"))).select(*columns, F.lit("duplicate_key").alias(REASON))
    return repeats.unionByName(losers).unionByName(failed)


def rejected_customers(raw: DataFrame) -> DataFrame:
    return rejected_rows(raw, assess_customers(raw), "customer_id", CUSTOMER_COLUMNS)


def rejected_products(raw: DataFrame) -> DataFrame:
    return rejected_rows(raw, assess_products(raw), "product_id", PRODUCT_COLUMNS)


def rejected_orders(raw: DataFrame) -> DataFrame:
    return rejected_rows(raw, assess_orders(raw), "order_id", ORDER_COLUMNS)
