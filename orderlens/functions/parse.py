"""Strict parsing of raw text into typed values; bad text becomes NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Plain or exponent decimal notation: '3', '3.0', '.1', '1e2', '-0.1'.
# Anything else ('two', '10%', '0,1', '$45.00', 'NaN') is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"
INT_MAX = 2147483647


def number(c: Column) -> Column:
    """Text as a double, spaces trimmed; NULL unless it is written as a number."""
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def strict_date(c: Column, fmt: str = DATE_FORMAT) -> Column:
    """A real calendar date written with 4, 2 and 2 digits; NULL otherwise
    ('2022-1-5', '2023-02-30', '2019/07/04' and '' are all NULL)."""
    return F.when(c.rlike(DATE_PATTERN), F.call_function("try_to_date", c, F.lit(fmt)))


def quantity_value(c: Column) -> Column:
    """Units ordered: the number truncated toward zero, NULL unless 1 to 2147483647."""
    q = number(c)
    return F.when((q >= 1) & (q < INT_MAX + 1), q.try_cast("int"))


def discount_value(c: Column) -> Column:
    """Fraction off the list price; NULL or unreadable text counts as 0.0."""
    return F.coalesce(number(c), F.lit(0.0))


def discount_ok(d: Column) -> Column:
    return d.between(0.0, 1.0)


def price_value(c: Column) -> Column:
    """Unit price; NULL unless a finite number above 0."""
    p = number(c)
    return F.when((p > 0) & (p < float("inf")), p)
