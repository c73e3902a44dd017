"""Exact money arithmetic on decimals.

Revenue is computed per line in decimal and rounded half away from zero to
cents before any sum, so totals never depend on row order. Ratios (averages,
growth, shares) are rounded from their exact integer form, which avoids the
double rounding of a decimal division followed by ``round``.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, functions as F

from orderlens.schemas import MONEY, TOTAL

#: Digits of nearly all prices (up to 10^15) and discounts. Quantity x price then fits
#: 38 digits exactly; its whole and its fractional part are discounted apart.
PRICE_DECIMAL = "decimal(27,12)"
DISCOUNT_DECIMAL = "decimal(11,10)"
#: Digits in each half of a long number, so that the product of two halves is a decimal too.
HALF = 18


def line_revenue(quantity: Column, price: Column, discount: Column) -> Column:
    """quantity x price x (1 - discount), rounded half away from zero to cents.

    Exact on the values as written, for every finite price and for discounts from 0 to 1
    with up to 36 decimal places. NULL where the result is too large for a money column.
    """
    gross = quantity.cast("decimal(10,0)") * price.try_cast(PRICE_DECIMAL)
    keep = (F.lit(1).cast("decimal(1,0)") - discount.cast(DISCOUNT_DECIMAL)).cast(DISCOUNT_DECIMAL)
    whole = F.floor(gross).cast("decimal(26,0)")
    part = (gross - whole).cast("decimal(13,12)")
    cents = F.floor((whole * keep).cast("decimal(38,10)"), F.lit(2)).cast("decimal(30,2)")
    rest = (whole * keep - cents).cast("decimal(12,10)") + part * keep
    # A double written with more digits than a type keeps doesn't come back from it unchanged.
    short = (price.try_cast(PRICE_DECIMAL).cast("double") == price) & (discount.cast(DISCOUNT_DECIMAL).cast("double") == discount)
    return F.when(short, (cents + F.round(rest, 2).cast("decimal(4,2)")).try_cast(MONEY)).otherwise(_long_revenue(quantity, price, discount))


def _named(values: dict[str, Column], use: Callable[[Column], Column]) -> Column:
    """``use`` of some values that are computed once, however often it reads them."""
    return F.transform(F.array(F.struct(*[v.alias(name) for name, v in values.items()])), use)[0]


def _long_revenue(quantity: Column, price: Column, discount: Column) -> Column:
    """``line_revenue`` for any number of digits.

    The digits of quantity x price and those of 1 - discount are multiplied in halves, as
    on paper, into one row of digits. Cut after a tenth of a cent, it rounds like the whole.
    """
    number = lambda digits: digits.try_cast("decimal(19,0)")
    halves = lambda c: (number(F.substring(c, 1, F.length(c) - HALF)), number(F.right(c, F.lit(HALF))))
    written = price.cast("string")  # such as 1.25E-7
    mantissa, exponent = F.substring_index(written, "E", 1), F.when(written.contains("E"), F.substring_index(written, "E", -1).try_cast("int")).otherwise(0)
    gross = quantity.cast("decimal(10,0)") * F.translate(mantissa, ".", "").try_cast("decimal(18,0)")
    keep = F.lit(1).cast("decimal(1,0)") - discount.cast("decimal(37,36)")
    digits = {
        "gross": F.lpad(gross.cast("string"), 2 * HALF, "0"), "keep": F.lpad(F.translate(keep.cast("string"), ".", ""), 2 * HALF + 1, "0"),
        "places": F.length(F.substring_index(mantissa, ".", -1)) - exponent}

    def multiplied(x: Column) -> Column:
        (a, b), (c, d) = halves(x["gross"]), halves(x["keep"])
        return _named({"high": a * c, "low": F.lpad((b * d).cast("string"), 2 * HALF + 1, "0"), "cross": a * d + b * c, "places": x["places"]}, carried)

    def carried(x: Column) -> Column:
        carry, low = halves(x["low"])
        return _named({"high": x["high"], "cross": F.lpad((x["cross"] + carry).cast("string"), 2 * HALF + 2, "0"), "low": F.right(x["low"], F.lit(HALF)), "places": x["places"]}, joined)

    def joined(x: Column) -> Column:
        whole = (x["high"] + F.substring(x["cross"], 1, HALF + 2).try_cast("decimal(20,0)")).cast("string")
        return _named({"all": F.concat(whole, F.right(x["cross"], F.lit(HALF)), x["low"]), "kept": F.length(whole) - x["places"] + 3}, rounded)

    def rounded(x: Column) -> Column:
        tenths = F.rpad(x["all"], x["kept"], "0").try_cast("decimal(20,0)")
        return F.when(x["kept"] <= 0, F.lit(0).cast(MONEY)).otherwise(F.round(tenths * F.lit(Decimal("0.001")), 2).try_cast(MONEY))

    return _named(digits, multiplied)


def gross_value(quantity: Column, price: Column) -> Column:
    """quantity x price rounded half away from zero to cents; NULL where too large for a money column."""
    return line_revenue(quantity, price, F.lit(0.0))


def money_sum(c: Column) -> Column:
    """Exact sum of a money column as decimal(38,2)."""
    return F.sum(c).cast(TOTAL)


def _cents(amount: Column) -> Column:
    return (amount.cast(TOTAL) * 100).cast("decimal(38,0)")


def _from_units(units: Column, scale: str) -> Column:
    return units.cast("decimal(36,0)") * F.lit(Decimal(scale))


def rounded_quotient(num: Column, den: Column) -> Column:
    """num / den for whole numbers, rounded half away from zero to a whole number.

    NULL when ``den`` is 0 or NULL.
    """
    a = F.abs(num)
    b = F.abs(den)
    q = F.call_function("div", a * 2 + b, b * 2)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(den != 0, q * sign)


def money_ratio(total: Column, count: Column) -> Column:
    """total / count rounded half away from zero to cents (an average order value)."""
    return _from_units(rounded_quotient(_cents(total), count.cast("decimal(20,0)")), "0.01").cast(TOTAL)


def percent_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100, rounded half away from zero to 2 places;
    NULL when previous is 0 or NULL."""
    num = (_cents(current) - _cents(previous)) * 10000
    return _from_units(rounded_quotient(num, _cents(previous)), "0.01").cast(TOTAL)


def percent_of(part: Column, whole: Column) -> Column:
    """part / whole x 100, rounded half away from zero to 2 places; NULL when whole is 0."""
    return _from_units(rounded_quotient(_cents(part) * 10000, _cents(whole)), "0.01").cast(TOTAL)
