"""Exact ratio rounding against Python's decimal arithmetic on random values."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from orderlens.functions.money import line_revenue, money_ratio, percent_change, percent_of

cents = st.integers(min_value=-10**13, max_value=10**13)


def _half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, cents, st.integers(min_value=1, max_value=10**7)), min_size=200, max_size=200))
def test_ratios_round_half_away_from_zero(spark, rows):
    data = [(Decimal(a) / 100, Decimal(b) / 100, n) for a, b, n in rows]
    df = spark.createDataFrame(data, "a decimal(38,2), b decimal(38,2), n long")
    got = df.select(
        money_ratio(F.col("a"), F.col("n")).alias("avg"),
        percent_change(F.col("a"), F.col("b")).alias("chg"),
        percent_of(F.col("a"), F.col("b")).alias("share"),
    ).collect()
    for (a, b, n), r in zip(data, got):
        assert r.avg == _half_up(a / n) if a >= 0 else r.avg == -_half_up(-a / n)
        if b == 0:
            assert r.chg is None and r.share is None
        else:
            exact = (a - b) / b * 100
            assert r.chg == (_half_up(exact) if exact >= 0 else -_half_up(-exact))
            share = a / b * 100
            assert r.share == (_half_up(share) if share >= 0 else -_half_up(-share))


def test_revenue_is_exact_for_long_discounts_small_and_large_prices(spark):
    rows = [(1, 1_000_000.0, 0.1234567), (2_000_000, 0.0000004, 0.0), (3, 2e12, 0.0), (1, 0.125, 0.0), (1, 0.01, 0.5), (7, 19.99, 0.15), (1, 1e300, 0.0), (1, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "q int, p double, d double")
    got = [r[0] for r in df.select(line_revenue(F.col("q"), F.col("p"), F.col("d"))).collect()]
    assert got == [Decimal("876543.30"), Decimal("0.80"), Decimal("6000000000000.00"), Decimal("0.13"), Decimal("0.01"), Decimal("118.94"), None, Decimal("0.00")]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10**9), st.integers(1, 10**12), st.integers(0, 10), st.integers(0, 10**7)), min_size=200, max_size=200))
def test_revenue_matches_decimal_arithmetic(spark, rows):
    data = [(q % 1000 + 1, float(Decimal(p).scaleb(-places)), float(Decimal(d).scaleb(-7))) for q, p, places, d in rows]
    df = spark.createDataFrame(data, "q int, p double, d double")
    got = [r[0] for r in df.select(line_revenue(F.col("q"), F.col("p"), F.col("d"))).collect()]
    assert got == [_half_up(q * Decimal(repr(p)) * (1 - Decimal(repr(d)))) for q, p, d in data]


def _written_revenue(q, p, d):
    with localcontext() as exact:
        exact.prec = 800
        cents = _half_up(q * Decimal(repr(p)) * (1 - Decimal(repr(d))))
    return cents if cents < 10**16 else None


def test_revenue_is_exact_beyond_38_digits(spark):
    # Made-up extremes: long prices and discounts, prices that only a high discount brings down, ties at half a cent.
    draw = random.Random(11)
    rows = [(1, 2e15, 0.0), (1_000_000, 100_000.0, 0.12345678904), (1, 1e300, 1.0), (1, 1e300, 0.0), (7, 5e31, 0.9999999999999999), (1, 0.005, 1e-30), (1, 0.005, 0.0), (2_147_483_647, 1e-12, 0.0), (3, 4.9e-324, 0.5), (200, 2.5e-5, 0.0)]
    rows += [(draw.choice([1, 7, 2_147_483_647, draw.randint(1, 10**6)]), draw.random() * 10.0 ** draw.randint(-14, 18), draw.choice([0.0, draw.random(), draw.random() / 10**6, 1 - draw.random() / 10**10])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "q int, p double, d double")
    got = [r[0] for r in df.select(line_revenue(F.col("q"), F.col("p"), F.col("d"))).collect()]
    assert [(*row, a) for row, a, b in zip(rows, got, (_written_revenue(*r) for r in rows), strict=True) if a != b] == []
