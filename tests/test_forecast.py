from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import forecast
from orderlens.plans import reports
from tests.conftest import data_dir

SCHEMA = "category string, order_date date, revenue decimal(38,2)"
LATEST = date(2024, 12, 31)


def _rows(spark, days, revenue):
    """Made-up daily revenue of two categories, one of them without a name."""
    dates = [LATEST - timedelta(back) for back in range(days)]
    return spark.createDataFrame([(c, d, Decimal(revenue(d) * k)) for d in dates for c, k in (("Toys", 3), (None, 1))], SCHEMA)


def test_weekly_pattern_is_repeated_and_days_are_complete(spark):
    out = forecast.sales_forecast(_rows(spark, 1000, lambda d: 10 + d.weekday())).collect()
    assert len(out) == len({(r.category, r.order_date) for r in out}) == 2 * 180
    for r in out:
        expected = (10 + r.order_date.weekday()) * (3 if r.category else 1)
        assert abs(r.forecast_revenue - expected) < 1e-6
        assert r.actual_revenue == (expected if r.order_date <= LATEST else None)


def test_short_histories(spark):
    # 100 days: the last 90 are forecast from the average of the first ten.
    out = forecast.sales_forecast(_rows(spark, 100, lambda d: 20)).collect()
    assert all(abs(r.forecast_revenue - (60 if r.category else 20)) < 1e-6 for r in out)
    # One day: nothing came before the last 90 days.
    out = forecast.sales_forecast(_rows(spark, 1, lambda d: 20)).collect()
    assert {r.forecast_revenue for r in out if r.order_date <= LATEST} == {0.0}
    assert sum(r.actual_revenue or 0 for r in out) == 80 and len(out) == 2 * 180
    assert forecast.sales_forecast(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tested_days_do_not_shape_their_own_forecast(spark):
    rows = _rows(spark, 800, lambda d: 10 + d.day)
    first = LATEST - timedelta(forecast.HORIZON - 1)
    changed = rows.withColumn("revenue", F.when(F.col("order_date") >= F.lit(first), F.col("revenue") * 7).otherwise(F.col("revenue")).cast("decimal(38,2)"))
    tested = lambda daily: [(r.category, r.order_date, r.forecast_revenue) for r in forecast.sales_forecast(daily).where(F.col("order_date") <= F.lit(LATEST)).collect()]
    assert tested(rows) == tested(changed)


def test_better_than_repeating_the_year_before(spark):
    directory = data_dir("sf0.01")
    out = reports.sales_forecast(spark, directory).where("actual_revenue is not null")
    past = forecast.daily_category_revenue(reports.sales(spark, directory)).select(
        F.col("category").alias("c"), F.date_add("order_date", forecast.YEAR).alias("d"), F.col("revenue").alias("year_ago"))
    both = out.join(past, F.col("category").eqNullSafe(F.col("c")) & (F.col("order_date") == F.col("d")), "left")
    error = lambda guess: F.sum(F.pow(F.col("actual_revenue").cast("double") - guess, F.lit(2)))
    ours, repeated = both.agg(error(F.col("forecast_revenue")), error(F.coalesce(F.col("year_ago").cast("double"), F.lit(0.0)))).first()
    assert ours <= 0.75 * repeated
