"""Daily revenue per product category for the coming quarter, and how the last one would have been forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum
from orderlens.operators.keys import join_null_safe
from orderlens.schemas import TOTAL

HORIZON = 90
#: A year of whole weeks, so that a day is compared with the same weekday.
YEAR = 364
#: Weeks on either side of the same day a year ago whose same weekday is averaged.
WEEKS_AROUND = 3


def daily_category_revenue(sales: DataFrame) -> DataFrame:
    """(category, order_date, revenue) of every day with orders; bounded by the calendar and the categories."""
    return sales.groupBy("category", "order_date").agg(F.coalesce(money_sum(F.col("revenue")), F.lit(0).cast(TOTAL)).alias("revenue"))


def _days(df: DataFrame, start: date, days: int) -> DataFrame:
    """Every row of ``df`` with each of the ``days`` calendar days from ``start``."""
    return df.withColumn("order_date", F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))))


def forecast_from(daily: DataFrame, start: date, days: int = HORIZON) -> DataFrame:
    """(category, order_date, forecast_revenue) for ``days`` days, from revenue before ``start`` alone.

    The shop's revenue on the same weekday around a year earlier, times the shop's growth
    over a year, times the category's share of the last year. One category's days are too
    uneven to be repeated; the shop as a whole shows the season. Growth counts once two years
    are known. Days that no earlier year covers take the average day; without any earlier
    revenue the forecast is 0.
    """
    past = daily.where(F.col("order_date") < F.lit(start))
    year_ago, before_that = start - timedelta(YEAR), start - timedelta(2 * YEAR)
    in_year = F.when(F.col("order_date") >= F.lit(year_ago), F.col("revenue"))
    in_year_before = F.when((F.col("order_date") >= F.lit(before_that)) & (F.col("order_date") < F.lit(year_ago)), F.col("revenue"))
    first, last_year, year_before = past.agg(F.min("order_date"), F.sum(in_year).cast("double"), F.sum(in_year_before).cast("double")).first()
    categories = daily.select("category").distinct()
    if not last_year:
        return _days(categories, start, days).withColumn("forecast_revenue", F.lit(0.0))
    growth = last_year / year_before if first <= before_that and year_before else 1.0
    average_day = last_year / min(YEAR, (start - first).days)

    weeks = F.sequence(F.lit(-WEEKS_AROUND), F.lit(WEEKS_AROUND))
    wanted = (
        _days(daily.sparkSession.range(1).select(), start, days)
        .withColumn("week", F.explode(weeks))
        .withColumn("past_day", F.date_add("order_date", F.col("week") * 7 - YEAR))
    )
    shop = past.groupBy(F.col("order_date").alias("past_day")).agg(F.sum("revenue").cast("double").alias("shop_revenue"))
    known = F.col("past_day").between(F.lit(first), F.lit(start - timedelta(1)))
    season = (
        wanted.join(shop, "past_day", "left")
        .groupBy("order_date").agg(F.avg(F.when(known, F.coalesce("shop_revenue", F.lit(0.0)))).alias("season"))
    )
    shares = past.groupBy("category").agg((F.coalesce(F.sum(in_year).cast("double"), F.lit(0.0)) / last_year).alias("share"))
    per_day = join_null_safe(_days(categories, start, days), shares, ["category"], "left").join(season, "order_date")
    level = F.coalesce(F.col("season") * growth, F.lit(average_day))
    return per_day.select("category", "order_date", (level * F.coalesce("share", F.lit(0.0))).alias("forecast_revenue"))


def sales_forecast(daily: DataFrame, days: int = HORIZON) -> DataFrame:
    """Each category's actual and forecast revenue on the last ``days`` days, and its forecast for the next ones.

    ``daily`` is ``daily_category_revenue`` output, best read from a written table since it is
    read several times. The last days are forecast as if they had not happened yet.
    """
    latest = daily.agg(F.max("order_date")).first()[0]
    if latest is None:
        return daily.select("category", "order_date", F.col("revenue").alias("actual_revenue"), F.lit(0.0).alias("forecast_revenue"))
    tested, coming = (forecast_from(daily, start, days) for start in (latest - timedelta(days - 1), latest + timedelta(1)))
    actual = join_null_safe(tested, daily, ["category", "order_date"], "left").withColumn("actual_revenue", F.coalesce("revenue", F.lit(0).cast(TOTAL)))
    return (
        actual.drop("revenue").unionByName(coming.withColumn("actual_revenue", F.lit(None).cast(TOTAL)))
        .select("category", "order_date", "actual_revenue", "forecast_revenue").orderBy("category", "order_date")
    )
