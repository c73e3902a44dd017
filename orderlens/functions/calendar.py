"""Calendar fields of an order date."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def date_fields(d: Column) -> dict[str, Column]:
    """Year, month, day, weekday (Sunday 1 to Saturday 7), ISO week, 'yyyy-MM' and 'MMM yyyy'."""
    return {
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_day": F.dayofmonth(d),
        "order_dayofweek": F.dayofweek(d),
        "order_week": F.weekofyear(d),
        "year_month": F.date_format(d, "yyyy-MM"),
        "month_name": F.date_format(d, "MMM yyyy"),
    }


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMM yyyy")


def iso_year(d: Column) -> Column:
    """ISO-8601 week-numbering year (2023-01-01 belongs to 2022)."""
    return F.call_function("date_part", F.lit("YEAROFWEEK"), d).cast("int")


def week_start(d: Column) -> Column:
    """The Monday of the ISO week."""
    return F.trunc(d, "week")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")
