"""Tables behind the BI dashboard: star schema, headline cards, slicers, trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.functions.calendar import day_name, month_label
from orderlens.functions.money import money_ratio, money_sum, percent_change, percent_of
from orderlens.operators import kpis
from orderlens.schemas import TOTAL

def _rows():
    return F.count(F.lit(1))
def _zero():
    return F.lit(0).cast(TOTAL)


# ---- star schema -------------------------------------------------------------

def star_fact(fact: DataFrame) -> DataFrame:
    """The order fact of the star schema, one row per enriched order."""
    return fact.select("order_id", "customer_id", "product_id", "quantity", "price", "discount", "revenue", "order_date")


def customer_dimension(fact: DataFrame) -> DataFrame:
    """One row per customer id of the fact (NULL attributes for unknown customers)."""
    return fact.select("customer_id", "customer_name", "city", "state").distinct()


def product_dimension(fact: DataFrame) -> DataFrame:
    """One row per product id of the fact, as cleaned."""
    return fact.select("product_id", "product_name", "category", "price").distinct()


def _span(fact: DataFrame, unit: str) -> DataFrame:
    """Every day (or first-of-month) from the fact's first to last order date.

    One bounds row expands into the calendar between the two dates: its size is
    set by the date span, not by the number of orders.
    """
    bounds = fact.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).where(F.col("lo").isNotNull())
    if unit == "day":
        seq = F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))
    else:
        seq = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
    return bounds.select(F.explode(seq).alias("d"))


def date_dimension(fact: DataFrame) -> DataFrame:
    """A gap-free calendar from the first to the last order date."""
    d = F.col("d")
    return _span(fact, "day").select(
        d.alias("order_date"), month_label(d).alias("year_month"), F.year(d).alias("order_year"),
        F.month(d).alias("order_month"), F.dayofmonth(d).alias("order_day"),
    ).orderBy("order_date")


def star_schema(fact: DataFrame) -> dict[str, DataFrame]:
    """The reporting star: the order fact and its customer, product and date
    dimensions, each dimension one row per key that occurs in the fact."""
    return {
        "star_fact": star_fact(fact),
        "customer_dimension": customer_dimension(fact),
        "product_dimension": product_dimension(fact),
        "date_dimension": date_dimension(fact),
    }


# ---- headline cards and slicers -----------------------------------------------

def _headline(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    agg = df.groupBy(*by).agg(
        F.coalesce(money_sum(F.col("revenue")), _zero()).alias("total_revenue"),
        _rows().alias("total_orders"),
        F.coalesce(F.sum("quantity").cast("long"), F.lit(0).cast("long")).alias("total_units"),
    )
    return agg.withColumn(
        "average_order_value",
        F.coalesce(money_ratio(F.col("total_revenue"), F.col("total_orders")), _zero()),
    )


def headline_measures(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total revenue, orders, units and AOV, once or per combination of ``by`` columns."""
    out = _headline(fact, by)
    return out.orderBy(*[F.asc_nulls_first(c) for c in by]) if by else out


def _slicer(c: Column, values: Sequence | None) -> Column:
    if not values:
        return F.lit(True)
    present = [v for v in values if v is not None]
    cond = c.isin(present) if present else F.lit(False)
    return cond | c.isNull() if len(present) < len(values) else cond


def sliced_measures(fact: DataFrame, years: Sequence[int] = (), months: Sequence[int] = (),
                    states: Sequence[str | None] = (), categories: Sequence[str | None] = ()) -> DataFrame:
    """Headline measures after the year, month, state and category slicers.

    An empty list means no restriction; a NULL state or category matches only an
    explicit None in its list. The slicers are plain predicates, so on a fact
    partitioned by year and month they prune directories before the scan.
    """
    kept = fact.where(
        _slicer(F.col("order_year"), years) & _slicer(F.col("order_month"), months)
        & _slicer(F.col("state"), states) & _slicer(F.col("category"), categories)
    )
    return _headline(kept)


SLICERS = {"order_year": "all_years", "order_month": "all_months", "state": "all_states", "category": "all_categories"}


def slicer_cube(fact: DataFrame) -> DataFrame:
    """Headline measures and distinct customers for every choice of the year, month,
    state and category slicers; ``all_...`` is true where a slicer is left open.

    The fact is first summed per customer and slicer values, and each customer's sums are
    brought together as a list, at most as long as there are slicer values. So a task tells
    by itself which values a customer counts for in each of the sixteen groupings, and only
    counts per grouping are shuffled. ``open`` has a bit for each open slicer. One empty row
    keeps the total over all slicers present without any order.
    """
    measures = ("revenue", "orders", "units")
    bit = {c: 1 << n for n, c in enumerate(SLICERS)}
    every = 2 ** len(SLICERS) - 1
    groupings = F.sequence(F.lit(0), F.lit(every))

    def sliced(column: Column, name: str) -> Column:
        return F.when(F.col("open").bitwiseAND(F.lit(bit[name])) == 0, column)

    sums = fact.groupBy(*SLICERS, "customer_id").agg(
        money_sum(F.col("revenue")).alias("revenue"), _rows().alias("orders"), F.sum("quantity").cast("long").alias("units"))
    sales = sums.groupBy("customer_id").agg(F.collect_list(F.struct(*SLICERS, *measures)).alias("sales"))
    # The measures go with the finest grouping alone; the others are summed from it below.
    seen = F.transform("sales", lambda x: F.struct(
        *[sliced(x[c], c).alias(c) for c in SLICERS], *[F.when(F.col("open") == 0, x[m]).alias(m) for m in measures]))
    counted = (
        sales.withColumn("open", F.explode(groupings)).select("customer_id", "open", F.inline(F.array_distinct(seen)))
        .groupBy("open", *SLICERS).agg(*[F.sum(m).alias(m) for m in measures], F.count("customer_id").alias("customers"))
    )
    finest = F.col("counted_open") == 0
    spread = counted.withColumnRenamed("open", "counted_open").withColumn(
        "open", F.explode(F.when(finest, groupings).otherwise(F.array("counted_open")))).select(
        "open", *[sliced(F.col(c), c).alias(c) for c in SLICERS], *measures,
        F.when(F.col("open") == F.col("counted_open"), F.col("customers")).alias("customers"))
    empty = fact.sparkSession.range(1).select(F.lit(every).alias("open"), F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("units"), F.lit(0).cast("long").alias("customers"))
    cube = spread.unionByName(empty, allowMissingColumns=True).groupBy("open", *SLICERS).agg(
        F.coalesce(money_sum(F.col("revenue")), _zero()).alias("total_revenue"),
        F.sum("orders").cast("long").alias("total_orders"), F.sum("units").cast("long").alias("total_units"),
        F.sum("customers").cast("long").alias("unique_customers"))
    average = F.coalesce(money_ratio(F.col("total_revenue"), F.col("total_orders")), _zero())
    return cube.select(
        *SLICERS, *[(F.col("open").bitwiseAND(F.lit(bit[c])) > 0).alias(flag) for c, flag in SLICERS.items()],
        "total_revenue", "total_orders", "total_units", average.alias("average_order_value"), "unique_customers")


# ---- monthly trends on a gap-free month spine --------------------------------------

def _calendar_months(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy(F.trunc("order_date", "month").alias("d")).agg(
        money_sum(F.col("revenue")).alias("revenue")
    )
    spine = _span(fact, "month")
    return spine.join(monthly, "d", "left").select(
        "d", month_label(F.col("d")).alias("year_month"), F.coalesce("revenue", _zero()).alias("revenue")
    )


def calendar_mom_growth(fact: DataFrame) -> DataFrame:
    """Growth against the previous calendar month, empty months counted as zero."""
    months = _calendar_months(fact)
    prev = F.coalesce(F.lag("revenue").over(Window.orderBy("d")), _zero())
    return months.select(
        "year_month", F.col("revenue").alias("monthly_revenue"), prev.alias("prev_month_revenue"),
    ).withColumn(
        "growth_pct",
        F.coalesce(percent_change(F.col("monthly_revenue"), F.col("prev_month_revenue")), _zero()),
    ).orderBy("year_month")


def revenue_waterfall(fact: DataFrame) -> DataFrame:
    """Opening, closing and change of revenue per calendar month."""
    months = _calendar_months(fact)
    opening = F.coalesce(F.lag("revenue").over(Window.orderBy("d")), _zero())
    return months.select(
        "year_month", opening.alias("opening_revenue"), F.col("revenue").alias("closing_revenue"),
    ).withColumn(
        "change", (F.col("closing_revenue") - F.col("opening_revenue")).cast(TOTAL)
    ).orderBy("year_month")


GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def period_comparison(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Headline measures per period next to those of the calendar period before."""
    step = GRAIN_MONTHS[grain]
    per = _headline(fact.withColumn("period_start", F.trunc("order_date", grain)), ["period_start"])
    prev = per.select(
        F.add_months("period_start", step).alias("period_start"),
        F.col("total_revenue").alias("prev_revenue"), F.col("total_orders").alias("prev_orders"),
        F.col("total_units").alias("prev_units"), F.col("average_order_value").alias("prev_average_order_value"),
    )
    return per.join(prev, "period_start", "left").select(
        "period_start", "total_revenue", "total_orders", "total_units", "average_order_value",
        "prev_revenue", "prev_orders", "prev_units", "prev_average_order_value",
    ).orderBy("period_start")


def category_share(fact: DataFrame) -> DataFrame:
    """Each category's percent of total revenue."""
    per = fact.groupBy("category").agg(money_sum(F.col("revenue")).alias("total_revenue"))
    whole = F.sum("total_revenue").over(Window.partitionBy())
    return per.withColumn("share_pct", percent_of(F.col("total_revenue"), whole)).orderBy(
        F.desc("total_revenue"), F.asc_nulls_first("category")
    )


def top_states(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the highest revenue; ``n=1`` is the top-state card."""
    return kpis.revenue_by_state(fact).select("state", "total_revenue", "order_count").limit(n)


def trailing_months(fact: DataFrame, n: int = 12) -> DataFrame:
    """Monthly revenue for the ``n`` months ending at the month of the latest order."""
    monthly = fact.groupBy(F.trunc("order_date", "month").alias("d")).agg(
        money_sum(F.col("revenue")).alias("monthly_revenue"), _rows().alias("order_count")
    )
    latest = F.max("d").over(Window.partitionBy())
    return (
        monthly.withColumn("__latest", latest)
        .where(F.col("d") >= F.add_months(F.col("__latest"), -(n - 1)))
        .select(month_label(F.col("d")).alias("year_month"), "monthly_revenue", "order_count")
        .orderBy("year_month")
    )


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    """Revenue and orders per day of the week, Sunday (1) to Saturday (7)."""
    return (
        fact.groupBy("order_dayofweek")
        .agg(day_name(F.min("order_date")).alias("day_name"), money_sum(F.col("revenue")).alias("total_revenue"),
             _rows().alias("order_count"))
        .orderBy("order_dayofweek")
    )


def orders_per_customer_bins(fact: DataFrame, width: int = 5) -> DataFrame:
    """Histogram of customer ids by their number of orders, in bins of ``width``."""
    per = fact.groupBy("customer_id").agg(_rows().alias("n"))
    low = (F.floor(F.col("n") / width) * width).cast("long")
    return (
        per.groupBy(low.alias("bin_low"))
        .agg(_rows().alias("customers"))
        .select("bin_low", (F.col("bin_low") + (width - 1)).alias("bin_high"), "customers")
        .orderBy("bin_low")
    )


def top_products_detail(fact: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by revenue with units, revenue and average price."""
    return (
        fact.groupBy("product_id", "product_name", "category")
        .agg(F.sum("quantity").cast("long").alias("units_sold"), money_sum(F.col("revenue")).alias("total_revenue"),
             F.avg("price").alias("avg_price"))
        .orderBy(F.desc("total_revenue"), "product_id")
        .limit(n)
    )


def inactivity_counts(customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: clean customers without orders and clean products never sold."""
    idle = kpis.customers_without_orders(customers, fact).select(
        F.lit(1).alias("c"), F.lit(0).alias("p"))
    unsold = kpis.products_never_sold(products, fact).select(
        F.lit(0).alias("c"), F.lit(1).alias("p"))
    both = idle.unionByName(unsold)
    return both.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("customers_without_orders"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("products_never_sold"),
    )
