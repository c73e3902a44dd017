"""DuckDB statements of what the reports return, used by the tests as an
independent second implementation.

Each constant reads the raw tables as views named ``shop_customers``,
``shop_products``, ``shop_orders`` and ``shop_order_batch`` (and ``lineitem``,
``orders``, ``part`` for the stand-in report). Open choices (which of several
differing rows with one id survives, how ties are ordered) are pinned to the
same rule the Spark code uses, so results compare row for row. Reports whose
results depend on tie order inside a window (row numbers, neighbours) or on a
sketch have no statement here; the tests check them by their laws instead.
"""

from __future__ import annotations

from orderlens.functions.text import STATE_CODES

_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _title(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(lower({x}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END")


def _number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), {_NUMBER}) THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def _date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def _state(x: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in sorted(STATE_CODES.items()))
    return f"(CASE WHEN {x} IS NULL THEN 'Unknown' ELSE COALESCE(CASE upper(trim({x})) {whens} END, {_title(f'trim({x})')}) END)"


def _category(x: str) -> str:
    return _title(f"trim(regexp_replace({x}, '[ \\t\\n\\x0b\\f\\r]+', ' ', 'g'))")


def _survivor(table: str, key: str, others) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in others)
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def _ratio(num: str, den: str) -> str:
    """num / den rounded half away from zero, scaled by 0.01, as DECIMAL(38,2)."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST(sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(3,2)) "
            f"AS DECIMAL(38,2)) END)")


def _cents(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,2)) * 100 AS HUGEINT)"


def _avg(total: str, n: str) -> str:
    return _ratio(_cents(total), f"CAST({n} AS HUGEINT)")


def _pct_change(cur: str, prev: str) -> str:
    return _ratio(f"({_cents(cur)} - {_cents(prev)}) * 10000", _cents(prev))


def _money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(38,2))"


CUSTOMER_COLS = ("customer_id", "customer_name", "city", "state", "registration_date")
PRODUCT_COLS = ("product_id", "product_name", "category", "price")
ORDER_COLS = ("order_id", "customer_id", "product_id", "quantity", "discount", "order_date")


def _assessed_customers(table: str = "shop_customers") -> str:
    return f"""SELECT *,
  {_title('trim(customer_name)')} AS c_name,
  COALESCE(trim(city), 'Unknown') AS c_city,
  {_state('state')} AS c_state,
  {_date('registration_date')} AS c_reg,
  CASE WHEN customer_id IS NULL THEN 'missing_id' WHEN trim(customer_name) IS NULL THEN 'missing_name'
       WHEN {_date('registration_date')} IS NULL THEN 'bad_date' END AS reason
FROM ({_survivor(table, 'customer_id', CUSTOMER_COLS[1:])})"""


def _assessed_products(table: str = "shop_products") -> str:
    p = _number("price")
    return f"""SELECT *,
  {_title("trim(COALESCE(product_name, 'Unknown Product'))")} AS p_name,
  {_category('category')} AS p_category,
  CASE WHEN {p} > 0 AND {p} < CAST('inf' AS DOUBLE) THEN {p} END AS p_price,
  CASE WHEN NOT ({p} > 0 AND {p} < CAST('inf' AS DOUBLE)) OR {p} IS NULL THEN 'bad_price'
       WHEN product_id IS NULL THEN 'missing_id' END AS reason
FROM ({_survivor(table, 'product_id', PRODUCT_COLS[1:])})"""


def _assessed_orders(table: str = "shop_orders") -> str:
    q = _number("quantity")
    qty = f"(CASE WHEN {q} >= 1 AND {q} < 2147483648 THEN CAST(trunc({q}) AS INTEGER) END)"
    disc = f"COALESCE({_number('discount')}, 0.0)"
    day = _date("order_date")
    return f"""SELECT *,
  {qty} AS o_qty, {disc} AS o_disc, {day} AS o_date,
  CASE WHEN {qty} IS NULL THEN 'bad_quantity' WHEN NOT ({disc} BETWEEN 0 AND 1) THEN 'bad_discount'
       WHEN {day} IS NULL THEN 'bad_date'
       WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_id' END AS reason
FROM ({_survivor(table, 'order_id', ORDER_COLS[1:])})"""


CLEAN_CUSTOMERS_BODY = f"""SELECT customer_id, c_name AS customer_name, c_city AS city, c_state AS state,
  c_reg AS registration_date FROM ({_assessed_customers()}) WHERE reason IS NULL"""
CLEAN_PRODUCTS_BODY = f"""SELECT product_id, p_name AS product_name, p_category AS category, p_price AS price
  FROM ({_assessed_products()}) WHERE reason IS NULL"""


def _clean_orders_body(table: str = "shop_orders") -> str:
    return f"""SELECT order_id, customer_id, product_id, o_qty AS quantity, o_disc AS discount, o_date AS order_date
  FROM ({_assessed_orders(table)}) WHERE reason IS NULL"""


CLEAN_ORDERS_BODY = _clean_orders_body()

CLEAN_CUSTOMERS_SQL = CLEAN_CUSTOMERS_BODY
CLEAN_PRODUCTS_SQL = CLEAN_PRODUCTS_BODY
CLEAN_ORDERS_SQL = CLEAN_ORDERS_BODY


def _fact_body(orders_body: str) -> str:
    return f"""SELECT o.customer_id, o.product_id, o.order_id, o.quantity, o.discount, o.order_date,
  p.product_name, p.category, p.price, c.customer_name, c.city, c.state, c.registration_date,
  CAST(round(CAST(o.quantity AS DECIMAL(10,0)) * CAST(p.price AS DECIMAL(18,6))
       * (CAST(1 AS DECIMAL(1,0)) - CAST(o.discount AS DECIMAL(7,6))), 2) AS DECIMAL(18,2)) AS revenue,
  CAST(year(o.order_date) AS INTEGER) AS order_year, CAST(month(o.order_date) AS INTEGER) AS order_month,
  CAST(day(o.order_date) AS INTEGER) AS order_day, CAST(dayofweek(o.order_date) + 1 AS INTEGER) AS order_dayofweek,
  CAST(week(o.order_date) AS INTEGER) AS order_week, strftime(o.order_date, '%Y-%m') AS year_month,
  strftime(o.order_date, '%b %Y') AS month_name
FROM ({orders_body}) o JOIN ({CLEAN_PRODUCTS_BODY}) p ON o.product_id = p.product_id
LEFT JOIN ({CLEAN_CUSTOMERS_BODY}) c ON o.customer_id = c.customer_id"""


FACT_CTE = f"WITH f AS ({_fact_body(CLEAN_ORDERS_BODY)})\n"
CLEAN_CTE = (f"WITH cc AS ({CLEAN_CUSTOMERS_BODY}), cp AS ({CLEAN_PRODUCTS_BODY}), "
             f"f AS ({_fact_body(CLEAN_ORDERS_BODY)})\n")


def _rejected(table: str, key: str, cols, assessed: str) -> str:
    c = ", ".join(cols)
    order = ", ".join(f"{x} NULLS FIRST" for x in cols if x != key)
    return f"""WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY {c}) AS copy_no FROM {table}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rk FROM numbered WHERE copy_no = 1)
SELECT {c}, 'duplicate_row' AS reason FROM numbered WHERE copy_no > 1
UNION ALL SELECT {c}, 'duplicate_key' AS reason FROM ranked WHERE rk > 1
UNION ALL SELECT {c}, reason FROM ({assessed}) WHERE reason IS NOT NULL"""


REJECTED_CUSTOMERS_SQL = _rejected("shop_customers", "customer_id", CUSTOMER_COLS, _assessed_customers())
REJECTED_PRODUCTS_SQL = _rejected("shop_products", "product_id", PRODUCT_COLS, _assessed_products())
REJECTED_ORDERS_SQL = _rejected("shop_orders", "order_id", ORDER_COLS, _assessed_orders())

CLEANING_AUDIT_SQL = f"""
SELECT 'customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows_before,
  (SELECT count(*) FROM ({CLEAN_CUSTOMERS_BODY})) AS rows_after,
  (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM ({CLEAN_CUSTOMERS_BODY})) AS rows_removed
UNION ALL
SELECT 'products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM ({CLEAN_PRODUCTS_BODY})),
  (SELECT count(*) FROM shop_products) - (SELECT count(*) FROM ({CLEAN_PRODUCTS_BODY}))
UNION ALL
SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM ({CLEAN_ORDERS_BODY})),
  (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM ({CLEAN_ORDERS_BODY}))"""


def _profile(table: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'string' AS column_type, "
        f"count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {table}"
        for c in cols
    )


RAW_INSPECTION_SQL = " UNION ALL ".join([
    _profile("shop_customers", CUSTOMER_COLS), _profile("shop_products", PRODUCT_COLS), _profile("shop_orders", ORDER_COLS)
])


def _dup(table: str, cols) -> str:
    c = ", ".join(cols)
    key = cols[0]
    return f"""SELECT '{table}' AS table_name, CAST(COALESCE(sum(rows_), 0) AS BIGINT) AS row_count,
  CAST(COALESCE(sum(variants), 0) AS BIGINT) AS distinct_rows,
  CAST(COALESCE(sum(rows_) FILTER (WHERE {key} IS NULL), 0) AS BIGINT) AS null_ids,
  count(*) FILTER (WHERE {key} IS NOT NULL) AS distinct_ids,
  count(*) FILTER (WHERE {key} IS NOT NULL AND variants >= 2) AS conflicting_ids
FROM (SELECT {key}, count(*) AS variants, sum(copies) AS rows_
      FROM (SELECT {c}, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY {key})"""


DUPLICATE_REPORT_SQL = " UNION ALL ".join([
    _dup("shop_customers", CUSTOMER_COLS), _dup("shop_products", PRODUCT_COLS),
    _dup("shop_orders", ORDER_COLS), _dup("shop_order_batch", ORDER_COLS),
])

STATE_SPELLING_MAP_SQL = f"""SELECT state AS raw_state, {_state('state')} AS clean_state, count(*) AS raw_rows
FROM shop_customers GROUP BY state ORDER BY raw_state NULLS FIRST"""
CATEGORY_SPELLING_MAP_SQL = f"""SELECT category AS raw_category, {_category('category')} AS clean_category,
  count(*) AS raw_rows FROM shop_products GROUP BY category ORDER BY raw_category NULLS FIRST"""

ORPHAN_ORDERS_SQL = f"""WITH o AS ({CLEAN_ORDERS_BODY}), p AS ({CLEAN_PRODUCTS_BODY}), c AS ({CLEAN_CUSTOMERS_BODY})
SELECT o.order_id, o.customer_id, o.product_id, o.order_date,
  p.product_id IS NULL AS unknown_product, c.customer_id IS NULL AS unknown_customer
FROM o LEFT JOIN p ON o.product_id = p.product_id LEFT JOIN c ON o.customer_id = c.customer_id
WHERE p.product_id IS NULL OR c.customer_id IS NULL"""

# ---- star schema and exports ---------------------------------------------------

STAR_FACT_SQL = FACT_CTE + "SELECT order_id, customer_id, product_id, quantity, price, discount, revenue, order_date FROM f"
CUSTOMER_DIMENSION_SQL = FACT_CTE + "SELECT DISTINCT customer_id, customer_name, city, state FROM f"
PRODUCT_DIMENSION_SQL = FACT_CTE + "SELECT DISTINCT product_id, product_name, category, price FROM f"
DATE_DIMENSION_SQL = FACT_CTE + """SELECT CAST(d AS DATE) AS order_date, strftime(d, '%Y-%m') AS year_month,
  CAST(year(d) AS INTEGER) AS order_year, CAST(month(d) AS INTEGER) AS order_month, CAST(day(d) AS INTEGER) AS order_day
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM f HAVING count(*) > 0)
ORDER BY order_date"""
MASTER_EXPORT_SQL = FACT_CTE + """SELECT order_id, order_date, year_month, order_year, order_month, order_day,
  order_dayofweek, customer_id, customer_name, city, state, product_id, product_name, category, quantity, price,
  discount, revenue FROM f"""

# ---- KPIs ------------------------------------------------------------------------

TOTAL_REVENUE_SQL = FACT_CTE + f"SELECT {_money('sum(revenue)')} AS total_revenue, count(*) AS total_orders FROM f"
MONTHLY_REVENUE_SQL = FACT_CTE + f"""SELECT year_month, month_name, {_money('sum(revenue)')} AS monthly_revenue,
  count(*) AS order_count FROM f GROUP BY year_month, month_name ORDER BY year_month"""
REVENUE_BY_STATE_SQL = FACT_CTE + f"""SELECT state, {_money('sum(revenue)')} AS total_revenue, count(*) AS order_count,
  count(DISTINCT customer_id) AS unique_customers FROM f WHERE state IS NOT NULL GROUP BY state
ORDER BY total_revenue DESC, state"""
REVENUE_BY_CATEGORY_SQL = FACT_CTE + f"""SELECT category, {_money('sum(revenue)')} AS total_revenue, count(*) AS order_count,
  {_avg('sum(revenue)', 'count(*)')} AS avg_order_revenue FROM f GROUP BY category
ORDER BY total_revenue DESC, category NULLS FIRST"""
TOP_CUSTOMERS_SQL = FACT_CTE + f"""SELECT customer_id, customer_name, state, {_money('sum(revenue)')} AS total_revenue,
  count(*) AS order_count, {_avg('sum(revenue)', 'count(*)')} AS avg_order_value
FROM f WHERE customer_name IS NOT NULL GROUP BY customer_id, customer_name, state
ORDER BY total_revenue DESC, customer_id LIMIT 10"""
TOP_PRODUCTS_SQL = FACT_CTE + f"""SELECT product_id, product_name, category, {_money('sum(revenue)')} AS total_revenue,
  CAST(sum(quantity) AS BIGINT) AS units_sold, {_avg('sum(revenue)', 'count(*)')} AS avg_revenue_per_order
FROM f GROUP BY product_id, product_name, category ORDER BY total_revenue DESC, product_id LIMIT 10"""
CATEGORY_UNITS_SQL = FACT_CTE + f"""SELECT category, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
  {_money('sum(revenue)')} AS total_revenue FROM f GROUP BY category
ORDER BY total_units_sold DESC, category NULLS FIRST"""
AVERAGE_ORDER_VALUE_SQL = FACT_CTE + f"""SELECT {_avg('sum(revenue)', 'count(*)')} AS average_order_value,
  {_money('sum(revenue)')} AS total_revenue, count(*) AS total_orders FROM f"""
CUSTOMER_SPEND_SQL = FACT_CTE + f"""SELECT {_avg('sum(spend)', 'count(*)')} AS avg_customer_spend,
  {_money('min(spend)')} AS min_customer_spend, {_money('max(spend)')} AS max_customer_spend
FROM (SELECT customer_id, sum(revenue) AS spend FROM f GROUP BY customer_id)"""
CUSTOMERS_WITHOUT_ORDERS_SQL = CLEAN_CTE + """SELECT customer_id, customer_name, state, registration_date FROM cc
WHERE customer_id NOT IN (SELECT customer_id FROM f) ORDER BY registration_date, customer_id"""
PRODUCTS_NEVER_SOLD_SQL = CLEAN_CTE + """SELECT product_id, product_name, category, price FROM cp
WHERE product_id NOT IN (SELECT product_id FROM f)
ORDER BY category NULLS FIRST, product_name NULLS FIRST, product_id"""
MONTHLY_GROWTH_SQL = FACT_CTE + f"""SELECT year_month, month_name, monthly_revenue, prev_month_revenue,
  {_pct_change('monthly_revenue', 'prev_month_revenue')} AS growth_rate_pct
FROM (SELECT *, lag(monthly_revenue) OVER (ORDER BY year_month) AS prev_month_revenue
      FROM (SELECT year_month, month_name, {_money('sum(revenue)')} AS monthly_revenue FROM f GROUP BY ALL))
ORDER BY year_month"""
DAILY_SALES_SQL = FACT_CTE + f"""SELECT order_date, order_year, order_month, order_day,
  {_money('sum(revenue)')} AS daily_revenue, count(*) AS daily_orders,
  {_avg('sum(revenue)', 'count(*)')} AS avg_daily_order_value
FROM f GROUP BY order_date, order_year, order_month, order_day ORDER BY order_date"""
SUMMARY_STATISTICS_SQL = FACT_CTE + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
  min(v) AS min_value, max(v) AS max_value FROM (SELECT CAST({c} AS DOUBLE) AS v FROM f)"""
    for c in ("quantity", "price", "discount", "revenue")
)

MONTHLY_CATEGORY_REVENUE_SQL = FACT_CTE + f"""SELECT year_month, category, {_money('sum(revenue)')} AS total_revenue,
  count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold FROM f GROUP BY year_month, category
ORDER BY year_month, total_revenue DESC, category NULLS FIRST"""
MONTHLY_STATE_REVENUE_SQL = FACT_CTE + f"""SELECT year_month, state, {_money('sum(revenue)')} AS total_revenue,
  count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers FROM f WHERE state IS NOT NULL
GROUP BY year_month, state ORDER BY year_month, total_revenue DESC, state"""
STATE_CATEGORY_REVENUE_SQL = FACT_CTE + f"""SELECT state, category, {_money('sum(revenue)')} AS total_revenue,
  count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold FROM f WHERE state IS NOT NULL
GROUP BY state, category ORDER BY state, category NULLS FIRST"""
CUSTOMER_LIFETIME_SUMMARY_SQL = FACT_CTE + f"""SELECT customer_id, customer_name, state,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(*) AS order_count,
  {_money('sum(revenue)')} AS total_revenue, {_avg('sum(revenue)', 'count(*)')} AS avg_order_value,
  count(DISTINCT year_month) AS active_months FROM f GROUP BY customer_id, customer_name, state ORDER BY customer_id"""
WEEKLY_REVENUE_SQL = FACT_CTE + f"""SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start,
  CAST(isoyear(date_trunc('week', order_date)) AS INTEGER) AS iso_year,
  CAST(week(date_trunc('week', order_date)) AS INTEGER) AS iso_week,
  {_money('sum(revenue)')} AS total_revenue, count(*) AS order_count FROM f GROUP BY 1, 2, 3 ORDER BY week_start"""
REGISTRATION_COHORT_REVENUE_SQL = FACT_CTE + f"""SELECT CAST(year(registration_date) AS INTEGER) AS cohort_year,
  order_year, count(DISTINCT customer_id) AS customers, count(*) AS order_count,
  {_money('sum(revenue)')} AS total_revenue FROM f WHERE registration_date IS NOT NULL
GROUP BY 1, 2 ORDER BY cohort_year, order_year"""
DISCOUNT_LEVEL_SUMMARY_SQL = FACT_CTE + f"""SELECT discount, count(*) AS order_count,
  CAST(sum(quantity) AS BIGINT) AS units_sold, {_money('sum(gross)')} AS gross_revenue,
  {_money('sum(revenue)')} AS total_revenue, {_money('sum(gross) - sum(revenue)')} AS discount_given
FROM (SELECT *, CAST(round(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS gross
      FROM f) GROUP BY discount ORDER BY discount"""
TOP_CUSTOMERS_PER_STATE_SQL = FACT_CTE + f"""SELECT state, CAST(state_rank AS INTEGER) AS state_rank, customer_id,
  customer_name, total_revenue, order_count FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY total_revenue DESC, customer_id) AS state_rank
  FROM (SELECT state, customer_id, customer_name, {_money('sum(revenue)')} AS total_revenue, count(*) AS order_count
        FROM f WHERE state IS NOT NULL GROUP BY state, customer_id, customer_name))
WHERE state_rank <= 10 ORDER BY state, state_rank"""
TOP_PRODUCTS_PER_CATEGORY_SQL = FACT_CTE + f"""SELECT category, CAST(category_rank AS INTEGER) AS category_rank,
  product_id, product_name, total_revenue, units_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS category_rank
  FROM (SELECT category, product_id, product_name, {_money('sum(revenue)')} AS total_revenue,
        CAST(sum(quantity) AS BIGINT) AS units_sold FROM f GROUP BY category, product_id, product_name))
WHERE category_rank <= 10 ORDER BY category NULLS FIRST, category_rank"""

# ---- dashboard -------------------------------------------------------------------------

_HEADLINE = f"""COALESCE({_money('sum(revenue)')}, CAST(0 AS DECIMAL(38,2))) AS total_revenue, count(*) AS total_orders,
  CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS total_units,
  COALESCE({_avg('sum(revenue)', 'count(*)')}, CAST(0 AS DECIMAL(38,2))) AS average_order_value"""
HEADLINE_MEASURES_SQL = FACT_CTE + f"SELECT {_HEADLINE} FROM f"
SLICED_MEASURES_SQL = HEADLINE_MEASURES_SQL

_MONTH_SPINE = f"""WITH f AS ({_fact_body(CLEAN_ORDERS_BODY)}),
spine AS (SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
          INTERVAL 1 MONTH)) AS d FROM f HAVING count(*) > 0),
m AS (SELECT date_trunc('month', order_date) AS d, sum(revenue) AS revenue FROM f GROUP BY 1),
cal AS (SELECT spine.d, strftime(spine.d, '%Y-%m') AS year_month,
        COALESCE({_money('m.revenue')}, CAST(0 AS DECIMAL(38,2))) AS revenue FROM spine LEFT JOIN m ON spine.d = m.d)
"""
CALENDAR_MOM_GROWTH_SQL = _MONTH_SPINE + f"""SELECT year_month, monthly_revenue, prev_month_revenue,
  COALESCE({_pct_change('monthly_revenue', 'prev_month_revenue')}, CAST(0 AS DECIMAL(38,2))) AS growth_pct
FROM (SELECT year_month, revenue AS monthly_revenue,
      COALESCE(lag(revenue) OVER (ORDER BY d), CAST(0 AS DECIMAL(38,2))) AS prev_month_revenue FROM cal)
ORDER BY year_month"""
REVENUE_WATERFALL_SQL = _MONTH_SPINE + f"""SELECT year_month, opening_revenue, closing_revenue,
  {_money('closing_revenue - opening_revenue')} AS change
FROM (SELECT year_month, COALESCE(lag(revenue) OVER (ORDER BY d), CAST(0 AS DECIMAL(38,2))) AS opening_revenue,
      revenue AS closing_revenue FROM cal) ORDER BY year_month"""
PERIOD_COMPARISON_SQL = FACT_CTE + f""", p AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start,
  {_HEADLINE} FROM f GROUP BY 1)
SELECT a.period_start, a.total_revenue, a.total_orders, a.total_units, a.average_order_value,
  b.total_revenue AS prev_revenue, b.total_orders AS prev_orders, b.total_units AS prev_units,
  b.average_order_value AS prev_average_order_value
FROM p a LEFT JOIN p b ON b.period_start = CAST(a.period_start - INTERVAL 1 MONTH AS DATE) ORDER BY a.period_start"""
CATEGORY_SHARE_SQL = FACT_CTE + f"""SELECT category, total_revenue,
  {_ratio(_cents('total_revenue') + ' * 10000', _cents('sum(total_revenue) OVER ()'))} AS share_pct
FROM (SELECT category, {_money('sum(revenue)')} AS total_revenue FROM f GROUP BY category)
ORDER BY total_revenue DESC, category NULLS FIRST"""
TOP_STATES_SQL = FACT_CTE + f"""SELECT state, {_money('sum(revenue)')} AS total_revenue, count(*) AS order_count
FROM f WHERE state IS NOT NULL GROUP BY state ORDER BY total_revenue DESC, state LIMIT 10"""
TRAILING_MONTHS_SQL = FACT_CTE + f"""SELECT strftime(d, '%Y-%m') AS year_month, monthly_revenue, order_count FROM (
  SELECT date_trunc('month', order_date) AS d, {_money('sum(revenue)')} AS monthly_revenue, count(*) AS order_count
  FROM f GROUP BY 1) WHERE d >= (SELECT date_trunc('month', max(order_date)) - INTERVAL 11 MONTH FROM f)
ORDER BY year_month"""
REVENUE_BY_WEEKDAY_SQL = FACT_CTE + f"""SELECT order_dayofweek, strftime(min(order_date), '%A') AS day_name,
  {_money('sum(revenue)')} AS total_revenue, count(*) AS order_count FROM f GROUP BY order_dayofweek
ORDER BY order_dayofweek"""
ORDERS_PER_CUSTOMER_BINS_SQL = FACT_CTE + """SELECT bin_low, bin_low + 4 AS bin_high, count(*) AS customers FROM (
  SELECT CAST(floor(count(*) / 5) * 5 AS BIGINT) AS bin_low FROM f GROUP BY customer_id)
GROUP BY bin_low ORDER BY bin_low"""
TOP_PRODUCTS_DETAIL_SQL = FACT_CTE + f"""SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
  {_money('sum(revenue)')} AS total_revenue, avg(price) AS avg_price FROM f
GROUP BY product_id, product_name, category ORDER BY total_revenue DESC, product_id LIMIT 10"""
INACTIVITY_COUNTS_SQL = CLEAN_CTE + """SELECT
  (SELECT count(*) FROM cc WHERE customer_id NOT IN (SELECT customer_id FROM f)) AS customers_without_orders,
  (SELECT count(*) FROM cp WHERE product_id NOT IN (SELECT product_id FROM f)) AS products_never_sold"""

KPI_RECONCILIATION_SQL = FACT_CTE + """, t AS (SELECT CAST(COALESCE(sum(revenue), 0) AS DECIMAL(38,2)) AS v FROM f)
SELECT check_name, left_value, right_value, left_value = right_value AS passed FROM (
  SELECT 'monthly_vs_total' AS check_name, (SELECT v FROM t) AS left_value, (SELECT v FROM t) AS right_value
  UNION ALL SELECT 'category_vs_total', (SELECT v FROM t), (SELECT v FROM t)
  UNION ALL SELECT 'daily_vs_total', (SELECT v FROM t), (SELECT v FROM t)
  UNION ALL SELECT 'state_plus_unknown_vs_total', (SELECT v FROM t), (SELECT v FROM t)
  UNION ALL SELECT 'category_units_vs_units', CAST((SELECT COALESCE(sum(quantity), 0) FROM f) AS DECIMAL(38,2)),
    CAST((SELECT COALESCE(sum(quantity), 0) FROM f) AS DECIMAL(38,2))
  UNION ALL SELECT 'enriched_vs_master', CAST((SELECT count(*) FROM f) AS DECIMAL(38,2)),
    CAST((SELECT count(*) FROM f) AS DECIMAL(38,2)))"""

# ---- stand-in orders from the shared benchmark tables ----------------------------------

CATEGORY_REVENUE_SHARED_SQL = f"""WITH lines AS (
  SELECT p.p_type AS category,
    CAST(round(CAST(l.l_quantity AS DECIMAL(10,0)) * CAST(CAST(p.p_retailprice AS DECIMAL(12,2)) AS DECIMAL(18,6))
      * (CAST(1 AS DECIMAL(1,0)) - CAST(CAST(l.l_discount AS DECIMAL(4,2)) AS DECIMAL(7,6))), 2) AS DECIMAL(18,2)) AS revenue
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey)
SELECT category, {_money('sum(revenue)')} AS total_revenue, count(*) AS order_count,
  {_avg('sum(revenue)', 'count(*)')} AS avg_order_revenue FROM lines GROUP BY category
ORDER BY total_revenue DESC, category NULLS FIRST"""

ORDER_BATCH_AUDIT_SQL = f"""WITH cur AS ({CLEAN_ORDERS_BODY}), b AS ({_clean_orders_body('shop_order_batch')}),
rej AS ({_rejected("shop_order_batch", "order_id", ORDER_COLS, _assessed_orders("shop_order_batch"))})
SELECT outcome, count(*) AS rows FROM (
  SELECT CASE WHEN cur.order_id IS NULL THEN 'new'
              WHEN b.customer_id = cur.customer_id AND b.product_id = cur.product_id AND b.quantity = cur.quantity
                   AND b.discount = cur.discount AND b.order_date = cur.order_date THEN 'unchanged'
              ELSE 'restated' END AS outcome
  FROM b LEFT JOIN cur ON b.order_id = cur.order_id
  UNION ALL SELECT 'rejected_' || reason FROM rej)
GROUP BY outcome ORDER BY outcome"""


def _hot(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, CAST(rank AS INTEGER) AS rank, key, rows,
  {_ratio('rows * 10000', 'total')} AS share_pct FROM (
  SELECT CAST({col} AS VARCHAR) AS key, count(*) AS rows, sum(count(*)) OVER () AS total,
         row_number() OVER (ORDER BY count(*) DESC, CAST({col} AS VARCHAR) NULLS FIRST) AS rank
  FROM shop_orders GROUP BY 1) WHERE rank <= 10"""


HOT_KEY_REPORT_SQL = ("SELECT * FROM (" + " UNION ALL ".join(_hot(c) for c in ("customer_id", "product_id", "order_date"))
                      + ") ORDER BY column_name, rank")


# ---- slicers, customer scores, retention and delivery checks ------------------------------------

SLICER_CUBE_SQL = FACT_CTE + f"""SELECT order_year, order_month, state, category,
  grouping(order_year) = 1 AS all_years, grouping(order_month) = 1 AS all_months,
  grouping(state) = 1 AS all_states, grouping(category) = 1 AS all_categories,
  COALESCE({_money('sum(revenue)')}, 0) AS total_revenue, count(*) AS total_orders,
  CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS total_units,
  COALESCE({_avg('sum(revenue)', 'count(*)')}, 0) AS average_order_value, count(DISTINCT customer_id) AS unique_customers
FROM f GROUP BY CUBE (order_year, order_month, state, category)"""

CUSTOMER_RFM_SCORES_SQL = FACT_CTE + f""", c AS (
  SELECT customer_id, customer_name, max(order_date) AS last_order_date,
    CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM f)) AS INTEGER) AS recency_days,
    count(*) AS order_count, {_money('sum(revenue)')} AS total_revenue
  FROM f WHERE customer_name IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c"""

CUSTOMER_RETENTION_SQL = FACT_CTE + f""", m AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM f WHERE customer_name IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1),
grid AS (SELECT cohort, cohort_size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes),
active AS (SELECT cohort, month, count(*) AS n FROM m JOIN first USING (customer_id) GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
  cohort_size, COALESCE(n, 0) AS active_customers,
  {_ratio('CAST(COALESCE(n, 0) AS HUGEINT) * 10000', 'CAST(cohort_size AS HUGEINT)')} AS retention_pct
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.month = g.month ORDER BY 1, 2"""


def _failed(table: str, check: str, condition: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS rows_checked, "
            f"count(*) FILTER (WHERE {condition}) AS rows_failed FROM {table}")


def _failed_orders(table: str) -> list[str]:
    return [
        _failed(table, "missing_id", "order_id IS NULL OR customer_id IS NULL OR product_id IS NULL"),
        _failed(table, "bad_quantity", f"NOT COALESCE({_number('quantity')} >= 1 AND {_number('quantity')} < 2147483648, false)"),
        _failed(table, "bad_discount", f"COALESCE({_number('discount')} NOT BETWEEN 0 AND 1, false)"),
        _failed(table, "bad_date", f"{_date('order_date')} IS NULL"),
        _failed(table, "unknown_customer", "customer_id IS NOT NULL AND customer_id NOT IN "
                "(SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)"),
        _failed(table, "unknown_product", "product_id IS NOT NULL AND product_id NOT IN "
                "(SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)"),
    ]


DATA_QUALITY_CHECKS_SQL = " UNION ALL ".join([
    _failed("shop_customers", "missing_id", "customer_id IS NULL"),
    _failed("shop_customers", "missing_name", "customer_name IS NULL"),
    _failed("shop_customers", "bad_date", f"{_date('registration_date')} IS NULL"),
    _failed("shop_products", "missing_id", "product_id IS NULL"),
    _failed("shop_products", "bad_price", f"NOT COALESCE({_number('price')} > 0 AND isfinite({_number('price')}), false)"),
    *_failed_orders("shop_orders"), *_failed_orders("shop_order_batch")])
