"""Reference SQL (DuckDB dialect) for the periodic reviews."""

from tillroll.plans.conform_sql import (
    CONFORMED_CUSTOMERS_CTE,
    CONFORMED_ORDERS_CTE,
    CONFORMED_PRODUCTS_CTE,
    LEAST_LISTING_CTE,
    MART_CTES,
    ORDER_DETAILS_NO_FANOUT_CTE,
    round2,
    sum2,
    with_ctes,
)

PROMISED_SHIP_DAYS_BREACHES_SQL = with_ctes(
    CONFORMED_ORDERS_CTE,
    """
dated AS (
  SELECT lower(trim(ship_mode, ' ')) AS ship_mode, strftime(order_date, '%Y-%m') AS month,
         ship_date - order_date AS delay
  FROM conformed_orders WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
),
usual AS (SELECT ship_mode, quantile_disc(delay, 0.5) AS usual_days FROM dated GROUP BY ship_mode)""",
    select="""
SELECT d.ship_mode, month, CAST(usual_days AS INTEGER) AS usual_days, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE delay > usual_days) AS late_lines,
       COUNT(*) FILTER (WHERE delay > usual_days) / COUNT(*) AS late_share
FROM dated d JOIN usual u ON d.ship_mode IS NOT DISTINCT FROM u.ship_mode
GROUP BY d.ship_mode, month, usual_days""",
)

ORDER_SIZE_DISTRIBUTION_SQL = with_ctes(
    CONFORMED_ORDERS_CTE, CONFORMED_CUSTOMERS_CTE,
    f"""
sized AS (
  SELECT order_id, customer_id, COUNT(*) AS lines, {sum2(round2('total_amount'))} AS value
  FROM conformed_orders GROUP BY order_id, customer_id
)""",
    select="""
SELECT segment,
       CASE WHEN lines = 1 THEN '1' WHEN lines = 2 THEN '2' WHEN lines <= 5 THEN '3-5' ELSE '6+' END AS line_bucket,
       CASE WHEN value < 50 THEN 'under 50' WHEN value < 200 THEN '50-199.99' WHEN value < 1000 THEN '200-999.99'
            WHEN value IS NOT NULL THEN '1000+' END AS value_bucket,
       COUNT(*) AS orders
FROM sized s LEFT JOIN conformed_customers c ON s.customer_id = c.customer_id
GROUP BY ALL""",
)

PRODUCT_ABC_CLASSES_SQL = with_ctes(
    CONFORMED_ORDERS_CTE,
    f"""
earned AS (
  SELECT product_id, {sum2(round2('total_amount'))} AS revenue FROM conformed_orders GROUP BY product_id
),
shares AS (
  SELECT product_id, revenue, CASE WHEN revenue > 0 THEN
    COALESCE(SUM(CAST(revenue AS DECIMAL(18,2))) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                     EXCLUDE GROUP), 0)
    / (SELECT {sum2('revenue')} FROM earned WHERE revenue > 0) END AS better_share
  FROM earned
)""",
    select="""
SELECT product_id, revenue, CAST(better_share AS DOUBLE) AS better_share,
       CASE WHEN better_share < 0.8 THEN 'A' WHEN better_share < 0.95 THEN 'B' ELSE 'C' END AS class
FROM shares""",
)


def _unmatched(entity: str, key: str, table: str) -> str:
    form = "lower(trim({x}, ' ' || chr(9) || chr(10) || chr(13)))".format
    return f"""
SELECT '{entity}' AS entity, o.{key} AS unmatched_id, lines, profit, COUNT(k.{key}) AS candidates,
       CASE WHEN COUNT(k.{key}) = 1 THEN MIN(k.{key}) END AS suggested_id
FROM (SELECT {key}, COUNT(*) AS lines, {sum2(round2('profit'))} AS profit FROM conformed_orders GROUP BY {key}) o
LEFT JOIN (SELECT DISTINCT {key} FROM {table}) k ON {form(x='o.' + key)} = {form(x='k.' + key)}
WHERE o.{key} NOT IN (SELECT {key} FROM {table})
GROUP BY o.{key}, lines, profit"""


UNMATCHED_ID_SUGGESTIONS_SQL = with_ctes(
    CONFORMED_ORDERS_CTE, CONFORMED_CUSTOMERS_CTE, CONFORMED_PRODUCTS_CTE,
    select=_unmatched("customer", "customer_id", "conformed_customers") + "\nUNION ALL"
    + _unmatched("product", "product_id", "conformed_products"),
)

_DELIVERED = "strftime(TRY_STRPTIME(regexp_extract({x}, '^orders/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d'), '%Y-%m')"

MONTHLY_CLOSE_PROFIT_SQL = with_ctes(
    MART_CTES,
    ORDER_DETAILS_NO_FANOUT_CTE,
    f"""
closes AS (SELECT DISTINCT {_DELIVERED.format(x='source_file')} AS close_month FROM order_feed),
lines AS (
  SELECT o.year, {_DELIVERED.format(x='o.source_file')} AS month, {round2('o.profit')} AS profit
  FROM conformed_orders o LEFT JOIN conformed_products p ON o.product_id = p.product_id
),
totals AS (
  SELECT close_month, year, {sum2('profit')} AS total_profit
  FROM closes JOIN lines ON month IS NULL OR month <= close_month
  WHERE close_month IS NOT NULL GROUP BY close_month, year
)""",
    select="""
SELECT close_month, year, total_profit,
       round(total_profit - lag(total_profit) OVER (PARTITION BY year ORDER BY close_month), 2) AS change
FROM totals""",
)

DUPLICATE_CUSTOMERS_SQL = with_ctes(
    CONFORMED_CUSTOMERS_CTE,
    """
forms AS (
  SELECT customer_id AS id,
         nullif(lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))), '') AS email,
         nullif(lower(trim(customer_name, ' ' || chr(9) || chr(10) || chr(13))), '') AS name,
         nullif(lower(trim(address, ' ' || chr(9) || chr(10) || chr(13))), '') AS address
  FROM conformed_customers
),
links AS (
  SELECT a.id AS a, b.id AS b FROM forms a JOIN forms b ON a.email = b.email WHERE a.id <> b.id
  UNION
  SELECT a.id, b.id FROM forms a JOIN forms b ON a.name = b.name AND a.address = b.address WHERE a.id <> b.id
),
reached AS (
  SELECT a AS id, b AS other FROM links
  UNION
  SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a
)""",
    select="""
SELECT id AS customer_id, MIN(other) AS group_id, COUNT(DISTINCT other) AS group_size
FROM reached GROUP BY id""",
).replace("WITH ", "WITH RECURSIVE ", 1)

REVENUE_CHANGE_DRIVERS_SQL = with_ctes(
    CONFORMED_ORDERS_CTE, CONFORMED_CUSTOMERS_CTE, CONFORMED_PRODUCTS_CTE, LEAST_LISTING_CTE, ORDER_DETAILS_NO_FANOUT_CTE,
    f"""
sold AS (
  SELECT category, product_id, year, SUM({round2('total_amount')}) AS revenue, SUM(quantity) AS units
  FROM order_details_no_fanout WHERE year IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT coalesce(n.category, o.category) AS category, coalesce(n.year, o.year + 1) AS year,
         n.revenue AS new, o.revenue AS old, n.units AS new_units, o.units AS old_units
  FROM sold n FULL JOIN sold o ON n.category = o.category AND n.product_id = o.product_id AND n.year = o.year + 1
)""",
    select="""
SELECT category, year, coalesce(SUM(new), 0) - coalesce(SUM(old), 0) AS revenue_change,
       coalesce(SUM(new) FILTER (WHERE old IS NULL), 0) AS new_products,
       -coalesce(SUM(old) FILTER (WHERE new IS NULL), 0) AS dropped_products,
       coalesce(SUM((new_units - old_units) * (old / old_units)), 0) AS volume_effect,
       coalesce(SUM((new / new_units - old / old_units) * new_units), 0) AS price_effect
FROM compared
WHERE year IN (SELECT year FROM sold) AND year - 1 IN (SELECT year FROM sold)
GROUP BY ALL""",
)
