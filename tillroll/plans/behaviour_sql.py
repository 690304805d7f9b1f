"""Reference SQL (DuckDB dialect) for buying behaviour and prices."""

from tillroll.plans.conform_sql import CONFORMED_ORDERS_CTE, round2, sum2, with_ctes


def round4(x: str) -> str:
    return round2(x).replace(", 2)", ", 4)")


CUSTOMER_BUYING_STREAKS_SQL = with_ctes(
    CONFORMED_ORDERS_CTE,
    """
months AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM conformed_orders WHERE order_date IS NOT NULL
),
streaks AS (
  SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY customer_id ORDER BY month) AS INTEGER)) AS streak FROM months
)""",
    select=f"""
SELECT o.customer_id, strftime(MIN(month), '%Y-%m') AS first_month, strftime(MAX(month), '%Y-%m') AS last_month,
       CAST(COUNT(DISTINCT month) AS INTEGER) AS months, COUNT(DISTINCT order_id) AS orders,
       {sum2(round2('total_amount'))} AS revenue
FROM conformed_orders o JOIN streaks s ON o.customer_id = s.customer_id AND date_trunc('month', o.order_date) = s.month
GROUP BY o.customer_id, streak""",
)

OPEN_ORDERS_PER_DAY_SQL = with_ctes(
    CONFORMED_ORDERS_CTE,
    """
late AS (SELECT * FROM conformed_orders WHERE ship_date > order_date),
days AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(ship_date) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM late)""",
    select=f"""
SELECT day, COUNT(DISTINCT (order_id, customer_id)) FILTER (WHERE order_id IS NOT NULL) AS open_orders, COUNT(order_id) AS open_lines,
       COALESCE({sum2(round2('total_amount'))}, 0) AS open_value
FROM days LEFT JOIN late ON day >= order_date AND day < ship_date
GROUP BY day""",
)

REPEAT_PURCHASE_PRICE_CHANGE_SQL = with_ctes(
    CONFORMED_ORDERS_CTE,
    """
daily AS (
  SELECT customer_id, product_id, order_date, MAX(price) AS price
  FROM conformed_orders WHERE order_date IS NOT NULL GROUP BY ALL
),
earlier AS (
  SELECT *, lag(price) OVER (PARTITION BY customer_id, product_id ORDER BY order_date) AS earlier FROM daily
)""",
    select="""
SELECT product_id, COUNT(*) AS repeat_lines, COUNT(*) FILTER (WHERE o.price > earlier) AS dearer_lines,
       COUNT(*) FILTER (WHERE o.price < earlier) AS cheaper_lines, AVG(o.price / earlier) - 1 AS avg_change
FROM conformed_orders o JOIN earlier e USING (customer_id, product_id, order_date)
WHERE earlier IS NOT NULL
GROUP BY product_id""",
)

UNUSUAL_NET_PRICES_SQL = with_ctes(
    CONFORMED_ORDERS_CTE,
    f"""
net AS (
  SELECT row_id, product_id, {round4('price * (1 - discount)')} AS net_price FROM conformed_orders WHERE discount IS NOT NULL
),
usual AS (
  SELECT product_id, quantile_disc(net_price, 0.25) AS lower_quartile, quantile_disc(net_price, 0.75) AS upper_quartile
  FROM net GROUP BY product_id
)""",
    select=f"""
SELECT row_id, product_id, net_price, lower_quartile, upper_quartile
FROM net JOIN usual USING (product_id)
WHERE net_price < {round4('lower_quartile - 3 * (upper_quartile - lower_quartile)')}
   OR net_price > {round4('upper_quartile + 3 * (upper_quartile - lower_quartile)')}""",
)
