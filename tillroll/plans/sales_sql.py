"""Reference SQL (DuckDB dialect) for the sales analytics, audits and baskets."""

from tillroll.plans.conform_sql import (
    CONFORMED_CUSTOMERS_CTE,
    CONFORMED_ORDERS_CTE,
    CONFORMED_PRODUCTS_CTE,
    MART_CTES,
    iso_date,
    round2,
    sum2,
    whole_number,
    with_ctes,
)

_ORDERS = CONFORMED_ORDERS_CTE
_HISTORY_CTE = """
history AS (
  SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
         COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines, SUM(total_amount) AS revenue
  FROM conformed_orders GROUP BY customer_id
)"""

SALES_BY_REGION_SEGMENT_SQL = with_ctes(
    _ORDERS, CONFORMED_CUSTOMERS_CTE,
    select=f"""
SELECT c.region, c.segment, COUNT(*) AS lines, COUNT(DISTINCT o.order_id) AS orders,
       SUM(o.total_amount) AS revenue, {sum2(round2('o.profit'))} AS profit
FROM conformed_orders o LEFT JOIN conformed_customers c ON o.customer_id = c.customer_id
GROUP BY c.region, c.segment""",
)

MONTHLY_SALES_TREND_SQL = with_ctes(
    _ORDERS,
    select=f"""
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS lines,
       COUNT(DISTINCT order_id) AS orders, SUM(total_amount) AS revenue,
       {sum2(round2('profit'))} AS profit
FROM conformed_orders GROUP BY 1""",
)

SHIP_DELAY_BY_MODE_SQL = with_ctes(
    _ORDERS,
    select="""
SELECT ship_mode, COUNT(*) AS lines, AVG(ship_date - order_date) AS avg_days,
       CAST(MIN(ship_date - order_date) AS INTEGER) AS min_days,
       CAST(MAX(ship_date - order_date) AS INTEGER) AS max_days
FROM conformed_orders WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
GROUP BY ship_mode""",
)

CUSTOMER_ORDER_HISTORY_SQL = with_ctes(_ORDERS, _HISTORY_CTE, select="SELECT * FROM history")

RFM_SCORES_SQL = with_ctes(
    _ORDERS, _HISTORY_CTE,
    select="""
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM (
  SELECT customer_id, recency_days, frequency, monetary,
    CAST(5 - floor(5 * (rank() OVER (ORDER BY recency_days ASC) - 1) / n) AS INTEGER) AS r_score,
    CAST(5 - floor(5 * (rank() OVER (ORDER BY frequency DESC) - 1) / n) AS INTEGER) AS f_score,
    CAST(5 - floor(5 * (rank() OVER (ORDER BY monetary DESC) - 1) / n) AS INTEGER) AS m_score
  FROM (
    SELECT customer_id, CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS recency_days,
           orders AS frequency, revenue AS monetary, COUNT(*) OVER () AS n
    FROM history WHERE last_order_date IS NOT NULL AND revenue IS NOT NULL))""",
)

COHORT_RETENTION_SQL = with_ctes(
    _ORDERS,
    select="""
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(months_since AS INTEGER) AS months_since,
       customers, cohort_size, customers / cohort_size AS retention
FROM (
  SELECT a.cohort, datediff('month', a.cohort, a.month) AS months_since,
         COUNT(*) AS customers, MAX(s.cohort_size) AS cohort_size
  FROM (SELECT DISTINCT o.customer_id, date_trunc('month', o.order_date) AS month, f.cohort
        FROM conformed_orders o JOIN (
          SELECT customer_id, MIN(date_trunc('month', order_date)) AS cohort
          FROM conformed_orders WHERE order_date IS NOT NULL GROUP BY customer_id) f
        ON o.customer_id = f.customer_id WHERE o.order_date IS NOT NULL) a
  JOIN (SELECT cohort, COUNT(*) AS cohort_size FROM (
          SELECT customer_id, MIN(date_trunc('month', order_date)) AS cohort
          FROM conformed_orders WHERE order_date IS NOT NULL GROUP BY customer_id) GROUP BY cohort) s
    ON a.cohort = s.cohort
  GROUP BY 1, 2)""",
)

DISCOUNT_BAND_PROFIT_SQL = with_ctes(
    _ORDERS,
    select=f"""
SELECT CASE WHEN discount IS NULL THEN NULL WHEN discount = 0 THEN 'none'
            WHEN discount > 0 AND discount <= 0.2 THEN 'low'
            WHEN discount > 0.2 AND discount <= 0.5 THEN 'medium'
            WHEN discount > 0.5 AND discount <= 1 THEN 'high' ELSE 'invalid' END AS band,
       COUNT(*) AS lines, SUM(total_amount) AS revenue, {sum2(round2('profit'))} AS profit,
       COUNT(*) FILTER (WHERE profit < 0) AS loss_lines
FROM conformed_orders GROUP BY 1""",
)

LOSS_LINES_BY_SUBCATEGORY_SQL = with_ctes(
    MART_CTES,
    select=f"""
SELECT category, sub_category, COUNT(*) AS rows, COUNT(*) FILTER (WHERE profit < 0) AS loss_rows,
       {sum2('CASE WHEN profit < 0 THEN profit END')} AS total_loss,
       COUNT(*) FILTER (WHERE profit < 0) / COUNT(*) AS loss_share
FROM order_details GROUP BY category, sub_category HAVING COUNT(*) FILTER (WHERE profit < 0) > 0""",
)

AVERAGE_ORDER_VALUE_BY_SEGMENT_SQL = with_ctes(
    _ORDERS, CONFORMED_CUSTOMERS_CTE,
    select="""
SELECT c.segment, COUNT(*) AS orders, AVG(v.value) AS avg_order_value, MAX(v.value) AS max_order_value
FROM (SELECT order_id, customer_id, SUM(total_amount) AS value FROM conformed_orders
      GROUP BY order_id, customer_id HAVING SUM(total_amount) IS NOT NULL) v
LEFT JOIN conformed_customers c ON v.customer_id = c.customer_id
GROUP BY c.segment""",
)

CUSTOMERS_WITHOUT_ORDERS_SQL = with_ctes(
    _ORDERS, CONFORMED_CUSTOMERS_CTE,
    select="""
SELECT customer_id, customer_name, segment, region FROM conformed_customers c
WHERE NOT EXISTS (SELECT 1 FROM conformed_orders o WHERE o.customer_id = c.customer_id)""",
)

PRODUCTS_NEVER_ORDERED_SQL = with_ctes(
    _ORDERS, CONFORMED_PRODUCTS_CTE,
    select="""
SELECT product_id, COUNT(*) AS listings FROM conformed_products p
WHERE NOT EXISTS (SELECT 1 FROM conformed_orders o WHERE o.product_id = p.product_id)
GROUP BY product_id""",
)

ORDERS_PER_CUSTOMER_HISTOGRAM_SQL = with_ctes(
    _ORDERS, _HISTORY_CTE,
    select="""
SELECT CASE WHEN orders = 1 THEN '1' WHEN orders = 2 THEN '2' WHEN orders <= 5 THEN '3-5'
            WHEN orders <= 10 THEN '6-10' WHEN orders <= 50 THEN '11-50' ELSE '51+' END AS bucket,
       COUNT(*) AS customers, CAST(SUM(lines) AS BIGINT) AS lines
FROM history WHERE orders >= 1 GROUP BY 1""",
)

SHIP_BEFORE_ORDER_REPORT_SQL = with_ctes(
    _ORDERS,
    select="""
SELECT ship_mode, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE order_date IS NOT NULL AND ship_date IS NOT NULL) AS dated_lines,
       COUNT(*) FILTER (WHERE ship_date < order_date) AS shipped_before_order,
       CASE WHEN COUNT(*) FILTER (WHERE order_date IS NOT NULL AND ship_date IS NOT NULL) > 0
            THEN COUNT(*) FILTER (WHERE ship_date < order_date)
                 / COUNT(*) FILTER (WHERE order_date IS NOT NULL AND ship_date IS NOT NULL) END AS share
FROM conformed_orders GROUP BY ship_mode""",
)

PRICE_LIST_VARIANCE_SQL = with_ctes(
    _ORDERS, CONFORMED_PRODUCTS_CTE,
    select="""
SELECT o.product_id, COUNT(*) AS lines, AVG(o.price) AS avg_price,
       MIN(l.min_list_price) AS min_list_price, MAX(l.max_list_price) AS max_list_price,
       COUNT(*) FILTER (WHERE o.price > l.max_list_price) AS lines_above_list,
       COUNT(*) FILTER (WHERE o.price < l.min_list_price) AS lines_below_list
FROM conformed_orders o JOIN (
  SELECT product_id, MIN(price_per_product) AS min_list_price, MAX(price_per_product) AS max_list_price
  FROM conformed_products WHERE price_per_product IS NOT NULL GROUP BY product_id) l
ON o.product_id = l.product_id GROUP BY o.product_id""",
)

CUSTOMER_CONTACT_STANDARDIZE_SQL = with_ctes(
    CONFORMED_CUSTOMERS_CTE,
    select="""
SELECT customer_id,
       array_to_string([concat(upper(w[1]), lower(w[2:]))
                        FOR w IN string_split(trim(customer_name, ' '), ' ')], ' ') AS customer_name,
       lower(trim(email, ' ')) AS email
FROM conformed_customers""",
)

QUARANTINE_ORDERS_SQL = f"""
WITH flagged AS (
  SELECT *, row_number() OVER (PARTITION BY Row_ID, Order_ID, Order_Date, Ship_Date, Ship_Mode,
            Customer_ID, Product_ID, Quantity, Price, Discount, Profit, source_file) AS copy
  FROM order_feed
)
SELECT Row_ID, Order_ID, Customer_ID, Product_ID, Quantity, Price, source_file,
  CASE WHEN Order_ID IS NULL OR Customer_ID IS NULL OR Product_ID IS NULL THEN 'missing_id'
       WHEN copy > 1 THEN 'repeated'
       WHEN Price IS NULL OR NOT Price > 0 THEN 'bad_price'
       WHEN {whole_number('Quantity')} IS NULL OR NOT {whole_number('Quantity')} > 0 THEN 'bad_quantity'
  END AS reason
FROM flagged
WHERE Order_ID IS NULL OR Customer_ID IS NULL OR Product_ID IS NULL OR copy > 1
   OR Price IS NULL OR NOT Price > 0
   OR {whole_number('Quantity')} IS NULL OR NOT {whole_number('Quantity')} > 0"""

REDELIVERED_ROWS_REPORT_SQL = """
SELECT Row_ID, SUM(copies) AS copies, COUNT(*) AS versions, COUNT(DISTINCT source_file) AS files
FROM (SELECT Row_ID, source_file, COUNT(*) AS copies FROM order_feed
      GROUP BY Row_ID, Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Product_ID,
               Quantity, Price, Discount, Profit, source_file) v
GROUP BY Row_ID HAVING SUM(copies) > 1"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH rows AS (
  SELECT DISTINCT * FROM order_feed
), dated AS (
  SELECT CASE WHEN regexp_matches(source_file, '^orders/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/')
              THEN TRY_CAST(TRY_STRPTIME(substr(source_file, 8, 10), '%Y/%m/%d') AS DATE) END AS delivered,
         {iso_date('Order_Date')} AS ordered
  FROM rows
)
SELECT strftime(delivered, '%Y-%m') AS delivery_month, COUNT(*) AS rows, COUNT(ordered) AS dated_rows,
       COUNT(*) FILTER (WHERE delivered - ordered > 7) AS late_rows,
       CAST(MAX(delivered - ordered) AS INTEGER) AS max_days_late
FROM dated GROUP BY 1"""

POSTAL_CODE_AUDIT_SQL = f"""
SELECT Customer_ID, Postal_Code, {whole_number('Postal_Code')} AS postal_code_long,
  CASE WHEN {whole_number('Postal_Code')} IS NULL THEN 'not_a_number'
       ELSE 'leading_zero' END AS issue
FROM customer_sheet
WHERE Customer_ID IS NOT NULL AND Postal_Code IS NOT NULL
  AND ({whole_number('Postal_Code')} IS NULL
       OR (regexp_full_match(trim(Postal_Code, ' '), '[0-9]+') AND starts_with(trim(Postal_Code, ' '), '0')))"""

JOIN_COVERAGE_SQL = with_ctes(
    MART_CTES,
    select="""
SELECT (SELECT COUNT(*) FROM conformed_orders) AS conformed_lines,
       (SELECT COUNT(*) FROM conformed_orders o WHERE NOT EXISTS (
          SELECT 1 FROM conformed_customers c WHERE c.customer_id = o.customer_id)) AS lines_without_customer,
       (SELECT COUNT(*) FROM conformed_orders o WHERE NOT EXISTS (
          SELECT 1 FROM conformed_products p WHERE p.product_id = o.product_id)) AS lines_without_product,
       (SELECT COUNT(*) FROM (SELECT product_id FROM conformed_products GROUP BY product_id
                              HAVING COUNT(*) > 1)) AS multi_listed_products,
       (SELECT COUNT(*) FROM order_details) AS detail_rows""",
)

PRODUCT_FANOUT_REPORT_SQL = with_ctes(
    _ORDERS, CONFORMED_PRODUCTS_CTE,
    select=f"""
SELECT l.product_id, l.listings, COALESCE(o.lines, 0) AS lines,
       COALESCE(o.lines, 0) * (l.listings - 1) AS extra_detail_rows,
       CAST(COALESCE(o.profit, 0) * (l.listings - 1) AS DOUBLE) AS extra_profit
FROM (SELECT product_id, COUNT(*) AS listings FROM conformed_products GROUP BY product_id
      HAVING COUNT(*) >= 2) l
LEFT JOIN (SELECT product_id, COUNT(*) AS lines,
                  SUM(CAST({round2('profit')} AS DECIMAL(18,2))) AS profit
           FROM conformed_orders GROUP BY product_id) o ON l.product_id = o.product_id""",
)

PROFIT_RECONCILIATION_SQL = with_ctes(
    MART_CTES,
    select=f"""
SELECT c.n AS conformed_lines, d.n AS detail_rows, greatest(d.n - c.n, 0) AS fanout_rows,
       d.p AS details_profit, d.p AS summary_profit, d.p AS year_profit,
       d.p AS year_category_profit, d.p AS customer_profit, d.p AS customer_year_profit,
       d.n >= c.n AS balanced
FROM (SELECT COUNT(*) AS n FROM conformed_orders) c,
     (SELECT COUNT(*) AS n, {sum2('profit')} AS p FROM order_details) d""",
)

BASKET_PAIRS_SQL = with_ctes(
    MART_CTES,
    select="""
SELECT a.sub_category AS item_a, b.sub_category AS item_b, COUNT(*) AS orders,
       COUNT(*) / (SELECT COUNT(DISTINCT order_id) FROM order_details) AS support
FROM (SELECT DISTINCT order_id, sub_category FROM order_details) a
JOIN (SELECT DISTINCT order_id, sub_category FROM order_details) b
  ON a.order_id = b.order_id AND a.sub_category COLLATE "binary" < b.sub_category COLLATE "binary"
GROUP BY 1, 2""",
)

PROFIT_MARGIN_BY_CATEGORY_YEAR_SQL = with_ctes(
    MART_CTES,
    select=f"""
SELECT year, category, COUNT(*) AS rows, SUM(total_amount) AS revenue, {sum2('profit')} AS profit,
       CASE WHEN SUM(total_amount) <> 0 THEN {sum2('profit')} / SUM(total_amount) END AS margin
FROM order_details GROUP BY year, category""",
)

RETURNING_CUSTOMERS_BY_YEAR_SQL = with_ctes(
    _ORDERS,
    select="""
SELECT a.year, COUNT(*) AS customers, COUNT(*) FILTER (WHERE f.first_year < a.year) AS returning,
       COUNT(*) FILTER (WHERE f.first_year < a.year) / COUNT(*) AS returning_share
FROM (SELECT DISTINCT customer_id, year FROM conformed_orders WHERE year IS NOT NULL) a
JOIN (SELECT customer_id, MIN(year) AS first_year FROM conformed_orders WHERE year IS NOT NULL
      GROUP BY customer_id) f ON a.customer_id = f.customer_id
GROUP BY a.year""",
)

REGION_YEAR_PROFIT_MARGIN_SQL = with_ctes(
    MART_CTES,
    select=f"""
SELECT c.region, d.year, COUNT(*) AS rows, SUM(d.total_amount) AS revenue, {sum2('d.profit')} AS profit,
       CASE WHEN SUM(d.total_amount) <> 0 THEN {sum2('d.profit')} / SUM(d.total_amount) END AS margin
FROM order_details d LEFT JOIN conformed_customers c ON d.customer_id = c.customer_id
GROUP BY c.region, d.year""",
)

CUSTOMER_FIRST_PURCHASE_CATEGORY_SQL = with_ctes(
    MART_CTES,
    select="""
SELECT customer_id, first_order_date, first_categories, later_categories,
       CAST(len(list_filter(later_categories, lambda c: NOT list_contains(first_categories, c))) AS BIGINT)
         AS new_later_categories
FROM (
  SELECT d.customer_id, f.first_order_date,
         COALESCE(list_sort(list(DISTINCT d.category) FILTER (WHERE d.order_date = f.first_order_date)), [])
           AS first_categories,
         COALESCE(list_sort(list(DISTINCT d.category) FILTER (WHERE d.order_date > f.first_order_date)), [])
           AS later_categories
  FROM order_details d JOIN (
    SELECT customer_id, MIN(order_date) AS first_order_date FROM order_details
    WHERE order_date IS NOT NULL GROUP BY customer_id) f
  ON d.customer_id = f.customer_id
  WHERE d.order_date IS NOT NULL
  GROUP BY d.customer_id, f.first_order_date)""",
)


def _loss(table: str, column: str, parsed: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT({column}) AS values, "
            f"COUNT(*) FILTER (WHERE {column} IS NOT NULL AND ({parsed}) IS NULL) AS lost_values, "
            f"CASE WHEN COUNT({column}) > 0 THEN COUNT(*) FILTER (WHERE {column} IS NOT NULL AND "
            f"({parsed}) IS NULL) / COUNT({column}) END AS lost_share FROM {table}")


CONVERSION_LOSSES_SQL = "\nUNION ALL\n".join([
    _loss("order_feed", "Quantity", whole_number("Quantity")),
    _loss("order_feed", "Order_Date", iso_date("Order_Date")),
    _loss("order_feed", "Ship_Date", iso_date("Ship_Date")),
    _loss("customer_sheet", "Postal_Code", whole_number("Postal_Code")),
    _loss("product_catalog", "Price_per_product",
          "CASE WHEN regexp_full_match(trim(Price_per_product, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
          "THEN TRY_CAST(trim(Price_per_product, ' ') AS DOUBLE) END"),
])
