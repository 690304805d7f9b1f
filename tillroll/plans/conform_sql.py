"""Reference SQL (DuckDB dialect) for the conformed layers, as reusable CTEs.

Each constant is one ``name AS (...)`` common table expression over the raw
tables ``order_feed``, ``customer_sheet`` and ``product_catalog``.  Tests
run these in DuckDB and compare with the Spark plans.  Money is rounded on
the shortest decimal form of the double (cast through text to a decimal),
which is how Spark rounds, and sums are taken over two-place decimals.
"""

# DuckDB expression rounding a double half away from zero to 2 places, on its
# shortest decimal form; ``{x}`` is the operand.
ROUND2 = "CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"
# Exact sum of two-place doubles, as a double.
SUM2 = "CAST(SUM(CAST({x} AS DECIMAL(18,2))) AS DOUBLE)"


def round2(x: str) -> str:
    return ROUND2.format(x=x)


def sum2(x: str) -> str:
    return SUM2.format(x=x)


def whole_number(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END")


def iso_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END")


CONFORMED_ORDERS_CTE = f"""
typed_orders AS (
  SELECT DISTINCT
    Row_ID AS row_id, Order_ID AS order_id, {iso_date('Order_Date')} AS order_date,
    {iso_date('Ship_Date')} AS ship_date, Ship_Mode AS ship_mode, Customer_ID AS customer_id,
    Product_ID AS product_id, {whole_number('Quantity')} AS quantity, Price AS price,
    Discount AS discount, Profit AS profit, source_file
  FROM order_feed
  WHERE Order_ID IS NOT NULL AND Customer_ID IS NOT NULL AND Product_ID IS NOT NULL
),
conformed_orders AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS year,
         price * quantity * (1 - discount) AS total_amount
  FROM typed_orders
  WHERE price > 0 AND quantity > 0
)"""

CONFORMED_CUSTOMERS_CTE = f"""
conformed_customers AS (
  SELECT Customer_ID AS customer_id, Customer_Name AS customer_name, email, phone, address,
         Segment AS segment, Country AS country, City AS city, State AS state,
         {whole_number('Postal_Code')} AS postal_code, Region AS region
  FROM customer_sheet
  WHERE Customer_ID IS NOT NULL
)"""

CONFORMED_PRODUCTS_CTE = """
conformed_products AS (
  SELECT Product_ID AS product_id, Category AS category, Sub_Category AS sub_category,
         Product_Name AS product_name, State AS state,
         CASE WHEN regexp_full_match(trim(Price_per_product, ' '),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(trim(Price_per_product, ' ') AS DOUBLE) END AS price_per_product
  FROM product_catalog
  WHERE Product_ID IS NOT NULL
)"""


def _details_cte(name: str, products: str) -> str:
    return f"""
{name} AS (
  SELECT o.order_id, o.customer_id, c.customer_name, c.country, o.product_id,
         COALESCE(p.category, 'Unknown') AS category,
         COALESCE(p.sub_category, 'Unknown') AS sub_category,
         o.price, o.quantity, o.discount, o.total_amount, {round2('o.profit')} AS profit,
         o.order_date, o.ship_date, o.year
  FROM conformed_orders o
  LEFT JOIN conformed_customers c ON o.customer_id = c.customer_id
  LEFT JOIN {products} p ON o.product_id = p.product_id
)"""


ORDER_DETAILS_CTE = _details_cte("order_details", "conformed_products")

LEAST_LISTING_CTE = """
least_listing AS (
  SELECT product_id, category, sub_category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY product_name COLLATE "binary", state COLLATE "binary") AS rn
    FROM conformed_products) WHERE rn = 1
)"""

ORDER_DETAILS_NO_FANOUT_CTE = _details_cte("order_details_no_fanout", "least_listing")

PROFIT_SUMMARY_CTE = f"""
profit_summary AS (
  SELECT year, customer_id, customer_name, category, sub_category,
         {sum2('profit')} AS total_profit
  FROM order_details
  GROUP BY year, customer_id, customer_name, category, sub_category
)"""

# The CTE chain from raw tables to the profit summary.
MART_CTES = ",".join(
    [CONFORMED_ORDERS_CTE, CONFORMED_CUSTOMERS_CTE, CONFORMED_PRODUCTS_CTE, ORDER_DETAILS_CTE,
     PROFIT_SUMMARY_CTE]
)


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


CONFORMED_ORDERS_SQL = with_ctes(CONFORMED_ORDERS_CTE, select="SELECT * FROM conformed_orders")
CONFORMED_CUSTOMERS_SQL = with_ctes(CONFORMED_CUSTOMERS_CTE, select="SELECT * FROM conformed_customers")
CONFORMED_PRODUCTS_SQL = with_ctes(CONFORMED_PRODUCTS_CTE, select="SELECT * FROM conformed_products")
