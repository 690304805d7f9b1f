"""Reference SQL (DuckDB dialect) for the star join, the summary and its reports."""

from tillroll.plans.conform_sql import (
    CONFORMED_CUSTOMERS_CTE,
    CONFORMED_ORDERS_CTE,
    CONFORMED_PRODUCTS_CTE,
    LEAST_LISTING_CTE,
    MART_CTES,
    ORDER_DETAILS_CTE,
    ORDER_DETAILS_NO_FANOUT_CTE,
    sum2,
    with_ctes,
)

ORDER_DETAILS_SQL = with_ctes(
    CONFORMED_ORDERS_CTE, CONFORMED_CUSTOMERS_CTE, CONFORMED_PRODUCTS_CTE, ORDER_DETAILS_CTE,
    select="SELECT * FROM order_details",
)

ORDER_DETAILS_NO_FANOUT_SQL = with_ctes(
    CONFORMED_ORDERS_CTE, CONFORMED_CUSTOMERS_CTE, CONFORMED_PRODUCTS_CTE, LEAST_LISTING_CTE,
    ORDER_DETAILS_NO_FANOUT_CTE,
    select="SELECT * FROM order_details_no_fanout",
)

PROFIT_SUMMARY_SQL = with_ctes(
    MART_CTES,
    select="SELECT * FROM profit_summary ORDER BY year NULLS FIRST, customer_id NULLS FIRST, "
           "category NULLS FIRST, sub_category NULLS FIRST",
)

PROFIT_BY_YEAR_SQL = with_ctes(
    MART_CTES,
    select=f"SELECT year, {sum2('total_profit')} AS total_profit FROM profit_summary "
           "GROUP BY year ORDER BY year NULLS FIRST",
)

PROFIT_BY_YEAR_CATEGORY_SQL = with_ctes(
    MART_CTES,
    select=f"SELECT year, category, {sum2('total_profit')} AS profit_by_year_category "
           "FROM profit_summary GROUP BY year, category ORDER BY year NULLS FIRST, category NULLS FIRST",
)

PROFIT_BY_CUSTOMER_SQL = with_ctes(
    MART_CTES,
    select=f"SELECT customer_id, {sum2('total_profit')} AS profit_by_customer FROM profit_summary "
           "GROUP BY customer_id ORDER BY profit_by_customer DESC NULLS LAST, customer_id",
)

PROFIT_BY_CUSTOMER_YEAR_SQL = with_ctes(
    MART_CTES,
    select=f"SELECT customer_id, year, {sum2('total_profit')} AS profit_by_customer_year "
           "FROM profit_summary GROUP BY customer_id, year ORDER BY customer_id, year NULLS FIRST",
)

PROFIT_ROLLUP_YEAR_CATEGORY_SQL = with_ctes(
    MART_CTES,
    select=f"""
SELECT CASE GROUPING(year, category) WHEN 0 THEN 'year_category' WHEN 1 THEN 'year'
            ELSE 'total' END AS level,
       year, category, COUNT(*) AS lines, {sum2('profit')} AS total_profit
FROM order_details GROUP BY ROLLUP (year, category)""",
)

PROFIT_PIVOT_YEAR_CATEGORY_SQL = with_ctes(
    MART_CTES,
    select=f"""
SELECT year,
  {sum2("CASE WHEN category = 'Furniture' THEN profit END")} AS furniture,
  {sum2("CASE WHEN category = 'Office Supplies' THEN profit END")} AS office_supplies,
  {sum2("CASE WHEN category = 'Technology' THEN profit END")} AS technology,
  {sum2("CASE WHEN category = 'Home & Kitchen' THEN profit END")} AS home_kitchen,
  {sum2("CASE WHEN category = 'Unknown' THEN profit END")} AS unknown,
  {sum2("CASE WHEN category IS NULL OR category NOT IN ('Furniture', 'Office Supplies', 'Technology', 'Home & Kitchen', 'Unknown') THEN profit END")} AS other,
  {sum2('profit')} AS total
FROM order_details GROUP BY year""",
)

_BY_YEAR_CATEGORY_CTE = f"""
by_year_category AS (
  SELECT year, category, {sum2('total_profit')} AS profit
  FROM profit_summary GROUP BY year, category
)"""

TOP_CUSTOMERS_PER_YEAR_SQL = with_ctes(
    MART_CTES,
    select=f"""
SELECT year, customer_id, profit, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT year, customer_id, profit, rank() OVER (PARTITION BY year ORDER BY profit DESC) AS rnk
  FROM (SELECT year, customer_id, {sum2('total_profit')} AS profit FROM profit_summary
        GROUP BY year, customer_id) WHERE profit IS NOT NULL)
WHERE rnk <= 10""",
)

YOY_PROFIT_BY_CATEGORY_SQL = with_ctes(
    MART_CTES, _BY_YEAR_CATEGORY_CTE,
    select="""
SELECT c.category, c.year, c.profit, p.profit AS previous_profit,
       CAST(ROUND(CAST(c.profit AS DECIMAL(18,2)) - CAST(p.profit AS DECIMAL(18,2)), 2) AS DOUBLE) AS change
FROM by_year_category c LEFT JOIN by_year_category p
  ON c.category IS NOT DISTINCT FROM p.category AND p.year = c.year - 1
WHERE c.year IS NOT NULL""",
)

CATEGORY_SHARE_BY_YEAR_SQL = with_ctes(
    MART_CTES, _BY_YEAR_CATEGORY_CTE,
    select=f"""
SELECT b.year, b.category, b.profit, t.year_profit,
       CASE WHEN t.year_profit <> 0 THEN b.profit / t.year_profit END AS share
FROM by_year_category b JOIN (
  SELECT year, {sum2('profit')} AS year_profit FROM by_year_category
  WHERE year IS NOT NULL AND profit IS NOT NULL GROUP BY year) t ON b.year = t.year
WHERE b.profit IS NOT NULL""",
)

RUNNING_PROFIT_BY_CUSTOMER_SQL = with_ctes(
    MART_CTES,
    select=f"""
SELECT customer_id, year, profit,
       CAST(SUM(CAST(profit AS DECIMAL(18,2))) OVER (PARTITION BY customer_id ORDER BY year
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_profit
FROM (SELECT customer_id, year, {sum2('total_profit')} AS profit FROM profit_summary
      WHERE year IS NOT NULL GROUP BY customer_id, year)""",
)

PARTITIONED_SUMMARY_2023_SQL = with_ctes(
    MART_CTES, select="SELECT * FROM profit_summary WHERE year = 2023"
)
