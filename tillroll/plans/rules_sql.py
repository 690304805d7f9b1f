"""Reference SQL (DuckDB dialect) for the rules applied to the raw tables."""

from tillroll.plans.conform_sql import iso_date, whole_number

# Raw layouts: column names in table order, and which columns hold text.
ORDER_FEED_COLUMNS = (
    "Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_ID", "Product_ID",
    "Quantity", "Price", "Discount", "Profit", "source_file",
)
CUSTOMER_SHEET_COLUMNS = (
    "Customer_ID", "Customer_Name", "email", "phone", "address", "Segment", "Country", "City",
    "State", "Postal_Code", "Region",
)
PRODUCT_CATALOG_COLUMNS = (
    "Product_ID", "Category", "Sub_Category", "Product_Name", "State", "Price_per_product",
)
NON_TEXT = {"Row_ID", "Price", "Discount", "Profit"}


def _replace(columns, **exprs) -> str:
    return ", ".join(f"{exprs[c]} AS {c}" if c in exprs else c for c in columns)


NORMALIZE_NAMES_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
       trim(regexp_replace(lower(column_name), '[^\\pL\\pN]+', '_', 'g'), '_') AS normalized_name
FROM information_schema.columns
WHERE table_name IN ('order_feed', 'customer_sheet', 'product_catalog')"""

RENAME_BY_MAP_SQL = (
    "SELECT Customer_ID, Customer_Name AS full_name, email, phone, address, Segment AS segment, "
    "Country, City, State, Postal_Code, Region FROM customer_sheet"
)

CAST_COLUMNS_SQL = "SELECT " + _replace(
    ORDER_FEED_COLUMNS,
    Row_ID="CAST(Row_ID AS VARCHAR)",
    Quantity=whole_number("Quantity"),
    Profit="CAST(ROUND(CAST(CAST(Profit AS VARCHAR) AS DECIMAL(38,18)), 4) AS DECIMAL(14,4))",
) + " FROM order_feed"

FILL_DEFAULTS_SQL = "SELECT " + _replace(
    PRODUCT_CATALOG_COLUMNS,
    Category="COALESCE(Category, 'Unknown')",
    Sub_Category="COALESCE(Sub_Category, 'Unknown')",
) + " FROM product_catalog"

REQUIRE_VALUES_SQL = (
    "SELECT * FROM order_feed WHERE Order_ID IS NOT NULL AND Customer_ID IS NOT NULL "
    "AND Product_ID IS NOT NULL"
)

FILTER_ABOVE_SQL = "SELECT * FROM order_feed WHERE Price > 0"

PRIMARY_KEY_CHECK_SQL = """
WITH profiles AS (
  SELECT 'order_feed' AS table_name, ['Row_ID'] AS key_columns,
         (SELECT COUNT(*) FROM order_feed) AS row_count,
         (SELECT COUNT(*) FROM (SELECT DISTINCT Row_ID FROM order_feed)) AS distinct_keys,
         list_filter([CASE WHEN (SELECT COUNT(*) FILTER (WHERE Row_ID IS NULL) FROM order_feed) > 0
                      THEN 'Row_ID' END], lambda x: x IS NOT NULL) AS null_key_columns
  UNION ALL
  SELECT 'customer_sheet', ['Customer_ID'],
         (SELECT COUNT(*) FROM customer_sheet),
         (SELECT COUNT(*) FROM (SELECT DISTINCT Customer_ID FROM customer_sheet)),
         list_filter([CASE WHEN (SELECT COUNT(*) FILTER (WHERE Customer_ID IS NULL) FROM customer_sheet) > 0
                      THEN 'Customer_ID' END], lambda x: x IS NOT NULL)
  UNION ALL
  SELECT 'product_catalog', ['Product_ID', 'Product_Name', 'State'],
         (SELECT COUNT(*) FROM product_catalog),
         (SELECT COUNT(*) FROM (SELECT DISTINCT Product_ID, Product_Name, State FROM product_catalog)),
         list_filter([
           CASE WHEN (SELECT COUNT(*) FILTER (WHERE Product_ID IS NULL) FROM product_catalog) > 0 THEN 'Product_ID' END,
           CASE WHEN (SELECT COUNT(*) FILTER (WHERE Product_Name IS NULL) FROM product_catalog) > 0 THEN 'Product_Name' END,
           CASE WHEN (SELECT COUNT(*) FILTER (WHERE State IS NULL) FROM product_catalog) > 0 THEN 'State' END],
           lambda x: x IS NOT NULL)
)
SELECT table_name, key_columns, row_count, distinct_keys, null_key_columns,
       len(null_key_columns) = 0 AND row_count = distinct_keys AS passed
FROM profiles"""

TEXT_TRIM_SQL = "SELECT " + _replace(
    CUSTOMER_SHEET_COLUMNS,
    Customer_Name="trim(Customer_Name, ' ')",
    email="trim(email, ' ')",
    address="trim(address, ' ')",
) + " FROM customer_sheet"

TEXT_LOWER_SQL = "SELECT " + _replace(CUSTOMER_SHEET_COLUMNS, email="lower(email)") + " FROM customer_sheet"

TEXT_TITLE_SQL = "SELECT " + _replace(
    CUSTOMER_SHEET_COLUMNS,
    Customer_Name="array_to_string([concat(upper(w[1]), lower(w[2:])) "
                  "FOR w IN string_split(Customer_Name, ' ')], ' ')",
) + " FROM customer_sheet"

PARSE_DATES_SQL = "SELECT " + _replace(
    ORDER_FEED_COLUMNS, Order_Date=iso_date("Order_Date"), Ship_Date=iso_date("Ship_Date")
) + " FROM order_feed"

ORDER_YEAR_SQL = (
    f"SELECT Row_ID, Order_Date, CAST(year({iso_date('Order_Date')}) AS INTEGER) AS year "
    "FROM order_feed"
)

ROUND_VALUES_SQL = (
    "SELECT Row_ID, CAST(ROUND(CAST(CAST(Profit AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) "
    "AS Profit FROM order_feed"
)

NET_AMOUNT_SQL = (
    f"SELECT Row_ID, Price * {whole_number('Quantity')} * (1 - Discount) AS total_amount "
    "FROM order_feed"
)


def _profile_sql(table: str, columns) -> str:
    parts = []
    for c in columns:
        blank = (
            "NULL" if c in NON_TEXT
            else f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\r\\n]*'))"
        )
        distinct = (
            f"COUNT(DISTINCT CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} + 0.0 AS VARCHAR) END)"
            if c in {"Price", "Discount", "Profit"} else f"COUNT(DISTINCT {c})"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
            f"COUNT(*) - COUNT({c}) AS null_count, {distinct} AS distinct_count, "
            f"CAST({blank} AS BIGINT) AS blank_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql("order_feed", ORDER_FEED_COLUMNS),
        _profile_sql("customer_sheet", CUSTOMER_SHEET_COLUMNS),
        _profile_sql("product_catalog", PRODUCT_CATALOG_COLUMNS),
    ]
)
