"""Declared schemas of the three raw inputs and their intended keys.

The declared column lists, types and nullability are the contracts the
delivering systems agreed to; :func:`tillroll.operators.check_schema`
compares a table with them.
"""

from pyspark.sql import types as T

# Order lines as the contract declares them (NN = not nullable).
ORDERS_CONTRACT = T.StructType([
    T.StructField("Customer_ID", T.StringType(), False),
    T.StructField("Discount", T.DoubleType(), True),
    T.StructField("Order_Date", T.StringType(), True),
    T.StructField("Order_ID", T.StringType(), False),
    T.StructField("Price", T.DoubleType(), True),
    T.StructField("Product_ID", T.StringType(), False),
    T.StructField("Profit", T.DoubleType(), True),
    T.StructField("Quantity", T.LongType(), True),
    T.StructField("Row_ID", T.LongType(), False),
    T.StructField("Ship_Date", T.StringType(), True),
    T.StructField("Ship_Mode", T.StringType(), True),
])

# Customer sheet as the contract declares it.
CUSTOMERS_CONTRACT = T.StructType([
    T.StructField("Customer_ID", T.StringType(), False),
    T.StructField("Customer_Name", T.StringType(), False),
    T.StructField("email", T.StringType(), True),
    T.StructField("phone", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("Segment", T.StringType(), True),
    T.StructField("Country", T.StringType(), False),
    T.StructField("City", T.StringType(), True),
    T.StructField("State", T.StringType(), True),
    T.StructField("Postal_Code", T.LongType(), True),
    T.StructField("Region", T.StringType(), True),
])

# Product price list as the contract declares it.
PRODUCTS_CONTRACT = T.StructType([
    T.StructField("Product_ID", T.StringType(), False),
    T.StructField("Category", T.StringType(), False),
    T.StructField("Sub_Category", T.StringType(), False),
    T.StructField("Product_Name", T.StringType(), False),
    T.StructField("State", T.StringType(), True),
    T.StructField("Price_per_product", T.StringType(), False),
])

# Raw table -> declared contract.
RAW_CONTRACTS = {
    "order_feed": ORDERS_CONTRACT,
    "customer_sheet": CUSTOMERS_CONTRACT,
    "product_catalog": PRODUCTS_CONTRACT,
}

# Raw table -> intended key, in key order.
RAW_KEYS = {
    "order_feed": ("Row_ID",),
    "customer_sheet": ("Customer_ID",),
    "product_catalog": ("Product_ID", "Product_Name", "State"),
}
