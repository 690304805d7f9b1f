"""The star join: conformed order lines with customers and products.

Both joins are left outer equi-joins with keys compared exactly.  At scale
the customer and product tables grow with the order lines, so a dimension is
broadcast only when its estimated size is under the broadcast threshold;
otherwise the join shuffles, and hot keys (a customer placing a large share
of all lines) are salted so their lines spread over many tasks
(:func:`tillroll.operators.joins.lookup_join`).  Adaptive execution
additionally splits skewed shuffle partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.operators.columns import fill_defaults
from tillroll.operators.joins import hot_keys, lookup_join

# Columns of the order details table, in order.
DETAIL_COLUMNS = (
    "order_id", "customer_id", "customer_name", "country", "product_id", "category",
    "sub_category", "price", "quantity", "discount", "total_amount", "profit",
    "order_date", "ship_date", "year",
)

# Product attributes missing from a listing, or lines whose product is unknown.
UNKNOWN = "Unknown"


def one_listing_per_product(products: DataFrame) -> DataFrame:
    """Reduce conformed products to the listing with the least (product_name, state).

    Text is compared by code point.  A partial aggregate keeps one listing
    per product and map task before the shuffle.
    """
    least = F.min(F.struct("product_name", "state", "category", "sub_category")).alias("p")
    return products.groupBy("product_id").agg(least).select(
        "product_id", F.col("p.category").alias("category"),
        F.col("p.sub_category").alias("sub_category"),
    )


def order_details(
    orders: DataFrame,
    customers: DataFrame | None,
    products: DataFrame,
    *,
    fanout: bool = True,
    hot_customers=None,
    hot_products=None,
) -> DataFrame:
    """Join conformed lines, customers and products into the 15 detail columns.

    With ``fanout`` (the default) a product listed in k states repeats each
    of its lines k times and every copy counts in later sums; with
    ``fanout=False`` each product contributes only its least listing, so
    every line appears exactly once.  A line with no customer keeps null
    name and country; a missing product or a null product attribute gives
    ``'Unknown'``.  Profit is rounded to 2 places, half away from zero.
    ``hot_customers`` and ``hot_products`` map hot keys to their share of
    the lines, or are functions returning that map (see
    :func:`tillroll.operators.joins.hot_keys`); their lines are salted when
    the dimension is too large to broadcast.

    With ``customers`` None the customer join is left out, and with it the
    columns customer_name and country: customer ids are unique, so the rows
    stay the same.
    """
    dims_products = (
        products.select("product_id", "category", "sub_category")
        if fanout
        else one_listing_per_product(products)
    )
    joined, columns = orders, [c for c in DETAIL_COLUMNS if c not in ("customer_name", "country")]
    if customers is not None:
        dims_customers = customers.select("customer_id", "customer_name", "country")
        joined, columns = lookup_join(orders, dims_customers, "customer_id", hot_customers), DETAIL_COLUMNS
    joined = lookup_join(joined, dims_products, "product_id", hot_products)
    joined = fill_defaults(joined, {"category": UNKNOWN, "sub_category": UNKNOWN})
    return joined.withColumn("profit", round_money("profit", 2)).select(*columns)


def join_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw order lines with Customer_Name and Country of the matching sheet rows.

    A left outer join on Customer_ID: every line is kept, a line whose id
    matches nothing (or is null) gets nulls, and a line matching k rows is
    repeated k times.
    """
    dims = customers.select("Customer_ID", "Customer_Name", "Country")
    joined = lookup_join(lines, dims, "Customer_ID", lambda: hot_keys(lines, "Customer_ID"))
    return joined.select(*lines.columns, "Customer_Name", "Country")


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order lines with Category and Sub_Category of the matching listings.

    A left outer join on Product_ID with no defaults filled: a product listed
    in k states repeats the line k times; an unmatched line gets nulls.
    """
    dims = products.select("Product_ID", "Category", "Sub_Category")
    joined = lookup_join(lines, dims, "Product_ID", lambda: hot_keys(lines, "Product_ID"))
    return joined.select(*lines.columns, "Category", "Sub_Category")
