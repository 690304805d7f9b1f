"""Gold layer: the profit summary and the reports read from it.

The summary sums detail profit exactly (as decimals) per year, customer and
product sub-category.  Reports re-aggregate the summary, whose values have
two places, as whole cents in a long: exact, fast and independent of the
order in which partial sums are combined.  Each aggregate is a partial
(map-side) plus final hash aggregate, so a customer with a large share of
lines costs one record per map task in the shuffle.  Sorting is applied only
where a report is returned to a reader (``ordered=True``); stored tables and
inputs to other reports stay unsorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import round_money, sum_cents, sum_rounded
from tillroll.operators.columns import fill_defaults
from tillroll.operators.ranking import top_k_with_ties
from tillroll.plans.star import UNKNOWN

SUMMARY_KEYS = ("year", "customer_id", "customer_name", "category", "sub_category")


def profit_summary(details: DataFrame, *, ordered: bool = False,
                   profit_in_cents: bool = False) -> DataFrame:
    """Profit per (year, customer_id, customer_name, category, sub_category).

    ``total_profit`` is the exact sum of the group's profit, fan-out copies
    included, rounded to 2 places; nulls are skipped and an all-null group
    gives null.  ``product_id`` is not a grouping column.  Profits are summed
    as decimals, so unrounded inputs are rounded only once, after summing;
    when the details' profit already has two places (``profit_in_cents``, as
    :func:`tillroll.plans.star.order_details` produces) the sum runs on whole
    cents in a long instead, which gives the same exact result more cheaply.
    With ``ordered`` rows are sorted by year, customer_id, category and
    sub_category, nulls first.
    """
    total = sum_cents("profit") if profit_in_cents else sum_rounded("profit")
    summary = details.groupBy(*SUMMARY_KEYS).agg(total.alias("total_profit"))
    if ordered:
        summary = summary.orderBy("year", "customer_id", "category", "sub_category")
    return summary


def product_group_profit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Detail lines and profit per (year, category, sub_category), without customers.

    Lines are summed per year and product before the listings join them, so
    the join carries one row per product and year whatever a product's share
    of the lines; each of its listings then counts the sums once, as the
    order details do.
    """
    sums = orders.groupBy("year", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), sum_cents("profit").alias("total_profit")
    )
    listed = sums.join(products.select("product_id", "category", "sub_category"), "product_id", "left")
    listed = fill_defaults(listed, {"category": UNKNOWN, "sub_category": UNKNOWN})
    return listed.groupBy("year", "category", "sub_category").agg(
        F.sum("lines").alias("lines"), sum_cents("total_profit").alias("total_profit")
    )


def profit_by_year(summary: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Profit per order year, a null year its own row; sorted by year, nulls first."""
    report = summary.groupBy("year").agg(sum_cents("total_profit").alias("total_profit"))
    return report.orderBy("year") if ordered else report


def profit_by_year_category(summary: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Profit per (year, category), 'Unknown' an ordinary category."""
    report = summary.groupBy("year", "category").agg(
        sum_cents("total_profit").alias("profit_by_year_category")
    )
    return report.orderBy("year", "category") if ordered else report


def profit_by_customer(summary: DataFrame, *, ordered: bool = True) -> DataFrame:
    """All-time profit per customer id, most profitable first (ties by id)."""
    report = summary.groupBy("customer_id").agg(
        sum_cents("total_profit").alias("profit_by_customer")
    )
    if ordered:
        report = report.orderBy(F.col("profit_by_customer").desc_nulls_last(), "customer_id")
    return report


def profit_by_customer_year(summary: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Profit per (customer_id, year); sorted by id as text, then year nulls first."""
    report = summary.groupBy("customer_id", "year").agg(
        sum_cents("total_profit").alias("profit_by_customer_year")
    )
    return report.orderBy("customer_id", "year") if ordered else report


def profit_rollup_year_category(groups: DataFrame) -> DataFrame:
    """Profit by (year, category) with year subtotals and a grand total.

    ``groups`` holds lines and profit per product group (:func:`product_group_profit`).

    ``level`` tells the kinds apart ('year_category', 'year', 'total'), so a
    null year in the data is distinguished from a subtotal row.
    """
    rolled = groups.rollup("year", "category").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        sum_cents("total_profit").alias("total_profit"),
    )
    level = (
        F.when(F.col("_gid") == 0, "year_category")
        .when(F.col("_gid") == 1, "year")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "year", "category", F.col("lines").cast("long"), "total_profit"
    )


# Category columns of the wide year-by-category view: (column, category value).
PIVOT_CATEGORIES = (
    ("furniture", "Furniture"),
    ("office_supplies", "Office Supplies"),
    ("technology", "Technology"),
    ("home_kitchen", "Home & Kitchen"),
    ("unknown", "Unknown"),
)


def profit_pivot_year_category(groups: DataFrame) -> DataFrame:
    """One row per year, one profit column per known category, plus other and total.

    Conditional sums in one aggregate: no pivot value discovery pass and no
    second shuffle.
    """
    known = [value for _, value in PIVOT_CATEGORIES]
    cells = [
        sum_cents(F.when(F.col("category") == value, F.col("total_profit"))).alias(column)
        for column, value in PIVOT_CATEGORIES
    ]
    other = sum_cents(
        F.when(F.col("category").isNull() | ~F.col("category").isin(known), F.col("total_profit"))
    ).alias("other")
    return groups.groupBy("year").agg(*cells, other, sum_cents("total_profit").alias("total"))


def top_customers_per_year(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable customers of each year, ties at the boundary kept."""
    per_customer = summary.groupBy("year", "customer_id").agg(
        sum_cents("total_profit").alias("profit")
    )
    return top_k_with_ties(per_customer, ["year"], "profit", k).select(
        "year", "customer_id", "profit", F.col("rank").cast("int")
    )


def yoy_profit_by_category(by_year_category: DataFrame) -> DataFrame:
    """Profit change per category against the previous calendar year.

    The previous year is matched by value (year - 1) with an equi-join, so a
    gap year gives a null previous profit instead of an older year's.
    """
    current = by_year_category.where(F.col("year").isNotNull()).select(
        "category", "year", F.col("profit_by_year_category").alias("profit")
    )
    previous = current.select(
        F.col("category").alias("_pc"),
        (F.col("year") + 1).alias("_py"),
        F.col("profit").alias("previous_profit"),
    )
    joined = current.join(
        previous,
        (current["category"].eqNullSafe(previous["_pc"])) & (current["year"] == previous["_py"]),
        "left",
    )
    return joined.select(
        "category", "year", "profit", "previous_profit",
        round_money(F.col("profit") - F.col("previous_profit")).alias("change"),
    )


def category_share_by_year(by_year_category: DataFrame) -> DataFrame:
    """Each category's share of its year's profit (may be negative or above 1)."""
    rows = by_year_category.where(
        F.col("year").isNotNull() & F.col("profit_by_year_category").isNotNull()
    ).select("year", "category", F.col("profit_by_year_category").alias("profit"))
    totals = rows.groupBy("year").agg(sum_cents("profit").alias("year_profit"))
    joined = rows.join(totals, "year")
    share = F.when(F.col("year_profit") != 0, F.col("profit") / F.col("year_profit"))
    return joined.select("year", "category", "profit", "year_profit", share.alias("share"))


def running_profit_by_customer(by_customer_year: DataFrame) -> DataFrame:
    """Each customer's cumulative profit over the years, up to and including each one.

    The window partitions by customer; a partition holds one row per year of
    that customer, so its size is bounded by the number of years.
    """
    rows = by_customer_year.where(F.col("year").isNotNull()).select(
        "customer_id", "year", F.col("profit_by_customer_year").alias("profit")
    )
    upto = Window.partitionBy("customer_id").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumn("cumulative_profit", sum_cents("profit", upto))
