"""Market-basket analysis over order details: sub-categories bought together.

A basket is the set of distinct sub-categories of one order.  Baskets are
formed by a partial aggregate on (order_id, sub_category), so a basket has at
most one row per sub-category however many lines the order holds, and the
pair and itemset work per order is bounded by the size of the sub-category
vocabulary, not by the size of the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

# Minimum share of baskets a set must appear in to be reported.
DEFAULT_MIN_SUPPORT = 0.002


def basket_items(details: DataFrame) -> DataFrame:
    """Distinct (order_id, sub_category) pairs."""
    return details.select("order_id", F.col("sub_category").alias("item")).distinct()


def basket_pairs(details: DataFrame) -> DataFrame:
    """How many baskets hold each unordered pair of different sub-categories.

    ``item_a`` sorts before ``item_b`` by code point; ``support`` divides by
    the number of distinct order ids.
    """
    items = basket_items(details)
    # Distinct order ids, as a scalar subquery sharing the basket items' shuffle.
    baskets = items.agg(F.count_distinct("order_id")).scalar()
    left = items.select("order_id", F.col("item").alias("item_a"))
    right = items.select("order_id", F.col("item").alias("item_b"))
    pairs = left.join(right, "order_id").where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")).withColumn(
        "support", F.col("orders") / baskets
    )


def frequent_itemsets(details: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """All sub-category sets contained in at least ``min_support`` of the baskets.

    Uses Spark's parallel FP-growth over baskets built with ``collect_set``
    (at most one entry per sub-category).  The mining threshold is set a
    hair below the target and the exact rule orders >= min_support * N is
    applied afterwards, so floating-point rounding of the threshold cannot
    drop a set that qualifies.
    """
    from pyspark.ml.fpm import FPGrowth

    # Mining passes over the baskets several times, so they are stored once.
    baskets = stored(details.groupBy("order_id").agg(F.collect_set("sub_category").alias("items")), "baskets")
    n = baskets.count()
    if n == 0:
        return details.sparkSession.createDataFrame(
            [], "items array<string>, size int, orders long, support double"
        )
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0).fit(
        baskets.where(F.size("items") > 0)
    )
    found = model.freqItemsets
    return found.where(F.col("freq") >= F.lit(min_support * n) - F.lit(1e-9)).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )
