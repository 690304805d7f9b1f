"""Approximate and sampled views: bounded-memory aggregates for very large data.

Distinct counts use HyperLogLog++ and quantiles a mergeable quantile summary,
both partial aggregates whose state does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_customers_by_year(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and exact line count per order year."""
    return orders.groupBy("year").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_profit_quantiles_by_category(details: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of detail profit per category.

    ``accuracy`` bounds the rank error at 1/accuracy of the group's rows.
    """
    q = F.percentile_approx("profit", [0.5, 0.9, 0.99], accuracy)
    return (
        details.where(F.col("profit").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def heavy_hitter_products(orders: DataFrame, share: float = 0.005) -> DataFrame:
    """Products carrying at least ``share`` of all conformed lines, with their line counts.

    Counts per product are exact (a partial aggregate per product), which
    meets any approximation bound.  The total is a scalar subquery over the
    same per-product counts, so Spark computes that aggregation once and the
    whole report is one query.
    """
    per_product = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per_product.agg(F.sum("lines")).scalar()
    return per_product.where(F.col("lines") >= F.lit(share) * total)


def sample_order_lines(orders: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: each line kept independently with probability ``fraction``.

    Independent draws keep every year (stratum) at the expected size within
    binomial error, with no shuffle and no per-stratum state.
    """
    return orders.sample(withReplacement=False, fraction=fraction, seed=seed)
