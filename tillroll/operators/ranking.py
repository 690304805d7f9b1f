"""Ranking operators that stay distributed.

A window with no ``partitionBy`` sorts the whole table in one task.  These
operators give exact ranks without that: top-k per group relies on Spark's
window group limit (a partial limit before the shuffle), and the global
"how many are better" count works on distinct values split into ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A range of values that one task ranks holds about this many of them.
RANGE_VALUES = 250_000


def range_cuts(n: int) -> list[float]:
    """Quantiles that cut ``n`` values into ranges of about :data:`RANGE_VALUES`."""
    ranges = max(1, -(-n // RANGE_VALUES))
    return [i / ranges for i in range(1, ranges)]


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ties kept.

    rank = 1 + the number of rows of the group with a strictly greater
    value; rows with a null value are dropped.  Spark inserts a partial
    per-partition limit before the shuffle, so a group holding most of the
    rows only sends its top candidates to one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return (
        df.where(F.col(value_col).isNotNull())
        .withColumn(rank_col, F.rank().over(w))
        .where(F.col(rank_col) <= k)
    )


def count_better(
    df: DataFrame,
    value_col: str,
    *,
    larger_is_better: bool,
    out_col: str = "better",
    ranges: int | None = None,
    cuts: list[float] | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Attach, to every row, how many rows have a strictly better value.

    Rows with a null value get null.  Works on distinct values with their
    counts, so a value repeated on a third of the rows is one record.  The
    distinct values are cut into ``ranges`` ranges (by default as many as their
    number calls for) by approximate quantiles;
    within a range a window counts the better values, and the totals of the
    better ranges (a table of ``ranges`` rows) are added.  The result is
    exact; the quantiles only balance the work.  ``df`` is read twice and
    joined back on the value, so it must be deterministic: checkpoint an input
    whose values are floating-point sums.  ``cuts`` gives the range
    boundaries directly (for example from one ``approxQuantile`` call over
    several columns), saving the quantile job.  With ``weight``, a whole-number
    column, the weights of the better rows are summed instead of counting them.
    """
    distinct = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("_n"))
    )
    if cuts is None:
        wanted = range_cuts(distinct.count()) if ranges is None else [i / ranges for i in range(1, ranges)]
        cuts = distinct.approxQuantile(value_col, wanted, 0.2 / (len(wanted) + 1)) if wanted else []
    cuts = sorted(set(cuts))
    # Range index: the number of cut points at or below the value.
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    value = F.col(value_col).cast("double")
    bucket = F.size(F.filter(cut_array, lambda c: c <= value)) if cuts else F.lit(0)
    keyed = distinct.withColumn("_range", bucket)
    order = F.col(value_col).desc() if larger_is_better else F.col(value_col).asc()
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = keyed.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    # A table of at most `ranges` rows: a single-partition window over it is cheap.
    range_order = F.col("_range").desc() if larger_is_better else F.col("_range").asc()
    before = Window.orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_ahead", F.coalesce(F.sum("_range_n").over(before), F.lit(0)))
    counts = keyed.join(F.broadcast(totals.select("_range", "_ahead")), "_range").select(
        F.col(value_col), (F.col("_ahead") + F.col("_within")).cast("long").alias(out_col)
    )
    return df.join(counts, on=value_col, how="left")
