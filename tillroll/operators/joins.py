"""Lookup joins shaped for skew and size.

A fact table is joined to a dimension with a left outer equi-join.  When the
dimension is small (its estimated size is under the broadcast threshold) it
is broadcast.  Otherwise the join shuffles, and keys that carry a large share
of the fact rows (a customer placing a tenth of all lines) are salted: their
fact rows get a salt derived from a hash of the row, their dimension rows are
copied once per salt value, and the join runs on (key, salt).  A hot key's
lines then spread over as many tasks as its share of the data calls for,
while every fact row still meets each of its dimension rows exactly once.
The salt is a function of the row, so a retried task routes rows the same
way.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys carrying at least this share of the fact rows are always treated as hot.
HOT_SHARE = 0.01
# A key is also hot when it would fill this many average shuffle partitions.
HOT_PARTITIONS = 4

_SIZE = re.compile(r"^\s*(-?\d+)\s*([kmgt]?)b?\s*$", re.IGNORECASE)
_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (file sizes scaled by pruning)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size.toString()) if hasattr(size, "toString") else int(size)


def broadcast_threshold(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes; negative when broadcasting is off."""
    value = str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))
    match = _SIZE.match(value)
    if not match:
        return 10 << 20
    return int(match.group(1)) * _UNITS[match.group(2).lower()]


def hot_share(df: DataFrame) -> float:
    """The share of rows above which a key overloads a shuffle partition.

    A key is hot when it holds :data:`HOT_PARTITIONS` average partitions'
    worth of rows (for ``spark.sql.shuffle.partitions`` partitions), and in
    any case at :data:`HOT_SHARE`; with 2000 partitions that is 0.2%.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return min(HOT_SHARE, HOT_PARTITIONS / max(partitions, 1))


def hot_keys(keys: DataFrame, key: str, share: float | None = None) -> dict:
    """Values of ``key`` carried by at least ``share`` of the rows, with their shares.

    ``share`` defaults to :func:`hot_share`.  One partial-aggregated count
    per key; at most ``1 / share`` values can qualify, so what reaches the
    driver has a proven bound.
    """
    share = hot_share(keys) if share is None else share
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return {}
    hot = counts.where(F.col("_n") >= F.lit(share * total)).limit(int(1 / share) + 1)
    return {r[0]: r["_n"] / total for r in hot.collect()}


def salts_for(shares: Mapping, partitions: int) -> dict:
    """Salt values per hot key: enough for its share of ``partitions`` tasks."""
    return {k: max(2, math.ceil(s * partitions)) for k, s in shares.items()}


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    hot: Mapping | Callable[[], Mapping] | None = None,
    spread: Sequence[str] = (),
) -> DataFrame:
    """``fact`` left outer joined with ``dim`` on ``key``, shaped for skew and size.

    ``hot`` maps hot keys to their share of the fact rows, or is a function
    returning that map (see :func:`hot_keys`), called only when the
    dimension is too large to broadcast whole.  Without hot keys this is a
    plain shuffle join and Spark's adaptive execution handles the rest.

    ``spread`` names the columns whose hash deals a hot key's rows: stable
    ones that tell rows apart, such as an order number.  Never a sum of
    doubles, whose last bits may differ when a task runs again.  By default
    all columns are hashed.
    """
    threshold = broadcast_threshold(dim)
    if 0 <= estimated_bytes(dim) <= threshold:
        return fact.join(F.broadcast(dim), key, "left")
    shares = hot() if callable(hot) else (hot or {})
    if not shares:
        return fact.join(dim, key, "left")
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    salts = salts_for(shares, partitions)
    salt_map = F.create_map(*[x for k, n in salts.items() for x in (F.lit(k), F.lit(n))])
    count = F.element_at(salt_map, F.col(key))
    row_hash = F.xxhash64(*[F.col(c) for c in spread or fact.columns])
    salted_fact = fact.withColumn(
        # Null keys match nothing, so they may go anywhere.
        "_salt", F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(partitions)))
        .when(count.isNotNull(), F.pmod(row_hash, count)).otherwise(F.lit(0)).cast("long")
    )
    salted_dim = dim.withColumn(
        "_salt",
        F.explode(
            F.when(count.isNotNull(), F.sequence(F.lit(0).cast("long"), (count - 1).cast("long")))
            .otherwise(F.array(F.lit(0).cast("long")))
        ),
    )
    return salted_fact.join(salted_dim, [key, "_salt"], "left").drop("_salt")


def hot_keys_of(df: DataFrame, columns: Sequence[str], share: float | None = None) -> dict:
    """:func:`hot_keys` for several key columns of one table, in one aggregation job.

    Returns ``{column: {value: share}}``.  The columns are stacked as
    (column, value) pairs, counted with one partial-aggregated group-by,
    and compared with each column's own total.
    """
    share = hot_share(df) if share is None else share
    stacked = None
    for column in columns:
        part = df.select(F.lit(column).alias("_column"), F.col(column).cast("string").alias("_value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.where(F.col("_value").isNotNull()).groupBy("_column", "_value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = counts.groupBy("_column").agg(F.sum("_n").alias("_total"))
    hot = (
        counts.join(F.broadcast(totals), "_column")
        .where(F.col("_n") >= F.lit(share) * F.col("_total"))
        .limit(len(columns) * (int(1 / share) + 1))
        .collect()
    )
    result: dict = {column: {} for column in columns}
    for row in hot:
        result[row["_column"]][row["_value"]] = row["_n"] / row["_total"]
    return result
