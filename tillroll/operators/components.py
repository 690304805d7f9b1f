"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links
    do not matter, and links with a null end are ignored.  Returns ``id`` and
    ``component``.

    Every pass hooks each id's larger neighbours to its smallest neighbour,
    then each id's smaller neighbours to the smallest one.  The links end as
    one star per component after a number of passes that grows with the
    logarithm of the number of ids.  Minima are plain aggregates, so an id
    with very many links costs one row per task.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (
            both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a <> b").distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = stored(
            small.select("a", F.col("m").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
            .where("a <> b").distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (
        edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")))
        .distinct()
    )
