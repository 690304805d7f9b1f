"""Nearest vectors by inner product, found along shifted Hilbert curves.

Several Hilbert curves through randomly turned and shifted projections order
all vectors.  True neighbours stand close on at least one curve; how close is
measured on a sample of queries.  Every query is then compared with the blocks
of each curve that lie within this reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.hilbert import hilbert_keys
from tillroll.llm.near_duplicates import by_group, whole_groups
from tillroll.session import ship_with_tasks, stored

CURVES = 8
PROJECTED, BITS = 7, 9  # dimensions of a projection and bits of each
BLOCK = 4096  # vectors compared at once
PROBES = 100  # sampled queries that are compared with every vector
COVERED = 0.97  # share of their true neighbours that must be within reach

FOUND = "query long, found array<struct<score: double, vec_id: long>>"


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def curve_keys(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Key of every vector on every curve."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x = matrix(batch.column("embedding"))
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        for curve in range(CURVES):
            random = np.random.default_rng([seed, curve])
            turn = np.linalg.qr(random.normal(size=(x.shape[1], x.shape[1])))[0][:, :PROJECTED]
            p = x @ turn * np.sqrt(x.shape[1]) + random.normal(size=turn.shape[1]) / 2
            # The logistic curve spreads a bell-shaped projection evenly over the cells.
            cells = np.minimum((1 << BITS) / (1 + np.exp(-1.702 * p)), (1 << BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(x), curve, np.int32)), pa.array(hilbert_keys(cells, BITS)), batch.column("vec_id")],
                names=["curve", "key", "vec_id"],
            )


def best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[list[dict]]:
    """The ``k`` largest inner products of each query, ties to smaller ids."""
    for a in range(0, len(queries), 256):
        scores = queries[a : a + 256] @ vectors.T
        for q, row in zip(queries[a : a + 256], scores, strict=True):
            # Matrix products round differently from block to block, so what is
            # close to the last place is scored again in a fixed order.
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero(row >= least - 1e-9 * (1 + abs(least)) if len(row) > k else row == row)
            exact = (vectors[near] * q).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            yield [{"score": float(exact[o]), "vec_id": int(ids[near[o]])} for o in order]


def results(queries: list[int], found: list[list[dict]]) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
    return pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(found, kind)], names=["query", "found"])


def compare_all(batches: Iterator[pa.RecordBatch], probes: np.ndarray, ids: list[int], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield results(ids, list(best(probes, batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")), k)))


def compare_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for block in whole_groups(batches, "cell"):
        asks = block.column("asks").to_numpy(zero_copy_only=False)
        ids, vectors = block.column("vec_id").to_numpy(), matrix(block.column("embedding"))
        if asks.any() and not asks.all():
            yield results(ids[asks].tolist(), list(best(vectors[asks], ids[~asks], vectors[~asks], k)))


def merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all partial results of each query."""
    order = lambda a, b: F.when(a["score"] != b["score"], F.when(a["score"] > b["score"], -1).otherwise(1)).otherwise(
        F.when(a["vec_id"] < b["vec_id"], -1).when(a["vec_id"] > b["vec_id"], 1).otherwise(0)
    )
    every = found.groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    return every.select("query", F.slice(F.array_sort("found", order), 1, k).alias("found"))


def curve_places(entries: DataFrame, seed: int) -> DataFrame:
    """Rank of every vector on every curve: ``curve``, ``place``, ``vec_id``."""
    keys = entries.mapInArrow(partial(curve_keys, seed=seed), "curve int, key long, vec_id long")
    order = ["curve", "key", "vec_id"]
    # Row numbers are unique within the sorted partitions; the rows before each complete them.
    ordered = keys.repartitionByRange(*order).sortWithinPartitions(*order).select("curve", "vec_id", F.monotonically_increasing_id().alias("row"))
    ordered = stored(ordered.withColumn("part", F.shiftright("row", 33)), "curves")
    sizes = ordered.groupBy("part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    places = ordered.join(sizes.select("part", "first", before.alias("before")), "part").select(
        "curve", "vec_id", (F.col("row") - F.col("first") + F.col("before")).alias("place")
    )
    starts = places.groupBy("curve").agg(F.min("place").alias("start"))
    return stored(places.join(F.broadcast(starts), "curve").select("curve", (F.col("place") - F.col("start")).alias("place"), "vec_id"), "places")


def needed_reach(entries: DataFrame, asking: DataFrame, places: DataFrame, k: int) -> int:
    """How far apart on their nearest curve most true neighbours stand.

    At most ``PROBES`` queries are compared with all vectors.
    """
    probes = asking.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).collect()
    if not probes:
        return 0
    step = partial(compare_all, probes=np.array([r["embedding"] for r in probes]), ids=[r["vec_id"] for r in probes], k=k)
    pairs = merged(entries.mapInArrow(step, FOUND), k).select("query", F.explode("found.vec_id").alias("vec_id"))
    ends = places.select("curve", F.col("vec_id").alias("query"), F.col("place").alias("from"))
    apart = pairs.join(places, "vec_id").join(ends, ["curve", "query"]).groupBy("query", "vec_id").agg(
        F.min(F.abs(F.col("place") - F.col("from"))).alias("apart")
    )
    return int(apart.agg(F.percentile("apart", COVERED)).first()[0] or 0)


def in_parts(blocks: DataFrame, visits: DataFrame) -> DataFrame:
    """Vectors and queries of every block that queries visit, with ``cell`` naming a part.

    A part holds a whole block but only about ``BLOCK`` of its queries, so a
    block near many queries is compared in several tasks.
    """
    parts = visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = lambda number: (F.shiftleft("cell", 20) + number).alias("cell")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    compared = blocks.join(parts, "cell").select("cell", "vec_id", "asks", every)
    asking = visits.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    return compared.unionByName(asking.drop("parts")).select(part(F.col("part")), "vec_id", "asks")


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 20, seed: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every asked row.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``asked`` is a condition on
    its rows.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller vec_id, and a row never finds itself.
    With fewer than ``k`` other rows all of them are returned.

    Vectors that are null, all zero or hold null, infinite or NaN components
    take no part, nor do those of another length than most.  Copies of one
    vector are searched once, and only the first k + 1 of them can be found.
    """
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    clean = vectors.where("vec_id is not null").where(F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), parts.alias("embedding"), asked.alias("asked")
    )
    usual = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    clean = clean.where(F.size("embedding") == (usual["n"] if usual else 0))

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = stored(clean.select("vec_id", "embedding").withColumn("copy", copy).where(F.col("copy") <= k + 1), "entries")
    heads = entries.where("copy = 1").select(F.col("vec_id").alias("head"), "embedding")
    queries = stored(clean.where("asked").select("vec_id", "embedding").join(heads, "embedding").select("vec_id", "head"), "queries")
    asking = heads.join(queries.select("head").distinct(), "head").withColumnRenamed("head", "vec_id")
    entries = entries.drop("copy")

    places = curve_places(entries, seed)
    reach = needed_reach(entries, asking, places, k + 1)
    cell = lambda block: F.shiftleft(F.col("curve").cast("long"), 36) + block
    last = F.floor(F.lit(max(0, entries.count() - 1)) / BLOCK)
    blocks = places.select(cell(F.floor(F.col("place") / BLOCK)).alias("cell"), "vec_id", F.lit(False).alias("asks"))
    near = F.sequence(
        F.floor(F.greatest(F.lit(0), F.col("place") - reach) / BLOCK), F.least(last, F.floor((F.col("place") + reach) / BLOCK))
    )
    visits = places.join(asking.select("vec_id"), "vec_id").select("curve", "vec_id", F.explode(near).alias("block")).select(
        cell(F.col("block")).alias("cell"), "vec_id", F.lit(True).alias("asks")
    )
    rows = in_parts(blocks, visits).join(entries, "vec_id")
    found = merged(by_group(rows, "cell", partial(compare_blocks, k=k + 1), FOUND), k + 1)

    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.select(F.col("vec_id").alias("query_id"), F.col("head").alias("query")).join(found, "query")
        .select("query_id", F.posexplode(others).alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


ship_with_tasks(__name__)
