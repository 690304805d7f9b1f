"""Merkle manifest of a data set by time-forward processing.

Every row is a leaf.  The leaves of one group form a tree, in the order of
their key, and the groups' roots form the tree above them.  Nodes are labelled
in an order in which children come before parents.  A sweep in that order
hands the digest of every child to its parent through a priority queue ordered
by label, and a reversed sweep hands every node's proof down to its children.

Spark's sorted shuffle is the queue between blocks of leaves; within a block,
which one task holds, it is a heap.  Each round turns a block into one node, so
a few rounds reach the roots, whatever the number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ship_with_tasks, stored

RUN = 2  # consecutive nodes that share a parent
BLOCK_LEVELS = 10
BLOCK = RUN**BLOCK_LEVELS  # leaves that one task turns into one node


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of a row: each value as byte count, colon and text; null as ``-``."""
    fields = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def steps(proof: Column) -> Column:
    return F.filter(F.split(proof, ","), lambda step: step != "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """Root that a leaf and its proof lead to; any change of the leaf changes it."""
    return F.aggregate(steps(proof), leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("."), digest), 256))


def proof_siblings(proof: Column) -> Column:
    """The digests of a proof, one after another."""
    return F.translate(proof, ".,", "")


def levels_above(leaves: int) -> int:
    """Levels over so many leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def label(level: int, place: int, last: int) -> tuple[int, int]:
    """Label of a node: the last leaf below it, then its level.  Parents come after children."""
    return min((place + 1) * RUN**level - 1, last), level


def sweep_up(leaves: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """Digest over a block of leaves, and the children's digests of each node in label order."""
    queue: list[tuple[tuple[int, int], int, str]] = []
    nodes, last, digest = [], len(leaves) - 1, leaves[0]

    def send(level: int, place: int, digest: str) -> None:
        if level < levels:
            heappush(queue, (label(level + 1, place // RUN, last), place, digest))

    for k, leaf in enumerate(leaves):
        send(0, k, leaf)
        while queue and queue[0][0][0] == k:
            node, place, first = heappop(queue)
            children = [first]
            while queue and queue[0][0] == node:
                children.append(heappop(queue)[2])
            nodes.append(children)
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            send(node[1], place // RUN, digest)
    return digest, nodes


def sweep_down(nodes: list[list[str]], leaves: int, levels: int, above: str) -> list[str]:
    """Proof of every leaf of a block, given its nodes and the proof of its root.

    A step of a proof is what a parent's digest is taken of, with a dot in
    place of the child's own digest; commas separate the steps.
    """
    proofs, last, nodes = [""] * leaves, leaves - 1, list(nodes)
    queue = [(-last, -levels, 0, above)]
    while queue:
        _, level, place, proof = heappop(queue)
        if level == 0:
            proofs[place] = proof
            continue
        children = nodes.pop()  # in the reversed order, this is the node that the proof is for
        for k in range(len(children)):
            step = f"{''.join(children[:k])}.{''.join(children[k + 1 :])}"
            end, below = label(-level - 1, place * RUN + k, last)
            heappush(queue, (-end, -below, place * RUN + k, f"{step},{proof}" if proof else step))
    return proofs


def blocks(batches: Iterator[pa.RecordBatch], starts: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches into blocks; ``starts`` tells from ``at`` which rows begin one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        first = np.flatnonzero(starts(batch.column("at").to_numpy()))
        for a, b in pairwise([0, *first, batch.num_rows]):
            if held and a in first:
                yield pa.concat_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def levels_in_block(size: int) -> int:
    return levels_above(min(size, BLOCK))


def roots_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node per block: its place and digest."""
    for block in blocks(batches, lambda at: at % BLOCK == 0):
        size, at = block.column("size")[0].as_py(), block.column("at")[0].as_py()
        digest, _ = sweep_up(block.column("digest").to_pylist(), levels_in_block(size))
        yield pa.RecordBatch.from_arrays(
            [block.column("tree").slice(0, 1), pa.array([-(-size // BLOCK)], pa.int64()), pa.array([at // BLOCK], pa.int64()),
             pa.array([digest])],
            names=["tree", "size", "at", "digest"],
        )


def proofs_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves with their proofs; the first row of a block is what its root received."""
    for block in blocks(batches, lambda at: at < 0):
        received, leaves = block.slice(0, 1).to_pylist()[0], block.slice(1)
        levels = levels_in_block(leaves.column("size")[0].as_py())
        _, nodes = sweep_up(leaves.column("digest").to_pylist(), levels)
        n = leaves.num_rows
        found = {
            "proof": pa.array(sweep_down(nodes, n, levels, received["proof"])),
            "subroot": pa.array([received["subroot"]] * n, pa.string()),
            "root": pa.array([received["root"]] * n, pa.string()),
        }
        yield pa.RecordBatch.from_arrays(
            [found.get(name, leaves.column(name)) for name in leaves.schema.names], names=leaves.schema.names
        )


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's place ``at`` in its ``tree`` and the tree's ``size``.

    Leaves are sorted in ranges, and the ranges' counts give the places, so a
    tree that holds most rows is spread over many tasks.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("row_id", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("row_id", 33)  # the task that sorted the row
    counts = ranges.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("row_id").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(
        F.col("tree").alias("of"), "part", F.sum("n").over(tree).alias("size"), (F.col("first") - F.coalesce(before, F.lit(0))).alias("zero")
    )
    same = F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part"))
    return ranges.join(counts, same).withColumn("at", F.col("row_id") - F.col("zero")).drop("of", "part", "zero", "row_id")


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Every block whole in one task, its rows in order."""
    keys = ["tree", "block"]
    return nodes.repartition(*keys).sortWithinPartitions(*keys, "at").drop("block")


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and the nodes above them, a block's levels at a time, up to one node per tree."""
    rounds, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(rounds) == 1:
        nodes = in_blocks(rounds[-1].select("tree", "size", "at", "digest", F.floor(F.col("at") / BLOCK).alias("block")))
        rounds.append(stored(nodes.mapInArrow(roots_of_blocks, "tree string, size long, at long, digest string"), "nodes"))
        largest = -(-largest // BLOCK)
    return rounds


def descend(rounds: list[DataFrame], received: DataFrame) -> DataFrame:
    """Hand proofs from the roots down to the leaves of :func:`climb`.

    ``received`` holds for every tree the ``proof``, ``subroot`` and ``root``
    that its root passes on.
    """
    handed = ["proof", "subroot", "root"]
    received = received.withColumn("at", F.lit(0).cast("long"))
    for nodes in reversed(rounds[:-1]):
        nodes = nodes.withColumns({name: F.lit(None).cast("string") for name in handed})
        messages = received.select("tree", F.lit(-1).cast("long").alias("at"), *handed, F.col("at").alias("block"))
        both = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).unionByName(messages, allowMissingColumns=True)
        sorted_blocks = in_blocks(both)
        received = sorted_blocks.mapInArrow(proofs_in_blocks, sorted_blocks.schema)
    return received


def build_manifest(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Merkle tree over all ``rows``, with a proof for each.

    ``rows`` holds a ``leaf`` digest (see :func:`row_digest`), the columns
    ``group`` and ``key``, and whatever else should come back.  Rows of one group
    form a tree, ordered by key; its digest is the ``subroot``.  Subroots in the
    order of their groups (null first, text by code point) form the tree under
    the ``root``.  Every two consecutive nodes have a parent, and so has a last
    one left over, until one remains.

    Returns ``row`` (all columns of ``rows``), ``subroot``, ``root`` and
    ``proof``, for :func:`folded_root`.  Null keys come first and null groups
    form a group; rows with equal keys are ordered by digest, so the order of
    the input never matters.  An empty table gives no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    leaves = stored(rows.select(
        F.col(group).cast("string").alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest"),
        F.monotonically_increasing_id().alias("copy"), row,
    ), "leaves")
    trees = climb(placed(leaves, ["key", "digest", "copy"]).drop("key", "copy"))
    groups = trees[-1].select(F.lit("groups").alias("tree"), F.col("tree").alias("group"), "digest")
    top = climb(placed(groups, ["group"]))
    root = top[-1].select("tree", F.lit("").alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    subroots = descend(top, root).select(F.col("group").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return descend(trees, subroots).select("row", "subroot", "root", "proof")


ship_with_tasks(__name__)
