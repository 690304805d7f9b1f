"""Near-duplicate documents by a chosen-path set similarity join.

Every document is the set of its five-word shingles.  Independent trees branch
the documents by minwise tokens: a node picks a few signature positions, and
documents that agree on a picked token go on together.  Documents that share a
small node are compared with each other on signatures, and the groups that look
similar are confirmed on the full sets.  Two documents miss each other only if
every tree separates them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import mixed, slices, word_hashes
from tillroll.operators.components import connected_components
from tillroll.session import ship_with_tasks, stored

SHINGLE_WORDS = 5
SIGNATURE = 128  # minwise tokens of a signature
TREES = 4
BRANCHES = 2  # tokens that a node picks
DEPTH = 2  # levels that every document branches at once
SECOND_BRANCH = 4  # deeper down, one node in so many picks a second token: 1 / similarity on average
NODE_LIMIT = 999  # larger nodes branch again
MAX_DEPTH = 12  # nodes still large here are compared block by block
MARGIN = 4.2  # standard deviations by which a similarity estimated from a signature may fall short

SKETCH = (
    "doc_id long, n_shingles long, key_a long, key_b long, brief binary, nodes array<long>"
)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text with fewer than five words has its whole word sequence as its only
    shingle; one without words has none.
    """
    words, starts = word_hashes(pc.ascii_lower(pc.fill_null(texts, "")))
    factor = np.uint64(0x9E3779B97F4A7C15)
    windows = max(0, len(words) - SHINGLE_WORDS + 1)
    hashes = np.zeros(windows, np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes = hashes * factor + words[k : k + windows]
    hashes = mixed(hashes)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(hashes[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            h = np.array([b - a], np.uint64)
            for w in words[a:b]:
                h = h * factor + w
            yield mixed(h)
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minwise tokens of a set: the smallest value under each hash function."""
    factors = (mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    low = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(shingles), 1 << 14):
        part = shingles[k : k + (1 << 14)]
        x = (part >> np.uint64(32)).astype(np.uint32)[:, None] * factors
        x = (x ^ (x >> np.uint32(15))) * factors[::-1]
        low = np.minimum(low, x.min(axis=0))
    return low


def branch(nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Children of each row's nodes: ``nodes`` is (rows, k), ``tokens`` (rows, SIGNATURE).

    The picked positions depend on the node alone, so all its documents are
    split by the same tokens.  Returns (rows, k * BRANCHES).
    """
    rows = np.arange(len(nodes))[:, None]
    pick = mixed(nodes)
    first = pick % np.uint64(SIGNATURE)
    children = []
    for k in range(BRANCHES):
        step = np.uint64(1) + (pick >> np.uint64(32)) % np.uint64(SIGNATURE // BRANCHES - 1)
        position = (first + np.uint64(k) * step) % np.uint64(SIGNATURE)
        token = tokens[rows, position.astype(np.int64)].astype(np.uint64)
        children.append(mixed(nodes * np.uint64(3) + mixed((token << np.uint64(8)) + position)))
    return np.concatenate(children, axis=1)


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, keys, marks = [], [], []
            for s in shingle_sets(part.column("text")):
                sizes.append(len(s))
                keys.append((s.sum(dtype=np.uint64), mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                marks.append(signature(s))
            tokens = np.stack(marks)
            nodes = np.tile(mixed(np.arange(1, TREES + 1, dtype=np.uint64)), (len(tokens), 1))
            for _ in range(DEPTH):
                nodes = branch(nodes, tokens)
            a, b = np.array(keys, np.uint64).T.view(np.int64)
            width = nodes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(a.copy()),
                    pa.array(b.copy()),
                    pa.array([t.tobytes() for t in tokens.astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, width * len(tokens) + 1, width, dtype=np.int32)),
                        pa.array(nodes.view(np.int64).ravel()),
                    ),
                ],
                names=["doc_id", "n_shingles", "key_a", "key_b", "brief", "nodes"],
            )


def deeper_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Branch each member of a node once more.

    All go on by one token and, in some nodes, by a second one, so that paths of
    similar sets survive while the rows hardly grow.
    """
    for batch in batches:
        if batch.num_rows:
            nodes = batch.column("node").to_numpy().view(np.uint64)
            children = branch(nodes[:, None], brief_matrix(batch.column("brief")))
            taken = np.ones(children.shape, bool)
            taken[:, 1:] = (mixed(nodes + np.uint64(1)) % np.uint64(SECOND_BRANCH) == 0)[:, None]
            again = np.nonzero(taken)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(children[taken].view(np.int64)), batch.column("rep").take(pa.array(again))], names=["node", "rep"]
            )


def brief_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Groups of rows with equal ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0].column(key)[0].as_py() != values[a]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def grouped(alike: np.ndarray) -> np.ndarray:
    """Component number of each row of a symmetric boolean matrix."""
    labels = np.full(len(alike), -1)
    for k in range(len(alike)):
        if labels[k] < 0:
            front = np.array([k])
            labels[k] = k
            while len(front):
                front = np.flatnonzero(alike[front].any(axis=0) & (labels < 0))
                labels[front] = k
    return labels


def similar_groups(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Groups within each node whose signatures look similar.

    Documents of one ``component`` are linked already and are not compared.
    """
    keys, members = [], []
    enough = least - MARGIN * (least * (1 - least) / SIGNATURE) ** 0.5
    for node in whole_groups(batches, "node"):
        reps, n = node.column("rep").to_numpy(), node.num_rows
        if n < 2:
            continue
        marks, sizes = brief_matrix(node.column("brief")), node.column("n_shingles").to_numpy()
        component = node.column("component").to_numpy()
        alike = np.zeros((n, n), bool)
        for k in range(0, n, 64):
            equal = (marks[k : k + 64, None, :] == marks[None, :, :]).mean(axis=2)
            fits = np.minimum(sizes[k : k + 64, None], sizes) >= least * np.maximum(sizes[k : k + 64, None], sizes)
            alike[k : k + 64] = (equal >= enough) & fits & (component[k : k + 64, None] != component)
        labels = grouped(alike)
        for label in np.unique(labels):
            group = np.unique(reps[labels == label])
            if len(group) > 1:
                h = mixed(group.view(np.uint64))
                keys.append((h.sum(dtype=np.uint64) ^ np.uint64(len(group))).view(np.int64))
                members.append(group)
        if len(keys) > 5000:
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(members, pa.list_(pa.int64()))],
                                             names=["group", "members"])
            keys, members = [], []
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(members, pa.list_(pa.int64()))],
                                     names=["group", "members"])


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("rep"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())],
                names=["rep", "shingles"],
            )


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as a matrix.

    Shingles of one set only are left out; the others are counted block by
    block as products of membership matrices.
    """
    sizes = [len(s) for s in sets]
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, wide = np.repeat(np.arange(len(sets)), sizes), counts > 1
    column = np.cumsum(wide) - 1
    keep = wide[codes]
    rows, codes = rows[keep], column[codes[keep]]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    step = 2048
    cuts = np.searchsorted(codes, np.arange(0, int(wide.sum()) + step, step))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        block = np.zeros((len(sets), step), np.float32)
        block[rows[a:b], codes[a:b] - k * step] = 1
        shared += block @ block.T
    return shared


def confirmed_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each group on full sets, one per member to the smallest one it reaches."""
    for group in whole_groups(batches, "group"):
        ids = group.column("rep").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        held = group.column("shingles")
        sets = [np.frombuffer(held[int(k)].as_py(), np.uint64) for k in order]
        sizes = np.array([len(s) for s in sets], np.int64)
        shared = np.rint(shared_shingles(sets)).astype(np.int64)
        union = sizes[:, None] + sizes - shared
        labels = grouped(100 * shared >= percent * union)
        far = labels != np.arange(len(ids))
        if far.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[labels[far]])], names=["a", "b"])


def by_group(df: DataFrame, key: str, step: Callable, schema: str) -> DataFrame:
    """Run ``step`` over partitions that hold whole groups, sorted by ``key``."""
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(step, schema)


def with_marks(members: DataFrame, marks: DataFrame) -> DataFrame:
    """Members of nodes with their marks, which are joined once per document."""
    nodes = members.groupBy("rep").agg(F.collect_list("node").alias("nodes"))
    return nodes.join(marks, "rep").select(F.explode("nodes").alias("node"), *marks.columns)


def sized_nodes(level: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of nodes of 2 to ``NODE_LIMIT`` documents, and the larger nodes."""
    in_node = Window.partitionBy("node")
    # One member above the limit tells that a node is large; no task gets more.
    first = level.withColumn("k", F.row_number().over(in_node.orderBy("rep"))).where(F.col("k") <= NODE_LIMIT + 1)
    sized = stored(first.withColumn("n", F.count("*").over(in_node)).where("n > 1"), "nodes")
    large = stored(sized.where((F.col("n") > NODE_LIMIT) & (F.col("k") == 1)).select("node"), "large-nodes")
    return sized.where(F.col("n") <= NODE_LIMIT).select("node", "rep"), large


def fullest_parts(members: DataFrame) -> DataFrame:
    """Every document of the large nodes once, in a part of the largest node it is in.

    All parts of a node share its smallest document.  That links most near
    copies, however many there are, at one row for each.
    """
    sizes = members.groupBy("node").agg(F.count("*").alias("n"), F.min("rep").alias("least"))
    fullest = members.join(sizes, "node").groupBy("rep").agg(F.max(F.struct("n", "node", "least")).alias("of"))
    part = F.pmod(F.xxhash64("rep"), F.ceil(F.col("of.n") / F.lit(NODE_LIMIT // 2)))
    parts = fullest.select(F.xxhash64("of.node", part).alias("node"), "rep", "of.least")
    return parts.select("node", "rep").unionByName(parts.select("node", F.col("least").alias("rep")).distinct())


def unlinked(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Large nodes whose members are not all linked yet: ``n``, the largest component ``main`` and those ``apart`` from it."""
    labelled = with_labels(members, labels)
    return (
        labelled.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
        .withColumn("apart", F.col("n") - F.col("main.n")).where("apart > 0")
    )


def with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component of every document; one without links is its own."""
    known = labels.select(F.col("id").alias("rep"), "component")
    return members.join(known, "rep", "left").withColumn("component", F.coalesce("component", "rep"))


def met_blocks(members: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Small nodes that bring together all members of large nodes that are not linked yet.

    Members of a node's largest component need no comparison with each other.
    The others are dealt into blocks, and each of these meets itself and every
    other block once.
    """
    blocks = lambda n: F.ceil(n / F.lit(NODE_LIMIT // 2))
    nodes = nodes.select("node", "main", blocks(F.col("apart")).alias("apart"), blocks(F.col("main.n")).alias("linked"))
    dealt, apart = F.xxhash64("node", "rep"), F.col("component") != F.col("main.component")
    placed = with_labels(members.join(nodes, "node"), labels).select(
        "node", "rep", "apart", "linked",
        F.when(apart, F.pmod(dealt, F.col("apart"))).otherwise(F.col("apart") + F.pmod(dealt, F.col("linked"))).alias("block"),
    )
    others = F.col("apart") + F.when(F.col("block") < F.col("apart"), F.col("linked")).otherwise(0)
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    return met.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "rep")


def similar_links(sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between similar sets of ``docs``, enough to connect all of them.

    Small nodes of the trees are compared whole.  The members of large ones
    first meet in parts, which links most near copies.  A node whose members
    are all linked ends there; one with few others compares these with all; the
    rest branches further.
    """
    marks = sets.select("rep", "brief", "n_shingles", F.col("rep").alias("component"))
    # Most documents are alone in most nodes, so marks join only those that are not.
    nodes, large = sized_nodes(sets.select(F.explode("nodes").alias("node"), "rep"))
    if large.isEmpty():
        return links_within(with_marks(nodes, marks), docs, percent)

    level, labels = sets.select(F.explode("nodes").alias("node"), "rep"), None
    for depth in range(DEPTH, MAX_DEPTH + 1):
        members = stored(level.join(large, "node"), "large-node-members")
        if labels is None:
            labels = stored(connected_components(links_within(with_marks(fullest_parts(members), marks), docs, percent)), "labels")
        open_nodes = stored(unlinked(members, labels), "open-nodes")
        branches = (F.col("apart") > NODE_LIMIT // 2) & F.lit(depth < MAX_DEPTH)
        nodes = nodes.unionByName(met_blocks(members, open_nodes.where(~branches), labels))
        rest = open_nodes.where(branches).select("node")
        if rest.isEmpty():
            break
        level = stored(with_marks(members.join(rest, "node"), marks).mapInArrow(deeper_batches, "node long, rep long"), "deeper-nodes")
        small, large = sized_nodes(level)
        nodes = nodes.unionByName(small)
        if large.isEmpty():
            break
    links = links_within(with_marks(nodes, with_labels(marks.drop("component"), labels)), docs, percent)
    return links.unionByName(labels.select(F.col("id").alias("a"), F.col("component").alias("b")))


def links_within(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a node, confirmed on their full sets."""
    groups = stored(
        by_group(nodes, "node", partial(similar_groups, least=percent / 100), "group long, members array<long>")
        .dropDuplicates(["group"]).select("group", F.explode("members").alias("rep")),
        "groups",
    )
    texts = docs.join(groups.select(F.col("rep").alias("doc_id")).distinct(), "doc_id").select(
        F.col("doc_id").alias("rep"), "text"
    )
    full = groups.join(texts.mapInArrow(set_batches, "rep long, shingles binary"), "rep")
    return by_group(full, "group", partial(confirmed_links, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets overlap by at least ``percent``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Two documents are linked if 100 * intersection >= percent * union of their
    sets.  Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id that links reach, itself included)
    and ``kept`` (whether that is the document itself).

    Null and empty texts have no shingles and no links.  Rows that repeat a
    doc_id count as one document.  A row without doc_id takes part in no link:
    its component_id is null and it is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(sketch_batches, SKETCH), "sketches")
    sets = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("key_a", "key_b", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.any_value("brief").alias("brief"), F.any_value("nodes").alias("nodes"))
    )
    sets = stored(sets, "sets")

    labels = connected_components(similar_links(sets, docs, percent))
    classes = sets.join(labels.withColumnRenamed("id", "rep"), "rep", "left").select(
        "key_a", "key_b", "n_shingles", F.coalesce("component", "rep").alias("component_id")
    )
    linked = sketches.select("doc_id", "n_shingles", "key_a", "key_b").join(
        classes, ["key_a", "key_b", "n_shingles"], "left"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return linked.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


ship_with_tasks(__name__)
