"""Language model of bytes by context-tree weighting, and a word-count baseline.

A byte is eight binary decisions.  For every decision, a tree of contexts (the
last 0 to 5 bytes) counts what followed, and each node estimates the next bit by
Krichevsky-Trofimov.  Weighting mixes the estimates of all depths by how well
they explain the training texts, so frequent contexts speak for themselves and
rare ones lean on shorter ones.

Every text is the sum of the values of its six-byte windows.  The values of
frequent windows and words, whose number is bounded, go to all tasks; the others
are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mixed, slices, word_hashes
from tillroll.session import ship_with_tasks, stored

DEPTH = 5  # bytes of context
EDGE = 0xFF  # before and after every text; no UTF-8 text holds it
END = np.uint64(0)  # key of the token that ends a text
FREQUENT = 1 << 20  # of the words and of the windows, at most so many are looked up by every task
MOST_HELD = 1 << 21  # distinct keys that a task counts before it passes them on
SUBTREES = 8 * (DEPTH - 1)  # windows that agree above these bits share the last two bytes

COUNTS = "kind int, key long, learned long, others long"
WORD, WINDOW = 0, 1


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text, and its end, below the bytes before it (nearest first).

    Returns the windows of all texts, and where each text's windows start.
    """
    held, edge = texts.cast(pa.binary()).to_pylist(), bytes([EDGE]) * DEPTH
    data = np.frombuffer(edge + b"".join(text + edge for text in held), np.uint8)
    sizes = np.array([len(text) for text in held])
    starts = np.cumsum([0, *(sizes + DEPTH)])
    n = len(data) - DEPTH
    window = np.zeros(n, np.uint64)
    for back in range(1, DEPTH + 1):
        window = window << np.uint64(8) | data[DEPTH - back : DEPTH - back + n]
    window = window << np.uint64(8) | data[DEPTH:]
    real = np.ones(n, bool)
    for k in range(1, DEPTH):
        real[starts[1:] - k] = False  # the edge counts once as the end of a text
    return window[real], np.cumsum([0, *(sizes + 1)])[:-1]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words with an end after each text, and where each text's tokens start."""
    words, starts = word_hashes(texts)
    return np.insert(words, starts[1:], END), starts[:-1] + np.arange(len(starts) - 1)


class Tally:
    """Counts of keys from many texts."""

    def __init__(self) -> None:
        self.keys, self.counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]

    def add(self, keys: np.ndarray) -> None:
        for values, into in zip(np.unique(keys, return_counts=True), (self.keys, self.counts), strict=True):
            into.append(values)

    def __len__(self) -> int:
        return sum(map(len, self.keys))

    def fold(self) -> None:
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        self.keys, self.counts = [keys], [np.bincount(place, np.concatenate(self.counts), len(keys)).astype(np.int64)]


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words and windows in texts to learn from and in others."""
    tallies = {(kind, learn): Tally() for kind in (WORD, WINDOW) for learn in (True, False)}

    def passed_on(least: int) -> Iterator[pa.RecordBatch]:
        for (kind, learn), tally in tallies.items():
            if len(tally) > least:
                tally.fold()
                if len(tally) > least // 2:
                    n, none = tally.counts[0], np.zeros(len(tally), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), kind, np.int32)), pa.array(tally.keys[0].view(np.int64)),
                         pa.array(n if learn else none), pa.array(none if learn else n)],
                        names=["kind", "key", "learned", "others"],
                    )
                    tallies[kind, learn] = Tally()

    for batch in batches:
        for part in slices(batch, "text"):
            for learn in (True, False):
                texts = pc.ascii_lower(part.filter(pc.equal(part.column("learn"), learn)).column("text"))
                if len(texts):
                    tallies[WORD, learn].add(tokens(texts)[0])
                    tallies[WINDOW, learn].add(windows(texts)[0])
            yield from passed_on(MOST_HELD)
    yield from passed_on(0)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function, by Stirling's series beyond 8."""
    shift, y = np.ones_like(x), x + 8
    for k in range(8):
        shift = shift * (x + k)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky-Trofimov gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


class Nodes:
    """The nodes of one depth: codes (context, then decision), counts and log probabilities.

    ``weighted`` mixes a node's own estimate with what its children make of
    the same bits; nodes of full depth have no children.
    """

    def __init__(self, codes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> None:
        self.codes, self.place = np.unique(codes, return_inverse=True)
        total = partial(np.bincount, self.place, minlength=len(self.codes))
        self.zeros, self.ones = total(zeros), total(ones)
        own = estimate(self.zeros, self.ones)
        self.weighted = own if below is None else np.logaddexp(own, total(below)) - np.log(2)
        self.own_share = np.exp(own - self.weighted - (0 if below is None else np.log(2)))

    def above(self) -> Nodes:
        """The nodes whose contexts are one byte shorter."""
        shorter = self.codes >> np.uint64(16) << np.uint64(8) | self.codes & np.uint64(0xFF)
        return Nodes(shorter, self.zeros, self.ones, self.weighted)

    def mix(self, known: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add this depth to the probability of a one; ``left`` is the weight of deeper nodes."""
        one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        return known + left * self.own_share * one, left * (1 - self.own_share)


def decisions(keys: np.ndarray, learned: np.ndarray, k: int) -> tuple[Nodes, np.ndarray]:
    """Nodes of full depth for bit ``k`` of the last byte, and that bit."""
    byte = keys & np.uint64(0xFF)
    bit = (byte >> np.uint64(7 - k) & np.uint64(1)).astype(bool)
    decision = np.uint64(1 << k) | byte >> np.uint64(8 - k)
    return Nodes(keys & ~np.uint64(0xFF) | decision, learned * ~bit, learned * bit), bit


def subtrees(batches: Iterator[pa.RecordBatch], least: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of many whole subtrees at a time, from batches sorted by key."""
    keys, learned = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[pa.RecordBatch] = []

    def held() -> tuple[np.ndarray, np.ndarray]:
        return (np.concatenate([keys, *(b.column("key").to_numpy().view(np.uint64) for b in waiting)]),
                np.concatenate([learned, *(b.column("learned").to_numpy() for b in waiting)]))

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= least:
            keys, learned = held()
            waiting = []
            end = np.searchsorted(keys, keys[-1] >> np.uint64(SUBTREES) << np.uint64(SUBTREES))
            if end:
                yield keys[:end], learned[:end]
                keys, learned = keys[end:], learned[end:]
    keys, learned = held()
    if len(keys):
        yield keys, learned


def subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What all contexts of two bytes add to the contexts of their last byte."""
    for keys, learned in subtrees(batches):
        for k in range(8):
            nodes, _ = decisions(keys, learned, k)
            for _ in range(DEPTH - 2):
                nodes = nodes.above()
            shorter = (nodes.codes >> np.uint64(16) << np.uint64(8) | nodes.codes & np.uint64(0xFF)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shorter), pa.array(nodes.zeros), pa.array(nodes.ones), pa.array(nodes.weighted)],
                names=["code", "zeros", "ones", "weighted"],
            )


def window_values(batches: Iterator[pa.RecordBatch], top: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Log10 probability of every window's last byte after the others."""
    for keys, learned in subtrees(batches):
        value = np.zeros(len(keys))
        for k in range(8):
            nodes, bit = decisions(keys, learned, k)
            depths = [nodes]
            for _ in range(DEPTH - 2):
                depths.append(depths[-1].above())
            code = (depths[-1].codes >> np.uint64(16) << np.uint64(8) | depths[-1].codes & np.uint64(0xFF)).astype(np.int64)
            known, left = depths[-1].mix(top[0][code], top[1][code])
            for deeper, shorter in zip(depths[-2::-1], depths[:0:-1], strict=True):
                known, left = deeper.mix(known[shorter.place], left[shorter.place])
            one = known[nodes.place]
            value += np.log10(np.where(bit, one, 1 - one))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(value)], names=["key", "value"])


def learned_windows(counts: DataFrame) -> DataFrame:
    """Value of every window (``key``) by the context trees over the counts ``learned``."""
    subtree = F.shiftright("key", SUBTREES)
    trees = stored(counts.where(F.col("kind") == WINDOW).select("key", "learned"), "windows").repartition(subtree).sortWithinPartitions("key")
    sums = trees.mapInArrow(subtree_sums, "code long, zeros double, ones double, weighted double").groupBy("code").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("weighted")
    ).toArrow()  # at most 256 contexts with 255 decisions
    code, zeros, ones, weighted = (sums.column(name).to_numpy() for name in ("code", "zeros", "ones", "weighted"))
    last = Nodes(code.astype(np.uint64), zeros, ones, weighted)
    root = last.above()
    known, left = root.mix(np.zeros(len(root.codes)), np.ones(len(root.codes)))
    top = (np.zeros(1 << 16), np.zeros(1 << 16))
    for table, mix in zip(top, last.mix(known[root.place], left[root.place]), strict=True):
        table[last.codes.astype(np.int64)] = mix
    return trees.mapInArrow(partial(window_values, top=top), "key long, value double")


class Lookup:
    """Values of a bounded number of keys, found for many keys at once."""

    AT_ONCE = 1 << 17

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(1, int(2 * len(keys)).bit_length()))
        slot = self.slots(keys)
        order = np.argsort(slot, kind="stable")
        self.keys, self.values = np.append(keys[order], np.uint64(0)), values[order]
        self.starts = np.searchsorted(slot[order], np.arange((1 << 64 - int(self.shift)) + 1)).astype(np.int32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key (0 if unknown), and the places of unknown keys."""
        found, unknown = np.zeros(len(keys)), [np.zeros(0, np.int64)]
        for k in range(0, len(keys), self.AT_ONCE):
            found[k : k + self.AT_ONCE], places = self.find_some(keys[k : k + self.AT_ONCE])
            unknown.append(places + k)
        return found, np.concatenate(unknown)

    def find_some(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, unknown = np.zeros(len(keys)), []
        slot, open_ = self.slots(keys), np.arange(len(keys))
        at, end = self.starts[slot], self.starts[slot + 1]
        while len(open_):
            over = at >= end
            unknown.append(open_[over])
            hit = (self.keys[at] == keys[open_]) & ~over
            found[open_[hit]] = self.values[at[hit]]
            more = ~(hit | over)
            open_, at, end = open_[more], at[more] + 1, end[more]
        return found, np.sort(np.concatenate([np.zeros(0, np.int64), *unknown]))


def score_batches(batches: Iterator[pa.RecordBatch], frequent: Broadcast, total: int) -> Iterator[pa.RecordBatch]:
    """Sums over the frequent words and windows of each text, and its other keys."""
    counts, values = (Lookup(*table) for table in frequent.value)
    for batch in batches:
        for part in slices(batch, "text"):
            texts = pc.ascii_lower(part.column("text"))
            columns = {name: part.column(name) for name in part.schema.names if name != "text"}

            keys, starts = tokens(texts)
            learned, unknown = counts.find(keys)
            value = np.log10((learned + 1) / total)
            value[unknown] = 0  # these are joined
            columns["n_tokens"] = pa.array(np.diff(np.append(starts, len(keys))))
            columns["n_known"] = pa.array(np.add.reduceat((learned > 0).astype(np.int64), starts))
            columns["base_score"] = pa.array(np.add.reduceat(value, starts))
            columns["other_words"] = lists(keys[unknown], np.searchsorted(unknown, np.append(starts, len(keys))))

            keys, starts = windows(texts)
            value, unknown = values.find(keys)
            columns["score"] = pa.array(np.add.reduceat(value, starts))
            columns["other_windows"] = lists(keys[unknown], np.searchsorted(unknown, np.append(starts, len(keys))))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def lists(keys: np.ndarray, places: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(keys.view(np.int64)))


def frequent_keys(needed: DataFrame, kind: int, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent keys of a kind, at most ``FREQUENT``, with their values."""
    keys = needed.where(F.col("kind") == kind).withColumn("size", F.floor(16 * F.log2("seen")))
    sizes, least, total = keys.groupBy("size").count().orderBy(F.desc("size")), None, 0
    for row in sizes.collect():  # sizes grow with the logarithm of a count
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["size"]
    table = keys.where(F.col("size") >= F.lit(least)).select("key", F.col(column).cast("double").alias("value")).toArrow()
    return table.column("key").to_numpy().view(np.uint64), table.column("value").to_numpy()


def score_texts(docs: DataFrame, learn: Column, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Log10 probability of every text under models of the rows where ``learn`` holds.

    ``docs`` needs ``text``; A-Z count as a-z.  Returns one row per row of
    ``docs``: the columns ``keep``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (by
    smoothed word counts) and ``score`` (by the context trees; divided by the
    text's bytes it is a code length).

    Null texts count as empty: a single end.  Repeated rows count each time.
    With nothing to learn from, every bit has probability one half.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    text = F.coalesce("text", F.lit("")).alias("text")
    counts = stored(
        docs.select(text, F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(count_batches, COUNTS)
        .groupBy("kind", "key").agg(F.sum("learned").alias("learned"), F.sum("others").alias("others")),
        "counts",
    )
    sums = {r["kind"]: r for r in counts.groupBy("kind").agg(
        F.sum("learned").alias("learned"), F.count_if(F.col("learned") > 0).alias("known")
    ).collect()}
    train_tokens = sums[WORD]["learned"] if sums else 0
    total = train_tokens + (sums[WORD]["known"] if sums else 0) + 1

    # Both kinds of keys with what a text needs of them: the words' counts and the windows' values.
    needed = counts.join(learned_windows(counts).withColumn("kind", F.lit(WINDOW)), ["kind", "key"], "left")
    needed = stored(needed.select("kind", "key", "learned", "value", (F.col("learned") + F.col("others")).alias("seen")), "values")
    tables = [frequent_keys(needed, WORD, "learned"), frequent_keys(needed, WINDOW, "value")]
    frequent = docs.sparkSession.sparkContext.broadcast(tables)

    numbered = docs.select(text, row, F.monotonically_increasing_id().alias("row_id"))
    schema = numbered.drop("text").limit(0).schema.simpleString()[len("struct<"):-1]
    scored = stored(numbered.mapInArrow(
        partial(score_batches, frequent=frequent, total=total),
        f"{schema}, n_tokens long, n_known long, base_score double, other_words array<long>, score double, other_windows array<long>",
    ), "scored")
    others = scored.select("row_id", F.lit(WORD).alias("kind"), F.explode("other_words").alias("key")).unionByName(
        scored.select("row_id", F.lit(WINDOW).alias("kind"), F.explode("other_windows").alias("key"))
    )
    is_word = F.col("kind") == WORD
    sums_of_others = others.join(needed, ["kind", "key"]).groupBy("row_id").agg(
        F.count_if(is_word & (F.col("learned") > 0)).alias("more_known"),
        F.sum(F.when(is_word, F.log10((F.col("learned") + 1) / total))).alias("more_base"), F.sum("value").alias("more_score"),
    )
    add = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return scored.join(sums_of_others, "row_id", "left").select(
        "row.*", "n_tokens", add("n_known", "more_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        add("base_score", "more_base"), add("score", "more_score"),
    )


ship_with_tasks(__name__)
