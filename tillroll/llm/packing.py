"""Pack tokenized documents into fixed-length sequences by best fit.

Only a histogram of piece lengths is planned, never the pieces themselves:
best-fit decreasing runs over counts and yields a short list of slot ranges.
Every piece then takes the slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import slices
from tillroll.session import ship_with_tasks, stored

PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, place long"


class ByteTokenizer:
    """Token ids of byte-level BPE, with the words seen so far kept.

    ``vocabulary`` is a ``tokenizers`` JSON file's content, whose token ids
    follow the order of the merges.  The file's added tokens, such as an end
    mark, get their own ids wherever a text holds them, and the text on either
    side is coded apart.  A single space between two words always starts a
    token, so words are coded on their own; texts with added tokens or with
    other white space around a space are coded whole.
    """

    SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
    MOST_KEPT = 500_000

    def __init__(self, vocabulary: str) -> None:
        import tiktoken

        parsed = json.loads(vocabulary)
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        if any(t.get(flag) for t in parsed["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        # The longest of those that start at one place counts; without any, nothing matches.
        longest = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, longest)) or '(?!)'})")
        # The byte-level alphabet writes printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        alphabet = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {
            bytes(alphabet[c] for c in token): rank
            for token, rank in parsed["model"]["vocab"].items() if token not in self.added
        }
        self.coder = tiktoken.Encoding("bytes", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})
        (self.line_break,) = self.coder.encode_ordinary("\n")
        self.known: dict[str, bytes | None] = {}  # None: white space at an end

    def whole(self, text: str) -> bytes:
        ids: list[int] = []
        for k, part in enumerate(self.marks.split(text)):
            ids += [self.added[part]] if k % 2 else self.coder.encode_ordinary(part)
        return np.array(ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Code new words in one go; a line break between two is a token of its own."""
        apart = {w for w in words if not w or w[0].isspace() or w[-1].isspace()}
        self.known.update(dict.fromkeys(apart))
        # Words around a lone line break are coded on either side of it.
        breaks = {w: w.count("\n") for w in words.difference(apart)}
        several = [w for w, n in breaks.items() if len(w.split()) == n + 1]
        for word in words.difference(several, apart):
            self.known[word] = self.whole(" " + word)
        if several:
            ids = np.array(self.coder.encode_ordinary(" " + "\n ".join(several) + "\n"), "<u4")
            held, ends = ids.tobytes(), np.flatnonzero(ids == self.line_break) * 4
            ends = ends[np.cumsum([breaks[w] + 1 for w in several]) - 1].tolist()
            for word, a, b in zip(several, [0, *(end + 4 for end in ends)], ends, strict=False):
                self.known[word] = held[a:b]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """32-bit little-endian ids of each text."""
        if len(self.known) > self.MOST_KEPT:
            self.known.clear()
        words = [text.split(" ") for text in texts]
        if new := set(chain.from_iterable(w[1:] for w in words)).difference(self.known):
            self.learn(new)
        for text, (first, *others) in zip(texts, words, strict=True):
            coded = [self.known[w] for w in others]
            if None in coded or first[-1:].isspace() or any(mark in text for mark in self.added):
                yield self.whole(text)
            else:
                yield self.whole(first) + b"".join(coded)


def token_pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and cut those longer than ``size``, the shorter piece first.

    ``place`` counts the task's earlier pieces of the same length.
    """
    coder, end = ByteTokenizer(vocabulary), np.array([end_id], "<u4").tobytes()
    task, met = TaskContext.get().partitionId(), [0] * (size + 1)
    for batch in batches:
        for part in slices(batch, "text"):
            docs, pieces, starts, lengths, held, places = [], [], [], [], [], []
            texts = [text or "" for text in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), coder.ids(texts), strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    docs.append(doc_id)
                    pieces.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    held.append(ids[4 * a : 4 * b])
                    places.append(met[b - a])
                    met[b - a] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int32()), pa.array(held, pa.binary()), pa.array([task] * len(docs), pa.int32()), pa.array(places, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids", "task", "place"],
            )


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of piece lengths.

    Returns slot ranges (length, first rank, last rank, pieces per sequence,
    first sequence, offset): the pieces of a length with these ranks fill the
    sequences from the first on, so many in each, one after another from the
    offset.  The number of ranges depends on ``size``, not on the counts.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, sequences)
    rooms: list[int] = []
    opened = 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in free:
                free[room] = []
                heapq.heappush(rooms, room)
            free[room].append((first, n))

    def fill(length: int, rank: int, left: int, room: int, first: int, n: int) -> int:
        """Place up to ``left`` pieces into a run of ``n`` sequences; returns how many."""
        each = min(room // length, left)
        whole = min(n, left // each)
        plan.append((length, rank, rank + whole * each - 1, each, first, size - room))
        put(room - each * length, first, whole)
        rest = left - whole * each if whole < n else 0
        if rest:
            plan.append((length, rank + whole * each, rank + left - 1, rest, first + whole, size - room))
            put(room - rest * length, first + whole, 1)
        put(room, first + whole + bool(rest), n - whole - bool(rest))
        return whole * each + rest

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for room in sorted(r for r in rooms if r >= length):
            runs = free.pop(room, [])
            rooms.remove(room)
            for k, (first, n) in enumerate(runs):
                if not left:
                    for run in runs[k:]:
                        put(room, *run)
                    break
                done = fill(length, rank, left, room, first, n)
                rank, left = rank + done, left - done
            if not left:
                break
        if left:
            n = -(-left // (size // length))
            fill(length, rank, left, size, opened, n)
            opened += n
    return plan


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Pack whole documents into as few sequences of ``size`` tokens as best fit finds.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the content of a
    ``tokenizers`` JSON file.  Every document ends with ``end_id``.  Returns one
    row per piece: ``doc_id``, ``piece``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (32-bit little-endian token ids),
    ``sequence_id`` and ``offset``.

    Null and empty texts hold only the end token.  Rows that repeat a document
    are packed once per row.
    """
    step = partial(token_pieces, vocabulary=vocabulary, end_id=end_id, size=size)
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(step, PIECES), "pieces")
    # Pieces are ranked where they were cut: those of earlier tasks come first.
    tasks = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_slots(counts, size) or [(0,) * 6],
        "of int, first_rank long, last_rank long, each long, first_sequence long, first_offset long",
    )
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = stored(tasks.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")), "piece-ranks")
    ranked = pieces.join(tasks, ["length", "task"]).withColumn("rank", F.col("place") + F.col("before"))
    # The plan has a bounded number of ranges, so every task can hold it.
    slot = (F.col("length") == F.col("of")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), slot).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids",
        (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("each") * F.col("length")).alias("offset"),
    )


ship_with_tasks(__name__)
