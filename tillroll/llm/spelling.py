"""Group spelling variants: words that differ from a much more frequent one by a single letter.

Every word probes the words one edit away against Bloom filters, one per word
length, whose size is bounded.  Only edits that a filter knows are joined with
the vocabulary, which removes the filters' false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mixed, slices
from tillroll.session import ship_with_tasks, stored

# A word is a run of these letters; A-Z count as a-z.
LETTERS = r"A-Za-zÀ-ÿ"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
MOST_HELD = 500_000  # distinct words that a task counts before it passes them on

BITS_PER_WORD = 16
PROBES = 5  # bits set for a word, each in a 64-bit part of its own
PARTS = 8  # 64-bit parts of a filter's block
# All filters together never exceed this; with more words, more false positives reach the join.
MOST_BLOCKS = (64 << 20) // (8 * PARTS)
LONGEST_SHARD = 64  # longer words share a filter

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def count_words(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word of ``shortest`` or more letters, summed over a part of the texts."""
    word, counts = re.compile(f"(?<![{LETTERS}])[{LETTERS}]{{{shortest},}}"), Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for texts in batches:
        for part in slices(texts, "text"):
            joined = "\n".join(text for text in part.column("text").to_pylist() if text)
            counts.update(word.findall(joined.encode().lower().decode()))  # bytes lower only A-Z
            if len(counts) > MOST_HELD:
                yield batch()
                counts.clear()
    yield batch()


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in the list and their code points as a matrix."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, (1 << 18) // int(length))
        for k in range(0, len(at), step):
            some = at[k : k + step]
            letters = np.array([words[i] for i in some]).view(np.uint32).reshape(len(some), length)
            yield some, letters.astype(np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base of the words' polynomial hash."""
    factors = np.full(n, BASE, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def filter_bits(hashes: np.ndarray, length: int, shards: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """First part of each hash's block, and the bit of each probe."""
    first, blocks = shards[min(length, LONGEST_SHARD)]
    h = mixed(hashes)
    block = first + ((h >> np.uint64(32)) * blocks >> np.uint64(32))
    return (block * np.uint64(PARTS)).astype(np.int64), [np.uint64(1) << (h >> np.uint64(6 * k)) % np.uint64(64) for k in range(PROBES)]


def words_in_filters(batches: Iterator[pa.RecordBatch], shards: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Parts of the filters that words set bits in."""
    for batch in batches:
        for _, letters in by_length(batch.column("word").to_pylist()):
            length = letters.shape[1]
            block, bits = filter_bits((letters * powers(length)).sum(axis=1, dtype=np.uint64), length, shards)
            part = np.concatenate([block + k for k in range(PROBES)])
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.concatenate(bits).view(np.int64))], ["part", "bits"])


def known(hashes: np.ndarray, length: int, shards: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Places of the hashes that a filter holds."""
    at = np.arange(len(hashes))
    if length < 1 or not shards[min(length, LONGEST_SHARD)][1]:
        return at[:0]
    block, bits = filter_bits(hashes, length, shards)
    for k in range(PROBES):
        at = at[filters[block[at] + k] & bits[k][at] != 0]
    return at


def probed_edits(batches: Iterator[pa.RecordBatch], shards: np.ndarray, filters: Broadcast) -> Iterator[pa.RecordBatch]:
    """Edits of each word that the filters know.

    Words one letter apart in length meet by the longer one's deletions, words
    of equal length by putting smaller letters in place of larger ones, so each
    pair is found from one side.
    """
    for batch in batches:
        words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
        sources, edits = [], []
        for some, letters in by_length(words):
            length, power = letters.shape[1], powers(letters.shape[1])
            terms = letters * power
            whole = terms.sum(axis=1, dtype=np.uint64)
            # Deleting moves the letters behind one place up.  In a run of one letter only the first counts.
            up_to = np.cumsum(terms, axis=1, dtype=np.uint64)
            shorter = up_to - terms + (whole[:, None] - up_to) * INVERSE
            differs = np.ones(letters.shape, bool)
            differs[:, 1:] = letters[:, 1:] != letters[:, :-1]
            rows, places = np.nonzero(differs)
            for k in known(shorter[rows, places], length - 1, shards, filters.value):
                word, place = words[some[rows[k]]], places[k]
                sources.append(some[rows[k]])
                edits.append(word[:place] + word[place + 1 :])
            for letter in ALPHABET:
                rows, places = np.nonzero(letters > letter)
                hashes = whole[rows] - (letters[rows, places] - letter) * power[places]
                for k in known(hashes, length, shards, filters.value):
                    word, place = words[some[rows[k]]], places[k]
                    sources.append(some[rows[k]])
                    edits.append(f"{word[:place]}{chr(letter)}{word[place + 1 :]}")
        sources = np.array(sources, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(edits, pa.string()), batch.column("word").take(pa.array(sources)), pa.array(counts[sources])], ["edit", "word", "n"]
        )


def filter_shards(vocabulary: DataFrame) -> np.ndarray:
    """First block and number of blocks of each length's filter."""
    length = F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("length")
    words = np.zeros(LONGEST_SHARD + 1)
    for row in vocabulary.groupBy(length).count().collect():
        words[row["length"]] = row["count"]
    blocks = np.ceil(words * BITS_PER_WORD / (64 * PARTS))
    blocks = np.ceil(blocks * min(1, (MOST_BLOCKS - LONGEST_SHARD) / max(1, blocks.sum())))
    return np.stack([np.cumsum(blocks) - blocks, blocks], axis=1).astype(np.uint64)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced letter apart, from both sides.

    ``vocabulary`` has distinct words (``word``) of known letters and their
    counts ``n``.  Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    shards = filter_shards(vocabulary)
    filters = np.zeros(int(shards[:, 1].sum()) * PARTS, np.uint64)
    parts = vocabulary.select("word").mapInArrow(partial(words_in_filters, shards=shards), "part long, bits long")
    parts = parts.groupBy("part").agg(F.bit_or("bits").alias("bits")).toArrow()  # never more than the filters' bound
    filters[parts.column("part").to_numpy()] = parts.column("bits").to_numpy().view(np.uint64)

    sent = vocabulary.sparkSession.sparkContext.broadcast(filters)
    edits = vocabulary.select("word", "n").mapInArrow(partial(probed_edits, shards=shards, filters=sent), "edit string, word string, n long")
    near = vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("near_n"))
    pairs = stored(edits.join(near, "edit").select("word", "n", F.col("edit").alias("near"), "near_n"), "near-words")
    return pairs.unionByName(pairs.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")
    ))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one, ``root``.

    A form is more frequent than its word, so the chains end.  Every pass
    doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left"), "roots")
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Words of all texts, each with the common word that it probably misspells.

    ``docs`` needs ``text``.  Words have ``shortest`` letters or more and occur
    ``least`` times or more (``n``).  A word's ``form`` is the most frequent word
    one edit away (ties: the smallest), if that is ``ratio`` times as frequent;
    ``form_n`` is its count.  ``n_near`` counts all words one edit away, and
    ``root`` is the end of the chain of forms, or the word itself.

    Null, empty and repeated texts need no care: a repeated text counts again.
    Texts without such words, or an empty table, add no rows.
    """
    counts = docs.select("text").mapInArrow(partial(count_words, shortest=shortest), "word string, n long")
    vocabulary = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = stored(near.select(
        "word", "n_near", F.when(-F.col("best.rank") >= ratio * F.col("n"), F.struct("best.near", (-F.col("best.rank")).alias("n"))).alias("form")
    ), "variants")
    roots = last_forms(near.where("form IS NOT NULL").select("word", F.col("form.near").alias("form")))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", F.col("form.near").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form.n").alias("form_n"),
    )


ship_with_tasks(__name__)
