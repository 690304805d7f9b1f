"""Text quality classifier: logistic regression on hashed word n-grams.

Training follows the regularised leader (FTRL-proximal), one text at a time;
scoring is a sparse dot product per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mixed, slices, word_hashes
from tillroll.session import ship_with_tasks

BUCKETS = 1 << 18
TRAINING_ROWS = 8000  # labelled texts that the model is fitted on, at most
UPDATES = 16_000  # texts seen in training: few labels are passed over more often
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1

# Bucket of the bias and of every pair of equal neighbouring words.
BIAS, REPEAT = 0, 1


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and values of each text's words and word pairs, of length 1 overall.

    Runs of punctuation are words of their own.  Pairs of the same word share
    one bucket, so that repetition is seen whatever is repeated.
    """
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([^\pL\pN\s]+)", r" \1 ")
    words, starts = word_hashes(apart)
    single = 2 + words % np.uint64(BUCKETS - 2)
    pairs = 2 + mixed(words[:-1] * np.uint64(3) + words[1:]) % np.uint64(BUCKETS - 2)
    pairs[words[:-1] == words[1:]] = REPEAT
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        buckets, counts = np.unique(np.concatenate([single[a:b], pairs[a : max(a, b - 1)]]), return_counts=True)
        values = counts / max(1.0, np.sqrt((counts.astype(float) ** 2).sum()))
        yield np.concatenate([[BIAS], buckets.astype(np.int64)]), np.concatenate([[1.0], values])


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after about ``UPDATES`` single rows, by follow-the-regularised-leader."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(k: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[k]) * np.maximum(np.abs(z[k]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[k])) / ALPHA + L2)

    for _ in range(-(-UPDATES // max(1, len(rows)))):
        for k, x, label in rows:
            w = weights(k)
            g = (1 / (1 + np.exp(-(w @ x))) - label) * x
            z[k] += g - (np.sqrt(n[k] + g * g) - np.sqrt(n[k])) / ALPHA * w
            n[k] += g * g
    return weights(slice(None))


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit on all rows of one partition, whose number is bounded."""
    rows = []
    for batch in batches:
        for part in slices(batch, "text"):
            labels = part.column("label").to_pylist()
            rows += [(k.astype(np.int32), x.astype(np.float32), y) for (k, x), y in zip(features(part.column("text")), labels, strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array([fit(rows).astype("<f4").tobytes()], pa.binary())], names=["weights"])


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the model on labelled texts.

    ``labels`` has ``doc_id`` and ``label`` (1: good); rows with a null are
    left out.  At most ``most`` of them, drawn by a hash of doc_id, are used:
    they are all that one task holds.  Without labels all weights are zero.
    """
    drawn = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    ordered = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    fitted = ordered.mapInArrow(fit_batches, "weights binary").first()
    return np.frombuffer(fitted["weights"], "<f4") if fitted else np.zeros(BUCKETS, "<f4")


def score_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            scores = [1 / (1 + np.exp(-float(weights[k] @ x))) for k, x in features(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) from 0 to 1, higher for better.

    Null and empty texts get the score of a text without words.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return narrow.mapInArrow(partial(score_batches, weights=weights), "doc_id long, score double")


ship_with_tasks(__name__)
