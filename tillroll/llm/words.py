"""Words of a text, and word hashes computed batch by batch in Python tasks.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.session import ship_with_tasks

# The pattern of a word, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

# Texts are handled in slices of about this many bytes, so that a task's
# memory does not depend on how many rows a batch holds.
SLICE_BYTES = 4 << 20


def count_words(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind in the column ``spans``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``SLICE_BYTES`` of ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_BYTES
    starts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every bit depends on all."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words start.

    The second array has one entry more than there are texts.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(full)])
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = words.dictionary_encode()
    known = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(known.astype(object), categorize=False) if len(known) else np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy()][full], starts[ends]


ship_with_tasks(__name__)
