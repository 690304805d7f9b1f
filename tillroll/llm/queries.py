"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document, page, conversation or match, with digests in place of long
outputs so that results are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_model,
    credentials,
    mixing,
    near_duplicates,
    nearest_vectors,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    url_filter,
)
from tillroll.llm.words import count_kind, listed
from tillroll.sources.raw import read_raw

# Editorial rules for web addresses.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}

# Words in host names that mark an address as bad when addresses are labelled for training.
BAD_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of all documents is never trained on."""
    docs, labels = read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_quality(docs, quality_model.train_quality_model(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = read_raw(spark, data_dir, "pages")
    bad = F.arrays_overlap(F.split(url_filter.host_of(F.col("url")), "[.-]"), F.array(*map(F.lit, BAD_HOST_WORDS)))
    return url_filter.judge_urls(pages, URL_RULES, pages.select("url", bad.cast("int").alias("bad")))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, and spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_raw(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["place"] < len(personal_data.BASE))
    counts = [count_kind("spans", kind).alias(f"n_{kind}") for kind in personal_data.BASE]
    return found.select(
        "doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors.nearest_vectors(read_raw(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vocabulary(spark: SparkSession, folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return mixing.mix_sources(read_raw(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "cut"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicates.near_duplicates(read_raw(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 1024 tokens."""
    packed = packing.pack_documents(read_raw(spark, data_dir, "documents"), vocabulary(spark))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    judged = quality_rules.judge_quality(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "labels"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts, and spans as ``kind:start:end``."""
    found = credentials.with_secrets(read_raw(spark, data_dir, "documents"), keep=["doc_id"])
    strong = F.filter("spans", lambda s: s["place"] < len(credentials.STRONG))
    counts = [count_kind("spans", kind).alias(f"n_{kind}") for kind in credentials.STRONG]
    return found.select(
        "row.doc_id", *counts,
        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def probable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of all documents is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_raw(spark, data_dir, "documents").withColumn("held_out", held_out)
    return byte_model.score_texts(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))
