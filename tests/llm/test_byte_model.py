"""Context-tree weighting against the recursive definition, on texts made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from tillroll.llm import byte_model

DOCS = "doc_id long, text string, learn boolean, kind string, key string, value string"


def plain_scores(texts, learned):
    """Log10 probability of each text, and of its words by smoothed counts."""
    depth, edge = byte_model.DEPTH, bytes([byte_model.EDGE])
    coded = [(text or "").encode().lower() + edge for text in texts]
    counts = Counter()
    for text, learn in zip(coded, learned, strict=True):
        padded = edge * depth + text
        for k in range(len(text) if learn else 0):
            for d in range(depth + 1):
                context = padded[k + depth - d : k + depth]
                for b in range(8):
                    counts[context, padded[k + depth] >> 8 - b | 1 << b, padded[k + depth] >> 7 - b & 1] += 1
    contexts = {context for context, _, _ in counts}

    def own(context, node):
        a, b = counts[context, node, 0], counts[context, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def weighted(context, node):
        if len(context) == depth:
            return own(context, node)
        below = sum(weighted(c, node) for c in contexts if len(c) == len(context) + 1 and c[1:] == context)
        return math.log(math.exp(own(context, node)) / 2 + math.exp(below) / 2)

    def one(context, node, whole):
        estimate = (counts[context, node, 1] + 0.5) / (counts[context, node, 0] + counts[context, node, 1] + 1)
        if len(context) == depth:
            return estimate
        share = math.exp(own(context, node) - weighted(context, node)) / 2
        return share * estimate + (1 - share) * one(whole[-len(context) - 1 :], node, whole)

    words = [[*text[:-1].split(), None] for text in coded]
    seen = Counter(w for of, learn in zip(words, learned, strict=True) if learn for w in of)
    total = sum(seen.values()) + len(seen) + 1
    for text, of in zip(coded, words, strict=True):
        padded, score = edge * depth + text, 0.0
        for k in range(len(text)):
            for b in range(8):
                p = one(b"", padded[k + depth] >> 8 - b | 1 << b, padded[k : k + depth])
                score += math.log10(p if padded[k + depth] >> 7 - b & 1 else 1 - p)
        yield len(of), sum(seen[w] > 0 for w in of), sum(seen.values()), sum(math.log10((seen[w] + 1) / total) for w in of), score


@pytest.mark.parametrize("frequent", [byte_model.FREQUENT, 10])
def test_scores_equal_the_recursive_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(byte_model, "FREQUENT", frequent)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["ab", "Abc", "cab", "é", "b\n"], k=rng.randint(1, 9))) for _ in range(14)]
    texts += [None, "", " ", "unheard of", "ab", "ab"]
    learned = [k % 3 > 0 for k in range(len(texts))]
    rows = [(k, t, learn, "clash", "clash", "clash") for k, (t, learn) in enumerate(zip(texts, learned, strict=True))]
    got = byte_model.score_texts(spark.createDataFrame(rows, DOCS), F.col("learn"), keep=("doc_id", "kind", "key")).orderBy("doc_id").collect()
    for row, expected in zip(got, plain_scores(texts, learned), strict=True):
        assert row.kind == row.key == "clash"
        assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == pytest.approx(expected, rel=1e-9)


def test_long_texts_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "word " * 60_000, True, "", "", ""), (2, "word " * 10, None, "", "", "")], DOCS)
    long, short = byte_model.score_texts(docs, F.col("learn")).orderBy("doc_id").collect()
    assert long.n_tokens == 60_001 and -long.score / 300_001 < 0.01 and short.n_known == 11
    untrained = byte_model.score_texts(docs, F.lit(False)).orderBy("doc_id").collect()
    assert untrained[1].score == pytest.approx(-51 * 8 * math.log10(2)) and untrained[1].train_tokens == 0
    assert byte_model.score_texts(docs.limit(0), F.col("learn")).count() == 0
