"""Corpus operators against short plain versions, on rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import exp, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import credentials, mixing, nearest_vectors, near_duplicates, personal_data, quality_model, quality_rules, url_filter
from tillroll.llm.words import listed

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web", None, "extra") for k, t in enumerate(texts)], DOCS)


def shuffled(pieces, seed, n):
    rng = random.Random(seed)
    return "".join(rng.choices(pieces, k=n))


def kept_matches(text, patterns):
    """``kind:start:end`` of the matches that pass their kind's test, in order."""
    found = [
        (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
        for place, (kind, (pattern, passes)) in enumerate(patterns.items()) for m in re.finditer(pattern, text) if passes(m)
    ]
    return [span for _, _, span in sorted(found)]


def passes_luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def digits_of(match):
    return re.sub("[^0-9]", "", match[0])


CONTACTS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits_of(m)) <= 19 and passes_luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits_of(m)) <= 15),
}


def test_fixed_contact_patterns_equal_plain_matching():
    # Made-up fragments of addresses and numbers.
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "256", "0", "10.0.0.1", "(555) ", "4111 1111 1111 1111", "é", "\n", "x@y.example"]
    for seed in range(3000):
        text = shuffled(pieces, seed, 14)
        got = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(personal_data.base_spans(text))]
        assert got == kept_matches(text, CONTACTS), text


SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def test_fixed_secret_patterns_equal_plain_matching(spark):
    # Made-up fragments of credentials.
    pieces = ["token", "Secret", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "AKIA", "Q7" * 8, "0a" * 6, "f", "é😀", "\n", "K", "/"]
    texts = [shuffled(pieces, seed, 16) for seed in range(1500)]
    found = credentials.with_secrets(documents(spark, texts), keep=["doc_id"])
    strong = F.filter("spans", lambda s: s["place"] < len(credentials.STRONG))
    for doc_id, spans in found.select("row.doc_id", listed(strong)).collect():
        assert spans == ",".join(kept_matches(texts[doc_id], SECRETS)), texts[doc_id]


def test_names_are_found_with_and_without_a_title(spark):
    # Made-up people.
    texts = ["Anna Schmidt met Peter Lopez", "we saw Dr. Quill and Jean-Pierre Dupont", "the Apache License", "Anna", None, "Anna-" * 30_000]
    found = personal_data.find_personal_data(documents(spark, texts * 2)).select("doc_id", listed(F.col("spans"))).collect()
    got = dict(map(tuple, found))
    assert got[0] == "name:0:12,name:17:28" and got[1] == "name:7:16,name:21:39"
    assert got[2] == got[3] == got[4] == got[5] == ""
    assert all(got[k] == got[k + len(texts)] for k in range(len(texts)))  # repeated texts get equal spans


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
    )


def test_quality_statistics_equal_plain_counts(spark):
    texts = [shuffled(["a ", "b ", "c ", "é😀 ", "a\n", "\n", "#", "$ ", "\t", " "], seed, 4 + seed % 60) for seed in range(400)]
    docs = documents(spark, [*texts, None, ""])
    judged = quality_rules.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    rows = judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept").collect()
    assert len(rows) == 402
    for doc_id, *counts, kept in rows:
        expected = plain_statistics(texts[doc_id] if doc_id < 400 else "")
        assert tuple(counts) == expected, texts[doc_id]
        assert kept == (expected[0] >= 10 and 100 * expected[4] <= 20 * expected[0])  # no labels, so no cutoff applies


def test_training_equals_one_weight_at_a_time(monkeypatch):
    monkeypatch.setattr(quality_model, "UPDATES", 60)
    rng = np.random.default_rng(1)
    rows = [(np.sort(rng.choice(12, 4, replace=False)), rng.random(4), k % 2) for k in range(20)]
    z, n = Counter(), Counter()

    def weight(i):
        if abs(z[i]) <= quality_model.L1:
            return 0.0
        pulled = z[i] - quality_model.L1 * (1 if z[i] > 0 else -1)
        return -pulled / ((quality_model.BETA + sqrt(n[i])) / quality_model.ALPHA + quality_model.L2)

    for features, values, label in rows * 3:
        now = {i: weight(i) for i in features}
        error = 1 / (1 + exp(-sum(now[i] * v for i, v in zip(features, values)))) - label
        for i, v in zip(features, values):
            step = error * v
            z[i] += step - (sqrt(n[i] + step**2) - sqrt(n[i])) / quality_model.ALPHA * now[i]
            n[i] += step**2
    assert quality_model.fit(rows)[:12] == pytest.approx([weight(i) for i in range(12)])


def test_longest_fitting_rule_judges_an_address(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "a.org/x/1": "allow", "net/y": "block"}
    rng = random.Random(4)
    urls = [
        f"http://{rng.choice(['', 'b.', 'A.', 'ba.'])}{rng.choice(['a.org', 'ORG', 'net', 'xnet'])}{rng.choice(['', '/', '?', '#'])}"
        f"{rng.choice(['', 'x', 'x/', 'x/1', 'x/12?q', 'y', 'yz'])}" for _ in range(300)
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for page in url_filter.judge_urls(pages, rules, pages.selectExpr("url", "0 AS bad")).collect():
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", urls[page.page_id]).groups()
        fits = [
            rule for rule in rules
            if f".{host.lower()}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])
        ]
        rule = max(fits, key=len, default=None)
        assert (page.host, page.path, page.rule, page.verdict) == (host.lower(), path, rule, rules.get(rule, "allow")), urls[page.page_id]


def test_suffix_rates_count_addresses_beyond_the_drawn_ones(spark):
    rows = [(f"http://site{k}.{'rare' if k < 30 else 'com'}/{k}", int(k < 30 or k % 2)) for k in range(200)]
    trees, suffixes = url_filter.train_url_model(spark.createDataFrame(rows, "url string, bad int"), most=40)
    overall = sum(bad for _, bad in rows) / 200
    expected = {"rare": (30 + 20 * overall) / 50, "com": (85 + 20 * overall) / 190}
    assert {r.suffix: r.suffix_rate for r in suffixes.collect()} == pytest.approx(expected)


def clustered(n, seed=6):
    """Vectors around a few centres, of unequal lengths; a third of them share one centre."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 12))
    at = np.where(rng.random(n) < 1 / 3, 0, rng.integers(0, 30, n))
    return (centres[at] + rng.normal(size=(n, 12)) * 0.4) * rng.uniform(0.7, 1.4, size=(n, 1))


def test_small_blocks_find_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK", 32)
    vectors = clustered(3000)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=10).collect()
    scores = vectors[::10] @ vectors.T
    scores[np.arange(300), np.arange(0, 3000, 10)] = -np.inf
    best = {(10 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:10]}
    assert len(found) == len(best) == 3000
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, label int")
    pages = spark.createDataFrame([], "page_id long, url string, bad int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [
        quality_model.score_quality(docs, quality_model.train_quality_model(docs, labels)),
        mixing.mix_sources(docs),
        near_duplicates.near_duplicates(docs),
        url_filter.judge_urls(pages, {"org/": "allow"}, pages),
        quality_rules.judge_quality(docs, labels),
        personal_data.find_personal_data(docs),
        credentials.with_secrets(docs),
        nearest_vectors.nearest_vectors(vectors, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_are_judged_alike(spark):
    docs = documents(spark, ["token = abcdef1 for a@b.example", "plain words"])
    docs = docs.union(docs)
    scores = quality_model.score_quality(docs, np.ones(quality_model.BUCKETS)).groupBy("doc_id").agg(F.count("*"), F.count_distinct("score"))
    contacts = personal_data.find_personal_data(docs).groupBy("doc_id").agg(F.count("*"), F.count_distinct("spans"))
    secrets = credentials.with_secrets(docs).groupBy("row.doc_id").agg(F.count("*"), F.count_distinct("spans"))
    for result in (scores, contacts, secrets):
        assert sorted(map(tuple, result.collect())) == [(0, 2, 1), (1, 2, 1)]
