"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, row string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[: len(COLUMNS)]))


def tree(nodes):
    """Root of a list of digests, and the siblings on each one's way up."""
    ways, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k in range(0, len(nodes), 2):
            for j, other in ((k, k + 1), (k + 1, k)):
                if other < len(nodes) and j < len(nodes):
                    for n in under[j]:
                        ways[n].append(nodes[other])
        under = [sum(under[k : k + 2], []) for k in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], ways


def built(docs):
    rows = docs.select("*", manifest.row_digest(*COLUMNS).alias("leaf"))
    return manifest.build_manifest(rows, "lang", "doc_id").withColumn("siblings", manifest.proof_siblings(F.col("proof"))).withColumn(
        "folded", manifest.folded_root(F.col("row.leaf"), F.col("proof"))
    )


@pytest.mark.parametrize("levels", [1, 2, manifest.BLOCK_LEVELS])
def test_manifest_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 2**levels)
    langs = [None, "", "-", "en", "en", "en", "é", "z"]
    rows = [(k, None if k % 5 else "web", langs[k % 8], k if k % 3 else None, ["", "é😀", None, "long " * 2000][k % 4], "a", "b") for k in range(75)]
    random.Random(1).shuffle(rows)
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf(row) for row in groups[lang]]) for lang in order]
    root, above = tree([subroot for subroot, _ in trees])
    expected = {
        row[0]: (leaf(row), subroot, root, "".join(way + up))
        for lang, (subroot, ways), up in zip(order, trees, above, strict=True) for row, way in zip(groups[lang], ways, strict=True)
    }
    got = built(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.row.doc_id: (r.row.leaf, r.subroot, r.root, r.siblings) for r in got} == expected
    assert all(r.folded == root for r in got)


def test_odd_tables(spark):
    assert built(spark.createDataFrame([], DOCS)).count() == 0
    alone = (1, "web", "en", 3, "one", "a", "b")
    (only,) = built(spark.createDataFrame([alone], DOCS)).collect()
    assert only.root == only.subroot == only.row.leaf == only.folded and only.siblings == ""
    repeated = built(spark.createDataFrame([alone, alone, (None, *alone[1:])], DOCS)).collect()
    assert len(repeated) == 3 and {r.folded for r in repeated} == {repeated[0].root}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "web", "en", k, "text", "a", "b") for k in range(9)], DOCS)
    changed = manifest.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text").alias("changed")
    rows = docs.select("*", manifest.row_digest(*COLUMNS).alias("leaf"), changed)
    found = manifest.build_manifest(rows, "lang", "doc_id")
    assert found.where(manifest.folded_root(F.col("row.changed"), F.col("proof")) == F.col("root")).count() == 0
