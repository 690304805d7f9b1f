"""Spelling variants against all edits of every word, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillroll.llm import spelling

LETTERS = [chr(c) for c in spelling.ALPHABET]


def expected_variants(texts):
    lower = lambda word: "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
    counts = Counter(lower(w) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near, forms = {}, {}
    for word in counts:
        cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b[j:] for a, b in cuts for c in LETTERS for j in (0, 1) if len(b) >= j}
        near[word] = [other for other in edits if other in counts and other != word]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    roots = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        roots[word] = root
    return {w: (forms[w], roots[w], n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("blocks", [spelling.MOST_BLOCKS, spelling.LONGEST_SHARD + 1])
def test_variants_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", blocks)  # filters that are far too small only cost time
    rng, texts = random.Random(4), [None, "", " \n ", "short ones", "x" * 70_000]
    for k in range(12):
        word = "".join(rng.choices("abcdéÿß", k=6 + k % 3))
        chain = [word, word + "a", word[:2] + "ç" + word[2:] + "a", word[1:], word.replace("a", "b", 1)]
        texts += [f"{w.upper() if w.isascii() else w}, " * n for w, n in zip(chain, (900, 150, 20, 7, 5), strict=True)]
    texts += ["aabbaabb " * 6, "aabaabb " * 40, "z" * 90 + " " + "z" * 91] * 5
    docs = spark.createDataFrame([(t, "clash", "clash") for t in texts], "text string, word string, n string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert got == expected_variants(texts)
    assert any(root not in (word, form) for word, (form, root, *_) in got.items())  # some chains are longer than one step


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.spelling_variants(docs).count() == spelling.spelling_variants(docs.limit(0)).count() == 0
