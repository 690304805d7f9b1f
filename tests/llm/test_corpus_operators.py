"""Corpus operators on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    chat,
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
from tillroll.llm.hilbert import hilbert_keys
from tillroll.llm.words import listed

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def documents(spark, texts):
    rows = [(k, t, "en", f"s{k % 3}" if k % 7 else None, None, "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n=60):
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


ODD_TEXTS = [None, "", " \n ", "one two", "One  TWO", "é😀 ß x", "a " * 30_000]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD_TEXTS)
    for k in range(12):
        words = prose(k, 90).split()
        texts.append(" ".join(words))
        for changes in (1, 2, 4):
            copy = list(words)
            for c in range(changes):
                copy[random.Random(k * 10 + c).randrange(90)] = "changed"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k].component_id for k in range(len(texts))] == smallest
    assert near_duplicates.near_duplicates(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("deepest", [near_duplicates.DEPTH, near_duplicates.DEPTH + 1])
def test_large_nodes_branch_and_are_cut_without_losing_links(spark, monkeypatch, deepest):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 6)
    monkeypatch.setattr(near_duplicates, "MAX_DEPTH", deepest)
    words = prose(1, 400).split()
    copies = [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in range(0, 400, 16)]
    texts = [*copies, *(prose(k, 50) for k in range(2, 12))]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == {k: 0 if k < len(copies) else k for k in range(len(texts))}


def test_pairs_in_a_cut_node_are_found_without_a_common_member(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 6)
    monkeypatch.setattr(near_duplicates, "MAX_DEPTH", near_duplicates.DEPTH)
    monkeypatch.setattr(near_duplicates, "TREES", 1)  # no other tree makes up for a cut
    words, texts = prose(1, 400).split(), []
    for k in range(20):  # two texts of different pairs overlap by about 80 percent
        own = [*words[: 18 * k], *prose(100 + k, 18).split(), *words[18 * k + 18 :]]
        texts += [" ".join(own), " ".join([*own, "changed"])]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert got == {k: k - k % 2 for k in range(40)}


def test_rows_grow_in_proportion_to_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", 20)
    stored, rows = near_duplicates.stored, []

    def counted(df, purpose):
        held = stored(df, purpose)
        rows[-1] += held.count()
        return held

    monkeypatch.setattr(near_duplicates, "stored", counted)
    words = prose(1, 300).split()
    for copies in (100, 200, 400):
        rows.append(0)
        texts = [" ".join([*words[: k % 300], f"changed{k}", *words[k % 300 + 1 :]]) for k in range(copies)]
        got = near_duplicates.near_duplicates(documents(spark, texts))
        assert got.where("component_id = 0").count() == copies
    assert rows[1] < 2.5 * rows[0] and rows[2] < 2.5 * rows[1]


def test_hilbert_curve_visits_every_cell_once_in_steps_of_one():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.normal(size=6)]) for k in range(80)]
    rows += [(k, rows[0][1]) for k in range(80, 120)]  # many copies of one vector
    rows += [(200, None), (201, [0.0] * 6), (202, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (203, [float("nan")] * 6), (204, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    sound = rows[:120]
    for q in range(0, 120, 20):
        best = sorted((-round(float(np.dot(v, sound[q][1])), 9), k) for k, v in sound if k != q)
        assert got[q] == [k for _, k in best[:5]]
    assert len(got) == 6


def test_binomial_tail_and_statistics(spark):
    row = spark.range(1).select(
        quality_rules.binomial_at_most(F.lit(3).cast("long"), F.lit(90).cast("long"), 0.05).alias("small"),
        quality_rules.binomial_at_most(F.lit(40).cast("long"), F.lit(1000).cast("long"), 0.05).alias("large"),
    ).first()
    for value, k, n in ((row.small, 3, 90), (row.large, 40, 1000)):
        assert value == pytest.approx(sum(math.comb(n, j) * 0.05**j * 0.95 ** (n - j) for j in range(k + 1)), rel=1e-9)
    docs = documents(spark, ["a b c d e x a b c d e", "l one\nl one\n\nl #two", *ODD_TEXTS])
    stats = quality_rules.base_statistics(docs).orderBy("doc_id").collect()
    assert (stats[0].n_words, stats[0].n_repeat_words, stats[0].word_chars) == (11, 10, 11)
    assert (stats[1].n_dup_lines, stats[1].n_symbols) == (1, 1)
    assert stats[2].n_words == stats[3].n_words == 0


def test_cutoffs_reject_junk_and_keep_good_texts(spark):
    good, junk = [prose(k, 30) for k in range(300)], [prose(k, 30).replace(" ", "$$ ") for k in range(300, 330)]
    docs = documents(spark, good + junk)
    labels = docs.selectExpr("doc_id", "int(doc_id < 300) AS quality")
    kept = {r[0]: r[1] for r in quality_rules.judge_quality(docs, labels).select("row.doc_id", "kept").collect()}
    assert all(kept[k] == (k < 300) for k in kept)
    unlabelled = quality_rules.judge_quality(docs, labels.limit(0)).where("kept")
    assert unlabelled.count() == 330  # nothing is rejected without evidence


def test_mix_reaches_targets_and_never_repeats_too_often(spark):
    docs = documents(spark, [prose(k, 20 + k % 90) for k in range(400)] + ODD_TEXTS[:3])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 403 and all(r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        of = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in of) - of[0].target) <= 2 * mixing.BLOCK_WORDS
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    texts = mixing.mixed_texts(docs)
    assert texts.columns == docs.columns
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(r.taken for r in rows)


def test_apportionment_equals_seat_by_seat(spark):
    votes = [53_000, 24_000, 23_000, 900, 0]
    won = [0] * 5
    for _ in range(97):
        best = max(range(5), key=lambda k: (votes[k] / (2 * won[k] + 1), -k))
        won[best] += 1
    table = spark.createDataFrame([(k, v, 97) for k, v in enumerate(votes)], "p long, v long, seats long")
    assert [r.quota for r in mixing.apportion(table, "v", "seats", "p").orderBy("p").collect()] == won


def test_slot_plans_fill_sequences_without_gaps():
    rng = random.Random(5)
    for _ in range(100):
        size = rng.randint(1, 40)
        counts = {n: rng.randint(1, 20) for n in rng.sample(range(1, size + 1), rng.randint(1, size))}
        sequences = {}
        for length, a, b, each, first, offset in packing.plan_slots(counts, size):
            for k in range(b - a + 1):
                sequences.setdefault(first + k // each, []).append((offset + k % each * length, length))
        assert sum(map(len, sequences.values())) == sum(counts.values())
        for places in sequences.values():
            end = 0
            for start, length in sorted(places):
                assert start == end
                end += length
            assert end <= size


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packed_pieces_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    coder = Tokenizer.from_str(vocabulary)
    texts = [*ODD_TEXTS, "two\n\nbreaks a\nb  c \n d\te", "x <|endoftext|> y's", "a  <|endoftext|><|endoftext|>\n b", *(prose(k, 300) for k in range(5))]
    pieces, sequences = {}, {}
    for r in packing.pack_documents(documents(spark, texts).repartition(3), vocabulary, size=256).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for places in map(sorted, sequences.values()):
        ends = [0, *itertools.accumulate(length for _, length in places)]
        assert [offset for offset, _ in places] == ends[:-1] and ends[-1] <= 256
    for k, text in enumerate(texts):
        assert sum((pieces[k][s] for s in sorted(pieces[k])), []) == [*coder.encode(text or "", add_special_tokens=False).ids, 2]


def test_chat_examples_read_back(spark):
    # Made-up turns; some say the template's own control strings.
    turns = [
        (1, 0, "system", "<|turn|>"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\|end|> <|end|>"),
        (1, 3, "user", None), (1, 4, "assistant", "b"), (1, 5, "user", "last"), (2, 0, "user", "alone"), (3, 0, None, ""),
    ]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3 and examples.where("trained IS NOT NULL").count() == 2
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        of = [t for t in turns if t[0] == conv]
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in of)
        trained = "".join(text for _, _, role, text in of if role == "assistant")
        assert got[conv].n_turns == len(of)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_weak_secrets_need_their_complement(spark):
    # Made-up credentials.
    key = "aB3" * 13 + "x"
    docs = documents(spark, [f"é AKIA{'Q' * 16} {key}", f"{key} alone", 'password = "hunter2x" and token: abc', *ODD_TEXTS])
    got = {r[0]: r[1] for r in credentials.with_secrets(docs).select("row.doc_id", listed(F.col("spans"))).collect()}
    assert got[0] == "access:2:22,key:23:63" and got[1] == "" and got[2] == "assign:0:20"
    clean = {r.doc_id: r.text for r in credentials.without_secrets(docs).collect()}
    harmless = documents(spark, ["token: abcdef see https://docs.example.org/page"] * 2)
    assert {r.text for r in credentials.without_secrets(harmless).collect()} == {"[SECRET] see https://docs.example.org/page"}
    assert clean[0] == "é [SECRET] [SECRET]" and clean[1] == f"{key} alone" and clean[3] is None


def test_personal_data(spark):
    # Made-up contact data.
    docs = documents(spark, ["write to é.a.b@x.example.com or +1 (555) 010-0199", "10.0.0.255 and 10.0.0.256", *ODD_TEXTS])
    got = {r[0]: r[1] for r in personal_data.find_personal_data(docs).select("doc_id", listed(F.col("spans"))).collect()}
    assert got[0] == "email:10:28,phone:32:49" and got[1] == "ip:0:10" and got[2] == ""
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_quality_model_ranks_held_out_texts(spark):
    texts = [prose(k, 40) if k % 4 else prose(k, 40).replace(" ", "!! ") for k in range(400)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 > 0) AS label")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, quality_model.train_quality_model(docs, labels)).collect()}
    assert len(scores) == 407 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.3) == (k % 4 > 0) for k in range(300, 400))


def test_url_rules_and_model(spark):
    urls = ["https://A.b.ORG/x?y", "http://org", "http://my.shop.com/de/1", "no address", None]
    urls += [f"http://{'win-big-now' if k % 3 == 0 else 'press'}.site{k}.net/{k}" for k in range(90)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = pages.where("page_id BETWEEN 5 AND 64").selectExpr("url", "int(url LIKE '%win-big%') AS bad")
    rules = {"org/": "allow", "com/de/": "block", "shop.com/de/1": "allow"}
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, labelled).collect()}
    assert (got[0].host, got[0].path, got[0].rule) == ("a.b.org", "/x", "org/")
    assert got[1].rule is None and got[2].rule == "shop.com/de/1" and got[2].verdict == "allow"
    assert got[3].host == got[4].path == ""
    assert all((got[k].verdict == "block") == ("win-big" in urls[k]) for k in range(65, 95))
    assert url_filter.judge_urls(pages, {}, labelled.limit(0)).where("verdict = 'allow'").count() == 95


