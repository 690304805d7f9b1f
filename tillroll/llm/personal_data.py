"""Find personal data by aggregating weak labelers.

Fixed patterns for e-mail addresses, network addresses, card and phone numbers
always count.  Looser candidates (numbers and names in many national forms) are
put to several labelers that vote yes, no or not at all.  Expectation
maximisation over all votes estimates how reliable each labeler is, and a span
classifier trained on the resulting probabilities decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import slices
from tillroll.session import ship_with_tasks, stored

# Kinds that fixed patterns find, in the order in which they are listed.
BASE = ("email", "ip", "card", "phone")

# An address or number starts at the beginning of its run of characters, so
# each run is read once, with the rest of the pattern as an optional part.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Given names that are common in the languages of the corpus.
GIVEN_NAMES = (
    "Anna Maria Peter Paul Thomas Michael John James Robert Mary Linda David Susan Karen Hans Klaus Ursula Petra Jean "
    "Pierre Marie Claire Jacques Sophie Carlos José Juan Carmen Ana Luis Elena Pedro Lucia"
).split()
GIVEN = "|".join(GIVEN_NAMES)
TITLE = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señor|Señora|Monsieur|Madame"
SURNAME = r"[A-ZÀ-ÖØ-Þ][\w'’-]+"

# Looser candidates of the other kinds.  A name starts with a title or with up
# to four given names.
LOOSE = {
    "number": re.compile(
        r"(?<![0-9A-Za-z.+-])(?:\(?[0-9]{3,5}\)?[ /.-][0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|"
        r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}|[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2})(?![0-9A-Za-z-])"
    ),
    "name": re.compile(rf"\b(?:(?:{TITLE})\.? {SURNAME}(?: {SURNAME})?|(?:{GIVEN})(?:[ -](?:{GIVEN})){{0,3}} {SURNAME})"),
}
KINDS = (*BASE, *LOOSE)

# Texts without any of these hold no span of any kind.
ANYTHING = rf"@|[0-9][0-9 ()./-]{{5}}|[A-Z]{{2}}[0-9]{{2}}|({TITLE})\.? |({GIVEN})[ -]"

CONTEXT = re.compile(
    r"(?i)\b(?:phone|tel|call|mobile|fax|contact|e-?mail|mail|write|ssn|social|iban|account|born|birth|card|visa|name|patient|"
    r"telefon|konto|geboren|adresse|téléphone|compte|né|née|nacido|cuenta|teléfono)\b[^\n]{0,25}$"
)
TECHNICAL = re.compile(r"(?i)(?:\b(?:version|build|isbn|order|item|page|no|nr|fig|table|id|sku|rfc)\b[.:# ]*|[/=#_$€£])$")

TITLED = re.compile(rf"(?:{TITLE})\b")

ABSTAIN, NO, YES = 0, 1, 2
LABELERS = 4
SHAPES = 3  # yes-or-no features of a span itself

SPAN = "struct<start: int, place: int, kind: string, end: int>"
FOUND = f"row_id long, spans array<{SPAN}>, codes array<int>"


def luhn(digits: str) -> bool:
    """Check digit test of card numbers."""
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def base_spans(text: str) -> Iterator[tuple[int, int, str, int]]:
    """Spans of the fixed patterns: start, place of the kind, kind and end."""
    if "@" in text:
        for m in EMAIL.finditer(text):
            if m[1]:
                yield m.start(), 0, "email", m.end()
    for m in IP.finditer(text):
        if m[1] and all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield m.start(), 1, "ip", m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.start(), 2, "card", m.end()
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.start(), 3, "phone", m.end()


def span_code(text: str, start: int, place: int, kind: str, end: int) -> int:
    """What is known of a span, packed into one number: votes, shape and kind.

    The labelers are a pattern (a fixed one, or a title before a name), a
    gazetteer of given names, the words before the span and its technical
    surroundings.  Names in running text need no announcement, so the third
    does not vote against them.
    """
    before, span = text[max(0, start - 40) : start], text[start:end]
    words = re.findall(r"\w+", span)
    each = (
        YES if place < len(BASE) or TITLED.match(span) else ABSTAIN,
        YES if any(word in GIVEN_NAMES for word in [*re.findall(r"\w+", before[-20:]), *words]) else ABSTAIN,
        YES if CONTEXT.search(before) else ABSTAIN if kind == "name" else NO,
        NO if TECHNICAL.search(before) or text[end : end + 1] in ("/", "_", "=", "%") else YES,
    )
    shape = (len(words) > 2, len(span) > 12, any(map(str.isalpha, span)) and any(map(str.isdigit, span)))
    votes = sum(v * 3**k for k, v in enumerate(each))
    return votes + 3**LABELERS * (sum(yes << k for k, yes in enumerate(shape)) + (place << SHAPES))


def spans_of(text: str) -> tuple[list[tuple[int, int, str, int]], list[int]]:
    """Candidate spans of a text in order, and what is known of each as a code."""
    spans = sorted(base_spans(text))
    taken = sorted((s, e) for s, _, _, e in spans)
    for place, (kind, pattern) in enumerate(LOOSE.items(), len(BASE)):
        k = 0
        for m in pattern.finditer(text):
            while k < len(taken) and taken[k][1] <= m.start():
                k += 1
            if k == len(taken) or taken[k][0] >= m.end():
                spans.append((m.start(), place, kind, m.end()))
    spans.sort()
    return spans, [span_code(text, *span) for span in spans]


def find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    for batch in batches:
        for part in slices(batch, "text"):
            texts = pc.fill_null(part.column("text"), "")
            maybe = pc.match_substring_regex(texts, ANYTHING).to_pylist()
            found = [spans_of(t.as_py()) if m else ([], []) for t, m in zip(texts, maybe, strict=True)]
            rows = [[dict(zip(("start", "place", "kind", "end"), s, strict=True)) for s in spans] for spans, _ in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("row_id"), pa.array(rows, kind), pa.array([c for _, c in found], pa.list_(pa.int32()))],
                names=["row_id", "spans", "codes"],
            )


def true_rates(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data.

    Expectation maximisation for labelers that err independently of each other;
    it starts from the majority of the votes cast.  Not voting says nothing.
    """
    yes, no = (patterns == YES).sum(axis=1), (patterns == NO).sum(axis=1)
    p = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        prior = (counts @ p + 1) / (counts.sum() + 2)
        score = np.full(len(p), np.log(prior) - np.log(1 - prior))
        for votes_of in patterns.T:
            voted = votes_of != ABSTAIN
            for vote in (NO, YES):
                cast = votes_of == vote
                true = (counts @ (p * cast) + 1) / (counts @ (p * voted) + 2)
                false = (counts @ ((1 - p) * cast) + 1) / (counts @ ((1 - p) * voted) + 2)
                score += cast * (np.log(true) - np.log(false))
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return p


def accepted_codes(counted: dict[int, int], rounds: int = 300) -> list[int]:
    """Codes that the final span classifier takes for personal data.

    A logistic regression on votes, shape and kind, fitted to the probabilities
    of the vote patterns.  A span needs the yes of a labeler that looks for
    personal data, not only harmless surroundings.  There are at most
    3**LABELERS * 2**SHAPES * len(KINDS) codes, whatever the size of the corpus.
    """
    if not counted:
        return []
    codes, counts = np.array(list(counted)), np.array(list(counted.values()), float)
    patterns = codes[:, None] // 3 ** np.arange(LABELERS) % 3
    shapes = codes[:, None] // 3**LABELERS >> np.arange(SHAPES) & 1
    kinds = codes // 3**LABELERS >> SHAPES
    goal = true_rates(patterns, counts)
    x = np.concatenate([
        np.ones((len(codes), 1)), patterns == YES, patterns == NO, shapes, kinds[:, None] == np.arange(len(KINDS)),
    ], axis=1).astype(float)
    weight, w = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (weight * (p - goal)) + 1e-4 * w
        curve = (x.T * (weight * p * (1 - p) + 1e-9)) @ x + 1e-4 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max())
    backed = (patterns[:, :-1] == YES).any(axis=1)
    return codes[(x @ w > 0) & backed].tolist()


def find_personal_data(docs: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """Spans of personal data in every row of ``docs`` (``row_id`` and ``text``).

    Returns ``row_id`` and ``spans``: structs ``start``, ``place`` (of the kind
    in ``KINDS``), ``kind`` and ``end`` in code points, sorted, ``end``
    exclusive.  Spans of the fixed patterns always stay; the others are those
    that the classifier accepts.  Null and empty texts have no spans, and equal
    rows get equal ones.  An empty table gives an empty result.
    """
    narrow = docs.select(F.col(row_id).cast("long").alias("row_id"), "text")
    found = stored(narrow.mapInArrow(find_batches, FOUND), "spans")
    # One count per code, of which there is a fixed number.
    counts = found.select(F.explode("codes").alias("code")).groupBy("code").count().collect()
    accepted = F.array(*[F.lit(c) for c in accepted_codes({r["code"]: r["count"] for r in counts})]).cast("array<int>")
    stays = lambda s, i: (s["place"] < len(BASE)) | F.array_contains(accepted, F.get("codes", i))
    return found.select(F.col("row_id").alias(row_id), F.filter("spans", stays).alias("spans"))


ship_with_tasks(__name__)
