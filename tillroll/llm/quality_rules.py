"""Rule-based quality filter with risk-controlled thresholds.

Fixed rules reject texts that are too short or repeat themselves.  On top, a
measure of junk marks per word gets one cutoff per stratum, chosen on labelled
documents: a cutoff is used only if an exact binomial bound shows that it
rejects at most a stated share of good documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import count_words
from tillroll.session import stored

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[#*$%&|<>!]"

# Marks per word, from the loosest cutoff to the strictest: they are tried in
# this order, so the grid is fixed before any label is seen.
CUTOFFS = (2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1)


def base_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts that the fixed rules use.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; null texts count as empty.  A word is counted as
    repeated if a five-word window that holds it occurs at least twice.
    """
    columns = docs.columns
    docs = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    docs = docs.withColumn("_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""))
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    window = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW_WORDS)])
    last = F.size("_hashes") - WINDOW_WORDS
    docs = docs.withColumn(
        "_windows", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<bigint>"))
    )
    # Most texts repeat no window; only the others are sorted.
    docs = docs.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    docs = docs.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda x, i: F.coalesce(F.get("_sorted", i + 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce((i > 0) & (F.get("_sorted", i - 1)["h"] == x["h"]), F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform("_starts", lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_starts", i + 1) - x, F.lit(WINDOW_WORDS)))),
        F.lit(0), lambda total, x: total + x,
    )
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_lines", lines)
    statistics = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    # Generated columns are computed once per row: a later filter on them
    # cannot be merged into the expressions above.
    return docs.select(*columns, F.inline(F.array(statistics)))


def marks_per_word(text: Column) -> Column:
    """Junk marks per word; 0 for a text without words."""
    return F.coalesce(F.try_divide(F.regexp_count(text, F.lit(MARKS)), count_words(text)), F.lit(0.0))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from 20 on."""
    x = n.cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for n trials of probability p.

    Terms 40 standard deviations below k are smaller than a double can tell.
    """
    first = F.greatest(F.lit(0), F.floor(k - 40 * F.sqrt(n * p * (1 - p)) - 50)).cast("long")
    logs = lambda j: (
        log_factorial(n) - log_factorial(j) - log_factorial(n - j) + j * F.log(F.lit(p)) + (n - j) * F.log(F.lit(1 - p))
    )
    terms = F.transform(F.sequence(first, k.cast("long")), lambda j: F.exp(logs(j)))
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)


def controlled_cutoffs(good: DataFrame, limit: float = 0.05, confidence: float = 0.95,
                       cutoffs: tuple[float, ...] = CUTOFFS) -> DataFrame:
    """Strictest cutoff per stratum that provably rejects few good documents.

    ``good`` has one row per labelled good document: ``stratum`` and
    ``measure``; documents with a measure of at least the cutoff would go.  A
    cutoff passes if so few of them go that a true rate above ``limit`` would
    show this with a probability of at most (1 - confidence) / strata.  Cutoffs
    are tried from the loosest on and the first that fails ends the search, so
    with the division by the number of strata all cutoffs hold together with
    the stated confidence.  Strata without a passing cutoff are left out.
    """
    going = F.array(*[F.sum((F.col("measure") >= c).cast("long")) for c in cutoffs])
    strata = good.groupBy("stratum").agg(F.count("*").alias("n"), going.alias("going"))
    strata = strata.withColumn("strata", F.count("*").over(Window.partitionBy()))
    tests = strata.select(
        "stratum", "n", "strata", F.posexplode("going").alias("place", "k")
    ).withColumn("cutoff", F.get(F.array(*map(F.lit, cutoffs)), F.col("place")))
    passes = binomial_at_most(F.col("k"), F.col("n"), limit) <= (1 - confidence) / F.col("strata")
    so_far = Window.partitionBy("stratum").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (
        tests.withColumn("passes", passes).withColumn("held", F.min("passes").over(so_far)).where("held")
        .groupBy("stratum").agg(F.min("cutoff").alias("cutoff"))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk: float) -> DataFrame:
    """Judge every document by the fixed rules and the controlled cutoffs.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``stratum``;
    ``labels`` needs ``doc_id`` and ``quality`` (1: good).  ``risk`` may give
    ``limit`` and ``confidence``.  Returns one row per row of ``docs``: ``row``
    (all its columns, whatever their names), the base statistics,
    ``base_failed`` and ``kept``.

    Texts with fewer than ten words, null ones included, fail, and so do texts
    with over a fifth of repeated words.  Null strata form a stratum of their
    own.  Without enough labels in a stratum no cutoff applies to it.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    measured = docs.select("doc_id", F.col(stratum).alias("stratum"), marks_per_word(F.col("text")).alias("measure"))
    cutoffs = stored(controlled_cutoffs(measured.join(good, "doc_id"), **risk), "cutoffs")
    judged = base_statistics(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"), F.col(stratum).alias("_stratum"))
    )
    judged = judged.withColumn("_measure", marks_per_word(F.col("text"))).drop("text")
    judged = judged.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("stratum")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    junk = F.coalesce(F.col("_measure") >= F.col("cutoff"), F.lit(False))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~junk).drop(
        "_stratum", "_measure", "stratum", "cutoff"
    )
