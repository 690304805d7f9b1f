"""Allow or block web addresses: by listed rules, else by a learned model.

Rules name a host and a path prefix.  Addresses that no rule fits are judged by
gradient-boosted trees on what the address looks like.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


TRAINING_ROWS = 20_000  # labelled addresses that the trees are fitted on, at most
PRIOR = 20  # addresses of average kind added to every suffix

FEATURES = [
    "length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "host_entropy", "path_entropy", "parameters", "suffix_rate",
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column) -> Column:
    """What follows the last dot of a host."""
    return F.substring_index(host, ".", -1)


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
    terms = F.transform(F.array_remove(F.array_distinct(F.split(text, "")), ""), lambda c: share(c) * F.log2(share(c)))
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total - x)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that need no training to rows with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": count(F.col("path"), "/[^/]"),
        "labels": count(F.col("host"), r"[^.]+"),
        "digit_ratio": F.coalesce(F.try_divide(count(url, "[0-9]"), F.length(url)), F.lit(0.0)),
        "hyphens": count(F.col("host"), "-"),
        "host_entropy": entropy(F.col("host")),
        "path_entropy": entropy(F.col("path")),
        "parameters": count(url, r"[?&][^=&#]+="),
        "suffix": suffix_of(F.col("host")),
    })


def train_url_model(labelled: DataFrame, most: int = TRAINING_ROWS) -> tuple[PipelineModel, DataFrame] | None:
    """Fit boosted trees on labelled addresses (``url``, ``bad`` 0 or 1).

    The trees see at most ``most`` distinct addresses, drawn by hash.  The rate
    of bad addresses per host suffix, smoothed towards the overall rate, counts
    all of them.  Returns the trees and these rates; None if the addresses drawn
    are all good or all bad.
    """
    known = labelled.where("url is not null and bad is not null").groupBy("url").agg(F.max("bad").cast("double").alias("bad"))
    known = stored(known.withColumn("suffix", suffix_of(host_of(F.col("url")))), "labelled-urls")
    drawn = stored(known.orderBy(F.xxhash64("url"), "url").limit(most).drop("suffix"), "drawn-urls")
    kinds = drawn.agg(F.min("bad"), F.max("bad")).first()
    if kinds[0] == kinds[1]:
        return None
    overall = known.agg(F.avg("bad")).first()[0]
    rate = (F.sum("bad") + PRIOR * overall) / (F.count("*") + PRIOR)
    suffixes = stored(known.groupBy("suffix").agg(rate.alias("suffix_rate")), "suffixes")
    rows = lexical_features(drawn.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}))
    trees = GBTClassifier(labelCol="bad", maxIter=10, maxDepth=3, stepSize=0.3, seed=1)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.join(suffixes, "suffix")).select("features", "bad")
    return trees.fit(rows.coalesce(1)), suffixes.withColumn("overall", F.lit(overall))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame) -> DataFrame:
    """Give every page a verdict.

    ``pages`` needs ``page_id`` and ``url``.  ``rules`` maps ``host/path`` to
    ``allow`` or ``block``; a rule fits its host and all subdomains if the
    address's path starts with the rule's, and the longest one wins.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    and ``bad_score`` (the model's, 0 to 1).

    Null addresses and those without ``://`` have an empty host and path.  If
    ``labelled`` lacks good or bad addresses the model allows everything.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    urls = pages.select("page_id", "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)

    by_length = sorted(rules, key=len)
    rule = reduce(lambda rest, r: F.when(fits(r), r).otherwise(rest), by_length, F.lit(None).cast("string"))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()]) if rules else F.lit(None)

    model = train_url_model(labelled)
    if model is None:
        judged = urls.withColumn("bad_score", F.lit(0.0))
    else:
        trees, suffixes = model
        judged = lexical_features(urls).join(suffixes, "suffix", "left").withColumn(
            "suffix_rate", F.coalesce("suffix_rate", F.lit(suffixes.agg(F.max("overall")).first()[0]))
        )
        judged = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged))
        judged = judged.withColumn("bad_score", F.get(vector_to_array("probability"), F.lit(1)))
    learned = F.when(F.col("bad_score") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), "bad_score"
    )
