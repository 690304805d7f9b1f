"""Find secrets in texts, linking the parts of multi-part credentials.

Strong patterns count on their own.  Weak candidates (bare random tokens,
service endpoints) are common in harmless text and are reported only when a
complementary part of the same credential stands close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

# Kinds of secrets in the order in which they are listed: the pattern, and the
# group whose length counts, with its least length.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]{0,39}[0-9])(?=[0-9+/A-Z]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "endpoint": (r"(?<![a-z0-9.-])(?:https?|s3|postgres|mysql|amqp|redis)://[A-Za-z0-9.-]{4,}(?::[0-9]{2,5})?", 0, 8),
}
KINDS = {**STRONG, **WEAK}

# Parts of one credential stand within so many characters of each other.
SCOPE = 400


def pieces(text: Column, pattern: str, group: int) -> Column:
    """Matches of a pattern with the length of the text before each of them."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    found = F.arrays_zip(
        gaps.alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hit: F.length(hit)).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda hit: F.length(hit)).alias("counted"),
    )
    return F.when(text.rlike(pattern), found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per distinct (doc_id, text) that has any: ``doc_id``,
    ``text_hash`` (xxhash64 of the text) and ``spans``, an array of structs
    ``start``, ``place`` (of the kind in ``KINDS``), ``kind`` and ``end``, sorted;
    positions count code points and ``end`` is exclusive.

    Weak kinds are joined to their complements by distance: a bare key counts
    next to an access identifier, an endpoint next to both.
    """
    text = F.col("text")
    by_kind = F.array(*[
        F.struct(F.lit(k).alias("place"), F.lit(kind).alias("kind"), F.lit(least).alias("least"),
                 pieces(text, pattern, group).alias("pieces"))
        for k, (kind, (pattern, group, least)) in enumerate(KINDS.items())
    ])
    anything = F.lit(False)
    for pattern, _, _ in KINDS.values():
        anything = anything | text.rlike(pattern)
    hits = (
        docs.where(anything).select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(by_kind).alias("of"))
        .select("doc_id", "text_hash", "of.place", "of.kind", "of.least", F.posexplode("of.pieces").alias("i", "piece"))
        .where("piece.size is not null").select("*", "piece.*").drop("piece")
    )
    # Rows that repeat a document repeat its hits.
    hits = hits.dropDuplicates(["doc_id", "text_hash", "place", "i"])
    in_kind = Window.partitionBy("doc_id", "text_hash", "place").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    parts = hits.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_kind)).withColumn(
        "start", F.col("end") - F.col("size")
    ).where("counted >= least")

    near = Window.partitionBy("doc_id", "text_hash").orderBy("start").rangeBetween(-SCOPE, SCOPE)
    close = lambda kind: F.max(F.col("kind") == kind).over(near)
    linked = (
        F.when(F.col("kind") == "key", close("access"))
        .when(F.col("kind") == "endpoint", close("access") & close("key"))
        .otherwise(True)
    )
    return (
        parts.withColumn("linked", linked).where("linked").groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end"))).alias("spans"))
    )


def with_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as ``row``, with the ``spans`` of its secrets.

    ``row`` has the columns ``keep`` of ``docs`` (default: all), whatever their
    names.  Null and empty texts, and texts without secrets, have an empty
    array; rows that repeat a document each have its spans.
    """
    # Few documents hold secrets, and once their spans are stored Spark knows how few.
    found = stored(find_secrets(docs.select("doc_id", "text")), "secrets").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans"
    )
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row")
    rows = docs.select(row, "doc_id", F.xxhash64("text").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash"))
    none = F.array().cast("array<struct<start:bigint,place:int,kind:string,end:bigint>>")
    return rows.join(found, same, "left").select("row", F.coalesce("spans", none).alias("spans"))


def without_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``."""
    found = with_secrets(docs).withColumn("text", F.col("row.text"))
    # Overlapping spans are covered once: each begins where those before it end.
    found = found.withColumn("ends", F.transform(
        "spans", lambda s, i: F.array_max(F.transform(F.slice("spans", F.lit(1), i + 1), lambda x: x["end"]))
    ))
    after = F.transform("ends", lambda end, i: F.when(
        F.get("spans", i + 1)["start"] < end, F.lit("")
    ).otherwise(F.concat(F.lit(mark), F.substring(
        F.col("text"), (end + 1).cast("int"), (F.coalesce(F.get("spans", i + 1)["start"], F.length("text").cast("long")) - end).cast("int")
    ))))
    clean = F.concat(F.substring(F.col("text"), F.lit(1), F.get("spans", F.lit(0))["start"].cast("int")), F.array_join(after, ""))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
