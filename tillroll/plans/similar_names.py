"""Customers registered twice under slightly different names.

No two names are compared just because they share a state.  Names meet only
where they agree on what up to two edits leave unchanged, so the work grows
with the names and not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.reviews import loose_form
from tillroll.session import stored

MAX_EDITS = 2
# Names up to this length meet by leaving characters out, whose ways grow with the square of the length.
SHORT_NAME = 42


def _one_left_out(text: Column) -> Column:
    """All forms of ``text`` that lack one character."""
    size = F.length(text)
    return F.transform(
        F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))
    )


def _short_keys(names: DataFrame) -> DataFrame:
    """Names with each form that lacks at most two characters: near names share one."""
    once = _one_left_out(F.col("name"))
    twice = F.flatten(F.transform(once, _one_left_out))
    forms = F.transform(F.concat(F.array("name"), once, twice), lambda form: F.xxhash64("state", form))
    return names.where(F.length("name") <= SHORT_NAME).select("name_id", F.explode(F.array_distinct(forms)).alias("key"))


def _long_keys(names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Thirds of each name, and where names of the same or a greater length may hold them.

    Two edits leave one of three parts unchanged and move it by at most two places.
    """
    long = names.where(F.length("name") > SHORT_NAME - MAX_EDITS).withColumn("size", F.length("name"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))).alias("part")
    start = F.floor(F.col("part") * F.col("size") / (MAX_EDITS + 1)).cast("int")
    end = F.floor((F.col("part") + 1) * F.col("size") / (MAX_EDITS + 1)).cast("int")
    key = lambda shift: F.xxhash64("state", "size", "part", F.substring(F.col("name"), start + 1 + shift, end - start)).alias("key")
    held = long.select("*", parts).select("name_id", key(F.lit(0)))
    shifts = F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))).alias("shift")
    sizes = F.explode(F.sequence(F.col("size") - MAX_EDITS, F.col("size"))).alias("size")
    sought = long.select("name_id", "state", "name", sizes).select("*", parts).select("*", shifts).select(
        "name_id", key(F.col("shift"))
    )
    return held, sought.distinct()


def misspelt_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers of one state whose names are one or two edits apart.

    An edit inserts, deletes or replaces one character.  Case and outer white
    space do not count; customers without a name or state match nobody, and
    equal names are no pair.  ``customer_id`` is the lesser id by code point.
    """
    known = customers.select("customer_id", loose_form("customer_name").alias("name"), loose_form("state").alias("state"))
    known = known.where((F.col("name") != "") & (F.col("state") != ""))
    names = stored(known.select("state", "name").distinct().withColumn("name_id", F.monotonically_increasing_id()), "customer-names")

    def meeting(left: DataFrame, right: DataFrame) -> DataFrame:
        # A name has very many keys: far more data than Spark expects from its size, so no side may be broadcast.
        pairs = left.join(right.withColumnRenamed("name_id", "other_id").hint("merge"), "key").where("name_id != other_id")
        return pairs.select(F.least("name_id", "other_id").alias("name_id"), F.greatest("name_id", "other_id").alias("other_id"))

    short = _short_keys(names)
    met = meeting(short, short.select("*")).unionByName(meeting(*_long_keys(names))).distinct()
    others = names.select("state", F.col("name_id").alias("other_id"), F.col("name").alias("other"))
    edits = F.levenshtein(F.col("name"), F.col("other"), MAX_EDITS)
    pairs = met.join(names, "name_id").join(others, ["state", "other_id"]).select("state", "name", "other", edits.alias("edits")).where("edits > 0")
    others = known.select("state", F.col("name").alias("other"), F.col("customer_id").alias("other_id"))
    return pairs.join(known, ["state", "name"]).join(others, ["state", "other"]).select(
        F.least("customer_id", "other_id").alias("customer_id"),
        F.greatest("customer_id", "other_id").alias("similar_id"), "edits",
    )
