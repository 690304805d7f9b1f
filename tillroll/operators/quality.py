"""Row rules and key checks.

Key checks never pull rows to the driver: they group by the key (one shuffle
of the key columns only, with map-side pre-aggregation), fold the groups into
a one-row profile and collect that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyCheckError(ValueError):
    """A table's intended key does not hold."""


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``columns`` is null (or NaN); empty text is kept."""
    return df.na.drop(how="any", subset=list(columns))


def filter_above(df: DataFrame, column: str, lower_bound: float) -> DataFrame:
    """Keep rows whose value is strictly greater than ``lower_bound``.

    Null and equal values are dropped; NaN is kept, as Spark orders it above
    every number.  There is no upper bound.
    """
    return df.where(F.col(column) > F.lit(lower_bound))


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key; null keys count as one value.

    Few rows share a key, so they are dealt by key before they are compared: a
    task that reads a large file does not sort it first.
    """
    if not keys:
        raise ValueError("dedupe_by_key needs at least one key column")
    return df.repartition(*[F.col(f"`{k}`") for k in keys]).dropDuplicates(list(keys))


def key_profile(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """One-row profile of an intended key.

    Columns: table_name, key_columns, row_count, distinct_keys (a null equal
    to a null), null_key_columns (key columns holding a null, in key order)
    and passed (no null key column and no repeated key).  An empty table
    passes.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("a key needs at least one column")
    flags = [f"_null_{i}" for i in range(len(keys))]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    folded = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        *[F.max(F.col(k).isNull()).alias(f) for k, f in zip(keys, flags)],
    )
    null_columns = F.filter(
        F.array(*[F.when(F.coalesce(F.col(f), F.lit(False)), F.lit(k)) for k, f in zip(keys, flags)]),
        lambda x: x.isNotNull(),
    )
    return folded.select(
        F.lit(table_name).alias("table_name"),
        F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
        "row_count",
        "distinct_keys",
        null_columns.cast(T.ArrayType(T.StringType())).alias("null_key_columns"),
    ).withColumn(
        "passed",
        (F.size("null_key_columns") == 0) & (F.col("row_count") == F.col("distinct_keys")),
    )


def key_failures(df: DataFrame, keys: Sequence[str], table_name: str = "table") -> DataFrame:
    """Lazy one-row report: ``table_name`` and a failure message, null when the key holds."""
    profile = key_profile(df, keys, table_name)
    message = (
        F.when(F.size("null_key_columns") > 0,
               F.concat(F.lit(f"{table_name}: key columns hold nulls: "),
                        F.array_join("null_key_columns", ", ")))
        .when(F.col("row_count") != F.col("distinct_keys"),
              F.concat(F.lit(f"{table_name}: key {list(keys)} is repeated ("),
                       F.col("row_count").cast("string"), F.lit(" rows, "),
                       F.col("distinct_keys").cast("string"), F.lit(" distinct keys)")))
    )
    return profile.select("table_name", message.alias("failure"))


def row_fingerprints(df: DataFrame, exclude: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole row, nulls told apart from values.

    A bit mask of the null columns enters both hashes, so rows that differ
    only in where a null sits hash differently.
    """
    cols = [F.col(c) for c in df.columns if c not in exclude]
    null_mask = F.lit(0).cast("long")
    for i, c in enumerate(cols):
        null_mask = null_mask + F.when(c.isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0))
    first = F.xxhash64(null_mask, *cols)
    second = F.xxhash64(F.lit(0x5EED), *reversed(cols), null_mask)
    return first, second


def row_identity_failures(
    df: DataFrame, key: str, table_name: str = "table", prints: Sequence[str] | None = None
) -> DataFrame:
    """Lazy one-row report: a failure message when ``key`` is null or carries different rows.

    Exact re-deliveries of a row are allowed (they collapse under
    ``dropDuplicates()``); two *different* rows with one key are not.  Rows
    are compared through two independent 64-bit fingerprints, so the check
    shuffles three longs per row instead of whole rows.  Few rows share a key,
    so they are dealt first and grouped after: a task that reads a large file
    holds no table of its keys.  ``prints`` names the columns that hold them, if ``df`` has them.
    """
    h1, h2 = map(F.col, prints) if prints else row_fingerprints(df, exclude=[])
    per_key = (
        df.select(F.col(key).alias("_key"), h1.alias("_h1"), h2.alias("_h2"))
        .repartition("_key")
        .groupBy("_key")
        .agg(
            ((F.min("_h1") != F.max("_h1")) | (F.min("_h2") != F.max("_h2"))).alias("_conflict"),
        )
    )
    summary = per_key.agg(
        F.coalesce(F.max(F.col("_key").isNull()), F.lit(False)).alias("null_key"),
        F.coalesce(F.sum(F.col("_conflict").cast("long")), F.lit(0)).alias("conflicts"),
    )
    message = (
        F.when(F.col("null_key"), F.lit(f"{table_name}: key column {key!r} holds nulls"))
        .when(F.col("conflicts") > 0,
              F.concat(F.col("conflicts").cast("string"),
                       F.lit(f" value(s) of {table_name} key {key!r} carry different rows")))
    )
    return summary.select(F.lit(table_name).alias("table_name"), message.alias("failure"))


def enforce(reports: Sequence[DataFrame]) -> None:
    """Run failure reports as one job and raise :class:`KeyCheckError` naming every failure."""
    if not reports:
        return
    combined = reports[0]
    for report in reports[1:]:
        combined = combined.unionByName(report)
    failures = [r["failure"] for r in combined.where(F.col("failure").isNotNull()).collect()]
    if failures:
        raise KeyCheckError("; ".join(failures))


def require_key(df: DataFrame, keys: Sequence[str], table_name: str = "table") -> DataFrame:
    """Gate: raise :class:`KeyCheckError` unless ``keys`` is a key of ``df``.

    Runs one job over the key columns and returns ``df`` unchanged, so it can
    sit in a ``transform`` chain.  The message names the key columns.
    """
    enforce([key_failures(df, keys, table_name)])
    return df


def require_row_identity(df: DataFrame, key: str, table_name: str = "table") -> DataFrame:
    """Gate: every row has a non-null ``key`` and rows sharing it are identical.

    See :func:`row_identity_failures`.  Returns ``df`` unchanged.
    """
    enforce([row_identity_failures(df, key, table_name)])
    return df


# Characters that make a text value blank when it consists only of them.
BLANK_PATTERN = r"^[ \t\r\n]*$"


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per-column quality profile: rows, nulls, distinct non-null values, blanks.

    Every value becomes a narrow (column, value) pair and pairs are counted
    before the shuffle, so a frequent value costs one record per task.
    ``distinct_count`` compares values exactly (text case and spaces matter;
    doubles by value, NaN one value).  ``blank_count`` counts empty or
    whitespace-only text and is null for other types.
    """
    fields = df.schema.fields

    def pair(i: int, f: T.StructField):
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        return F.struct(F.lit(i).alias("_column"), value.cast("string").alias("_value"))

    pairs = df.select(F.inline(F.array(*[pair(i, f) for i, f in enumerate(fields)])))
    counted = pairs.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n")).groupBy("_column").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("_nulls"),
        F.count("_value").alias("_distinct"),
        F.sum(F.when(F.col("_value").rlike(BLANK_PATTERN), F.col("_n"))).alias("_blanks"),
    )
    columns = F.array(*[
        F.struct(F.lit(i).alias("_column"), F.lit(f.name).alias("column_name"),
                 F.lit(isinstance(f.dataType, T.StringType)).alias("_text"))
        for i, f in enumerate(fields)
    ])
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    # One row per column on both sides.
    return df.sparkSession.range(1).select(F.inline(columns)).join(F.broadcast(counted), "_column", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        count("_rows").alias("row_count"),
        count("_nulls").alias("null_count"),
        count("_distinct").alias("distinct_count"),
        F.when(F.col("_text"), count("_blanks")).alias("blank_count"),
    )
