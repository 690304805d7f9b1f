"""Column-shaping operators: names, casts and defaults.

Each operator issues a single projection, so a chain of them stays one
``Project`` after Catalyst collapses it and costs nothing at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.names import normalized_names
from tillroll.functions.parse import decimal_number, iso_date, whole_number


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`tillroll.functions.normalize_name`.

    Raises ``ValueError`` when two columns collide or a name becomes empty.
    """
    return df.toDF(*normalized_names(df.columns))


def rename_by_map(df: DataFrame, pairs: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Rename columns pair by pair, in order; absent names are ignored.

    Each pair applies to the names left by the earlier ones, so ``a -> b``
    then ``b -> c`` ends as ``c``.  Names are matched exactly.  Column order
    is kept.
    """
    items = pairs.items() if isinstance(pairs, Mapping) else pairs
    names = list(df.columns)
    for old, new in items:
        names = [new if n == old else n for n in names]
    return df.toDF(*names)


def _parse_as(col: Column, source: T.DataType, target: T.DataType, lenient: bool) -> Column:
    if not lenient:
        return col.cast(target)
    if isinstance(source, T.StringType):
        if isinstance(target, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return whole_number(col).try_cast(target)
        if isinstance(target, (T.DoubleType, T.FloatType, T.DecimalType)):
            return decimal_number(col).try_cast(target)
        if isinstance(target, T.DateType):
            return iso_date(col)
    return col.try_cast(target)


def cast_columns(
    df: DataFrame,
    types: Mapping[str, str | T.DataType],
    *,
    lenient: bool = True,
) -> DataFrame:
    """Cast several columns at once by a name -> type map, keeping column order.

    Types are DDL strings (``"long"``, ``"decimal(14,4)"``) or ``DataType``s.
    With ``lenient`` (the default) values that do not convert become null:
    text becomes a whole number only when it is an optional sign and digits,
    a fraction only when it is a plain decimal, a date only from
    ``yyyy-MM-dd``.  With ``lenient=False`` Spark's plain ``cast`` is used,
    which fails on bad values when ANSI mode is on.  Unknown column names
    raise ``ValueError``.
    """
    if not types:
        return df
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"cannot cast missing columns: {missing}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    for name, target in types.items():
        dtype = T._parse_datatype_string(target) if isinstance(target, str) else target
        exprs[name] = _parse_as(F.col(name), fields[name], dtype, lenient)
    return df.withColumns(exprs)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the given columns by a default; empty text stays."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
