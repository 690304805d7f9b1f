"""Schema contracts: compare a table's schema with a declared ``StructType``.

The comparison needs no scan, whatever the table's size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaCheckError(AssertionError):
    """A table's schema differs from its contract."""


class Mismatch(NamedTuple):
    problem: str  # 'count', 'name', 'type' or 'nullable'
    position: int | None  # 1-based column, None for 'count'
    detail: str


def schema_mismatches(
    actual: T.StructType, expected: T.StructType, *, check_nullable: bool = True
) -> list[Mismatch]:
    """Every difference between two schemas, in the order they are checked.

    The column count is compared first; when it differs nothing else is.
    Then, position by position: the name (case-sensitive), the kind of type
    (precision and element types are ignored) and the nullability, which
    must match in both directions.  Columns read from files are always
    nullable, so ``check_nullable=False`` is offered for file-backed tables.
    """
    a, e = actual.fields, expected.fields
    if len(a) != len(e):
        return [Mismatch("count", None, f"{len(a)} columns, expected {len(e)}")]
    found = []
    for pos, (fa, fe) in enumerate(zip(a, e), start=1):
        if fa.name != fe.name:
            found.append(Mismatch("name", pos, f"{fa.name!r}, expected {fe.name!r}"))
        if type(fa.dataType) is not type(fe.dataType):
            found.append(
                Mismatch("type", pos, f"{fa.name}: {fa.dataType.simpleString()}, "
                         f"expected {fe.dataType.simpleString()}")
            )
        if check_nullable and fa.nullable != fe.nullable:
            found.append(
                Mismatch("nullable", pos, f"{fa.name}: nullable={fa.nullable}, "
                         f"expected {fe.nullable}")
            )
    return found


def schema_mismatch(
    actual: T.StructType, expected: T.StructType, *, check_nullable: bool = True
) -> Mismatch | None:
    """The first difference between two schemas, or None when they agree."""
    found = schema_mismatches(actual, expected, check_nullable=check_nullable)
    return found[0] if found else None


def check_schema(
    df: DataFrame,
    expected: T.StructType,
    *,
    raise_error: bool = True,
    check_nullable: bool = True,
) -> bool:
    """Gate a table on its contract.

    Returns True when the schemas agree.  Otherwise raises
    :class:`SchemaCheckError` listing every difference, or returns False when
    ``raise_error`` is off.
    """
    found = schema_mismatches(df.schema, expected, check_nullable=check_nullable)
    if found and raise_error:
        raise SchemaCheckError("; ".join(f"{m.problem} at {m.position}: {m.detail}" for m in found))
    return not found
