"""Money rounding and exact sums.

Amounts are doubles, as delivered.  Rounding is half away from zero on the
shortest decimal form of the double (``1.005`` gives ``1.01``), which is what
Spark's ``round`` does.  Sums of already rounded amounts are carried as whole
cents in a long, so totals are exact and do not depend on the order in which
partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_money(col: Column | str, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places; null stays null."""
    return F.round(_col(col), scale)


def cents(col: Column | str) -> Column:
    """The amount rounded to 2 places, as a whole number of cents (long)."""
    return F.round(F.round(_col(col), 2) * 100).try_cast("long")


def sum_cents(col: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum of amounts each rounded to 2 places, exact, as a double.

    Nulls are skipped; a group of only nulls gives null.  With ``window`` the
    sum is a window aggregate over it.
    """
    total = F.sum(cents(col))
    if window is not None:
        total = total.over(window)
    return total / F.lit(100.0)


def sum_rounded(col: Column | str, scale: int = 2) -> Column:
    """Exact sum of unrounded amounts, then rounded to ``scale`` places.

    The values are summed as decimals (up to 8 places), so ``0.004 + 0.004``
    gives ``0.01`` and the result does not depend on the order of addition.
    """
    total = F.sum(_col(col).cast("decimal(30,8)"))
    return F.round(total, scale).cast("double")
