"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def lower_text(col: Column | str) -> Column:
    """Lower-case under the Unicode default case mapping (locale independent)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def title_case(col: Column | str) -> Column:
    """Lower-case, then title-case the first character and each one after a space.

    Only U+0020 starts a word: ``"mcDONALD o'neil mary-jane"`` gives
    ``"Mcdonald O'neil Mary-jane"``.
    """
    return F.initcap(F.col(col) if isinstance(col, str) else col)
