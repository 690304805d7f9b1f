"""Column-name normalization shared by every landing and conform step."""

from __future__ import annotations

import re

# A maximal run of characters that are neither letters nor digits, underscores
# included.  Python's ``\W`` is Unicode-aware, so letters and digits of any
# script survive.
_SEPARATOR_RUN = re.compile(r"[\W_]+")


def normalize_name(name: str) -> str:
    """Lower-case a column name and collapse separators to single underscores.

    ``'Sub-Category'`` gives ``'sub_category'`` and ``'OrderID'`` gives
    ``'orderid'`` (camel case is not split).  Normalizing twice changes
    nothing.
    """
    return _SEPARATOR_RUN.sub("_", name.lower()).strip("_")


def normalized_names(names: list[str]) -> list[str]:
    """Normalize a list of column names, refusing empty names and collisions.

    Two source columns that normalize to the same name (``'A b'`` and
    ``'a-b'``) or a name made only of separators (``'#'``) would silently
    produce an ambiguous table, so both raise ``ValueError``.
    """
    result = [normalize_name(n) for n in names]
    empty = [src for src, dst in zip(names, result) if not dst]
    if empty:
        raise ValueError(f"column names normalize to an empty name: {empty}")
    seen: dict[str, str] = {}
    for src, dst in zip(names, result):
        if dst in seen:
            raise ValueError(
                f"columns {seen[dst]!r} and {src!r} both normalize to {dst!r}"
            )
        seen[dst] = src
    return result
