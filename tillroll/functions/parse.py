"""Lenient parsers for text delivered by source systems.

Each returns null for text that does not match, never an error, whatever the
session's ANSI setting.  A regular-expression guard decides what is valid and
a ``try_`` conversion produces the value, so malformed input cannot abort a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z ends the text itself; $ would also allow a final line break.
# Optional sign then ASCII digits: the accepted form of whole-number text.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Exactly four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_number(col: Column | str) -> Column:
    """Text that is an optional sign and digits, after trimming spaces, as a long.

    ``' 42 '`` gives 42; ``'N/A'``, ``''``, ``'2.5'`` and out-of-range values
    give null.
    """
    text = F.trim(_col(col).cast("string"))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("long"))


def decimal_number(col: Column | str) -> Column:
    """Text that is a plain decimal number, after trimming spaces, as a double.

    ``' 12.50'`` gives 12.5; ``''`` and ``'call for price'`` give null.
    """
    text = F.trim(_col(col).cast("string"))
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def iso_date(col: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse ``yyyy-MM-dd`` text naming a valid calendar date, else null.

    ``'5/17/2024'``, ``'2024-5-7'``, ``'2023-02-30'`` and empty text give null.
    Values that are already dates pass through unchanged.
    """
    text = _col(col).cast("string")
    if pattern == "yyyy-MM-dd":
        return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, pattern))
    return F.try_to_date(text, pattern)
