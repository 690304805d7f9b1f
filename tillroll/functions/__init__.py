"""Column-level functions: naming, text, parsing and money arithmetic.

All of them build Spark ``Column`` expressions from built-in functions, so
they run inside whole-stage code generation with no Python on executors.
"""

from tillroll.functions.names import normalize_name, normalized_names
from tillroll.functions.text import lower_text, title_case, trim_spaces
from tillroll.functions.parse import decimal_number, iso_date, whole_number
from tillroll.functions.money import cents, round_money, sum_cents, sum_rounded

__all__ = [
    "normalize_name",
    "normalized_names",
    "lower_text",
    "title_case",
    "trim_spaces",
    "decimal_number",
    "iso_date",
    "whole_number",
    "cents",
    "round_money",
    "sum_cents",
    "sum_rounded",
]
