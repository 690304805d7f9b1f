"""Table-level operators: ``DataFrame -> DataFrame`` steps usable with ``df.transform``."""

from tillroll.operators.columns import cast_columns, fill_defaults, normalize_columns, rename_by_map
from tillroll.operators.quality import (
    KeyCheckError,
    column_profile,
    dedupe_by_key,
    enforce,
    filter_above,
    key_failures,
    key_profile,
    require_key,
    require_row_identity,
    require_values,
    row_fingerprints,
    row_identity_failures,
)
from tillroll.operators.schema import SchemaCheckError, check_schema, schema_mismatch
from tillroll.operators.joins import hot_keys, lookup_join
from tillroll.operators.ranking import count_better, top_k_with_ties

__all__ = [
    "cast_columns",
    "fill_defaults",
    "normalize_columns",
    "rename_by_map",
    "KeyCheckError",
    "column_profile",
    "dedupe_by_key",
    "enforce",
    "filter_above",
    "key_failures",
    "row_fingerprints",
    "row_identity_failures",
    "key_profile",
    "require_key",
    "require_row_identity",
    "require_values",
    "SchemaCheckError",
    "check_schema",
    "schema_mismatch",
    "hot_keys",
    "lookup_join",
    "count_better",
    "top_k_with_ties",
]
