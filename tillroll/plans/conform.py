"""Silver layer: typing, required ids, key gates and derived columns.

An entity is described as data (:class:`EntitySpec`) and one function,
:func:`conform`, applies any specification in a fixed step order:

1. normalize column names;
2. convert typed columns and dates leniently (bad values become null);
3. drop rows missing a required id;
4. optionally collapse exact re-deliveries (rows equal in every column);
5. gate on the key: an action that raises before anything is written;
6. keep rows within the lower bounds;
7. add derived columns and fix the column order.

The key gate runs on the rows that reach step 5, so a repeated key aborts
the job even on a row a later bound would have removed.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parse import iso_date
from tillroll.operators.columns import cast_columns, normalize_columns
from tillroll.operators.quality import enforce, key_failures, require_values, row_fingerprints, row_identity_failures

AUDIT_COLUMNS = ("ingestion_time", "source_system")


@dataclasses.dataclass(frozen=True)
class EntitySpec:
    """How one raw entity becomes its silver table."""

    name: str
    columns: Sequence[str]
    types: Mapping[str, str] = dataclasses.field(default_factory=dict)
    dates: Sequence[str] = ()
    date_pattern: str = "yyyy-MM-dd"
    required: Sequence[str] = ()
    key: Sequence[str] = ()
    # True: exact copies collapse and only *different* rows sharing the key fail.
    collapse_copies: bool = False
    lower_bounds: Mapping[str, float] = dataclasses.field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = dataclasses.field(default_factory=dict)


def _order_year() -> Column:
    return F.year("order_date")


def _net_amount() -> Column:
    return F.col("price") * F.col("quantity") * (F.lit(1) - F.col("discount"))


# Order lines: keyed by row_id, priced and quantified lines only.
ORDERS = EntitySpec(
    name="orders",
    columns=(
        "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
        "product_id", "quantity", "price", "discount", "profit", "source_file",
    ),
    types={"quantity": "long", "row_id": "long", "price": "double", "discount": "double",
           "profit": "double"},
    dates=("order_date", "ship_date"),
    required=("order_id", "customer_id", "product_id"),
    key=("row_id",),
    collapse_copies=True,
    lower_bounds={"price": 0, "quantity": 0},
    derived={"year": _order_year, "total_amount": _net_amount},
)

# Customers: keyed by customer_id; the postal code becomes a number.
CUSTOMERS = EntitySpec(
    name="customers",
    columns=(
        "customer_id", "customer_name", "email", "phone", "address", "segment", "country",
        "city", "state", "postal_code", "region",
    ),
    types={"postal_code": "long"},
    required=("customer_id",),
    key=("customer_id",),
)

# Products: one row per product and state in which it is listed.
PRODUCTS = EntitySpec(
    name="products",
    columns=("product_id", "category", "sub_category", "product_name", "state",
             "price_per_product"),
    types={"price_per_product": "double"},
    required=("product_id",),
    key=("product_id", "product_name", "state"),
)


# Two fingerprints of a row's delivered values, dropped once copies are collapsed.
DELIVERED = ("_delivered_a", "_delivered_b")


def typed_rows(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Steps 1 to 3: names, lenient types and dates, required ids."""
    df = normalize_columns(raw)
    if spec.collapse_copies:
        # Copies are told by what was delivered: two lines may differ only in text that converts to null.
        df = df.withColumns(dict(zip(DELIVERED, row_fingerprints(df, exclude=AUDIT_COLUMNS), strict=True)))
    df = cast_columns(df, {c: t for c, t in spec.types.items() if c in df.columns})
    dates = [c for c in spec.dates if c in df.columns]
    if dates:
        df = df.withColumns({c: iso_date(c, spec.date_pattern) for c in dates})
    missing = [c for c in (*spec.required, *spec.key) if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: input lacks columns {missing}")
    return require_values(df, spec.required) if spec.required else df


def _collapse(df: DataFrame, spec: EntitySpec, *, checked: bool) -> DataFrame:
    """One row per line, however often it was delivered.

    Once the key is ``checked``, copies share it and other lines do not.  The
    rows are then dealt by key before they are compared, so a task's memory
    does not grow with the files it reads, and need no fingerprints.
    """
    if checked:
        df = df.drop(*DELIVERED).repartition(*spec.key)
    business = [c for c in df.columns if c not in AUDIT_COLUMNS]
    return df.dropDuplicates() if len(business) == len(df.columns) else df.dropDuplicates(business)


def finish_rows(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Steps 6 and 7: lower bounds, derived columns and the column order."""
    for column, bound in spec.lower_bounds.items():
        df = df.where(F.col(column) > F.lit(bound))
    if spec.derived:
        df = df.withColumns({c: make() for c, make in spec.derived.items()})
    known = [c for c in spec.columns if c in df.columns]
    derived = list(spec.derived)
    rest = [c for c in df.columns if c not in known and c not in derived and c not in DELIVERED]
    return df.select(*known, *derived, *rest)


def key_gate(typed: DataFrame, spec: EntitySpec) -> DataFrame | None:
    """Lazy one-row failure report of ``spec``'s key over typed rows, or None."""
    if not spec.key:
        return None
    if spec.collapse_copies:
        return row_identity_failures(typed, spec.key[0], spec.name, prints=DELIVERED)
    return key_failures(typed, spec.key, spec.name)


def conform(raw: DataFrame, spec: EntitySpec, *, check_keys: bool = True) -> DataFrame:
    """Apply ``spec`` to a raw or bronze table; see the module docstring.

    With ``check_keys`` the key gate runs immediately (one job) and raises
    :class:`tillroll.operators.KeyCheckError`; the returned plan is lazy.
    """
    df = typed_rows(raw, spec)
    gate = key_gate(df, spec) if check_keys else None
    if gate is not None:
        enforce([gate])
    if spec.collapse_copies:
        df = _collapse(df, spec, checked=check_keys)
    return finish_rows(df, spec)


def conform_all(
    pairs: list[tuple[DataFrame, EntitySpec]], *, check_keys: bool = True
) -> list[DataFrame]:
    """Conform several entities, checking all their keys in one Spark job first.

    Nothing is returned, and so nothing can be written, unless every key
    holds; the error names every failing entity.
    """
    typed = [(typed_rows(raw, spec), spec) for raw, spec in pairs]
    if check_keys:
        enforce([g for g in (key_gate(df, spec) for df, spec in typed) if g is not None])
    out = []
    for df, spec in typed:
        if spec.collapse_copies:
            df = _collapse(df, spec, checked=check_keys)
        out.append(finish_rows(df, spec))
    return out


def conform_orders(raw: DataFrame, *, check_keys: bool = True) -> DataFrame:
    """Silver order lines, one row per row_id (see :data:`ORDERS`).

    quantity and row_id become long from whole-number text; both dates are
    parsed from ``yyyy-MM-dd``; lines missing an order, customer or product
    id are dropped; exact re-deliveries count once; a null row_id or two
    different lines sharing one raise; only lines with price > 0 and
    quantity > 0 stay.  Adds ``year`` and the unrounded net ``total_amount``
    = price * quantity * (1 - discount), null when a factor is null.
    """
    return conform(raw, ORDERS, check_keys=check_keys)


def conform_customers(raw: DataFrame, *, check_keys: bool = True) -> DataFrame:
    """Silver customers, one row per customer_id (see :data:`CUSTOMERS`).

    The postal code becomes a long (leading zeros are lost, ZIP+4 gives
    null); other text stays as delivered.  Rows without an id, such as empty
    sheet rows, are dropped; a repeated id raises.
    """
    return conform(raw, CUSTOMERS, check_keys=check_keys)


def conform_products(raw: DataFrame, *, check_keys: bool = True) -> DataFrame:
    """Silver products, one row per (product_id, product_name, state).

    The list price becomes a double (empty or non-numeric text gives null).
    Rows without a product id are dropped; a null name or state, or a
    repeated (id, name, state), raises.
    """
    return conform(raw, PRODUCTS, check_keys=check_keys)
