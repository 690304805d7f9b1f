"""Carry out customers' erasure requests in every published table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import hot_keys, lookup_join
from tillroll.plans.refresh import PUBLISHED_TABLES
from tillroll.plans.rollback import log_refresh
from tillroll.session import stored
from tillroll.sources.tables import TableStore

# Columns that tell who a customer is.
PERSONAL_COLUMNS = ("customer_name", "email", "phone", "address")


class EarlierCopiesError(RuntimeError):
    """Personal data was erased from the tables, but copies written by other runs remain."""


def without_personal_data(table: DataFrame, requested: DataFrame) -> DataFrame:
    """``table`` with the personal columns of the ``requested`` customer ids set to null.

    Ids are compared exactly and may repeat.  No row is added or removed, and
    rows without an id stay as they are.
    """
    personal = [c for c in PERSONAL_COLUMNS if c in table.columns]
    marks = requested.where("customer_id IS NOT NULL").select("customer_id").distinct().withColumn("_erase", F.lit(True))
    marked = lookup_join(table, marks, "customer_id", lambda: hot_keys(table, "customer_id"))
    kept = {c: F.when(F.col("_erase").isNull(), F.col(c)) for c in personal}
    return marked.withColumns(kept).select(*table.columns)


def erase_customers(store: TableStore, requested: DataFrame) -> DataFrame:
    """Erase the ``requested`` customers (``customer_id``) from all published tables.

    Every table that holds their personal data is replaced, and its earlier
    versions, which hold it too, are removed.  Orders and profits do not
    change, and running the job again changes nothing.  Only versions that
    ``store`` wrote are removed: if others remain, the error names them for
    whoever runs the storage.  Returns ``silver_customers``.
    """
    # The requests may come from a table whose earlier version is about to go.
    requested, remaining = stored(requested.select("customer_id"), "erasure-requests"), []
    for name in PUBLISHED_TABLES:
        table = store.read(name)
        if "customer_id" in table.columns and set(PERSONAL_COLUMNS) & set(table.columns):
            store.write(without_personal_data(table, requested), name)
            remaining += store.remove_earlier(name)
    # No later undoing of a refresh may bring erased data back.
    log_refresh(store, {name: store.latest(name) for name in PUBLISHED_TABLES}, can_be_undone=False)
    if remaining:
        raise EarlierCopiesError(f"delete these earlier versions, which still hold erased data: {remaining}")
    return store.read("silver_customers")
