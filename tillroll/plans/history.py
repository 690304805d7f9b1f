"""Customers as they were: earlier states kept, and reports by the state at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents
from tillroll.sources.tables import TableStore

HISTORY_TABLE = "customer_history"


def with_workbook(history: DataFrame | None, customers: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after a complete workbook of conformed ``customers`` dated ``day``.

    A state is valid from ``valid_from`` up to the day before ``valid_to``,
    which is null while it lasts.  States that the workbook repeats in every
    column go on; those it changes or lacks end on ``day``, and what is new
    begins then.  A workbook taken in again therefore changes nothing.
    """
    columns, date = customers.columns, F.lit(day).cast("date")
    now = customers.select("customer_id", F.struct(*columns).alias("now"))
    if history is None:
        return customers.select("*", date.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    lasting = F.col("valid_to").isNull()
    was = history.where(lasting).select("customer_id", F.struct(*columns).alias("was"), "valid_from")
    goes_on = F.col("was").eqNullSafe(F.col("now"))
    state = lambda values, start, end: F.struct(values.alias("values"), start.alias("valid_from"), end.alias("valid_to"))
    states = F.array(
        F.when(F.col("was").isNotNull(), state(F.col("was"), F.col("valid_from"), F.when(~goes_on, date))),
        F.when(F.col("now").isNotNull() & ~goes_on, state(F.col("now"), date, F.lit(None).cast("date"))),
    )
    after = was.join(now, "customer_id", "full").select(F.explode(F.array_compact(states)).alias("s"))
    return history.where(~lasting).unionByName(after.select("s.values.*", "s.valid_from", "s.valid_to"))


def take_in_workbook(store: TableStore, customers: DataFrame, day: dt.date) -> DataFrame:
    """Bring table ``customer_history`` up to date with a workbook; returns the table.

    Workbooks come in the order of their dates: an older one than the last
    that changed anything raises ValueError.
    """
    history = store.read(HISTORY_TABLE) if store.versions(HISTORY_TABLE) else None
    if history is not None:
        latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if latest is not None and day < latest:
            raise ValueError(f"the workbook of {day} is older than the history, which reaches {latest}")
    return store.write(with_workbook(history, customers, day), HISTORY_TABLE)


def profit_by_segment_when_ordered(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Lines and profit per order year and the segment the customer had on the order date.

    Lines without a date, or whose customer had no state on it, form the null
    segment.  Lines are summed per customer and day before they meet the
    history, so a customer with many lines brings one row per day.
    """
    days = orders.groupBy("customer_id", "order_date", "year").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents("profit")).alias("profit")
    )
    then = history.select(F.col("customer_id").alias("id"), "segment", "valid_from", "valid_to")
    valid = (
        (F.col("customer_id") == F.col("id")) & (F.col("valid_from") <= F.col("order_date"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_date")))
    )
    return days.join(then, valid, "left").groupBy("year", "segment").agg(
        F.sum("lines").alias("lines"), (F.sum("profit") / F.lit(100.0)).alias("profit")
    )
