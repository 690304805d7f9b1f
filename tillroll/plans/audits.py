"""Data-quality audits: what conforming drops, changes or multiplies.

Repeated rows are counted by grouping on all columns.  Few rows are copies, so
rows are dealt by Row_ID first: the memory of a task is that of its share of the
lines, not that of the files it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents, sum_cents
from tillroll.functions.parse import decimal_number, iso_date, whole_number
from tillroll.operators.joins import lookup_join
from tillroll.plans import gold
from tillroll.plans.conform import ORDERS
from tillroll.session import stored

# Quarantine reasons, in the order conforming applies its rules.
QUARANTINE_REASONS = ("missing_id", "repeated", "bad_price", "bad_quantity")
QUARANTINE_COLUMNS = ("Row_ID", "Order_ID", "Customer_ID", "Product_ID", "Quantity", "Price",
                      "source_file", "reason")


# Copies of one repeated row are emitted in chunks of at most this many rows.
COPY_CHUNK = 100_000


def _copies(raw: DataFrame) -> DataFrame:
    """Each different row once, with its number of ``_copies``.

    Copies share their Row_ID.  Rows are dealt by it before they are counted, so
    a task that reads a large file holds no table of its rows.
    """
    return raw.repartition("Row_ID").groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))


def quarantine_orders(raw: DataFrame, copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """Every raw order line that conforming drops, with the first rule it breaks.

    'missing_id': an order, customer or product id is null.  'repeated':
    every copy beyond the first of rows equal in all columns.  'bad_price':
    price null or not above 0.  'bad_quantity': quantity (as whole-number
    text) null or not above 0.  Quarantined rows plus conformed rows equal
    the raw row count.
    """
    ids = [c for c in raw.columns if c.lower() in ORDERS.required]
    has_ids = F.lit(True)
    for c in ids:
        has_ids = has_ids & F.col(c).isNotNull()
    missing = raw.where(~has_ids).withColumn("reason", F.lit("missing_id"))
    copies = _copies(raw.where(has_ids))
    extra = F.col("_copies") - 1
    chunks = (
        copies.where(extra > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                   (F.ceil(extra / copy_chunk) - 1).cast("long"))))
        .withColumn("_size", F.least(F.lit(copy_chunk).cast("long"), extra - F.col("_chunk") * copy_chunk))
        .repartition(F.xxhash64(*raw.columns, F.col("_chunk")))
    )
    repeated = (
        chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
        .drop("_copies", "_chunk", "_size", "_copy")
        .withColumn("reason", F.lit("repeated"))
    )
    quantity = whole_number("Quantity")
    first = copies.drop("_copies").withColumn(
        "reason",
        F.when(F.col("Price").isNull() | ~(F.col("Price") > 0), "bad_price")
        .when(quantity.isNull() | ~(quantity > 0), "bad_quantity"),
    ).where(F.col("reason").isNotNull())
    return missing.unionByName(repeated).unionByName(first).select(*QUARANTINE_COLUMNS)


def redelivered_rows_report(raw: DataFrame) -> DataFrame:
    """Per Row_ID delivered more than once: copies, distinct versions and files."""
    versions = _copies(raw)
    per_id = versions.groupBy("Row_ID").agg(
        F.sum("_copies").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("source_file").alias("files"),
    )
    return per_id.where(F.col("copies") > 1)


# Delivered file paths: orders/yyyy/MM/dd/<file>.
DELIVERY_PATH_PATTERN = r"^orders/([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def delivery_date(path_col: str = "source_file"):
    """Delivery day encoded in a delivered file's path, null when absent or invalid."""
    path = F.col(path_col)
    text = F.concat_ws(
        "-",
        F.regexp_extract(path, DELIVERY_PATH_PATTERN, 1),
        F.regexp_extract(path, DELIVERY_PATH_PATTERN, 2),
        F.regexp_extract(path, DELIVERY_PATH_PATTERN, 3),
    )
    return F.when(path.rlike(DELIVERY_PATH_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def late_arrivals_report(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivery month: rows, dated rows, rows late by more than a week, worst delay."""
    rows = raw.dropDuplicates().select(
        delivery_date().alias("_delivered"), iso_date("Order_Date").alias("_ordered")
    )
    lag = F.datediff("_delivered", "_ordered")
    return rows.groupBy(F.date_format("_delivered", "yyyy-MM").alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_ordered").alias("dated_rows"),
        F.count(F.when(lag > late_after_days, 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_days_late"),
    )


def postal_code_audit(raw_customers: DataFrame) -> DataFrame:
    """Postal codes the numeric conversion loses or changes."""
    code = F.col("Postal_Code")
    as_long = whole_number(code)
    trimmed = F.trim(code)
    issue = (
        F.when(as_long.isNull(), "not_a_number")
        .when(trimmed.rlike("^[0-9]+$") & trimmed.startswith("0"), "leading_zero")
    )
    return (
        raw_customers.where(F.col("Customer_ID").isNotNull() & code.isNotNull())
        .select("Customer_ID", "Postal_Code", as_long.alias("postal_code_long"), issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def one_row(measures: dict[str, DataFrame]) -> DataFrame:
    """Combine one-value aggregates into one row, as a single query.

    Each DataFrame holds one row with one column.  They are unioned as
    (name, value) pairs and pivoted back into columns, which needs no join;
    Spark plans all branches in one job and computes a shuffle that several
    branches share only once.
    """
    names = list(measures)
    pairs = [df.toDF("_v").select(F.lit(name).alias("_name"), F.col("_v").cast("double").alias("_value"))
             for name, df in measures.items()]
    union = reduce(DataFrame.unionByName, pairs)
    return union.groupBy().pivot("_name", names).agg(F.first("_value"))


def join_coverage(orders: DataFrame, customers: DataFrame, products: DataFrame,
                  hot_customers=None, hot_products=None) -> DataFrame:
    """One row: conformed lines, orphans per dimension, multi-listed products, detail rows.

    Every line is tagged with its customer match and product listing count
    (both dimensions reduced to one row per id first) in one pass.
    """
    known_customers = customers.select("customer_id").distinct().withColumn("_c", F.lit(1))
    listings = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_listings"))
    lines = orders.select("row_id", "customer_id", "product_id")
    tagged = lookup_join(lines, known_customers, "customer_id", hot_customers, spread=["row_id"])
    tagged = lookup_join(tagged, listings, "product_id", hot_products, spread=["row_id"])
    row = one_row({
        "conformed_lines": tagged.agg(F.count(F.lit(1))),
        "lines_without_customer": tagged.agg(F.count(F.when(F.col("_c").isNull(), 1))),
        "lines_without_product": tagged.agg(F.count(F.when(F.col("_listings").isNull(), 1))),
        "multi_listed_products": listings.agg(F.count(F.when(F.col("_listings") > 1, 1))),
        "detail_rows": tagged.agg(F.coalesce(F.sum(F.coalesce(F.col("_listings"), F.lit(1))), F.lit(0))),
    })
    return row.select(*[F.col(c).cast("long").alias(c) for c in (
        "conformed_lines", "lines_without_customer", "lines_without_product",
        "multi_listed_products", "detail_rows")])


def product_fanout_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Multi-listed products and the detail rows and profit their extra listings add."""
    listings = (
        products.groupBy("product_id").agg(F.count(F.lit(1)).alias("listings"))
        .where(F.col("listings") >= 2)
    )
    per_product = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(cents("profit")).alias("_cents")
    )
    joined = listings.join(per_product, "product_id", "left")
    extra = F.col("listings") - 1
    lines = F.coalesce(F.col("_lines"), F.lit(0))
    return joined.select(
        "product_id",
        F.col("listings").cast("long"),
        lines.cast("long").alias("lines"),
        (lines * extra).cast("long").alias("extra_detail_rows"),
        (F.coalesce(F.col("_cents"), F.lit(0)) * extra / F.lit(100.0)).alias("extra_profit"),
    )


def profit_reconciliation(orders: DataFrame, details: DataFrame) -> DataFrame:
    """One row checking that every report adds up to the details' profit.

    The star join runs once: the profit summary is stored with the number of
    detail rows of every group and their own sum, and all totals and reports
    read it from there.  Totals are exact sums of cents.
    """
    groups = stored(
        details.groupBy(*gold.SUMMARY_KEYS).agg(
            F.count(F.lit(1)).alias("_rows"), F.sum(cents("profit")).alias("_cents"), sum_cents("profit").alias("total_profit")
        ),
        "profit-summary",
    )
    summary = groups.drop("_rows", "_cents")
    reports = {
        "summary": summary,
        "year": gold.profit_by_year(summary, ordered=False),
        "year_category": gold.profit_by_year_category(summary, ordered=False),
        "customer": gold.profit_by_customer(summary, ordered=False),
        "customer_year": gold.profit_by_customer_year(summary, ordered=False),
    }
    row = one_row({
        "conformed_lines": orders.agg(F.count(F.lit(1))),
        "detail_rows": groups.agg(F.coalesce(F.sum("_rows"), F.lit(0))),
        "details_profit": groups.agg(F.sum("_cents") / F.lit(100.0)),
        **{f"{name}_profit": df.agg(sum_cents(df.columns[-1])) for name, df in reports.items()},
    })
    profits = ["details_profit", *[f"{name}_profit" for name in reports]]
    fanout = F.col("detail_rows") - F.col("conformed_lines")
    agree = F.lit(True)
    for p in profits[1:]:
        agree = agree & F.col(p).eqNullSafe(F.col(profits[0]))
    return row.select(
        F.col("conformed_lines").cast("long"),
        F.col("detail_rows").cast("long"),
        F.greatest(fanout, F.lit(0)).cast("long").alias("fanout_rows"),
        *[F.col(p) for p in profits],
        (agree & (fanout >= 0)).alias("balanced"),
    )


# Text columns of the raw tables that conforming converts, with their parsers.
CONVERTED_COLUMNS = (
    ("order_feed", "Quantity", "whole_number"),
    ("order_feed", "Order_Date", "iso_date"),
    ("order_feed", "Ship_Date", "iso_date"),
    ("customer_sheet", "Postal_Code", "whole_number"),
    ("product_catalog", "Price_per_product", "decimal_number"),
)


def conversion_losses(tables: dict[str, DataFrame]) -> DataFrame:
    """Per converted column: delivered values, and those the lenient parser turns into null.

    One aggregation per table (all its converted columns at once); the
    counts show how much a feed loses to malformed text before any row is
    dropped.
    """
    parsers = {"whole_number": whole_number, "iso_date": iso_date, "decimal_number": decimal_number}
    parts = []
    for table, df in tables.items():
        columns = [(c, parsers[p]) for t, c, p in CONVERTED_COLUMNS if t == table and c in df.columns]
        if not columns:
            continue
        aggs = []
        for i, (column, parse) in enumerate(columns):
            present = F.col(column).isNotNull()
            aggs += [F.count(F.when(present, 1)).alias(f"_n{i}"),
                     F.count(F.when(present & parse(column).isNull(), 1)).alias(f"_l{i}")]
        wide = df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.col(f"_n{i}").alias("values"),
                     F.col(f"_l{i}").alias("lost"))
            for i, (column, _) in enumerate(columns)
        ])
        parts.append(wide.select(F.explode(entries).alias("e")).select(
            F.lit(table).alias("table_name"), "e.column_name", F.col("e.values").cast("long").alias("values"),
            F.col("e.lost").cast("long").alias("lost_values"),
        ))
    report = reduce(DataFrame.unionByName, parts)
    share = F.when(F.col("values") > 0, F.col("lost_values") / F.col("values"))
    return report.withColumn("lost_share", share)
