"""Sales analytics over the conformed order lines, customers and products.

All of them are grouped aggregations with map-side partial aggregation, or
equi-joins between such aggregates, so no step holds a whole group in one
task; a customer placing a large share of the lines is reduced to one
partial record per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import sum_cents
from tillroll.functions.text import lower_text, title_case, trim_spaces
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import count_better, range_cuts
from tillroll.session import checkpoint_dir


def _orders_count() -> Column:
    return F.count_distinct("order_id").alias("orders")


def _revenue() -> Column:
    return F.sum("total_amount").alias("revenue")


def _profit() -> Column:
    return sum_cents("profit").alias("profit")


def sales_by_region_segment(orders: DataFrame, customers: DataFrame, hot_customers=None) -> DataFrame:
    """Lines, orders, revenue and profit per customer (region, segment).

    No product join, so no fan-out; a line with no customer falls into the
    null region and segment.  ``hot_customers`` (see
    :func:`tillroll.operators.joins.lookup_join`) spreads the lines of
    customers holding a large share of them.
    """
    dims = customers.select("customer_id", "region", "segment")
    return (
        lookup_join(orders, dims, "customer_id", hot_customers)
        .groupBy("region", "segment")
        .agg(F.count(F.lit(1)).alias("lines"), _orders_count(), _revenue(), _profit())
    )


def monthly_sales_trend(orders: DataFrame) -> DataFrame:
    """Lines, orders, revenue and profit per order month 'yyyy-MM' (null month a group)."""
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    return orders.groupBy(month).agg(
        F.count(F.lit(1)).alias("lines"), _orders_count(), _revenue(), _profit()
    )


def ship_delay_by_mode(orders: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode: count, mean, min and max."""
    dated = orders.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    delay = F.datediff("ship_date", "order_date")
    return dated.withColumn("_delay", delay).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("_delay").alias("avg_days"),
        F.min("_delay").cast("int").alias("min_days"),
        F.max("_delay").cast("int").alias("max_days"),
    )


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Per customer: first and last order date, orders, lines and revenue."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        _orders_count(),
        F.count(F.lit(1)).alias("lines"),
        _revenue(),
    )


# Recency is measured up to this day.
RFM_AS_OF = dt.date(2025, 1, 1)


def _score(better: str, n: Column) -> Column:
    return (F.lit(5) - F.floor(F.lit(5) * F.col(better) / n)).cast("int")


def rfm_scores(history: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per customer.

    For each measure, k counts the customers with a strictly better value
    (smaller recency, larger frequency and spend) and the score is
    5 - floor(5k / n); ties share a score.  The counts come from
    :func:`tillroll.operators.count_better`, which never sorts all customers
    in one task.
    """
    base = history.where(
        F.col("last_order_date").isNotNull() & F.col("revenue").isNotNull()
    ).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    # Spend is a sum of doubles whose last bits depend on the order partial sums
    # are combined in; the three rankings join back on the values, so the
    # per-customer table is computed once and read from a reliable checkpoint.
    checkpoint_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    n = base.count()
    # Range boundaries for the three rankings, from one quantile pass.
    measures = ["recency_days", "frequency", "monetary"]
    wanted = range_cuts(n)
    found = base.approxQuantile(measures, wanted, 0.2 / (len(wanted) + 1)) if wanted else [[], [], []]
    cuts = dict(zip(measures, found))
    scored = count_better(base, "recency_days", larger_is_better=False, out_col="_kr",
                          cuts=cuts["recency_days"])
    scored = count_better(scored, "frequency", larger_is_better=True, out_col="_kf",
                          cuts=cuts["frequency"])
    scored = count_better(scored, "monetary", larger_is_better=True, out_col="_km",
                          cuts=cuts["monetary"])
    total = F.lit(max(n, 1))
    scored = scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score("_kr", total).alias("r_score"),
        _score("_kf", total).alias("f_score"),
        _score("_km", total).alias("m_score"),
    )
    return scored.withColumn(
        "rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                        F.col("m_score").cast("string"))
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-order cohort and months since the cohort month.

    Lines are first reduced to distinct (customer, month) pairs, so the later
    join and counts work on at most one row per customer and month.
    """
    active = (
        orders.where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    joined = active.join(cohorts, "customer_id")
    months = F.months_between("_month", "_cohort").cast("int").alias("months_since")
    counts = joined.groupBy("_cohort", months).agg(F.count(F.lit(1)).alias("customers"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort"),
        "months_since",
        F.col("customers").cast("long"),
        F.col("cohort_size").cast("long"),
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def discount_band(col: Column) -> Column:
    """'none' (0), 'low' (to 0.2), 'medium' (to 0.5), 'high' (to 1), 'invalid', or null."""
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(col == 0, "none")
        .when((col > 0) & (col <= 0.2), "low")
        .when((col > 0.2) & (col <= 0.5), "medium")
        .when((col > 0.5) & (col <= 1), "high")
        .otherwise("invalid")
    )


def discount_band_profit(orders: DataFrame) -> DataFrame:
    """Lines, revenue, profit and loss-making lines per discount band."""
    return orders.groupBy(discount_band(F.col("discount")).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        _revenue(),
        _profit(),
        F.count(F.when(F.col("profit") < 0, 1)).alias("loss_lines"),
    )


def loss_lines_by_subcategory(details: DataFrame) -> DataFrame:
    """Loss-making detail rows and their total loss per (category, sub_category)."""
    loss = F.col("profit") < 0
    grouped = details.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(loss, 1)).alias("loss_rows"),
        sum_cents(F.when(loss, F.col("profit"))).alias("total_loss"),
    )
    return grouped.where(F.col("loss_rows") > 0).select(
        "category", "sub_category", "rows", "loss_rows", "total_loss",
        (F.col("loss_rows") / F.col("rows")).alias("loss_share"),
    )


def average_order_value_by_segment(orders: DataFrame, customers: DataFrame,
                                   hot_customers=None) -> DataFrame:
    """Orders and average and largest order value per customer segment.

    An order is a distinct (order_id, customer_id); its value sums its lines'
    amounts.  Orders are formed first (one shuffle on the order key), then
    joined to customers, so the join carries one row per order.
    """
    per_order = (
        orders.groupBy("order_id", "customer_id")
        .agg(F.sum("total_amount").alias("_value"))
        .where(F.col("_value").isNotNull())
    )
    dims = customers.select("customer_id", "segment")
    return (
        lookup_join(per_order, dims, "customer_id", hot_customers, spread=["order_id"])
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("_value").alias("avg_order_value"),
            F.max("_value").alias("max_order_value"),
        )
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Conformed customers that no conformed line refers to (an anti-join).

    The lines are reduced to distinct customer ids first (map-side), so a
    customer with a large share of the lines sends one row per task.
    """
    ordering = orders.select("customer_id").distinct()
    return customers.join(ordering, "customer_id", "left_anti").select(
        "customer_id", "customer_name", "segment", "region"
    )


def products_never_ordered(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Listed product ids that no conformed line refers to, with their listing count."""
    listings = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("listings"))
    return listings.join(orders.select("product_id").distinct(), "product_id", "left_anti")


# Order-count buckets of the customer histogram: (label, lowest, highest or None).
ORDER_BUCKETS = (("1", 1, 1), ("2", 2, 2), ("3-5", 3, 5), ("6-10", 6, 10),
                 ("11-50", 11, 50), ("51+", 51, None))


def orders_per_customer_histogram(history: DataFrame) -> DataFrame:
    """Customers and their lines per bucket of order count."""
    orders = F.col("orders")
    bucket = None
    for label, low, high in ORDER_BUCKETS:
        cond = orders >= low if high is None else orders.between(low, high)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    return (
        history.where(orders >= 1)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("lines").cast("long").alias("lines"))
    )


def ship_before_order_report(orders: DataFrame) -> DataFrame:
    """Lines shipped before they were ordered, per ship mode."""
    dated = F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    early = dated & (F.col("ship_date") < F.col("order_date"))
    grouped = orders.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(dated, 1)).alias("dated_lines"),
        F.count(F.when(early, 1)).alias("shipped_before_order"),
    )
    share = F.when(F.col("dated_lines") > 0, F.col("shipped_before_order") / F.col("dated_lines"))
    return grouped.withColumn("share", share)


def price_list_variance(orders: DataFrame, products: DataFrame, hot_products=None) -> DataFrame:
    """Charged prices against list prices, per product with both.

    List prices are reduced to (min, max) per product before the join, so
    the join adds two columns to each line and never fans out.
    """
    lists = (
        products.where(F.col("price_per_product").isNotNull())
        .groupBy("product_id")
        .agg(F.min("price_per_product").alias("min_list_price"),
             F.max("price_per_product").alias("max_list_price"))
    )
    priced = lookup_join(orders.select("row_id", "product_id", "price"), lists, "product_id", hot_products, spread=["row_id"])
    lines = priced.where(F.col("max_list_price").isNotNull())
    return lines.groupBy("product_id", "min_list_price", "max_list_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("price").alias("avg_price"),
        F.count(F.when(F.col("price") > F.col("max_list_price"), 1)).alias("lines_above_list"),
        F.count(F.when(F.col("price") < F.col("min_list_price"), 1)).alias("lines_below_list"),
    ).select("product_id", "lines", "avg_price", "min_list_price", "max_list_price",
             "lines_above_list", "lines_below_list")


def customer_contact_standardize(customers: DataFrame) -> DataFrame:
    """Names trimmed and title-cased, e-mails trimmed and lower-cased, per customer."""
    return customers.select(
        "customer_id",
        title_case(trim_spaces("customer_name")).alias("customer_name"),
        lower_text(trim_spaces("email")).alias("email"),
    )


def profit_margin_by_category_year(details: DataFrame) -> DataFrame:
    """Revenue, profit and margin (profit over revenue) per order year and category.

    Over order details, fan-out copies included, so the margin matches the
    published profit figures.  Margin is null when revenue is null or 0.
    """
    grouped = details.groupBy("year", "category").agg(
        F.count(F.lit(1)).alias("rows"), _revenue(), _profit()
    )
    margin = F.when(F.col("revenue") != 0, F.col("profit") / F.col("revenue"))
    return grouped.withColumn("margin", margin)


def returning_customers_by_year(orders: DataFrame) -> DataFrame:
    """Per order year: ordering customers, and those who had ordered in an earlier year.

    Lines are reduced to distinct (customer, year) pairs first; each
    customer's first year comes from one aggregate over those pairs.
    """
    active = orders.where(F.col("year").isNotNull()).select("customer_id", "year").distinct()
    first = active.groupBy("customer_id").agg(F.min("year").alias("_first"))
    tagged = active.join(first, "customer_id")
    per_year = tagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_first") < F.col("year"), 1)).alias("returning"),
    )
    return per_year.withColumn("returning_share", F.col("returning") / F.col("customers"))


def region_year_profit_margin(details: DataFrame, customers: DataFrame, hot_customers=None) -> DataFrame:
    """Revenue, profit and margin per customer region and order year.

    Over order details (fan-out copies included, as published), each row
    placed in its customer's region; lines of unknown customers form the null
    region.  Margin is profit over revenue, null when revenue is null or 0.
    """
    regions = customers.select("customer_id", "region")
    placed = lookup_join(details, regions, "customer_id", hot_customers)
    grouped = placed.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("rows"), _revenue(), _profit()
    )
    return grouped.withColumn(
        "margin", F.when(F.col("revenue") != 0, F.col("profit") / F.col("revenue"))
    )


def customer_first_purchase_category(details: DataFrame, hot_customers=None) -> DataFrame:
    """Categories of each customer's first order day against those bought later.

    Over dated order-detail rows.  first_categories: distinct categories
    bought on the customer's first order date; later_categories: those bought
    on later dates; new_later_categories: how many later categories were not
    in the first purchase.  Lists are sorted by code point and are bounded by
    the category vocabulary, so no customer's lines are gathered in one place.
    """
    lines = details.where(F.col("order_date").isNotNull()).select("customer_id", "order_date", "category")
    first = lines.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    placed = lookup_join(lines, first, "customer_id", hot_customers)
    on_first = F.col("order_date") == F.col("first_order_date")
    grouped = placed.groupBy("customer_id", "first_order_date").agg(
        F.array_sort(F.collect_set(F.when(on_first, F.col("category")))).alias("first_categories"),
        F.array_sort(F.collect_set(F.when(~on_first, F.col("category")))).alias("later_categories"),
    )
    return grouped.withColumn(
        "new_later_categories",
        F.size(F.array_except("later_categories", "first_categories")).cast("long"),
    )
