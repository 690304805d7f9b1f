"""Periodic reviews of the mart: delivery promises, order sizes, product classes,
unknown ids, month-end closes and customers registered twice.

Lines are reduced to one row per order, product, id or month before they meet
another table, so a customer or product with a large share of all lines costs
one partial record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents
from tillroll.functions.text import lower_text, trim_spaces
from tillroll.operators.components import connected_components
from tillroll.operators.joins import hot_keys, lookup_join
from tillroll.operators.ranking import count_better
from tillroll.plans.audits import delivery_date
from tillroll.session import stored


def loose_form(text: Column | str) -> Column:
    """Text without outer white space (spaces, tabs, line breaks), lower-cased."""
    return lower_text(F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\r\n")))


def promised_ship_days_breaches(orders: DataFrame) -> DataFrame:
    """Lines shipped later than their ship mode's usual delay, per mode and order month.

    Over lines with both dates.  Modes are compared without case and outer
    spaces.  A mode's usual delay is the smallest number of days that at least
    half of all its lines do not exceed.
    """
    delay = F.datediff("ship_date", "order_date")
    counts = (
        orders.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .groupBy(lower_text(trim_spaces("ship_mode")).alias("ship_mode"),
                 F.date_format("order_date", "yyyy-MM").alias("month"), delay.alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per mode and number of days from here on.
    mode = Window.partitionBy("ship_mode")
    per_delay = counts.groupBy("ship_mode", "delay").agg(F.sum("n").alias("n")).select(
        "ship_mode", "delay", F.sum("n").over(mode.orderBy("delay")).alias("upto"), F.sum("n").over(mode).alias("all")
    )
    usual = per_delay.where(2 * F.col("upto") >= F.col("all")).groupBy(F.col("ship_mode").alias("mode")).agg(
        F.min("delay").cast("int").alias("usual_days")
    )
    late = F.coalesce(F.sum(F.when(F.col("delay") > F.col("usual_days"), F.col("n"))), F.lit(0))
    return (
        counts.join(usual, F.col("ship_mode").eqNullSafe(F.col("mode")))
        .groupBy("ship_mode", "month", "usual_days")
        .agg(F.sum("n").alias("lines"), late.alias("late_lines"))
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )


def order_size_distribution(orders: DataFrame, customers: DataFrame, hot_customers=None) -> DataFrame:
    """Orders per customer segment, bucket of line count and bucket of order value.

    An order is a distinct (order_id, customer_id); its value sums its lines'
    amounts in whole cents.  Unknown customers and segments form the null
    segment, and an order without any amount has a null value bucket.
    """
    per_order = orders.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents("total_amount")).alias("value")
    )
    lines, value = F.col("lines"), F.col("value")
    line_bucket = F.when(lines == 1, "1").when(lines == 2, "2").when(lines <= 5, "3-5").otherwise("6+")
    value_bucket = (
        F.when(value < 50_00, "under 50").when(value < 200_00, "50-199.99")
        .when(value < 1000_00, "200-999.99").when(value.isNotNull(), "1000+")
    )
    sized = lookup_join(
        per_order, customers.select("customer_id", "segment"), "customer_id", hot_customers, spread=["order_id"]
    )
    return sized.groupBy(
        "segment", line_bucket.alias("line_bucket"), value_bucket.alias("value_bucket")
    ).agg(F.count(F.lit(1)).alias("orders"))


def product_abc_classes(orders: DataFrame) -> DataFrame:
    """Products in classes A, B and C by their part in total revenue.

    ``better_share`` is the part of all positive revenue that products with a
    strictly greater revenue bring: below 0.8 a product is in class A, below
    0.95 in B, else in C, as are products without positive revenue.
    """
    revenue = stored(orders.groupBy("product_id").agg(F.sum(cents("total_amount")).alias("_cents")), "product-revenue")
    earning = revenue.withColumn("_earned", F.when(F.col("_cents") > 0, F.col("_cents")))
    total = earning.agg(F.sum("_earned")).scalar()
    ranked = count_better(earning, "_earned", larger_is_better=True, out_col="_better", weight=F.col("_earned"))
    ranked = ranked.withColumn("better_share", F.when(F.col("_earned").isNotNull(), F.col("_better") / total))
    share = F.col("better_share")
    return ranked.select(
        "product_id", (F.col("_cents") / F.lit(100.0)).alias("revenue"), "better_share",
        F.when(share < 0.8, "A").when(share < 0.95, "B").otherwise("C").alias("class"),
    )


def unmatched_id_suggestions(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Unknown ids on order lines, with the listed id that was probably meant.

    ``candidates`` counts the listed ids that equal the unknown one without
    case and outer white space; a single candidate is the suggestion.
    """

    def unmatched(entity: str, key: str, listed: DataFrame) -> DataFrame:
        known = listed.select(key).distinct()
        forms = known.groupBy(loose_form(key).alias("_form")).agg(
            F.count(F.lit(1)).alias("candidates"), F.min(key).alias("_least")
        )
        per_id = orders.groupBy(key).agg(F.count(F.lit(1)).alias("lines"), F.sum(cents("profit")).alias("_cents"))
        missing = per_id.join(known, key, "left_anti").withColumn("_form", loose_form(key))
        return missing.join(forms, "_form", "left").select(
            F.lit(entity).alias("entity"), F.col(key).alias("unmatched_id"), "lines",
            (F.col("_cents") / F.lit(100.0)).alias("profit"),
            F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("_least")).alias("suggested_id"),
        )

    return unmatched("customer", "customer_id", customers).unionByName(unmatched("product", "product_id", products))


def monthly_close_profit(orders: DataFrame, products: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Profit per order year as known at the close of every delivery month.

    Each close counts the lines delivered up to and including its month, with
    all listings of their products; lines without a valid delivery date count
    from the first close on.  ``change`` is the difference to the close before.
    """
    month = F.date_format(delivery_date("source_file"), "yyyy-MM")
    sums = orders.groupBy("product_id", "year", F.coalesce(month, F.lit("")).alias("month")).agg(
        F.sum(cents("profit")).alias("_cents")
    )
    listings = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_listings"))
    delivered = sums.join(listings, "product_id", "left").groupBy("year", "month").agg(
        F.sum(F.col("_cents") * F.coalesce("_listings", F.lit(1))).alias("_cents")
    )
    # One row per year and month from here on.
    closes = raw_orders.select(month.alias("month")).distinct().agg(F.collect_list("month")).scalar()
    opened = delivered.groupBy("year").agg(F.min("month").alias("_first")).withColumn("_closes", closes)
    open_months = opened.select(
        "year", F.explode(F.filter("_closes", lambda m: m >= F.col("_first"))).alias("month"),
        F.lit(None).cast("long").alias("_cents"),
    )
    upto = Window.partitionBy("year").orderBy("month")
    known = (
        delivered.unionByName(open_months).groupBy("year", "month").agg(F.sum("_cents").alias("_cents"))
        .withColumn("_known", F.sum("_cents").over(upto)).where("month <> ''")
    )
    return known.select(
        F.col("month").alias("close_month"), "year", (F.col("_known") / F.lit(100.0)).alias("total_profit"),
        ((F.col("_known") - F.lag("_known").over(upto)) / F.lit(100.0)).alias("change"),
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers registered under several ids, as groups named by their least id.

    Two customers are linked by an equal e-mail address, or by an equal name
    and address, without case and outer white space; empty values link nobody.
    Customers linked through others belong to the same group.
    """
    value = lambda c: F.nullif(loose_form(c), F.lit(""))
    name, address = value("customer_name"), value("address")
    keys = customers.select("customer_id", F.explode(F.array(
        F.concat(F.lit("email "), value("email")),
        F.concat(F.lit("home "), F.length(name).cast("string"), F.lit(" "), name, address),
    )).alias("key")).where("key is not null")
    # Everyone with a key is linked to the least of them, not to each other.
    least = keys.groupBy("key").agg(F.min("customer_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = lookup_join(keys, least.drop("n"), "key", lambda: hot_keys(keys, "key"), spread=["customer_id"])
    groups = connected_components(links.select("a", F.col("customer_id").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    sized = lookup_join(groups, sizes, "component", lambda: hot_keys(groups, "component"), spread=["id"])
    return sized.select(F.col("id").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


def revenue_change_drivers(details: DataFrame) -> DataFrame:
    """Each category's revenue change from the year before, split into four causes.

    Products sold in one of the two years only count as new or dropped.  For
    the others, more units at the old unit revenue are the volume effect, and
    the rest is the price effect.  ``details`` holds every line once; lines
    without a year or amount do not count.  A year has rows only if the year
    before occurs in the data too.
    """
    sold = details.where(F.col("year").isNotNull() & F.col("total_amount").isNotNull()).groupBy(
        "category", "product_id", "year"
    ).agg(F.sum(cents("total_amount")).alias("revenue"), F.sum("quantity").alias("units"))
    # One row per product and year from here on: each counts for its own year and for the next.
    before = sold.select("category", "product_id", (F.col("year") + 1).alias("year"),
                         F.col("revenue").alias("old_revenue"), F.col("units").alias("old_units"))
    years = sold.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    both = sold.join(before, ["category", "product_id", "year"], "full").join(F.broadcast(compared), "year", "left_semi")
    new, old = F.col("revenue"), F.col("old_revenue")
    volume = (F.col("units") - F.col("old_units")) * old / F.col("old_units")
    amount_of = lambda value: F.coalesce(F.sum(value), F.lit(0)) / F.lit(100.0)
    return both.groupBy("category", "year").agg(
        amount_of(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).alias("revenue_change"),
        amount_of(F.when(old.isNull(), new)).alias("new_products"),
        amount_of(F.when(new.isNull(), -old)).alias("dropped_products"),
        amount_of(volume).alias("volume_effect"),
        amount_of(new - old - volume).alias("price_effect"),
    )
