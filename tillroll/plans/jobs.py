"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads ``order_feed``, ``customer_sheet`` and/or
``product_catalog`` from ``data_dir`` (one Parquet file each), runs its plan
over the whole tables and returns the result as a DataFrame.  Jobs that
publish a table write it through a :class:`tillroll.sources.TableStore`
(by default under the session's warehouse) and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit, columns, quality
from tillroll.plans import audits, baskets, behaviour, erasure, gold, models, recommend, refresh, reviews, rules, sales, similar_names, sketches, star
from tillroll.plans.contracts import RAW_CONTRACTS, RAW_KEYS
from tillroll.plans.mart import Mart
from tillroll.session import stored
from tillroll.sources.raw import RAW_TABLES, read_raw
from tillroll.sources.tables import TableStore


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store if store is not None else TableStore.for_session(spark)


def _publish(spark: SparkSession, df: DataFrame, name: str, store: TableStore | None) -> DataFrame:
    return _store(spark, store).write(df, name)


# --- silver -----------------------------------------------------------------


def conform_orders(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Conform raw order lines and publish them as ``silver_orders``."""
    return _publish(spark, Mart(spark, data_dir).orders, "silver_orders", store)


def conform_customers(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Conform the raw customer sheet and publish it as ``silver_customers``."""
    return _publish(spark, Mart(spark, data_dir).customers, "silver_customers", store)


def conform_products(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Conform the raw product list and publish it as ``silver_products``."""
    return _publish(spark, Mart(spark, data_dir).products, "silver_products", store)


def order_details(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Join conformed lines, customers and products; publish ``silver_order_details``."""
    return _publish(spark, Mart(spark, data_dir).details, "silver_order_details", store)


def order_details_no_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order details with one listing per product, so each line appears once."""
    return Mart(spark, data_dir).details_no_fanout


# --- gold -------------------------------------------------------------------


def profit_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Sum detail profit per year, customer and sub-category; publish ``gold_aggregate_profit``."""
    summary = _publish(spark, Mart(spark, data_dir).summary, "gold_aggregate_profit", store)
    return summary.orderBy("year", "customer_id", "category", "sub_category")


def _summary(spark: SparkSession, data_dir: str, store: TableStore | None) -> DataFrame:
    """The gold summary: the published table when ``store`` is given, else built from raw."""
    if store is not None:
        return store.read("gold_aggregate_profit")
    return Mart(spark, data_dir).summary


def _product_groups(spark: SparkSession, data_dir: str, store: TableStore | None) -> DataFrame:
    """What reports without customers need: the published summary, or sums per product group."""
    return _summary(spark, data_dir, store) if store is not None else Mart(spark, data_dir).product_groups


def profit_by_year(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Report: profit per order year.

    With ``store`` the report reads the published gold table, as a report
    scheduled after a refresh would; otherwise it builds the summary from
    the raw tables in ``data_dir``.  The same holds for the other three
    summary reports.
    """
    return gold.profit_by_year(_product_groups(spark, data_dir, store))


def profit_by_year_category(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Report: profit per order year and product category."""
    return gold.profit_by_year_category(_product_groups(spark, data_dir, store))


def profit_by_customer(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Report: all-time profit per customer, most profitable first."""
    return gold.profit_by_customer(_summary(spark, data_dir, store))


def profit_by_customer_year(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Report: profit per customer and order year."""
    return gold.profit_by_customer_year(_summary(spark, data_dir, store))


def profit_rollup_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit by year and category with year subtotals and a grand total."""
    return gold.profit_rollup_year_category(Mart(spark, data_dir).product_groups)


def profit_pivot_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per year with one column per product category."""
    return gold.profit_pivot_year_category(Mart(spark, data_dir).product_groups)


def top_customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most profitable customers of each order year, ties kept."""
    return gold.top_customers_per_year(Mart(spark, data_dir).summary, 10)


def yoy_profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year profit change per product category."""
    return gold.yoy_profit_by_category(Mart(spark, data_dir).by_year_category)


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product category's share of the year's profit."""
    return gold.category_share_by_year(Mart(spark, data_dir).by_year_category)


def running_profit_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's cumulative profit across order years."""
    return gold.running_profit_by_customer(Mart(spark, data_dir).by_customer_year)


# --- star-join building blocks over raw tables ------------------------------


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines with the matching customer's name and country."""
    mart = Mart(spark, data_dir)
    return star.join_customers(mart.raw_orders, mart.raw_customers)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines with the matching listings' category and sub-category."""
    mart = Mart(spark, data_dir)
    return star.join_products(mart.raw_orders, mart.raw_products)


# --- rules over the raw tables ----------------------------------------------

# Ordered renames applied to the customer sheet: chained, absent names ignored.
CUSTOMER_RENAMES = (
    ("Customer_Name", "name"),
    ("name", "full_name"),
    ("Segment", "segment"),
    ("Fax", "fax"),
)

# Casts applied to the order feed at once.
ORDER_FEED_CASTS = {"Quantity": "long", "Profit": "decimal(14,4)", "Row_ID": "string"}


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw column name with its normalized form."""
    return rules.name_map(spark, {t: _raw(spark, data_dir, t) for t in RAW_TABLES})


def rename_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer sheet with columns renamed by an ordered, chained map."""
    return columns.rename_by_map(_raw(spark, data_dir, "customer_sheet"), CUSTOMER_RENAMES)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed with Quantity, Profit and Row_ID cast at once, bad values null."""
    return columns.cast_columns(_raw(spark, data_dir, "order_feed"), ORDER_FEED_CASTS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product list with missing Category and Sub_Category set to 'Unknown'."""
    return columns.fill_defaults(
        _raw(spark, data_dir, "product_catalog"), {"Category": "Unknown", "Sub_Category": "Unknown"}
    )


def require_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines carrying all three business ids."""
    return quality.require_values(
        _raw(spark, data_dir, "order_feed"), ["Order_ID", "Customer_ID", "Product_ID"]
    )


def filter_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines priced strictly above zero."""
    return quality.filter_above(_raw(spark, data_dir, "order_feed"), "Price", 0)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order line per Row_ID."""
    return quality.dedupe_by_key(_raw(spark, data_dir, "order_feed"), ["Row_ID"])


def primary_key_check(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    """Key profile of each raw table; with ``gate`` a failing key fails the job."""
    tables = {t: (_raw(spark, data_dir, t), RAW_KEYS[t]) for t in RAW_TABLES}
    return rules.key_report(tables, gate=gate)


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """First mismatch of each raw table's schema with its declared contract."""
    tables = {t: (_raw(spark, data_dir, t), RAW_CONTRACTS[t]) for t in RAW_TABLES}
    return rules.schema_report(spark, tables)


def land_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer sheet landed as bronze with source tag 'ERP'."""
    return audit.land_with_audit(_raw(spark, data_dir, "customer_sheet"), "ERP")


def text_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer name, e-mail and address with outer spaces removed."""
    return rules.trim_contact_text(_raw(spark, data_dir, "customer_sheet"))


def text_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer e-mail addresses lower-cased."""
    return rules.lower_email(_raw(spark, data_dir, "customer_sheet"))


def text_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names title-cased, only a space starting a word."""
    return rules.title_case_names(_raw(spark, data_dir, "customer_sheet"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with order and ship dates parsed from yyyy-MM-dd."""
    return rules.parse_order_dates(_raw(spark, data_dir, "order_feed"))


def order_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each order line's order date."""
    return rules.order_year(_raw(spark, data_dir, "order_feed"))


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line profit rounded to two places, half away from zero."""
    return rules.rounded_profit(_raw(spark, data_dir, "order_feed"))


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount of each raw order line."""
    return rules.net_amount(_raw(spark, data_dir, "order_feed"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every column of the raw tables."""
    profiles = [quality.column_profile(_raw(spark, data_dir, t), t) for t in RAW_TABLES]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


# --- sales analytics --------------------------------------------------------


def sales_by_region_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, lines and orders per customer region and segment."""
    mart = Mart(spark, data_dir)
    orders, customers = mart.conformed("orders", "customers")
    return sales.sales_by_region_segment(orders, customers, lambda: mart.hot("Customer_ID"))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, orders, revenue and profit by order month."""
    return sales.monthly_sales_trend(Mart(spark, data_dir).orders)


def ship_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per ship mode."""
    return sales.ship_delay_by_mode(Mart(spark, data_dir).orders)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order, orders, lines and revenue per customer."""
    return sales.customer_order_history(Mart(spark, data_dir).orders)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of every ordering customer."""
    return sales.rfm_scores(sales.customer_order_history(Mart(spark, data_dir).orders))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-order cohort and month offset."""
    return sales.cohort_retention(Mart(spark, data_dir).orders)


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and profit per discount band."""
    return sales.discount_band_profit(Mart(spark, data_dir).orders)


def loss_lines_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss-making detail rows per category and sub-category."""
    return sales.loss_lines_by_subcategory(Mart(spark, data_dir).product_details)


def average_order_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and average order value per customer segment."""
    mart = Mart(spark, data_dir)
    orders, customers = mart.conformed("orders", "customers")
    return sales.average_order_value_by_segment(orders, customers, lambda: mart.hot("Customer_ID"))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed customers with no conformed order line."""
    orders, customers = Mart(spark, data_dir).conformed("orders", "customers")
    return sales.customers_without_orders(customers, orders)


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed products no conformed order line refers to."""
    orders, products = Mart(spark, data_dir).conformed("orders", "products")
    return sales.products_never_ordered(products, orders)


def orders_per_customer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per bucket of order count."""
    history = sales.customer_order_history(Mart(spark, data_dir).orders)
    return sales.orders_per_customer_histogram(history)


def ship_before_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed lines shipped before they were ordered, per ship mode."""
    return sales.ship_before_order_report(Mart(spark, data_dir).orders)


def price_list_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged prices against list prices per product."""
    mart = Mart(spark, data_dir)
    orders, products = mart.conformed("orders", "products")
    return sales.price_list_variance(orders, products, lambda: mart.hot("Product_ID"))


def customer_contact_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed customers' names and e-mails standardized for contact use."""
    return sales.customer_contact_standardize(Mart(spark, data_dir).customers)


def profit_margin_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per order year and product category."""
    return sales.profit_margin_by_category_year(Mart(spark, data_dir).product_details)


def region_year_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per customer region and order year."""
    mart = Mart(spark, data_dir)
    return sales.region_year_profit_margin(mart.product_details, mart.customers, lambda: mart.hot("Customer_ID"))


def customer_first_purchase_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of each customer's first order day against those bought later."""
    mart = Mart(spark, data_dir)
    return sales.customer_first_purchase_category(mart.product_details, lambda: mart.hot("Customer_ID"))


def returning_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering customers per year and how many of them had ordered in an earlier year."""
    return sales.returning_customers_by_year(Mart(spark, data_dir).orders)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's yearly revenue change by prices, volumes, new and dropped products."""
    return reviews.revenue_change_drivers(Mart(spark, data_dir).details_no_fanout)


def misspelt_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customers of one state whose names are one or two edits apart."""
    return similar_names.misspelt_customers(Mart(spark, data_dir).customers)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-categories that many customers buy one after another."""
    return behaviour.purchase_sequences(Mart(spark, data_dir).product_details)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer, learned from the lines before July 2024."""
    return recommend.product_recommendations(Mart(spark, data_dir).orders, dt.date(2024, 7, 1))


# --- audits -----------------------------------------------------------------


def quarantine_orders(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Raw order lines conforming drops, with the rule each breaks.

    Runs the order key gate first, so it fails exactly when conforming
    would, and publishes ``silver_orders_quarantine`` beside the conformed
    orders.
    """
    mart = Mart(spark, data_dir)
    mart.orders  # the key gate: fails the job as conforming would
    return _publish(spark, audits.quarantine_orders(mart.raw_orders), "silver_orders_quarantine", store)


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered values per converted column and how many the lenient parsers turn into null."""
    return audits.conversion_losses({t: _raw(spark, data_dir, t) for t in RAW_TABLES})


def redelivered_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once: copies, versions and files per Row_ID."""
    return audits.redelivered_rows_report(_raw(spark, data_dir, "order_feed"))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month, lines that arrived more than a week after their order."""
    return audits.late_arrivals_report(_raw(spark, data_dir, "order_feed"))


def postal_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer postal codes that the numeric conversion changes or loses."""
    return audits.postal_code_audit(_raw(spark, data_dir, "customer_sheet"))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How conformed lines match customers and products: orphans and fan-out."""
    mart = Mart(spark, data_dir)
    orders, customers, products = mart.conformed("orders", "customers", "products")
    return audits.join_coverage(orders, customers, products,
                                lambda: mart.hot("Customer_ID"), lambda: mart.hot("Product_ID"))


def product_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-listed products and what their extra listings add to the details."""
    orders, products = Mart(spark, data_dir).conformed("orders", "products")
    return audits.product_fanout_report(orders, products)


def profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every report adds up to the order details' profit."""
    mart = Mart(spark, data_dir)
    mart.conform_everything()
    # The line count and the star join both start from these rows.
    mart.orders = stored(mart.orders, "conformed-orders")
    return audits.profit_reconciliation(mart.orders, mart.details)


# --- periodic reviews -------------------------------------------------------


def promised_ship_days_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines shipped later than usual for their ship mode, per mode and month."""
    return reviews.promised_ship_days_breaches(Mart(spark, data_dir).orders)


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer segment and bucket of line count and value."""
    mart = Mart(spark, data_dir)
    orders, customers = mart.conformed("orders", "customers")
    return reviews.order_size_distribution(orders, customers, lambda: mart.hot("Customer_ID"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in classes A, B and C by their part in total revenue."""
    return reviews.product_abc_classes(Mart(spark, data_dir).orders)


def unmatched_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown customer and product ids on order lines, with the ids probably meant."""
    orders, customers, products = Mart(spark, data_dir).conformed("orders", "customers", "products")
    return reviews.unmatched_id_suggestions(orders, customers, products)


def monthly_close_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per order year as known at each month's close, and how it changed since the last."""
    mart = Mart(spark, data_dir)
    mart.conform_everything()
    return reviews.monthly_close_profit(mart.orders, mart.products, mart.raw_orders)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of customer ids that belong to one customer."""
    return reviews.duplicate_customers(Mart(spark, data_dir).customers)


# --- behaviour and prices ----------------------------------------------------


def customer_buying_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of months in which a customer ordered."""
    return behaviour.customer_buying_streaks(Mart(spark, data_dir).orders)


def open_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders taken but not yet shipped on each day, with their value."""
    return behaviour.open_orders_per_day(Mart(spark, data_dir).orders)


def repeat_purchase_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices changed, per product, for customers who bought it again."""
    return behaviour.repeat_purchase_price_change(Mart(spark, data_dir).orders)


def unusual_net_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose price after discount is far from the product's usual one."""
    return behaviour.unusual_net_prices(Mart(spark, data_dir).orders)


# --- approximate and sampled views ------------------------------------------


def approx_distinct_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per order year."""
    return sketches.approx_distinct_customers_by_year(Mart(spark, data_dir).orders)


def approx_profit_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate profit quantiles of detail rows per category."""
    return sketches.approx_profit_quantiles_by_category(Mart(spark, data_dir).product_details)


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products carrying at least half a percent of conformed lines."""
    return sketches.heavy_hitter_products(Mart(spark, data_dir).orders)


def sample_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent random sample of conformed lines."""
    return sketches.sample_order_lines(Mart(spark, data_dir).orders)


# --- baskets ----------------------------------------------------------------


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two sub-categories are bought in the same order."""
    return baskets.basket_pairs(Mart(spark, data_dir).product_details)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-category sets bought together in at least 0.2% of orders."""
    return baskets.frequent_itemsets(Mart(spark, data_dir).product_details)


# --- publishing ------------------------------------------------------------


def refresh_full(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Full refresh of bronze, silver and gold from the three raw tables."""
    mart = Mart(spark, data_dir)
    gold_table = refresh.refresh(
        _store(spark, store), mart.raw_orders, mart.raw_customers, mart.raw_products
    )
    return gold_table.orderBy("year", "customer_id", "category", "sub_category")


def refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the refresh after a stopped run; compare every table with a clean run."""
    mart = Mart(spark, data_dir)
    token = uuid.uuid4().hex[:10]
    base = TableStore.for_session(spark).location
    rerun = TableStore(spark, f"{base}_rerun_{token}", f"retail_rerun_{token}")
    clean = TableStore(spark, f"{base}_clean_{token}", f"retail_clean_{token}")
    return refresh.rerun_report(
        spark, rerun, clean, mart.raw_orders, mart.raw_customers, mart.raw_products
    )


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables, then erase the customers whose id ends in 7 from them."""
    mart, token = Mart(spark, data_dir), uuid.uuid4().hex[:10]
    store = TableStore(spark, f"{TableStore.for_session(spark).location}_erasure_{token}", f"retail_erasure_{token}")
    refresh.refresh(store, mart.raw_orders, mart.raw_customers, mart.raw_products)
    requested = store.read("silver_customers").where("customer_id LIKE '%7'").select("customer_id")
    return erasure.erase_customers(store, requested).drop("ingestion_time", "source_system")


def table_round_trip(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the product list under a name twice and scan it back."""
    return refresh.table_round_trip(
        _store(spark, store), _raw(spark, data_dir, "product_catalog"), "product_catalog_copy"
    )


def partitioned_summary_write(spark: SparkSession, data_dir: str,
                              store: TableStore | None = None) -> DataFrame:
    """Store the profit summary partitioned by year; read back 2023 only."""
    return refresh.partitioned_summary_write(
        _store(spark, store), Mart(spark, data_dir).summary, 2023
    )


# --- learning ---------------------------------------------------------------


def line_profit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted profit of held-out conformed lines from a model fitted on the rest."""
    return models.line_profit_regression(Mart(spark, data_dir).orders)


def customer_segmentation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of ordering customers by recency, frequency and spend."""
    return models.customer_segmentation_clusters(
        sales.customer_order_history(Mart(spark, data_dir).orders)
    )


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted customer segment from purchase behaviour."""
    mart = Mart(spark, data_dir)
    orders, customers, products = mart.conformed("orders", "customers", "products")
    return models.segment_classifier(orders, customers, products,
                                     hot_products=lambda: mart.hot("Product_ID"))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per category with a three-month forecast."""
    mart = Mart(spark, data_dir)
    orders, products = mart.conformed("orders", "products")
    return models.monthly_sales_forecast(orders, products, hot_products=lambda: mart.hot("Product_ID"))
