"""Each job with reference SQL, compared with DuckDB over the same Parquet tables."""

import pytest

from compare import duck_connection, mismatches
from tillroll.plans import behaviour_sql, conform_sql, gold_sql, jobs, reviews_sql, rules_sql, sales_sql

# Jobs over the conformed layers, compared on sf0.01.
CONFORMED = {
    jobs.conform_orders: conform_sql.CONFORMED_ORDERS_SQL,
    jobs.conform_customers: conform_sql.CONFORMED_CUSTOMERS_SQL,
    jobs.conform_products: conform_sql.CONFORMED_PRODUCTS_SQL,
    jobs.order_details: gold_sql.ORDER_DETAILS_SQL,
    jobs.order_details_no_fanout: gold_sql.ORDER_DETAILS_NO_FANOUT_SQL,
    jobs.profit_summary: gold_sql.PROFIT_SUMMARY_SQL,
    jobs.profit_by_year: gold_sql.PROFIT_BY_YEAR_SQL,
    jobs.profit_by_year_category: gold_sql.PROFIT_BY_YEAR_CATEGORY_SQL,
    jobs.profit_by_customer: gold_sql.PROFIT_BY_CUSTOMER_SQL,
    jobs.profit_by_customer_year: gold_sql.PROFIT_BY_CUSTOMER_YEAR_SQL,
    jobs.profit_rollup_year_category: gold_sql.PROFIT_ROLLUP_YEAR_CATEGORY_SQL,
    jobs.profit_pivot_year_category: gold_sql.PROFIT_PIVOT_YEAR_CATEGORY_SQL,
    jobs.top_customers_per_year: gold_sql.TOP_CUSTOMERS_PER_YEAR_SQL,
    jobs.yoy_profit_by_category: gold_sql.YOY_PROFIT_BY_CATEGORY_SQL,
    jobs.category_share_by_year: gold_sql.CATEGORY_SHARE_BY_YEAR_SQL,
    jobs.running_profit_by_customer: gold_sql.RUNNING_PROFIT_BY_CUSTOMER_SQL,
    jobs.partitioned_summary_write: gold_sql.PARTITIONED_SUMMARY_2023_SQL,
    jobs.refresh_full: gold_sql.PROFIT_SUMMARY_SQL,
    **{getattr(jobs, n): getattr(sales_sql, f"{n.upper()}_SQL") for n in (
        "sales_by_region_segment", "monthly_sales_trend", "ship_delay_by_mode", "customer_order_history",
        "rfm_scores", "cohort_retention", "discount_band_profit", "loss_lines_by_subcategory",
        "average_order_value_by_segment", "customers_without_orders", "products_never_ordered",
        "orders_per_customer_histogram", "ship_before_order_report", "price_list_variance",
        "customer_contact_standardize", "quarantine_orders", "join_coverage", "product_fanout_report",
        "profit_reconciliation", "basket_pairs", "profit_margin_by_category_year",
        "returning_customers_by_year", "region_year_profit_margin",
        "customer_first_purchase_category")},
    **{getattr(jobs, n): getattr(reviews_sql, f"{n.upper()}_SQL") for n in (
        "promised_ship_days_breaches", "order_size_distribution", "product_abc_classes",
        "unmatched_id_suggestions", "monthly_close_profit", "duplicate_customers",
        "revenue_change_drivers")},
    **{getattr(jobs, n): getattr(behaviour_sql, f"{n.upper()}_SQL") for n in (
        "customer_buying_streaks", "open_orders_per_day", "repeat_purchase_price_change", "unusual_net_prices")},
}

# Jobs over the raw tables only; also compared on the odd tables (nulls, repeats).
RAW = {
    **{getattr(jobs, n): getattr(rules_sql, f"{n.upper()}_SQL") for n in (
        "normalize_names", "rename_by_map", "cast_columns", "fill_defaults", "require_values",
        "filter_above", "primary_key_check", "text_trim", "text_lower", "text_title", "parse_dates",
        "order_year", "round_values", "net_amount", "column_profile")},
    **{getattr(jobs, n): getattr(sales_sql, f"{n.upper()}_SQL") for n in (
        "redelivered_rows_report", "late_arrivals_report", "postal_code_audit", "conversion_losses")},
    jobs.table_round_trip: "SELECT * FROM product_catalog",
}

ORDERED = {jobs.profit_by_year, jobs.profit_by_year_category, jobs.profit_by_customer,
           jobs.profit_by_customer_year, jobs.profit_summary}


def _check(spark, data_dir, job, sql):
    con = duck_connection(data_dir)
    expected = con.execute(sql).fetchall()
    got = job(spark, data_dir).collect()
    assert not mismatches(got, expected), mismatches(got, expected)
    if job in ORDERED:
        assert not mismatches(got, expected, ordered=True)


@pytest.mark.parametrize("job", list(CONFORMED), ids=lambda j: j.__name__)
def test_conformed_jobs_match_reference_sql(spark, sf01, job):
    _check(spark, sf01, job, CONFORMED[job])


@pytest.mark.parametrize("job", list(RAW), ids=lambda j: j.__name__)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_raw_jobs_match_reference_sql(spark, data_root, dataset, job):
    _check(spark, f"{data_root}/{dataset}", job, RAW[job])
