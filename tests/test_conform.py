"""Conforming, the star join and the summary on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import KeyCheckError
from tillroll.plans import conform, gold, star

ORDER_COLUMNS = ("Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
                 "Product ID", "Quantity", "Price", "Discount", "Profit")
ORDER_SCHEMA = ", ".join(f"`{c}` string" for c in ORDER_COLUMNS)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def line(row_id, price="37.5", qty="4", discount="0.2", profit="8.4567", order_id="O1",
         customer="C1", product="P1", date="2023-01-05"):
    return (row_id, order_id, date, "2023-01-08", "First Class", customer, product, qty, price,
            discount, profit)


# Customers, products and order lines below are made up for the tests.
def customers(spark, rows=(("C1", "Ann", "US", "01234"),)):
    return spark.createDataFrame(list(rows), "`Customer ID` string, `Customer Name` string, Country string, `Postal Code` string")


def products(spark, rows=(("P1", "Tech", "Phones", "Phone", "NY", "1000"),)):
    return spark.createDataFrame(
        list(rows),
        "`Product ID` string, Category string, `Sub-Category` string, `Product Name` string, State string, `Price per product` string",
    )


def test_orders_keep_priced_lines_and_derive_year_and_amount(spark):
    raw = orders(spark, [line("1"), line("2", price="-0.01", qty="7", discount="0.3"),
                         line("3", price="812.5", qty="0", discount="0.3")])
    out = conform.conform_orders(raw).collect()
    assert len(out) == 1
    assert out[0].year == 2023 and out[0].total_amount == pytest.approx(120.0)
    assert out[0].order_date == dt.date(2023, 1, 5) and out[0].quantity == 4


def test_repeated_row_id_aborts_even_when_a_bound_would_drop_it(spark):
    raw = orders(spark, [line("1"), line("1", price="-5")])
    with pytest.raises(KeyCheckError):
        conform.conform_orders(raw)


def test_missing_ids_are_dropped_before_the_key_check(spark):
    raw = orders(spark, [line("1"), line("1", order_id=None)])
    assert conform.conform_orders(raw).count() == 1


def test_exact_redeliveries_count_once(spark):
    raw = orders(spark, [line("1"), line("1"), line("2")])
    assert conform.conform_orders(raw).count() == 2


def test_null_row_id_aborts(spark):
    with pytest.raises(KeyCheckError):
        conform.conform_orders(orders(spark, [line(None)]))


def test_bad_values_become_null(spark):
    raw = orders(spark, [line("1", qty="2.5"), line("2", date="2023-1-1")])
    out = {r.row_id: r for r in conform.conform_orders(raw, check_keys=True).collect()}
    assert 1 not in out  # quantity 2.5 is not a whole number: null fails quantity > 0
    assert out[2].order_date is None and out[2].year is None


def test_losses_null_discounts_and_null_dates_are_kept(spark):
    raw = orders(spark, [line("1", profit="-5"), line("2", discount=None), line("3", date=None)])
    out = {r.row_id: r for r in conform.conform_orders(raw).collect()}
    assert set(out) == {1, 2, 3}
    assert out[2].total_amount is None and out[3].year is None


def test_empty_orders_pass(spark):
    assert conform.conform_orders(orders(spark, [])).count() == 0


def test_customers_postal_code_and_key(spark):
    raw = customers(spark, [("C1", "Ann", "US", "04638"), ("C2", "Bo", "US", "98101-1234"),
                            (None, None, None, None)])
    out = {r.customer_id: r.postal_code for r in conform.conform_customers(raw).collect()}
    assert out == {"C1": 4638, "C2": None}
    with pytest.raises(KeyCheckError):
        conform.conform_customers(customers(spark, [("C1", "A", "US", "1"), ("C1", "B", "US", "2")]))


def test_products_key_includes_name_and_state(spark):
    ok = products(spark, [("P1", "T", "Ph", "Phone", "NY", " 12.50"), ("P1", "T", "Ph", "Phone", "CA", "call for price")])
    out = sorted((r.state, r.price_per_product) for r in conform.conform_products(ok).collect())
    assert out == [("CA", None), ("NY", 12.5)]
    with pytest.raises(KeyCheckError):
        conform.conform_products(products(spark, [("P1", "T", "Ph", "Phone", None, "1")]))


def test_details_fan_out_and_no_fanout_option(spark):
    o = conform.conform_orders(orders(spark, [line("1", profit="10")]))
    c = conform.conform_customers(customers(spark))
    p = conform.conform_products(products(spark, [("P1", "T", "Ph", "Phone", "NY", "1"),
                                                   ("P1", "T2", "Ph2", "Phone", "CA", "1")]))
    fanned = star.order_details(o, c, p)
    assert fanned.count() == 2 and fanned.agg(F.sum("profit")).first()[0] == 20.0
    single = star.order_details(o, c, p, fanout=False).collect()
    assert len(single) == 1 and single[0].profit == 10.0 and single[0].category == "T2"
    assert fanned.columns == list(star.DETAIL_COLUMNS)


def test_unknown_customer_and_product(spark):
    o = conform.conform_orders(orders(spark, [line("1", customer="C9", product="P9")]))
    row = star.order_details(o, conform.conform_customers(customers(spark)),
                             conform.conform_products(products(spark))).first()
    assert row.customer_name is None and row.country is None
    assert row.category == "Unknown" and row.sub_category == "Unknown"


def test_profit_is_rounded_per_line_then_summed(spark):
    raw = orders(spark, [line("1", profit="0.004"), line("2", profit="0.004")])
    details = star.order_details(conform.conform_orders(raw), conform.conform_customers(customers(spark)),
                                 conform.conform_products(products(spark)))
    assert gold.profit_summary(details).first().total_profit == 0.0


def test_summary_alone_sums_before_rounding(spark):
    rows = [(2023, "C1", "Ann", "Tech", "Phones", 3.3333), (2023, "C1", "Ann", "Tech", "Phones", 6.6683),
            (2023, "C2", "Bo", "Tech", "Phones", -2.346), (2024, "C1", "Ann", "Tech", "Phones", 71.0081),
            (2023, "C3", "Cy", "Tech", "Phones", 0.004), (2023, "C3", "Cy", "Tech", "Phones", 0.004)]
    details = spark.createDataFrame(rows, "year int, customer_id string, customer_name string, category string, sub_category string, profit double")
    got = {(r.year, r.customer_id): r.total_profit for r in gold.profit_summary(details).collect()}
    assert got == {(2023, "C1"): 10.0, (2023, "C2"): -2.35, (2024, "C1"): 71.01, (2023, "C3"): 0.01}


def test_report_order(spark):
    summary = spark.createDataFrame(
        [(2023, "CU-2", 5.0), (2023, "CU-10", 5.0), (None, "CU-3", 9.0), (2024, "CU-2", None)],
        "year int, customer_id string, total_profit double",
    )
    assert [r.customer_id for r in gold.profit_by_customer(summary).collect()] == ["CU-3", "CU-10", "CU-2"]
    assert [r.year for r in gold.profit_by_year(summary).collect()] == [None, 2023, 2024]
    assert [(r.customer_id, r.year) for r in gold.profit_by_customer_year(summary).collect()] == [
        ("CU-10", 2023), ("CU-2", 2023), ("CU-2", 2024), ("CU-3", None)]


def test_odd_tables_fail_the_key_gates(spark, data_root):
    from tillroll.plans.mart import Mart

    mart = Mart(spark, f"{data_root}/odd")
    with pytest.raises(KeyCheckError):
        mart.orders
    with pytest.raises(KeyCheckError):
        mart.customers
    with pytest.raises(KeyCheckError):
        mart.products


@pytest.mark.parametrize("change", [{"date": "6/1/2024"}, {"qty": "n/a"}])
def test_lines_that_differ_only_in_unparsable_text_are_no_copies(spark, change):
    first = {"date": "5/17/2024", "qty": "none"}
    copies = orders(spark, [line("8", **first), line("8", **first)])
    assert conform.conform_orders(copies).count() == 0  # no quantity, so no line stays
    with pytest.raises(KeyCheckError):
        conform.conform_orders(orders(spark, [line("8", **first), line("8", **{**first, **change})]))
