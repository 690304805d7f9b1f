"""Column functions: names, parsing, text and money."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions import (
    decimal_number,
    iso_date,
    lower_text,
    normalize_name,
    normalized_names,
    round_money,
    sum_cents,
    sum_rounded,
    title_case,
    trim_spaces,
    whole_number,
)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Product ID", "product_id"),
        ("Price per product", "price_per_product"),
        ("Sub-Category", "sub_category"),
        ("OrderID", "orderid"),
        ("__Row  ID__", "row_id"),
        ("Straße Nr.", "straße_nr"),
        ("2nd_Address", "2nd_address"),
        ("source_file", "source_file"),
    ],
)
def test_normalize_name(raw, expected):
    assert normalize_name(raw) == expected


@given(st.text(min_size=1, max_size=30))
@settings(max_examples=200)
def test_normalize_name_is_idempotent_and_clean(name):
    once = normalize_name(name)
    assert normalize_name(once) == once
    assert "__" not in once and not once.startswith("_") and not once.endswith("_")


def test_normalized_names_refuses_collisions_and_empty_names():
    with pytest.raises(ValueError):
        normalized_names(["A b", "a-b"])
    with pytest.raises(ValueError):
        normalized_names(["id", "#"])


def test_parsers_are_lenient(spark):
    rows = [(" 42 ",), ("-3",), ("+7",), ("N/A",), ("",), ("2.5",), ("\t5",), (None,),
            ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "q string")
    got = [r[0] for r in df.select(whole_number("q")).collect()]
    assert got == [42, -3, 7, None, None, None, None, None, None]
    prices = spark.createDataFrame([(" 12.50",), ("call for price",), ("",), ("3",), (".5",), (None,)], "p string")
    assert [r[0] for r in prices.select(decimal_number("p")).collect()] == [12.5, None, None, 3.0, 0.5, None]


def test_iso_date_accepts_only_valid_yyyy_mm_dd(spark):
    rows = [("2023-01-31",), ("2023-02-30",), ("5/17/2024",), ("2024-5-7",), ("",), (None,), (" 2023-01-01",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(iso_date("d")).collect()]
    assert got == [dt.date(2023, 1, 31), None, None, None, None, None, None]


def test_text_functions(spark):
    # Made-up names for the test.
    df = spark.createDataFrame(
        [("  Ann Lee\t ", "  MIX@Example.COM ", "mcDONALD o'neil mary-jane"), (None, None, None)],
        "name string, email string, title string",
    )
    row, empty = df.select(trim_spaces("name"), lower_text(trim_spaces("email")), title_case("title")).collect()
    assert row[0] == "Ann Lee\t"
    assert row[1] == "mix@example.com"
    assert row[2] == "Mcdonald O'neil Mary-jane"
    assert list(empty) == [None, None, None]


def test_rounding_is_half_away_from_zero_on_shortest_form(spark):
    df = spark.createDataFrame([(1.005,), (-2.125,), (10.456,), (2.675,), (None,)], "x double")
    assert [r[0] for r in df.select(round_money("x")).collect()] == [1.01, -2.13, 10.46, 2.68, None]


def test_sums_are_exact(spark):
    df = spark.createDataFrame([(0.004,), (0.004,), (None,)], "x double")
    row = df.agg(sum_cents("x"), sum_rounded("x")).first()
    # Each value rounds to 0.00 first; the unrounded sum rounds to 0.01.
    assert row[0] == 0.0 and row[1] == 0.01
    tenths = spark.createDataFrame([(0.1,)] * 10, "x double")
    assert tenths.agg(sum_cents("x")).first()[0] == 1.0
    nulls = spark.createDataFrame([(None,)], "x double")
    assert nulls.agg(sum_cents("x"), sum_rounded("x")).first() == (None, None)


def _whole_number_reference(text):
    if text is None:
        return None
    stripped = text.strip(" ")
    body = stripped[1:] if stripped[:1] in "+-" else stripped
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(stripped)
    return value if -(2**63) <= value < 2**63 else None


@given(st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789.aN\t", max_size=8),
                          st.integers(-(2**64), 2**64).map(str)), min_size=1, max_size=40))
@settings(max_examples=25, deadline=None)
def test_whole_number_matches_its_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r[0] for r in df.select(whole_number("q")).collect()]
    assert got == [_whole_number_reference(v) for v in values]
