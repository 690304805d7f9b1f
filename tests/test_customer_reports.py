"""Customer history, near names and purchase sequences against plain Python versions."""

import datetime as dt
import itertools
import random
import re

import pytest

from tillroll.plans import history, similar_names
from tillroll.sources import TableStore

CUSTOMER = "customer_id string, segment string, city string"


def test_history_keeps_every_state(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "mart"), "history_states")
    days = [dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1)]
    sheets = [
        [("a", "Consumer", None), ("b", "Consumer", "X"), ("c", "Corporate", "X")],
        [("a", "Consumer", None), ("b", "Corporate", "X")],
        [("a", None, None), ("b", "Corporate", "X"), ("c", "Corporate", "X")],
        [("a", None, None), ("b", "Consumer", "X"), ("c", "Corporate", "X")],
    ]
    for day, rows in zip(days, sheets, strict=True):
        for _ in range(2):  # a workbook taken in again changes nothing
            states = history.take_in_workbook(store, spark.createDataFrame(rows, CUSTOMER), day)
    assert {tuple(r) for r in states.collect()} == {
        ("a", "Consumer", None, days[0], days[2]), ("a", None, None, days[2], None),
        ("b", "Consumer", "X", days[0], days[1]), ("b", "Corporate", "X", days[1], days[3]), ("b", "Consumer", "X", days[3], None),
        ("c", "Corporate", "X", days[0], days[1]), ("c", "Corporate", "X", days[2], None),
    }
    assert states.count() == 7
    with pytest.raises(ValueError, match="older"):
        history.take_in_workbook(store, states.select("customer_id", "segment", "city"), days[1])

    lines = [("a", days[0], 2021, 1.005), ("a", days[2], 2023, 2.0), ("b", dt.date(2021, 12, 31), 2021, None),
             ("b", days[1], 2022, 3.0), ("c", dt.date(2022, 6, 1), 2022, 4.0), ("x", days[3], 2024, 5.0), ("a", None, None, 6.0)]
    orders = spark.createDataFrame(lines, "customer_id string, order_date date, year int, profit double")
    assert {tuple(r) for r in history.profit_by_segment_when_ordered(orders, states).collect()} == {
        (2021, "Consumer", 2, 1.01), (2023, None, 1, 2.0), (2022, "Corporate", 1, 3.0), (2022, None, 1, 4.0),
        (2024, None, 1, 5.0), (None, None, 1, 6.0),
    }


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    names = ["", "a", "b", "ab", "é", "Zoë", "zoe"]
    for size in (3, 5, 12, 39, 40, 41, 42, 43, 44, 90):
        for _ in range(4):
            name = "".join(rng.choice("abé ") for _ in range(size - 2))
            name = f"x{name}y"
            names.append(name)
            for _ in range(4):  # the same name with one to three random edits
                typo = name
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(typo))
                    typo = typo[:at] + rng.choice(["", "a", "b" + typo[at]]) + typo[at + 1:]
                names.append(typo)
    rows = [(f"C{i}", name, rng.choice(["Ohio", " OHIO\t"])) for i, name in enumerate(names)]
    rows += [("D1", " ZOE\n", "ohio"), ("D2", "zoe", "Iowa"), ("D3", None, "Ohio"), ("D4", "zoe", None)]
    form = lambda text: (text or "").strip(" \t\r\n").lower()
    expected = set()
    for (i, a, s), (j, b, t) in itertools.combinations(rows, 2):
        if form(a) and form(b) and form(s) and form(s) == form(t) and 1 <= (n := _edits(form(a), form(b))) <= 2:
            expected.add((min(i, j), max(i, j), n))
    found = similar_names.misspelt_customers(spark.createDataFrame(rows, "customer_id string, customer_name string, state string"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


def test_keys_of_names_are_never_broadcast(spark):
    rows = [("C1", "anna", "Ohio"), ("C2", "ana", "Ohio")]
    found = similar_names.misspelt_customers(spark.createDataFrame(rows, "customer_id string, customer_name string, state string"))
    joins = re.findall(r"(\w+Join) \[([^]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    assert {kind for kind, columns in joins if "key#" in columns} == {"SortMergeJoin"}


def _follows(days: dict, items: tuple) -> bool:
    day = dt.date.min
    for item in items:
        later = [d for d, bought in days.items() if d > day and item in bought]
        if not later:
            return False
        day = min(later)
    return True
