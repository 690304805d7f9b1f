"""Laws of the jobs without reference SQL, checked by brute force on small data."""

import itertools
from collections import Counter

from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.mart import Mart


def test_frequent_itemsets_match_brute_force(spark, sf001):
    details = Mart(spark, sf001).details
    baskets = {}
    for r in details.select("order_id", "sub_category").collect():
        baskets.setdefault(r.order_id, set()).add(r.sub_category)
    n = len(baskets)
    counts = Counter()
    for items in baskets.values():
        items = sorted(items)
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] += 1
    expected = {k: v for k, v in counts.items() if v >= 0.002 * n}
    got = {tuple(r["items"]): r["orders"] for r in jobs.frequent_itemsets(spark, sf001).collect()}
    assert got == expected
    for items, orders in got.items():
        for size in range(1, len(items)):
            for subset in itertools.combinations(items, size):
                assert got[subset] >= orders


def test_dedupe_by_key_laws_on_odd_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/order_feed.parquet")
    out = jobs.dedupe_by_key(spark, f"{data_root}/odd")
    rows = out.collect()
    assert len(rows) == raw.select("Row_ID").distinct().count()
    # Compared on the driver: the odd tables are small.
    available = Counter(tuple(r) for r in raw.collect())
    assert all(available[tuple(r)] > 0 for r in rows)


def test_schema_contract_verdicts(spark, sf001):
    got = {r.table_name: (r.passed, r.problem, r.position)
           for r in jobs.schema_contract_check(spark, sf001).collect()}
    assert got == {
        "order_feed": (False, "count", None),
        "customer_sheet": (False, "nullable", 1),
        "product_catalog": (False, "nullable", 1),
    }


def test_quarantine_plus_conformed_equals_raw(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_feed.parquet").count()
    quarantined = jobs.quarantine_orders(spark, sf001)
    conformed = Mart(spark, sf001).orders.count()
    assert quarantined.count() + conformed == raw
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"missing_id", "repeated", "bad_price", "bad_quantity"}


def test_primary_key_gate_names_the_failing_key(spark, sf001):
    import pytest
    from tillroll.operators import KeyCheckError

    report = {r.table_name: r.passed for r in jobs.primary_key_check(spark, sf001).collect()}
    assert report["order_feed"] is False
    with pytest.raises(KeyCheckError, match="order_feed"):
        jobs.primary_key_check(spark, sf001, gate=True)


def test_sketches_within_their_bounds(spark, sf01):
    orders = Mart(spark, sf01).orders
    exact = {r.year: r.n for r in orders.groupBy("year").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in jobs.approx_distinct_customers_by_year(spark, sf01).collect():
        assert abs(r.customers - exact[r.year]) <= max(0.05 * exact[r.year], 2)
    total = orders.count()
    counts = {r.product_id: r["count"] for r in orders.groupBy("product_id").count().collect()}
    hitters = {r.product_id: r.lines for r in jobs.heavy_hitter_products(spark, sf01).collect()}
    assert {p for p, c in counts.items() if c >= 0.005 * total} <= set(hitters)
    assert all(counts[p] >= 0.004 * total and abs(hitters[p] - counts[p]) <= 0.001 * total for p in hitters)


def test_sample_is_about_one_percent_per_year(spark, sf01):
    orders = Mart(spark, sf01).orders
    sizes = {r.year: r["count"] for r in orders.groupBy("year").count().collect()}
    sample = jobs.sample_order_lines(spark, sf01)
    kept = {r.year: r["count"] for r in sample.groupBy("year").count().collect()}
    for year, n in sizes.items():
        assert abs(kept.get(year, 0) - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5 + 1
    assert sample.select("row_id").distinct().count() == sample.count()


def test_quarantine_emits_every_extra_copy_in_chunks(spark):
    from tillroll.plans import audits

    # Made-up order lines for the test: one line delivered 10 times, one twice, one once.
    row = (1, "O1", "2023-01-01", "2023-01-02", "First", "C1", "P1", "2", 5.0, 0.0, 1.0, "f.json")
    other = (2, "O2", "2023-01-01", "2023-01-02", "First", "C1", "P1", "2", 5.0, 0.0, 1.0, "f.json")
    single = (3, "O3", "2023-01-01", "2023-01-02", "First", "C1", "P1", "2", 5.0, 0.0, 1.0, "f.json")
    schema = ("Row_ID long, Order_ID string, Order_Date string, Ship_Date string, Ship_Mode string, "
              "Customer_ID string, Product_ID string, Quantity string, Price double, Discount double, "
              "Profit double, source_file string")
    raw = spark.createDataFrame([row] * 10 + [other] * 2 + [single], schema)
    out = audits.quarantine_orders(raw, copy_chunk=3)
    got = Counter((r.Row_ID, r.reason) for r in out.collect())
    assert got == {(1, "repeated"): 9, (2, "repeated"): 1}


def test_copies_are_counted_after_rows_are_dealt_by_id(spark):
    from tillroll.plans import audits

    texts = ("Order_ID", "Customer_ID", "Product_ID", "Quantity", "source_file")
    raw = spark.createDataFrame([], ", ".join(["Row_ID long", "Price double", *(f"{c} string" for c in texts)]))
    raw = raw.union(spark.range(9).selectExpr("id", "1D", *["'1'"] * len(texts)))
    for report in (audits.quarantine_orders(raw), audits.redelivered_rows_report(raw)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("Aggregate") < plan.rindex("Exchange")  # later lines run earlier
