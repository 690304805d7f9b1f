"""Raw lines joined with customers and products, broadcast and salted alike."""

from __future__ import annotations

import pytest

from tillroll.operators.joins import lookup_join, salts_for
from tillroll.plans import star


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "salted"])
def threshold(spark, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_keep_unknown_ids_and_repeat_per_match(spark, threshold):
    lines = spark.createDataFrame(
        [(n, "C7", "P7") for n in range(40)] + [(90, None, None), (91, "gone", "gone"), (92, "C8", "P8")],
        "Row_ID long, Customer_ID string, Product_ID string",
    )
    sheet = spark.createDataFrame(
        [("C7", "Ida", "FR"), ("C8", "Bo", "SE"), ("C8", "Bob", None), (None, "nobody", "XX")],
        "Customer_ID string, Customer_Name string, Country string",
    )
    got = [tuple(r) for r in star.join_customers(lines, sheet).where("Row_ID >= 39").collect()]
    assert sorted(got, key=str) == [
        (39, "C7", "P7", "Ida", "FR"), (90, None, None, None, None), (91, "gone", "gone", None, None),
        (92, "C8", "P8", "Bo", "SE"), (92, "C8", "P8", "Bob", None),
    ]
    listings = spark.createDataFrame(
        [("P7", "Garden", "Rakes"), ("P7", "Garden", "Rakes"), ("P8", None, "Pots")],
        "Product_ID string, Category string, Sub_Category string",
    )
    joined = star.join_products(lines, listings)
    assert joined.count() == 2 * 40 + 3
    assert joined.where("Row_ID = 92").first()["Sub_Category"] == "Pots"


def test_hot_rows_spread_by_the_named_columns(spark, threshold):
    fact = spark.range(200).selectExpr("id AS row_id", "'hot' AS k", "1.0D AS price")
    dim = spark.createDataFrame([("hot", 1)], "k string, v int")
    assert lookup_join(fact, dim, "k", {"hot": 1.0}, spread=["row_id"]).where("v = 1").count() == 200
    assert salts_for({"hot": 0.1}, 800_000) == {"hot": 80_000}
