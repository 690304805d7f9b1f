"""Learning jobs: held-out accuracy and output shape on the small data set."""

from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.mart import Mart


def test_profit_regression_beats_the_median_on_held_out_lines(spark, sf001):
    scored = jobs.line_profit_regression(spark, sf001)
    orders = Mart(spark, sf001).orders
    assert scored.where(F.col("row_id") % 5 != 0).isEmpty()
    median = orders.where((F.col("row_id") % 5 != 0) & F.col("profit").isNotNull()).approxQuantile("profit", [0.5], 0.0)[0]
    row = scored.agg(
        F.avg(F.abs(F.col("profit") - F.col("predicted_profit"))).alias("model"),
        F.avg(F.abs(F.col("profit") - F.lit(median))).alias("baseline"),
    ).first()
    assert row.model < row.baseline


def test_clusters_cover_every_ordering_customer(spark, sf001):
    clusters = jobs.customer_segmentation_clusters(spark, sf001)
    history = Mart(spark, sf001).orders.select("customer_id").distinct()
    assert clusters.count() == history.count()
    assert clusters.select("cluster").distinct().count() <= 4


def test_segment_classifier_scores_every_ordering_customer(spark, sf001):
    mart = Mart(spark, sf001)
    scored = jobs.segment_classifier(spark, sf001)
    assert scored.count() == mart.orders.select("customer_id").distinct().count()
    labels = {r[0] for r in scored.select("predicted_segment").distinct().collect()}
    assert labels <= {"Consumer", "Corporate", "Home Office"}
