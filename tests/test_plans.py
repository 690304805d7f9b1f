"""Plan shape: pushdown, pruning and no Python on executors in the SQL path."""

from tillroll.plans import conform, jobs
from tillroll.plans.mart import Mart


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projections_reach_the_scan(spark, sf001):
    plan = _plan(jobs.filter_above(spark, sf001))
    assert "PushedFilters: [IsNotNull(Price), GreaterThan(Price,0.0)]" in plan
    plan = _plan(jobs.order_year(spark, sf001))
    assert "ReadSchema: struct<Row_ID:bigint,Order_Date:string>" in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    mart = Mart(spark, sf001)
    for df in (mart.details, mart.summary, jobs.profit_by_year(spark, sf001)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "WholeStageCodegen" in plan or "AdaptiveSparkPlan" in plan


def test_key_check_reads_only_key_columns(spark, sf001):
    from tillroll.operators import key_profile
    from tillroll.sources import read_raw

    profile = key_profile(read_raw(spark, sf001, "product_catalog"), ["Product_ID", "Product_Name", "State"], "p")
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Product_ID:string,Product_Name:string,State:string>" in plan


def test_conformed_orders_shuffle_once_for_copies(spark, sf001):
    plan = _plan(Mart(spark, sf001).orders)
    assert plan.count("Exchange hashpartitioning") <= 1


def test_order_lines_are_dealt_before_copies_are_compared(spark, sf001):
    mart = Mart(spark, sf001)
    gate = conform.key_gate(conform.typed_rows(mart.raw_orders, conform.ORDERS), conform.ORDERS)
    for lines in (mart.orders, gate):
        plan = _plan(lines)
        assert "REPARTITION_BY_COL" in plan
        assert "HashAggregate" not in plan[plan.index("REPARTITION_BY_COL"):]


def test_reconciliation_conforms_order_lines_once(spark, sf001):
    assert "order_feed" not in _plan(jobs.profit_reconciliation(spark, sf001))


def test_star_join_salts_hot_customers_when_dimensions_do_not_broadcast(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        mart = Mart(spark, sf001)
        assert "CU-1000" in mart.hot("Customer_ID")
        plan = mart.details._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert "SortMergeJoin" in plan and "_salt" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
