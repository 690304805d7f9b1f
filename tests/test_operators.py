"""Table operators, each against hand-built rows including odd ones."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import types as T

from tillroll.operators import (
    KeyCheckError,
    SchemaCheckError,
    cast_columns,
    check_schema,
    column_profile,
    count_better,
    dedupe_by_key,
    fill_defaults,
    filter_above,
    key_profile,
    rename_by_map,
    require_key,
    require_row_identity,
    require_values,
    schema_mismatch,
    top_k_with_ties,
)
from tillroll.operators.components import connected_components


def test_rename_by_map_chains_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, "x", "y")], "a int, b string, c string")
    out = rename_by_map(df, [("a", "b2"), ("b2", "z"), ("missing", "q"), ("c", "C")])
    assert out.columns == ["z", "b", "C"]
    assert out.first() == (1, "x", "y")


def test_cast_columns_lenient_and_strict(spark):
    df = spark.createDataFrame([("100", "10.5", 7), ("N/A", "x", -1)], "q string, p string, r long")
    out = cast_columns(df, {"q": "long", "p": "double", "r": "string"})
    assert out.columns == ["q", "p", "r"]
    assert [tuple(r) for r in out.collect()] == [(100, 10.5, "7"), (None, None, "-1")]
    assert dict(out.dtypes) == {"q": "bigint", "p": "double", "r": "string"}
    with pytest.raises(ValueError):
        cast_columns(df, {"nope": "long"})
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        cast_columns(df, {"q": "long"}, lenient=False).collect()


def test_fill_defaults_keeps_empty_text(spark):
    df = spark.createDataFrame([(None, ""), ("A", None)], "c string, s string")
    out = fill_defaults(df, {"c": "Unknown", "s": "Unknown"})
    assert [tuple(r) for r in out.collect()] == [("Unknown", ""), ("A", "Unknown")]


def test_require_values(spark):
    df = spark.createDataFrame([(70, "pen"), (71, None), (None, "ink"), (72, "")], "id int, name string")
    assert sorted(tuple(r) for r in require_values(df, ["id", "name"]).collect()) == [(70, "pen"), (72, "")]
    nan = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    assert require_values(nan, ["x"]).count() == 1


def test_filter_above_is_strict_and_keeps_nan(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (float("nan"),), (5.0,), (5.0,)], "p double")
    got = sorted(str(r[0]) for r in filter_above(df, "p", 0).collect())
    assert got == ["5.0", "5.0", "nan"]


def test_dedupe_by_key_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d")], "k int, v string")
    out = dedupe_by_key(df, ["k"]).collect()
    assert len(out) == 3
    assert {r["k"] for r in out} == {1, 2, None}
    with pytest.raises(ValueError):
        dedupe_by_key(df, [])


def test_dedupe_by_key_deals_rows_before_comparing_them(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "`k.id` long, v string")
    out = dedupe_by_key(df, ["k.id"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")  # later lines run earlier
    assert sorted(r["k.id"] for r in out.collect()) == [1, 2]


def test_key_profile_cases(spark):
    unique = spark.createDataFrame([(1, "a"), (2, "b")], "id int, n string")
    row = key_profile(unique, ["id"], "t").first()
    assert (row.row_count, row.distinct_keys, row.null_key_columns, row.passed) == (2, 2, [], True)
    dup = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "b", None)], "id int, n string, s string")
    row = key_profile(dup, ["id", "n", "s"], "t").first()
    assert row.row_count == 3 and row.distinct_keys == 2
    assert row.null_key_columns == ["id", "s"] and row.passed is False
    empty = spark.createDataFrame([], "id int")
    row = key_profile(empty, ["id"], "t").first()
    assert (row.row_count, row.distinct_keys, row.passed) == (0, 0, True)


def test_require_key_raises_naming_the_key(spark):
    df = spark.createDataFrame([(1,), (1,)], "id int")
    with pytest.raises(KeyCheckError, match="id"):
        require_key(df, ["id"], "orders")
    nulls = spark.createDataFrame([(1,), (None,)], "id int")
    with pytest.raises(KeyCheckError, match="nulls"):
        require_key(nulls, ["id"], "orders")
    assert require_key(spark.createDataFrame([], "id int"), ["id"]).count() == 0


def test_require_row_identity(spark):
    copies = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 1.0)], "k long, v string, x double")
    assert require_row_identity(copies, "k").count() == 3
    # Values that only differ by where a null sits must count as different rows.
    swapped = spark.createDataFrame([(1, "a", None), (1, None, "a")], "k long, v string, w string")
    with pytest.raises(KeyCheckError):
        require_row_identity(swapped, "k")
    null_key = spark.createDataFrame([(None, "a")], "k long, v string")
    with pytest.raises(KeyCheckError):
        require_row_identity(null_key, "k")


def test_schema_mismatch_reports_first_difference():
    base = T.StructType([T.StructField("a", T.StringType(), False), T.StructField("b", T.LongType(), True)])
    assert schema_mismatch(base, base) is None
    fewer = T.StructType(base.fields[:1])
    assert schema_mismatch(fewer, base).problem == "count"
    renamed = T.StructType([T.StructField("A", T.StringType(), False), base.fields[1]])
    assert schema_mismatch(renamed, base)[:2] == ("name", 1)
    retyped = T.StructType([base.fields[0], T.StructField("b", T.IntegerType(), True)])
    assert schema_mismatch(retyped, base)[:2] == ("type", 2)
    nullable = T.StructType([T.StructField("a", T.StringType(), True), base.fields[1]])
    assert schema_mismatch(nullable, base)[:2] == ("nullable", 1)
    decimals = T.StructType([T.StructField("d", T.DecimalType(10, 2))])
    assert schema_mismatch(decimals, T.StructType([T.StructField("d", T.DecimalType(38, 0))])) is None


def test_check_schema_gate(spark):
    df = spark.createDataFrame([("x",)], "a string")
    contract = T.StructType([T.StructField("a", T.StringType(), False)])
    with pytest.raises(SchemaCheckError):
        check_schema(df, contract)
    assert check_schema(df, contract, raise_error=False) is False
    assert check_schema(df, contract, check_nullable=False) is True


def test_column_profile_matches_brute_force(spark):
    rows = [("a", 1.0), (" ", float("nan")), ("", float("nan")), (None, None), ("a", 0.0), ("\t\n", -0.0)]
    df = spark.createDataFrame(rows, "t string, x double")
    got = {r.column_name: r for r in column_profile(df, "tbl").collect()}
    assert got["t"].row_count == 6 and got["t"].null_count == 1
    assert got["t"].distinct_count == 4 and got["t"].blank_count == 3
    assert got["x"].null_count == 1 and got["x"].distinct_count == 3 and got["x"].blank_count is None


def _brute_better(values, larger):
    out = []
    for v in values:
        if v is None:
            out.append(None)
        else:
            out.append(sum(1 for w in values if w is not None and (w > v if larger else w < v)))
    return out


@pytest.mark.parametrize("larger", [True, False])
def test_count_better_matches_brute_force(spark, larger):
    rnd = random.Random(5)
    values = [rnd.choice([None, 1.5, 2.0, 2.0, 3.25]) if i % 7 == 0 else float(rnd.randint(-50, 50))
              for i in range(300)]
    values += [7.0] * 120  # one value on a large share of the rows
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    got = {r.id: r.better for r in count_better(df, "v", larger_is_better=larger, ranges=7).collect()}
    expected = _brute_better(values, larger)
    assert [got[i] for i in range(len(values))] == expected


def test_top_k_with_ties_matches_brute_force(spark):
    rows = [("g1", f"c{i}", None if v is None else float(v)) for i, v in enumerate([5, 9, 9, 3, 7, 7, 7, 1, None, 2])]
    rows += [("g2", "x", 1.0), ("g2", "y", None)]
    df = spark.createDataFrame(rows, "g string, c string, v double")
    got = sorted((r.g, r.c, r.rank) for r in top_k_with_ties(df, ["g"], "v", 3).collect())
    expected = []
    for g, grp in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        grp = [r for r in grp if r[2] is not None]
        for r in grp:
            rank = 1 + sum(1 for o in grp if o[2] > r[2])
            if rank <= 3:
                expected.append((g, r[1], rank))
    assert got == sorted(expected)


def test_lookup_join_routes_hot_keys_without_changing_the_result(spark):
    from tillroll.operators.joins import hot_keys, lookup_join

    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None), (998, "nowhere")],
        "id long, key string",
    )
    dim = spark.createDataFrame([("hot", "H"), ("k0", "A"), ("k3", "B"), ("k3", "B2")], "key string, name string")
    hot = hot_keys(fact, "key", share=0.2)
    assert list(hot) == ["hot"] and 0.6 < hot["hot"] < 0.7
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        routed = lookup_join(fact, dim, "key", lambda: hot)
        plain = fact.join(dim, "key", "left")
        assert sorted(map(tuple, routed.select(*plain.columns).collect()), key=str) == sorted(
            map(tuple, plain.collect()), key=str)
        assert "_salt" in routed._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sizing_helpers(spark):
    from tillroll.operators.joins import broadcast_threshold, hot_keys, salts_for
    from tillroll.session import shuffle_partitions_for

    df = spark.createDataFrame([(1,)], "x int")
    for setting, expected in [("10485760b", 10485760), ("20MB", 20 << 20), ("-1", -1), ("1g", 1 << 30)]:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
        assert broadcast_threshold(df) == expected
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffle_partitions_for(0) == 1 and shuffle_partitions_for(300 << 20) == 3
    assert salts_for({"a": 0.5, "b": 0.001}, 200) == {"a": 100, "b": 2}
    # Every key has the same share: no more than 1 / share of them can be reported.
    keys = spark.createDataFrame([(i % 400,) for i in range(4000)], "k int")
    assert len(hot_keys(keys, "k", share=0.01)) == 0
    assert len(hot_keys(keys, "k", share=0.0025)) <= 400


def test_table_store_refuses_odd_names(spark, tmp_path):
    from tillroll.sources import TableStore

    with pytest.raises(ValueError):
        TableStore(spark, str(tmp_path), "bad-name")
    store = TableStore(spark, str(tmp_path), "store_names")
    with pytest.raises(ValueError):
        store.qualified("x; DROP TABLE y")


def test_hot_keys_of_several_columns_matches_one_at_a_time(spark):
    from tillroll.operators.joins import hot_keys, hot_keys_of

    rows = [("c1" if i % 2 else f"c{i}", "p1" if i % 5 == 0 else f"p{i}") for i in range(500)] + [(None, None)]
    df = spark.createDataFrame(rows, "c string, p string")
    together = hot_keys_of(df, ["c", "p"], share=0.1)
    assert together == {"c": hot_keys(df, "c", share=0.1), "p": hot_keys(df, "p", share=0.1)}
    assert set(together["c"]) == {"c1"} and set(together["p"]) == {"p1"}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(60, 61), (61, 61), (None, 3)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {60: 60, 61: 60}
