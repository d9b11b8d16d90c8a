"""Join helpers: bounded broadcasts and salted joins keep plain-join results."""

import pytest

from voltaic.operators.joins import bounded_broadcast, salted_join, with_group_sum


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_row_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(100).withColumnRenamed("id", "k")
        dim = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan(big.join(bounded_broadcast(dim, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(bounded_broadcast(dim, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # A hot key made of exact copies, a null key and a key with no partner.
    big = spark.createDataFrame([("a", 1)] * 50 + [("b", 2), (None, 3), ("c", 4)], "k string, v int")
    small = spark.createDataFrame([("a", 10), ("b", 20), (None, 30)], "k string, w int")
    want = sorted(map(tuple, big.join(small, ["k"], how).select(*big.columns, *(
        [] if how in ("left_semi", "left_anti") else ["w"])).collect()), key=str)
    got = sorted(map(tuple, salted_join(big, small, ["k"], how, buckets=7).collect()), key=str)
    assert got == want


def test_repeated_side_is_not_broadcast(spark):
    keys = spark.range(100).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan(keys.join(keys.alias("other"), "k", "left_anti"))
    assert "Broadcast" not in plan(salted_join(keys, keys, ["k"], "left_anti", buckets=7))


def test_group_sum_is_exact_and_keeps_rows(spark):
    df = spark.createDataFrame([("a", 0.1)] * 10 + [("b", 0.3)], "k string, v double")
    out = with_group_sum(df, ["k"], "v", "t", buckets=4).collect()
    assert len(out) == 11
    assert {r.k: r.t for r in out} == {"a": 1.0, "b": 0.3}
