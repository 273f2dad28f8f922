"""The per-group join: null keys match, and both the broadcast path and the
shuffle fallback give the same rows."""

import pytest

from precoflow.operators.joins import join_small, null_safe_join


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_rows,broadcast", [(10, True), (0, False)])
def test_join_small_paths(spark, max_rows, broadcast):
    big = spark.createDataFrame(
        [("SP", "DIESEL", 1.0), (None, "DIESEL", 2.0), ("PE", None, 3.0), ("RJ", "GNV", 4.0)],
        "state string, product string, price double",
    )
    small = spark.createDataFrame(
        [("SP", "DIESEL", 10.0), (None, "DIESEL", 20.0), ("PE", None, 30.0)],
        "state string, product string, median_price double",
    )
    out = join_small(big, small, ["state", "product"], max_rows=max_rows)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted(
        [("SP", "DIESEL", 1.0, 10.0), (None, "DIESEL", 2.0, 20.0), ("PE", None, 3.0, 30.0)], key=repr
    )
    if broadcast:
        assert "BroadcastHashJoin" in _plan(out)
    anti = join_small(big, small, ["state", "product"], "left_anti", max_rows=max_rows)
    assert [tuple(r) for r in anti.collect()] == [("RJ", "GNV", 4.0)]


def test_null_safe_join_on_shared_lineage(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    agg = df.groupBy("k").count()
    out = null_safe_join(df, agg, ["k"])
    assert sorted(((r.k, r.v, r["count"]) for r in out.collect()), key=repr) == sorted([("a", 1, 1), (None, 2, 1)], key=repr)
