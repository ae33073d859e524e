"""Surrogate ids: above stored ids, distinct, stable and independent of partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from lossledger.operators.keys import assign_ids, extend_dictionary


def _dict(spark, stored, offered, partitions=4):
    s = spark.createDataFrame(stored, "id bigint, proof string")
    o = spark.createDataFrame([(v,) for v in offered], "proof string").repartition(partitions)
    return {r["proof"]: (r["id"], r["is_new"]) for r in extend_dictionary(s, o).collect()}


def test_new_ids_above_stored_and_stable(spark):
    stored = [(1, "a"), (7, "b"), (9, None), (9, None)]
    first = _dict(spark, stored, ["b", "c", "d", None, "c", "B"])
    assert first["a"] == (1, False) and first["b"] == (7, False)
    new_ids = [first[k][0] for k in ("c", "d", "B")]
    assert len(set(new_ids)) == 3 and min(new_ids) > 9
    assert all(first[k][1] for k in ("c", "d", "B"))
    # Offering the same values again adds nothing; other partitionings give the same ids.
    again = _dict(spark, [(i, p) for p, (i, _) in first.items()], ["b", "c", "d"])
    assert not any(n for _, n in again.values())
    assert _dict(spark, stored, ["b", "c", "d", None, "c", "B"], partitions=1) == first


def test_empty_registry_starts_at_one(spark):
    got = _dict(spark, [], ["x", "y"])
    assert sorted(i for i, _ in got.values()) == [1, 2]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=6), min_size=1, max_size=40, unique=True),
       st.integers(min_value=0, max_value=1000))
def test_assign_ids_are_a_dense_block(spark, values, start):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ids = [r["id"] for r in assign_ids(df, "v", start, buckets=8).collect()]
    assert sorted(ids) == list(range(start + 1, start + 1 + len(values)))


def test_groups_are_numbered_in_order(spark):
    df = spark.createDataFrame([("a", 2), ("b", 1), ("c", 2), ("d", 1)], "v string, g int")
    got = {r["v"]: r["id"] for r in assign_ids(df, "v", 10, group_cols=["g"]).collect()}
    assert max(got["b"], got["d"]) < min(got["a"], got["c"])
    assert sorted(got.values()) == [11, 12, 13, 14]
