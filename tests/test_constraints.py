"""Constraint checks and insert-or-ignore on rows built here."""

from __future__ import annotations

import random

from lossledger.operators.constraints import (foreign_key_violations, insert_or_ignore, key_violations,
                                              not_null_violations, unique_violations)


def test_not_null_lists_empty_columns(spark):
    df = spark.createDataFrame([("a", None, 1), ("", "b", None), ("c", "d", 2)], "x string, y string, z int")
    got = {r["x"]: r["null_columns"] for r in not_null_violations(df, ["x", "y", "z"]).collect()}
    assert got == {"a": ["y"], "": ["z"]}


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([("u",), ("u",), ("U",), (None,), (None,)], "p string")
    assert [tuple(r) for r in unique_violations(df, "p").collect()] == [("u", 2)]


def test_key_violations(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", None), ("b", "1")], "k1 string, k2 string")
    got = sorted(((r["k1"], r["k2"] or "", r["violation"], r["copies"])
                  for r in key_violations(df, ["k1", "k2"]).collect()))
    assert got == [("a", "", "null_key", 1), ("a", "1", "repeated_key", 2), ("a", "1", "repeated_key", 2)]


def test_foreign_key(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "ref bigint")
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert [r["ref"] for r in foreign_key_violations(child, "ref", parent, "id").collect()] == [2]


def test_insert_or_ignore_keeps_stored_then_first(spark):
    target = spark.createDataFrame([(1, "a")], "id bigint, proof string")
    batch = spark.createDataFrame([(5, "a"), (3, "b"), (2, "b"), (4, None), (6, None)], "id bigint, proof string")
    got = sorted((r["id"], r["proof"]) for r in insert_or_ignore(batch, target, unique=["proof"]).collect())
    assert got == [(2, "b"), (4, None), (6, None)]
    got = sorted((r["id"], r["proof"]) for r in insert_or_ignore(batch, target, unique=["proof"],
                                                                   not_null=["proof"]).collect())
    assert got == [(2, "b")]


def _one_by_one(rows, stored, sets, descending):
    """Offer rows in order and keep those that no stored or kept row equals in a whole set."""
    order = sorted(rows, key=lambda r: [(v is not None, v or 0) for v in r], reverse=descending)
    kept = []
    for row in order:
        clash = any(all(row[i] is not None and row[i] == other[i] for i in s) for s in sets for other in [*stored, *kept])
        if not clash:
            kept.append(row)
    return sorted(kept, key=str)


def test_insert_or_ignore_equals_offering_rows_one_by_one(spark):
    rng = random.Random(4)
    value = lambda: rng.choice([None, 0, 1, 2, 3, 4, 5])
    rows, stored = ([tuple(value() for _ in "abc") for _ in range(n)] for n in (60, 3))
    batch, table = (spark.createDataFrame(r, "a int, b int, c int") for r in (rows, stored))
    for sets, descending in (([("a", "b"), ("c",)], True), ([("a",), ("b", "c")], False)):
        got = sorted((tuple(r) for r in insert_or_ignore(batch, table, sets, descending=descending).collect()), key=str)
        assert got == _one_by_one(rows, stored, [["abc".index(c) for c in s] for s in sets], descending)
