"""Parsing of item lists, summaries and URLs on small rows built here, odd ones included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lossledger.functions.text import (first_status_word, item_ids, item_status, labelled_count, leading_total,
                                       lenient_int, lists_id, trim_blank, url_host)
from lossledger.plans.items import parsed_items

# (loss_item, ids, status) — ids in listing order; None status means no row.
ITEM_CASES = [
    ("(1, destroyed)", [1], "destroyed"),
    ("(2, 3 and 4, damaged and abandoned)", [2, 3, 4], "damaged and abandoned"),
    ("(5 destroyed)", [5], "destroyed"),
    ("(10000 and 10001, captured)", [10000, 10001], "captured"),
    ("(1, 'Aurora', sunk)", [1], "sunk"),
    ("(2, sunk 'Aurora')", [2], "sunk "),
    ("(7, hit by X2 drone)", [7], "hit by X2 drone"),
    ("(8, hit by X-3 drone)", [8], "drone"),
    ("(6, 12 crates lost)", [6, 12], "crates lost"),
    ("(4, damaged, later captured)", [4], "later captured"),
    ("(3, 3, destroyed)", [3, 3], "destroyed"),
    ("(9)", [9], "9"),
    ("(1.5, destroyed)", [1], "destroyed"),
    ("(1-3, destroyed)", [], None),
    ("(destroyed)", [], None),
    (None, [], None),
    ("  (11, destroyed)  ", [11], "destroyed"),
    ("(99999999999, destroyed)", [], None),
]

LEGACY_CASES = [
    ("(2, 3 and 4, damaged and abandoned)", [2, 1, 4], "damaged and abandoned"),
    ("(5 destroyed)", [1], "destroyed"),
    ("(10000 and 10001, captured)", [10000, 10001], "captured"),
    ("(6, 12 crates lost)", [6, 1], "crates lost"),
]


def _items(spark, cases, literal_one=False):
    rows = [("2030-01-01", "C", "P", "Cat", "Type", text, "https://e.example/p") for text, _, _ in cases]
    df = spark.createDataFrame(rows, "as_of string, conflict string, party string, category_name string, "
                                     "type_name string, loss_item string, loss_proof string")
    df = df.withColumn("_order", F.monotonically_increasing_id())
    out = parsed_items(df, literal_one=literal_one, keep=("_order",)).collect()
    by_text = {}
    for (text, _, _), r in zip(cases, df.orderBy("_order").collect()):
        by_text.setdefault(r["_order"], text)
    got = {}
    for r in out:
        got.setdefault(by_text[r["_order"]], []).append((r["loss_id"], r["loss_type"]))
    return got


@pytest.mark.parametrize("literal_one,cases", [(False, ITEM_CASES), (True, LEGACY_CASES)])
def test_item_lists(spark, literal_one, cases):
    got = _items(spark, cases, literal_one)
    for text, ids, status in cases:
        rows = got.get(text, [])
        assert sorted(i for i, _ in rows) == sorted(ids), text
        if ids:
            assert {s for _, s in rows} == {status}, text


SUMMARY_CASES = [
    ("10, of which destroyed: 6, damaged: 1, abandoned: 1, captured: 2", (6, 1, 1, 2, 10)),
    ("3, of which destroyed:3", (3, None, None, None, 3)),
    ("destroyed: 5, damaged: 2", (5, 2, None, None, 5)),
    ("1,234, of which destroyed: 1,200", (1, None, None, None, 1)),
    ("4, of which Destroyed: 4", (None, None, None, None, 4)),
    ("7", (None, None, None, None, None)),
    (None, (None, None, None, None, None)),
    ("5, of which destroyed: 99999999999", (None, None, None, None, 5)),
]


def test_summary_counts(spark):
    df = spark.createDataFrame([(s,) for s, _ in SUMMARY_CASES], "s string")
    labels = ("destroyed", "damaged", "abandoned", "captured")
    got = df.select("s", *[labelled_count("s", x).alias(x) for x in labels], leading_total("s").alias("t")).collect()
    want = dict(SUMMARY_CASES)
    for r in got:
        assert tuple(r)[1:] == want[r["s"]], r["s"]


def test_lenient_int(spark):
    cases = {"12": 12, " 7 ": 7, "+5": 5, "-3": -3, "1.5": 1, "1.": 1, ".5": None, "1-3": None, "": None,
             "x1": None, "007": 7, "2147483648": None, "2147483647": 2147483647}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for r in df.select("t", lenient_int("t").alias("v")).collect():
        assert r["v"] == cases[r["t"]], r["t"]


def test_trim_is_blank_only(spark):
    # Made-up padded values: blanks go, tab and NBSP stay.
    df = spark.createDataFrame([("  a  ",), ("\tb ",), ("c  ",)], "v string")
    assert [r[0] for r in df.select(trim_blank("v")).collect()] == ["a", "\tb", "c "]


def test_status_word_and_host(spark):
    df = spark.createDataFrame([("damaged and abandoned", "https://Ex.Example.NET/a?b"),
                                ("captured, later destroyed", "no-scheme"),
                                ("sunk", "http://host#frag")], "t string, u string")
    got = df.select(first_status_word("t"), url_host("u")).collect()
    assert [tuple(r) for r in got] == [("damaged", "ex.example.net"), ("captured", None), ("other", "host")]


def test_item_status_keeps_trailing_blank(spark):
    df = spark.createDataFrame([("2, sunk 'Aurora'",)], "t string")
    assert df.select(item_status("t")).first()[0] == "sunk "


def test_texts_list_an_id_where_their_tokens_hold_one(spark):
    draw = random.Random(5)
    parts = ["1", "12345", "2147483647", "2147483648", "0000000000007", "1.5", ".5", "-3", "+4", "1-3", ",", ", ", " ", "\n",
             "and", "(", ")", "lost", "'"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 6))) for _ in range(4000)]
    df = spark.createDataFrame([(t,) for t in [*texts, *[t for t, _, _ in ITEM_CASES if t]]], "v string")
    parsed = F.exists(item_ids("v"), lambda i: i.isNotNull())
    both = df.select("v", lists_id("v").alias("found"), parsed.alias("parsed")).collect()
    assert {r["parsed"] for r in both} == {True, False}
    assert [r for r in both if r["found"] != r["parsed"]] == []
