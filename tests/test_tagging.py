"""Tagging file names with rules, and landing acceptance, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from lossledger.operators.tagging import AliasTag, ConstantTag, tag_names
from lossledger.plans.scan import header_checks, landing_status

RULES = [
    (1, "as_of", 1, "date_from_filename", None, None),
    (2, "conflict", 2, "resolve_from_filename", "attack-on-europe", "War"),
    (3, "party", 3, "resolve_from_filename", "attack-on-europe-documenting-equipment", "Russia"),
    (4, "party", 3, "resolve_from_filename", "attack-on-europe-documenting-ukrainian", "Ukraine"),
]
RULE_SCHEMA = ("rule_id bigint, column_name string, rule_order int, method string, match_key string, "
               "label string")

NAMES = {
    "2025-04-11_attack-on-europe-documenting-equipment_parsed.csv": ("2025-04-11", "War", "Russia", None),
    "2025-04-12_attack-on-europe-documenting-ukrainian_parsed.csv": ("2025-04-12", "War", "Ukraine", None),
    "2025-04-11_2025-05-01_attack-on-europe-documenting-equipment.csv": ("2025-04-11", "War", "Russia", None),
    "2025-13-45_attack-on-europe-documenting-equipment.csv": ("2025-13-45", "War", "Russia", None),
    "attack-on-europe-documenting-equipment.csv": (None, "War", "Russia", "no_date"),
    "2025-04-11_attack-on-europe.csv": ("2025-04-11", "War", None, "party:no_match"),
    "2025-04-11_attack-on-europe-documenting-equipment_attack-on-europe-documenting-ukrainian.csv":
        ("2025-04-11", "War", None, "party:many_matches"),
    "2025-04-11_elsewhere.csv": ("2025-04-11", None, None, "conflict:no_match"),
    "x.csv": (None, None, None, "no_date"),
}


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA)


def test_tags_and_errors(spark, rules):
    names = spark.createDataFrame([(n,) for n in NAMES], "file_name string")
    got = {r["file_name"]: (r["as_of"], r["conflict"], r["party"], r["tag_error"])
           for r in tag_names(names, rules).collect()}
    assert got == NAMES


def test_alias_and_constant(spark, rules):
    names = spark.createDataFrame([("2025-04-11_attack-on-europe-documenting-equipment.csv",)], "file_name string")
    out = tag_names(names, rules, extra=(AliasTag("theatre", "conflict"), ConstantTag("source", "staging")))
    r = out.first()
    assert (r["theatre"], r["source"]) == ("War", "staging")
    with pytest.raises(ValueError):
        tag_names(names, rules, extra=(AliasTag("theatre", "region"),))


def test_unknown_method_fails(spark):
    bad = spark.createDataFrame([(1, "as_of", 1, "guess_from_filename", None, None)], RULE_SCHEMA)
    names = spark.createDataFrame([("a.csv",)], "file_name string")
    with pytest.raises(ValueError):
        tag_names(names, bad)


REQUIRED = ["category_counter", "category_name", "category_summary", "type_name", "type_ttl_count",
            "loss_item", "loss_proof"]


def test_header_checks(spark):
    rows = [(1, REQUIRED), (2, list(reversed(REQUIRED)) + ["type_url"]), (3, REQUIRED[:4] + REQUIRED[5:]),
            (4, REQUIRED + ["loss_item"])]
    df = spark.createDataFrame(rows, "landing_id bigint, header array<string>")
    got = {r["landing_id"]: (r["missing"], r["extra"], r["repeated"], r["ok"]) for r in header_checks(df).collect()}
    assert got[1] == ([], [], [], True)
    assert got[2] == ([], ["type_url"], [], True)
    assert got[3] == (["type_ttl_count"], [], [], False)
    assert got[4] == ([], [], ["loss_item"], False)


def test_latest_landing_of_a_name_wins(spark, rules):
    t0 = dt.datetime(2025, 4, 11, 12, 0)
    name = "/landing/1/2025-04-11_attack-on-europe-documenting-equipment.csv"
    rows = [
        (1, name, t0, REQUIRED),
        (2, name.replace("/1/", "/2/"), t0 + dt.timedelta(days=1), REQUIRED),
        (3, "/landing/3/2025-04-12_attack-on-europe-documenting-ukrainian.csv", t0, REQUIRED[:3]),
        (4, "/landing/4/nodate_attack-on-europe-documenting-ukrainian.csv", t0, REQUIRED),
    ]
    landed = spark.createDataFrame(rows, "landing_id bigint, source_file string, landed_at timestamp, "
                                         "header array<string>")
    got = {r["landing_id"]: r["reason"] for r in landing_status(landed, rules).collect()}
    assert got == {1: "superseded", 2: None, 3: "header:missing", 4: "name:no_date"}
