"""Type-name variants and renamed categories on small tables written here."""

from __future__ import annotations

import datetime as dt

from lossledger.plans.naming import category_rename_tracking, name_key, type_name_normalization

REPORT = ["category_counter", "category_name", "category_summary", "type_name", "type_ttl_count", "loss_item",
          "loss_proof"]
RULES = [(1, "as_of", 1, "date_from_filename", None, None),
         (2, "conflict", 2, "resolve_from_filename", "attack-on-europe", "War"),
         (3, "party", 3, "resolve_from_filename", "-documenting-equipment", "Russia")]


def _write(spark, root, files):
    """``files`` maps a date to its (category, type) lines."""
    landed, rows = [], []
    for i, (day, lines) in enumerate(sorted(files.items())):
        path = f"/l/{i}/{day}_attack-on-europe-documenting-equipment.csv"
        landed.append((i, path, dt.datetime(2030, 1, 1), 1, REPORT, len(lines)))
        # Made-up report lines for the test.
        rows += [(i, path, "1", cat, "1, of which destroyed: 1", typ, "1", "(1, destroyed)", "p") for cat, typ in lines]
    spark.createDataFrame(landed, "landing_id bigint, source_file string, landed_at timestamp, byte_size bigint, "
                                  "header array<string>, declared_rows int").write.parquet(f"{root}/landed_files.parquet")
    spark.createDataFrame(rows, "landing_id bigint, source_file string, " + ", ".join(f"{c} string" for c in REPORT)
                          ).write.parquet(f"{root}/report_rows.parquet")
    spark.createDataFrame(RULES, "rule_id bigint, column_name string, rule_order int, method string, "
                                 "match_key string, label string").write.parquet(f"{root}/name_rules.parquet")


def test_name_key_folds_variants(spark):
    df = spark.createDataFrame([("Mivor-13M",), (" mivor 13m",), ("Mívor‐13M",), ("MIVOR_13M ",), ("Other",)],
                               "t string")
    keys = [r[0] for r in df.select(name_key("t")).collect()]
    assert keys[:4] == ["mivor13m"] * 4 and keys[4] == "other"


def test_canonical_name_is_most_frequent_spelling(spark, scratch_dir):
    _write(spark, scratch_dir, {"2030-01-01": [("Tanks", "Mivor-13M")] * 3 + [("Tanks", " mivor 13m"),
                                                                                ("Tanks", "Mívor-13M"),
                                                                                ("Tanks", "Kavor-1")]})
    got = {r["type_name"]: (r["canonical_name"], r["variants"], r["group_rows"])
           for r in type_name_normalization(spark, scratch_dir).collect()}
    assert got["Mivor-13M"] == ("Mivor-13M", 3, 5)
    assert got[" mivor 13m"][0] == "Mivor-13M" and got["Mívor-13M"][0] == "Mivor-13M"
    assert got["Kavor-1"] == ("Kavor-1", 1, 1)


def test_renamed_category_is_paired(spark, scratch_dir):
    _write(spark, scratch_dir, {
        "2030-01-01": [("Armoured Cars", "A-1"), ("Armoured Cars", "A-2"), ("Tanks", "T-1")],
        "2030-01-02": [("Armored Cars", "A-1"), ("Armored Cars", "A-2"), ("Tanks", "T-1"), ("Drones", "D-1")],
    })
    got = [(r["old_name"], r["new_name"], r["shared_types"], r["overlap"])
           for r in category_rename_tracking(spark, scratch_dir).collect()]
    assert got == [("Armoured Cars", "Armored Cars", 2, 1.0)]
