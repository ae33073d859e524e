"""Lost item ids and shifted list numbers, on reports made up for the test and against a plain version."""

from __future__ import annotations

from collections import Counter

from lossledger.plans import identity
from lossledger.schema import LOSS_ITEM_SCHEMA, REPORT_COLUMNS, TAG_COLUMNS

KEY = ("2030-01-01", "War", "North", "Tanks", "A")


def _repaired(spark, text, stored, proof_id=5):
    report = dict(zip(TAG_COLUMNS, KEY), category_name="Tanks", type_name="A", loss_item=text, loss_proof=" http://p ")
    rows = spark.createDataFrame([tuple(report.get(c) for c in (*TAG_COLUMNS, *REPORT_COLUMNS))],
                                 ", ".join(f"{c} string" for c in (*TAG_COLUMNS, *REPORT_COLUMNS)))
    items = spark.createDataFrame([(*KEY, i, "damaged", proof_id) for i in stored], LOSS_ITEM_SCHEMA)
    entries = spark.createDataFrame([(5, "http://p")], "id long, proof string")
    found = identity.restored_ids(items, entries, identity.readings(rows)).collect()
    assert Counter(r.old_loss_id for r in found) == Counter(stored)
    return sorted(r.loss_id for r in found)


def test_lost_ids_come_back(spark):
    assert _repaired(spark, "(2, 3 and 4, damaged)", [2, 1, 4]) == [2, 3, 4]
    assert _repaired(spark, "(7 and 8 and 9, damaged)", [1, 1, 1, 1, 9, 9]) == [7, 7, 8, 8, 9, 9]
    assert _repaired(spark, "(7 and 8 and 9, damaged)", [1, 1, 1]) == [1, 1, 1]  # two ids cannot share three rows
    assert _repaired(spark, "(2, 3 and 4, damaged)", [1], proof_id=6) == [1]  # an entry that is not in the dictionary


def test_many_copies_are_repeated_in_full(spark):
    rows = spark.createDataFrame([("a", 10_000), ("b", 4096), ("c", 1), ("d", 0)], "k string, n long")
    assert Counter(r.k for r in identity.repeated(rows, "n").collect()) == {"a": 10_000, "b": 4096, "c": 1}


def test_losses_are_followed_when_numbers_shift(spark):
    day = lambda d, entries: [(f"2030-01-0{d}", "War", "North", "Tanks", "A", i, s, p) for i, s, p in entries]
    items = (day(1, [(1, "damaged", "u"), (2, "sunk", "v"), (2, "sunk", "v"), (3, "sunk", None), (4, "sunk", "w")])
             + day(2, [(1, "sunk", "new"), (2, "captured", "u"), (3, "sunk", "v"), (4, "sunk", None), (5, "sunk", "w"), (6, "sunk", "w")]))
    df = spark.createDataFrame(items, "as_of string, conflict string, party string, category_name string, "
                                      "type_name string, loss_id int, loss_type string, proof string")
    found = {(r.proof, r.first_id, r.last_id, r.snapshots, r.renumbered, r.followed_by, r.last_status)
             for r in identity.follow_losses(df).collect()}
    assert found == {("u", 1, 2, 2, 1, "evidence", "captured"), ("v", 2, 3, 2, 1, "evidence", "sunk"),
                     ("new", 1, 1, 1, 0, "evidence", "sunk"), (None, 3, 3, 1, 0, "number", "sunk"),
                     (None, 4, 4, 1, 0, "number", "sunk"), ("w", 4, 4, 1, 0, "number", "sunk"),
                     ("w", 5, 5, 1, 0, "number", "sunk"), ("w", 6, 6, 1, 0, "number", "sunk")}
