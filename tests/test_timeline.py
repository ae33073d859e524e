"""Compact history and party comparison against plain versions, on snapshots made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from lossledger.plans.timeline import compare_parties, validity_runs
from lossledger.schema import LOSS_ITEM_SCHEMA

SNAPSHOT = "as_of string, conflict string, party string"


def _made_up(spark):
    rng = random.Random(3)
    snapshots = [(f"2030-01-{d:02}", "War", p) for p in ("North", "South", "West") for d in range(1, 9) if rng.random() < 0.7]
    items = [(*s, rng.choice(["Tanks", None]), "A", rng.randrange(3), "sunk", None)
             for s in snapshots for _ in range(rng.randrange(5))]
    return snapshots, items, spark.createDataFrame(snapshots, SNAPSHOT), spark.createDataFrame(items, LOSS_ITEM_SCHEMA)


def test_runs_rebuild_every_snapshot(spark):
    snapshots, items, snapshot_table, item_table = _made_up(spark)
    runs = validity_runs(item_table, snapshot_table).collect()
    rebuilt = Counter()
    for r in runs:
        held = [s for s in snapshots if s[1:] == (r.conflict, r.party) and r.valid_from <= s[0] <= r.valid_to]
        assert len(held) == r.snapshots
        for s in held:
            rebuilt[(*s, r.category_name, r.type_name, r.loss_id, r.loss_type, r.proof_id)] += r.copies
    assert rebuilt == Counter(items)
    assert len(runs) < len(set(items))


def test_parties_are_compared_as_of_their_latest_snapshot(spark):
    snapshots, items, snapshot_table, item_table = _made_up(spark)
    want = {}
    for day in {s[0] for s in snapshots}:
        latest = {p: max((s[0] for s in snapshots if s[2] == p and s[0] <= day), default=None)
                  for p in ("North", "South", "West")}
        for a in latest:
            for b in latest:
                if a < b and latest[a] and latest[b]:
                    for category in ("Tanks", None):
                        n, m = (sum(i[0] == latest[p] and i[2] == p and i[3] == category for i in items) for p in (a, b))
                        if n or m:
                            want[day, a, b, category] = (latest[a], latest[b], n, m, n / m if m else None)
    got = {(r.day, r.party_a, r.party_b, r.category_name): tuple(r)[5:] for r in
           compare_parties(snapshot_table, item_table).collect()}
    assert got == want
