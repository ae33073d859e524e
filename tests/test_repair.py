"""Withdrawn landings, merged proofs, backfilled summaries and exports on the smallest tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from lossledger.plans.load import seeded_warehouse
from lossledger.sinks import warehouse as warehouse_module


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_merging_proofs_leaves_items_where_they_are(spark, small_dir, monkeypatch):
    store = seeded_warehouse(spark, small_dir)
    first = store.read("proofs").where("proof like 'https%'").agg(F.min("id")).first()[0]
    twin = store.read("proofs").where(F.col("id") == first).select((F.col("id") + 1_000_000).alias("id"), F.upper("proof").alias("proof"))
    store.append_proofs(twin)
    cited = store.read("loss_item").limit(3).withColumn("proof_id", F.lit(first + 1_000_000)).checkpoint()
    store.replace_snapshots("loss_item", cited, cited)

    def gather(*_):
        raise AssertionError("rows that lie together were gathered again")

    monkeypatch.setattr(warehouse_module, "gather_folders", gather)
    store.merge_proofs(F.lower("proof"))
    assert store.read("loss_item").where(F.col("proof_id") == first + 1_000_000).count() == 0
    assert store.read("loss_item").where(F.col("proof_id") == first).count() >= 3
