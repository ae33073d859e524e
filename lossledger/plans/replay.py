"""Rebuild the proof dictionary as a day-by-day history of loads would have.

Instead of looping over snapshots, every new proof's first snapshot in load order
(as_of, conflict, party) is found at once, and ids are given snapshot by
snapshot in that order. A value added by an earlier load therefore has a
smaller id, exactly as with one load per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.text import trim_blank
from lossledger.operators.keys import assign_ids, max_id
from lossledger.plans.context import LoadInput
from lossledger.schema import TAG_COLUMNS
from lossledger.session import checkpoint_dir


def dictionary_replay_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entries plus each new proof with the as_of of the load step that added it."""
    load = LoadInput(spark, data_dir)
    registry = load.tables.proof_registry
    stored = registry.where(F.col("proof").isNotNull()).select("id", "proof")
    cited = (load.rows.select(trim_blank("loss_proof").alias("proof"), F.struct(*TAG_COLUMNS).alias("_step"))
             .where(F.col("proof").isNotNull()).groupBy("proof").agg(F.min("_step").alias("_step")))
    checkpoint_dir(spark)
    fresh = cited.join(stored.select("proof"), "proof", "left_anti").select("proof", "_step.*").checkpoint()
    numbered = assign_ids(fresh, "proof", max_id(registry), group_cols=TAG_COLUMNS)
    return (stored.select("id", "proof", F.lit(None).cast("string").alias("first_as_of"))
            .unionByName(numbered.select("id", "proof", F.col("as_of").alias("first_as_of"))))
