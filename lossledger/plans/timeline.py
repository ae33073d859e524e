"""Long views over all snapshots: compact item history, and parties compared day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossledger.operators.dealing import deal_out
from lossledger.operators.joins import match
from lossledger.plans.context import LoadInput
from lossledger.plans.load import seeded_warehouse
from lossledger.schema import LOSS_ITEM_COLUMNS, TAG_COLUMNS
from lossledger.session import fresh_work_dir

PARTY = ("conflict", "party")
ENTRY = tuple(c for c in LOSS_ITEM_COLUMNS if c != "as_of")


def validity_runs(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each distinct item row once per unbroken run of its party's snapshots that hold it equally often.

    ``snapshots`` adds those that hold no items. Places within a party are numbered on the
    small table of snapshots, which is written first, so that its size is known when it is
    joined; a run is where an entry's places follow each other. Rows are dealt out by entry once.
    """
    spark, path = items.sparkSession, fresh_work_dir(items.sparkSession, "places")
    dates = items.select(*TAG_COLUMNS).unionByName(snapshots.select(*TAG_COLUMNS)).distinct()
    numbered = dates.withColumn("_place", F.row_number().over(Window.partitionBy(*PARTY).orderBy("as_of")))
    numbered.write.parquet(path)
    placed = match(items, spark.read.schema(numbered.schema).parquet(path), TAG_COLUMNS)
    entries = deal_out(placed, *ENTRY).groupBy(*ENTRY, "as_of", "_place").agg(F.count(F.lit(1)).alias("copies"))
    number = F.row_number().over(Window.partitionBy(*ENTRY, "copies").orderBy("_place"))
    return (entries.withColumn("_run", F.col("_place") - number).groupBy(*ENTRY, "copies", "_run")
            .agg(F.min("as_of").alias("valid_from"), F.max("as_of").alias("valid_to"), F.count(F.lit(1)).alias("snapshots"))
            .drop("_run"))


def item_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss_item table after a load, stored as runs of snapshots from which any of them can be rebuilt."""
    warehouse, load = seeded_warehouse(spark, data_dir), LoadInput(spark, data_dir)
    warehouse.load(load)
    return validity_runs(warehouse.read("loss_item"), load.snapshots)


def compare_parties(snapshots: DataFrame, items: DataFrame) -> DataFrame:
    """Losses per category of each two parties of a conflict on every day that one of its parties reported.

    Each party is taken as of its latest snapshot up to that day. Windows and joins of
    days run on the small table of snapshots; items are counted per snapshot first.
    """
    known = snapshots.dropna(subset=list(PARTY)).select(*TAG_COLUMNS).distinct()
    days = known.select("conflict", F.col("as_of").alias("day")).distinct()
    grid = days.join(known.select(*PARTY).distinct(), "conflict")
    latest = F.last("as_of", ignorenulls=True).over(Window.partitionBy(*PARTY).orderBy("day"))
    current = (grid.join(known.withColumn("day", F.col("as_of")), ["conflict", "party", "day"], "left")
               .withColumn("as_of", latest).where("as_of is not null"))
    one, two = (current.select("conflict", "day", F.col("party").alias(f"party_{x}"), F.col("as_of").alias(f"as_of_{x}"))
                for x in "ab")
    pairs = one.join(two, ["conflict", "day"]).where("party_a < party_b")
    counts = items.groupBy(*TAG_COLUMNS, "category_name").agg(F.count(F.lit(1)).alias("_n"))
    key = ["conflict", "day", "party_a", "party_b", "as_of_a", "as_of_b"]
    sides = [pairs.withColumns({"party": F.col(f"party_{x}"), "as_of": F.col(f"as_of_{x}")}).join(counts, list(TAG_COLUMNS))
             .select(*key, "category_name", *[(F.col("_n") if x == y else F.lit(0)).alias(f"_{y}") for y in "ab"])
             for x in "ab"]
    both = sides[0].unionByName(sides[1]).groupBy(*key, "category_name").agg(
        F.sum("_a").alias("losses_a"), F.sum("_b").alias("losses_b"))
    ratio = F.when(F.col("losses_b") > 0, F.col("losses_a") / F.col("losses_b"))
    return both.withColumn("ratio", ratio).select(
        "conflict", "day", "party_a", "party_b", "category_name", "as_of_a", "as_of_b", "losses_a", "losses_b", "ratio")


def party_loss_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parties of each conflict compared per category, day by day."""
    load = LoadInput(spark, data_dir)
    return compare_parties(load.snapshots, load.parsed())
