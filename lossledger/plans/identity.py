"""Which loss an item row stands for, when its number was misread or has shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossledger.functions.text import item_status, item_tokens, lenient_int
from lossledger.operators.dealing import deal_out
from lossledger.operators.joins import match
from lossledger.plans.context import LoadInput
from lossledger.plans.items import ITEM_INPUT
from lossledger.plans.load import seeded_warehouse
from lossledger.plans.scan import trimmed
from lossledger.schema import LOSS_ITEM_COLUMNS, TAG_COLUMNS
from lossledger.session import checkpoint_dir
from lossledger.sinks.warehouse import Warehouse

# What a stored row and a reported item must share, besides the number as the old parser read it.
REPORTED = ("conflict", "party", "category_name", "type_name", "loss_id", "loss_type", "proof")
# A piece of evidence: the items of one type that cite the same proof.
EVIDENCE = ("conflict", "party", "category_name", "type_name", "proof")
_CHUNK = 4096


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its ``copies`` column says, which is dropped; no array grows with it beyond n / 4096."""
    chunks = F.sequence(F.lit(0), F.floor((F.col(copies) - 1) / _CHUNK))
    places = F.sequence(F.lit(1), F.least(F.lit(_CHUNK), F.col(copies) - F.col("_chunk") * _CHUNK))
    return (rows.where(F.col(copies) > 0).withColumn("_chunk", F.explode(chunks))
            .withColumn("_place", F.explode(places)).drop("_chunk", "_place", copies))


def readings(rows: DataFrame) -> DataFrame:
    """Every id that report rows list, as ``new_id``, beside what the old parser read in its place, as ``loss_id``.

    Both parsers put the same commas into a text, so their tokens stand at the same places.
    """
    base = trimmed(rows.select(*TAG_COLUMNS, *ITEM_INPUT), ITEM_INPUT)
    tokens = F.arrays_zip(item_tokens("loss_item").alias("new"), item_tokens("loss_item", literal_one=True).alias("old"))
    listed = base.select("conflict", "party", "category_name", "type_name", item_status("loss_item").alias("loss_type"),
                         F.col("loss_proof").alias("proof"), F.explode(tokens).alias("_token"))
    return (listed.withColumns({"new_id": lenient_int("_token.new"), "loss_id": lenient_int("_token.old")})
            .where("new_id is not null").select(*REPORTED, "new_id").distinct())


def restored_ids(stored: DataFrame, dictionary: DataFrame, reported: DataFrame) -> DataFrame:
    """Stored item rows with the ids that ``reported`` readings explain, and their former id as ``old_loss_id``.

    Equal rows are shared out evenly among the ids that explain them. Where that is
    not possible, or nothing explains them, they keep their id. ``reported`` is read twice.
    """
    entries = dictionary.select(F.col("id").alias("proof_id"), "proof", F.lit(True).alias("_entry"))
    groups = (stored.groupBy(*LOSS_ITEM_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).join(entries, "proof_id", "left")
              .withColumn("_known", F.col("proof_id").isNull() | F.col("_entry").isNotNull()))
    choices = reported.groupBy(*REPORTED).agg(F.count(F.lit(1)).alias("_m"))
    counted = match(groups, choices, REPORTED, "left")
    shared = F.coalesce(F.col("_known") & (F.col("_n") % F.col("_m") == 0), F.lit(False))
    found = (match(counted.where(shared), reported, REPORTED)
             .withColumn("_copies", (F.col("_n") / F.col("_m")).cast("bigint")))
    kept = counted.where(~shared).withColumns({"new_id": F.col("loss_id"), "_copies": F.col("_n")})
    columns = [F.col("new_id").alias(c) if c == "loss_id" else F.col(c) for c in LOSS_ITEM_COLUMNS]
    return repeated(found.unionByName(kept).select(*columns, F.col("loss_id").alias("old_loss_id"), "_copies"), "_copies")


def restore_stored_ids(warehouse: Warehouse, load: LoadInput) -> DataFrame:
    """Repair the loss_item table, rewriting only snapshots in which an id changes; returns all its rows."""
    checkpoint_dir(warehouse.spark)
    reported = readings(load.rows).checkpoint()
    rows = restored_ids(warehouse.read("loss_item"), warehouse.read("proofs"), reported).checkpoint()
    changed = rows.where("not loss_id <=> old_loss_id").select(*TAG_COLUMNS).distinct()
    warehouse.replace_snapshots("loss_item", match(rows, changed, TAG_COLUMNS, "left_semi").drop("old_loss_id"), changed)
    return rows


def stored_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored item rows with the ids that the old parser lost, taken from later reports of the same losses."""
    return restore_stored_ids(seeded_warehouse(spark, data_dir), LoadInput(spark, data_dir))


def follow_losses(items: DataFrame) -> DataFrame:
    """Each loss once, with the snapshots and list numbers under which a party's reports show it.

    ``items`` are parsed items with their ``proof`` text. A loss is followed by its
    evidence where every snapshot that cites it does so for equally many items: these
    then correspond in the order of their numbers. Items without proof, and those of
    shared pages whose number of items changes, are followed by their list number.
    ``renumbered`` counts how often the number changed. Repeated rows count once.
    """
    # All steps look at the items of one piece of evidence, so rows are dealt out by it once.
    listed = (deal_out(items, *EVIDENCE).groupBy(*EVIDENCE, "as_of", "loss_id")
              .agg(F.max("loss_type").alias("loss_type")))
    cited = Window.partitionBy(*EVIDENCE, "as_of")
    evidence = Window.partitionBy(*EVIDENCE)
    steady = F.col("proof").isNotNull() & (F.min("_n").over(evidence) == F.max("_n").over(evidence))
    placed = (listed.withColumns({"_place": F.row_number().over(cited.orderBy("loss_id")), "_n": F.count(F.lit(1)).over(cited)})
              .withColumn("_steady", steady)
              .withColumn("followed_by", F.when(F.col("_steady"), "evidence").otherwise("number"))
              .withColumn("_place", F.when(F.col("_steady"), F.col("_place")).otherwise(F.col("loss_id"))))
    loss = (*EVIDENCE, "followed_by", "_place")
    before = F.lag("loss_id").over(Window.partitionBy(*loss).orderBy("as_of"))
    return (placed.withColumn("_moved", (F.col("loss_id") != before).cast("int")).groupBy(*loss)
            .agg(F.min("as_of").alias("first_seen"), F.max("as_of").alias("last_seen"),
                 F.count(F.lit(1)).alias("snapshots"), F.min_by("loss_id", "as_of").alias("first_id"),
                 F.max_by("loss_id", "as_of").alias("last_id"),
                 F.coalesce(F.sum("_moved"), F.lit(0)).alias("renumbered"),
                 F.max_by("loss_type", "as_of").alias("last_status"))
            .drop("_place"))


def loss_identity_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported loss followed through its party's snapshots, also where its list number shifts."""
    load = LoadInput(spark, data_dir)
    load.stage_landings()
    return follow_losses(load.parsed())
