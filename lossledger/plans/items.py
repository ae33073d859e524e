"""Loss items: one row per item id listed in an accepted report row.

Each report row's ``loss_item`` text, e.g. ``(12, 13 and 14, damaged and
abandoned)``, lists item ids and a status. The text is turned into a plain list before
the ids are exploded, so the costly regular expression runs once per
report row, not once per id. Everything is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.text import item_list, lenient_int, list_status, list_tokens, trim_blank
from lossledger.operators.joins import key_lookup
from lossledger.plans.scan import accepted_landings, accepted_rows, trimmed
from lossledger.schema import LOSS_ITEM_COLUMNS, TAG_COLUMNS
from lossledger.sources.tables import Inputs

ITEM_INPUT = ("category_name", "type_name", "loss_item", "loss_proof")


def parsed_items(rows: DataFrame, literal_one: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode trimmed report rows into (tags, category, type, loss_id, loss_type, proof).

    Rows with NULL text or without a parseable id give nothing; repeated ids
    and rows are kept. ``literal_one`` reproduces the legacy id defect.
    ``keep`` names extra input columns to carry along.
    """
    base = (trimmed(rows.select(*TAG_COLUMNS, *keep, *ITEM_INPUT), ITEM_INPUT)
            .withColumn("_listed", item_list("loss_item", literal_one=literal_one)))
    with_parts = base.select(
        *TAG_COLUMNS, *keep, "category_name", "type_name",
        F.explode(list_tokens("_listed")).alias("_token"),
        list_status("_listed").alias("loss_type"),
        F.col("loss_proof").alias("proof"),
    )
    parsed = with_parts.withColumn("loss_id", lenient_int("_token")).where(F.col("loss_id").isNotNull())
    return parsed.select(*TAG_COLUMNS, *keep, "category_name", "type_name", "loss_id", "loss_type", "proof")


def loss_item_rows(rows: DataFrame, dictionary: DataFrame, literal_one: bool = False) -> DataFrame:
    """Accepted report rows as loss_item rows with proof ids from ``dictionary``; NULL proof keeps NULL id.

    Proofs are looked up before the ids are listed, so that only report rows are shuffled.
    """
    cited = rows.select(*TAG_COLUMNS, *ITEM_INPUT).where("loss_item is not null").withColumn("_proof", trim_blank("loss_proof"))
    known = key_lookup(cited, dictionary, "_proof", "proof", "id", "proof_id")
    return parsed_items(known, literal_one=literal_one, keep=("proof_id",)).select(*LOSS_ITEM_COLUMNS)


def loss_items_legacy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows parsed as the legacy loader did, ids defect included."""
    from lossledger.plans.proofs import dictionary_after_load
    t = Inputs(spark, data_dir)
    rows = accepted_rows(t.report_rows, accepted_landings(t.landed_files, t.name_rules))
    return loss_item_rows(rows, dictionary_after_load(t.proof_registry, rows), literal_one=True)
