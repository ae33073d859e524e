"""The steps of a load as jobs of their own: scan, summaries, proof dictionary, loss items.

Each checks all file names and headers before it writes anything, sets the rows
of rejected landings aside, writes its table and returns what it reads back.
``Warehouse.load`` runs all of them on the same input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.operators.keys import max_id
from lossledger.plans.context import LoadInput
from lossledger.schema import LOSS_ITEM_COLUMNS, REPORT_COLUMNS, TAG_COLUMNS
from lossledger.session import fresh_work_dir
from lossledger.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def _started(spark: SparkSession, data_dir: str, dictionary: bool = False) -> tuple[Warehouse, LoadInput]:
    """A new warehouse, if asked with the stored dictionary, and the checked input."""
    load = LoadInput(spark, data_dir)
    load.stage()
    warehouse = Warehouse(spark, fresh_work_dir(spark, "warehouse"))
    if dictionary:
        warehouse.seed(proofs=load.tables.proof_registry)
    warehouse.create_missing()
    return warehouse, load


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows of valid, current landings with file name and tags, values unchanged.

    They are written to the shared folder, and beside them the rows of all other
    landings with the reason (``LoadInput.rejected_rows``).
    """
    load = LoadInput(spark, data_dir)
    load.stage(copy=True)
    return load.rows.select(*TAG_COLUMNS, "file_name", "landing_id", *REPORT_COLUMNS)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and category, the five counts parsed from its summary text, written to the summary table."""
    warehouse, load = _started(spark, data_dir)
    warehouse.load_summary(load)
    return warehouse.read("summary")


def proof_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary table after adding the input's new proofs; ``is_new`` marks them.

    How many proofs were offered and how many added is logged.
    """
    warehouse, load = _started(spark, data_dir, dictionary=True)
    last = max_id(warehouse.read("proofs"))
    offered, added = warehouse.load_proofs(load)
    log.info("proofs: %d offered, %d added", offered, added)
    return warehouse.dictionary().select("id", "proof", (F.col("id") > last).alias("is_new"))


def loss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed item id, with status text, tags and proof id, written to the loss_item table."""
    warehouse, load = _started(spark, data_dir, dictionary=True)
    warehouse.load_proofs(load)
    warehouse.load_items(load)
    return warehouse.read("loss_item").select(*LOSS_ITEM_COLUMNS)
