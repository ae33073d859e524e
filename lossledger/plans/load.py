"""Loading snapshots into the output tables, and reports about a load.

The load queries start a fresh warehouse under the session's shared
checkpoint folder from the tables earlier loads left behind (stored items,
stored summary, proof registry), run the load on the landed input and return
what the contract of each query asks for: the final tables, the counts, the
layout or the export listing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.operators.dealing import deal_out
from lossledger.operators.joins import match
from lossledger.plans.context import LoadInput
from lossledger.schema import ITEM_TYPE_COLUMNS, LOSS_ITEM_COLUMNS, TAG_COLUMNS
from lossledger.session import fresh_work_dir
from lossledger.sinks.warehouse import FACT_TABLES, LoadInterrupted, Warehouse


def seeded_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    """A warehouse holding the stored tables of ``data_dir`` as its starting state."""
    load = LoadInput(spark, data_dir)
    wh = Warehouse(spark, root or fresh_work_dir(spark, "warehouse"))
    wh.seed(summary=load.tables.stored_summary, proofs=load.tables.proof_registry,
            loss_item=load.tables.stored_items)
    return wh


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every accepted snapshot; return the final loss_item table."""
    wh = seeded_warehouse(spark, data_dir)
    wh.load(LoadInput(spark, data_dir))
    return wh.read("loss_item").select(*LOSS_ITEM_COLUMNS)


def summary_table_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table after loading every accepted snapshot."""
    wh = seeded_warehouse(spark, data_dir)
    wh.load(LoadInput(spark, data_dir))
    return wh.read("summary")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows offered and written per table and loaded snapshot, and proofs offered and new."""
    wh = seeded_warehouse(spark, data_dir)
    report = wh.load(LoadInput(spark, data_dir))
    return wh.load_counts(report)


def load_restart_recovery(spark: SparkSession, data_dir: str, stop_after: str = "proofs") -> DataFrame:
    """A load stopped after ``stop_after`` and run again; the final loss_item table."""
    wh = seeded_warehouse(spark, data_dir)
    try:
        wh.load(LoadInput(spark, data_dir), stop_after=stop_after)
    except LoadInterrupted:
        pass
    wh.load(LoadInput(spark, data_dir))
    return wh.read("loss_item").select(*LOSS_ITEM_COLUMNS)


def clustered_items_layout(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows of one date read back from the clustered loss_item table (default: latest date).

    The filter on the partition column prunes the scan to that date's folder.
    """
    wh = seeded_warehouse(spark, data_dir)
    wh.load(LoadInput(spark, data_dir))
    table = wh.read("loss_item")
    if as_of is None:
        as_of = table.agg(F.max("as_of")).first()[0]
    return table.where(F.col("as_of") == F.lit(as_of)).select(*LOSS_ITEM_COLUMNS)


def stored_items_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored loss_item rows with the number of copies each stood for.

    The repaired rows are written back only for snapshots holding copies.
    """
    wh = seeded_warehouse(spark, data_dir)
    return wh.dedupe_items()


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each loaded snapshot's summary and item rows, and the dictionary, as CSV folders."""
    from lossledger.plans.items import loss_item_rows
    from lossledger.sinks.export import export_snapshots
    load = LoadInput(spark, data_dir)
    root = fresh_work_dir(spark, "export")
    tables = {"summary": load.summary, "loss_item": loss_item_rows(load.rows, load.dictionary)}
    return export_snapshots(spark, root, tables, load.snapshots, load.dictionary.select("id", "proof"))


def load_to_files_and_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows offered, in the table and in the CSV folder of every loaded snapshot, and how many differ."""
    warehouse, load = seeded_warehouse(spark, data_dir), LoadInput(spark, data_dir)
    return load_everywhere(warehouse, load, fresh_work_dir(spark, "export"))


def load_everywhere(warehouse: Warehouse, load: LoadInput, folder: str) -> DataFrame:
    """Load the tables, write what they now hold for each loaded snapshot to CSV folders, and compare both.

    For tables alone use ``Warehouse.load``, for files alone ``export_snapshots``.
    """
    from lossledger.sinks.export import export_table, read_csv, write_csv
    keys, report = list(TAG_COLUMNS), warehouse.load(load)
    dictionary = warehouse.dictionary()
    write_csv(dictionary, f"{folder}/proofs")
    filed = {"proofs": read_csv(warehouse.spark, f"{folder}/proofs", dictionary.schema)}
    tabled = {"proofs": dictionary}
    for table in FACT_TABLES:
        # Copied to every executor, the snapshots leave the rows where the table has them: together.
        tabled[table] = match(warehouse.read(table), F.broadcast(load.snapshots), keys, "left_semi")
        filed[table] = export_table(folder, table, tabled[table], load.snapshots, gathered=True).drop("folder")
    parts = []
    for table in tabled:
        tags = keys if table in FACT_TABLES else []
        both = tabled[table].withColumns({"_t": F.lit(1), "_f": F.lit(0)}).unionByName(
            filed[table].withColumns({"_t": F.lit(0), "_f": F.lit(1)}))
        if table == "loss_item":
            both = deal_out(both, *ITEM_TYPE_COLUMNS)
        counted = (both.groupBy(*tabled[table].columns).agg(F.sum("_t").alias("_t"), F.sum("_f").alias("_f"))
                   .select(*tags, F.lit(0).alias("_o"), "_t", "_f", F.abs(F.col("_t") - F.col("_f")).alias("_d")))
        none = {"_t": F.lit(0), "_f": F.lit(0), "_d": F.lit(0)}
        if tags:
            counted = (counted.unionByName(report.offered[table].select(*tags, F.lit(1).alias("_o")).withColumns(none))
                       .unionByName(load.snapshots.select(*tags, F.lit(0).alias("_o")).withColumns(none)))
        sums = counted.groupBy(*tags).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for c, n in (
            ("_o", "offered"), ("_t", "in_table"), ("_f", "in_files"), ("_d", "differing"))])
        if not tags:
            sums = sums.withColumns({"offered": F.lit(report.proofs_offered).cast("bigint"),
                                     **{k: F.lit(None).cast("string") for k in keys}})
        parts.append(sums.select(F.lit(table).alias("table_name"), *keys, "offered", "in_table", "in_files", "differing"))
    return reduce(DataFrame.unionByName, parts)


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the declared tables when missing and return their column layout."""
    from lossledger.sinks.specs import create_declared_tables, declared_layout
    specs = LoadInput(spark, data_dir).tables.table_specs
    wh = Warehouse(spark, fresh_work_dir(spark, "warehouse"))
    create_declared_tables(wh, specs)
    return declared_layout(specs)
