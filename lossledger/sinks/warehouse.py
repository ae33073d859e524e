"""The output tables: summary, proofs and loss_item as Parquet datasets.

Layout under a warehouse root (a shared folder every executor can reach):

* ``summary`` and ``loss_item`` are partitioned by ``as_of``, then
  ``conflict`` and ``party``, so one snapshot is one partition directory and a
  reload replaces exactly that directory (dynamic partition overwrite);
  reading one date prunes to its directory. Rows are rebalanced per snapshot
  (a large one split over several tasks) and sorted by the lookup columns
  (category, type, status), so Parquet min/max statistics skip row groups
  for lookups by those columns. Each loaded snapshot also has a row that is
  empty but for its tags and ``_loaded``. With it a snapshot loaded without rows has a
  partition too, which replaces the old one. Readers leave these rows out.
* ``proofs`` is unpartitioned and append-only: new ids are appended, stored
  ids never change. A rewritten dictionary is a new version in a folder of its
  own. One empty file, ``_versions/<number>-<folder>``, puts it in force: the highest
  number counts. So a stop at any point leaves the old version or the new one.
* ``_tables/<name>.json`` records the table's declared schema, partitioning,
  clustering, index columns and constraints.

A load writes the dictionary first, then the fact tables. Each write is one
Spark job whose output commits per partition, so a stopped load leaves every
snapshot either old or new, and running the same load again finishes it:
the dictionary append adds only values still missing, and the fact writes
replace whole snapshots.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from lossledger.operators.constraints import insert_or_ignore
from lossledger.operators.joins import match
from lossledger.operators.keys import new_entries
from lossledger.schema import (LOSS_ITEM_INDEX_COLUMNS, LOSS_ITEM_SCHEMA, PROOFS_SCHEMA, SUMMARY_SCHEMA,
                               TAG_COLUMNS)
from lossledger.session import checkpoint_dir
from lossledger.sinks.folders import gather_folders, sorted_shares

FACT_TABLES = ("summary", "loss_item")
# True in the row that stands for a loaded snapshot, NULL in all others.
LOADED = StructField("_loaded", BooleanType())
# Spark copies a dictionary of up to about so many entries to every executor, which saves a shuffle of the rows.
COPIED_ENTRIES = 250_000
SCHEMAS = {"summary": SUMMARY_SCHEMA, "proofs": PROOFS_SCHEMA, "loss_item": LOSS_ITEM_SCHEMA}
PARTITION_COLUMNS = {"summary": TAG_COLUMNS, "loss_item": TAG_COLUMNS, "proofs": ()}
CLUSTER_COLUMNS = {"summary": ("category_name",), "loss_item": ("category_name", "type_name", "loss_type"),
                   "proofs": ("id",)}


class LoadInterrupted(RuntimeError):
    """Raised when a load is asked to stop after a step (to exercise restarts)."""


@dataclass
class LoadReport:
    """What a load offered and wrote, and what it set aside."""

    proofs_offered: int = 0
    proofs_written: int = 0
    loaded_snapshots: DataFrame | None = None
    offered: dict[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None
    rejected_rows: DataFrame | None = None
    steps: list[str] = field(default_factory=list)


class Warehouse:
    """Read, create and write the output tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and reads -------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def location(self, table: str) -> str:
        """The folder that holds the table's rows now."""
        version = self._version() if table == "proofs" else None
        return self.path(version[1] if version else table)

    def _version(self) -> tuple[int, str] | None:
        """Number and folder of the dictionary version in force; None while it is the first one."""
        place, fs = self._fs(self.path("_versions"))
        if not fs.exists(place):
            return None
        number, folder = max((f.getPath().getName().split("-", 1) for f in fs.listStatus(place)), key=lambda v: int(v[0]))
        return int(number), folder

    def exists(self, table: str) -> bool:
        p, fs = self._fs(self.location(table))
        return fs.exists(p)

    def read(self, table: str) -> DataFrame:
        """A table read with its declared schema and column order (works when empty)."""
        return self._stored(table).where(F.col(LOADED.name).isNull()).select(*SCHEMAS[table].fieldNames())

    def _stored(self, table: str) -> DataFrame:
        """A table with the rows that stand for loaded snapshots."""
        return self.spark.read.schema(StructType([*SCHEMAS[table].fields, LOADED])).parquet(self.location(table))

    def dictionary(self) -> DataFrame:
        """Dictionary entries with a proof (stored NULL proofs are not entries)."""
        return self.read("proofs").where(F.col("proof").isNotNull())

    def lookup_dictionary(self) -> DataFrame:
        """The dictionary for looking up the proofs of many rows.

        Of a large one each task holds a part and streams the rows past it. A sort merge join would
        sort all rows instead, and a proof that many of them share gives one task a large part of them.
        """
        entries = self.dictionary()
        return entries.hint("shuffle_hash") if entries.count() > COPIED_ENTRIES else entries

    # -- creation --------------------------------------------------------
    def _write_metadata(self, table: str, schema: StructType, declarations: list[dict] | None = None) -> None:
        meta = {
            "table": table,
            "schema": json.loads(schema.json()),
            "partitioned_by": list(PARTITION_COLUMNS.get(table, ())),
            "clustered_by": list(CLUSTER_COLUMNS.get(table, ())),
            "index_columns": list(LOSS_ITEM_INDEX_COLUMNS) if table == "loss_item" else [],
            "declarations": declarations or [],
        }
        text = json.dumps(meta, indent=2, sort_keys=True)
        # One small document: written through the file system API, no Spark job.
        path, fs = self._fs(f"{self.root}/_tables/{table}.json")
        out = fs.create(path, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def metadata(self, table: str) -> dict:
        """The recorded layout and declarations of a table."""
        path, fs = self._fs(f"{self.root}/_tables/{table}.json")
        stream = fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def create_missing(self, schemas: dict[str, StructType] | None = None,
                       declarations: dict[str, list[dict]] | None = None) -> list[str]:
        """Create each missing table empty; existing tables and rows are kept.

        A table that was created before and has lost its rows is an error: an empty
        dictionary, for one, would give ids in use to other proofs.
        """
        created = []
        for table, schema in (schemas or SCHEMAS).items():
            if self.exists(table):
                continue
            path, fs = self._fs(f"{self.root}/_tables/{table}.json")
            if fs.exists(path):
                raise FileNotFoundError(f"table {table} was created before, but {self.location(table)} is gone")
            empty = self.spark.createDataFrame([], schema)
            writer = empty.write.mode("errorifexists")
            parts = PARTITION_COLUMNS.get(table, ())
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(self.path(table))
            self._write_metadata(table, schema, (declarations or {}).get(table))
            created.append(table)
        return created

    def seed(self, summary: DataFrame | None = None, proofs: DataFrame | None = None,
             loss_item: DataFrame | None = None) -> None:
        """Start the tables from rows written by earlier loads (all rows kept)."""
        for table, df in (("proofs", proofs), ("summary", summary), ("loss_item", loss_item)):
            if df is None:
                continue
            if table in FACT_TABLES:
                self._write_fact(table, self._cast(table, df))
            else:
                self._cast(table, df).write.mode("overwrite").parquet(self.location(table))
            self._write_metadata(table, SCHEMAS[table])

    # -- writes ----------------------------------------------------------
    @staticmethod
    def _cast(table: str, df: DataFrame) -> DataFrame:
        """Select and cast to the declared layout; an unknown column is an error."""
        schema = SCHEMAS[table]
        unknown = [c for c in df.columns if c not in schema.fieldNames()]
        if unknown:
            raise ValueError(f"columns {unknown} are not declared for table {table}")
        return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in schema.fields])

    def _write_fact(self, table: str, df: DataFrame, mode: str = "overwrite", gathered: bool = False) -> None:
        """Write fact rows; with ``overwrite`` only the snapshots present are replaced.

        Rows are rebalanced on the tags: adaptive execution splits a large
        snapshot over several tasks and merges small ones, without the extra
        pass over the input that sampling range boundaries would cost. Summaries
        are shared out by snapshot instead, as each has a folder but few rows. Each
        task sorts by the lookup columns for tight Parquet statistics. ``gathered`` rows, as
        read from such a table, are in few tasks for each snapshot already.
        """
        rows = df if gathered else gather_folders(df, table, *TAG_COLUMNS)
        with sorted_shares(df.sparkSession):
            (rows.sortWithinPartitions(*TAG_COLUMNS, *CLUSTER_COLUMNS[table])
             .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*TAG_COLUMNS).parquet(self.path(table)))

    def replace_snapshots(self, table: str, rows: DataFrame, snapshots: DataFrame) -> None:
        """Make ``rows`` the whole content of every snapshot in ``snapshots``, in one job.

        ``rows`` must not come from the table itself unless they are checkpointed.
        """
        loaded = snapshots.select(*TAG_COLUMNS).distinct().withColumn(LOADED.name, F.lit(True))
        self._write_fact(table, self._cast(table, rows).unionByName(loaded, allowMissingColumns=True))

    def append_proofs(self, entries: DataFrame) -> None:
        """Append dictionary entries."""
        entries.write.mode("append").parquet(self.location("proofs"))

    def add_proofs(self, offered: DataFrame) -> tuple[int, int]:
        """Give every offered ``proof`` that is not stored yet an id; returns how many were offered and added.

        Offered and stored proofs are sorted to compare them, in small shares as the tables' rows are.
        """
        checkpoint_dir(self.spark)
        with sorted_shares(self.spark):
            offered = offered.checkpoint()
            fresh = new_entries(self.read("proofs"), offered).checkpoint()
        self.append_proofs(self._cast("proofs", fresh))
        return offered.count(), fresh.count()

    def backfill(self, table: str, rows: DataFrame, unique: list, not_null: list[str]) -> tuple[DataFrame, int, int]:
        """Append the rows that break no constraint; returns them, how many were offered and how many added."""
        checkpoint_dir(self.spark)
        offered = self._cast(table, rows).checkpoint()
        added = insert_or_ignore(offered, self.read(table), unique, not_null, descending=True).checkpoint()
        self._write_fact(table, added, mode="append")
        return added, offered.count(), added.count()

    def replace_dictionary(self, entries: DataFrame) -> None:
        """Write a new dictionary and put it in force in one step; the old one is kept."""
        number = (self._version() or (0,))[0] + 1
        folder = f"proofs_{uuid.uuid4().hex[:12]}"
        self._cast("proofs", entries).write.parquet(self.path(folder))
        marker, fs = self._fs(self.path(f"_versions/{number}-{folder}"))
        fs.create(marker, False).close()

    # -- the load --------------------------------------------------------
    def load_proofs(self, load_input) -> tuple[int, int]:
        """Add the proofs of the input to the dictionary; returns how many were offered and added."""
        from lossledger.plans.proofs import offered_proofs
        return self.add_proofs(offered_proofs(load_input.rows))

    def load_summary(self, load_input) -> None:
        """Replace the summary rows of every snapshot of the input."""
        self.replace_snapshots("summary", load_input.summary, load_input.snapshots)

    def load_items(self, load_input) -> None:
        """Replace the loss_item rows of every snapshot of the input; its proofs must be in the dictionary."""
        from lossledger.plans.items import loss_item_rows
        self.replace_snapshots("loss_item", loss_item_rows(load_input.rows, self.lookup_dictionary()), load_input.snapshots)

    def load(self, load_input, stop_after: str | None = None) -> LoadReport:
        """Load all accepted snapshots of ``load_input`` (a ``LoadInput``).

        Steps, in order: validate every landing before writing anything; set
        aside the report rows of rejected landings with the reason;
        append new proofs; replace the summary and loss_item rows of every
        loaded snapshot.
        """
        report = LoadReport()
        load_input.stage()
        self.create_missing()
        report.rejected = load_input.status.where(~F.col("accepted")).select("landing_id", "file_name", "reason")
        report.rejected_rows = load_input.rejected_rows
        report.loaded_snapshots = load_input.snapshots
        # Counted from what was parsed, not from what the tables hold afterwards.
        report.offered = {"summary": load_input.summary, "loss_item": load_input.parsed()}
        report.steps.append("validated")

        report.proofs_offered, report.proofs_written = self.load_proofs(load_input)
        report.steps.append("proofs")
        if stop_after == "proofs":
            raise LoadInterrupted("stopped after the proofs step")

        self.load_summary(load_input)
        report.steps.append("summary")
        if stop_after == "summary":
            raise LoadInterrupted("stopped after the summary step")

        self.load_items(load_input)
        report.steps.append("loss_item")
        return report

    def load_counts(self, report: LoadReport) -> DataFrame:
        """Rows per loaded snapshot and fact table, and the dictionary's offered/new counts."""
        keys = list(TAG_COLUMNS)
        out = self.spark.createDataFrame(
            [("proofs", None, None, None, report.proofs_offered, report.proofs_written)],
            "table_name string, as_of string, conflict string, party string, offered bigint, written bigint")
        for table in FACT_TABLES:
            # A loaded snapshot counts with 0 rows when it has none.
            counted = [report.loaded_snapshots.select(*keys, F.lit(0).alias("o"), F.lit(0).alias("w")),
                       report.offered[table].select(*keys, F.lit(1).alias("o"), F.lit(0).alias("w")),
                       match(self.read(table), report.loaded_snapshots, keys, "left_semi")
                       .select(*keys, F.lit(0).alias("o"), F.lit(1).alias("w"))]
            out = out.unionByName(reduce(DataFrame.unionByName, counted).groupBy(*keys).agg(
                F.sum("o").alias("offered"), F.sum("w").alias("written")).withColumn("table_name", F.lit(table)))
        return out

    def dedupe_items(self) -> DataFrame:
        """Keep each distinct loss_item row once, rewriting only snapshots that held copies.

        Returns the distinct rows with ``copies``. The rows to write are
        checkpointed (reliably, in the shared checkpoint folder) before the
        table they came from is overwritten.
        """
        checkpoint_dir(self.spark)
        cols = list(SCHEMAS["loss_item"].fieldNames())
        counted = self.read("loss_item").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
        changed = counted.where(F.col("copies") > 1).select(*TAG_COLUMNS).distinct()
        self.replace_snapshots("loss_item", match(counted, changed, TAG_COLUMNS, "left_semi").select(*cols), changed)
        return counted

    def merge_proofs(self, normal: Column) -> DataFrame:
        """Merge dictionary entries with the same ``normal`` form of ``proof`` under the smallest of their ids.

        Items are pointed there first, in the snapshots that change. The id stays
        in the old dictionary until then, so a stop in between leaves no item
        without its entry. Returns ``id, proof, merged`` of the new dictionary.
        """
        checkpoint_dir(self.spark)
        entries = self.dictionary().select("id", normal.alias("proof")).checkpoint()
        merged = entries.groupBy("proof").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("merged")).checkpoint()
        moved = (entries.join(merged.where("merged > 1").withColumnRenamed("id", "_kept"), "proof").where("id <> _kept")
                 .select(F.col("id").alias("proof_id"), "_kept").checkpoint())
        few = moved.count() <= COPIED_ENTRIES
        if few:  # copied to every executor, so that items stay where they are
            moved = F.broadcast(moved)
        items = self._stored("loss_item")
        changed = items.join(moved, "proof_id", "left_semi").select(*TAG_COLUMNS).distinct().checkpoint()
        pointed = (match(items, F.broadcast(changed), TAG_COLUMNS, "left_semi").join(moved, "proof_id", "left")
                   .withColumn("proof_id", F.coalesce("_kept", "proof_id")).select(*items.columns))
        # Written beside the table first, and moved into it when all is written: so it can be read meanwhile.
        self._write_fact("loss_item", pointed, gathered=few)
        self.replace_dictionary(merged.select("id", "proof"))
        return merged.select("id", "proof", "merged")
