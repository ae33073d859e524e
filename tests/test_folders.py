"""How work is shared out among tasks."""

from __future__ import annotations

from pyspark.sql import functions as F
from lossledger.plans.identity import EVIDENCE, follow_losses
from lossledger.plans.quality import duplicate_report_rows
from lossledger.plans.timeline import validity_runs
from lossledger.schema import LOSS_ITEM_COLUMNS, SUMMARY_SCHEMA, TAG_COLUMNS
from lossledger.sinks.folders import sorted_shares
from lossledger.sinks.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _snapshots(spark, n):
    return spark.range(n).select(F.concat(F.lit("2030-01-"), F.lpad("id", 2, "0")).alias("as_of"),
                                 F.lit("War").alias("conflict"), F.lit("North").alias("party"))


def _writers(df) -> int:
    """Number of tasks that wrote the rows; a file's name begins with the number of its task."""
    return df.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count()


def test_summaries_of_many_snapshots_are_written_by_many_tasks(spark, scratch_dir):
    warehouse, snapshots = Warehouse(spark, f"{scratch_dir}/warehouse"), _snapshots(spark, 40)
    warehouse.replace_snapshots("summary", snapshots.withColumn("total", F.lit(1)), snapshots)
    assert warehouse.read("summary").count() == 40
    assert _writers(spark.read.schema(SUMMARY_SCHEMA).parquet(warehouse.path("summary"))) > 2


def test_repeated_lines_are_dealt_out_before_they_are_counted(spark, small_dir):
    plan = _plan(duplicate_report_rows(spark, small_dir))
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_losses_are_dealt_out_once(spark):
    items = spark.createDataFrame([], "as_of string, loss_id int, loss_type string, "
                                  + ", ".join(f"{c} string" for c in EVIDENCE))
    assert _plan(follow_losses(items)).count("Exchange") == 1


def test_entries_are_dealt_out_once(spark, scratch_dir):
    types = {"loss_id": "int", "proof_id": "bigint"}
    spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'string')}" for c in LOSS_ITEM_COLUMNS)).write.parquet(f"{scratch_dir}/items")
    runs = validity_runs(spark.read.parquet(f"{scratch_dir}/items"), _snapshots(spark, 3).select(*TAG_COLUMNS))
    assert _plan(runs).count("Exchange hashpartitioning") == 1


def test_items_are_sorted_in_small_shares(spark, scratch_dir, monkeypatch):
    key, seen = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    writer = type(spark.range(0).write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, *a: seen.append(spark.conf.get(key)) or write(self, *a))
    before, snapshots = spark.conf.get(key), _snapshots(spark, 3)
    Warehouse(spark, f"{scratch_dir}/warehouse").replace_snapshots("loss_item", snapshots.withColumn("loss_id", F.lit(1)), snapshots)
    assert seen == ["16m"] and spark.conf.get(key) == before
    spark.conf.set(key, "32m")
    with sorted_shares(spark):
        assert spark.conf.get(key) == "16m"
    assert spark.conf.get(key) == "32m"
    spark.conf.unset(key)


def test_proofs_are_compared_in_small_shares(spark, scratch_dir, monkeypatch):
    key, seen = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: seen.append(spark.conf.get(key)) or checkpoint(self, *a))
    before, warehouse = spark.conf.get(key), Warehouse(spark, f"{scratch_dir}/warehouse")
    warehouse.create_missing()
    assert warehouse.add_proofs(spark.createDataFrame([("a",), ("b",)], "proof string")) == (2, 2)
    assert set(seen) == {"16m"} and spark.conf.get(key) == before
