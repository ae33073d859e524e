"""How rows are shared out among tasks before a write with one folder for each snapshot."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Tables with few rows in a snapshot, so that a write takes its time for the folders, not for the rows.
SMALL_TABLES = ("summary",)
_TASKS_PER_CORE = 2
# What a task reads of a shuffle before it sorts the rows. Compressed as they are there, they take ten times as much memory.
_SORTED_BYTES = "16m"
_TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def spread_folders(rows: DataFrame, *keys: str) -> DataFrame:
    """Few rows for many folders, shared out by folder over all cores.

    Adaptive execution goes by bytes: it would leave such rows, and so every folder, to one task.
    """
    return rows.repartition(_TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism, *keys)


def gather_folders(rows: DataFrame, table: str, *keys: str) -> DataFrame:
    """Rows of a table gathered by folder; a large folder is split over several tasks."""
    return spread_folders(rows, *keys) if table in SMALL_TABLES else rows.hint("rebalance", *keys)


@contextmanager
def sorted_shares(spark: SparkSession) -> Iterator[None]:
    """While it lasts, shuffled rows are shared out in parts that a task can sort in little memory."""
    before = spark.conf.get(_TASK_SIZE, None)
    spark.conf.set(_TASK_SIZE, _SORTED_BYTES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_TASK_SIZE)
        else:
            spark.conf.set(_TASK_SIZE, before)
