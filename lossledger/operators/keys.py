"""Surrogate keys that never change once given.

New values get ids above every stored id. The ids are computed without a
global sort and without sampling, so a recomputed task (for example after an
executor is lost) gives every value the same id again:

1. each value is put in one of ``BUCKETS`` hash buckets;
2. the rows per (group, bucket) are counted and turned into running offsets;
3. within a (group, bucket) the values are numbered in value order.

``id = start + offset(group, bucket) + number``. Values are distinct, so the
buckets are even whatever the data. Groups order batches of values (for example
the snapshots that first cite them), so that a value of an earlier group
always gets a smaller id. Nothing depends on the session's settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.session import checkpoint_dir

BUCKETS = 4096


def assign_ids(values: DataFrame, value_col: str, start: Column | int, id_col: str = "id",
               group_cols: Sequence[str] = (), buckets: int = BUCKETS) -> DataFrame:
    """Number distinct ``value_col`` values from ``start + 1`` upwards.

    ``values`` must hold each value once. ``start`` is a literal or a column, for
    example the stored maximum id. With ``group_cols``, groups are numbered in
    their order. Offsets are summed for the first of these columns, then within each
    of its values, so name one with few values first, such as a date.
    """
    keyed = values.withColumn("_bucket", F.pmod(F.xxhash64(F.col(value_col)), F.lit(buckets)))
    top, keys = [], ["_bucket"]
    if group_cols:
        keyed = keyed.withColumns({"_top": F.struct(group_cols[0]), "_grp": F.struct(*group_cols)})
        top, keys = ["_top"], ["_grp", "_bucket"]
    counts = keyed.groupBy(*top, *keys).agg(F.count(F.lit(1)).alias("_n"))
    inside = Window.partitionBy(*top).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    if group_cols:
        before = Window.orderBy("_top").rowsBetween(Window.unboundedPreceding, -1)
        tops = counts.groupBy("_top").agg(F.sum("_n").alias("_n")).select(
            "_top", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
        offsets = offsets.join(tops, "_top").withColumn("_offset", F.col("_offset") + F.col("_before"))
    numbered = keyed.drop("_top").join(offsets.select(*keys, "_offset"), keys)
    within = Window.partitionBy(*keys).orderBy(F.col(value_col))
    start_col = start if isinstance(start, Column) else F.lit(start)
    new_id = (start_col.cast("bigint") + F.col("_offset") + F.row_number().over(within)).cast("bigint")
    return numbered.withColumn(id_col, new_id).drop("_grp", "_bucket", "_offset")


def max_id(stored: DataFrame, id_col: str = "id") -> int:
    """The greatest stored id, 0 for an empty table; one scalar reaches the driver."""
    return int(stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).first()[0])


def new_values(candidates: DataFrame, stored: DataFrame, value_col: str, stored_col: str) -> DataFrame:
    """Distinct non-NULL candidate values that are not stored yet (exact match)."""
    distinct = candidates.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    known = stored.select(F.col(stored_col).alias(value_col)).where(F.col(value_col).isNotNull())
    return distinct.join(known, value_col, "left_anti")


def new_entries(stored: DataFrame, candidates: DataFrame, value_col: str = "proof", id_col: str = "id") -> DataFrame:
    """``id_col, value_col`` of every candidate value not stored yet, with ids above all stored ones.

    The new values are written to the session's checkpoint folder once, as
    numbering reads them twice.
    """
    checkpoint_dir(stored.sparkSession)
    fresh = new_values(candidates, stored, value_col, value_col).checkpoint()
    return assign_ids(fresh, value_col, max_id(stored, id_col), id_col).select(id_col, value_col)


def extend_dictionary(stored: DataFrame, candidates: DataFrame, value_col: str = "proof",
                      id_col: str = "id") -> DataFrame:
    """The stored dictionary plus every new candidate value under a new id.

    ``stored`` has ``id_col, value_col`` (NULL values are dropped);
    ``candidates`` has ``value_col``. Returns ``id_col, value_col, is_new``.
    New ids are distinct and greater than every stored id (0 when there are
    none); stored ids never change. Offering the same values again adds none.
    """
    kept = stored.where(F.col(value_col).isNotNull()).select(id_col, value_col)
    return (kept.withColumn("is_new", F.lit(False))
            .unionByName(new_entries(stored, candidates, value_col, id_col).withColumn("is_new", F.lit(True))))
