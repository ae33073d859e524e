"""Declared constraints checked as DataFrame work.

Parquet tables enforce neither NOT NULL, UNIQUE, primary nor foreign keys, so
each declaration becomes a query that returns the violating rows, and
``insert_or_ignore`` applies them as filters before an append. Every check is
a filter, an aggregation or an anti join; none collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.session import checkpoint_dir


def not_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with a NULL in a required column, plus ``null_columns`` in the listed order."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (df.withColumn("null_columns", F.array_compact(flags))
            .where(F.size("null_columns") > 0))


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their ``copies``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows breaking a (composite) key: a NULL key part, or a key shared by several rows.

    Adds ``violation`` ('null_key' or 'repeated_key') and ``copies`` (rows
    sharing the key; 1 for null_key rows). Repeated keys are found with an
    aggregation and a join back, which spreads a hot key over the shuffle.
    """
    has_null = None
    for c in key:
        term = F.col(c).isNull()
        has_null = term if has_null is None else has_null | term
    nulls = df.where(has_null).withColumns({"violation": F.lit("null_key"), "copies": F.lit(1).cast("bigint")})
    complete = df.where(~has_null)
    repeated = (complete.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    dupes = complete.join(repeated, list(key)).withColumn("violation", F.lit("repeated_key"))
    cols = [*df.columns, "violation", "copies"]
    return nulls.select(*cols).unionByName(dupes.select(*cols))


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` value has no ``parent_column`` match."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, child[column] == keys["_parent_key"], "left_anti"))


def insert_or_ignore(batch: DataFrame, target: DataFrame, unique: Sequence[str | Sequence[str]] = (),
                     not_null: Sequence[str] = (), descending: bool = False) -> DataFrame:
    """The batch rows that a table with these constraints takes when offered one by one.

    ``unique`` lists columns, or sets of columns that are unique together. A row is
    ignored when a stored or already added row equals it in every column of one
    of them, or when a ``not_null`` column is NULL. A NULL in a set equals nothing, and
    ignored rows block no others. Rows are offered in the order of all their columns,
    ascending with NULL first, or descending with NULL last.

    Each pass adds the rows that come first under all their keys and drops those
    they block. With one unique set the first pass settles everything.
    """
    checkpoint_dir(batch.sparkSession)
    cols = batch.columns
    sets = [[u] if isinstance(u, str) else list(u) for u in unique]

    def filled(keys: list[str]) -> Column:
        return reduce(and_, [F.col(k).isNotNull() for k in keys])

    def unblocked(rows: DataFrame, present: DataFrame) -> DataFrame:
        for keys in sets:
            rows = rows.join(present.where(filled(keys)).select(*keys).distinct(), keys, "left_anti")
        return rows.select(*cols, "_copies")

    offered = batch.dropna(subset=list(not_null)) if not_null else batch
    waiting = unblocked(offered.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")), target).checkpoint()
    best, row = F.max if descending else F.min, F.struct(*cols)
    added = waiting.limit(0)
    while not waiting.isEmpty():
        ranked = waiting.withColumn("_first", F.lit(True))
        for keys in sets:
            firsts = waiting.where(filled(keys)).groupBy(*keys).agg(best(row).alias("_best"))
            ranked = (ranked.join(firsts, keys, "left")
                      .withColumn("_first", F.col("_first") & (F.col("_best").isNull() | F.col("_best").eqNullSafe(row)))
                      .drop("_best"))
        ranked = ranked.checkpoint()
        taken = ranked.where("_first").drop("_first")
        added = added.unionByName(taken)
        waiting = unblocked(ranked.where("not _first"), taken).checkpoint()
    # Repeated rows block each other unless each of their keys holds a NULL.
    keyed = reduce(or_, [filled(keys) for keys in sets], F.lit(False))
    copies = F.when(keyed, F.lit(1)).otherwise(F.col("_copies")).cast("int")
    return added.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(*cols)
