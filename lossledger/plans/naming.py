"""Name hygiene across snapshots: type name variants and renamed categories.

Type names arrive with stray whitespace, case changes, Unicode look-alikes and
punctuation variants. ``type_name_normalization`` groups them by a matching
key and picks one canonical spelling per group; ``category_rename_tracking``
pairs categories that vanish and appear between consecutive snapshots of a
party by the equipment types they share.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from lossledger.functions.text import trim_blank
from lossledger.operators.joins import match
from lossledger.plans.context import LoadInput
from lossledger.plans.history import snapshot_pairs

PARTY = ("conflict", "party")


@pandas_udf(StringType())
def _fold_unicode(names: pd.Series) -> pd.Series:
    """Compatibility-decompose and drop combining marks (Arrow batches, per value)."""
    def fold(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return names.map(fold)


def name_key(c: str | Column) -> Column:
    """Matching key of a name: Unicode-folded, lower-cased, only letters and digits kept.

    ``Mivor-13M``, `` mivor 13m`` and ``Mívor‐13M`` share the key ``mivor13m``.
    What stands between two digits becomes a dot, so ``1.1`` is not ``11``.
    """
    col = F.col(c) if isinstance(c, str) else c
    folded = _fold_unicode(col)
    apart = F.regexp_replace(F.lower(folded), r"(?<=\p{N})[^\p{L}\p{N}]+(?=\p{N})", "\u0001")
    return F.nullif(F.translate(F.regexp_replace(apart, r"[^\p{L}\p{N}\x01]+", ""), "\u0001", "."), F.lit(""))


def type_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw type name with the canonical name of its variant group.

    Groups are formed per (conflict, party, category) by ``name_key``; the
    canonical name is the group's most frequent spelling after trimming
    whitespace, ties going to the least by code point. The Unicode folding is a
    vectorised per-value helper; grouping and ranking stay in Spark.
    """
    rows = LoadInput(spark, data_dir).rows.where(F.col("type_name").isNotNull())
    spelled = rows.select(*PARTY, trim_blank("category_name").alias("category_name"),
                          F.col("type_name").alias("raw_name"))
    per_raw = spelled.groupBy(*PARTY, "category_name", "raw_name").agg(F.count(F.lit(1)).alias("n_rows"))
    per_raw = per_raw.withColumns({
        "name_key": name_key("raw_name"),
        "clean": F.regexp_replace(F.col("raw_name"), r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", ""),
    })
    group = (*PARTY, "category_name", "name_key")
    clean_counts = per_raw.groupBy(*group, "clean").agg(F.sum("n_rows").alias("_clean_rows"))
    best = Window.partitionBy(*group).orderBy(F.col("_clean_rows").desc(), F.col("clean").asc())
    canonical = (clean_counts.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
                 .select(*group, F.col("clean").alias("canonical_name")))
    totals = per_raw.groupBy(*group).agg(F.sum("n_rows").alias("group_rows"),
                                         F.count(F.lit(1)).alias("variants"))
    # A category may be NULL, and a name of signs only has no key; both group like values.
    named = canonical.join(totals.withColumnsRenamed({c: f"_{c}" for c in group}),
                           reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]))
    named = named.select(*[F.col(f"_{c}") for c in group], "canonical_name", "group_rows", "variants")
    return (per_raw.join(named, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]))
            .select(*PARTY, "category_name", F.col("raw_name").alias("type_name"), "canonical_name",
                    "name_key", "n_rows", F.col("group_rows").cast("bigint"), F.col("variants").cast("bigint")))


def category_rename_tracking(spark: SparkSession, data_dir: str, min_overlap: float = 0.5) -> DataFrame:
    """Categories that vanish from one snapshot and appear in the next with the same types.

    For each pair of consecutive snapshots of a party, a category present
    only in the earlier one (old) and a category present only in the later one
    (new) are paired when they share type names; ``overlap`` is the Jaccard
    index of their type sets and pairs below ``min_overlap`` are dropped.
    Each old name keeps only its best-overlapping new name.
    """
    load = LoadInput(spark, data_dir)
    pairs = snapshot_pairs(load.snapshots)
    types = (load.rows.select("as_of", *PARTY, trim_blank("category_name").alias("category_name"),
                              trim_blank("type_name").alias("type_name"))
             .where(F.col("category_name").isNotNull() & F.col("type_name").isNotNull()).distinct())
    cats = types.select("as_of", *PARTY, "category_name").distinct()
    cur = match(cats, pairs, ["as_of", *PARTY])
    prev = match(cats.withColumnRenamed("as_of", "prev_as_of"), pairs, ["prev_as_of", *PARTY])
    key = ["as_of", "prev_as_of", *PARTY, "category_name"]
    appeared = match(cur, prev, key, "left_anti").withColumnRenamed("category_name", "new_name")
    vanished = match(prev, cur, key, "left_anti").withColumnRenamed("category_name", "old_name")
    new_types = match(appeared, types.withColumnRenamed("category_name", "new_name"), ["as_of", *PARTY, "new_name"])
    old_types = match(vanished, types.withColumnsRenamed({"category_name": "old_name", "as_of": "prev_as_of"}),
                      ["prev_as_of", *PARTY, "old_name"])
    shared = (match(old_types, new_types, ["as_of", "prev_as_of", *PARTY, "type_name"])
              .groupBy("as_of", "prev_as_of", *PARTY, "old_name", "new_name")
              .agg(F.count(F.lit(1)).alias("shared_types")))
    old_n = old_types.groupBy("as_of", "prev_as_of", *PARTY, "old_name").agg(F.count(F.lit(1)).alias("_old_n"))
    new_n = new_types.groupBy("as_of", "prev_as_of", *PARTY, "new_name").agg(F.count(F.lit(1)).alias("_new_n"))
    scored = (match(match(shared, old_n, ["as_of", "prev_as_of", *PARTY, "old_name"]),
                    new_n, ["as_of", "prev_as_of", *PARTY, "new_name"])
              .withColumn("overlap", F.col("shared_types") / (F.col("_old_n") + F.col("_new_n")
                                                              - F.col("shared_types"))))
    best = Window.partitionBy("as_of", "prev_as_of", *PARTY, "old_name").orderBy(
        F.col("overlap").desc(), F.col("new_name").asc())
    return (scored.where(F.col("overlap") >= min_overlap)
            .withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
            .select("as_of", "prev_as_of", *PARTY, "old_name", "new_name",
                    F.col("shared_types").cast("bigint"), F.col("overlap").cast("double")))


def type_across_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type names listed under two or more categories of a party (NULL counts as a category)."""
    rows = LoadInput(spark, data_dir).rows.select(
        *PARTY, trim_blank("type_name").alias("type_name"), trim_blank("category_name").alias("category_name"))
    per_cat = (rows.where(F.col("type_name").isNotNull())
               .groupBy(*PARTY, "type_name", "category_name").agg(F.count(F.lit(1)).alias("_n")))
    out = per_cat.groupBy(*PARTY, "type_name").agg(
        F.count(F.lit(1)).alias("_categories"),
        F.sort_array(F.collect_list("category_name")).alias("categories"),
        F.sum("_n").cast("bigint").alias("n_rows"))
    return out.where(F.col("_categories") >= 2).select(*PARTY, "type_name", "categories", "n_rows")
