"""Lookups by key and semi joins.

No side is forced to be broadcast: adaptive execution does so where the real
size of a side allows it, and splits the partitions of a hot key otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns that have the same names on both sides, NULL matching NULL; the columns appear once.

    Snapshots are matched this way: a rule may give a tag no label, and such
    a snapshot is one like any other.
    """
    other = right.withColumnsRenamed({k: f"_match_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_match_{k}")) for k in keys])
    return left.join(other, same, how).drop(*[f"_match_{k}" for k in keys])


def semi_lookup(stored: DataFrame, batch: DataFrame, stored_key: str, batch_key: str | Column) -> DataFrame:
    """Whole ``stored`` rows whose key occurs in a batch column; NULL never matches."""
    keys = batch.select((F.col(batch_key) if isinstance(batch_key, str) else batch_key).alias("_lookup_key"))
    keys = keys.where(F.col("_lookup_key").isNotNull()).distinct()  # a key may hold a large share of the rows
    return stored.join(keys, stored[stored_key] == keys["_lookup_key"], "left_semi")


def key_lookup(df: DataFrame, dictionary: DataFrame, value_col: str, dict_value: str, dict_key: str,
               key_name: str, drop_value: bool = True) -> DataFrame:
    """Swap a string for its surrogate key; a miss keeps the row with a NULL key."""
    lookup = dictionary.select(F.col(dict_value).alias("_lookup_value"), F.col(dict_key).alias(key_name))
    out = df.join(lookup, df[value_col] == lookup["_lookup_value"], "left").drop("_lookup_value")
    return out.drop(value_col) if drop_value else out
