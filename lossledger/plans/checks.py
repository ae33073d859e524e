"""Constraint reports over the stored tables, driven by the table specification.

``table_specs`` declares, per output table and column, the type, NOT NULL,
UNIQUE, generated keys and foreign keys. The shipped names (summary, proofs,
loss_item) map to the stored tables they describe.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.operators.constraints import (foreign_key_violations, key_violations,
                                              not_null_violations, unique_violations)
from lossledger.sources.tables import Inputs

# Which input table holds the stored rows of each declared output table.
STORED_TABLES = {"summary": "stored_summary", "proofs": "proof_registry", "loss_item": "stored_items"}

DEFAULT_REQUIRED_ITEM_COLUMNS = ("as_of", "conflict", "party", "category_name", "type_name", "loss_id",
                                 "loss_type")
DEFAULT_SUMMARY_KEY = ("as_of", "conflict", "party", "category_name")


def check_not_null(spark: SparkSession, data_dir: str,
                   required: Sequence[str] = DEFAULT_REQUIRED_ITEM_COLUMNS) -> DataFrame:
    """Stored loss_item rows leaving a required column empty, with the empty columns."""
    return not_null_violations(Inputs(spark, data_dir).stored_items, required)


def _declared(specs: DataFrame, flag: str) -> list:
    """The (table, column, ...) declarations with a flag set: a specification-sized read."""
    return (specs.where(F.col(flag)).select("table_name", "column_name", "references_table", "references_column")
            .collect())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of every column declared unique that occur more than once in its stored table."""
    t = Inputs(spark, data_dir)
    parts = []
    for d in _declared(t.table_specs, "is_unique"):
        stored = getattr(t, STORED_TABLES[d["table_name"]])
        v = unique_violations(stored, d["column_name"])
        parts.append(v.select(F.lit(d["table_name"]).alias("table_name"), F.lit(d["column_name"]).alias("column_name"),
                              F.col(d["column_name"]).cast("string").alias("value"), "copies"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, value string, copies bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(spark: SparkSession, data_dir: str,
                      key: Sequence[str] = DEFAULT_SUMMARY_KEY) -> DataFrame:
    """Stored summary rows with a NULL key part or a key shared by several rows."""
    return key_violations(Inputs(spark, data_dir).stored_summary, key)


# The tables' own foreign keys, checked whatever the specification says. They also
# complete a specification row that names only part of the reference.
SHIPPED_FOREIGN_KEYS = {("loss_item", "proof_id"): ("proofs", "id")}


def declared_foreign_keys(specs: DataFrame) -> list[tuple[str, str, str, str]]:
    """(table, column, parent table, parent column) of the tables' own foreign keys and every other declared one."""
    rows = (specs.where(F.col("references_table").isNotNull() | F.col("references_column").isNotNull())
            .select("table_name", "column_name", "references_table", "references_column").distinct()
            .collect())
    keys = {(*child, *parent) for child, parent in SHIPPED_FOREIGN_KEYS.items()}
    for r in rows:
        shipped = SHIPPED_FOREIGN_KEYS.get((r["table_name"], r["column_name"]), (None, None))
        parent = r["references_table"] or shipped[0]
        parent_col = r["references_column"] or shipped[1]
        if parent in STORED_TABLES and parent_col and r["table_name"] in STORED_TABLES:
            keys.add((r["table_name"], r["column_name"], parent, parent_col))
    return sorted(keys)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose declared foreign key has no parent row."""
    t = Inputs(spark, data_dir)
    broken = [foreign_key_violations(getattr(t, STORED_TABLES[table]), column, getattr(t, STORED_TABLES[parent]), parent_col)
              for table, column, parent, parent_col in declared_foreign_keys(t.table_specs)]
    return reduce(DataFrame.unionByName, broken)
