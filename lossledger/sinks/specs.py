"""Output tables declared by a specification table.

``table_specs`` has one row per declared column: table, column, position,
Spark type name, NOT NULL, UNIQUE, generated key, foreign key and index name.
It is configuration: a few rows per table, read once to build schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from lossledger.sinks.warehouse import Warehouse


def declared_schemas(specs: DataFrame) -> tuple[dict[str, StructType], dict[str, list[dict]]]:
    """Schemas per table in position order, and each table's constraint declarations."""
    rows = specs.orderBy("table_name", "position").collect()
    schemas: dict[str, StructType] = {}
    declarations: dict[str, list[dict]] = {}
    for r in rows:
        field = StructField(r["column_name"], _parse_datatype_string(r["data_type"]), nullable=not r["not_null"])
        schemas.setdefault(r["table_name"], StructType()).add(field)
        decl = {k: r[k] for k in ("column_name", "not_null", "is_unique", "auto_key", "references_table",
                                  "references_column", "index_name") if r[k] not in (None, False)}
        declarations.setdefault(r["table_name"], []).append(decl)
    return schemas, declarations


def create_declared_tables(warehouse: Warehouse, specs: DataFrame) -> list[str]:
    """Create every declared table that does not exist yet; return the created names."""
    schemas, declarations = declared_schemas(specs)
    return warehouse.create_missing(schemas, declarations)


def declared_layout(specs: DataFrame) -> DataFrame:
    """One row per declared column with nullability, uniqueness, key and reference."""
    ref = F.when(F.col("references_table").isNotNull(),
                 F.concat_ws(".", F.col("references_table"), F.col("references_column")))
    return specs.select("table_name", "column_name", "position", "data_type",
                        (~F.col("not_null")).alias("nullable"), "is_unique", "auto_key",
                        ref.alias("references_to"))
