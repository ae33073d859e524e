"""Names and declared layouts shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# The seven columns every landed report file must carry, in declared order.
REPORT_COLUMNS = (
    "category_counter",
    "category_name",
    "category_summary",
    "type_name",
    "type_ttl_count",
    "loss_item",
    "loss_proof",
)

# Snapshot tags derived from a file name, in column order.
TAG_COLUMNS = ("as_of", "conflict", "party")

SUMMARY_SCHEMA = StructType([
    StructField("as_of", StringType()),
    StructField("conflict", StringType()),
    StructField("party", StringType()),
    StructField("category_name", StringType()),
    StructField("destroyed", IntegerType()),
    StructField("damaged", IntegerType()),
    StructField("abandoned", IntegerType()),
    StructField("captured", IntegerType()),
    StructField("total", IntegerType()),
])

PROOFS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("proof", StringType()),
])

LOSS_ITEM_SCHEMA = StructType([
    StructField("as_of", StringType()),
    StructField("conflict", StringType()),
    StructField("party", StringType()),
    StructField("category_name", StringType()),
    StructField("type_name", StringType()),
    StructField("loss_id", IntegerType()),
    StructField("loss_type", StringType()),
    StructField("proof_id", LongType()),
])

SUMMARY_COLUMNS = tuple(SUMMARY_SCHEMA.fieldNames())
LOSS_ITEM_COLUMNS = tuple(LOSS_ITEM_SCHEMA.fieldNames())
COUNT_COLUMNS = ("destroyed", "damaged", "abandoned", "captured", "total")

# Items that have these in common are much alike, so they take little of a shuffle when they travel together.
ITEM_TYPE_COLUMNS = (*TAG_COLUMNS, "category_name", "type_name")

# Columns of the loss_item table declared for fast lookup; the table is
# partitioned by the first and clustered by the rest within a date.
LOSS_ITEM_INDEX_COLUMNS = ("as_of", "category_name", "type_name", "loss_type")

TABLE_SCHEMAS = {
    "summary": SUMMARY_SCHEMA,
    "proofs": PROOFS_SCHEMA,
    "loss_item": LOSS_ITEM_SCHEMA,
}
