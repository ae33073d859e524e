"""Data-quality reports over landed files and parsed rows.

These reports make visible what the loader silently tolerates: short or
repeated deliveries, rows whose items do not parse, summaries that disagree
with themselves or with the listed items, and padding the blank-only trim
leaves in place. Each is one or two aggregations over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.text import (SUMMARY_LABELS, first_status_word, lenient_int, lists_id,
                                       trim_blank)
from lossledger.operators.dealing import deal_out
from lossledger.plans.context import LoadInput
from lossledger.schema import REPORT_COLUMNS, TAG_COLUMNS
from lossledger.sources.tables import Inputs


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each landing holds against the row count the scraper declared."""
    t = Inputs(spark, data_dir)
    counts = t.report_rows.groupBy("landing_id").agg(F.count(F.lit(1)).alias("rows_read"))
    out = t.landed_files.select("landing_id", "declared_rows").join(counts, "landing_id", "left")
    rows_read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint")
    state = (F.when(F.col("declared_rows").isNull(), F.lit("unreported"))
             .when(rows_read < F.col("declared_rows"), F.lit("short"))
             .when(rows_read > F.col("declared_rows"), F.lit("surplus"))
             .otherwise(F.lit("complete")))
    return out.select("landing_id", "declared_rows", rows_read.alias("rows_read"), state.alias("state"))


def duplicate_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines occurring more than once in the same landing, with their copies.

    Nearly all lines differ, so they are dealt out before they are counted: counting first in
    the tasks that read them would hold each task's whole share of the input in memory.
    """
    rows = Inputs(spark, data_dir).report_rows.select("landing_id", *REPORT_COLUMNS)
    return (deal_out(rows, "landing_id", *REPORT_COLUMNS).groupBy("landing_id", *REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def unparsed_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows whose item text yields no id: quarantined instead of dropped."""
    rows = LoadInput(spark, data_dir).rows
    out = rows.where(F.col("loss_item").isNull() | ~lists_id(trim_blank("loss_item")))
    return out.select(*TAG_COLUMNS, "landing_id", trim_blank("category_name").alias("category_name"),
                      trim_blank("type_name").alias("type_name"), "loss_item",
                      F.when(F.col("loss_item").isNull(), F.lit("null")).otherwise(F.lit("no_id")).alias("reason"))


def summary_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows whose total is missing or differs from the sum of the four counts."""
    summary = LoadInput(spark, data_dir).summary
    status_sum = sum((F.col(c).cast("bigint") for c in SUMMARY_LABELS), F.lit(0).cast("bigint"))
    out = summary.withColumn("status_sum", status_sum)
    return (out.where(F.col("total").isNull() | (F.col("total") != F.col("status_sum")))
            .withColumn("issue", F.when(F.col("total").isNull(), F.lit("no_total")).otherwise(F.lit("mismatch"))))


def summary_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, category and status: stated count against parsed item rows."""
    load = LoadInput(spark, data_dir)
    key = (*TAG_COLUMNS, "category_name", "status")
    stated = load.summary.select(
        *TAG_COLUMNS, "category_name",
        F.explode(F.array(*[F.struct(F.lit(c).alias("status"), F.col(c).alias("stated"))
                            for c in SUMMARY_LABELS])).alias("_s"))
    stated = stated.select(*TAG_COLUMNS, "category_name", "_s.status", "_s.stated",
                           F.lit(0).cast("bigint").alias("_parsed"))
    parsed = (load.parsed().withColumn("status", first_status_word("loss_type"))
              .groupBy(*key).agg(F.count(F.lit(1)).alias("_parsed"))
              .withColumn("stated", F.lit(None).cast("int")))
    both = stated.unionByName(parsed)
    out = both.groupBy(*key).agg(F.max("stated").alias("stated"), F.sum("_parsed").alias("parsed"))
    return out.select(*key, "stated", F.col("parsed").cast("bigint"),
                      (F.col("parsed") - F.col("stated")).cast("bigint").alias("diff"))


def type_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and type: declared type total against the number of parsed ids."""
    load = LoadInput(spark, data_dir)
    key = (*TAG_COLUMNS, "category_name", "type_name")
    declared = (load.rows.select(*TAG_COLUMNS, trim_blank("category_name").alias("category_name"),
                                 trim_blank("type_name").alias("type_name"),
                                 lenient_int(trim_blank("type_ttl_count")).alias("declared"),
                                 F.lit(0).alias("_one")))
    parsed = load.parsed().select(*key, F.lit(None).cast("int").alias("declared"), F.lit(1).alias("_one"))
    out = declared.unionByName(parsed).groupBy(*key).agg(
        F.max("declared").alias("declared"), F.sum("_one").cast("bigint").alias("parsed"))
    return (out.where(F.col("declared").isNull() | (F.col("declared") != F.col("parsed")))
            .withColumn("issue", F.when(F.col("declared").isNull(), F.lit("undeclared"))
                        .otherwise(F.lit("mismatch"))))


def category_summary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories carrying more than one (counter, summary) pair within a snapshot."""
    rows = LoadInput(spark, data_dir).rows.select(
        *TAG_COLUMNS, *[trim_blank(c).alias(c) for c in ("category_counter", "category_name", "category_summary")])
    pairs = (rows.groupBy(*TAG_COLUMNS, "category_name", "category_counter", "category_summary")
             .agg(F.count(F.lit(1)).alias("_n")))
    out = pairs.groupBy(*TAG_COLUMNS, "category_name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_n").alias("n_rows"),
        F.sort_array(F.collect_set("category_summary")).alias("summaries"),
    )
    return out.where(F.col("variants") > 1).select(*TAG_COLUMNS, "category_name", "variants",
                                                   F.col("n_rows").cast("bigint"), "summaries")


# Unicode whitespace as Python's str.isspace() sees it.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def _space_kind(ch):
    return (F.when(ch == F.lit("\t"), F.lit("tab"))
            .when(ch == F.lit("\u00a0"), F.lit("nbsp"))
            .otherwise(F.lit("other")))


def whitespace_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values whose ends still carry non-blank whitespace after the blank-only trim.

    Only offending (row, column) cells are emitted: the seven checks run as one
    projection and an array of the hits is exploded, so clean rows produce no
    intermediate rows at all.
    """
    rows = Inputs(spark, data_dir).report_rows.select("landing_id", *REPORT_COLUMNS)
    hits = []
    for c in REPORT_COLUMNS:
        v = trim_blank(c)
        first = v.substr(1, 1)
        last = F.substring(v, -1, 1)
        starts = first.rlike(f"^{_SPACE}$")
        ends = last.rlike(f"^{_SPACE}$")
        kind = F.when(starts, _space_kind(first)).otherwise(_space_kind(last))
        hits.append(F.when(starts | ends, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                                   kind.alias("kind"))))
    found = rows.select("landing_id", F.explode(F.array_compact(F.array(*hits))).alias("_h"))
    return found.select("landing_id", "_h.column_name", "_h.value", "_h.kind")
