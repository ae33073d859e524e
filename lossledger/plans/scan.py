"""Which landed files are loaded, and their rows with tags.

A landing is accepted when its file name tags successfully, its header holds
all seven report columns, and it is the newest landing of its file name (by
``landed_at``, then ``landing_id``): a file name that lands again is a
correction that supersedes the earlier delivery.

All checks run on ``landed_files`` (one row per landing) before any report row
is touched, so a load can reject files before its first write. The report rows
of accepted landings are then selected with a join on ``landing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.tags import file_name_of
from lossledger.functions.text import trim_blank
from lossledger.operators.tagging import tag_names
from lossledger.schema import REPORT_COLUMNS, TAG_COLUMNS
from lossledger.session import fresh_work_dir
from lossledger.sources.tables import Inputs


def _required():
    return F.array(*[F.lit(c) for c in REPORT_COLUMNS])


def header_checks(landed_files: DataFrame) -> DataFrame:
    """Per landing: missing, extra and repeated header names, and ``ok``.

    ``missing`` lists required names absent from the header in declared order,
    ``extra`` the other header names in header order, ``repeated`` the names
    occurring more than once in first-occurrence order. Lists are never NULL.
    """
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    required = _required()
    missing = F.array_except(required, header)
    extra = F.array_distinct(F.filter(header, lambda h: ~F.array_contains(required, h)))
    repeated = F.array_distinct(F.filter(header, lambda h: F.size(F.filter(header, lambda g: g == h)) > 1))
    return landed_files.select(
        "landing_id",
        missing.alias("missing"),
        extra.alias("extra"),
        repeated.alias("repeated"),
        ((F.size(missing) == 0) & (F.size(repeated) == 0)).alias("ok"),
        (F.size(missing) == 0).alias("has_required"),
    )


def tagged_landings(landed_files: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Every landing with file name, tags, ``tag_error`` and ``landed_at``."""
    landings = landed_files.select(
        "landing_id", "source_file", "landed_at", "header",
        file_name_of("source_file").alias("file_name"))
    return tag_names(landings, name_rules)


def landing_status(landed_files: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Every landing with its tags, whether it is accepted, and why not.

    Columns: landing_id, file_name, landed_at, the tag columns, accepted and
    reason (NULL when accepted; else ``name:<error>``, ``header:missing`` or
    ``superseded``, the first that applies).
    """
    tagged = tagged_landings(landed_files, name_rules)
    latest = (tagged.groupBy("file_name")
              .agg(F.max(F.struct("landed_at", "landing_id"))["landing_id"].alias("_latest_id")))
    headers = header_checks(landed_files).select("landing_id", "has_required")
    out = tagged.join(latest, "file_name").join(headers, "landing_id")
    reason = (F.when(F.col("tag_error").isNotNull(), F.concat(F.lit("name:"), F.col("tag_error")))
              .when(~F.col("has_required"), F.lit("header:missing"))
              .when(F.col("landing_id") != F.col("_latest_id"), F.lit("superseded")))
    tag_cols = [c for c in out.columns if c not in
                ("landing_id", "file_name", "landed_at", "source_file", "header", "tag_error",
                 "_latest_id", "has_required")]
    return out.select("landing_id", "file_name", "source_file", "landed_at", *tag_cols,
                      reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_landings(landed_files: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Accepted landings: landing_id, file_name, landed_at and the tags."""
    status = landing_status(landed_files, name_rules)
    return status.where("accepted").drop("accepted", "reason")


def accepted_rows(report_rows: DataFrame, landings: DataFrame) -> DataFrame:
    """Report rows of the given landings, tagged; values unchanged.

    Columns: as_of, conflict, party, file_name, landing_id and the seven report
    columns. Repeated rows stay.
    """
    joined = (report_rows.select("landing_id", *REPORT_COLUMNS)
              .join(landings.select("landing_id", "file_name", *TAG_COLUMNS), "landing_id"))
    return joined.select(*TAG_COLUMNS, "file_name", "landing_id", *REPORT_COLUMNS)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that a load leaves out, with everything wrong with their file.

    ``name_error`` says why the name cannot be tagged, ``missing`` lists required
    columns that the header lacks, and ``superseded`` is true when the same file name
    landed again later. All are NULL for rows of an unknown landing. The rows are
    set aside as Parquet in a folder of their own, which is read back.
    """
    t = Inputs(spark, data_dir)
    tagged = tagged_landings(t.landed_files, t.name_rules)
    latest = (tagged.groupBy("file_name")
              .agg(F.max(F.struct("landed_at", "landing_id"))["landing_id"].alias("_latest_id")))
    causes = (tagged.join(latest, "file_name").join(header_checks(t.landed_files).select("landing_id", "missing"), "landing_id")
              .select("landing_id", F.col("tag_error").alias("name_error"), "missing",
                      (F.col("landing_id") != F.col("_latest_id")).alias("superseded")))
    faulty = F.col("superseded").isNull() | F.col("superseded") | F.col("name_error").isNotNull() | (F.size("missing") > 0)
    rows = t.report_rows.select("landing_id", *REPORT_COLUMNS).join(causes, "landing_id", "left").where(faulty)
    aside = fresh_work_dir(spark, "rejected-rows")
    rows.write.parquet(aside)
    return spark.read.parquet(aside)


def trimmed(rows: DataFrame, columns=REPORT_COLUMNS) -> DataFrame:
    """Trim U+0020 from both ends of the given report columns."""
    return rows.withColumns({c: trim_blank(c) for c in columns})


def loaded_snapshots(landings: DataFrame) -> DataFrame:
    """Distinct (as_of, conflict, party) of accepted landings, empty files included."""
    return landings.select(*TAG_COLUMNS).distinct()


def file_name_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing: file name, its tags (NULL where a tag fails) and the first error."""
    t = Inputs(spark, data_dir)
    tagged = tagged_landings(t.landed_files, t.name_rules)
    return tagged.select("landing_id", "file_name", *TAG_COLUMNS, F.col("tag_error").alias("error"))


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing: required columns missing, unexpected and repeated names, ok."""
    t = Inputs(spark, data_dir)
    return header_checks(t.landed_files).drop("has_required")


def static_tag(spark: SparkSession, data_dir: str,
               aliases: tuple[tuple[str, str], ...] = (("theatre", "conflict"),),
               constants: tuple[tuple[str, str], ...] = (("source", "staging"),)) -> DataFrame:
    """Landings that tag successfully, with alias and constant tags after the generated ones.

    ``aliases`` holds (new column, earlier tag) pairs and ``constants`` holds
    (new column, value) pairs; an alias naming an undefined tag fails.
    """
    from lossledger.operators.tagging import AliasTag, ConstantTag
    t = Inputs(spark, data_dir)
    extra = tuple(AliasTag(n, s) for n, s in aliases) + tuple(ConstantTag(n, v) for n, v in constants)
    landings = t.landed_files.select("landing_id", file_name_of("source_file").alias("file_name"))
    tagged = tag_names(landings, t.name_rules, extra=extra)
    names = [*TAG_COLUMNS, *[n for n, _ in aliases], *[n for n, _ in constants]]
    return tagged.where(F.col("tag_error").isNull()).select("landing_id", *names)


def landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing with tags, whether it is loaded and why not."""
    t = Inputs(spark, data_dir)
    return landing_status(t.landed_files, t.name_rules).select(
        "landing_id", "file_name", "landed_at", *TAG_COLUMNS, "accepted", "reason")
