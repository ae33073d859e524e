"""The proof dictionary and reports about proof URLs.

The dictionary maps each distinct trimmed proof URL to a surrogate id. A load
offers the distinct trimmed proofs of its accepted rows; values not stored yet
get new ids above all stored ones, stored ids never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.text import trim_blank
from lossledger.operators.joins import match
from lossledger.operators.keys import extend_dictionary
from lossledger.plans.scan import accepted_landings, accepted_rows
from lossledger.schema import TAG_COLUMNS
from lossledger.session import checkpoint_dir
from lossledger.sources.tables import Inputs


def offered_proofs(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL proofs of report rows, trimmed of U+0020 (``proof``)."""
    return (rows.select(trim_blank("loss_proof").alias("proof"))
            .where(F.col("proof").isNotNull()).distinct())


def dictionary_after_load(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored entries plus new ones for the proofs of ``rows``: id, proof, is_new."""
    return extend_dictionary(registry.select("id", "proof"), offered_proofs(rows))


def proof_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each proof is used: item rows, distinct items, snapshots, parties.

    Distinct counts are computed by Spark's two-level aggregation (first by
    proof and the distinct key, then by proof), so the shared collection URL,
    cited by a large share of all rows, is spread over many tasks.
    """
    from lossledger.plans.context import LoadInput
    load = LoadInput(spark, data_dir)
    items = load.parsed().where(F.col("proof").isNotNull())
    usage = items.groupBy("proof").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct(F.struct("conflict", "party", "category_name", "type_name", "loss_id")).alias("items"),
        F.count_distinct(F.struct("as_of", "conflict", "party")).alias("snapshots"),
        F.count_distinct(F.struct("conflict", "party")).alias("parties"),
    )
    names = load.dictionary.select(F.col("id").alias("proof_id"), "proof")
    return usage.join(names, "proof").select("proof_id", "proof", "item_rows", "items", "snapshots", "parties")


def proof_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct proofs and citing rows per lower-cased web host, over all landed rows."""
    from lossledger.functions.text import url_host
    rows = Inputs(spark, data_dir).report_rows
    proofs = rows.select(trim_blank("loss_proof").alias("proof")).where(F.col("proof").isNotNull())
    return (proofs.groupBy(url_host("proof").alias("host"))
            .agg(F.count_distinct("proof").alias("proofs"), F.count(F.lit(1)).alias("n_rows")))


def known_proofs_for_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dictionary entries whose proof occurs, trimmed, in the accepted batch."""
    from lossledger.operators.joins import semi_lookup
    t = Inputs(spark, data_dir)
    rows = accepted_rows(t.report_rows, accepted_landings(t.landed_files, t.name_rules))
    return semi_lookup(t.proof_registry.select("id", "proof"), rows, "proof", trim_blank("loss_proof"))


# Unicode whitespace as Python's str.isspace() sees it: the White_Space
# property plus the four ASCII information separators.
UNICODE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# A web address: http or https, a host of letters, digits, dots and hyphens,
# then optionally a path, query or fragment without whitespace or controls.
WELL_FORMED_URL = r"^(?i:https?)://[A-Za-z0-9.\-]+([/?#][^\p{IsWhite_Space}\x1c-\x1f\p{Cc}]*)?\z"


def dictionary_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries with a proof that no item cites once the input is loaded, for pruning reviews.

    Stored items count unless the load replaces their snapshot; loaded items
    cite the entry that equals their trimmed proof.
    """
    from lossledger.plans.context import LoadInput
    load = LoadInput(spark, data_dir)
    kept = match(load.tables.stored_items, load.snapshots, TAG_COLUMNS, "left_anti")
    by_id = kept.select(F.col("proof_id").alias("id")).distinct()
    by_text = load.parsed().select("proof").distinct()
    entries = load.tables.proof_registry.where(F.col("proof").isNotNull()).select("id", "proof")
    return entries.join(by_id, "id", "left_anti").join(by_text, "proof", "left_anti").select("id", "proof")


def proof_url_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed proof values that are not well-formed web addresses, with a reason."""
    rows = Inputs(spark, data_dir).report_rows
    values = rows.select(trim_blank("loss_proof").alias("value")).where(F.col("value").isNotNull())
    counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows"))
    v = F.col("value")
    reason = (F.when(v.rlike(UNICODE_SPACE), F.lit("whitespace"))
              .when(~v.rlike(r"^(?i:https?)://"), F.lit("scheme"))
              .when(~v.rlike(r"^(?i:https?)://[A-Za-z0-9.\-]+([/?#]|\z)"), F.lit("host"))
              .otherwise(F.lit("other")))
    return counted.where(~v.rlike(WELL_FORMED_URL)).select("value", "n_rows", reason.alias("reason"))


def normal_url(c: Column) -> Column:
    """Strip surrounding Unicode whitespace and lower-case scheme and host.

    The host ends at the first '/' after '://'; path and query keep their case.
    """
    stripped = F.regexp_replace(c, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")
    head = F.regexp_extract(stripped, r"^([^/]*://[^/]*)", 1)
    rest = stripped.substr(F.length(head) + 1, F.lit(1 << 30))
    return F.when(F.instr(stripped, "://") > 0, F.concat(F.lower(head), rest)).otherwise(stripped)


def proof_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof URLs equal up to case of scheme and host or surrounding whitespace."""
    t = Inputs(spark, data_dir)
    registry = t.proof_registry.where(F.col("proof").isNotNull()).select(
        F.col("proof").alias("raw"), F.col("id").alias("registry_id"))
    landed = t.report_rows.where(F.col("loss_proof").isNotNull()).select(
        F.col("loss_proof").alias("raw"), F.lit(None).cast("bigint").alias("registry_id"))
    values = registry.unionByName(landed).groupBy("raw").agg(
        F.collect_set("registry_id").alias("ids"))
    grouped = values.groupBy(normal_url(F.col("raw")).alias("normal")).agg(
        F.sort_array(F.collect_list("raw")).alias("variants"),
        F.sort_array(F.flatten(F.collect_list("ids"))).alias("registry_ids"),
    )
    return grouped.where(F.size("variants") >= 2)


def heavy_hitter_proofs(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Proofs cited by at least ``min_share`` of all parsed item rows, with their share.

    Counts per proof are exact (partial aggregation on the map side); the
    total is one scalar.
    """
    from lossledger.plans.context import LoadInput
    items = LoadInput(spark, data_dir).parsed()
    checkpoint_dir(spark)
    counts = items.groupBy("proof").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("proof").isNotNull() & (F.col("n") >= F.lit(min_share * total)))
            .select("proof", (F.col("n") / F.lit(float(total))).alias("share")))
