"""Mixing the sources of a corpus to target weights.

The words of each source are summed, its target divided by that sum is its
repetition rate, and every document is taken floor(rate) times plus, with a
chance equal to the rate's fraction, once more. The extra copies are drawn from
hashes, so reruns agree. They are drawn systematically: along the documents of a
source from short to long, every so many get one. Each document keeps exactly
its chance, while the words taken stay much nearer to the target than with
independent draws. A large source is cut by hash into groups of bounded size
that draw on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.session import checkpoint_dir

#: Documents that draw their extra copies together.
GROUP_ROWS = 5_000
#: No source is repeated more often than this.
MAX_RATE = 2.0


def word_count(text_col: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _places(sources: DataFrame) -> DataFrame:
    """Add ``_place``, each source's place from 0 in code-point order, NULL last. No task holds all sources."""
    order = F.col("_source").asc_nulls_last()
    dealt = sources.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    return dealt.withColumn("_within", within).join(starts, "_part").withColumn("_place", F.col("_start") + F.col("_within"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``_target`` to one row per source with ``_source`` and ``_source_size``.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` times all words. A target stops at ``max_rate`` times its
    source's size, and the excess goes to the others by weight.
    """
    checkpoint_dir(sizes.sparkSession)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") % len(weights)).cast("int"))
    sources = (_places(sizes).withColumn("_weight", weight).drop("_part", "_start", "_within", "_place")
               .withColumn("_most", F.col("_source_size") * F.lit(float(max_rate))).checkpoint())
    # Words per unit of weight. It only rises, and with it the sources at their limit, until none is above.
    level = -1.0
    while True:
        full = F.col("_most") < F.col("_weight") * F.lit(level)
        left, open_weight = sources.agg(
            F.sum("_source_size") * F.lit(float(share)) - F.coalesce(F.sum(F.when(full, F.col("_most"))), F.lit(0.0)),
            F.sum(F.when(~full, F.col("_weight")))).first()
        risen = left / open_weight if open_weight else level
        if risen <= level:
            break
        level = risen
    return sources.withColumn("_target", F.least("_most", F.col("_weight") * F.lit(max(level, 0.0))))


def _with_copies(sized: DataFrame, weights: Sequence[float], share: float, seed: int) -> DataFrame:
    """Rows with ``_id``, ``_size`` and ``_source``, and a struct ``_mix`` of size, source_size, target and copies."""
    totals = sized.groupBy("_source").agg(F.sum("_size").alias("_source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(totals, weights, share)
    draw = F.xxhash64(F.lit(seed), "_id")
    joined = sized.join(targets.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")))
    groups = F.ceil(F.col("_rows") / GROUP_ROWS)
    spread = (joined.withColumn("_rate", F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size"))
                                .otherwise(F.lit(0.0)))
              .withColumn("_draw", draw).withColumn("_group", F.pmod(F.col("_draw"), groups)))
    place = F.row_number().over(Window.partitionBy("_source", "_group").orderBy("_size", "_draw"))
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_group"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    part = F.col("_rate") - F.floor("_rate")
    extra = F.floor(F.col("_place") * part + start) - F.floor((F.col("_place") - 1) * part + start)
    copies = F.floor("_rate") + extra
    return (spread.withColumn("_place", place)
            .withColumn("_mix", F.struct(F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                                         F.col("_target").alias("target"), copies.cast("long").alias("copies"))))


def mixing_plan(documents: DataFrame, weights: Sequence[float], share: float, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id_col, size, source_size, target, copies`` for every row of ``documents``.

    Sizes are words, and a NULL or empty text has none. A NULL source is a source like
    any other. Repeated rows and ids are documents of their own. Text itself is
    not moved, and other columns are not read.
    """
    checkpoint_dir(documents.sparkSession)
    sized = documents.select(F.col(id_col).alias("_id"), word_count(text_col).alias("_size"), F.col(source_col).alias("_source"))
    mixed = _with_copies(sized.checkpoint(), weights, share, seed)  # words are counted once
    return mixed.select(F.col("_id").alias(id_col), "_mix.size", "_mix.source_size", "_mix.target", "_mix.copies")


def mix_documents(documents: DataFrame, weights: Sequence[float], share: float, seed: int = 17,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every row of ``documents`` as often as :func:`mixing_plan` says, with all its columns."""
    sized = documents.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), word_count(text_col).alias("_size"),
                             F.col(source_col).alias("_source"))
    mixed = _with_copies(sized, weights, share, seed)
    return (mixed.where("_mix.copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int"))).alias("_copy")).select("_row.*"))
