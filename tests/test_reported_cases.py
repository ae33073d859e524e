"""Line breaks in values, repeatable samples, rejected rows, orphans and constraints, on rows made up for the test."""

from __future__ import annotations

import re

from lossledger.operators.constraints import insert_or_ignore
from lossledger.plans import jobs, proofs, scan
from lossledger.sources.tables import Inputs
from pyspark.sql import functions as F


def test_url_pattern_sees_final_line_breaks(spark):
    df = spark.createDataFrame([("http://a.b/x\n",), ("http://a.b\n",), ("http://a.b/x",)], "v string")
    assert [r[0] for r in df.select(F.col("v").rlike(proofs.WELL_FORMED_URL)).collect()] == [False, False, True]


def test_insert_or_ignore_with_two_unique_columns(spark):
    stored = spark.createDataFrame([(7, 9)], "a int, b int")
    batch = spark.createDataFrame([(1, 9), (1, 10)], "a int, b int")
    assert [tuple(r) for r in insert_or_ignore(batch, stored, ["a", "b"]).collect()] == [(1, 10)]


def test_rejected_and_scanned_rows_are_all_rows(spark, small_dir):
    rejected = scan.rejected_rows(spark, small_dir)
    assert rejected.count() + jobs.snapshot_scan(spark, small_dir).count() == Inputs(spark, small_dir).report_rows.count()
    assert rejected.where("name_error is null and size(missing) = 0 and not superseded").isEmpty()


def test_orphans_are_cited_by_no_loaded_item(spark, small_dir):
    orphans = {r.proof for r in proofs.dictionary_orphans(spark, small_dir).collect()}
    cited = {r[0] for r in jobs.snapshot_scan(spark, small_dir).where(r"loss_item rlike '^[(][0-9]+, '").select("loss_proof").collect()}
    assert not orphans & {re.sub("^ +| +$", "", c) for c in cited if c}
