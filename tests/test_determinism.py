"""Results do not depend on how many shuffle partitions or input splits there are."""

from __future__ import annotations

from collections import Counter

import pytest

from lossledger.plans import jobs


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("query", [jobs.proof_dictionary, jobs.loss_items, jobs.category_summary,
                                   ])
def test_same_result_with_other_partitioning(spark, small_dir, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = _rows(query(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "130")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        second = _rows(query(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    assert first == second
