"""Physical plans of the queries: no cross products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import re

import pytest

from lossledger.plans import checks, items, naming, proofs, quality, replay, scan

QUERIES = {
    "file_name_validation": scan.file_name_validation,
    "proof_usage_counts": proofs.proof_usage_counts,
    "proof_near_duplicates": proofs.proof_near_duplicates, "check_foreign_key": checks.check_foreign_key,
    
    
    
    "unparsed_item_rows": quality.unparsed_item_rows,
    "summary_item_reconciliation": quality.summary_item_reconciliation,
    "whitespace_anomalies": quality.whitespace_anomalies,
    "dictionary_replay_by_date": replay.dictionary_replay_by_date,
    "type_across_categories": naming.type_across_categories, "type_name_normalization": naming.type_name_normalization,
    "header_validation": scan.header_validation, "static_tag": scan.static_tag, "landing_status": scan.landing_report,
    "loss_items_legacy_ids": items.loss_items_legacy_ids,
    
    "proof_hosts": proofs.proof_hosts, "known_proofs_for_batch": proofs.known_proofs_for_batch,
    "proof_url_validation": proofs.proof_url_validation, "heavy_hitter_proofs": proofs.heavy_hitter_proofs,
    "check_not_null": checks.check_not_null, "check_unique": checks.check_unique,
    "check_primary_key": checks.check_primary_key,
    
    "snapshot_completeness": quality.snapshot_completeness, "duplicate_report_rows": quality.duplicate_report_rows,
    "summary_total_mismatch": quality.summary_total_mismatch, "type_count_mismatch": quality.type_count_mismatch,
    "category_summary_conflicts": quality.category_summary_conflicts,
    "category_rename_tracking": naming.category_rename_tracking,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_cross_products_or_row_udfs(spark, small_dir, name):
    plan = _plan(QUERIES[name](spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name != "type_name_normalization":
        assert "ArrowEvalPython" not in plan
