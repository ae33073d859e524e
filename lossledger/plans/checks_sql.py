"""Reference SQL (DuckDB dialect) for the constraint reports and simple table reports."""

from lossledger.plans.parse_sql import SUMMARY_AND_ITEMS_CTES, SUMMARY_ROWS_CTES
from lossledger.plans.scan_sql import ACCEPTED_ROWS_CTES, TAGGED_LANDINGS_CTES

_ITEM_REQUIRED = ("as_of", "conflict", "party", "category_name", "type_name", "loss_id", "loss_type")

CHECK_NOT_NULL_SQL = (
    "SELECT *, list_filter([" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _ITEM_REQUIRED)
    + "], lambda x: x IS NOT NULL) AS null_columns FROM stored_items WHERE "
    + " OR ".join(f"{c} IS NULL" for c in _ITEM_REQUIRED))

CHECK_UNIQUE_SQL = r"""
SELECT 'proofs' AS table_name, 'proof' AS column_name, proof AS value, count(*) AS copies
FROM proof_registry WHERE proof IS NOT NULL GROUP BY proof HAVING count(*) > 1"""

CHECK_PRIMARY_KEY_SQL = r"""
SELECT as_of, conflict, party, category_name, destroyed, damaged, abandoned, captured, total,
       'null_key' AS violation, CAST(1 AS BIGINT) AS copies
FROM stored_summary WHERE as_of IS NULL OR conflict IS NULL OR party IS NULL OR category_name IS NULL
UNION ALL
SELECT s.as_of, s.conflict, s.party, s.category_name, s.destroyed, s.damaged, s.abandoned, s.captured, s.total,
       'repeated_key', k.c
FROM stored_summary s JOIN (
  SELECT as_of, conflict, party, category_name, count(*) AS c FROM stored_summary
  WHERE as_of IS NOT NULL AND conflict IS NOT NULL AND party IS NOT NULL AND category_name IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1) k
  ON k.as_of = s.as_of AND k.conflict = s.conflict AND k.party = s.party AND k.category_name = s.category_name"""

CHECK_FOREIGN_KEY_SQL = r"""
SELECT * FROM stored_items
WHERE proof_id IS NOT NULL AND proof_id NOT IN (SELECT id FROM proof_registry WHERE id IS NOT NULL)"""

STORED_ITEMS_DISTINCT_SQL = "SELECT *, count(*) AS copies FROM stored_items GROUP BY ALL"

INIT_TABLES_SQL = r"""
SELECT table_name, column_name, position, data_type, NOT not_null AS nullable, is_unique, auto_key,
       CASE WHEN references_table IS NOT NULL THEN references_table || '.' || references_column END AS references_to
FROM table_specs"""

STATIC_TAG_SQL = "WITH " + TAGGED_LANDINGS_CTES + r"""
SELECT landing_id, as_of, conflict, party, conflict AS theatre, 'staging' AS source
FROM tagged_landings WHERE tag_error IS NULL"""

TYPE_ACROSS_CATEGORIES_SQL = "WITH " + ACCEPTED_ROWS_CTES + r""",
b AS (
  SELECT conflict, party, trim(type_name, ' ') AS type_name, trim(category_name, ' ') AS category_name
  FROM acc_rows WHERE type_name IS NOT NULL
)
SELECT conflict, party, type_name, list_sort(list_distinct(list(category_name))) AS categories, count(*) AS n_rows
FROM b GROUP BY ALL
HAVING count(DISTINCT category_name) + max(CASE WHEN category_name IS NULL THEN 1 ELSE 0 END) >= 2"""

SUMMARY_TABLE_AFTER_LOAD_SQL = "WITH " + SUMMARY_ROWS_CTES + r"""
SELECT s.as_of, s.conflict, s.party, s.category_name, s.destroyed, s.damaged, s.abandoned, s.captured, s.total
FROM stored_summary s ANTI JOIN snapshots n ON n.as_of = s.as_of AND n.conflict = s.conflict AND n.party = s.party
UNION ALL
SELECT as_of, conflict, party, category_name, destroyed, damaged, abandoned, captured, total FROM summary_rows"""

LOAD_COUNTS_SQL = "WITH " + SUMMARY_AND_ITEMS_CTES + r"""
SELECT 'summary' AS table_name, s.as_of, s.conflict, s.party, count(r.as_of) AS offered, count(r.as_of) AS written
FROM snapshots s LEFT JOIN summary_rows r ON r.as_of = s.as_of AND r.conflict = s.conflict AND r.party = s.party
GROUP BY ALL
UNION ALL
SELECT 'loss_item', s.as_of, s.conflict, s.party, count(r.as_of), count(r.as_of)
FROM snapshots s LEFT JOIN parsed_items r ON r.as_of = s.as_of AND r.conflict = s.conflict AND r.party = s.party
GROUP BY ALL
UNION ALL
SELECT 'proofs', NULL, NULL, NULL, count(*),
       count(*) FILTER (WHERE proof NOT IN (SELECT proof FROM proof_registry WHERE proof IS NOT NULL))
FROM (SELECT DISTINCT trim(loss_proof, ' ') AS proof FROM acc_rows WHERE loss_proof IS NOT NULL)"""
