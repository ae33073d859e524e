"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from lossledger.plans.history_sql import STATUS_WORD
from lossledger.plans.parse_sql import PARSED_ITEMS_CTES, SUMMARY_AND_ITEMS_CTES, SUMMARY_ROWS_CTES
from lossledger.plans.scan_sql import ACCEPTED_ROWS_CTES

# Unicode whitespace as Python's str.isspace() sees it, for RE2.
UNICODE_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]"
LENIENT_INT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"

SNAPSHOT_COMPLETENESS_SQL = r"""
SELECT l.landing_id, l.declared_rows, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_read,
       CASE WHEN l.declared_rows IS NULL THEN 'unreported'
            WHEN coalesce(c.n, 0) < l.declared_rows THEN 'short'
            WHEN coalesce(c.n, 0) > l.declared_rows THEN 'surplus' ELSE 'complete' END AS state
FROM landed_files l LEFT JOIN (SELECT landing_id, count(*) AS n FROM report_rows GROUP BY 1) c USING (landing_id)"""

DUPLICATE_REPORT_ROWS_SQL = r"""
SELECT landing_id, category_counter, category_name, category_summary, type_name, type_ttl_count, loss_item,
       loss_proof, count(*) AS copies
FROM report_rows GROUP BY ALL HAVING count(*) >= 2"""

UNPARSED_ITEM_ROWS_SQL = "WITH " + ACCEPTED_ROWS_CTES + r"""
SELECT as_of, conflict, party, landing_id, trim(category_name, ' ') AS category_name,
       trim(type_name, ' ') AS type_name, loss_item,
       CASE WHEN loss_item IS NULL THEN 'null' ELSE 'no_id' END AS reason
FROM acc_rows
WHERE loss_item IS NULL OR len(list_filter(
  regexp_split_to_array(replace(regexp_replace(replace(replace(trim(loss_item, ' '), '(', ''), ')', ''),
                                               '\b(\d{1,4})(\s)', '\1,\2', 'g'), 'and', ','), ',\s*'),
  lambda tok: TRY_CAST(regexp_extract(tok, '""" + LENIENT_INT + r"""', 1) AS INTEGER) IS NOT NULL)) = 0"""

SUMMARY_TOTAL_MISMATCH_SQL = "WITH " + SUMMARY_ROWS_CTES + r"""
SELECT *, CAST(destroyed AS BIGINT) + damaged + abandoned + captured AS status_sum,
       CASE WHEN total IS NULL THEN 'no_total' ELSE 'mismatch' END AS issue
FROM summary_rows
WHERE total IS NULL OR total <> CAST(destroyed AS BIGINT) + damaged + abandoned + captured"""

SUMMARY_ITEM_RECONCILIATION_SQL = "WITH " + SUMMARY_AND_ITEMS_CTES + r""",
st AS (
  SELECT as_of, conflict, party, category_name, v.status, max(v.n) AS stated
  FROM summary_rows, LATERAL (VALUES ('destroyed', destroyed), ('damaged', damaged), ('abandoned', abandoned),
                                     ('captured', captured)) v(status, n)
  GROUP BY ALL
),
pa AS (
  SELECT as_of, conflict, party, category_name, """ + STATUS_WORD + r""" AS status, count(*) AS parsed
  FROM parsed_items GROUP BY ALL
)
SELECT coalesce(st.as_of, pa.as_of) AS as_of, coalesce(st.conflict, pa.conflict) AS conflict,
       coalesce(st.party, pa.party) AS party,
       CASE WHEN st.as_of IS NOT NULL THEN st.category_name ELSE pa.category_name END AS category_name,
       coalesce(st.status, pa.status) AS status, st.stated, CAST(coalesce(pa.parsed, 0) AS BIGINT) AS parsed,
       CAST(coalesce(pa.parsed, 0) - st.stated AS BIGINT) AS diff
FROM st FULL OUTER JOIN pa
  ON st.as_of = pa.as_of AND st.conflict = pa.conflict AND st.party = pa.party
 AND st.category_name IS NOT DISTINCT FROM pa.category_name AND st.status = pa.status"""

TYPE_COUNT_MISMATCH_SQL = "WITH " + PARSED_ITEMS_CTES + r""",
decl AS (
  SELECT as_of, conflict, party, trim(category_name, ' ') AS category_name, trim(type_name, ' ') AS type_name,
         max(TRY_CAST(regexp_extract(trim(type_ttl_count, ' '), '""" + LENIENT_INT + r"""', 1) AS INTEGER))
           AS declared
  FROM acc_rows GROUP BY ALL
),
pa AS (SELECT as_of, conflict, party, category_name, type_name, count(*) AS parsed FROM parsed_items GROUP BY ALL)
SELECT d.as_of, d.conflict, d.party, d.category_name, d.type_name, d.declared,
       CAST(coalesce(pa.parsed, 0) AS BIGINT) AS parsed,
       CASE WHEN d.declared IS NULL THEN 'undeclared' ELSE 'mismatch' END AS issue
FROM decl d LEFT JOIN pa
  ON pa.as_of = d.as_of AND pa.conflict = d.conflict AND pa.party = d.party
 AND pa.category_name IS NOT DISTINCT FROM d.category_name AND pa.type_name IS NOT DISTINCT FROM d.type_name
WHERE d.declared IS NULL OR d.declared <> coalesce(pa.parsed, 0)"""

CATEGORY_SUMMARY_CONFLICTS_SQL = "WITH " + ACCEPTED_ROWS_CTES + r""",
b AS (
  SELECT as_of, conflict, party, trim(category_counter, ' ') AS cc, trim(category_name, ' ') AS category_name,
         trim(category_summary, ' ') AS cs
  FROM acc_rows
)
SELECT as_of, conflict, party, category_name, count(DISTINCT {'c': cc, 's': cs}) AS variants, count(*) AS n_rows,
       list_sort(list_distinct(list(cs))) AS summaries
FROM b GROUP BY ALL HAVING count(DISTINCT {'c': cc, 's': cs}) > 1"""

WHITESPACE_ANOMALIES_SQL = r"""
WITH cells AS (
  SELECT landing_id, c.column_name, c.value, trim(c.value, ' ') AS t
  FROM report_rows, LATERAL (VALUES ('category_counter', category_counter), ('category_name', category_name),
      ('category_summary', category_summary), ('type_name', type_name), ('type_ttl_count', type_ttl_count),
      ('loss_item', loss_item), ('loss_proof', loss_proof)) c(column_name, value)
  WHERE c.value IS NOT NULL
),
hits AS (
  SELECT *, regexp_matches(left(t, 1), '^""" + UNICODE_SPACE + r"""$') AS at_start,
         regexp_matches(right(t, 1), '^""" + UNICODE_SPACE + r"""$') AS at_end
  FROM cells
)
SELECT landing_id, column_name, value,
       CASE WHEN (CASE WHEN at_start THEN left(t, 1) ELSE right(t, 1) END) = chr(9) THEN 'tab'
            WHEN (CASE WHEN at_start THEN left(t, 1) ELSE right(t, 1) END) = chr(160) THEN 'nbsp'
            ELSE 'other' END AS kind
FROM hits WHERE at_start OR at_end"""
