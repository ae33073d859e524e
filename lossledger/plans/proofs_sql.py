"""Reference SQL (DuckDB dialect) for the proof reports."""

from lossledger.plans.parse_sql import PARSED_ITEMS_CTES
from lossledger.plans.quality_sql import UNICODE_SPACE
from lossledger.plans.scan_sql import ACCEPTED_ROWS_CTES

PROOF_HOSTS_SQL = r"""
WITH p AS (SELECT trim(loss_proof, ' ') AS proof FROM report_rows WHERE loss_proof IS NOT NULL)
SELECT CASE WHEN contains(proof, '://') THEN lower(regexp_extract(proof, '://([^/?#]*)', 1)) END AS host,
       count(DISTINCT proof) AS proofs, count(*) AS n_rows
FROM p GROUP BY 1"""

PROOF_URL_VALIDATION_SQL = r"""
WITH v AS (SELECT trim(loss_proof, ' ') AS value, count(*) AS n_rows FROM report_rows
           WHERE loss_proof IS NOT NULL GROUP BY 1)
SELECT value, n_rows,
       CASE WHEN regexp_matches(value, '""" + UNICODE_SPACE + r"""') THEN 'whitespace'
            WHEN NOT regexp_matches(value, '^(?i:https?)://') THEN 'scheme'
            WHEN NOT regexp_matches(value, '^(?i:https?)://[A-Za-z0-9.\-]+([/?#]|$)') THEN 'host'
            ELSE 'other' END AS reason
FROM v
WHERE NOT regexp_matches(value, '^(?i:https?)://[A-Za-z0-9.\-]+([/?#][^""" + UNICODE_SPACE[1:-1] + r"""\p{Cc}]*)?$')"""

PROOF_NEAR_DUPLICATES_SQL = r"""
WITH raw AS (
  SELECT proof AS raw, id FROM proof_registry WHERE proof IS NOT NULL
  UNION ALL SELECT loss_proof, NULL FROM report_rows WHERE loss_proof IS NOT NULL
),
vals AS (SELECT raw, list_distinct(list(id)) AS ids FROM raw GROUP BY raw),
stripped AS (
  SELECT *, regexp_replace(raw, '^""" + UNICODE_SPACE + r"""+|""" + UNICODE_SPACE + r"""+$', '', 'g') AS s FROM vals
),
normed AS (
  SELECT *, CASE WHEN contains(s, '://')
                 THEN lower(regexp_extract(s, '^([^/]*://[^/]*)', 1))
                      || substr(s, length(regexp_extract(s, '^([^/]*://[^/]*)', 1)) + 1)
                 ELSE s END AS normal
  FROM stripped
)
SELECT normal, list_sort(list(raw)) AS variants, list_sort(flatten(list(ids))) AS registry_ids
FROM normed GROUP BY normal HAVING count(*) >= 2"""

KNOWN_PROOFS_FOR_BATCH_SQL = "WITH " + ACCEPTED_ROWS_CTES + r"""
SELECT id, proof FROM proof_registry
WHERE proof IN (SELECT trim(loss_proof, ' ') FROM acc_rows WHERE loss_proof IS NOT NULL)"""

HEAVY_HITTER_PROOFS_SQL = "WITH " + PARSED_ITEMS_CTES + r""",
total AS (SELECT count(*) AS n FROM parsed_items)
SELECT proof, count(*) / CAST(any_value(total.n) AS DOUBLE) AS share
FROM parsed_items, total WHERE proof IS NOT NULL
GROUP BY proof HAVING count(*) >= 0.01 * any_value(total.n)"""
