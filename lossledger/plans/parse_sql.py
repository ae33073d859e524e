"""Reference SQL (DuckDB dialect) for summary and item parsing.

DuckDB's regular expressions have no lookahead, so the comma insertion
consumes the whitespace and puts it back; its ``trim`` strips more than the
blank, so ``trim(x, ' ')`` is used.
"""

from lossledger.plans.scan_sql import ACCEPTED_ROWS_CTES

# Category summary rows of the accepted input (tags first, counter dropped).
SUMMARY_TAIL = r""",
summ_base AS (
  SELECT DISTINCT as_of, conflict, party, trim(category_counter, ' ') AS category_counter,
         trim(category_name, ' ') AS category_name, trim(category_summary, ' ') AS s
  FROM acc_rows
),
summary_rows AS (
  SELECT as_of, conflict, party, category_name,
         coalesce(TRY_CAST(regexp_extract(s, 'destroyed:\s*(\d*)', 1) AS INTEGER), 0) AS destroyed,
         coalesce(TRY_CAST(regexp_extract(s, 'damaged:\s*(\d*)', 1) AS INTEGER), 0) AS damaged,
         coalesce(TRY_CAST(regexp_extract(s, 'abandoned:\s*(\d*)', 1) AS INTEGER), 0) AS abandoned,
         coalesce(TRY_CAST(regexp_extract(s, 'captured:\s*(\d*)', 1) AS INTEGER), 0) AS captured,
         TRY_CAST(regexp_extract(s, '(\d+),', 1) AS INTEGER) AS total
  FROM summ_base
),
category_counts AS (
  SELECT as_of, conflict, party, category_name, max(destroyed) AS destroyed, max(damaged) AS damaged,
         max(abandoned) AS abandoned, max(captured) AS captured, max(total) AS total
  FROM summary_rows GROUP BY ALL
)"""
SUMMARY_ROWS_CTES = ACCEPTED_ROWS_CTES + SUMMARY_TAIL

CATEGORY_SUMMARY_SQL = "WITH " + SUMMARY_ROWS_CTES + "\nSELECT * FROM summary_rows"

# Item rows of the accepted input: one per parsed id, proof text trimmed.
ITEMS_TAIL = r""",
item_text AS (
  SELECT as_of, conflict, party, landing_id, trim(category_name, ' ') AS category_name,
         trim(type_name, ' ') AS type_name, trim(loss_proof, ' ') AS proof,
         regexp_replace(replace(replace(trim(loss_item, ' '), '(', ''), ')', ''),
                        '\b(\d{1,4})(\s)', '\1,\2', 'g') AS cleaned
  FROM acc_rows
),
parsed_items AS (
  SELECT as_of, conflict, party, category_name, type_name,
         TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS loss_id,
         regexp_replace(regexp_replace(cleaned, '(?s)^.*,\s*', ''), '''[^'']*''', '', 'g') AS loss_type,
         proof
  FROM (SELECT *, unnest(regexp_split_to_array(replace(cleaned, 'and', ','), ',\s*')) AS tok
        FROM item_text)
  WHERE TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) IS NOT NULL
)"""
PARSED_ITEMS_CTES = ACCEPTED_ROWS_CTES + ITEMS_TAIL
# Both summary rows and item rows over one accepted input.
SUMMARY_AND_ITEMS_CTES = ACCEPTED_ROWS_CTES + SUMMARY_TAIL + ITEMS_TAIL

# The same with the legacy defect: each short number before whitespace reads '1'.
LEGACY_ITEMS_CTES = ACCEPTED_ROWS_CTES + r""",
item_text AS (
  SELECT as_of, conflict, party, trim(category_name, ' ') AS category_name,
         trim(type_name, ' ') AS type_name, trim(loss_proof, ' ') AS proof,
         regexp_replace(replace(replace(trim(loss_item, ' '), '(', ''), ')', ''),
                        '\b(\d{1,4})(\s)', '1,\2', 'g') AS cleaned
  FROM acc_rows
),
parsed_items AS (
  SELECT as_of, conflict, party, category_name, type_name,
         TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) AS loss_id,
         regexp_replace(regexp_replace(cleaned, '(?s)^.*,\s*', ''), '''[^'']*''', '', 'g') AS loss_type,
         proof
  FROM (SELECT *, unnest(regexp_split_to_array(replace(cleaned, 'and', ','), ',\s*')) AS tok
        FROM item_text)
  WHERE TRY_CAST(regexp_extract(tok, '^\s*([+-]?\d+)(?:\.\d*)?\s*$', 1) AS INTEGER) IS NOT NULL
)"""

STATUS_COUNTS_BY_SNAPSHOT_SQL = "WITH " + PARSED_ITEMS_CTES + r"""
SELECT as_of, conflict, party, category_name, loss_type, count(*) AS losses
FROM parsed_items GROUP BY ALL"""

LATEST_PARTY_TOTALS_SQL = "WITH " + SUMMARY_ROWS_CTES + r"""
SELECT c.as_of, c.conflict, c.party, c.category_name, c.destroyed, c.damaged, c.abandoned, c.captured, c.total
FROM category_counts c
JOIN (SELECT conflict, party, max(as_of) AS as_of FROM category_counts GROUP BY ALL) l
  USING (conflict, party, as_of)"""

TOP_TYPES_BY_LOSSES_SQL = "WITH " + PARSED_ITEMS_CTES + r""",
per_type AS (
  SELECT as_of, conflict, party, category_name, type_name, count(*) AS losses FROM parsed_items GROUP BY ALL
),
cur AS (
  SELECT p.* FROM per_type p
  JOIN (SELECT conflict, party, max(as_of) AS as_of FROM per_type GROUP BY ALL) l USING (conflict, party, as_of)
)
SELECT conflict, party, as_of, type_rank, category_name, type_name, losses FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY conflict, party
         ORDER BY losses DESC, category_name ASC NULLS LAST, type_name ASC NULLS LAST) AS INTEGER) AS type_rank
  FROM cur) WHERE type_rank <= 10"""

CATEGORY_SHARE_SQL = "WITH " + SUMMARY_ROWS_CTES + r"""
SELECT as_of, conflict, party, category_name, total,
       CASE WHEN sum(total) OVER w <> 0 THEN total / CAST(sum(total) OVER w AS DOUBLE) END AS share
FROM category_counts WHERE total IS NOT NULL
WINDOW w AS (PARTITION BY as_of, conflict, party)"""

LOSS_TYPE_VOCABULARY_SQL = "WITH " + PARSED_ITEMS_CTES + r"""
SELECT loss_type, count(*) AS n_rows, count(DISTINCT (as_of, conflict, party)) AS snapshots,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM parsed_items GROUP BY loss_type"""
