"""Reference SQL (DuckDB dialect) for the landing checks and the scan.

The tables are expected as views named after them. The constants are common
table expressions that later SQL builds on; each ends with a relation of the
same name as the constant describes. The tag columns are those of the shipped
rules: as_of from the date, conflict and party from match keys.
"""

# Landings with file name, tags and the first tagging error in rule order.
TAGGED_LANDINGS_CTES = r"""
lf AS (
  SELECT landing_id, source_file, landed_at, header, declared_rows,
         regexp_extract(source_file, '[^/]*$', 0) AS file_name
  FROM landed_files
),
tag_hits AS (
  SELECT lf.landing_id, r.column_name, count(DISTINCT r.match_key) AS n, min(r.label) AS label
  FROM lf JOIN name_rules r
    ON r.method = 'resolve_from_filename' AND r.match_key IS NOT NULL AND length(r.match_key) > 0
   AND contains(lf.file_name, r.match_key)
  GROUP BY lf.landing_id, r.column_name
),
rule_cols AS (
  SELECT column_name, min(rule_order) AS ord FROM name_rules GROUP BY column_name
),
tagged_landings AS (
  SELECT lf.*,
         nullif(regexp_extract(lf.file_name, '(\d{4}-\d{2}-\d{2})', 1), '') AS as_of,
         CASE WHEN hc.n = 1 THEN hc.label END AS conflict,
         CASE WHEN hp.n = 1 THEN hp.label END AS party,
         (SELECT arg_min(e.err, e.ord) FROM (VALUES
             (CASE WHEN nullif(regexp_extract(lf.file_name, '(\d{4}-\d{2}-\d{2})', 1), '') IS NULL
                   THEN 'no_date' END, (SELECT ord FROM rule_cols WHERE column_name = 'as_of')),
             (CASE WHEN coalesce(hc.n, 0) = 0 THEN 'conflict:no_match'
                   WHEN hc.n > 1 THEN 'conflict:many_matches' END,
              (SELECT ord FROM rule_cols WHERE column_name = 'conflict')),
             (CASE WHEN coalesce(hp.n, 0) = 0 THEN 'party:no_match'
                   WHEN hp.n > 1 THEN 'party:many_matches' END,
              (SELECT ord FROM rule_cols WHERE column_name = 'party'))
           ) AS e(err, ord) WHERE e.err IS NOT NULL) AS tag_error
  FROM lf
  LEFT JOIN tag_hits hc ON hc.landing_id = lf.landing_id AND hc.column_name = 'conflict'
  LEFT JOIN tag_hits hp ON hp.landing_id = lf.landing_id AND hp.column_name = 'party'
)"""

# Per landing: required header names that are missing, extra and repeated.
HEADER_CHECKS_CTES = r"""
required AS (
  SELECT ['category_counter', 'category_name', 'category_summary', 'type_name',
          'type_ttl_count', 'loss_item', 'loss_proof'] AS req
),
header_checks AS (
  SELECT l.landing_id,
         list_filter(req, lambda x: NOT list_contains(l.header, x)) AS missing,
         list_filter(l.header, lambda x, i: NOT list_contains(req, x) AND list_position(l.header, x) = i)
           AS extra,
         list_filter(l.header, lambda x, i: len(list_filter(l.header, lambda y: y = x)) > 1
                                            AND list_position(l.header, x) = i) AS repeated
  FROM landed_files l, required
)"""

# Accepted landings: tags resolve, the header has the seven columns, newest of its name.
ACCEPTED_LANDINGS_CTES = TAGGED_LANDINGS_CTES + "," + HEADER_CHECKS_CTES + r""",
latest AS (
  SELECT file_name, first(landing_id ORDER BY landed_at DESC, landing_id DESC) AS latest_id
  FROM lf GROUP BY file_name
),
accepted AS (
  SELECT t.landing_id, t.file_name, t.landed_at, t.as_of, t.conflict, t.party
  FROM tagged_landings t
  JOIN latest l ON l.file_name = t.file_name
  JOIN header_checks h ON h.landing_id = t.landing_id
  WHERE t.tag_error IS NULL AND len(h.missing) = 0 AND t.landing_id = l.latest_id
)"""

# Report rows of accepted landings with tags, values unchanged.
ACCEPTED_ROWS_CTES = ACCEPTED_LANDINGS_CTES + r""",
acc_rows AS (
  SELECT a.as_of, a.conflict, a.party, a.file_name, r.landing_id,
         r.category_counter, r.category_name, r.category_summary, r.type_name,
         r.type_ttl_count, r.loss_item, r.loss_proof
  FROM report_rows r JOIN accepted a ON a.landing_id = r.landing_id
),
snapshots AS (SELECT DISTINCT as_of, conflict, party FROM accepted)"""

SNAPSHOT_SCAN_SQL = "WITH " + ACCEPTED_ROWS_CTES + "\nSELECT * FROM acc_rows"

FILE_NAME_VALIDATION_SQL = ("WITH " + TAGGED_LANDINGS_CTES + "\nSELECT landing_id, file_name, as_of, conflict, "
                            "party, tag_error AS error FROM tagged_landings")

HEADER_VALIDATION_SQL = ("WITH " + HEADER_CHECKS_CTES + "\nSELECT landing_id, missing, extra, repeated, "
                         "len(missing) = 0 AND len(repeated) = 0 AS ok FROM header_checks")
