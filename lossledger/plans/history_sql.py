"""Reference SQL (DuckDB dialect) for the reports across consecutive snapshots."""

from lossledger.plans.parse_sql import PARSED_ITEMS_CTES, SUMMARY_ROWS_CTES
from lossledger.plans.scan_sql import TAGGED_LANDINGS_CTES

# Pairs of a snapshot and its party's previous snapshot.
PAIRS_CTE = r""",
pairs AS (
  SELECT as_of, conflict, party, prev_as_of FROM (
    SELECT *, lag(as_of) OVER (PARTITION BY conflict, party ORDER BY as_of) AS prev_as_of FROM snapshots)
  WHERE prev_as_of IS NOT NULL
)"""

# Distinct items per snapshot with sorted distinct status texts.
SNAPSHOT_ITEMS_CTES = PARSED_ITEMS_CTES + PAIRS_CTE + r""",
snap_items AS (
  SELECT as_of, conflict, party, category_name, type_name, loss_id,
         list_sort(list_distinct(list(loss_type))) AS loss_types
  FROM parsed_items GROUP BY ALL
)"""

_SAME_ITEM = """o.conflict = p.conflict AND o.party = p.party
      AND o.category_name IS NOT DISTINCT FROM c.category_name AND o.type_name IS NOT DISTINCT FROM c.type_name
      AND o.loss_id = c.loss_id"""

NEW_LOSSES_PER_SNAPSHOT_SQL = "WITH " + SNAPSHOT_ITEMS_CTES + r"""
SELECT p.as_of, p.prev_as_of, p.conflict, p.party, c.category_name, c.type_name, c.loss_id, c.loss_types
FROM pairs p JOIN snap_items c ON c.as_of = p.as_of AND c.conflict = p.conflict AND c.party = p.party
WHERE NOT EXISTS (SELECT 1 FROM snap_items o WHERE o.as_of = p.prev_as_of AND """ + _SAME_ITEM + ")"

RETRACTED_LOSSES_SQL = "WITH " + SNAPSHOT_ITEMS_CTES + r"""
SELECT p.as_of, p.prev_as_of, p.conflict, p.party, c.category_name, c.type_name, c.loss_id
FROM pairs p JOIN snap_items c ON c.as_of = p.prev_as_of AND c.conflict = p.conflict AND c.party = p.party
WHERE NOT EXISTS (SELECT 1 FROM snap_items o WHERE o.as_of = p.as_of AND """ + _SAME_ITEM + ")"

ITEM_STATUS_TRANSITIONS_SQL = "WITH " + SNAPSHOT_ITEMS_CTES + r"""
SELECT p.as_of, p.prev_as_of, p.conflict, p.party, c.category_name, c.type_name, c.loss_id,
       o.loss_types AS old_status, c.loss_types AS new_status
FROM pairs p
JOIN snap_items c ON c.as_of = p.as_of AND c.conflict = p.conflict AND c.party = p.party
JOIN snap_items o ON o.as_of = p.prev_as_of AND """ + _SAME_ITEM + r"""
WHERE o.loss_types <> c.loss_types"""

SNAPSHOT_DELTAS_SQL = "WITH " + SUMMARY_ROWS_CTES + PAIRS_CTE + r""",
cur AS (
  SELECT p.as_of, p.prev_as_of, p.conflict, p.party, c.category_name, c.destroyed, c.damaged, c.abandoned,
         c.captured, c.total
  FROM pairs p JOIN category_counts c ON c.as_of = p.as_of AND c.conflict = p.conflict AND c.party = p.party
),
prv AS (
  SELECT p.as_of, p.prev_as_of, p.conflict, p.party, c.category_name, c.destroyed, c.damaged, c.abandoned,
         c.captured, c.total
  FROM pairs p JOIN category_counts c ON c.as_of = p.prev_as_of AND c.conflict = p.conflict AND c.party = p.party
)
SELECT coalesce(cur.as_of, prv.as_of) AS as_of, coalesce(cur.prev_as_of, prv.prev_as_of) AS prev_as_of,
       coalesce(cur.conflict, prv.conflict) AS conflict, coalesce(cur.party, prv.party) AS party,
       CASE WHEN cur.as_of IS NOT NULL THEN cur.category_name ELSE prv.category_name END AS category_name,
       CAST(coalesce(cur.destroyed, 0) - coalesce(prv.destroyed, 0) AS BIGINT) AS d_destroyed,
       CAST(coalesce(cur.damaged, 0) - coalesce(prv.damaged, 0) AS BIGINT) AS d_damaged,
       CAST(coalesce(cur.abandoned, 0) - coalesce(prv.abandoned, 0) AS BIGINT) AS d_abandoned,
       CAST(coalesce(cur.captured, 0) - coalesce(prv.captured, 0) AS BIGINT) AS d_captured,
       CASE WHEN (cur.as_of IS NOT NULL AND cur.total IS NULL) OR (prv.as_of IS NOT NULL AND prv.total IS NULL)
            THEN NULL ELSE CAST(coalesce(cur.total, 0) - coalesce(prv.total, 0) AS BIGINT) END AS d_total
FROM cur FULL OUTER JOIN prv
  ON cur.as_of = prv.as_of AND cur.conflict = prv.conflict AND cur.party = prv.party
 AND cur.category_name IS NOT DISTINCT FROM prv.category_name"""

ITEM_FIRST_LAST_SEEN_SQL = "WITH " + PARSED_ITEMS_CTES + r""",
per_date AS (
  SELECT conflict, party, category_name, type_name, loss_id, as_of, min(loss_type) AS lt
  FROM parsed_items GROUP BY ALL
)
SELECT conflict, party, category_name, type_name, loss_id, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
       count(*) AS snapshots, arg_max(lt, as_of) AS last_loss_type
FROM per_date GROUP BY conflict, party, category_name, type_name, loss_id"""

MISSING_SNAPSHOT_DAYS_SQL = "WITH " + PARSED_ITEMS_CTES + r""",
days AS (
  SELECT DISTINCT conflict, party, TRY_CAST(as_of AS DATE) AS d FROM snapshots
  WHERE regexp_matches(as_of, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(as_of AS DATE) IS NOT NULL
),
g AS (SELECT conflict, party, d, lag(d) OVER (PARTITION BY conflict, party ORDER BY d) AS pd FROM days)
SELECT conflict, party, strftime(pd + 1, '%Y-%m-%d') AS gap_start, strftime(d - 1, '%Y-%m-%d') AS gap_end,
       CAST(d - pd - 1 AS INTEGER) AS days
FROM g WHERE d - pd > 1"""

HISTORY_DRIFT_SQL = "WITH " + PARSED_ITEMS_CTES + r""",
common AS (SELECT DISTINCT s.as_of, s.conflict, s.party FROM stored_items s SEMI JOIN snapshots USING (as_of, conflict, party)),
both_sides AS (
  SELECT as_of, conflict, party, category_name, type_name, loss_id, loss_type, 1 AS s, 0 AS f
  FROM stored_items SEMI JOIN common USING (as_of, conflict, party)
  UNION ALL
  SELECT as_of, conflict, party, category_name, type_name, loss_id, loss_type, 0, 1
  FROM parsed_items SEMI JOIN common USING (as_of, conflict, party)
),
cnt AS (SELECT as_of, conflict, party, category_name, type_name, loss_id, loss_type, sum(s) AS s, sum(f) AS f
        FROM both_sides GROUP BY ALL)
SELECT as_of, conflict, party, category_name, type_name, loss_id, loss_type,
       CASE WHEN s > f THEN 'stored_only' ELSE 'fresh_only' END AS side, CAST(abs(s - f) AS BIGINT) AS surplus
FROM cnt WHERE s <> f"""

# The first of the four status words in a status text, else 'other'.
STATUS_WORD = r"""coalesce(list_sort(list_filter([
    {'p': instr(loss_type, 'destroyed'), 'w': 'destroyed'}, {'p': instr(loss_type, 'damaged'), 'w': 'damaged'},
    {'p': instr(loss_type, 'abandoned'), 'w': 'abandoned'}, {'p': instr(loss_type, 'captured'), 'w': 'captured'}],
    lambda x: x.p > 0))[1].w, 'other')"""

PARTY_STATUS_TIMELINE_SQL = "WITH " + PARSED_ITEMS_CTES + r""",
it AS (SELECT *, """ + STATUS_WORD + r""" AS status FROM parsed_items),
losses AS (SELECT as_of, conflict, party, status, count(*) AS losses FROM it GROUP BY ALL),
first_seen AS (
  SELECT conflict, party, status, as_of, count(*) AS n FROM (
    SELECT conflict, party, status, category_name, type_name, loss_id, min(as_of) AS as_of FROM it GROUP BY ALL)
  GROUP BY ALL
),
grid AS (
  SELECT s.as_of, s.conflict, s.party, st.status FROM snapshots s
  CROSS JOIN (VALUES ('destroyed'), ('damaged'), ('abandoned'), ('captured'), ('other')) st(status)
)
SELECT g.as_of, g.conflict, g.party, g.status, CAST(coalesce(l.losses, 0) AS BIGINT) AS losses,
       CAST(sum(coalesce(f.n, 0)) OVER (PARTITION BY g.conflict, g.party, g.status ORDER BY g.as_of
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_items
FROM grid g
LEFT JOIN losses l ON l.as_of = g.as_of AND l.conflict = g.conflict AND l.party = g.party AND l.status = g.status
LEFT JOIN first_seen f ON f.as_of = g.as_of AND f.conflict = g.conflict AND f.party = g.party AND f.status = g.status"""

FILE_LANDING_LATENESS_SQL = "WITH " + TAGGED_LANDINGS_CTES + r""",
t AS (
  SELECT landing_id, as_of, conflict, party, landed_at, TRY_CAST(as_of AS DATE) AS d FROM tagged_landings
  WHERE tag_error IS NULL AND regexp_matches(as_of, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(as_of AS DATE) IS NOT NULL
)
SELECT landing_id, as_of, conflict, party, landed_at,
       (epoch_us(landed_at) - epoch_us(CAST(d AS TIMESTAMP))) / 3600000000.0 AS lag_hours,
       EXISTS (SELECT 1 FROM t o WHERE o.conflict = t.conflict AND o.party = t.party AND o.d > t.d
                                   AND o.landed_at < t.landed_at) AS overtaken
FROM t"""

REDELIVERED_FILES_SQL = r"""WITH l AS (
  SELECT landing_id, landed_at, regexp_extract(source_file, '[^/]*$', 0) AS file_name FROM landed_files
),
per AS (
  SELECT file_name, count(*) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
         first(landing_id ORDER BY landed_at, landing_id) AS fid,
         first(landing_id ORDER BY landed_at DESC, landing_id DESC) AS lid
  FROM l GROUP BY file_name HAVING count(*) >= 2
),
tup AS (
  SELECT p.file_name, r.category_counter, r.category_name, r.category_summary, r.type_name, r.type_ttl_count,
         r.loss_item, r.loss_proof,
         sum(CASE WHEN r.landing_id = p.fid THEN 1 ELSE 0 END) AS na,
         sum(CASE WHEN r.landing_id = p.lid THEN 1 ELSE 0 END) AS nb
  FROM per p JOIN report_rows r ON r.landing_id = p.fid OR r.landing_id = p.lid
  GROUP BY ALL
),
diff AS (SELECT file_name, sum(na) AS rf, sum(nb) AS rl, sum(abs(na - nb)) AS ch FROM tup GROUP BY file_name)
SELECT p.file_name, p.landings, p.first_landed, p.last_landed, CAST(coalesce(rf, 0) AS BIGINT) AS rows_first,
       CAST(coalesce(rl, 0) AS BIGINT) AS rows_last, CAST(coalesce(ch, 0) AS BIGINT) AS changed_rows
FROM per p LEFT JOIN diff USING (file_name)"""
