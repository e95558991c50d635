"""Reference SQL (DuckDB dialect) for queries over successive feed deliveries."""

SAE_DISCREPANCY_HISTORY_SQL = """WITH cells AS (
  SELECT study_folder, data_cut,
    CASE WHEN trim(subject) <> '' AND lower(trim(subject)) NOT IN ('n/a', 'na', 'null') THEN trim(subject) END AS subject_id,
    CASE WHEN trim(value) <> '' THEN trim(value) END AS discrepancy_id
  FROM feed_cuts WHERE feed = 'sae_discrepancies'),
cuts AS (SELECT DISTINCT study_folder, data_cut FROM cells),
seen AS (SELECT DISTINCT * FROM cells WHERE subject_id IS NOT NULL AND discrepancy_id IS NOT NULL),
span AS (SELECT study_folder, subject_id, discrepancy_id, min(data_cut) AS first_cut, max(data_cut) AS last_cut, count(*) AS listed
  FROM seen GROUP BY ALL),
found AS (SELECT s.*,
    (SELECT count(*) FROM cuts c WHERE c.study_folder = s.study_folder AND c.data_cut BETWEEN s.first_cut AND s.last_cut) - listed AS missed_cuts,
    (SELECT min(data_cut) FROM cuts c WHERE c.study_folder = s.study_folder AND c.data_cut > s.last_cut) AS resolved_cut
  FROM span s)
SELECT study_folder, subject_id, discrepancy_id, first_cut, last_cut, missed_cuts, resolved_cut,
  date_diff('day', first_cut, coalesce(resolved_cut, last_cut)) AS days_open FROM found"""
