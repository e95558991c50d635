"""Reference SQL (DuckDB dialect) stating what the workbook-listing queries return."""

from siterisk.sources.listing import FEED_COLUMN_ALIASES, harmonize_lookup

_FEED_KEYWORDS = """(VALUES ('subject_metrics', 'cpid_edc_metrics'), ('open_issues', 'compiled_edrr'),
  ('sae', 'sae'), ('coding', 'codingreport'), ('missing_pages', 'missing_pages'),
  ('missing_labs', 'missing_lab'), ('inactivated_forms', 'inactivated'),
  ('visit_projection', 'visit projection')) AS k(feed, keyword)"""

_NORMALIZE = "lower(regexp_replace(regexp_replace(header, '[^0-9A-Za-z]+', '_', 'g'), '^_+|_+$', '', 'g'))"

_CANDIDATES = f"""cands AS (
  SELECT f.file_id, f.study_folder, f.file_name, k.feed FROM study_files f JOIN {_FEED_KEYWORDS}
    ON suffix(lower(f.file_name), '.xlsx') AND NOT starts_with(lower(f.file_name), '~$')
   AND contains(lower(f.file_name), k.keyword))"""

_PROFILE = """profile AS (
  SELECT file_id, i::INTEGER AS position, study_folder, sheet_names[1] AS first_sheet, headers[i] AS header
  FROM (SELECT *, unnest(range(1, len(headers) + 1)) AS i FROM study_files WHERE headers IS NOT NULL) t)"""

_USABLE = f"""{_PROFILE},
normalized AS (SELECT file_id, position, {_NORMALIZE} AS n FROM profile),
kept AS (
  SELECT file_id, position, n,
         row_number() OVER (PARTITION BY file_id, n ORDER BY position) AS k
  FROM normalized WHERE n <> '' AND NOT starts_with(n, 'unnamed')),
named AS (
  SELECT file_id, position, CASE WHEN k > 1 THEN n || '_' || k ELSE n END AS name FROM kept),
usable AS (
  SELECT f.file_id, f.study_folder, f.headers,
         coalesce(list(u.name ORDER BY u.position) FILTER (WHERE u.name IS NOT NULL), []) AS columns
  FROM study_files f LEFT JOIN named u ON f.file_id = u.file_id
  WHERE f.headers IS NOT NULL GROUP BY f.file_id, f.study_folder, f.headers)"""

_LOOKUP_ROWS = ", ".join(f"('{k}', '{v}')" for k, v in harmonize_lookup().items())

STUDY_DISCOVERY_SQL = "SELECT study_folder, count(*) AS files FROM study_files GROUP BY study_folder"

FEED_FILE_MATCH_SQL = f"""WITH {_CANDIDATES}
SELECT study_folder, feed, file_id, file_name, candidates FROM (
  SELECT *, row_number() OVER (PARTITION BY study_folder, feed ORDER BY file_name, file_id) AS rn,
         count(*) OVER (PARTITION BY study_folder, feed) AS candidates
  FROM cands) t WHERE rn = 1"""

WORKBOOK_SCHEMA_PROFILE_SQL = f"WITH {_PROFILE} SELECT * FROM profile"

FILE_MANIFEST_SQL = """SELECT file_id, study_folder, path, size_bytes, modified_at,
  len(sheet_names)::INTEGER AS sheet_count, len(headers)::INTEGER AS column_count,
  CASE WHEN sheet_names IS NULL OR headers IS NULL THEN 'corrupt' WHEN len(headers) = 0 THEN 'empty' ELSE 'ok' END AS status,
  starts_with(file_name, '~$') AS is_lock_file
FROM study_files"""

HEADER_NORMALIZE_SQL = f"WITH {_PROFILE} SELECT file_id, position, header, {_NORMALIZE} AS normalized FROM profile"

DROP_UNNAMED_COLUMNS_SQL = f"""WITH {_USABLE}
SELECT file_id, columns, (len(headers) - len(columns))::INTEGER AS dropped FROM usable"""

_ALIAS_ROWS = ", ".join(
    f"('{canonical}', '{alias}', {rank})" for canonical, aliases in FEED_COLUMN_ALIASES for rank, alias in enumerate(aliases)
)

FEED_HEADER_MAPPING_SQL = f"""WITH {_CANDIDATES}, {_USABLE},
aliases AS (SELECT * FROM (VALUES {_ALIAS_ROWS}) AS a(col, alias, rank)),
hits AS (
  SELECT c.file_id, c.feed, a.col, a.alias, a.rank FROM cands c JOIN usable u ON c.file_id = u.file_id
  JOIN aliases a ON list_contains(u.columns, a.alias))
SELECT file_id, feed, col AS "column", arg_min(alias, rank) AS source FROM hits GROUP BY file_id, feed, col"""

SCHEMA_HARMONIZE_SQL = f"""WITH {_USABLE},
lookup AS (SELECT * FROM (VALUES {_LOOKUP_ROWS}) AS l(name, harmonized))
SELECT u.file_id, l.name, l.harmonized FROM (SELECT file_id, unnest(columns) AS name FROM usable) u
JOIN lookup l ON u.name = l.name"""

REQUIRED_FIELDS_SQL = f"""WITH {_USABLE},
lookup AS (SELECT * FROM (VALUES {_LOOKUP_ROWS}) AS l(name, harmonized)),
have AS (
  SELECT DISTINCT u.file_id, l.harmonized FROM (SELECT file_id, unnest(columns) AS name FROM usable) u
  JOIN lookup l ON u.name = l.name),
req AS (SELECT * FROM (VALUES ('subject_id'), ('site_id'), ('visit_date')) AS r(missing_field))
SELECT u.file_id, u.study_folder, r.missing_field FROM usable u CROSS JOIN req r
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.file_id = u.file_id AND h.harmonized = r.missing_field)"""

FEED_DELIVERY_GAPS_SQL = f"""WITH {_CANDIDATES},
latest AS (
  SELECT c.study_folder, c.feed, max(f.modified_at) FILTER (WHERE f.modified_at::DATE <= DATE '2024-06-30') AS last_delivery
  FROM cands c JOIN study_files f ON c.file_id = f.file_id GROUP BY ALL)
SELECT study_folder, feed, last_delivery,
  date_diff('day', last_delivery::DATE, DATE '2024-06-30')::INTEGER AS age_days,
  coalesce(date_diff('day', last_delivery::DATE, DATE '2024-06-30') > 14, true) AS overdue
FROM latest"""
