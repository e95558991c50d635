"""Reference SQL (DuckDB dialect) stating what the site-risk queries return.

Each constant is a complete query over the raw tables registered as views
under their own names. They are written independently of the Spark plans
(plain joins and per-feed aggregates instead of one pre-aggregated pass) and
serve as test oracles.
"""

_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _subject(c: str) -> str:
    return f"CASE WHEN trim({c}) <> '' AND lower(trim({c})) NOT IN ('n/a', 'na', 'null') THEN trim({c}) END"


def _site(c: str) -> str:
    return f"CASE WHEN trim({c}) <> '' THEN regexp_replace(trim({c}), '^([+-]?[0-9]+)\\.0+$', '\\1') END"


def _text(c: str) -> str:
    return f"CASE WHEN trim({c}) <> '' THEN {c} END"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


FEED_CTES = f"""
f_subject_metrics AS (
  SELECT * FROM (
    SELECT {_text('study_folder')} AS study_folder, {_subject('subject_id')} AS subject_id,
           coalesce({_site('site_id')}, {_site('site_number')}) AS site_id,
           {_text('project_name')} AS project_name, {_text('region')} AS region,
           {_text('country')} AS country, {_text('site_name')} AS site_name,
           {_text('latest_visit')} AS latest_visit, {_text('subject_status')} AS subject_status
    FROM subject_metrics) t
  WHERE subject_id IS NOT NULL AND site_id IS NOT NULL),
f_open_issues AS (
  SELECT * FROM (
    SELECT study_folder, {_subject('subject')} AS subject_id,
           coalesce({_number('total_open_issue_count_per_subject')}, 0.0) AS open_issue_count
    FROM open_issues) t WHERE subject_id IS NOT NULL),
f_sae AS (
  SELECT * FROM (
    SELECT study_folder, {_subject('patient_id')} AS subject_id,
           CASE WHEN trim(discrepancy_id) <> '' THEN trim(discrepancy_id) END AS discrepancy_id
    FROM sae_discrepancies) t WHERE subject_id IS NOT NULL),
f_coding AS (
  SELECT * FROM (
    SELECT study_folder, {_subject('subject')} AS subject_id,
           coalesce(contains(lower(require_coding), 'yes'), false) AS require_coding_flag
    FROM coding_report) t WHERE subject_id IS NOT NULL),
f_missing_pages AS (
  SELECT * FROM (
    SELECT study_folder, {_subject('subject_name')} AS subject_id, {_number('of_days_missing')} AS days_missing
    FROM missing_pages) t WHERE subject_id IS NOT NULL),
f_missing_labs AS (
  SELECT * FROM (
    SELECT study_folder, {_subject('subject')} AS subject_id, {_text('lab_test')} AS lab_test
    FROM missing_labs) t WHERE subject_id IS NOT NULL),
f_inactivated_forms AS (
  SELECT * FROM (
    SELECT study_folder, {_subject('subject')} AS subject_id, {_text('audit_action')} AS audit_action
    FROM inactivated_forms) t WHERE subject_id IS NOT NULL),
f_visit_projection AS (
  SELECT * FROM (
    SELECT study_folder, {_subject('subject')} AS subject_id, {_number('days_outstanding')} AS days_outstanding
    FROM visit_projection) t WHERE subject_id IS NOT NULL),
smap AS (
  SELECT DISTINCT study_folder, subject_id, site_id, country, region, project_name FROM f_subject_metrics),
mstudies AS (SELECT DISTINCT study_folder FROM smap)"""


def _joined(feed_cte: str, cols: str) -> str:
    return f"""
  SELECT f.study_folder, m.site_id, m.country, m.region, m.project_name{cols}
  FROM {feed_cte} f LEFT JOIN smap m ON f.study_folder = m.study_folder AND f.subject_id = m.subject_id
  WHERE f.study_folder IN (SELECT study_folder FROM mstudies)"""


_KEY = "study_folder, site_id, country, region, project_name"

MEASURE_CTES = f"""{FEED_CTES},
a_open AS (SELECT {_KEY}, sum(open_issue_count) AS open_issues
  FROM ({_joined('f_open_issues', ', f.open_issue_count')}) j GROUP BY ALL),
a_sae AS (SELECT {_KEY}, count(DISTINCT discrepancy_id) AS sae_events
  FROM ({_joined('f_sae', ', f.discrepancy_id')}) j GROUP BY ALL),
a_coding AS (SELECT {_KEY}, count(*) FILTER (WHERE require_coding_flag) AS coding_backlog
  FROM ({_joined('f_coding', ', f.require_coding_flag')}) j GROUP BY ALL),
a_pages AS (SELECT {_KEY}, count(*) AS missing_pages, avg(days_missing) AS avg_missing_days
  FROM ({_joined('f_missing_pages', ', f.days_missing')}) j GROUP BY ALL),
a_labs AS (SELECT {_KEY}, count(*) AS missing_labs
  FROM ({_joined('f_missing_labs', '')}) j GROUP BY ALL),
a_forms AS (SELECT {_KEY}, count(*) AS inactivated_forms
  FROM ({_joined('f_inactivated_forms', '')}) j GROUP BY ALL),
a_visits AS (SELECT {_KEY}, avg(days_outstanding) AS avg_days_outstanding
  FROM ({_joined('f_visit_projection', ', f.days_outstanding')}) j GROUP BY ALL),
merged AS (
  SELECT {_KEY},
    max(open_issues)::DOUBLE AS open_issues, max(sae_events)::DOUBLE AS sae_events,
    max(coding_backlog)::DOUBLE AS coding_backlog, max(missing_pages)::DOUBLE AS missing_pages,
    max(missing_labs)::DOUBLE AS missing_labs, max(inactivated_forms)::DOUBLE AS inactivated_forms,
    max(avg_missing_days)::DOUBLE AS avg_missing_days, max(avg_days_outstanding)::DOUBLE AS avg_days_outstanding
  FROM (
    SELECT {_KEY}, open_issues, NULL AS sae_events, NULL AS coding_backlog, NULL AS missing_pages,
           NULL AS missing_labs, NULL AS inactivated_forms, NULL AS avg_missing_days, NULL AS avg_days_outstanding FROM a_open
    UNION ALL SELECT {_KEY}, NULL, sae_events, NULL, NULL, NULL, NULL, NULL, NULL FROM a_sae
    UNION ALL SELECT {_KEY}, NULL, NULL, coding_backlog, NULL, NULL, NULL, NULL, NULL FROM a_coding
    UNION ALL SELECT {_KEY}, NULL, NULL, NULL, missing_pages, NULL, NULL, avg_missing_days, NULL FROM a_pages
    UNION ALL SELECT {_KEY}, NULL, NULL, NULL, NULL, missing_labs, NULL, NULL, NULL FROM a_labs
    UNION ALL SELECT {_KEY}, NULL, NULL, NULL, NULL, NULL, inactivated_forms, NULL, NULL FROM a_forms
    UNION ALL SELECT {_KEY}, NULL, NULL, NULL, NULL, NULL, NULL, NULL, avg_days_outstanding FROM a_visits
  ) u GROUP BY ALL),
features AS (
  SELECT {_KEY},
    coalesce(open_issues, 0.0) AS open_issues, coalesce(sae_events, 0.0) AS sae_events,
    coalesce(coding_backlog, 0.0) AS coding_backlog, coalesce(missing_pages, 0.0) AS missing_pages,
    coalesce(missing_labs, 0.0) AS missing_labs, coalesce(inactivated_forms, 0.0) AS inactivated_forms,
    coalesce(avg_missing_days, 0.0) AS avg_missing_days, coalesce(avg_days_outstanding, 0.0) AS avg_days_outstanding
  FROM merged),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, country, project_name
                                 ORDER BY study_folder, region NULLS LAST) AS rn
    FROM features) t WHERE rn = 1),
scored AS (
  SELECT *, CASE WHEN sae_events >= 1 OR open_issues >= 5 OR missing_pages >= 3 OR inactivated_forms >= 1
                   OR risk_score_rule >= 5 THEN 1 ELSE 0 END::INTEGER AS risk_label
  FROM (
    SELECT *, 3e-1 * open_issues + 3e0 * sae_events + 5e-1 * missing_pages + 4e-1 * missing_labs
              + 4e-1 * coding_backlog + 6e-1 * inactivated_forms + 1e-1 * avg_missing_days
              + 1e-1 * avg_days_outstanding AS risk_score_rule
    FROM dedup) s),
alerted AS (
  SELECT *, list_filter([
      CASE WHEN sae_events > 0 THEN 'Serious adverse events present' END,
      CASE WHEN open_issues >= 5 THEN 'High unresolved data queries' END,
      CASE WHEN missing_pages >= 3 THEN 'Frequent missing pages' END,
      CASE WHEN missing_labs >= 2 THEN 'Lab data gaps' END,
      CASE WHEN coding_backlog >= 2 THEN 'Backlog in medical coding' END,
      CASE WHEN inactivated_forms >= 1 THEN 'Forms/folders inactivated' END], lambda x: x IS NOT NULL) AS alerts
  FROM scored)"""

FEED_SUBJECT_METRICS_SQL = f"WITH {FEED_CTES} SELECT * FROM f_subject_metrics"
FEED_OPEN_ISSUES_SQL = f"WITH {FEED_CTES} SELECT * FROM f_open_issues"
FEED_SAE_SQL = f"WITH {FEED_CTES} SELECT * FROM f_sae"
FEED_CODING_SQL = f"WITH {FEED_CTES} SELECT * FROM f_coding"
FEED_MISSING_PAGES_SQL = f"WITH {FEED_CTES} SELECT * FROM f_missing_pages"
FEED_MISSING_LABS_SQL = f"WITH {FEED_CTES} SELECT * FROM f_missing_labs"
FEED_INACTIVATED_FORMS_SQL = f"WITH {FEED_CTES} SELECT * FROM f_inactivated_forms"
FEED_VISIT_PROJECTION_SQL = f"WITH {FEED_CTES} SELECT * FROM f_visit_projection"
SUBJECT_MAP_SQL = f"WITH {FEED_CTES} SELECT * FROM smap"

SUBJECT_SITE_JOIN_SQL = f"""WITH {FEED_CTES},
rows AS (
  SELECT 'open_issues' AS feed, study_folder, subject_id FROM f_open_issues
  UNION ALL SELECT 'sae_discrepancies', study_folder, subject_id FROM f_sae
  UNION ALL SELECT 'coding_report', study_folder, subject_id FROM f_coding
  UNION ALL SELECT 'missing_pages', study_folder, subject_id FROM f_missing_pages
  UNION ALL SELECT 'missing_labs', study_folder, subject_id FROM f_missing_labs
  UNION ALL SELECT 'inactivated_forms', study_folder, subject_id FROM f_inactivated_forms
  UNION ALL SELECT 'visit_projection', study_folder, subject_id FROM f_visit_projection)
SELECT r.feed, r.study_folder, r.subject_id, m.site_id, m.country, m.region, m.project_name
FROM rows r LEFT JOIN smap m ON r.study_folder = m.study_folder AND r.subject_id = m.subject_id"""

SITE_OPEN_ISSUES_SQL = f"WITH {MEASURE_CTES} SELECT * FROM a_open"
SITE_SAE_EVENTS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM a_sae"
SITE_CODING_BACKLOG_SQL = f"WITH {MEASURE_CTES} SELECT * FROM a_coding"
SITE_MISSING_PAGES_SQL = f"WITH {MEASURE_CTES} SELECT * FROM a_pages"
SITE_MISSING_LABS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM a_labs"
SITE_INACTIVATED_FORMS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM a_forms"
SITE_VISIT_DELAY_SQL = f"WITH {MEASURE_CTES} SELECT * FROM a_visits"
FEATURE_OUTER_MERGE_SQL = f"WITH {MEASURE_CTES} SELECT * FROM merged"
SITE_FEATURES_SQL = f"WITH {MEASURE_CTES} SELECT * FROM features"
SITE_DEDUP_SQL = f"WITH {MEASURE_CTES} SELECT * FROM dedup"
RULE_RISK_LABELS_SQL = f"WITH {MEASURE_CTES} SELECT * FROM scored"
SITE_ALERTS_SQL = f"WITH {MEASURE_CTES} SELECT {_KEY}, alerts FROM alerted"
ALERT_SUMMARY_SQL = f"""WITH {MEASURE_CTES}
SELECT {_KEY}, len(alerts)::INTEGER AS alert_count, (CASE WHEN len(alerts) > 0 THEN 1 ELSE 0 END)::INTEGER AS alert_flag
FROM alerted"""
SITE_NARRATIVE_SQL = f"""WITH {MEASURE_CTES}
SELECT {_KEY}, sae_events > 0 AS urgent,
  'At site ' || CASE WHEN site_id IS NULL OR site_id = '' THEN 'N/A' ELSE site_id END
  || ', country ' || CASE WHEN country IS NULL OR country = '' THEN 'unknown' ELSE country END
  || ', the model puts the chance of high risk at n/a. Still to resolve are '
  || trunc(open_issues)::BIGINT || ' review issues and ' || trunc(sae_events)::BIGINT || ' serious-event discrepancies, with '
  || trunc(missing_pages)::BIGINT || ' CRF pages and ' || trunc(missing_labs)::BIGINT || ' lab entries outstanding and '
  || trunc(coding_backlog)::BIGINT || ' terms left to code. '
  || CASE WHEN sae_events > 0
          THEN 'Act now: correct the site''s data, match its SAE records and call the site before 48 hours have passed.'
          ELSE 'No special step is due; the next planned monitoring visit can cover these points.' END AS ai_insight
FROM scored"""
TOP_RISK_SITES_BY_RULES_SQL = f"""WITH {MEASURE_CTES}
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY risk_score_rule DESC, site_id NULLS LAST, country NULLS LAST,
                                      region NULLS LAST, project_name NULLS LAST))::INTEGER AS rank,
         {_KEY}, risk_score_rule, risk_label, alerts
  FROM alerted) t WHERE rank <= 20"""

STUDY_FEED_COVERAGE_SQL = f"""WITH {FEED_CTES},
studies_seen AS (
  SELECT study_folder FROM subject_metrics UNION SELECT study_folder FROM open_issues
  UNION SELECT study_folder FROM sae_discrepancies UNION SELECT study_folder FROM coding_report
  UNION SELECT study_folder FROM missing_pages UNION SELECT study_folder FROM missing_labs
  UNION SELECT study_folder FROM inactivated_forms UNION SELECT study_folder FROM visit_projection),
c AS (
  SELECT s.study_folder,
    (SELECT count(*) FROM f_subject_metrics f WHERE f.study_folder = s.study_folder) AS subject_metrics_rows,
    (SELECT count(*) FROM f_open_issues f WHERE f.study_folder = s.study_folder) AS open_issues_rows,
    (SELECT count(*) FROM f_sae f WHERE f.study_folder = s.study_folder) AS sae_rows,
    (SELECT count(*) FROM f_coding f WHERE f.study_folder = s.study_folder) AS coding_rows,
    (SELECT count(*) FROM f_missing_pages f WHERE f.study_folder = s.study_folder) AS missing_pages_rows,
    (SELECT count(*) FROM f_missing_labs f WHERE f.study_folder = s.study_folder) AS missing_labs_rows,
    (SELECT count(*) FROM f_inactivated_forms f WHERE f.study_folder = s.study_folder) AS inactivated_forms_rows,
    (SELECT count(*) FROM f_visit_projection f WHERE f.study_folder = s.study_folder) AS visit_projection_rows
  FROM studies_seen s)
SELECT *, ((open_issues_rows > 0)::INTEGER + (sae_rows > 0)::INTEGER + (coding_rows > 0)::INTEGER
         + (missing_pages_rows > 0)::INTEGER + (missing_labs_rows > 0)::INTEGER
         + (inactivated_forms_rows > 0)::INTEGER + (visit_projection_rows > 0)::INTEGER)::INTEGER AS feeds_present
FROM c"""

_BAD = f"trim({{c}}) <> '' AND NOT regexp_matches(trim({{c}}), {_NUM})"

FEED_QUARANTINE_SQL = f"""WITH r AS (
  SELECT 'subject_metrics' AS feed, study_folder,
    CASE WHEN ({_subject('subject_id')}) IS NULL THEN 'missing_subject'
         WHEN coalesce({_site('site_id')}, {_site('site_number')}) IS NULL THEN 'missing_site' END AS reason
  FROM subject_metrics
  UNION ALL SELECT 'open_issues', study_folder,
    CASE WHEN ({_subject('subject')}) IS NULL THEN 'missing_subject'
         WHEN {_BAD.format(c='total_open_issue_count_per_subject')} THEN 'bad_number' END FROM open_issues
  UNION ALL SELECT 'sae_discrepancies', study_folder,
    CASE WHEN ({_subject('patient_id')}) IS NULL THEN 'missing_subject' END FROM sae_discrepancies
  UNION ALL SELECT 'coding_report', study_folder,
    CASE WHEN ({_subject('subject')}) IS NULL THEN 'missing_subject' END FROM coding_report
  UNION ALL SELECT 'missing_pages', study_folder,
    CASE WHEN ({_subject('subject_name')}) IS NULL THEN 'missing_subject'
         WHEN {_BAD.format(c='of_days_missing')} THEN 'bad_number' END FROM missing_pages
  UNION ALL SELECT 'missing_labs', study_folder,
    CASE WHEN ({_subject('subject')}) IS NULL THEN 'missing_subject' END FROM missing_labs
  UNION ALL SELECT 'inactivated_forms', study_folder,
    CASE WHEN ({_subject('subject')}) IS NULL THEN 'missing_subject' END FROM inactivated_forms
  UNION ALL SELECT 'visit_projection', study_folder,
    CASE WHEN ({_subject('subject')}) IS NULL THEN 'missing_subject'
         WHEN {_BAD.format(c='days_outstanding')} THEN 'bad_number' END FROM visit_projection)
SELECT feed, study_folder, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL"""

UNMAPPED_SUBJECT_TOTALS_SQL = f"""WITH {FEED_CTES},
rows AS (
  SELECT 'open_issues' AS feed, study_folder, subject_id FROM f_open_issues
  UNION ALL SELECT 'sae_discrepancies', study_folder, subject_id FROM f_sae
  UNION ALL SELECT 'coding_report', study_folder, subject_id FROM f_coding
  UNION ALL SELECT 'missing_pages', study_folder, subject_id FROM f_missing_pages
  UNION ALL SELECT 'missing_labs', study_folder, subject_id FROM f_missing_labs
  UNION ALL SELECT 'inactivated_forms', study_folder, subject_id FROM f_inactivated_forms
  UNION ALL SELECT 'visit_projection', study_folder, subject_id FROM f_visit_projection)
SELECT study_folder, feed, count(*) AS unmapped_rows, count(DISTINCT subject_id) AS unmapped_subjects
FROM rows r
WHERE study_folder IN (SELECT study_folder FROM mstudies)
  AND NOT EXISTS (SELECT 1 FROM smap m WHERE m.study_folder = r.study_folder AND m.subject_id = r.subject_id)
GROUP BY ALL"""

SUBJECT_SITE_CONFLICTS_SQL = f"""WITH {FEED_CTES}
SELECT study_folder, subject_id, count(*) AS map_rows, list_sort(list_distinct(list(site_id))) AS site_ids
FROM smap GROUP BY ALL HAVING count(*) >= 2"""

STUDY_RISK_SUMMARY_SQL = f"""WITH {MEASURE_CTES}
SELECT study_folder, count(*) AS sites,
  count(*) FILTER (WHERE sae_events >= 1 OR open_issues >= 5 OR missing_pages >= 3 OR inactivated_forms >= 1
                   OR score >= 5) AS high_risk_sites,
  avg(score) AS mean_score, max(score) AS max_score
FROM (
  SELECT *, 3e-1 * open_issues + 3e0 * sae_events + 5e-1 * missing_pages + 4e-1 * missing_labs
            + 4e-1 * coding_backlog + 6e-1 * inactivated_forms + 1e-1 * avg_missing_days
            + 1e-1 * avg_days_outstanding AS score
  FROM features WHERE site_id IS NOT NULL) s
GROUP BY study_folder"""

COUNTRY_RISK_ROLLUP_SQL = f"""WITH {MEASURE_CTES}
SELECT country, count(*) AS sites, count(*) FILTER (WHERE risk_label = 1) AS high_risk_sites,
  sum(sae_events) AS sae_events, avg(risk_score_rule) AS mean_score
FROM scored WHERE site_id IS NOT NULL GROUP BY country"""

SAE_REVIEW_BACKLOG_SQL = f"""WITH {FEED_CTES},
rows AS (
  SELECT study_folder, subject_id,
         CASE WHEN trim(discrepancy_id) <> '' THEN trim(discrepancy_id) END AS discrepancy_id,
         coalesce(lower(trim(CASE WHEN trim(review_status) <> '' THEN review_status END)) = 'pending for review', false) AS pending,
         coalesce(lower(trim(CASE WHEN trim(action_status) <> '' THEN action_status END)) = 'open', false) AS open_action
  FROM (SELECT study_folder, {_subject('patient_id')} AS subject_id, discrepancy_id, review_status, action_status
        FROM sae_discrepancies) t
  WHERE subject_id IS NOT NULL)
SELECT r.study_folder, m.site_id, m.country, m.region, m.project_name, count(*) AS sae_rows,
  count(*) FILTER (WHERE pending) AS pending_review_rows, count(*) FILTER (WHERE open_action) AS open_action_rows,
  count(DISTINCT CASE WHEN pending THEN r.discrepancy_id END) AS pending_discrepancies
FROM rows r LEFT JOIN smap m ON r.study_folder = m.study_folder AND r.subject_id = m.subject_id
WHERE r.study_folder IN (SELECT study_folder FROM mstudies)
GROUP BY ALL"""

_STATUSES = (("screening", "screening"), ("enrolled", "enrolled"), ("on_treatment", "on treatment"),
             ("follow_up", "follow-up"), ("completed", "completed"), ("discontinued", "discontinued"),
             ("screen_failure", "screen failure"))

SITE_ENROLMENT_STATUS_SQL = f"""WITH {FEED_CTES}
SELECT study_folder, site_id, country, region, project_name, count(DISTINCT subject_id) AS subjects,
  {", ".join(f"count(DISTINCT CASE WHEN lower(trim(subject_status)) = '{v}' THEN subject_id END) AS {n}" for n, v in _STATUSES)},
  count(DISTINCT CASE WHEN coalesce(lower(trim(subject_status)) NOT IN ({", ".join(f"'{v}'" for _, v in _STATUSES)}), true)
                      THEN subject_id END) AS other
FROM f_subject_metrics GROUP BY ALL"""

VISIT_OVERDUE_BY_SITE_SQL = f"""WITH {FEED_CTES}
SELECT f.study_folder, m.site_id, m.country, m.region, m.project_name, count(*) AS projected_visits,
  count(*) FILTER (WHERE f.days_outstanding > 0) AS overdue_visits,
  count(*) FILTER (WHERE f.days_outstanding > 30) AS overdue_over_30_days,
  max(f.days_outstanding) AS max_days_outstanding
FROM f_visit_projection f LEFT JOIN smap m ON f.study_folder = m.study_folder AND f.subject_id = m.subject_id
WHERE f.study_folder IN (SELECT study_folder FROM mstudies)
GROUP BY ALL"""

CODING_STATUS_BY_SITE_SQL = f"""WITH {FEED_CTES},
c AS (
  SELECT study_folder, subject_id, lower(trim(CASE WHEN trim(coding_status) <> '' THEN coding_status END)) AS s
  FROM (SELECT study_folder, {_subject('subject')} AS subject_id, coding_status FROM coding_report) t
  WHERE subject_id IS NOT NULL)
SELECT c.study_folder, m.site_id, m.country, m.region, m.project_name, count(*) AS coding_rows,
  count(*) FILTER (WHERE s = 'coded term') AS coded, count(*) FILTER (WHERE s = 'uncoded term') AS uncoded,
  count(*) FILTER (WHERE s = 'pending') AS pending,
  count(*) FILTER (WHERE s IS NULL OR s NOT IN ('coded term', 'uncoded term', 'pending')) AS other
FROM c LEFT JOIN smap m ON c.study_folder = m.study_folder AND c.subject_id = m.subject_id
WHERE c.study_folder IN (SELECT study_folder FROM mstudies)
GROUP BY ALL"""

MISSING_PAGE_FORMS_SQL = f"""WITH {FEED_CTES},
p AS (
  SELECT study_folder, CASE WHEN trim(form_name) <> '' THEN form_name END AS form_name,
         {_number('of_days_missing')} AS days_missing
  FROM (SELECT *, {_subject('subject_name')} AS subject_id FROM missing_pages) t
  WHERE subject_id IS NOT NULL AND study_folder IN (SELECT study_folder FROM mstudies)),
f AS (SELECT study_folder, form_name, count(*) AS missing_pages, avg(days_missing) AS avg_days_missing FROM p GROUP BY ALL)
SELECT study_folder, rank, form_name, missing_pages, avg_days_missing FROM (
  SELECT *, (row_number() OVER (PARTITION BY study_folder ORDER BY missing_pages DESC, form_name NULLS LAST))::INTEGER AS rank
  FROM f) t WHERE rank <= 5"""
