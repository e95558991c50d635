"""Reference SQL (DuckDB dialect) stating what the monitoring queries return.

Written over the raw `monitoring_records` view with the default reporting
date 2024-06-30 and the default thresholds; used as test oracles.
"""

_AS_OF = "DATE '2024-06-30'"
_TEXT = ("subject_id", "site_id", "visit_name", "adverse_event", "serious_adverse_event", "record_status", "metric_name")


def _missing(c: str) -> str:
    if c in _TEXT:
        return f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS m_{c}"
    return f"count(*) FILTER (WHERE {c} IS NULL) AS m_{c}"


_COLUMNS = (
    "subject_id",
    "site_id",
    "visit_date",
    "visit_name",
    "adverse_event",
    "serious_adverse_event",
    "record_status",
    "metric_name",
    "metric_value",
)
_MISSING_SUM = " + ".join(f"m_{c}" for c in _COLUMNS)

PROFILE_CTES = f"""
prof AS (
  SELECT dataset, count(*) AS rows, {", ".join(_missing(c) for c in _COLUMNS)},
    count(*) FILTER (WHERE subject_id IS NULL OR site_id IS NULL OR visit_date IS NULL
                     OR visit_date > {_AS_OF}) AS deviating_rows,
    max(visit_date) FILTER (WHERE visit_date <= {_AS_OF}) AS last_visit_date
  FROM monitoring_records GROUP BY dataset),
miss AS (
  SELECT dataset, rows * 9 AS cells, {_MISSING_SUM} AS missing_cells,
         ({_MISSING_SUM}) / (rows * 9) AS missing_rate,
         ({_MISSING_SUM}) / (rows * 9) > 0.15 AS breach
  FROM prof),
distinct_rows AS (
  SELECT dataset, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM monitoring_records) d GROUP BY dataset),
dup AS (
  SELECT p.dataset, p.rows, d.distinct_rows, 1.0 - d.distinct_rows / p.rows AS duplicate_rate,
         1.0 - d.distinct_rows / p.rows > 0.05 AS breach
  FROM prof p JOIN distinct_rows d USING (dataset)),
mstats AS (
  SELECT dataset, metric_name, avg(metric_value) AS mean, stddev_samp(metric_value) AS sd
  FROM monitoring_records WHERE metric_value IS NOT NULL GROUP BY ALL),
outl AS (
  SELECT r.dataset, count(r.metric_value) AS n_values,
    count(*) FILTER (WHERE r.metric_value IS NOT NULL AND s.sd > 0 AND abs(r.metric_value - s.mean) / s.sd > 3.0) AS outliers
  FROM monitoring_records r LEFT JOIN mstats s ON r.dataset = s.dataset AND r.metric_name = s.metric_name
  GROUP BY r.dataset),
outliers AS (
  SELECT dataset, n_values, outliers, CASE WHEN n_values > 0 THEN outliers / n_values ELSE 0.0 END AS outlier_rate
  FROM outl),
dev AS (SELECT dataset, rows, deviating_rows, deviating_rows / rows AS deviation_rate FROM prof),
quality AS (
  SELECT dataset, missing_rate, duplicate_rate, outlier_rate, deviation_rate,
         (1.0 - missing_rate) * (1.0 - duplicate_rate) * (1.0 - outlier_rate) * (1.0 - deviation_rate) AS quality_score
  FROM (
    SELECT m.dataset, coalesce(m.missing_rate, 0.0) AS missing_rate, coalesce(d.duplicate_rate, 0.0) AS duplicate_rate,
           coalesce(o.outlier_rate, 0.0) AS outlier_rate, coalesce(v.deviation_rate, 0.0) AS deviation_rate
    FROM miss m LEFT JOIN dup d USING (dataset) LEFT JOIN outliers o USING (dataset) LEFT JOIN dev v USING (dataset)) t),
fresh AS (
  SELECT dataset, last_visit_date, date_diff('day', last_visit_date, {_AS_OF})::INTEGER AS age_days,
         coalesce(date_diff('day', last_visit_date, {_AS_OF}) > 14, true) AS stale
  FROM prof),
counts AS (SELECT dataset, count(*) AS rows FROM monitoring_records GROUP BY dataset),
cstats AS (SELECT avg(rows) AS mean, stddev_samp(rows) AS sd, count(*) AS n FROM counts),
anomalies AS (
  SELECT dataset, rows, z, coalesce(abs(z) > 2.5, false) AS anomaly FROM (
    SELECT c.dataset, c.rows, CASE WHEN s.n >= 2 AND s.sd > 0 THEN (c.rows - s.mean) / s.sd END AS z
    FROM counts c, cstats s) t),
composite AS (
  SELECT *, least(greatest(0.5 * quality_term + 0.25 * operations_term + 0.25 * anomaly_term, 0.0), 1.0) AS risk
  FROM (
    SELECT q.dataset, 1.0 - q.quality_score AS quality_term,
      CASE WHEN f.age_days IS NULL THEN 1.0 ELSE least(greatest(f.age_days / 14.0, 0.0), 1.0) END AS operations_term,
      CASE WHEN a.z IS NULL THEN 0.0 ELSE least(greatest(abs(a.z) / 2.5, 0.0), 1.0) END AS anomaly_term
    FROM quality q LEFT JOIN fresh f USING (dataset) LEFT JOIN anomalies a USING (dataset)) t)"""

COLUMN_MISSINGNESS_SQL = f"""WITH {PROFILE_CTES}
SELECT dataset, column_name, rows, missing, missing / rows AS missing_rate FROM (
  {" UNION ALL ".join(f"SELECT dataset, '{c}' AS column_name, rows, m_{c} AS missing FROM prof" for c in _COLUMNS)}) u"""
MISSINGNESS_SQL = f"WITH {PROFILE_CTES} SELECT * FROM miss"
DUPLICATE_RATE_SQL = f"WITH {PROFILE_CTES} SELECT * FROM dup"
VALUE_OUTLIERS_SQL = f"WITH {PROFILE_CTES} SELECT * FROM outliers"
PROTOCOL_DEVIATIONS_SQL = f"WITH {PROFILE_CTES} SELECT * FROM dev"
QUALITY_SCORE_SQL = f"WITH {PROFILE_CTES} SELECT *, quality_score < 0.7 AS quality_breach FROM quality"
FRESHNESS_SQL = f"WITH {PROFILE_CTES} SELECT * FROM fresh"
FILE_ROW_COUNTS_SQL = """SELECT dataset, count(*) AS rows, count(DISTINCT subject_id) AS subjects
FROM monitoring_records GROUP BY dataset"""
SITE_KPIS_SQL = f"""SELECT site_id, count(*) AS records, count(DISTINCT subject_id) AS subjects,
  CASE WHEN count(DISTINCT subject_id) > 0 THEN count(*) / count(DISTINCT subject_id) END AS records_per_subject,
  max(visit_date) FILTER (WHERE visit_date <= {_AS_OF}) AS last_visit_date
FROM monitoring_records WHERE site_id IS NOT NULL GROUP BY site_id"""
ROW_COUNT_ANOMALIES_SQL = f"WITH {PROFILE_CTES} SELECT * FROM anomalies"
SUDDEN_SHIFTS_SQL = f"""WITH daily AS (
  SELECT dataset, visit_date AS day, count(*) AS records FROM monitoring_records
  WHERE visit_date IS NOT NULL AND visit_date <= {_AS_OF} GROUP BY ALL),
span AS (SELECT dataset, min(day) AS first_day, max(day) AS last_day FROM daily GROUP BY dataset),
days AS (SELECT dataset, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM span),
full_days AS (
  SELECT d.dataset, d.day, coalesce(c.records, 0) AS records
  FROM days d LEFT JOIN daily c ON d.dataset = c.dataset AND d.day = c.day),
changes AS (
  SELECT *, records - lag(records) OVER (PARTITION BY dataset ORDER BY day) AS change FROM full_days),
scored AS (
  SELECT *, CASE WHEN sd > 0 THEN (change - mean) / sd END AS z FROM (
    SELECT *, avg(change) OVER (PARTITION BY dataset) AS mean, stddev_samp(change) OVER (PARTITION BY dataset) AS sd
    FROM changes) t)
SELECT dataset, day, records, change, z FROM scored WHERE abs(z) > 2.5"""
COMPOSITE_RISK_SQL = f"WITH {PROFILE_CTES} SELECT * FROM composite"
RISK_PRIORITY_SQL = f"""WITH {PROFILE_CTES}
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY risk DESC, dataset))::INTEGER AS priority, dataset, risk FROM composite) t
WHERE priority <= 10"""
LATE_RECORD_REPORT_SQL = """SELECT dataset, count(*) AS dated_rows,
  count(*) FILTER (WHERE date_diff('day', visit_date, received_at::DATE) > 14) AS late_rows,
  count(*) FILTER (WHERE date_diff('day', visit_date, received_at::DATE) > 14) / count(*) AS late_share,
  max(date_diff('day', visit_date, received_at::DATE))::INTEGER AS max_lag_days
FROM monitoring_records WHERE visit_date IS NOT NULL GROUP BY dataset"""
ALERTS_AND_TASKS_KEYS_SQL = f"""WITH {PROFILE_CTES}
SELECT q.dataset, 'risk' AS alert_type, c.risk AS value, c.risk >= 0.6 AND q.quality_score < 0.7 AS escalate
FROM quality q JOIN composite c USING (dataset) WHERE c.risk >= 0.6
UNION ALL
SELECT q.dataset, 'quality', q.quality_score, c.risk >= 0.6 AND q.quality_score < 0.7
FROM quality q JOIN composite c USING (dataset) WHERE q.quality_score < 0.7"""

RECORDS_FRESHNESS_STREAM_SQL = f"""SELECT dataset, count(*) AS records, max(received_at) AS last_received_at,
  max(visit_date) FILTER (WHERE visit_date <= {_AS_OF}) AS last_visit_date,
  date_diff('day', max(visit_date) FILTER (WHERE visit_date <= {_AS_OF}), {_AS_OF})::INTEGER AS age_days,
  coalesce(date_diff('day', max(visit_date) FILTER (WHERE visit_date <= {_AS_OF}), {_AS_OF}) > 14, true) AS stale
FROM monitoring_records GROUP BY dataset"""
DATASET_DAILY_COUNTS_STREAM_SQL = """SELECT dataset, visit_date, count(*) AS records
FROM monitoring_records WHERE visit_date IS NOT NULL GROUP BY ALL"""
CURATED_ZONE_EXPORT_SQL = """SELECT dataset, subject_id, site_id, visit_date, visit_name, adverse_event,
  serious_adverse_event, record_status, metric_name, metric_value, received_at FROM monitoring_records"""
SITE_VALUE_ANOMALIES_SQL = """WITH v AS (
  SELECT site_id, metric_name, metric_value FROM monitoring_records
  WHERE site_id IS NOT NULL AND metric_value IS NOT NULL AND isfinite(metric_value)),
m AS (SELECT metric_name, avg(metric_value) AS mean, CASE WHEN count(*) > 1 AND min(metric_value) < max(metric_value)
  THEN stddev_samp(metric_value) END AS sd FROM v GROUP BY metric_name),
s AS (SELECT site_id, metric_name, count(*) AS n_values, avg(metric_value) AS mean_value FROM v GROUP BY ALL),
z AS (SELECT s.*, (mean_value - m.mean) * sqrt(n_values) / m.sd AS z FROM s JOIN m ON s.metric_name IS NOT DISTINCT FROM m.metric_name)
SELECT *, coalesce(abs(z) > 2.5, false) AS anomaly FROM z"""
