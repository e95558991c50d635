"""Every monitoring query with a fixed result equals its reference SQL on DuckDB."""

import pytest

from siterisk.plans import monitoring as q
from siterisk.plans import monitoring_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (q.column_missingness, sql.COLUMN_MISSINGNESS_SQL),
    (q.missingness, sql.MISSINGNESS_SQL),
    (q.duplicate_rate, sql.DUPLICATE_RATE_SQL),
    (q.value_outliers, sql.VALUE_OUTLIERS_SQL),
    (q.site_value_anomalies, sql.SITE_VALUE_ANOMALIES_SQL),
    (q.protocol_deviations, sql.PROTOCOL_DEVIATIONS_SQL),
    (q.quality_score, sql.QUALITY_SCORE_SQL),
    (q.freshness, sql.FRESHNESS_SQL),
    (q.file_row_counts, sql.FILE_ROW_COUNTS_SQL),
    (q.site_kpis, sql.SITE_KPIS_SQL),
    (q.row_count_anomalies, sql.ROW_COUNT_ANOMALIES_SQL),
    (q.sudden_shifts, sql.SUDDEN_SHIFTS_SQL),
    (q.composite_risk, sql.COMPOSITE_RISK_SQL),
    (q.risk_priority, sql.RISK_PRIORITY_SQL),
    (q.late_record_report, sql.LATE_RECORD_REPORT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, tables, query, reference):
    base = request.getfixturevalue(tables)
    assert_same_rows(query(spark, base), base, reference)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_alerts_and_tasks_keys(spark, request, tables):
    base = request.getfixturevalue(tables)
    df = q.alerts_and_tasks(spark, base).drop("task")
    assert_same_rows(df, base, sql.ALERTS_AND_TASKS_KEYS_SQL)
