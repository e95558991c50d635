"""Every site-risk query equals its reference SQL on DuckDB, on clean and odd tables."""

import pytest

from siterisk.plans import site_risk as q
from siterisk.plans import site_risk_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (q.feed_subject_metrics, sql.FEED_SUBJECT_METRICS_SQL),
    (q.feed_open_issues, sql.FEED_OPEN_ISSUES_SQL),
    (q.feed_sae, sql.FEED_SAE_SQL),
    (q.feed_coding, sql.FEED_CODING_SQL),
    (q.feed_missing_pages, sql.FEED_MISSING_PAGES_SQL),
    (q.feed_missing_labs, sql.FEED_MISSING_LABS_SQL),
    (q.feed_inactivated_forms, sql.FEED_INACTIVATED_FORMS_SQL),
    (q.feed_visit_projection, sql.FEED_VISIT_PROJECTION_SQL),
    (q.subject_map, sql.SUBJECT_MAP_SQL),
    (q.subject_site_join, sql.SUBJECT_SITE_JOIN_SQL),
    (q.site_open_issues, sql.SITE_OPEN_ISSUES_SQL),
    (q.site_sae_events, sql.SITE_SAE_EVENTS_SQL),
    (q.site_coding_backlog, sql.SITE_CODING_BACKLOG_SQL),
    (q.site_missing_pages, sql.SITE_MISSING_PAGES_SQL),
    (q.site_missing_labs, sql.SITE_MISSING_LABS_SQL),
    (q.site_inactivated_forms, sql.SITE_INACTIVATED_FORMS_SQL),
    (q.site_visit_delay, sql.SITE_VISIT_DELAY_SQL),
    (q.feature_outer_merge, sql.FEATURE_OUTER_MERGE_SQL),
    (q.site_features, sql.SITE_FEATURES_SQL),
    (q.site_dedup, sql.SITE_DEDUP_SQL),
    (q.rule_risk_labels, sql.RULE_RISK_LABELS_SQL),
    (q.site_alerts, sql.SITE_ALERTS_SQL),
    (q.alert_summary, sql.ALERT_SUMMARY_SQL),
    (q.site_narrative, sql.SITE_NARRATIVE_SQL),
    (q.top_risk_sites_by_rules, sql.TOP_RISK_SITES_BY_RULES_SQL),
    (q.study_feed_coverage, sql.STUDY_FEED_COVERAGE_SQL),
    (q.feed_quarantine, sql.FEED_QUARANTINE_SQL),
    (q.unmapped_subject_totals, sql.UNMAPPED_SUBJECT_TOTALS_SQL),
    (q.subject_site_conflicts, sql.SUBJECT_SITE_CONFLICTS_SQL),
    (q.study_risk_summary, sql.STUDY_RISK_SUMMARY_SQL),
    (q.country_risk_rollup, sql.COUNTRY_RISK_ROLLUP_SQL),
    (q.sae_review_backlog, sql.SAE_REVIEW_BACKLOG_SQL),
    (q.site_enrolment_status, sql.SITE_ENROLMENT_STATUS_SQL),
    (q.visit_overdue_by_site, sql.VISIT_OVERDUE_BY_SITE_SQL),
    (q.coding_status_by_site, sql.CODING_STATUS_BY_SITE_SQL),
    (q.missing_page_forms, sql.MISSING_PAGE_FORMS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, tables, query, reference):
    base = request.getfixturevalue(tables)
    assert_same_rows(query(spark, base), base, reference)
