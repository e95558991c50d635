"""A hand-made study whose site features, scores, labels and alerts are worked out by hand."""


import pytest

from siterisk.operators.rules import ALERT_RULES
from siterisk.plans import site_risk as q
from tests.tables import write_tables

S = "Study 1"
P = "P1"


def golden_rows():
    # Subjects, sites and values are made up for the test.
    sm = [
        (S, "U1", "S1", None, P, "EMEA", "DEU", None, None, None),
        (S, "U2", "S1", None, P, "EMEA", "DEU", None, None, None),
        (S, "U3", "S2", None, P, "EMEA", "FRA", None, None, None),
        (S, "U4", "S3", None, P, "AMER", "USA", None, None, None),
        (S, "U5", "S4", None, P, "AMER", "USA", None, None, None),
        (S, "U6", None, None, P, "AMER", "USA", None, None, None),
        (S, "U7", "S5", None, P, "ASIA", None, None, None, None),
    ]
    return {
        "subject_metrics": sm,
        "open_issues": [(S, "U1", "3", None), (S, "U2", "2", None), (S, "U3", "pending", None), (S, "U7", "1", None), (S, "U9", "4", None), (S, None, "7", None)],
        "sae_discrepancies": [(S, "U1", None, None, "X1"), (S, "U1", None, None, "X1"), (S, "U2", None, None, "X2"), (S, "U3", None, None, None)],
        "coding_report": [(S, "U1", "Yes"), (S, "U3", "YES"), (S, "U3", "yes - urgent"), (S, "U4", "No"), (S, "U4", None)],
        "missing_pages": [(S, "U1", None, "10"), (S, "U1", None, "20"), (S, "U2", None, "tbd"), (S, "U4", None, "30")],
        "missing_labs": [(S, "U3", None, None), (S, "U3", None, None), (S, "U7", None, None)],
        "inactivated_forms": [(S, "U2", None, None)],
        "visit_projection": [(S, "U1", None, "4"), (S, "U2", None, "8"), (S, "U4", None, "25")],
    }


EXPECTED = {
    "S1": ((5, 2, 1, 3, 0, 1, 15, 6), 12.1, 1, (1, 2, 3, 6)),
    "S2": ((0, 0, 2, 0, 2, 0, 0, 0), 1.6, 0, (4, 5)),
    "S3": ((0, 0, 0, 1, 0, 0, 30, 25), 6.0, 1, ()),
    "S5": ((1, 0, 0, 0, 1, 0, 0, 0), 0.7, 0, ()),
    None: ((4, 0, 0, 0, 0, 0, 0, 0), 1.2, 0, ()),
}
FEATURES = ("open_issues", "sae_events", "coding_backlog", "missing_pages", "missing_labs", "inactivated_forms", "avg_missing_days", "avg_days_outstanding")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_rows())


def test_features_scores_labels_and_alerts(spark, golden):
    labelled = {r["site_id"]: r for r in q.rule_risk_labels(spark, golden).collect()}
    assert set(labelled) == set(EXPECTED), "S4 has no feed rows and must not appear"
    alerts = {r["site_id"]: r["alerts"] for r in q.site_alerts(spark, golden).collect()}
    for site, (features, score, label, rules) in EXPECTED.items():
        row = labelled[site]
        assert tuple(row[f] for f in FEATURES) == pytest.approx(features)
        assert row["risk_score_rule"] == pytest.approx(score)
        assert row["risk_label"] == label
        assert alerts[site] == [ALERT_RULES[i - 1][0] for i in rules]


def test_null_country_stays_one_row(spark, golden):
    rows = [r for r in q.site_features(spark, golden).collect() if r["site_id"] == "S5"]
    assert len(rows) == 1 and rows[0]["country"] is None


def test_outer_merge_leaves_absent_measures_null(spark, golden):
    s5 = [r for r in q.feature_outer_merge(spark, golden).collect() if r["site_id"] == "S5"][0]
    assert s5["open_issues"] == 1 and s5["missing_labs"] == 1
    assert s5["sae_events"] is None and s5["avg_days_outstanding"] is None


def test_counts_equal_feed_totals(spark, golden):
    feats = q.site_features(spark, golden).collect()
    assert sum(r["missing_labs"] for r in feats) == q.feed_missing_labs(spark, golden).count()
    assert sum(r["missing_pages"] for r in feats) == q.feed_missing_pages(spark, golden).count()


def test_repeated_subject_map_row_does_not_multiply(spark, tmp_path):
    rows = golden_rows()
    rows["subject_metrics"] = rows["subject_metrics"] + [rows["subject_metrics"][0]]
    base = write_tables(spark, str(tmp_path / "dup"), rows)
    s1 = [r for r in q.site_features(spark, base).collect() if r["site_id"] == "S1"][0]
    assert s1["open_issues"] == 5 and s1["missing_pages"] == 3


def test_studies_never_match_across(spark, tmp_path):
    rows = golden_rows()
    rows["open_issues"] = rows["open_issues"] + [("Study 2", "U1", "50", None)]
    base = write_tables(spark, str(tmp_path / "two"), rows)
    feats = q.site_features(spark, base).collect()
    assert {r["study_folder"] for r in feats} == {S}, "Study 2 has no subject list, so it scores nothing"
    s1 = [r for r in feats if r["site_id"] == "S1"][0]
    assert s1["open_issues"] == 5


def test_dedup_keeps_earliest_study(spark, tmp_path):
    rows = golden_rows()
    later = [("Study 2",) + r[1:] for r in rows["subject_metrics"]]
    rows["subject_metrics"] = rows["subject_metrics"] + later
    rows["open_issues"] = rows["open_issues"] + [("Study 2", "U1", "40", None)]
    base = write_tables(spark, str(tmp_path / "dedup"), rows)
    s1 = [r for r in q.site_dedup(spark, base).collect() if r["site_id"] == "S1"]
    assert len(s1) == 1 and s1[0]["study_folder"] == S and s1[0]["open_issues"] == 5


def test_top_sites_by_rules_ranks_and_breaks_ties(spark, golden):
    top = q.top_risk_sites_by_rules(spark, golden).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert [r["site_id"] for r in top][:2] == ["S1", "S3"]


def test_quarantine_keeps_rejected_rows(spark, golden):
    from siterisk.session import output_root

    counts = {(r["feed"], r["reason"]): r["rows"] for r in q.feed_quarantine(spark, golden).collect()}
    assert counts == {("subject_metrics", "missing_site"): 1, ("open_issues", "missing_subject"): 1, ("open_issues", "bad_number"): 1, ("missing_pages", "bad_number"): 1}
    kept = spark.read.parquet(q.quarantine_folder(spark, golden)).where("study_folder = 'Study 1'")
    assert kept.count() == 4


def test_hot_subject_holding_most_rows(spark, tmp_path):
    rows = golden_rows()
    rows["open_issues"] = rows["open_issues"] + [(S, "U1", "1", None)] * 600
    rows["sae_discrepancies"] = rows["sae_discrepancies"] + [(S, "U1", None, None, f"X{i % 7}") for i in range(600)]
    base = write_tables(spark, str(tmp_path / "hot"), rows)
    s1 = [r for r in q.site_features(spark, base).collect() if r["site_id"] == "S1"][0]
    assert s1["open_issues"] == 605
    assert s1["sae_events"] == 7, "X0..X6; the X1 and X2 already there count once"
