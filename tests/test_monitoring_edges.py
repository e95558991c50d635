"""Monitoring checks on hand-made records with the awkward cases, and cross-checks between reports."""

import datetime as dt

import pytest

from siterisk.operators import quality as qa
from siterisk.plans import monitoring as mon

SCHEMA = (
    "dataset string, subject_id string, site_id string, visit_date date, visit_name string, adverse_event string, "
    "serious_adverse_event string, record_status string, metric_name string, metric_value double, received_at timestamp"
)
D = dt.date
T = dt.datetime


def records(spark, rows):
    # Records made up for the test.
    return spark.createDataFrame(rows, SCHEMA)


def row(ds, subject="R1", site="S-1", day=D(2024, 6, 1), value=1.0, metric="hr", received=None, name="V"):
    received = received or T(day.year, day.month, day.day, 8) if day else T(2024, 6, 1)
    return (ds, subject, site, day, name, None, "N", "Entered", metric, value, received)


def test_dataset_without_dates_is_stale_with_null_age(spark):
    recs = records(spark, [row("a", day=None), row("a", day=None), row("b", day=D(2024, 6, 20))])
    fresh = {r["dataset"]: r for r in qa.freshness(recs).collect()}
    assert fresh["a"]["last_visit_date"] is None and fresh["a"]["age_days"] is None and fresh["a"]["stale"]
    assert fresh["b"]["age_days"] == 10 and not fresh["b"]["stale"]


def test_future_visits_do_not_count_as_latest(spark):
    recs = records(spark, [row("a", day=D(2024, 7, 9)), row("a", day=D(2024, 6, 1))])
    assert qa.freshness(recs).first()["last_visit_date"] == D(2024, 6, 1)
    assert qa.protocol_deviations(recs).first()["deviating_rows"] == 1


def test_single_dataset_has_no_row_count_z(spark):
    z = qa.row_count_anomalies(records(spark, [row("a"), row("a")])).first()
    assert z["z"] is None and z["anomaly"] is False


def test_constant_values_have_no_outliers(spark):
    recs = records(spark, [row("a", value=5.0) for _ in range(20)] + [row("a", value=None)])
    out = qa.value_outliers(recs).first()
    assert (out["n_values"], out["outliers"], out["outlier_rate"]) == (20, 0, 0.0)


def test_gross_outlier_is_flagged(spark):
    values = [10.0 + (i % 5) * 0.1 for i in range(60)] + [10.0 * 80]
    out = qa.value_outliers(records(spark, [row("a", value=v) for v in values])).first()
    assert out["outliers"] == 1


def test_exact_copies_count_as_duplicates(spark):
    r = row("a")
    dup = qa.duplicate_rate(records(spark, [r, r, r, row("a", subject="R2")])).first()
    assert (dup["rows"], dup["distinct_rows"]) == (4, 2)
    assert dup["duplicate_rate"] == pytest.approx(0.5) and dup["breach"]


def test_rows_that_differ_in_one_cell_are_no_duplicates(spark):
    # The same text in another column, nulls, empty text and both zeros.
    cells = [("x", None), (None, "x"), ("", None), (None, None), ("x", "x")]
    rows = [row("a", subject=s, site=i) for s, i in cells] + [row("a", value=v) for v in (0.0, -0.0, None, float("nan"), float("nan"))]
    dup = qa.duplicate_rate(records(spark, rows)).first()
    assert (dup["rows"], dup["distinct_rows"]) == (10, 8)


@pytest.mark.parametrize("measure", [qa.duplicate_rate, qa.quality_score, qa.composite_risk, lambda r: qa.risk_priority_from(qa.composite_risk(r))])
def test_whole_records_are_not_shuffled(spark, measure):
    recs = records(spark, [row("a"), row("a"), row("b")])
    plan = measure(recs)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("received_at" in line for line in shuffles)


def test_blank_text_counts_as_missing(spark):
    recs = records(spark, [row("a", subject="  ", name="")])
    col = {r["column_name"]: r["missing"] for r in qa.column_missingness(recs).collect()}
    assert col["subject_id"] == 1 and col["visit_name"] == 1 and col["site_id"] == 0


def test_gap_days_count_zero_in_shifts(spark):
    days = [D(2024, 5, 1) + dt.timedelta(days=i) for i in range(40) if i != 20]
    rows = [row("a", day=d) for d in days for _ in range(3)] + [row("a", day=D(2024, 5, 30)) for _ in range(60)]
    shifts = qa.sudden_shifts(records(spark, rows)).collect()
    assert {r["day"] for r in shifts} >= {D(2024, 5, 30)}
    assert all(abs(r["z"]) > 2.5 for r in shifts)


def test_explanation_reasons_agree_with_component_checks(spark, sf0001):
    reasons = {r["dataset"]: r["reasons"] for r in mon.risk_explanations(spark, sf0001).collect()}
    miss = {r["dataset"]: r["breach"] for r in mon.missingness(spark, sf0001).collect()}
    dup = {r["dataset"]: r["breach"] for r in mon.duplicate_rate(spark, sf0001).collect()}
    stale = {r["dataset"]: r["stale"] for r in mon.freshness(spark, sf0001).collect()}
    anomaly = {r["dataset"]: r["anomaly"] for r in mon.row_count_anomalies(spark, sf0001).collect()}
    shifted = {r["dataset"] for r in mon.sudden_shifts(spark, sf0001).collect()}
    quality = {r["dataset"]: r["quality_score"] for r in mon.quality_score(spark, sf0001).collect()}
    risk = {r["dataset"]: r["risk"] for r in mon.composite_risk(spark, sf0001).collect()}
    for ds in miss:
        expected = [
            name
            for name, hit in (
                ("missingness", miss[ds]),
                ("duplicates", dup[ds]),
                ("stale", stale[ds]),
                ("row_count", anomaly[ds]),
                ("sudden_shift", ds in shifted),
                ("low_quality", quality[ds] < 0.7),
                ("high_risk", risk[ds] >= 0.6),
            )
            if hit
        ]
        assert reasons.get(ds, []) == expected


def test_alert_rows_escalate_only_when_both_fire(spark, sf0001):
    rows = mon.alerts_and_tasks(spark, sf0001).collect()
    types = {}
    for r in rows:
        types.setdefault(r["dataset"], set()).add(r["alert_type"])
        assert r["task"]
    for r in rows:
        assert r["escalate"] == (types[r["dataset"]] == {"risk", "quality"})


def test_monitoring_run_summary_agrees_with_single_queries(spark, sf0001):
    from siterisk.plans import monitoring_jobs as jobs

    results = jobs.run_monitoring(spark, sf0001, run_id="summary-check")
    summary = {r["dataset"]: r for r in results.summary.collect()}
    quality = {r["dataset"]: r["quality_score"] for r in mon.quality_score(spark, sf0001).collect()}
    risk = {r["dataset"]: r["risk"] for r in mon.composite_risk(spark, sf0001).collect()}
    reasons = {r["dataset"]: r["reasons"] for r in mon.risk_explanations(spark, sf0001).collect()}
    alerts = mon.alerts_and_tasks(spark, sf0001).collect()
    assert set(summary) == set(quality)
    for ds, row in summary.items():
        assert row["quality_score"] == pytest.approx(quality[ds])
        assert row["risk"] == pytest.approx(risk[ds])
        assert row["reasons"] == reasons.get(ds, [])
        assert row["alerts"] == sum(1 for a in alerts if a["dataset"] == ds)
