"""Risk over successive deliveries, on rows made up for the tests."""

import datetime as dt
import os

import pytest

from siterisk.operators.model import OneClassTrainingError
from siterisk.operators.trend import discrepancy_history, site_history
from siterisk.plans.site_trend import forecast, sae_discrepancy_history, site_risk_forecast, site_risk_stream, site_risk_trend
from siterisk.plans.site_trend_sql import SAE_DISCREPANCY_HISTORY_SQL
from siterisk.streaming.monitoring_streams import StreamSource
from siterisk.streaming.site_risk import site_risk_stream as run_stream
from tests.compare import assert_same_rows

KEY = "study_folder string, subject_id string, site_id string, country string, region string, project_name string"
CUTS = "study_folder string, data_cut date, feed string, subject string, value string"
JAN, FEB, MAR = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
SITES = [("A", "1", "10", None, "EU", "P"), ("A", "2", "20", "FRA", "EU", "P"), ("B", "1", "10", None, "EU", "P")]
DELIVERED = [
    ("A", JAN, "open_issues", " 1 ", "4"),
    ("A", JAN, "open_issues", "1", "tbd"),
    ("A", JAN, "sae_discrepancies", "2", "DM-1"),
    ("A", JAN, "sae_discrepancies", "2", "DM-1 "),
    ("A", MAR, "missing_pages", "1", "10"),
    ("A", MAR, "missing_pages", "1", "x"),
    ("A", MAR, "coding_report", "1", "YES - urgent"),
    ("A", FEB, "open_issues", "N/A", "9"),
    ("A", FEB, "open_issues", "0-unmapped", "9"),
    ("B", FEB, "visit_projection", "1", "-5"),
]


def history(spark, rows=DELIVERED):
    return site_history(spark.createDataFrame(rows, CUTS), spark.createDataFrame(SITES, KEY))


def test_scores_at_every_cut_of_the_study(spark):
    found = {(r.study_folder, r.site_id, r.data_cut): (round(r.risk_score_rule, 6), r.risk_label, r.previous_score, r.next_label) for r in history(spark).collect()}
    assert found == {
        ("A", "10", JAN): (1.2, 0, None, 0),
        ("A", "10", FEB): (0.0, 0, pytest.approx(1.2), 0),
        ("A", "10", MAR): (2.4, 0, 0.0, None),  # two pages, mean of ten days, one coding row
        ("A", "20", JAN): (3.0, 1, None, 0),
        ("A", "20", FEB): (0.0, 0, 3.0, 0),
        ("A", "20", MAR): (0.0, 0, 0.0, None),
        ("B", "10", FEB): (-0.5, 0, None, None),
    }


def test_forecast_needs_two_outcomes(spark):
    with pytest.raises(OneClassTrainingError):
        forecast(history(spark))
    assert history(spark, []).count() == 0


def test_stream_takes_late_cuts_in_any_order_and_resumes(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    smap = spark.createDataFrame(SITES, KEY)
    order = [DELIVERED[4:6], DELIVERED[:2], DELIVERED[6:], DELIVERED[2:4]]
    for rows in order:
        spark.createDataFrame(rows, CUTS).coalesce(1).write.mode("append").parquet(landing)
        streamed = run_stream(spark, StreamSource(landing, max_files_per_trigger=1), smap, root)
    expected = history(spark).where("cuts_left = 0").select(streamed.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, expected.collect()))
    again = run_stream(spark, StreamSource(landing, max_files_per_trigger=1), smap, root)
    assert sorted(map(str, again.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_stream_equals_the_latest_trend(spark, request, tables):
    base = request.getfixturevalue(tables)
    trend = site_risk_trend(spark, base)
    latest = spark.read.parquet(os.path.join(base, "feed_cuts.parquet")).groupBy("study_folder").agg({"data_cut": "max"}).toDF("study_folder", "data_cut")
    streamed = site_risk_stream(spark, base)
    shown = lambda df: sorted((*map(str, r[:6]), round(r.risk_score_rule, 6), r.risk_label) for r in df.collect())
    assert shown(streamed) == shown(trend.join(latest, ["study_folder", "data_cut"]).select(streamed.columns))


def test_forecast_beats_the_best_constant(spark, sf0001):
    from math import log

    train = [r for r in site_risk_forecast(spark, sf0001).collect() if r.role == "train"]
    share = sum(r.next_label for r in train) / len(train)
    loss = lambda p, y: -log(max(1e-300, p if y else 1 - p))
    assert sum(loss(r.probability, r.next_label) for r in train) <= sum(loss(share, r.next_label) for r in train) + 1e-6


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_discrepancy_history_matches_reference_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(sae_discrepancy_history(spark, base), base, SAE_DISCREPANCY_HISTORY_SQL)


def test_discrepancy_that_pauses_and_ends(spark):
    apr = dt.date(2024, 4, 30)
    listed = [("1", JAN, "DM-1"), ("1", MAR, " DM-1 "), ("1", MAR, "DM-1"), (None, FEB, "DM-1"), ("1", apr, None), ("2", apr, "DM-1")]
    rows = [("A", cut, "sae_discrepancies", subject, value) for subject, cut, value in listed] + [("A", dt.date(2024, 5, 31), "open_issues", "1", "3")]
    found = {tuple(r)[1:] for r in discrepancy_history(spark.createDataFrame(rows, CUTS)).collect()}
    assert found == {("1", "DM-1", JAN, MAR, 1, apr, 90), ("2", "DM-1", apr, apr, 0, None, 0)}
