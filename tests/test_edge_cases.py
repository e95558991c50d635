"""Odd inputs: alias collisions, null tokens, probability boundaries and file choice."""

import datetime as dt

from pyspark.sql import functions as F

from siterisk.operators import feeds as fd
from siterisk.operators import rules
from siterisk.sources import listing


def test_alias_collision_takes_first_non_blank(spark):
    # Header variants and values are made up for the test.
    df = spark.createDataFrame(
        [("S", "U1", "", "7", "P", "NA", "DEU"), ("S", "N/A", "1", None, "P", "EMEA", "DEU")],
        "study_folder string, subject string, site string, site_number string, project_name string, region string, country string",
    )
    rows = fd.conform_feed(df, fd.SUBJECT_METRICS).collect()
    assert len(rows) == 1, "subject N/A is dropped"
    assert rows[0]["site_id"] == "7" and rows[0]["region"] == "NA", "region NA is North America, not null"


def test_absent_columns_become_typed_nulls(spark):
    df = spark.createDataFrame([("S", "U1")], "study_folder string, subject string")
    out = fd.conform_feed(df, fd.OPEN_ISSUES)
    assert dict(out.dtypes)["open_issue_count"] == "double"
    assert out.first()["open_issue_count"] == 0.0


def _sites(spark, p):
    cols = "site_id string, country string, open_issues double, sae_events double, missing_pages double, missing_labs double, coding_backlog double, inactivated_forms double, p double"
    return spark.createDataFrame([("S1", None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, p)], cols)


def test_probability_exactly_point_six_is_urgent_without_model_alert(spark):
    row = _sites(spark, 0.6).select(rules.alerts(F.col("p")).alias("a"), rules.narrative(F.col("p")).alias("n")).first()
    assert "Model: probability > 0.6" not in row["a"]
    assert row["n"].endswith(rules.NarrativeTemplate().urgent_advice)
    assert "unknown" in row["n"] and "0.60" in row["n"]


def test_probability_rounds_like_two_decimal_formatting(spark):
    text = _sites(spark, 0.125).select(rules.narrative(F.col("p")).alias("n")).first()["n"]
    assert f"{0.125:.2f}" in text and "0.12" in text


def test_file_choice_skips_lock_files_and_takes_lowest_name(spark):
    # File listing made up for the test.
    files = spark.createDataFrame(
        [
            (1, "Study A", "raw/Study A/b_SAE.xlsx", "b_SAE.xlsx", 1, dt.datetime(2024, 1, 1), ["Sheet1"], ["Patient ID"]),
            (2, "Study A", "raw/Study A/a_SAE.xlsx", "a_SAE.xlsx", 1, dt.datetime(2024, 1, 1), ["Sheet1"], ["Patient ID"]),
            (3, "Study A", "raw/Study A/~$0_SAE.xlsx", "~$0_SAE.xlsx", 1, dt.datetime(2024, 1, 1), None, None),
            (4, "Study A", "raw/Study A/a_SAE.csv", "a_SAE.csv", 1, dt.datetime(2024, 1, 1), None, None),
        ],
        "file_id long, study_folder string, path string, file_name string, size_bytes long, modified_at timestamp, sheet_names array<string>, headers array<string>",
    )
    chosen = listing.feed_file_match(files).collect()
    assert [(r["feed"], r["file_id"], r["candidates"]) for r in chosen] == [("sae", 2, 2)]


def test_delivery_gaps_ignore_future_files(spark):
    # File listing made up for the test.
    files = spark.createDataFrame(
        [
            (1, "Study A", "p", "x_SAE.xlsx", 1, dt.datetime(2024, 6, 20, 9), ["Sheet1"], ["Patient ID"]),
            (2, "Study A", "p", "y_SAE.xlsx", 1, dt.datetime(2024, 7, 20, 9), ["Sheet1"], ["Patient ID"]),
            (3, "Study A", "p", "Compiled_EDRR.xlsx", 1, dt.datetime(2024, 8, 1, 9), ["Sheet1"], ["Subject"]),
            (4, "Study A", "p", "CPID_EDC_Metrics.xlsx", 1, dt.datetime(2024, 5, 1, 9), ["Sheet1"], ["Subject"]),
        ],
        "file_id long, study_folder string, path string, file_name string, size_bytes long, modified_at timestamp, sheet_names array<string>, headers array<string>",
    )
    rows = {r["feed"]: r for r in listing.feed_delivery_gaps(files).collect()}
    assert rows["sae"]["age_days"] == 10 and not rows["sae"]["overdue"]
    assert rows["open_issues"]["last_delivery"] is None and rows["open_issues"]["overdue"]
    assert rows["subject_metrics"]["age_days"] == 60 and rows["subject_metrics"]["overdue"]
