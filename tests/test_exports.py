"""Artifacts round-trip, runs publish whole, and absent artifacts read as empty."""

import json
import os

import pytest

from siterisk.operators.sites import FEATURES
from siterisk.plans import site_model as m
from siterisk.plans import site_risk as sr
from siterisk.plans.intake import workbook_site_features
from siterisk.plans.workbook_risk import score_new_sites, workbook_site_risk_run
from siterisk.sinks import artifacts as art


def test_site_risk_run_publishes_one_complete_set(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "out")
    assert m.artifact_read(spark, root).count() == m.published_exports(spark, root).count() == 0
    rows = m.run_site_risk(spark, sf0001, root).count()
    first = m.published_exports(spark, root).collect()
    m.run_site_risk(spark, sf0001, root)
    second = m.published_exports(spark, root).collect()
    expected = {("site_features", "csv"), ("site_features", "parquet"), ("site_risk_predictions", "csv"), ("site_ai_insights", "csv"), ("model_metrics", "json")}
    for found in (first, second):
        assert {(r.artifact, r.format) for r in found} == expected and len(found) == 5
        assert {r.rows for r in found if r.format != "json"} == {rows} and len({r.run_id for r in found}) == 1
    assert first[0].run_id < second[0].run_id
    assert [r.columns for r in first if r.artifact == "site_ai_insights"] == [sorted(art.INSIGHTS_SCHEMA.fieldNames())]
    back = m.artifact_read(spark, root)
    assert back.count() == rows and back.schema["alerts"].dataType.simpleString() == "array<string>"
    folder = f"{root}/runs/{second[0].run_id}/{art.METRICS_JSON}"
    lines = [line for f in os.listdir(folder) if f.endswith(".json") for line in open(f"{folder}/{f}") if line.strip()]
    assert len(lines) == 1 and set(json.loads(lines[0])) >= {"train_rows", "test_rows", "features_used"}


def test_a_run_that_stops_leaves_the_one_before(spark, sf0001, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "out")
    exported = sorted(map(str, m.export_predictions(spark, sf0001, root).drop("alerts").collect()))
    run_id = art.newest_run(spark, root, [art.METRICS_JSON])
    writes, write = [], art.write_csv

    def stop_at_second(df, path):
        writes.append(path)
        if len(writes) == 2:
            raise RuntimeError("stopped")
        write(df, path)

    monkeypatch.setattr(art, "write_csv", stop_at_second)
    with pytest.raises(RuntimeError):
        m.run_site_risk(spark, sf0001, root)
    assert os.path.exists(writes[0]) and art.newest_run(spark, root, [art.METRICS_JSON]) == run_id
    assert sorted(map(str, m.artifact_read(spark, root).drop("alerts").collect())) == exported


def test_features_alone_do_not_hide_the_predictions(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "out")
    rows = m.export_metrics(spark, sf0001, root).first()
    m.export_features_parquet(spark, sf0001, root)
    assert m.artifact_read(spark, root).count() == rows.train_rows + rows.test_rows
    assert art.newest_run(spark, root, art.EXPORTS) is None


def test_stored_model_scores_without_training(spark, sf0001, scratch_dir, monkeypatch):
    """The sites a model was learned from get the same probability from the stored model."""
    root = os.path.join(scratch_dir, "out")
    with pytest.raises(ValueError, match="no risk model"):
        m.stored_model(spark, root)
    known = {tuple(r)[:5]: r.risk_probability for r in m.export_predictions(spark, sf0001, root).collect()}
    monkeypatch.setattr(m.mdl, "fit_logistic", None)
    scored = score_new_sites(spark, sr.rule_risk_labels(spark, sf0001), root).collect()
    assert {tuple(r)[:5]: r.risk_probability for r in scored} == pytest.approx(known)


def test_workbooks_and_tables_give_the_same_sites(spark, sf0001):
    """The job on workbooks has the features that the feeds in them have, and publishes a full run."""
    found = workbook_site_risk_run(spark, sf0001)
    features = {(r.study_folder, r.site_id): r for r in workbook_site_features(spark, sf0001).collect()}
    rows = found.collect()
    assert rows and len({(r.site_id, r.country, r.project_name) for r in rows}) == len(rows)
    for r in rows:
        assert [r[f] for f in FEATURES] == pytest.approx([features[r.study_folder, r.site_id][f] for f in FEATURES])


def _text_key(row):
    return tuple(str(v) for v in row)


def test_feature_csv_round_trip(spark, sf0001):
    got = sorted((tuple(r) for r in m.export_features_csv(spark, sf0001).collect()), key=_text_key)
    want = sorted((tuple(r) for r in sr.rule_risk_labels(spark, sf0001).collect()), key=_text_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5]
        assert g[5:] == pytest.approx(w[5:])


def test_run_fails_clearly_without_features(spark, tmp_path):
    from tests.tables import write_tables

    # Only subjects with missing sites: made up for the test.
    base = write_tables(spark, str(tmp_path / "empty"), {"subject_metrics": [("S", "U1", None, None, "P", None, None, None, None, None)]})
    with pytest.raises(ValueError, match="no study produced site features"):
        m.run_site_risk(spark, base, str(tmp_path / "out"))


def test_csv_keeps_spaces_commas_quotes_and_line_breaks(spark, tmp_path):
    # Awkward text made up for the test.
    values = [(" padded ", 'a, "quoted" value', "two\nlines", None)]
    schema = "a string, b string, c string, d string"
    path = str(tmp_path / "csv")
    art.write_csv(spark.createDataFrame(values, schema), path)
    back = art.read_csv(spark, path, spark.createDataFrame([], schema).schema).collect()
    assert [tuple(r) for r in back] == values
