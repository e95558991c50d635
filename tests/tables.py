"""Helpers that write small hand-made feed tables as Parquet for tests."""

from __future__ import annotations

import os

SCHEMAS = {
    "subject_metrics": "study_folder string, subject_id string, site_id string, site_number string, project_name string, region string, country string, site_name string, latest_visit string, subject_status string",
    "open_issues": "study_folder string, subject string, total_open_issue_count_per_subject string, data_cut string",
    "sae_discrepancies": "study_folder string, patient_id string, site string, country string, discrepancy_id string",
    "coding_report": "study_folder string, subject string, require_coding string",
    "missing_pages": "study_folder string, subject_name string, site_number string, of_days_missing string",
    "missing_labs": "study_folder string, subject string, site_number string, lab_test string",
    "inactivated_forms": "study_folder string, subject string, study_site_number string, audit_action string",
    "visit_projection": "study_folder string, subject string, site string, days_outstanding string",
}


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
