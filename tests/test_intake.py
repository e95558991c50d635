"""Typed feeds, sheets and monitoring records from workbooks held as bytes. All contents are made up for the tests."""

import datetime as dt
import io
import os
import zipfile

from siterisk.plans import intake, monitoring_jobs
from siterisk.sources import archives, workbook
from tests.test_workbook import make

STYLES = '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'


def sheet(*rows) -> str:
    """Rows of text, numbers and (number,) for dates; None leaves a cell out."""
    lines = []
    for n, row in enumerate(rows, start=1):
        cells = ""
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{n}"
            if isinstance(v, str):
                cells += f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
            elif isinstance(v, tuple):
                cells += f'<c r="{ref}" s="1"><v>{v[0]}</v></c>'
            elif v is not None:
                cells += f'<c r="{ref}"><v>{v}</v></c>'
        lines.append(f'<row r="{n}">{cells}</row>')
    return "".join(lines)


def test_typed_feeds_take_the_first_filled_header(spark, scratch_dir):
    issues = make(sheet(["Subject", "Patient ID", "Total Open Issue Count per Subject"], [" ", "7-1", 3], ["N/A", "7-2", 1], [], [1023, None, "tbd"]))
    files = spark.createDataFrame(
        [
            (1, "Study [x]", "p/1", "b Compiled_EDRR.xlsx", issues),
            (2, "Study [x]", "p/2", "c Compiled_EDRR.xlsx", make(sheet(["Subject"], ["never"]))),
            (3, "Study [x]", "p/3", "Missing_Pages.xlsx", issues[:300]),
            (4, "Study [x]", "p/4", "~$Compiled_EDRR.xlsx", b"lock"),
        ],
        "file_id long, study_folder string, path string, file_name string, content binary",
    )
    feeds = intake.load_typed_feeds(files, scratch_dir)
    assert len(feeds) == 8
    found = [(r.file_id, r.subject_id, r.open_issue_count) for r in feeds["open_issues"].collect()]
    assert sorted(found) == [(1, "1023", 0.0), (1, "7-1", 3.0)]
    assert sum(f.count() for f in feeds.values()) == 2
    assert [r.file_id for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()] == [3]


def test_every_sheet_is_profiled_and_can_be_read(spark):
    book = make(sheet(["A\nb", None, "A", 7.50], [None, None, None], ["x"]), second_first=True)
    files = spark.createDataFrame([(1, book), (2, book[:200]), (3, None)], "file_id long, content binary")
    found = {(r.sheet_index, r.sheet_name): (r.headers, r.data_rows) for r in workbook.sheet_profile(files).collect()}
    assert found == {(0, "Notes"): (["note"], 0), (1, "Data"): (["A\nb", "", "A", "7.5"], 1)}
    for chosen in (1, "Data"):
        assert [r.cells for r in workbook.data_rows(workbook.decode_sheet(files, chosen)).collect()] == [{"a_b": "x"}]


def uploads(spark):
    vitals = make(
        sheet(["Visit Date", "Subj ID", "Subject ID", "Value", "Other"], [(45292.75,), "s1", None, 1.5], ["2024-01-02", None, "s2", " 1e2 "], ["2.1.2024", "s3", "s4", "5d"], [None, None, None, None, "x"], [" "]),
        styles=STYLES,
    )
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("up/deep/ds_vitals.XLSX", vitals)
        z.writestr("up/~$ds_vitals.xlsx", b"lock")
        z.writestr("up/ds_cut.xlsx", vitals[:400])
        z.writestr("readme.txt", "made up")
    sent = dt.datetime(2024, 6, 1, 12)
    rows = [("1", sent, packed.getvalue()), ("2", sent, packed.getvalue()), ("3", sent, packed.getvalue()[:500])]
    return spark.createDataFrame(rows, "archive string, received_at timestamp_ntz, content binary")


def test_archives_become_monitoring_records(spark):
    members = archives.extract_members(uploads(spark))
    decoded = intake.decoded_members(members)
    records = intake.monitoring_records(decoded, "archive")
    found = sorted(map(str, ((r.dataset, r.subject_id, r.visit_date and str(r.visit_date), r.metric_value) for r in records.where("archive = '2'").collect())))
    assert found == sorted(map(str, [("ds_vitals", "s1", "2024-01-01", 1.5), ("ds_vitals", "s2", "2024-01-02", 100.0), ("ds_vitals", "s3", None, None), ("ds_vitals", None, None, None)]))
    assert records.count() == 8
    assert sorted((r.archive, r.member) for r in intake.damaged_files(members, decoded).collect() if r.member) == [("1", "up/ds_cut.xlsx"), ("2", "up/ds_cut.xlsx")]


def test_monitoring_from_archives_and_from_a_folder_agree(spark, scratch_dir):
    members = archives.extract_members(uploads(spark).where("archive <> '2'"))
    by_archive = monitoring_jobs.summary_with_alerts(monitoring_jobs.monitor_members(members, f"{scratch_dir}/a")).collect()
    folder = os.path.join(scratch_dir, "in", "study")
    os.makedirs(folder)
    with open(os.path.join(folder, "ds_vitals.xlsx"), "wb") as f:
        f.write(members.where("file_name = 'ds_vitals.XLSX'").first().content)
    by_folder = monitoring_jobs.folder_monitoring_run(spark, os.path.dirname(folder), f"{scratch_dir}/b").collect()
    assert by_archive == by_folder and by_archive[0].rows == 4
    missing = spark.read.parquet(f"{scratch_dir}/a/reports/runs/*/missing_required_fields").collect()
    assert [r.missing_field for r in missing] == ["site_id"]
    assert spark.read.parquet(f"{scratch_dir}/a/rejects").count() == 2


def test_protocol_checks_of_the_caller(spark, odd):
    from pyspark.sql import functions as F

    from siterisk.plans import monitoring

    own = monitoring.protocol_check_report(spark, odd, {"any": F.lit(True), "open": F.lit(None).cast("boolean")}).collect()
    assert own and all(r.failing_rows == (r.rows if r.check_name == "any" else 0) for r in own)
    assert monitoring.protocol_check_report(spark, odd, {}).count() == 0
