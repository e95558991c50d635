"""Damaged uploads, old files, reruns and dataset names. All files and rows are made up for the tests."""

import datetime as dt
import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import functions as F

from siterisk.plans import intake
from siterisk.plans.monitoring_jobs import archive_monitoring_run, monitoring_run
from siterisk.session import output_root, source_tag
from siterisk.sinks import zones
from siterisk.sinks.artifacts import CSV_OPTIONS
from siterisk.sources import archives, workbook
from siterisk.streaming import monitoring_streams as ms

SHEET = (
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{}</sheetData></worksheet>'
)
BOOK = (
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
LINKS = (
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>'
)


def xlsx(rows: int) -> bytes:
    cell = '<c r="A{0}" t="inlineStr"><is><t>{1}</t></is></c>'
    lines = "".join(f'<row r="{n}">{cell.format(n, "Subject" if n == 1 else f"S{n}")}</row>' for n in range(1, rows + 2))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr("xl/workbook.xml", BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", LINKS)
        z.writestr("xl/worksheets/sheet1.xml", SHEET.format(lines))
    return out.getvalue()


def damaged_books() -> dict[str, bytes]:
    good = xlsx(40)
    locked = bytearray(good)
    for mark, at in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):  # set the flag for encryption on every part
        place = good.find(mark)
        while place >= 0:
            locked[place + at] |= 1
            place = good.find(mark, place + 1)
    return {"good.xlsx": good, "cut.xlsx": good[:600], "wrong.xlsx": good.replace(b"S39", b"S00"), "locked.xlsx": bytes(locked)}


def test_damaged_workbooks_give_one_error_each(spark):
    rows = [("Study", k, k, v) for k, v in damaged_books().items()]
    files = spark.createDataFrame(rows, "study_folder string, path string, file_name string, content binary")
    decoded = workbook.decode_sheet(files).collect()
    assert sum(r.error is None and r.row_number > 0 for r in decoded) == 40
    assert [r.path for r in decoded if r.row_number == 0] == ["good.xlsx"]
    assert sorted(r.path for r in decoded if r.error) == ["cut.xlsx", "locked.xlsx", "wrong.xlsx"]


def test_archives_list_all_members_once(spark, scratch_dir):
    uploads = os.path.join(scratch_dir, "up")
    os.makedirs(uploads)
    for name in ("a.zip", "b.zip"):
        with zipfile.ZipFile(os.path.join(uploads, name), "w") as z:
            for member, data in damaged_books().items():
                z.writestr(f"007/{member}", data)
    with open(os.path.join(uploads, "broken.zip"), "wb") as f:
        f.write(b"PK not an archive")
    found = intake.ingest_archives(archives.archive_files(spark, uploads), os.path.join(scratch_dir, "raw")).collect()
    assert len(found) == 9 and {r.study_folder for r in found} == {"007", None}
    assert [r.rows for r in found if r.file_name == "good.xlsx"] == [40, 40]
    assert sum(r.status.startswith("corrupt") for r in found) == 1
    assert sum(r.decode_error is not None for r in found) == 6


def test_rerun_without_alerts_leaves_none(spark, scratch_dir):
    alerts = spark.createDataFrame([("007", "risk", 1.0, True, "look")], "dataset string, alert_type string, value double, escalate boolean, task string")
    zones.append_alert_log(alerts, "2024-06-30 a/b", scratch_dir)
    zones.append_alert_log(alerts, "other", scratch_dir)
    assert {r.run_id for r in zones.read_alert_log(spark, scratch_dir).collect()} == {"2024-06-30 a/b", "other"}
    zones.append_alert_log(alerts.limit(0), "2024-06-30 a/b", scratch_dir)
    assert [r.run_id for r in zones.read_alert_log(spark, scratch_dir).collect()] == ["other"]


def test_dataset_names_stay_text(spark, scratch_dir):
    records = spark.createDataFrame([("007", 1), ("08", 2)], "dataset string, n int")
    zones.publish_curated(records, records, scratch_dir)
    assert sorted(map(tuple, zones.read_curated(spark, scratch_dir, records.schema).collect())) == [("007", 1), ("08", 2)]


def test_csv_copy_is_made_from_the_curated_files(spark, scratch_dir):
    mark = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    quality = spark.createDataFrame([("a", 1.0)], "dataset string, quality_score double")
    for names in (["a", "b", None], ["a", ""]):
        records = spark.createDataFrame([(n,) for n in names for _ in range(3)], "dataset string").withColumn("mark", mark())
        zones.publish_curated(records, quality, scratch_dir)
        curated = spark.read.schema(records.schema).parquet(f"{scratch_dir}/{zones.CURATED}")
        copy = spark.read.schema(records.schema).options(**CSV_OPTIONS).csv(f"{scratch_dir}/{zones.CURATED_CSV}")
        assert {r.dataset for r in curated.collect()} == {"a", "b", None}
        assert sorted(map(str, curated.collect())) == sorted(map(str, copy.collect()))


def test_stream_counts_old_files_and_any_date(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    row = lambda day: [("d", dt.date(2024, 6, day), dt.datetime(2024, 6, day))]
    write = lambda day: spark.createDataFrame(row(day), "dataset string, visit_date date, received_at timestamp").coalesce(1).write.mode("append").parquet(landing)
    write(1)
    before = set(os.listdir(landing))
    ms.records_freshness_stream(spark, ms.StreamSource(landing), root, dt.date(2024, 6, 30))
    write(20)
    for name in set(os.listdir(landing)) - before:
        old = os.path.getmtime(os.path.join(landing, name)) - 30 * 86400
        os.utime(os.path.join(landing, name), (old, old))
    late = ms.records_freshness_stream(spark, ms.StreamSource(landing), root, dt.date(2024, 6, 30)).first()
    early = ms.records_freshness_stream(spark, ms.StreamSource(landing), root, dt.date(2024, 6, 10)).first()
    assert (late.records, late.age_days) == (2, 10)
    assert (early.records, early.age_days) == (2, 9)


def test_datasets_that_are_gone_are_not_read(spark, scratch_dir):
    schema = "dataset string, n int"
    for rows in ([("a", 1), ("b", 2)], [("b", 3), ("c", 4)], [("c", 5)]):
        records = spark.createDataFrame(rows, schema)
        zones.publish_curated(records, records, scratch_dir)
        assert sorted(map(tuple, zones.read_curated(spark, scratch_dir, records.schema).collect())) == rows
    records = spark.createDataFrame([], schema)
    zones.publish_curated(records, records, scratch_dir)
    assert zones.read_curated(spark, scratch_dir, records.schema).count() == 0


def archive(*names: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in names:
            z.writestr(name, "made up")
    return bytearray(out.getvalue())


def test_archive_sent_again_without_workbooks(spark, scratch_dir):
    send = lambda *rows: archives.keep_raw_copies(spark.createDataFrame(rows, "archive string, content binary"), scratch_dir)
    names = lambda df: sorted((r.archive, r.member) for r in df.collect())
    assert names(send(("1", archive("a.xlsx", "x/b.xlsx")), ("2", archive("c.xlsx")))) == [("1", "a.xlsx"), ("1", "x/b.xlsx"), ("2", "c.xlsx")]
    again = send(("1", archive("readme.txt")))
    assert names(again) == []
    assert "dynamicpruning" in again._jdf.queryExecution().executedPlan().toString()
    kept = spark.read.parquet(scratch_dir).where("status = 'ok'")
    assert names(kept) == [("2", "c.xlsx")]


def test_monitoring_run_leaves_no_persisted_table(spark, sf0001):
    held = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    monitoring_run(spark, sf0001).count()
    before = held()
    monitoring_run(spark, sf0001).count()
    archive_monitoring_run(spark, sf0001).count()
    assert held() <= before


def test_uploads_are_listed_as_their_raw_copies(spark, scratch_dir):
    """Readable and damaged workbooks are listed, also two with one path; a damaged archive gives only a reason."""
    held = [*damaged_books().items(), ("good.xlsx", xlsx(3))]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in held:
            z.writestr(name, data)
    broken = bytearray(archive("a.xlsx", "b.xlsx").replace(b"made up", b"changed", 1))
    now = dt.datetime(2024, 6, 1)
    rows = [(1, "a.zip", now, bytearray(out.getvalue())), (2, "b.zip", now, broken), (3, "c.zip", now, bytearray(b"PK no"))]
    uploads = spark.createDataFrame(rows, "archive_id long, archive_name string, uploaded_at timestamp_ntz, content binary")
    uploads.write.parquet(f"{scratch_dir}/upload_archives.parquet")
    for _ in range(2):
        found = sorted(map(tuple, intake.zip_ingest(spark, scratch_dir).collect()))
        assert found == sorted((1, n, len(d), hashlib.sha256(d).hexdigest(), n == "good.xlsx") for n, d in held)
    rejects = spark.read.parquet(f"{output_root(spark)}/raw_zone/{source_tag(scratch_dir)}/rejects")
    assert {r.archive_id for r in rejects.collect()} == {2, 3}
