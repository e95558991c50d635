"""The workbook decoder on hand-written Office Open XML parts."""

import io
import zipfile

from siterisk.sources import workbook
from siterisk.sources.workbook import decode_sheet, iter_sheet_rows, sheet_profile, usable_header_names

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


STRICT = {MAIN: "http://purl.oclc.org/ooxml/spreadsheetml/main", REL: "http://purl.oclc.org/ooxml/officeDocument/relationships"}


def make(sheet_xml: str, shared: str = "", styles: str = "", second_first: bool = False, settings: str = "") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        order = '<sheet name="Notes" r:id="rId2"/><sheet name="Data" r:id="rId1"/>' if second_first else '<sheet name="Data" r:id="rId1"/>'
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{settings}<sheets>{order}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/data.xml"/><Relationship Id="rId2" Target="/xl/worksheets/notes.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/notes.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        if styles:
            z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>')
    return buf.getvalue()


def test_strings_numbers_dates_formulas_and_gaps():
    shared = "<si><t>Subject</t></si><si><r><t>Site </t></r><r><t>Number</t></r></si>"
    styles = '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>Visit</t></is></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>U1</t></is></c><c r="B2"><v>101</v></c><c r="C2" t="str"><f>A1</f><v>calc</v></c><c r="D2" s="1"><v>45292</v></c></row>'
        '<row r="3"><c r="B3"><v>2.5</v></c><c r="C3" t="b"><v>1</v></c></row>'
    )
    name, rows = iter_sheet_rows(make(sheet, shared, styles))
    rows = list(rows)
    assert name == "Data"
    assert rows[0] == {0: "Subject", 1: "Site Number", 3: "Visit"}
    assert rows[1] == {0: "U1", 1: "101", 2: "calc", 3: "2024-01-01"}
    assert rows[2] == {1: "2.5", 2: "true"}


def test_first_sheet_follows_workbook_order():
    name, rows = iter_sheet_rows(make('<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row>', second_first=True))
    assert name == "Notes" and list(rows) == [{0: "note"}]


def test_empty_sheet_has_no_rows():
    name, rows = iter_sheet_rows(make(""))
    assert list(rows) == []


def test_header_names_drop_unnamed_and_suffix_repeats():
    assert usable_header_names(["Subject", "Unnamed: 3", None, "Site", "site", "# of Days Missing"]) == [
        "subject", None, None, "site", "site_2", "of_days_missing"
    ]


def test_corrupt_bytes_raise_bad_zip():
    # Deliberately corrupt bytes, made up for the test.
    try:
        iter_sheet_rows(b"not a zip")
    except zipfile.BadZipFile:
        return
    raise AssertionError("corrupt bytes must be reported")


def strict(book: bytes) -> bytes:
    """The same workbook with the namespaces of the format's strict variant."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            for usual, other in STRICT.items():
                text = text.replace(usual, other)
            new.writestr(name, text)
    return out.getvalue()


def test_variants_and_malformed_cells(spark):
    """Workbooks that count days from 1904 or use the strict variant are read alike; a malformed cell rejects its workbook."""
    styles = '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
    head = '<row r="1"><c r="A1" t="inlineStr"><is><t>Visit</t></is></c></row>'
    day = head + '<row r="2"><c r="A2" s="1"><v>{}</v></c></row>'
    iso = head + '<row r="2"><c r="A2" t="d"><v>2024-01-01T00:00:00</v></c></row>'
    books = {
        "usual": make(day.format(45292), styles=styles),
        "mac": make(day.format(45292 - 1462), styles=styles, settings='<workbookPr date1904="1"/>'),
        "strict": strict(make(day.format(45292), styles=styles)),
        "iso": strict(make(iso)),
        "index": make(head + '<row r="2"><c r="A2" t="s"><v>x</v></c></row>'),
        "reference": make(head + '<row r="2"><c r="?"><v>1</v></c></row>'),
    }
    files = spark.createDataFrame([(k, bytearray(v)) for k, v in books.items()], "path string, content binary")
    rows = decode_sheet(files).collect()
    good = {"usual", "mac", "strict", "iso"}
    assert {r.path: r.cells for r in rows if r.row_number == 1} == dict.fromkeys(good, {"visit": "2024-01-01"})
    assert sorted(r.path for r in rows if r.error) == ["index", "reference"] and len(rows) == 2 * len(good) + 2
    assert {r.path for r in sheet_profile(files).collect()} == good


def test_long_sheets_are_checked_before_any_row(spark, monkeypatch):
    monkeypatch.setattr(workbook, "ROWS_PER_BATCH", 3)
    rows = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>' for n in range(1, 9))
    bad = rows + '<row r="9"><c r="A9" t="s"><v>x</v></c></row>'
    assert [n for n, _, _ in workbook.Workbook.open(make(rows)).sound_rows("xl/worksheets/data.xml")] == list(range(1, 9))
    try:
        workbook.Workbook.open(make(bad)).sound_rows("xl/worksheets/data.xml")
    except ValueError:
        return
    raise AssertionError("a malformed cell must be reported before the first row")
