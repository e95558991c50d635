"""Decode Excel workbooks (Office Open XML) on the executors.

Each workbook's bytes are opened with `zipfile` inside the task that holds them, and its sheets are
read row by row, so no file passes through Spark's driver. Rows keep every cell as text in a map keyed
by the normalised header, which gives all workbooks one schema; typed feeds are projections of that map.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import chain, islice
from xml.etree.ElementTree import fromstring, iterparse
from xml.parsers import expat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterisk.functions.cleaning import blank_to_null
from siterisk.operators.feeds import FEEDS, FeedSpec
from siterisk.sources.archives import DAMAGED
from siterisk.sources.expand import expand_files
from siterisk.sources.listing import normalize_name

SHEET_COLUMNS = "sheet string, row_number long, headers array<string>, cells map<string,string>, dates array<string>, error string"
PROFILE_COLUMNS = "sheet_index int, sheet_name string, headers array<string>, data_rows long"
ROWS_PER_BATCH = 20000
#: What reading a damaged or locked workbook raises.
UNREADABLE = (*DAMAGED, KeyError, SyntaxError, expat.ExpatError)

# Built-in number formats that display dates or times (ECMA-376 Part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])
#: Day 0 of a workbook that counts from 1900, and of one that counts from 1904.
_EPOCHS = {False: dt.datetime(1899, 12, 30), True: dt.datetime(1904, 1, 1)}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref)
    if not letters:
        raise ValueError(f"cell reference {ref!r}")
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el, ns: str) -> str:
    """Plain or formatted text, without the reading aids that some languages add."""
    return "".join(t.text or "" for path in (f"{ns}t", f"{ns}r/{ns}t") for t in el.findall(path))


def _sheets(z: zipfile.ZipFile, book, ns: str) -> list[tuple[str, str]]:
    """Name and part path of each sheet, in the order in which the workbook lists them."""
    targets = {}
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        targets = {rel.get("Id"): rel.get("Target") for rel in fromstring(z.read("xl/_rels/workbook.xml.rels"))}
    found = []
    for n, sheet in enumerate(book.iterfind(f"{ns}sheets/{ns}sheet"), start=1):
        link = next((v for k, v in sheet.items() if k.endswith("}id")), None)
        target = targets.get(link, f"worksheets/sheet{n}.xml")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        found.append((sheet.get("name", ""), path))
    return found


def _shared_strings(z: zipfile.ZipFile, ns: str) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as fh:
        for _, el in iterparse(fh):
            if el.tag == f"{ns}si":
                out.append(_text(el, ns))
                el.clear()
    return out


def _date_styles(z: zipfile.ZipFile, ns: str) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = fromstring(z.read("xl/styles.xml"))
    custom = set()
    fmts = root.find(f"{ns}numFmts")
    if fmts is not None:
        for f in fmts:
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
            if re.search(r"[ymdhs]", code):
                custom.add(int(f.get("numFmtId")))
    xfs = root.find(f"{ns}cellXfs")
    styles = set()
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or fid in custom:
                styles.add(i)
    return styles


def _date_text(when: dt.datetime) -> str:
    return when.date().isoformat() if when.time() == dt.time(0) else when.isoformat(sep=" ")


def _serial_to_text(v: str, epoch: dt.datetime) -> str:
    try:
        return _date_text(epoch + dt.timedelta(days=float(v)))
    except (ValueError, OverflowError):  # no date that a calendar knows
        return v


def _iso_to_text(v: str) -> str:
    try:
        return _date_text(dt.datetime.fromisoformat(v.strip()).replace(tzinfo=None))
    except ValueError:
        return v


def _number_text(v: str) -> str:
    """Spreadsheet numbers as plain text: no exponent, and no fraction for whole numbers."""
    if v.isdigit():
        return v
    try:
        return f"{Decimal(repr(float(v))):f}".removesuffix(".0")
    except ValueError:
        return v


@dataclass
class Workbook:
    """An open workbook whose parts are all known to be whole.

    `ns` is the namespace of its elements, which tells the strict variant of the format from the usual one.
    """

    parts: zipfile.ZipFile
    ns: str
    epoch: dt.datetime
    sheets: list[tuple[str, str]]
    strings: list[str]
    date_styles: set[int]

    @classmethod
    def open(cls, content: bytes) -> Workbook:
        """Reads every part once before any row is given out: a damaged workbook raises here, not half-way."""
        z = zipfile.ZipFile(io.BytesIO(content))
        for info in z.infolist():
            with z.open(info) as part:
                if info.filename.endswith((".xml", ".rels")):
                    expat.ParserCreate().ParseFile(part)
                while part.read(1 << 20):  # the end of a part brings the check of its sum
                    pass
        book = fromstring(z.read("xl/workbook.xml"))
        ns = book.tag.removesuffix("workbook")
        settings = book.find(f"{ns}workbookPr")
        from_1904 = settings is not None and settings.get("date1904", "0") in ("1", "true")
        return cls(z, ns, _EPOCHS[from_1904], _sheets(z, book, ns), _shared_strings(z, ns), _date_styles(z, ns))

    def find(self, sheet: int | str) -> tuple[str, str | None]:
        """Name and part of a sheet by its name or its index from 0; no part if there is none."""
        if isinstance(sheet, str):
            return sheet, dict(self.sheets).get(sheet)
        return self.sheets[sheet] if sheet < len(self.sheets) else ("", None)

    def _cell(self, c) -> tuple[str | None, bool]:
        """A cell's text, and whether it is a date."""
        kind, v = c.get("t", "n"), c.find(f"{self.ns}v")
        if kind == "inlineStr":
            text = c.find(f"{self.ns}is")
            return (None if text is None else _text(text, self.ns)), False
        if v is None or v.text is None or kind == "e":
            return None, False
        if kind == "s":
            return (self.strings[int(v.text)] if int(v.text) < len(self.strings) else None), False
        if kind == "b":
            return ("true" if v.text.strip() == "1" else "false"), False
        if kind == "str":
            return v.text, False
        if kind == "d":
            return _iso_to_text(v.text), True
        if int(c.get("s", "0")) in self.date_styles:
            return _serial_to_text(v.text, self.epoch), True
        return _number_text(v.text), False

    def rows(self, part: str | None) -> Iterator[tuple[int, dict[int, str], set[int]]]:
        """Row number from 1, {column index: cell text} without empty cells, and the columns that hold dates."""
        if part is None or part not in self.parts.namelist():
            return
        number = 0
        with self.parts.open(part) as fh:
            for _, el in iterparse(fh):
                if el.tag != f"{self.ns}row":
                    continue
                number = int(el.get("r", number + 1))
                cells, dates, at = {}, set(), -1
                for c in el.iterfind(f"{self.ns}c"):
                    at = _col_index(c.get("r")) if c.get("r") else at + 1
                    value, is_date = self._cell(c)
                    if value:
                        cells[at] = value
                        if is_date:
                            dates.add(at)
                yield number, cells, dates
                el.clear()

    def sound_rows(self, part: str | None) -> Iterator[tuple[int, dict[int, str], set[int]]]:
        """The same rows, once all are known to be well-formed. A sheet of many rows is read twice for that, not held."""
        rows = self.rows(part)
        held = list(islice(rows, ROWS_PER_BATCH))
        if len(held) < ROWS_PER_BATCH:
            return iter(held)
        for _ in rows:
            pass
        return self.rows(part)


def iter_sheet_rows(content: bytes, sheet: int | str = 0) -> tuple[str, Iterator[dict[int, str]]]:
    """A sheet's name and its rows as {column index: cell text}; blank cells are absent."""
    book = Workbook.open(content)
    name, part = book.find(sheet)
    return name, (cells for _, cells, _ in book.rows(part))


def _row_of(cells: dict[int, str]) -> list[str]:
    """Cells from the first column to the last filled one, blank ones as empty text."""
    return [cells.get(i, "") for i in range(max(cells, default=-1) + 1)]


def usable_header_names(raw: list[str | None]) -> list[str | None]:
    """Normalised header per position; unnamed or blank become None; repeats get `_2`, `_3`."""
    seen: dict[str, int] = {}
    out: list[str | None] = []
    for h in raw:
        n = normalize_name(h or "")
        if n == "" or n.startswith("unnamed"):
            out.append(None)
            continue
        seen[n] = seen.get(n, 0) + 1
        out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    return out


def decode_sheet(files: DataFrame, sheet: int | str = 0, columns: dict[str, str] | None = None) -> DataFrame:
    """The rows of one sheet of each workbook in `content`, beside the file's other columns.

    The row with `row_number` 0 holds the raw `headers`, an empty array for an empty or absent sheet. Each
    later one holds the filled `cells` of a row, numbered from 1 below the header, by normalised header, and
    the names of those that are `dates`; wholly blank rows are left out. `columns` renames headers and drops
    the others: of several with one name, the first filled cell counts. A damaged workbook gives one row
    with its `error` and nothing else.
    """

    def read(content: bytes) -> Iterator[list[tuple]]:
        try:
            book = Workbook.open(content)
            name, part = book.find(sheet)
            rows = book.sound_rows(part)
        except UNREADABLE as exc:
            yield [(None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
            return
        raw: list[str] = []
        out = []
        first = next(rows, None)
        if first and first[0] == 1:
            raw = _row_of(first[1])
        elif first:
            rows = chain([first], rows)
        yield [(name, 0, raw, None, None, None)]
        names = usable_header_names(raw)
        if columns is not None:
            names = [columns.get(n) for n in names]
        for number, cells, dates in rows:
            filled = {i: v for i, v in sorted(cells.items()) if v.strip()}
            if not filled:
                continue
            mapped, dated = {}, []
            for i, v in filled.items():
                key = names[i] if i < len(names) else None
                if key and key not in mapped:
                    mapped[key] = v
                    if i in dates:
                        dated.append(key)
            out.append((name, number - 1, None, list(mapped.items()), dated, None))
            if len(out) >= ROWS_PER_BATCH:
                yield out
                out = []
        if out:
            yield out

    return expand_files(files, read, SHEET_COLUMNS)


def sheet_profile(files: DataFrame) -> DataFrame:
    """Every sheet of every workbook: index from 0, exact name, raw headers and filled rows below them.

    A damaged workbook has no rows; `decode_sheet` tells what is wrong with it.
    """

    def read(content: bytes) -> Iterator[list[tuple]]:
        found = []
        try:
            book = Workbook.open(content)
            for index, (name, part) in enumerate(book.sheets):
                headers, filled = [], 0
                for number, cells, _ in book.rows(part):
                    if number == 1:
                        headers = _row_of(cells)
                    else:
                        filled += bool(cells)
                found.append((index, name, headers, filled))
        except UNREADABLE:
            return
        if found:
            yield found

    return expand_files(files, read, PROFILE_COLUMNS)


def workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Every workbook below `root/<study folder>/`, lock files aside; file_id is a hash of the path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(root)
    path = F.regexp_replace("path", "^[a-z]+:", "")
    named = files.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("study_folder"),
        "path",
        F.regexp_extract(path, r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
    return named.where(~F.col("file_name").startswith("~$"))


def data_rows(decoded: DataFrame) -> DataFrame:
    """The rows of `decode_sheet` below the header."""
    return decoded.where(F.col("row_number") > 0)


def raw_from_cells(decoded: DataFrame, spec: FeedSpec) -> DataFrame:
    """Decoded rows of a feed's workbooks as a raw feed table: each column is the first filled of its accepted headers."""
    rows = data_rows(decoded).where(F.array_contains("feeds", spec.short))
    cell = lambda field: F.coalesce(*[blank_to_null(F.col("cells").getItem(a)) for a in field.aliases])
    return rows.select("study_folder", "file_id", *[cell(f).alias(f.aliases[0]) for f in spec.fields])


def raw_workbook_feeds(decoded: DataFrame) -> dict[str, DataFrame]:
    return {spec.table: raw_from_cells(decoded, spec) for spec in FEEDS}
