"""Read one named sheet from every workbook (.xlsx) in a folder or a table as a table of text columns.

Spark has no workbook reader, so files are listed with the ``binaryFile`` source and each file is decoded
inside a task by ``mapInPandas`` (one file per task at most, so parallelism grows with the number of
exports). Decoding streams the sheet XML with ``iterparse`` and handles shared and inline strings, cells
that are skipped in a row, booleans, and numeric cells whose style marks them as dates (written as ISO
dates). Files are packed into tasks by size like any file source. The first row of the sheet is the header; columns are matched to it by name.
"""

import datetime as _dt
import io
import itertools
import posixpath
import re
import sys
import zipfile
import zlib
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display a date or a date and time.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_EXCEL_EPOCH = _dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(zf: zipfile.ZipFile, sheet: str):
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    for s in book.findall("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            target = targets[s.get("{%s}id" % _NS["r"])]
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(zf: zipfile.ZipFile):
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(_M + "t")) for si in root.findall("m:si", _NS)]


def _date_styles(zf: zipfile.ZipFile):
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for f in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
        custom[int(f.get("numFmtId"))] = bool(re.search(r"[dy]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _cell_text(cell, shared, date_styles):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(_M + "t"))
    v = cell.find(_M + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind == "n" and cell.get("s") is not None and int(cell.get("s")) in date_styles:
        stamp = _EXCEL_EPOCH + _dt.timedelta(days=float(v.text))
        return stamp.date().isoformat() if stamp.time() == _dt.time(0) else stamp.isoformat(sep=" ")
    return v.text


def decode_sheet(content: bytes, sheet: str):
    """Yield the sheet's rows as lists of text (None for empty cells); the first row is the header."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        path = _sheet_path(zf, sheet)
        if path is None:
            return
        shared, dates = _shared_strings(zf), _date_styles(zf)
        with zf.open(path) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != _M + "row":
                    continue
                values = {}
                for pos, cell in enumerate(elem.findall(_M + "c")):
                    ref = cell.get("r")
                    values[_column_index(ref) if ref else pos] = _cell_text(cell, shared, dates)
                width = max(values) + 1 if values else 0
                yield [values.get(i) for i in range(width)]
                elem.clear()


def read_workbooks(spark: SparkSession, folder: str, sheet: str, columns, pattern: str = "*.xlsx") -> DataFrame:
    """All rows of ``sheet`` from every matching workbook in ``folder``, as text in ``columns``.

    The result is that of ``decode_workbooks``; ``source_file`` is the workbook's path.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return decode_workbooks(files.select("path", "content"), sheet, columns)


def decode_workbooks(files: DataFrame, sheet: str, columns) -> DataFrame:
    """All rows of ``sheet`` from the workbooks in ``files`` (name, content), as text in ``columns``.

    Adds ``source_file`` and ``sheet_row`` (1-based row number in the sheet, header excluded). Workbooks
    without the sheet contribute no rows; columns missing from a sheet's header are NULL. A damaged workbook
    doesn't stop the others: a row with its name and no ``sheet_row`` says that the rest of it can't be read.
    """
    # Ship this module's decoder with the tasks, so executors need only the standard library and pandas.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    columns = list(columns)
    schema = StructType(
        [StructField("source_file", StringType()), StructField("sheet_row", LongType())]
        + [StructField(c, StringType()) for c in columns]
    )

    def records(name, content):
        try:
            rows = decode_sheet(content, sheet)
            where = {title: i for i, title in enumerate(next(rows, [])) if title is not None}
            for n, row in enumerate(rows, start=1):
                yield [name, n] + [row[where[c]] if c in where and where[c] < len(row) else None for c in columns]
        except (zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError):
            yield [name, None] + [None] * len(columns)

    def decode(batches):
        for batch in batches:
            for name, content in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                found = records(name, content)
                while out := list(itertools.islice(found, 10_000)):
                    yield pd.DataFrame(out, columns=schema.fieldNames()).astype({"sheet_row": "Int64"})

    return files.mapInPandas(decode, schema)
