"""Round trips through the CSV, JSON, workbook and catalog writers and readers."""

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from agrolens.schemas import FARMERS
from agrolens.sources.files import read_typed_csv, write_csv, write_json_document
from agrolens.sources.inference import read_inferred_csv
from agrolens.sources.workbook import decode_sheet, read_workbooks

D = dt.date


def _scratch():
    return tempfile.mkdtemp(prefix="agrolens-io-", dir="/tmp")


def test_typed_csv_round_trip_keeps_awkward_text(spark):
    rows = [
        ("C1", "North, East", ' "quoted" ', 1.25, "None", D(2025, 1, 2), "True"),
        ("C2", None, "\tpadded  ", 0.2, "", D(2026, 4, 30), None),
        ("C3", "Cox's Bazar", "line\nbreak", 15.0, "Mølleby", None, "x"),
    ]
    df = spark.createDataFrame(rows, FARMERS)
    path = os.path.join(_scratch(), "farmers_csv")
    write_csv(df, path)
    back = read_typed_csv(spark, path, FARMERS)
    assert sorted(back.collect()) == sorted(df.collect())
    write_csv(df, path)
    assert read_typed_csv(spark, path, FARMERS).count() == 3


def test_large_csv_files_are_split_without_line_breaks(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "concat('a \"quoted\", text ', id) AS text")
    write_csv(rows.coalesce(1), str(tmp_path / "csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole = read_typed_csv(spark, str(tmp_path / "csv"), rows.schema)
        split = read_typed_csv(spark, str(tmp_path / "csv"), rows.schema, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        assert sorted(split.collect()) == sorted(whole.collect()) == sorted(rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_inferred_csv_types_and_null_tokens(spark):
    path = os.path.join(_scratch(), "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,date,label,n,x\n1,2025-01-02, Direct ,3.0,1.5\n2,2025-01-03,N/A,N/A,2\n3,,x,,\n")
    df = read_inferred_csv(spark, path, date_cols=("date",))
    types = dict(df.dtypes)
    assert types == {"id": "bigint", "date": "date", "label": "string", "n": "double", "x": "double"}
    rows = df.orderBy("id").collect()
    assert rows[0]["label"] == " Direct " and rows[0]["n"] == 3.0
    assert rows[1]["label"] is None and rows[1]["n"] is None
    assert rows[2]["date"] is None


def test_inferred_csv_keeps_long_ids_apart(spark):
    path = os.path.join(_scratch(), "ids.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("long,longer,mixed\n1234567890123456781,12345678901234567891,9007199254740993\n")
        fh.write("1234567890123456782,12345678901234567892,0.5\n-9223372036854775808,7,9007199254740992\n")
    df = read_inferred_csv(spark, path)
    assert dict(df.dtypes) == {"long": "bigint", "longer": "string", "mixed": "string"}
    assert {r["long"] for r in df.collect()} == {1234567890123456781, 1234567890123456782, -(2**63)}
    assert df.select("longer").distinct().count() == df.select("mixed").distinct().count() == 3


def test_json_document_is_one_file(spark):
    path = os.path.join(_scratch(), "summary")
    df = spark.createDataFrame([(1, 2.5)], "a long, b double")
    write_json_document(df, path)
    parts = [p for p in os.listdir(path) if p.endswith(".json")]
    assert len(parts) == 1
    assert spark.read.schema(df.schema).json(path).collect() == df.collect()


def _tiny_workbook(sheet_name: str) -> bytes:
    """A minimal workbook: shared and inline strings, a skipped cell, a boolean and a styled date serial."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    sheet = (
        f'<worksheet {ns}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>flag</t></is></c>'
        '<c r="D1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>7</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" s="1"><v>45658</v></c></row>'
        '<row r="3"><c r="A3"><v>8.5</v></c><c r="B3" t="s"><v>3</v></c></row>'
        '</sheetData></worksheet>'
    )
    strings = f'<sst {ns}><si><t>id</t></si><si><t>name</t></si><si><t>when</t></si><si><t xml:space="preserve"> padded </t></si></sst>'
    styles = f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    book = (f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="other" sheetId="2" r:id="rId9"/><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    book_rels = (f'<Relationships {rels_ns}><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                 '<Relationship Id="rId9" Type="worksheet" Target="worksheets/sheet9.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", book_rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", strings)
        zf.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def test_decode_sheet_cells():
    rows = list(decode_sheet(_tiny_workbook("sales_export"), "sales_export"))
    assert rows == [["id", "name", "flag", "when"], ["7", None, "TRUE", "2025-01-01"], ["8.5", " padded "]]
    assert list(decode_sheet(_tiny_workbook("sales_export"), "missing")) == []


def test_read_workbooks_from_folder(spark):
    folder = _scratch()
    for i in range(3):
        with open(os.path.join(folder, f"export-{i}.xlsx"), "wb") as fh:
            fh.write(_tiny_workbook("sales_export" if i < 2 else "elsewhere"))
    df = read_workbooks(spark, folder, "sales_export", ["id", "when", "absent"])
    rows = df.orderBy("source_file", "sheet_row").collect()
    assert len(rows) == 4
    assert [(r["sheet_row"], r["id"], r["when"], r["absent"]) for r in rows[:2]] == [(1, "7", "2025-01-01", None), (2, "8.5", None, None)]
    assert df.select(F.countDistinct("source_file")).first()[0] == 2
