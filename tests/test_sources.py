import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest
from tillstar.schemas import STAGING_SCHEMA
from tillstar.sources import csv_landing
from tillstar.sources.csv_landing import read_landing, write_landing
from tillstar.sources.tables import Warehouse
from pyspark.sql import types as T

# made-up text values exercising delimiters, quotes, line breaks, spaces and non-ASCII
ODD_TEXTS = ['Smith, "Jr"', "two\nlines", "  padded  ", "Ñandú «x»", "", None, 'a""b', "tab\there"]


def _lines(spark):
    rows = []
    for i, text in enumerate(ODD_TEXTS, start=1):
        rows.append(
            (i, f"O-{i}", dt.date(2024, 1, i), dt.date(2024, 2, i), "Ground", "C-1", text, "Retail",
             "US", text, "TX", None if i % 2 else Decimal("5401.0000"), "East", "P-1", "Tools",
             "Saws", text, Decimal("12.5000"), Decimal("1.0000"), Decimal("0.1250"),
             Decimal("-2.5000"), None, text)
        )
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_csv_round_trip_is_exact(spark):
    w = Warehouse.fresh(spark, "csv_test")
    path = f"{w.root}/landing"
    df = _lines(spark)
    write_landing(df, path)
    write_landing(df, path)
    back = read_landing(spark, path, STAGING_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert '"Smith, ""Jr"""' in text and "12.5000" in text and "2024-01-01" in text


def test_csv_read_binds_by_each_files_header(spark):
    w = Warehouse.fresh(spark, "csv_order")
    path = f"{w.root}/landing"
    df = _lines(spark)
    names = STAGING_SCHEMA.names
    write_landing(df.where("row_id <= 4").select(*names), path)
    write_landing(df.where("row_id > 4").select(*reversed(names)), path, mode="append")
    back = read_landing(spark, path, STAGING_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_failed_refresh_keeps_old_contents(spark):
    w = Warehouse.fresh(spark, "snap_fail")
    table = "core_layer.t"
    w.replace(table, spark.range(5))
    bad = spark.range(3).selectExpr("cast(assert_true(id < 1) as long) as id")
    with pytest.raises(Exception):
        w.replace(table, bad)
    assert sorted(r[0] for r in w.read(table).collect()) == [0, 1, 2, 3, 4]


def _xlsx(sheet_name: str, shared: bool) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    strings = ["Row ID", "Name", "Order Date", "Ann, \"A\"", "Ünï"]
    if shared:
        sst = f'<sst {ns}>' + "".join(f"<si><t>{s.replace('&', '&amp;').replace('\"', '&quot;')}</t></si>" for s in strings) + "</sst>"

        def s(i, ref):
            return f'<c r="{ref}" t="s"><v>{i}</v></c>'
    else:
        sst = None

        def s(i, ref):
            text = strings[i].replace("&", "&amp;").replace('"', "&quot;")
            return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'

    sheet = (
        f"<worksheet {ns}><sheetData>"
        f'<row r="1">{s(0, "A1")}{s(1, "B1")}{s(2, "C1")}</row>'
        f'<row r="2"><c r="A2"><v>7</v></c>{s(3, "B2")}<c r="C2" s="1"><v>45474.5</v></c></row>'
        f'<row r="4"><c r="A4"><v>8</v></c><c r="C4" s="1"><v>45475</v></c></row>'
        f'<row r="5"></row>'
        f'<row r="6">{s(4, "B6")}</row>'
        "</sheetData></worksheet>"
    )
    styles = (f'<styleSheet {ns}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/></numFmts>'
              '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>')
    wb = (f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
          f'<sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/styles.xml", styles)
        if sst:
            z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


FIELDS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
])


def test_csv_files_are_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(csv_landing, "ROWS_PER_FILE", 3)
    path = f"{Warehouse.fresh(spark, 'csv_size').root}/landing"
    lines = _lines(spark).coalesce(1)
    write_landing(lines, path)
    assert len([f for f in os.listdir(path.removeprefix("file://")) if f.endswith(".csv")]) == -(-len(ODD_TEXTS) // 3)
    assert sorted(read_landing(spark, path, STAGING_SCHEMA).collect()) == sorted(lines.collect())


def _sheet(body: str) -> bytes:
    out, main = io.BytesIO(), "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    book = (f'<workbook xmlns="{main}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" r:id="r1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Target="s.xml"/></Relationships>')
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/s.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
    return out.getvalue()
