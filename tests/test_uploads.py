"""Upload decoding on files built by the tests (all contents invented)."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from tablescope.operators import uploaded
from tablescope.sources.published import publish_csv

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def workbook_bytes() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships {PNS}><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>Day</t></si><si><t>City</t></si><si><t>Amount</t></si>'
                                           f'<si><r><t>Port </t></r><r><t>Alvenor</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
                                    f'</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="2"/>'
                                    f'</cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {NS}><sheetData>'
                   f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
                   f'<row r="2"><c r="A2" s="1"><v>44000.5</v></c><c r="B2" t="s"><v>3</v></c><c r="C2" s="2"><v>12.5</v></c></row>'
                   f'<row r="3"><c r="A3" s="1"><v>44001</v></c><c r="C3"><v>7</v></c></row>'
                   f'<row r="4"><c r="B4" t="inlineStr"><is><t>Ebbridge</t></is></c></row>'
                   f'</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                                               f'<is><t>notes only</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def uploads_frame(spark):
    files = [
        (1, "Book.xlsx", workbook_bytes()),
        (2, "Plain.csv", b'name,price\r\n"Tart, ""big""",1500~4200\r\n\r\nbun,NA\r\n'),
        (3, "Ragged.CSV", b"a,b\n1,2\n3,4,5\n"),
        (4, "Empty.csv", b""),
        (5, "notes.txt", b"a,b\n1,2\n"),
        (6, "Truncated.xlsx", workbook_bytes()[:200]),
        (7, "Bom.csv", "﻿x;y\n1;2\n".encode("utf-8")),
        (8, "Short.csv", b" Unit  Price ,A,a,\n1,x\n2.5,y,z,\n,,,\n"),
    ]
    return spark.createDataFrame(
        [(i, n, dt.datetime(2024, 1, i), bytearray(b)) for i, n, b in files],
        "file_id bigint, file_name string, uploaded_at timestamp_ntz, content binary",
    )


def test_statuses(spark):
    u = uploaded.decode(uploads_frame(spark), keep=False)
    got = {r["file_id"]: (r["reader"], r["status"], r["n_rows"], r["n_columns"]) for r in u.files.collect()}
    assert got == {
        1: ("excel", "ok", 3, 3), 2: ("csv", "ok", 2, 2), 3: ("csv", "unreadable", None, None),
        4: ("csv", "unreadable", None, None), 5: ("excel", "unreadable", None, None),
        6: ("excel", "unreadable", None, None), 7: ("csv", "ok", 1, 1), 8: ("csv", "ok", 3, 4),
    }


def test_types_names_and_missing(spark):
    u = uploaded.decode(uploads_frame(spark), keep=False)
    cols = {(r["file_id"], r["position"]): r for r in u.columns.collect()}
    assert cols[(2, 0)]["name"] == "name" and cols[(2, 1)]["kind"] == "string"
    assert cols[(2, 1)]["n_rows"] - cols[(2, 1)]["n_present"] == 1
    assert cols[(7, 0)]["name"] == "x;y"
    assert [cols[(8, i)]["name"] for i in range(4)] == [" Unit  Price ", "A", "a", "Unnamed: 3"]
    assert cols[(8, 0)]["kind"] == "double" and cols[(8, 3)]["kind"] == "double"
    assert cols[(1, 0)]["kind"] == "timestamp" and cols[(1, 2)]["kind"] == "double"
    std = {r["file_id"]: r["std_names"] for r in u.files.where(F.col("file_id") == 8).collect()}
    assert std[8] == ["unit__price", "a", "a_2", "unnamed:_3"]
    cells = {(r["row_no"], r["position"]): r["cell"] for r in u.cells.where(F.col("file_id") == 2).collect()}
    assert cells[(1, 0)] == 'Tart, "big"' and cells[(1, 1)] == "1500~4200" and (2, 1) not in cells


def _files(spark, *contents):
    rows = [(k, f"File {k}.csv", dt.datetime(2024, 1, 1 + k), bytearray(c.encode())) for k, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, uploaded_at timestamp_ntz, content binary")


def test_publishing_takes_few_calls_per_table(spark, tmp_path, monkeypatch):
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **named: calls.append(args[0]) or send(*args, **named))

    def publish(n):
        # Invented tables of one row each.
        lines = spark.range(n).selectExpr("id file_id", "0 part", "inline(array(struct(-1L line_no, 'a' line), struct(0L line_no, string(id) line)))")
        before = len(calls)
        publish_csv(lines, spark.range(n).selectExpr("id file_id", "concat('t', id, '.csv') name"), str(tmp_path / str(n)))
        return len(calls) - before

    few, many = publish(2), publish(42)
    assert (many - few) / 40 < 20
    assert [p.name for p in (tmp_path / "42" / "t41.csv").glob("*.csv")] == ["part-00000-0.csv"]
    assert (tmp_path / "42" / "t41.csv" / "part-00000-0.csv").read_text() == "a\n41\n"
