"""Reading files from paths and writing cleaned tables (files written by the tests, contents invented)."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tablescope.operators.filters import filter_months, filter_sigma, filter_weekdays, filter_years, parse_timestamps
from tablescope.operators.cleaning import impute_mean, impute_mode, select_by_kind
from tablescope.sources.files import cleaned_name, ingest, read_csv, read_workbooks, write_cleaned

from test_uploads import workbook_bytes


def test_read_csv_names_tokens_and_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "Price List.v2.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(' Unit  Price ,name,name,,flag,when\r\n1,"Tart, ""big""",a ,x,TRUE,2020-01-02\r\n'
                '2.5,NA,b,,false,2020-01-03\r\n,bun,,#N/A,True,\r\n')
    df = read_csv(spark, path)
    assert df.columns == [" Unit  Price ", "name", "name.1", "Unnamed: 3", "flag", "when"]
    assert dict(df.dtypes) == {" Unit  Price ": "double", "name": "string", "name.1": "string",
                               "Unnamed: 3": "string", "flag": "boolean", "when": "string"}
    rows = df.collect()
    assert rows[0]["name"] == 'Tart, "big"' and rows[0]["name.1"] == "a " and rows[1]["name"] is None
    assert rows[2][" Unit  Price "] is None and rows[2]["Unnamed: 3"] is None
    cleaned = ingest(spark, path)
    assert cleaned.columns == ["unit__price", "name", "name.1", "unnamed:_3", "flag", "when"]
    out = write_cleaned(cleaned, folder, "Price List.v2.csv")
    assert out.endswith("cleaned_Price List.csv") and cleaned_name("a.b.c.xlsx") == "cleaned_a.csv"
    back = spark.read.option("header", True).option("escape", '"').csv(out)
    assert back.count() == 3


def _csv(text):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_large_integers_keep_their_digits(spark):
    df = read_csv(spark, _csv("a,b\n12345678901234567,12345678901234567890\n12345678901234568,1\n"))
    assert dict(df.dtypes) == {"a": "bigint", "b": "string"}
    assert {tuple(r) for r in df.collect()} == {(12345678901234567, "12345678901234567890"), (12345678901234568, "1")}


def test_records_of_other_lengths(spark):
    assert {tuple(r) for r in read_csv(spark, _csv("a,b\n1,2\n3\n")).collect()} == {(1, 2), (3, None)}
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv(spark, _csv("a,b\n1,2\n3,4,5\n"))


def test_workbook_without_addresses_and_with_blank_rows(spark):
    rows = ["<c t='inlineStr'><is><t>id</t></is></c><c><v>2020</v></c>", "<c><v>1234567890123456</v></c><c><v>1.5</v></c>", "", "<c><v>3</v></c>"]
    sheet = "".join(f"<row>{r}</row>" for r in rows)
    source, out = zipfile.ZipFile(io.BytesIO(workbook_bytes())), io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in source.namelist():
            body = source.read(name)
            if name.startswith("xl/worksheets/"):
                body = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{sheet}</sheetData></worksheet>'
            z.writestr(name, body)
    path = os.path.join(tempfile.mkdtemp(prefix="books-"), "t.xlsx")
    with open(path, "wb") as f:
        f.write(out.getvalue())
    table = ingest(spark, path, auto_clean=False)
    assert table.columns == ["id", "2020"]
    assert sorted(map(tuple, table.collect()), key=str) == sorted([(1234567890123456, 1.5), (None, None), (3, None)], key=str)


def test_workbooks_from_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    for name in ("one.xlsx", "two.xlsx"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(workbook_bytes())
    cells = read_workbooks(spark, folder)
    assert cells.select("file_name").distinct().count() == 2
    assert cells.where(F.col("column_name") == "City").count() == 2 * 2
    table = ingest(spark, os.path.join(folder, "one.xlsx"), auto_clean=False)
    assert table.columns == ["Day", "City", "Amount"]
    assert dict(table.dtypes)["Day"] == "timestamp_ntz" and dict(table.dtypes)["Amount"] == "double"
    assert table.count() == 3


def test_single_purpose_operators(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-04", 1.0, None), (2, "2024-02-05", None, "x"), (3, "bad", 3.0, "y"), (4, None, 2.0, "x")],
        "row_id bigint, d string, v double, t string",
    )
    parsed = parse_timestamps(df, "d")
    assert parsed.count() == 2 and parsed.first()["ts"] == dt.datetime(2024, 1, 4)
    assert filter_years(parsed, "ts", [2024]).count() == 2
    assert filter_months(parsed, "ts", [2]).count() == 1
    assert filter_weekdays(parsed, "ts", [3]).count() == 1
    assert filter_sigma(df, "v").count() == 3
    assert select_by_kind(df, "numeric", include_id_like=False).columns == ["v"]
    assert sorted(r["v"] for r in impute_mean(df).collect()) == [1.0, 2.0, 2.0, 3.0]
    assert impute_mean(df).where(F.col("t").isNull()).count() == 1
    assert impute_mode(df).where(F.col("t") == "x").count() == 3


@pytest.mark.parametrize(("text", "problem"), [("a,b\n1,2\n3,4,,5\n", "more fields"), ('a,b\n1,"x\ny"\n', "multi_line")])
def test_records_that_do_not_fit_are_refused(spark, tmp_path, text, problem):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match=problem):
        read_csv(spark, str(tmp_path / "a.csv")).collect()


def test_commas_in_quotes_are_no_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n"1,2,3,4,""5"""\nx,y,z\n')
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "a.csv")).collect())) == [('1,2,3,4,"5"', None, None), ("x", "y", "z")]
