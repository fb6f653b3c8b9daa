"""Reading CSV files and workbooks from paths, and writing cleaned tables and reports.

`read_csv` uses Spark's own CSV reader, so a large file is split across many
tasks; header names, missing-value tokens and column types then follow the
same rules as uploaded files (one aggregation picks every column's type).
Workbooks are read from a folder with the `binaryFile` source and decoded one
file per task.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.kinds import col
from tablescope.operators import cleaning
from tablescope.sources.sinks import write_csv_folder
from tablescope.sources.uploads import INTEGER_PATTERN, NA_TOKENS, NUMBER_PATTERN, header_names

SPARK_TYPES = {"bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string",
               "timestamp": "timestamp_ntz"}


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to `bigint`, `double` or `boolean` when all their present values allow it.

    One aggregation counts, per column, the present values that are not
    integers, not numbers and not true/false; a column without any present
    value becomes `double`. Integers that 64 bits cannot hold stay text, with
    all their digits.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = col(c)
        aggs += [
            F.count(v).alias(f"p{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNull()).alias(f"o{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(NUMBER_PATTERN)).alias(f"d{i}"),
            F.count_if(v.isNotNull() & ~F.lower(v).isin("true", "false")).alias(f"b{i}"),
        ]
    row = df.agg(*aggs).first()
    exprs = []
    for i, c in enumerate(df.columns):
        if row[f"p{i}"] == 0 or (row[f"i{i}"] > 0 and row[f"d{i}"] == 0):
            kind = "double"
        elif row[f"i{i}"] == 0:
            kind = "bigint" if row[f"o{i}"] == 0 else "string"
        elif row[f"b{i}"] == 0:
            kind = "boolean"
        else:
            kind = "string"
        v = col(c) if kind != "boolean" else F.lower(col(c))
        exprs.append((v.try_cast(kind) if kind != "string" else v).alias(c))
    return df.select(*exprs)


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headered CSV file (or folder of files with one header) as a typed DataFrame.

    Cells are not trimmed; the empty string and the usual missing-value tokens
    read as NULL; a blank header becomes `Unnamed: <i>` and a repeated one
    gets `.1`, `.2`…; dates stay text. Short records end in NULLs; a record
    with more fields than the header is an error, as is a line break inside
    quotes unless `multi_line` is set.
    """
    reader = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
        .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8")
    )
    names = reader.csv(path).columns
    first = spark.read.text(path).where("trim(value) <> ''").first()
    if first is not None:
        found = header_names(next(csv.reader([first["value"].lstrip("\ufeff")])))
        if len(found) == len(names):
            names = found
        elif not multi_line:
            raise ValueError(f"the header of {path} has a line break: read it with multi_line=True")
    if not names:
        return reader.csv(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    if not multi_line and not spark.read.text(path).where(quotes % 2 == 1).isEmpty():
        raise ValueError(f"{path} has line breaks inside quotes: read it with multi_line=True")
    places = [f"c{i}" for i in range(len(names))]
    schema = ", ".join(f"{p} string" for p in [*places, "_record"])
    fields = reader.option("columnNameOfCorruptRecord", "_record").schema(schema).csv(path)  # set where the number of fields differs
    unquoted = F.regexp_replace("_record", r'"(?:[^"]|"")*+"', "")
    too_long = F.raise_error(F.lit(f"a record of {path} has more fields than the header")).cast("string")
    checked = F.when(F.size(F.split(unquoted, ",")) > len(names), too_long).otherwise(F.col(places[0]))
    raw = fields.select(checked, *places[1:]).toDF(*names)
    missing = [F.when(col(c).isin(*NA_TOKENS) | (col(c) == ""), None).otherwise(col(c)).alias(c) for c in raw.columns]
    return infer_types(raw.select(*missing))


def _binary_uploads(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        "content",
    )


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet of every workbook under `path`, in long form.

    `(file_name, row_no, col_no, column_name, text, number, ts)`: one row per
    present data cell, under the header row's names.
    """
    from tablescope.sources.uploads import workbook_cells

    uploads = _binary_uploads(spark, path)
    cells = workbook_cells(uploads)
    names = cells.where(F.col("row_no") == 0).select("file_id", F.posexplode("names").alias("col_no", "column_name"))
    data = cells.where(F.col("row_no") >= 2).select(
        "file_id", (F.col("row_no") - 1).alias("row_no"), "col_no", "text", "number", "ts"
    )
    return (
        data.join(names, ["file_id", "col_no"])
        .join(uploads.select("file_id", "file_name"), "file_id")
        .select("file_name", "row_no", "col_no", "column_name", "text", "number", "ts")
    )


def _read_workbook_table(spark: SparkSession, path: str) -> DataFrame:
    """One workbook's first sheet as a typed wide table (columns bounded by the header width)."""
    from tablescope.operators import uploaded

    u = uploaded.decode(_binary_uploads(spark, path))
    info = u.files.where(F.col("status") == "ok").select("names", "n_rows").first()
    if info is None:
        raise ValueError(f"{path} is not a readable workbook")
    names = info["names"]
    kinds = {r["position"]: r["kind"] for r in u.columns.collect()}
    wide = (
        u.cells.groupBy("row_no").pivot("position", list(range(len(names)))).agg(F.first("cell"))
        if names else u.cells.select("row_no")
    )
    wide = spark.range(1, info["n_rows"] + 1).withColumnRenamed("id", "row_no").join(wide, "row_no", "left")  # blank rows count
    return wide.select(
        *[col(str(i)).try_cast(SPARK_TYPES[kinds.get(i, "double")]).alias(n) if kinds.get(i) != "string"
          else col(str(i)).alias(n) for i, n in enumerate(names)]
    )


def ingest(spark: SparkSession, path: str, auto_clean: bool = True) -> DataFrame:
    """Read a file with the reader its name calls for (`.csv` in any case, else a workbook), then clean it."""
    df = read_csv(spark, path) if path.lower().endswith(".csv") else _read_workbook_table(spark, path)
    return cleaning.clean(df) if auto_clean else df


def cleaned_name(file_name: str) -> str:
    """`cleaned_<name up to its first dot>.csv`."""
    base = os.path.basename(file_name)
    return f"cleaned_{base.split('.', 1)[0]}.csv"


def write_cleaned(df: DataFrame, out_dir: str, file_name: str) -> str:
    """Write a cleaned table as a headered CSV folder named after the source file."""
    return write_csv_folder(df, os.path.join(out_dir, cleaned_name(file_name)))


def write_quality_report(report: DataFrame, path: str) -> str:
    """Write the one-row quality report as a headered CSV folder."""
    return write_csv_folder(report, path)
