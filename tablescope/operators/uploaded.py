"""Many uploaded tables at once, in long form.

Uploaded files have different columns, so they cannot share one DataFrame
schema. Instead every readable upload is held as long tables:

* `columns`: `(file_id, position, name, kind, n_present, n_rows)`, one row
  per column of each file;
* `cells`: `(file_id, row_no, position, cell)`, one row per present cell
  (missing cells are simply absent), with `cell` as text.

Typing, cleaning, scoring and profiling are then grouped by `file_id` and
`position`: one set of Spark jobs serves any number of uploads, and no file is
ever turned into its own DataFrame on the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.dates import DATE_FORMATS, ISO_FORMAT, parse_with
from tablescope.functions.kinds import ID_LIKE_PATTERNS
from tablescope.operators.profile import (
    CATEGORY_KEYWORDS,
    CATEGORY_MAX_DISTINCT,
    DATE_NAME_KEYWORDS,
    DATE_SHARE,
    MEASURE_KEYWORDS,
)
from tablescope.operators.quality import SCORE_WEIGHTS
from tablescope.session import materialize
from tablescope.sources.uploads import (
    INTEGER_PATTERN,
    NA_TOKENS,
    NUMBER_PATTERN,
    csv_records,
    is_csv_name,
    workbook_cells,
)

NUMERIC_KINDS = ["bigint", "double"]


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "") | c.isin(*NA_TOKENS)


@dataclass
class Uploads:
    """The decoded uploads: per-file status, per-column facts and present cells.

    `typed` holds the cells with their column's kind once they have been
    typed (see `typed_cells`), `sheets` the workbooks' cells and `records` the
    CSV files' records as decoded.
    """

    files: DataFrame
    columns: DataFrame
    cells: DataFrame
    typed: DataFrame | None = None
    sheets: DataFrame | None = None
    records: DataFrame | None = None


def csv_status(records: DataFrame) -> DataFrame:
    """Per CSV upload: `(file_id, status, problem, n_rows, n_columns, names)`."""
    per_file = records.groupBy("file_id").agg(
        F.max(F.when(F.col("record_no") == 0, F.col("fields"))).alias("names"),
        F.max(F.when(F.col("record_no") == 0, F.col("std_names"))).alias("std_names"),
        F.count_if(F.col("record_no") >= 1).alias("n_rows"),
        F.max(F.when(F.col("record_no") >= 1, F.size("fields"))).alias("widest"),
        F.max("problem").alias("problem"),
    )
    n_columns = F.size("names")
    problem = F.coalesce(
        F.col("problem"),
        F.when(F.col("widest") > n_columns, F.lit("a record has more fields than the header")),
    )
    return per_file.select(
        "file_id",
        F.when(problem.isNull(), "ok").otherwise("unreadable").alias("status"),
        problem.alias("problem"),
        F.when(problem.isNull(), F.col("n_rows")).cast("bigint").alias("n_rows"),
        F.when(problem.isNull(), n_columns).cast("int").alias("n_columns"),
        F.when(problem.isNull(), F.col("names")).alias("names"),
        F.when(problem.isNull(), F.col("std_names")).alias("std_names"),
    )


def workbook_text(number: Column) -> Column:
    """A workbook's number as text, whole ones without a decimal point."""
    whole = number == F.floor(number)
    return F.when(whole & (F.abs(number) < 2.0**63), number.cast("bigint").cast("string")).otherwise(
        number.cast("string")
    )


def workbook_status(cells: DataFrame) -> DataFrame:
    """Per workbook upload: `(file_id, status, problem, n_rows, n_columns, names, std_names)`."""
    has_value = F.col("text").isNotNull() | F.col("number").isNotNull() | F.col("ts").isNotNull()
    per_file = cells.groupBy("file_id").agg(
        F.max("problem").alias("problem"),
        F.max(F.when((F.col("row_no") >= 1) & has_value, F.col("row_no"))).alias("last_row"),
        F.max(F.when(F.col("row_no") == 0, F.col("names"))).alias("names"),
        F.max(F.when(F.col("row_no") == 0, F.col("std_names"))).alias("std_names"),
    )
    ok = F.col("problem").isNull()
    return per_file.select(
        "file_id",
        F.when(ok, "ok").otherwise("unreadable").alias("status"),
        "problem",
        F.when(ok, F.greatest(F.coalesce(F.col("last_row"), F.lit(1)) - 1, F.lit(0))).cast("bigint").alias("n_rows"),
        F.when(ok, F.size("names")).cast("int").alias("n_columns"),
        F.when(ok, F.col("names")).alias("names"),
        F.when(ok, F.col("std_names")).alias("std_names"),
    )


def decode(uploads: DataFrame, keep: bool = True, readers: tuple[str, ...] = ("csv", "excel")) -> Uploads:
    """Decode uploads: statuses for all, columns and present cells for the readable ones.

    `readers` limits the work to CSV uploads, workbooks, or both. With `keep`,
    the decoded records and cells are written once to the shared folder, so
    the Python decoders run once however many jobs read them.
    """
    is_csv = is_csv_name(F.col("file_name"))
    if readers == ("csv",):
        uploads = uploads.where(is_csv)
    elif readers == ("excel",):
        uploads = uploads.where(~is_csv)
    records = csv_records(uploads)
    wcells = workbook_cells(uploads)
    if keep:
        records = materialize(records, "upload-records")
        wcells = materialize(wcells, "upload-cells")
    status = csv_status(records).unionByName(workbook_status(wcells))
    files = uploads.select(
        "file_id", "file_name", "uploaded_at",
        F.when(is_csv_name(F.col("file_name")), "csv").otherwise("excel").alias("reader"),
    ).join(status, "file_id", "left")
    if keep:
        # One row per upload, read by every later step: write it once.
        files = materialize(files, "upload-files")
    ok = files.where(F.col("status") == "ok").select("file_id", "n_rows", "n_columns", "names")

    csv_cells = (
        records.where(F.col("record_no") >= 1)
        .join(ok.select("file_id", "n_columns"), "file_id")
        .select(
            "file_id",
            F.col("record_no").alias("row_no"),
            F.posexplode(F.slice("fields", 1, F.col("n_columns"))).alias("position", "cell"),
        )
        .where(~_missing(F.col("cell")))
        .select("file_id", "row_no", "position", "cell", F.lit(False).alias("is_ts"))
    )
    book_cells = (
        wcells.where(F.col("row_no") >= 2)
        .join(ok.select("file_id", "n_columns"), "file_id")
        .where(F.col("col_no") < F.col("n_columns"))
        .select(
            "file_id",
            (F.col("row_no") - 1).alias("row_no"),
            F.col("col_no").alias("position"),
            F.coalesce(
                F.col("text"), workbook_text(F.col("number")),
                F.date_format("ts", "yyyy-MM-dd HH:mm:ss"),
            ).alias("cell"),
            F.col("ts").isNotNull().alias("is_ts"),
        )
        .where(~_missing(F.col("cell")))
    )
    cells = csv_cells.unionByName(book_cells)

    kinds = cells.groupBy("file_id", "position").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(~F.col("cell").rlike(INTEGER_PATTERN)).alias("not_int"),
        F.count_if(~F.col("cell").rlike(NUMBER_PATTERN)).alias("not_num"),
        F.count_if(~F.lower("cell").isin("true", "false")).alias("not_bool"),
        F.count_if(~F.col("is_ts")).alias("not_ts"),
    )
    header = ok.select(
        "file_id", "n_rows", F.posexplode("names").alias("position", "name"),
    )
    kind = (
        F.when(F.coalesce(F.col("n_present"), F.lit(0)) == 0, "double")
        .when(F.col("not_ts") == 0, "timestamp")
        .when(F.col("not_int") == 0, "bigint")
        .when(F.col("not_num") == 0, "double")
        .when(F.col("not_bool") == 0, "boolean")
        .otherwise("string")
    )
    columns = header.join(kinds, ["file_id", "position"], "left").select(
        "file_id", "position", "name", kind.alias("kind"),
        F.coalesce(F.col("n_present"), F.lit(0)).cast("bigint").alias("n_present"), "n_rows",
    )
    u = Uploads(files, columns, cells, sheets=wcells, records=records)
    if keep:
        # Every report reads the typed cells several times: type them once.
        u.typed = materialize(_typed(u), "upload-typed-cells")
    return u


def typed_cells(u: Uploads) -> DataFrame:
    """Cells with their column's kind; `value` is the comparable form (integers keep all digits, other numbers are doubles)."""
    return u.typed if u.typed is not None else _typed(u)


def _typed(u: Uploads) -> DataFrame:
    kinds = u.columns.select("file_id", "position", "kind")
    cells = u.cells.join(kinds, ["file_id", "position"])
    number = F.col("cell").try_cast("double")
    integer = F.coalesce(F.col("cell").try_cast("decimal(38,0)").cast("string"), F.trim("cell"))
    value = F.when(F.col("kind") == "bigint", integer).when(F.col("kind") == "double", (number + F.lit(0.0)).cast("string")).when(
        F.col("kind") == "boolean", F.lower("cell")
    ).otherwise(F.col("cell"))
    return cells.select("file_id", "row_no", "position", "kind", "cell", value.alias("value"),
                        F.when(F.col("kind").isin(*NUMERIC_KINDS), number).alias("number"))


def column_stats(u: Uploads) -> DataFrame:
    """Per (file, column): kind, counts, moments, distinct values, and the date format that fits most values with their number."""
    t = typed_cells(u)
    date_counts = [F.count_if((F.col("kind") == "string") & parse_with(F.col("cell"), f.name).isNotNull())
                   for f in DATE_FORMATS]
    best = F.greatest(*(F.struct(n.alias("n"), F.lit(-i).alias("i")) for i, n in enumerate(date_counts)))
    per_col = t.groupBy("file_id", "position").agg(
        F.count_distinct("value").alias("n_distinct"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("sd"),
        F.var_samp("number").alias("variance"),
        F.min("number").alias("lo"),
        F.max("number").alias("hi"),
        best.alias("_dates"),
    )
    formats = F.array(*(F.lit(f.name) for f in DATE_FORMATS))
    n_dates = F.coalesce("_dates.n", F.lit(0))
    return u.columns.join(per_col, ["file_id", "position"], "left").select(
        "file_id", "position", "name", "kind", "n_present", "n_rows",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "mean", "sd", "variance", "lo", "hi",
        F.when(F.col("kind") == "timestamp", F.col("n_present")).otherwise(n_dates).alias("n_dates"),
        F.when(F.col("kind") == "timestamp", ISO_FORMAT).when(n_dates > 0, F.element_at(formats, 1 - F.col("_dates.i"))).alias("date_format"),
    )


def _rows(u: Uploads) -> DataFrame:
    """One row per present data row: `(file_id, row_no, r)` with r the sorted (position, value) pairs."""
    return typed_cells(u).groupBy("file_id", "row_no").agg(
        F.array_sort(F.collect_list(F.struct("position", "value"))).alias("r")
    )


def distinct_rows(u: Uploads) -> DataFrame:
    """Per file: `(file_id, n_distinct_rows)`; rows with no present cell are all equal to each other."""
    rows = _rows(u)
    per_file = rows.groupBy("file_id").agg(
        F.count_distinct("r").alias("distinct_present"), F.count(F.lit(1)).alias("present_rows")
    )
    files = u.files.where(F.col("status") == "ok").select("file_id", "n_rows")
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        (F.coalesce("distinct_present", F.lit(0))
         + F.when(F.col("n_rows") > F.coalesce("present_rows", F.lit(0)), 1).otherwise(0)).alias("n_distinct_rows"),
    )


def quality_reports(u: Uploads) -> DataFrame:
    """Per readable upload: the five quality scores, computed for all files together."""
    stats = column_stats(u)
    banded = stats.where(
        F.col("kind").isin(*NUMERIC_KINDS) & (F.col("n_present") >= 2) & (F.col("sd") > 0) & (F.col("lo") < F.col("hi"))
    ).select("file_id", "position", (F.col("mean") - 4 * F.col("sd")).alias("b_lo"),
             (F.col("mean") + 4 * F.col("sd")).alias("b_hi"))
    inside = (
        typed_cells(u).join(banded, ["file_id", "position"])
        .groupBy("file_id", "position")
        .agg(F.count_if(F.col("number").between(F.col("b_lo"), F.col("b_hi"))).alias("n_inside"))
    )
    per_col = stats.join(inside, ["file_id", "position"], "left")
    numeric = F.col("kind").isin(*NUMERIC_KINDS)
    validity = F.when(F.col("n_inside").isNotNull(), 100.0 * F.col("n_inside") / F.col("n_present")).otherwise(100.0)
    consistency = F.when(F.col("kind") != "string", 100.0).otherwise(
        F.when(F.col("n_rows") > 0, 100.0 * F.col("n_dates") / F.col("n_rows")).otherwise(100.0)
    )
    per_file = per_col.groupBy("file_id").agg(
        F.sum("n_present").alias("present"),
        F.count(F.lit(1)).alias("n_columns"),
        F.first("n_rows").alias("n_rows"),
        F.avg(consistency).alias("consistency"),
        F.avg(F.when(numeric, validity)).alias("validity"),
    )
    files = u.files.where(F.col("status") == "ok").select("file_id", "file_name", "n_rows")
    joined = files.join(per_file.drop("n_rows"), "file_id", "left").join(distinct_rows(u), "file_id", "left")
    cells = F.col("n_rows") * F.coalesce("n_columns", F.lit(0))
    completeness = F.when(cells > 0, 100.0 * F.col("present") / cells).otherwise(0.0)
    uniqueness = F.when(
        F.col("n_rows") > 0, 100.0 * (1 - (F.col("n_rows") - F.col("n_distinct_rows")) / F.col("n_rows"))
    ).otherwise(100.0)
    consistency_f = F.when((F.col("n_rows") > 0) & (F.col("n_columns") > 0), F.col("consistency")).otherwise(100.0)
    validity_f = F.coalesce(F.col("validity"), F.lit(100.0))
    w = SCORE_WEIGHTS
    scored = joined.select(
        "file_id", "file_name", completeness.alias("c"), uniqueness.alias("u"), consistency_f.alias("k"),
        validity_f.alias("v"),
    )
    overall = F.col("c") * w["completeness"] + F.col("u") * w["uniqueness"] + F.col("k") * w["consistency"] + \
        F.col("v") * w["validity"]
    return scored.select(
        "file_id", "file_name",
        F.bround("c", 1).alias("completeness"), F.bround("u", 1).alias("uniqueness"),
        F.bround("k", 1).alias("consistency"), F.bround("v", 1).alias("validity"),
        F.bround(overall, 1).alias("overall"),
    )


def table_kpis(u: Uploads) -> DataFrame:
    """Per readable upload: rows, columns and the summed per-column distinct counts."""
    stats = column_stats(u)
    per_file = stats.groupBy("file_id").agg(F.sum("n_distinct").alias("distinct_total"))
    return u.files.where(F.col("status") == "ok").join(per_file, "file_id", "left").select(
        "file_id", "file_name", "n_rows", "n_columns",
        F.coalesce("distinct_total", F.lit(0)).cast("bigint").alias("distinct_total"),
    )


def _keyword_rank(name: Column, keywords: list[str]) -> Column:
    ranks = [F.when(F.lower(name).contains(k), F.lit(i)) for i, k in enumerate(keywords)]
    return F.least(*ranks)


def id_like(name: Column) -> Column:
    out = F.lit(False)
    for p in ID_LIKE_PATTERNS:
        out = out | F.lower(name).contains(p)
    return out


def chart_recommendations(u: Uploads, stats: DataFrame | None = None) -> DataFrame:
    """Per readable upload, on its standard column names: roles and the eight chart suggestions.

    `stats` spares a pass where `column_stats` are at hand.
    """
    std = u.files.where(F.col("status") == "ok").select(
        "file_id", F.posexplode("std_names").alias("position", "std_name")
    )
    s = (column_stats(u) if stats is None else stats).join(std, ["file_id", "position"])
    numeric = F.col("kind").isin(*NUMERIC_KINDS) & ~id_like(F.col("std_name"))
    text = (F.col("kind") == "string") & ~id_like(F.col("std_name"))
    is_date = (F.col("kind").isin("string", "timestamp")) & (F.col("n_dates") > DATE_SHARE * F.col("n_rows")) & (
        F.col("n_dates") > 0
    )
    m_rank = _keyword_rank(F.col("std_name"), MEASURE_KEYWORDS)
    c_rank = _keyword_rank(F.col("std_name"), CATEGORY_KEYWORDS)
    d_rank = F.when(_keyword_rank(F.col("std_name"), DATE_NAME_KEYWORDS).isNotNull(), 0).otherwise(1)
    per_file = s.groupBy("file_id").agg(
        F.min(F.when(numeric & m_rank.isNotNull(), F.struct(m_rank, F.col("position"), F.col("std_name"))))
        .alias("kw_measure"),
        F.min(F.when(numeric, F.struct((-F.coalesce("variance", F.lit(float("-inf")))).alias("nv"),
                                       F.col("position"), F.col("std_name")))).alias("var_measure"),
        F.sort_array(F.collect_list(F.when(numeric, F.struct("position", "std_name")))).alias("numeric"),
        F.min(F.when(text & c_rank.isNotNull(), F.struct(c_rank, F.col("position"), F.col("std_name"))))
        .alias("kw_category"),
        F.min(F.when(text & (F.col("n_distinct") <= CATEGORY_MAX_DISTINCT),
                     F.struct((-F.col("n_distinct")).alias("nd"), F.col("position"), F.col("std_name"))))
        .alias("small_category"),
        F.min(F.when(text, F.struct((-F.col("n_distinct")).alias("nd"), F.col("position"), F.col("std_name"))))
        .alias("any_category"),
        F.min(F.when(is_date, F.struct(d_rank.alias("dr"), F.col("position"), F.col("std_name"))))
        .alias("date"),
    )
    measure = F.coalesce(F.col("kw_measure.std_name"), F.col("var_measure.std_name"))
    second = F.try_element_at(F.filter(F.col("numeric"), lambda c: c["std_name"] != measure), F.lit(1))["std_name"]
    category = F.coalesce(F.col("kw_category.std_name"), F.col("small_category.std_name"),
                          F.col("any_category.std_name"))
    date = F.col("date.std_name")
    n0 = F.try_element_at(F.col("numeric"), F.lit(1))["std_name"]
    n1 = F.try_element_at(F.col("numeric"), F.lit(2))["std_name"]

    def pair(chart: str, x: Column, y: Column, ok: Column) -> Column:
        return F.struct(F.lit(chart).alias("chart"), F.when(ok, x).alias("x"), F.when(ok, y).alias("y"))

    none = F.lit(None).cast("string")
    charts = F.array(
        pair("line", date, measure, date.isNotNull() & measure.isNotNull()),
        pair("area", date, measure, date.isNotNull() & measure.isNotNull()),
        pair("bar", category, measure, category.isNotNull() & measure.isNotNull()),
        pair("box", category, measure, category.isNotNull() & measure.isNotNull()),
        pair("scatter", measure, second, measure.isNotNull() & second.isNotNull()),
        pair("histogram", measure, none, measure.isNotNull()),
        pair("pie", category, none, category.isNotNull()),
        pair("heatmap", n0, n1, n1.isNotNull()),
    )
    return per_file.select(
        "file_id", measure.alias("main_measure"), second.alias("second_measure"),
        category.alias("main_category"), date.alias("preferred_date"), F.inline(charts),
    )


__all__ = [
    "Uploads", "decode", "quality_reports", "table_kpis", "chart_recommendations", "column_stats",
]
