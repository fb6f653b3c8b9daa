"""The data of the eight charts that each uploaded table opens with, for all tables together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.dates import DATE_FORMATS, parse_with
from tablescope.operators.chart_data import BOX_FIGURES, HEATMAP_BINS, HISTOGRAM_BINS
from tablescope.operators.charts import box_stats
from tablescope.operators.profile import CHART_REASONS, DATE_SHARE
from tablescope.operators.uploaded import NUMERIC_KINDS, chart_recommendations, column_stats, id_like
from tablescope.operators.uploaded_cleaning import CleanedUploads
from tablescope.session import Scratch


def _starting_columns(stats: DataFrame, roles: DataFrame) -> DataFrame:
    """(file_id, chart, x, y): positions and names of the columns that each chart of each file starts with.

    Line, bar and scatter charts start with the suggested columns, the others
    with the first that fit. Names like identifiers are passed over while there
    are others; where no column has the right kind, any column may stand in.
    """
    column = F.struct("position", "name", "date_format", F.col("kind").alias("kind"))
    numeric, text = F.col("kind").isin(*NUMERIC_KINDS), F.col("kind") == "string"
    is_date = F.col("kind").isin("string", "timestamp") & (F.col("n_dates") > DATE_SHARE * F.col("n_rows"))
    kinds = {"numbers": numeric & ~id_like(F.col("name")), "all_numbers": numeric, "groups": text & ~id_like(F.col("name")), "all_texts": text, "dates": is_date, "every": F.lit(True)}
    lists = stats.groupBy("file_id").agg(*(F.array_sort(F.collect_list(F.when(fits, column))).alias(name) for name, fits in kinds.items()))

    def first_filled(*names: str) -> Column:
        return F.coalesce(*(F.when(F.size(n) > 0, F.col(n)) for n in names))

    def at(choices: Column, i: int) -> Column:
        return F.try_element_at(choices, F.lit(i))

    def suggested(choices: Column, role: str) -> Column:
        return F.coalesce(at(F.filter(choices, lambda c: c["name"] == F.col(role)), 1), at(choices, 1))

    days, groups, numbers = first_filled("dates", "numbers", "all_numbers", "every"), first_filled("groups", "all_texts", "every"), first_filled("numbers", "all_numbers", "every")
    pair = first_filled("numbers", "all_numbers")
    none = F.lit(None)
    charts = {
        "line": (suggested(days, "preferred_date"), suggested(numbers, "main_measure")),
        "area": (at(days, 1), at(numbers, 1)),
        "bar": (suggested(groups, "main_category"), suggested(numbers, "main_measure")),
        "scatter": (suggested(numbers, "main_measure"), suggested(numbers, "second_measure")),
        "histogram": (at(numbers, 1), none),
        "pie": (at(groups, 1), none),
        "box": (at(groups, 1), at(numbers, 1)),
        "heatmap": (F.when(F.size(pair) > 1, at(pair, 1)), at(pair, 2)),
    }
    rows = F.array(*(F.struct(F.lit(c).alias("chart"), F.lit(CHART_REASONS[c]).alias("reason"), x.alias("x"), y.cast(stats.select(column.alias("c")).schema["c"].dataType).alias("y")) for c, (x, y) in charts.items()))
    return lists.join(roles, "file_id", "left").select("file_id", F.inline(rows))


def _months(points: DataFrame) -> DataFrame:
    """Sums per month without gaps; points whose x is no date are left out."""
    parsed = F.coalesce(*(F.when(F.col("x.date_format") == f.name, parse_with(F.col("x_cell"), f.name)) for f in DATE_FORMATS))
    months = points.where("chart in ('line', 'area') and y_number is not null").select("file_id", "chart", F.trunc(parsed.cast("date"), "MM").alias("month"), "y_number")
    sums = months.where("month is not null").groupBy("file_id", "chart", "month").agg(F.sum("y_number").alias("total"))
    every = sums.groupBy("file_id", "chart").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    return every.join(sums, ["file_id", "chart", "month"], "left").select(
        "file_id", "chart", F.lit("sum").alias("series"), F.last_day("month").cast("string").alias("label"), F.lit(None).cast("double").alias("at"), F.coalesce("total", F.lit(0.0)).alias("value")
    )


def _groups(points: DataFrame) -> DataFrame:
    """Sums of bars and counts of pie slices."""
    drawn = points.where("x_cell is not null and (chart = 'pie' or chart = 'bar' and y_number is not null)")
    return drawn.groupBy("file_id", "chart", F.col("x_cell").alias("label")).agg(F.sum("y_number").alias("total"), F.count("*").cast("double").alias("n")).selectExpr(
        "file_id", "chart", "if(chart = 'pie', 'count', 'sum') as series", "label", "cast(null as double) as at", "if(chart = 'pie', n, total) as value"
    )


def _boxes(points: DataFrame) -> DataFrame:
    """The figures of each group's box, exact for groups of any size."""
    keyed = points.where("chart = 'box' and x_cell is not null").select(F.to_json(F.struct("file_id", "x_cell")).alias("key"), "y_number")
    figures = F.array(*(F.struct(F.lit(f).alias("series"), F.col(f).cast("double").alias("value")) for f in BOX_FIGURES))
    return box_stats(keyed, "key", "y_number").select(F.from_json("key", "file_id bigint, x_cell string").alias("key"), F.inline(figures)).selectExpr(
        "key.file_id", "'box' as chart", "series", "key.x_cell as label", "cast(null as double) as at", "value"
    )


def _scatters(points: DataFrame) -> DataFrame:
    """Each row's point, and the height of the least-squares line there if x varies."""
    drawn = points.where("chart = 'scatter' and x_number is not null and y_number is not null")
    lines = drawn.groupBy("file_id").agg(F.regr_slope("y_number", "x_number").alias("slope"), F.regr_intercept("y_number", "x_number").alias("intercept"))
    return drawn.join(lines, "file_id").selectExpr(
        "file_id", "chart", "inline(array(struct('point' as series, y_number as value), struct('trend' as series, intercept + slope * x_number as value)))", "row_no", "x_number"
    ).where("value is not null").selectExpr("file_id", "chart", "series", "cast(row_no as string) as label", "x_number as at", "value")


def _histograms(points: DataFrame) -> DataFrame:
    """Counts in equal-width bins, the last of which holds the largest value; `at` is a bin's lower edge."""
    drawn = points.where("chart = 'histogram' and x_number is not null")
    ends = drawn.groupBy("file_id").agg(F.min("x_number").alias("low"), ((F.max("x_number") - F.min("x_number")) / HISTOGRAM_BINS).alias("width"))
    edges = F.transform(F.sequence(F.lit(1), F.lit(HISTOGRAM_BINS - 1)), lambda i: F.col("low") + i * F.col("width"))
    bin_no = F.when(F.col("width") > 0, F.size(F.filter(edges, lambda e: e <= F.col("x_number")))).otherwise(0)
    counts = drawn.join(ends, "file_id").groupBy("file_id", bin_no.alias("bin")).agg(F.count("*").alias("n"))
    bins = ends.select("*", F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))).alias("bin"))
    return bins.join(counts, ["file_id", "bin"], "left").selectExpr(
        "file_id", "'histogram' as chart", "'count' as series", "cast(bin as string) as label", "low + bin * width as at", "cast(coalesce(n, 0) as double) as value"
    )


def _heatmaps(points: DataFrame) -> DataFrame:
    """Counts per cell that holds any row; bins are closed on the right, and a constant column is widened a little."""
    drawn = points.where("chart = 'heatmap' and x_number is not null and y_number is not null")
    ends = drawn.groupBy("file_id").agg(*(f(f"{axis}_number").alias(f"{axis}_{f.__name__}") for axis in "xy" for f in (F.min, F.max)))

    def bin_no(axis: str) -> Column:
        low, high = F.col(f"{axis}_min"), F.col(f"{axis}_max")
        pad = F.when(low == high, F.when(low == 0, 0.001).otherwise(0.001 * F.abs(low))).otherwise(0.0)
        step = (high - low + 2 * pad) / HEATMAP_BINS
        inner = F.transform(F.sequence(F.lit(1), F.lit(HEATMAP_BINS - 1)), lambda i: low - pad + i * step)
        return F.size(F.filter(inner, lambda e: e < F.col(f"{axis}_number"))).cast("string")

    return drawn.join(ends, "file_id").groupBy("file_id", F.concat_ws(",", bin_no("x"), bin_no("y")).alias("label")).agg(F.count("*").cast("double").alias("value")).selectExpr(
        "file_id", "'heatmap' as chart", "'count' as series", "label", "cast(null as double) as at", "value"
    )


def default_charts(cleaned: CleanedUploads) -> DataFrame:
    """`(file_id, chart, reason, x, y, series, label, at, value)`: every mark of the eight charts of each table.

    A chart that cannot be drawn, as a line without dates, has one row without
    marks. The number of Spark jobs does not depend on the number of tables:
    each chart is one grouped pass over the same points.
    """
    scratch = Scratch(cleaned.files.sparkSession, "upload-charts")
    u = cleaned.as_uploads()
    stats = scratch.keep(column_stats(u), "stats")
    roles = chart_recommendations(u, stats).where("chart = 'line'").select("file_id", "main_measure", "second_measure", "main_category", "preferred_date")
    starts = scratch.keep(_starting_columns(stats, roles), "starts")

    def cell(axis: str) -> Column:
        return F.try_element_at(F.col("cells"), F.col(f"{axis}.position") + 1)

    wanted = starts.groupBy("file_id").agg(F.collect_list(F.struct("chart", "x", "y")).alias("charts"))  # eight per file
    points = scratch.keep(cleaned.rows.join(wanted, "file_id").select("file_id", "row_no", "cells", F.inline("charts")).select(
        "file_id", "row_no", "chart", "x", cell("x")["cell"].alias("x_cell"), cell("x")["number"].alias("x_number"), cell("y")["number"].alias("y_number")
    ), "points")
    marks = reduce(DataFrame.unionByName, (draw(points) for draw in (_months, _groups, _boxes, _scatters, _histograms, _heatmaps)))
    return starts.select("file_id", "chart", "reason", F.col("x.name").alias("x"), F.col("y.name").alias("y")).join(marks, ["file_id", "chart"], "left")
