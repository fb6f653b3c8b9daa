"""Chart data for a chart type, with default columns taken from the inferred roles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.kinds import col
from tablescope.operators import charts
from tablescope.operators.profile import CHART_REASONS, CHART_TYPES, Roles, infer_roles, recommend_charts
from tablescope.operators.stats import TableStats

LONG_SCHEMA = "chart string, reason string, x string, y string, series string, label string, at double, value double"
BOX_FIGURES = ["n", "q1", "median", "q3", "lower", "upper", "n_outliers"]
HISTOGRAM_BINS = 30
HEATMAP_BINS = 10


def chart_data(
    df: DataFrame,
    chart: str,
    x: str | None = None,
    y: str | None = None,
    how: str = "sum",
    bins: int | None = None,
    roles: Roles | None = None,
    stats: TableStats | None = None,
) -> DataFrame | None:
    """The table a chart draws; columns not given come from the role-based suggestion.

    Returns None when the chart has no usable columns.
    """
    if roles is None:
        roles, stats = infer_roles(df, stats)
    suggested = {c: (sx, sy) for c, sx, sy in recommend_charts(roles)}
    sx, sy = suggested[chart]
    x, y = x or sx, y or sy
    if chart in ("line", "area"):
        if not (x and y):
            return None
        fmt = stats.by_name(x).date_format if stats is not None else None
        return charts.monthly_sum(df, x, y, fmt)
    if chart == "bar":
        return charts.group_aggregate(df, x, y, how, how) if x and y else None
    if chart == "box":
        return charts.box_stats(df, x, y) if x and y else None
    if chart == "scatter":
        return charts.fitted_points(df, x, y, []) if x and y else None
    if chart == "histogram":
        return charts.histogram(df, x, bins or HISTOGRAM_BINS) if x else None
    if chart == "pie":
        return charts.value_shares(df, x) if x else None
    if chart == "heatmap":
        return charts.heatmap(df, x, y, bins or HEATMAP_BINS) if x and y else None
    raise ValueError(f"unknown chart {chart!r}")


def _marks(chart: str, x: str, data: DataFrame) -> DataFrame:
    """What a chart draws as `(series, label, at, value)`; `at` is the place on a numeric x axis."""
    if chart in ("line", "area"):
        marks = [("sum", F.col("month_end"), None, F.col("total"))]
    elif chart == "bar":
        marks = [("sum", col(x), None, F.col("sum"))]
    elif chart == "box":
        marks = [(figure, col(x), None, F.col(figure)) for figure in BOX_FIGURES]
    elif chart == "scatter":
        marks = [("point", None, F.col("x"), F.col("y")), ("trend", None, F.col("x"), F.col("fitted"))]
    elif chart == "histogram":
        marks = [("count", F.col("bin"), F.col("lo"), F.col("n"))]
    elif chart == "pie":
        marks = [("share", col(x), None, F.col("share"))]
    else:
        marks = [("count", F.concat_ws(",", "x_bin", "y_bin"), None, F.col("n"))]

    def as_type(c: Column | None, kind: str) -> Column:
        return (F.lit(None) if c is None else c).cast(kind)

    return data.select(F.inline(F.array(*(
        F.struct(F.lit(series).alias("series"), as_type(label, "string").alias("label"), as_type(at, "double").alias("at"), as_type(value, "double").alias("value"))
        for series, label, at, value in marks
    ))))


def all_chart_data(df: DataFrame) -> DataFrame:
    """All eight charts over their default columns as one long table, with the reason for each.

    Charts without usable columns are left out.
    """
    roles, stats = infer_roles(df)
    out = df.sparkSession.createDataFrame([], LONG_SCHEMA)
    for chart, x, y in recommend_charts(roles):
        data = chart_data(df, chart, roles=roles, stats=stats)
        if data is not None:
            known = [F.lit(v).cast("string").alias(n) for n, v in (("chart", chart), ("reason", CHART_REASONS[chart]), ("x", x), ("y", y))]
            out = out.unionByName(_marks(chart, x, data).select(*known, "*"))
    return out


__all__ = ["chart_data", "all_chart_data", "CHART_TYPES"]
