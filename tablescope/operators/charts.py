"""The data behind each chart type.

Every function returns the small table a chart draws, computed by Spark from
the full column(s): grouped sums for bars, a gap-free monthly series for line
and area charts, equal-width bins for histograms and heatmaps, quartiles and
whiskers for box plots, and a least-squares line for scatter plots. Inputs are
read with NaN as NULL; rows with a missing key or value are left out as each
chart requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.dates import parse_with
from tablescope.functions.kinds import col, is_float, kind_of
from tablescope.session import broadcast_if_small, materialize, small_side


def value_of(df: DataFrame, name: str) -> Column:
    """The column with NaN read as NULL."""
    dtype = df.schema[name].dataType
    c = col(name)
    return F.nanvl(c, F.lit(None).cast(dtype)) if is_float(dtype) else c


def _zero(dtype: T.DataType) -> Column:
    return F.lit(0).cast(dtype)


def monthly_sum(df: DataFrame, date_column: str, measure: str, date_format: str | None = None) -> DataFrame:
    """`(month_end, total)` for every month from the first to the last dated row.

    Rows whose date does not read in `date_format` (native timestamps when the
    column is temporal) are dropped. Empty months get 0. The calendar is
    generated from the aggregated months only, so the fill never touches the
    fact table twice.
    """
    dtype = df.schema[date_column].dataType
    if kind_of(dtype) == "temporal":
        ts = col(date_column).cast("timestamp_ntz")
    else:
        ts = parse_with(date_column, date_format or "yyyy-MM-dd")
    rows = df.select(F.trunc(ts.cast("date"), "MM").alias("month"), value_of(df, measure).alias("v")).where(
        F.col("month").isNotNull()
    )
    monthly = rows.groupBy("month").agg(F.sum("v").alias("total"))
    return fill_months(monthly)


def fill_months(monthly: DataFrame) -> DataFrame:
    """`(month_end, total)` for every month between the first and last of `(month, total)` rows.

    The month totals (one row per month, so a few hundred at most) are folded
    into one map and the calendar is generated from it: the fact table is
    scanned once and nothing is joined.
    """
    sum_type = monthly.schema["total"].dataType
    folded = monthly.agg(
        F.min("month").alias("lo"),
        F.max("month").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("by_month"),
    ).where(F.col("lo").isNotNull())
    calendar = folded.select("by_month", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.select(
        F.last_day("month").alias("month_end"),
        F.coalesce(F.try_element_at("by_month", F.col("month")), _zero(sum_type)).alias("total"),
    )


def group_aggregate(df: DataFrame, key: str, measure: str, how: str = "sum", out: str | None = None) -> DataFrame:
    """Bar data per non-null key: `sum` (0 when empty), `mean` (NULL when empty) or `count` of values."""
    v = value_of(df, measure)
    if how == "sum":
        agg = F.sum(v)
        sum_type = df.select(agg).schema[0].dataType
        agg = F.coalesce(agg, _zero(sum_type))
    elif how == "mean":
        agg = F.avg(v)
    elif how == "count":
        agg = F.count(v)
    else:
        raise ValueError(f"unknown aggregate {how!r}")
    return df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(agg.alias(out or how))


def value_shares(df: DataFrame, key: str) -> DataFrame:
    """Pie data: `(key, n, share, rank)`, most frequent first, ties to the smaller value.

    The rank is a global rank over the grouped rows (`global_rank`), so no
    single task ever holds all the distinct values.
    """
    counts = df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.col("n").desc(), col(key).asc()], "rank")
    total = ranked.agg(F.sum("n")).first()[0] or 0
    return ranked.select(
        col(key),
        F.col("n").cast("bigint").alias("n"),
        F.try_divide(F.col("n"), F.lit(total)).cast("double").alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


def global_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`df` with a 1-based position in `order`, computed without gathering rows into one task.

    The rows are range-partitioned and sorted (a distributed sort), written
    once to the shared folder so the layout is fixed, and numbered within
    each partition; each partition's offset is the row count of the
    partitions before it (one small number per partition).
    """
    laid_out = materialize(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id()
        ),
        "ranked",
    )
    sizes = sorted((r["_part"], r["n"]) for r in laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in sizes:
        offsets += [F.lit(part), F.lit(running)]
        running += n
    offset = F.element_at(F.create_map(*offsets), F.col("_part")) if offsets else F.lit(0)
    within = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return laid_out.withColumn(name, offset + within + 1).drop("_part", "_pos")


def top_groups(df: DataFrame, key: str, measure: str, k: int = 10) -> DataFrame:
    """`(rank, key, total)` of the k keys with the largest sum, ties to the smaller key.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by one
    merge of k rows per partition, so no full sort happens.
    """
    sums = group_aggregate(df, key, measure, "sum", "total")
    top = sums.orderBy(F.col("total").desc(), col(key).asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("total").desc(), col(key).asc())).cast("int").alias("rank"),
        col(key),
        F.col("total"),
    )


def _min_max(df: DataFrame, names: list[str]) -> list[tuple[float | None, float | None, int]]:
    aggs = []
    for i, n in enumerate(names):
        v = value_of(df, n).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    return [(row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"]) for i in range(len(names))]


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """`(bin, lo, hi, n)`: `bins` equal-width bins [lo, hi) from min to max, the last holding max."""
    (mn, mx, _), = _min_max(df, [column])
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if mn is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
                           F.lit(0).cast("bigint").alias("n"))
    width = (mx - mn) / bins
    v = value_of(df, column).cast("double")
    if width == 0:
        b = F.lit(0)
    else:
        guess = F.floor((v - F.lit(mn)) / F.lit(width)).cast("int")
        low_edge = F.lit(mn) + guess.cast("double") * F.lit(width)
        high_edge = F.lit(mn) + (guess + 1).cast("double") * F.lit(width)
        fixed = guess - F.when(v < low_edge, 1).otherwise(0) + F.when(v >= high_edge, 1).otherwise(0)
        b = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(mn) + F.col("bin").cast("double") * F.lit(width)).alias("lo"),
        (F.lit(mn) + (F.col("bin") + 1).cast("double") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def cut_edges(mn: float, mx: float, bins: int = 10) -> list[float]:
    """Edges of equal-width right-closed bins; the first edge is lowered by 0.1% of the range.

    A constant column is first widened by 0.1% of its magnitude each way
    (0.001 when it is 0).
    """
    if mn == mx:
        pad = 0.001 * abs(mn) if mn != 0 else 0.001
        mn, mx = mn - pad, mx + pad
    step = (mx - mn) / bins
    edges = [mn + i * step for i in range(bins)] + [mx]
    edges[0] -= 0.001 * (mx - mn)
    return edges


def bin_index(v: Column, edges: list[float]) -> Column:
    """Index i of the right-closed bin (e_i, e_{i+1}] holding v: the count of inner edges below v."""
    inner = [F.when(v > F.lit(e), 1).otherwise(0) for e in edges[1:-1]]
    return sum(inner[1:], inner[0]) if inner else F.lit(0)


def cut(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """`(bin, lo, hi, n)` of right-closed equal-width bins, empty bins included."""
    (mn, mx, _), = _min_max(df, [column])
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if mn is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
                           F.lit(0).cast("bigint").alias("n"))
    edges = cut_edges(mn, mx, bins)
    v = value_of(df, column).cast("double")
    counts = df.where(v.isNotNull()).groupBy(bin_index(v, edges).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    lo = F.element_at(F.array(*[F.lit(e) for e in edges]), F.col("bin") + 1)
    hi = F.element_at(F.array(*[F.lit(e) for e in edges]), F.col("bin") + 2)
    return grid.join(counts, "bin", "left").select(
        "bin", lo.alias("lo"), hi.alias("hi"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def heatmap(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """`(x_bin, y_bin, n)` over the full `bins` × `bins` grid; each column is cut on its own values."""
    (xmn, xmx, _), (ymn, ymx, _) = _min_max(df, [x, y])
    spark = df.sparkSession
    grid = spark.range(bins * bins).select(
        (F.col("id") / bins).cast("int").alias("x_bin"), (F.col("id") % bins).cast("int").alias("y_bin")
    )
    if xmn is None or ymn is None:
        return grid.select("x_bin", "y_bin", F.lit(0).cast("bigint").alias("n"))
    xv, yv = value_of(df, x).cast("double"), value_of(df, y).cast("double")
    counts = (
        df.where(xv.isNotNull() & yv.isNotNull())
        .groupBy(bin_index(xv, cut_edges(xmn, xmx, bins)).alias("x_bin"), bin_index(yv, cut_edges(ymn, ymx, bins)).alias("y_bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return grid.join(counts, ["x_bin", "y_bin"], "left").select(
        "x_bin", "y_bin", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def box_stats(df: DataFrame, key: str, measure: str, buckets: int = 64) -> DataFrame:
    """Exact box-plot figures per non-null key with at least one value.

    `(key, n, q1, median, q3, lower, upper, n_outliers)`; quartiles interpolate
    linearly between order statistics at position p·(n − 1).

    No group is ever sorted whole, however large: mergeable quantile sketches
    first cut each group into `buckets` ranges of similar size; values are
    counted per `(group, value)` (map-side combined) and each distinct value
    is placed in its bucket; running counts
    over the small per-bucket totals tell which buckets hold the six order
    statistics needed; only those buckets are sorted. Whiskers and outliers
    are plain aggregations against the group's fences.
    """
    v = value_of(df, measure).cast("double")
    vals = df.where(col(key).isNotNull() & v.isNotNull()).select(col(key).alias("_g"), v.alias("_v"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = small_side(vals.groupBy("_g").agg(F.percentile_approx("_v", probs, 10000).alias("_e")), "box-edges")
    bucket = F.size(F.filter(F.col("_e"), lambda e: e < F.col("_v")))
    counted = (
        vals.groupBy("_g", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .join(edges, "_g")
        .select("_g", bucket.alias("_b"), "_v", "_c")
    )
    counted = materialize(counted, "box-values")

    per_bucket = counted.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    earlier = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_bc").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_bc").over(Window.partitionBy("_g"))
    )
    ranks = []
    for p in (0.25, 0.5, 0.75):
        pos = F.lit(p) * (F.col("_n") - 1).cast("double")
        ranks += [F.floor(pos), F.ceil(pos)]
    holds = F.lit(False)
    for k in ranks:
        holds = holds | ((F.col("_before") <= k) & (k < F.col("_before") + F.col("_bc")))
    needed = broadcast_if_small(per_bucket.where(holds).select("_g", "_b", "_before", "_n"))

    running = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (
        counted.join(needed, ["_g", "_b"])
        .withColumn("_cum", F.col("_before") + F.sum("_c").over(running))
        .withColumn("_start", F.col("_cum") - F.col("_c"))
    )

    def order_stat(k: Column) -> Column:
        return F.max(F.when((F.col("_start") <= k) & (k < F.col("_cum")), F.col("_v")))

    picks = [F.first("_n").alias("n")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = F.lit(p) * (F.col("_n") - 1).cast("double")
        picks += [order_stat(F.floor(pos)).alias(f"{name}_a"), order_stat(F.ceil(pos)).alias(f"{name}_b"),
                  F.first(pos - F.floor(pos)).alias(f"{name}_t")]
    stats = inside.groupBy("_g").agg(*picks).select(
        "_g", "n",
        *[(F.col(f"{q}_a") + (F.col(f"{q}_b") - F.col(f"{q}_a")) * F.col(f"{q}_t")).alias(q)
          for q in ("q1", "median", "q3")],
    )
    stats = small_side(stats, "box-quartiles")
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    return counted.join(stats, "_g").groupBy(F.col("_g").alias(key)).agg(
        F.first("n").cast("bigint").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("lower"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("upper"),
        F.coalesce(F.sum(F.when((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence), F.col("_c"))), F.lit(0))
        .cast("bigint")
        .alias("n_outliers"),
    )


def approx_box_stats(df: DataFrame, key: str, measure: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per key from mergeable quantile sketches (bounded memory per group).

    Each returned quartile is a value of the group whose rank is within
    n / `accuracy` of the exact rank; `n` is exact.
    """
    v = value_of(df, measure).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(col(key).isNotNull() & v.isNotNull())
        .groupBy(col(key).alias(key))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )


def ols_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row `(n, slope, intercept, r2)` of the least-squares line y = intercept + slope·x.

    Uses Spark's streaming-moment aggregates (`regr_*`, `covar_pop`,
    `var_pop`), so the fit is one partial aggregation whatever the table size.
    """
    xv, yv = value_of(df, x).cast("double"), value_of(df, y).cast("double")
    pts = df.where(xv.isNotNull() & yv.isNotNull()).select(xv.alias("x"), yv.alias("y"))
    fit = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    usable = (F.col("n") >= 2) & (F.col("vx") > 0)
    r2 = F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))
    return fit.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(usable, F.col("slope")).alias("slope"),
        F.when(usable, F.col("intercept")).alias("intercept"),
        F.when(usable, r2).alias("r2"),
    )


def fitted_points(df: DataFrame, x: str, y: str, keep: list[str]) -> DataFrame:
    """Scatter points `(*keep, x, y, fitted)` with the trend value at each x."""
    line = ols_trend(df, x, y).first()
    xv, yv = value_of(df, x), value_of(df, y)
    slope, intercept = line["slope"], line["intercept"]
    fitted = (
        F.lit(intercept) + F.lit(slope) * xv.cast("double")
        if slope is not None
        else F.lit(None).cast("double")
    )
    return df.where(xv.isNotNull() & yv.isNotNull()).select(
        *[col(k) for k in keep], xv.cast("double").alias("x"), yv.alias("y"), fitted.cast("double").alias("fitted")
    )


def linear_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """`(month_end, forecast)` for `horizon` months after the last one, from a least-squares trend.

    The history is the gap-free monthly series `(month_end, total)`; the
    regressor is the month index since the first month. With fewer than two
    months the forecast repeats the last total.
    """
    bounds = monthly.agg(F.min("month_end").alias("first"), F.max("month_end").alias("last")).first()
    if bounds["first"] is None:
        return monthly.sparkSession.createDataFrame([], "month_end date, forecast double")
    first, last = bounds["first"], bounds["last"]
    t = (F.year("month_end") - F.lit(first.year)) * 12 + (F.month("month_end") - F.lit(first.month))
    fit = monthly.select(t.cast("double").alias("t"), F.col("total").cast("double").alias("total")).agg(
        F.regr_slope("total", "t").alias("slope"),
        F.regr_intercept("total", "t").alias("intercept"),
        F.max_by("total", "t").alias("last_total"),
        F.max("t").alias("t_last"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    month_end = F.last_day(F.add_months(F.lit(last), F.col("k")))
    value = F.coalesce(F.col("intercept") + F.col("slope") * (F.col("t_last") + F.col("k")), F.col("last_total"))
    return ahead.select(month_end.alias("month_end"), value.cast("double").alias("forecast"))
