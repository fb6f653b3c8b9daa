"""One-pass column statistics.

Data quality, column roles and chart defaults all depend on a handful of
per-column figures: how many values are present, numeric moments, and how many
text values read as dates in each candidate format. `scan_columns` gathers all
of them in a single aggregation (one scan, partial aggregation on every
executor, a one-row result), so the number of Spark jobs does not grow with the
number of columns. Only that one row, whose size is bounded by the column
count, reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.dates import DATE_FORMATS, NATIVE_FORMAT, choose_format, date_candidate, parse_with
from tablescope.functions.kinds import col, is_float, is_id_like, kind_of, nan_as_null


@dataclass
class ColumnStats:
    name: str
    position: int
    dtype: T.DataType
    kind: str
    id_like: bool
    n_present: int = 0
    mean: float | None = None
    sd: float | None = None
    variance: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    date_format: str | None = None
    n_dates: int = 0
    format_counts: list[int] = field(default_factory=list)
    n_distinct: float | None = None

    @property
    def is_boolean(self) -> bool:
        return isinstance(self.dtype, T.BooleanType)

    def all_present_are_dates(self) -> bool:
        return self.n_present > 0 and self.n_dates == self.n_present


@dataclass
class TableStats:
    n_rows: int
    columns: list[ColumnStats]

    def by_name(self, name: str) -> ColumnStats:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _distinct_key(name: str, dtype: T.DataType) -> Column:
    """A string whose equality matches value equality (floats: -0.0 folded into 0.0)."""
    c = col(name)
    if is_float(dtype):
        return (c + F.lit(0.0)).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def scan_columns(
    df: DataFrame,
    *,
    dates: bool = True,
    moments: bool = True,
    approx_distinct: bool = False,
    exact_distinct: bool = False,
    lg_k: int = 14,
) -> TableStats:
    """Per-column statistics of `df` (NaN read as NULL): one aggregation, plus one grouped pass
    over `(column, value)` pairs when dates or exact distinct counts are asked for."""
    df = nan_as_null(df)
    fields = df.schema.fields
    text = [i for i, f in enumerate(fields) if kind_of(f.dataType) == "text"]
    found_distinct: dict[int, int] = {}
    if exact_distinct:
        found_distinct, found_dates = value_counts(df, text if dates else [])
    else:
        found_dates = date_format_counts(df, text) if dates and text else {}
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        c = col(f.name)
        kind = kind_of(f.dataType)
        aggs.append(F.count(c).alias(f"p{i}"))
        if kind == "numeric" and moments:
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"m{i}"),
                F.stddev_samp(d).alias(f"s{i}"),
                F.var_samp(d).alias(f"v{i}"),
                F.min(d).alias(f"lo{i}"),
                F.max(d).alias(f"hi{i}"),
            ]
        if approx_distinct:
            aggs.append(distinct_sketch(_distinct_key(f.name, f.dataType), lg_k, f.dataType.typeName() == "string").alias(f"a{i}"))
    row = df.agg(*aggs).first().asDict()
    out = []
    for i, f in enumerate(fields):
        kind = kind_of(f.dataType)
        s = ColumnStats(f.name, i, f.dataType, kind, is_id_like(f.name), n_present=row[f"p{i}"])
        if kind == "numeric" and moments:
            s.mean, s.sd, s.variance = row[f"m{i}"], row[f"s{i}"], row[f"v{i}"]
            s.minimum, s.maximum = row[f"lo{i}"], row[f"hi{i}"]
        if kind == "text" and dates:
            s.format_counts = found_dates.get(i, [0] * len(DATE_FORMATS))
            s.date_format, s.n_dates = choose_format(s.format_counts)
        if kind == "temporal":
            s.date_format, s.n_dates = NATIVE_FORMAT, s.n_present
        if approx_distinct:
            s.n_distinct = float(row[f"a{i}"])
        if exact_distinct:
            s.n_distinct = found_distinct.get(i, 0)
        out.append(s)
    return TableStats(row["n"], out)


def date_format_counts(df: DataFrame, positions: list[int]) -> dict[int, list[int]]:
    """Per text column (by position): how many values are dates in each candidate format.

    Only values that could be dates at all (`date_candidate`) are unpivoted
    into `(position, value)` rows and counted per distinct value (map-side
    combined: a date column holds a few thousand days however many rows it
    has). Each candidate format is then tested once per distinct value and the
    counts are summed per position. The generated code stays the same size
    however many columns the table has.
    """
    fields = df.schema.fields
    pairs = F.array(
        *[F.struct(F.lit(i).alias("position"), date_candidate(col(fields[i].name)).alias("value")) for i in positions]
    )
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("position", "value")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("position")
        .agg(*[F.coalesce(F.sum(F.when(parse_with(F.col("value"), fm.name).isNotNull(), F.col("k"))), F.lit(0))
               .alias(f"f{j}") for j, fm in enumerate(DATE_FORMATS)])
    )
    return {r["position"]: [r[f"f{j}"] for j in range(len(DATE_FORMATS))] for r in counts.collect()}


def value_counts(df: DataFrame, date_positions: list[int]) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Exact distinct counts of every column and date-format counts of the given text columns.

    One unpivot to `(position, value)`, one grouping per distinct pair
    (map-side combined), then one small aggregation per position: the formats
    are tested once per distinct value.
    """
    fields = df.schema.fields
    dated = set(date_positions)
    pairs = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                _distinct_key(f.name, f.dataType).alias("value"),
                F.lit(i in dated).alias("dated"),
            )
            for i, f in enumerate(fields)
        ]
    )
    grouped = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("position", "value", "dated")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    candidate = date_candidate(F.when(F.col("dated"), F.col("value")))
    per_position = grouped.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        *[F.coalesce(F.sum(F.when(parse_with(candidate, fm.name).isNotNull(), F.col("k"))), F.lit(0)).alias(f"f{j}")
          for j, fm in enumerate(DATE_FORMATS)],
    ).collect()
    distinct = {r["position"]: r["n_distinct"] for r in per_position}
    formats = {r["position"]: [r[f"f{j}"] for j in range(len(DATE_FORMATS))] for r in per_position if r["position"] in dated}
    return distinct, formats


def distinct_sketch(c: Column, lg_k: int = 14, text: bool = False) -> Column:
    """Estimated distinct non-null values from a HyperLogLog sketch with 2^lg_k buckets.

    The sketch is one compact binary buffer per column, merged across
    partitions, with a relative standard error of about 1.04 / sqrt(2^lg_k)
    (0.8% at the default). Spark's `approx_count_distinct` at a comparable
    precision keeps its registers as thousands of aggregation-buffer fields,
    which is many times slower when several columns are sketched at once.
    Sketches ignore empty text, so `text` columns get a first character.
    """
    c = F.concat(F.lit("="), c) if text else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column: `(position, n_distinct)`.

    The columns are unpivoted into `(position, value)` pairs and grouped once,
    which is a single shuffle with map-side combining, instead of one
    `count(DISTINCT ...)` per column (which Spark plans as an `Expand` that
    multiplies every row by the number of columns before aggregating).
    """
    df = nan_as_null(df)
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("position"), _distinct_key(f.name, f.dataType).alias("value"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("position", "value")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
