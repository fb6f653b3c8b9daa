"""Row filters used by questions and chart builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.dates import NATIVE_FORMAT, parse_with
from tablescope.functions.kinds import col, kind_of


def year_ranges(ts: Column, years: list[int]) -> Column:
    """Year membership as an OR of half-open ranges, which a native timestamp column pushes into the scan."""
    ranges = [
        (ts >= F.lit(dt.datetime(y, 1, 1))) & (ts < F.lit(dt.datetime(y + 1, 1, 1))) for y in sorted(set(years))
    ]
    out = ranges[0]
    for r in ranges[1:]:
        out = out | r
    return out


def filter_calendar(
    df: DataFrame, ts_column: str, years: list[int], months: list[int], weekdays: list[int]
) -> DataFrame:
    """Keep rows whose timestamp is in any of `years`, `months` and `weekdays` (Monday = 0).

    An empty list keeps every row for that part.
    """
    ts = col(ts_column)
    cond = F.lit(True)
    if years:
        cond = cond & year_ranges(ts.cast("timestamp_ntz"), years)
    if months:
        cond = cond & F.month(ts).isin(*months)
    if weekdays:
        cond = cond & F.weekday(ts).isin(*weekdays)
    return df.where(cond)


def filter_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose `column` equals `value` ignoring letter case (no trimming; NULL never matches)."""
    return df.where(F.lower(col(column)) == F.lower(F.lit(value)))


def filter_years(df: DataFrame, ts_column: str, years: list[int]) -> DataFrame:
    """Rows whose timestamp falls in any of `years` (all rows for an empty list)."""
    return filter_calendar(df, ts_column, years, [], [])


def filter_months(df: DataFrame, ts_column: str, months: list[int]) -> DataFrame:
    """Rows whose timestamp falls in any of `months` (1-12), in any year."""
    return filter_calendar(df, ts_column, [], months, [])


def filter_weekdays(df: DataFrame, ts_column: str, weekdays: list[int]) -> DataFrame:
    """Rows whose timestamp falls on any of `weekdays` (Monday = 0)."""
    return filter_calendar(df, ts_column, [], [], weekdays)


def filter_sigma(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is present and within mean ± 4 sample standard deviations (all present rows
    when there are under two values or no spread)."""
    from tablescope.operators.quality import outside_band

    v = col(column)
    if isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType)):
        v = F.nanvl(v, F.lit(None).cast("double"))
    return df.where(v.isNotNull() & ~outside_band(df, column))


def parse_timestamps(df: DataFrame, column: str, date_format: str | None = None, out: str = "ts") -> DataFrame:
    """Add `out`, the column read as a timestamp, and drop rows where it does not read.

    Without `date_format` the column's best format is found first (one
    statistics pass); timestamp columns are taken as they are.
    """
    if kind_of(df.schema[column].dataType) == "temporal":
        fmt = NATIVE_FORMAT
    elif date_format is None:
        from tablescope.operators.stats import scan_columns

        fmt = scan_columns(df.select(col(column))).columns[0].date_format
    else:
        fmt = date_format
    if fmt is None:
        return df.withColumn(out, F.lit(None).cast("timestamp_ntz")).limit(0)
    return df.withColumn(out, parse_with(column, fmt)).where(F.col(out).isNotNull())


def preview(df: DataFrame, n: int = 6) -> DataFrame:
    """The first `n` rows Spark reaches; without an order any `n` rows may come back."""
    return df.limit(n)
