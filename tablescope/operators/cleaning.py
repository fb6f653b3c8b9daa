"""Cleaning a table: standard column names, duplicate removal, gap filling.

`clean` = `standardize_columns` → NaN as NULL → `drop_duplicate_rows` →
`impute` (numeric gaps take the column mean, other gaps the most frequent
value, ties to the smallest, text falling back to the empty string). Means and
modes come from the deduplicated rows and there is no second deduplication,
so filling may create new repeats.

At scale the deduplicated table is written once to the shared folder
(`materialize`): the fill statistics and the final projection then read it
instead of repeating the all-column shuffle, and the lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.kinds import col, is_integral, kind_of, nan_as_null
from tablescope.session import materialize

IMPUTATION_SCHEMA = "column string, method string, mean_value double, mode_value string, n_filled bigint"


def standardize_name(name: str) -> str:
    """Trim, turn each space into `_`, lower-case. Dots, colons and hyphens stay."""
    return name.strip().replace(" ", "_").lower()


def standardize_names(names: list[str]) -> list[str]:
    """Standard names; a name equal to an earlier one gets `_2`, `_3`, … in order."""
    out: list[str] = []
    seen: set[str] = set()
    counts: dict[str, int] = {}
    for raw in names:
        base = standardize_name(raw)
        name = base
        if name in seen:
            k = counts.get(base, 1)
            while name in seen:
                k += 1
                name = f"{base}_{k}"
            counts[base] = k
        seen.add(name)
        out.append(name)
    return out


def standardize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*standardize_names(df.columns))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def _mode_key(f: T.StructField) -> Column:
    return col(f.name).cast("string")


def fill_values(df: DataFrame) -> DataFrame:
    """Per column `(column, method, mean_value, mode_value, n_filled)` over `df` as given.

    Means, null counts: one aggregate. Modes: the non-numeric columns are
    unpivoted into `(position, value)` pairs, counted per pair (map-side
    combined), and the most frequent value per column is kept with a
    `min(struct(-count, value))`, which breaks ties to the smallest value. No
    group ever holds more than one row per distinct value, so a value that
    fills a third of the table costs no more than any other.
    """
    df = nan_as_null(df)
    fields = [f for f in df.schema.fields if kind_of(f.dataType) in ("numeric", "text")]
    numeric = [f for f in fields if kind_of(f.dataType) == "numeric"]
    text = [f for f in fields if kind_of(f.dataType) == "text"]
    spark = df.sparkSession
    if not fields:
        return spark.createDataFrame([], IMPUTATION_SCHEMA)

    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        aggs.append(F.count(col(f.name)).alias(f"p{i}"))
        if f in numeric:
            aggs.append(F.avg(col(f.name).cast("double")).alias(f"m{i}"))
    moments = df.agg(*aggs)

    entries = []
    for i, f in enumerate(fields):
        n_filled = (F.col("n") - F.col(f"p{i}")).cast("bigint")
        if f in numeric:
            entries.append(
                F.struct(
                    F.lit(i).alias("position"),
                    F.lit(f.name).alias("column"),
                    F.lit("mean").alias("method"),
                    F.col(f"m{i}").alias("mean_value"),
                    n_filled.alias("n_filled"),
                )
            )
        else:
            entries.append(
                F.struct(
                    F.lit(i).alias("position"),
                    F.lit(f.name).alias("column"),
                    F.lit("mode").alias("method"),
                    F.lit(None).cast("double").alias("mean_value"),
                    n_filled.alias("n_filled"),
                )
            )
    base = moments.select(F.inline(F.array(*entries)))
    if not text:
        return base.select("column", "method", "mean_value", F.lit(None).cast("string").alias("mode_value"), "n_filled")

    modes = (
        _text_modes(df, [(fields.index(f), f) for f in text])
        .withColumnRenamed("position", "m_position")
    )
    joined = base.join(F.broadcast(modes), base.position == modes.m_position, "left")
    mode_value = F.when(F.col("method") == "mode", F.coalesce(F.col("mode"), F.lit("")))
    return joined.select(
        "column", "method", "mean_value", mode_value.alias("mode_value"), "n_filled"
    )


def _text_modes(df: DataFrame, indexed: list[tuple[int, T.StructField]]) -> DataFrame:
    """`(position, mode)`: most frequent non-null value per column, ties to the smallest."""
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), _mode_key(f).alias("value")) for i, f in indexed])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("position", "value")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("position")
        .agg(F.min(F.struct((-F.col("k")).alias("neg"), F.col("value").alias("value"))).alias("best"))
        .select("position", F.col("best.value").alias("mode"))
    )


def select_by_kind(df: DataFrame, kind: str, include_id_like: bool = True) -> DataFrame:
    """Only the columns of one kind (`numeric`, `text`, `temporal`, `other`), optionally without id-like names."""
    from tablescope.functions.kinds import columns_of_kind

    return df.select(*[col(c) for c in columns_of_kind(df, kind, include_id_like)])


def impute_mean(df: DataFrame) -> DataFrame:
    """Fill numeric gaps with the column mean; other columns are left as they are."""
    return impute(df, other=False)


def impute_mode(df: DataFrame) -> DataFrame:
    """Fill non-numeric gaps with the most frequent value (text falls back to `""`)."""
    return impute(df, numeric=False)


def impute(df: DataFrame, numeric: bool = True, other: bool = True) -> DataFrame:
    """Fill gaps: numeric with the mean, everything else with the mode.

    Integer columns that have gaps become double (a mean is fractional);
    columns without gaps keep their type. Text with no value at all takes `""`;
    other kinds without a value stay NULL. The fill values (one per column)
    are computed first and applied as literals in a single projection.
    """
    df = nan_as_null(df)
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        aggs.append(F.count(col(f.name)).alias(f"p{i}"))
        if kind_of(f.dataType) == "numeric":
            aggs.append(F.avg(col(f.name).cast("double")).alias(f"m{i}"))
    row = df.agg(*aggs).first().asDict()
    others = [
        (i, f) for i, f in enumerate(fields)
        if other and kind_of(f.dataType) != "numeric" and row[f"p{i}"] < row["n"]
    ]
    modes = {}
    if others:
        modes = {r["position"]: r["mode"] for r in _text_modes(df, others).collect()}

    exprs = []
    for i, f in enumerate(fields):
        c = col(f.name)
        missing = row[f"p{i}"] < row["n"]
        kind = kind_of(f.dataType)
        if not missing or (kind == "numeric" and not numeric) or (kind != "numeric" and not other):
            exprs.append(c.alias(f.name))
        elif kind == "numeric":
            mean = row[f"m{i}"]
            target = T.DoubleType() if is_integral(f.dataType) else f.dataType
            exprs.append(F.coalesce(c.cast(target), F.lit(mean).cast(target)).alias(f.name))
        elif kind == "text":
            exprs.append(F.coalesce(c, F.lit(modes.get(i) if modes.get(i) is not None else "")).alias(f.name))
        elif modes.get(i) is not None:
            exprs.append(F.coalesce(c, F.lit(modes[i]).cast(f.dataType)).alias(f.name))
        else:
            exprs.append(c.alias(f.name))
    return df.select(*exprs)


def clean(df: DataFrame, materialize_distinct: bool = True) -> DataFrame:
    """Standard names, NaN as NULL, duplicate rows removed, gaps filled."""
    deduped = drop_duplicate_rows(nan_as_null(standardize_columns(df)))
    if materialize_distinct:
        deduped = materialize(deduped, "distinct-rows")
    return impute(deduped)

