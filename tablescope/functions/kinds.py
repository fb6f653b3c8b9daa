"""Column kinds and name heuristics.

Every operator reasons about columns through the schema: which are measures
(numeric), which are labels (text), which already hold time values, and which
names look like identifiers. These helpers never touch data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TEMPORAL_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# Substrings that mark a column name as an identifier rather than a measure or label.
ID_LIKE_PATTERNS = ["id", "row", "index", "sr", "serial", "no"]


def kind_of(dtype: T.DataType) -> str:
    """`numeric`, `text`, `temporal` or `other` (booleans, binaries and nested types)."""
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, TEMPORAL_TYPES):
        return "temporal"
    return "other"


def is_id_like(name: str) -> bool:
    lowered = name.lower()
    return any(p in lowered for p in ID_LIKE_PATTERNS)


def col(name: str) -> Column:
    """A column reference that survives dots, spaces and colons in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_of_kind(df: DataFrame, kind: str, include_id_like: bool = True) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if kind_of(f.dataType) == kind and (include_id_like or not is_id_like(f.name))
    ]


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so that counts, means and groups treat it as missing."""
    if not any(is_float(f.dataType) for f in df.schema.fields):
        return df
    exprs = []
    for f in df.schema.fields:
        c = col(f.name)
        if is_float(f.dataType):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def present(name: str, dtype: T.DataType) -> Column:
    """True where a value is present: not NULL and, for floats, not NaN."""
    c = col(name)
    if is_float(dtype):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()
