"""Picking rows by key from a table with long texts, so that few texts are shuffled.

A join by key sends every row to the partition of its key, its text included.
Here the listed keys are first marked in a bitmap by their hash, and each row
looks its own key up where it is read. Only rows with a marked key, which are
those listed and a few more, are then joined. A short list is itself sent to
where the rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.session import BROADCAST_ROW_LIMIT

#: About one in this many unlisted keys shares its mark with a listed one.
MARKS_PER_KEY = 32


def with_mark(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """`df` with the column `_marked`: true for every row whose `key` is in the only column of `keys`, and for few others."""
    size = MARKS_PER_KEY * max(1024, keys.count())

    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c.cast(df.schema[key].dataType)), F.lit(size)) + 1

    listed = keys.where(F.col(keys.columns[0]).isNotNull()).select(place(F.col(keys.columns[0])).alias("_place"))
    marks = listed.groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks"))
    position = F.bitmap_bit_position(place(F.col(key)))
    byte = F.conv(F.hex(F.substring("_marks", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.col(key).isNotNull() & F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    found = df.join(F.broadcast(marks), F.bitmap_bucket_number(place(F.col(key))) == F.col("_bucket"), "left")
    return found.select(*(F.col(f"`{c}`") for c in df.columns), marked.alias("_marked"))


def rows_with(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of `df` whose `key` is in the only column of `keys`."""
    keys = keys.toDF("_listed")
    if keys.count() <= BROADCAST_ROW_LIMIT:
        return df.join(F.broadcast(keys), F.col(key) == F.col("_listed"), "left_semi")
    return with_mark(df, key, keys).where("_marked").drop("_marked").join(keys, F.col(key) == F.col("_listed"), "left_semi")


def rows_without(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The other rows of `df`, those without a key included."""
    keys = keys.toDF("_listed")
    if keys.count() <= BROADCAST_ROW_LIMIT:
        return df.join(F.broadcast(keys), F.col(key) == F.col("_listed"), "left_anti")
    found = with_mark(df, key, keys)
    unsure = found.where("_marked").join(keys, F.col(key) == F.col("_listed"), "left_anti")
    return found.where("not _marked").unionByName(unsure).drop("_marked")
