"""Joining each row to the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.kinds import col
from tablescope.session import materialize


def latest_before(rows: DataFrame, others: DataFrame, by: str, at: str, since: str, value: str) -> DataFrame:
    """`rows` with the column `value` of the row in `others` that has the same `by` and the latest time up to the row's own.

    `at` and `since` are the time columns of `rows` and `others`. Of equal times
    the largest `value` counts. Rows without a key, a time or an earlier
    partner get null, and so do partners without a time.

    Both tables are sorted together by key and time and cut into ranges of
    even size, in which the latest value is carried forward. What a range hands
    on to the next one is one value, so a key with most of the rows is spread
    over many tasks.
    """
    own = rows.select(col(by).alias("_by"), col(at).alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast(others.schema[value].dataType).alias("_value"), F.struct(*map(col, rows.columns)).alias("_row"))
    partners = others.where(col(since).isNotNull() & col(by).isNotNull()).select(
        col(by).alias("_by"), col(since).alias("_at"), F.lit(0).alias("_kind"), col(value).alias("_value"), F.lit(None).cast(own.schema["_row"].dataType).alias("_row")
    )
    order = ["_by", "_at", "_kind", "_value"]
    laid = own.unionByName(partners).orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    laid = materialize(laid, "as-of")
    carried = laid.withColumn("_found", F.last("_value", True).over(Window.partitionBy("_part", "_by").orderBy("_pos")))

    last_rows = carried.groupBy("_part").agg(F.max_by(F.struct("_by", "_found"), "_pos").alias("last")).orderBy("_part").collect()
    handed, before = [], None
    for r in last_rows:
        if before is not None and before["_found"] is not None:
            handed.append((r["_part"], before["_by"], before["_found"]))
        last = r["last"].asDict()
        if last["_found"] is None and before is not None and before["_by"] == last["_by"]:
            last["_found"] = before["_found"]
        before = last
    kinds = f"_part int, _key {laid.schema['_by'].dataType.simpleString()}, _handed {laid.schema['_value'].dataType.simpleString()}"
    handed = rows.sparkSession.createDataFrame(handed, kinds).withColumnRenamed("_part", "_to")  # one row per range
    found = carried.where("_kind = 1").join(F.broadcast(handed), (F.col("_part") == F.col("_to")) & (F.col("_by") == F.col("_key")), "left")
    known = F.col("_at").isNotNull() & F.col("_by").isNotNull()
    return found.select("_row.*", F.when(known, F.coalesce("_found", "_handed")).alias(value))
