"""Monthly measure totals kept current while fact rows arrive.

The running totals live in Spark's state store (one entry per month, so the
state stays tiny however many rows arrive). There is no watermark: a row that
arrives years after its order month still updates that month instead of being
dropped. Each micro-batch emits only the months it changed (`update` mode);
the latest value per month across batches is the current total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablescope.functions.dates import parse_with
from tablescope.functions.kinds import col, is_float
from tablescope.operators.charts import fill_months
from tablescope.streaming.sinks import per_batch, read_batches, write_batch

UPDATES_SCHEMA = "month date, total double"


def start_monthly_totals(
    lines: DataFrame,
    date_column: str,
    measure: str,
    date_format: str,
    sink: str,
    checkpoint: str,
    trigger_once: bool = False,
) -> StreamingQuery:
    """Start the stream: parsed month → running sum of the measure, written per batch to `sink`."""
    dtype = lines.schema[measure].dataType
    v = F.nanvl(col(measure), F.lit(None).cast(dtype)) if is_float(dtype) else col(measure)
    months = lines.select(
        F.trunc(parse_with(date_column, date_format).cast("date"), "MM").alias("month"),
        v.cast("double").alias("v"),
    ).where(F.col("month").isNotNull())
    totals = months.groupBy("month").agg(F.sum("v").alias("total"))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(per_batch(lambda df, bid: write_batch(df, sink, bid)))
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_monthly_totals(spark: SparkSession, sink: str) -> DataFrame:
    """`(month_end, total)` from the latest update of each month, gap-free from first to last month."""
    updates = read_batches(spark, sink, UPDATES_SCHEMA)
    latest = updates.groupBy("month").agg(F.max_by("total", "batch_id").alias("total"))
    return fill_months(latest)
