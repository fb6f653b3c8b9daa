"""Totals as they stood when a question was asked, and what later rows have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.kinds import nan_as_null
from tablescope.operators.questions import facts_with_calendar, match_values, question_slots, sums_by_cell, value_dictionary
from tablescope.session import broadcast_if_small, materialize


def totals_when_asked(questions: DataFrame, facts: DataFrame, *, measure: str, date_column: str, date_format: str, known_at: str) -> DataFrame:
    """`(question_id, total_then, total_since)` for `questions` (question_id, question, asked_at), one row per id.

    `total_then` adds the matching facts whose `known_at` is not after the
    question, `total_since` those that came later. Facts without a time count
    as always known; a question without a time was asked before all others.

    Facts are summed per value, calendar cell and time first. All that came
    before the first question or after the last one shares one time each.
    Questions with the same filters share one running total, kept by day, so
    that the longest sorted run is one day of one filter.
    """
    ends = questions.agg(F.min("asked_at").alias("first"), F.max("asked_at").alias("last")).first()
    dated = facts_with_calendar(nan_as_null(facts), date_column, date_format)
    slots = question_slots(questions)
    matches = match_values(slots, value_dictionary(dated))
    asked = slots.join(matches, "question_id", "left").join(questions.select("question_id", "asked_at"), "question_id")
    filters = F.struct(
        F.col("matched_column").alias("k_column"), F.lower("matched_value").alias("k_value"), F.array_sort(F.array_distinct("years")).alias("years"), "months", "weekdays"
    )
    asked = materialize(asked.select("question_id", "asked_at", filters.alias("filters")).withColumn("key", F.to_json("filters")), "asked")

    first, last = (F.lit(t).cast("timestamp_ntz") for t in (ends["first"], ends["last"]))
    time = F.col(known_at).cast("timestamp_ntz")
    moment = F.when(time.isNull() | (time <= first), first).when(time > last, last + F.expr("interval 1 microsecond")).otherwise(time)
    signatures = asked.dropDuplicates(["key"]).select("key", "filters.*")
    cells = sums_by_cell(dated.withColumn("_moment", moment), measure, signatures.where("k_column is not null").select("k_column", "k_value").distinct(), True, ["_moment"])

    s, c = broadcast_if_small(signatures).alias("s"), cells.alias("c")
    same_value = F.col("s.k_column").eqNullSafe(F.col("c.k_column")) & F.col("s.k_value").eqNullSafe(F.col("c.k_value"))
    in_calendar = " and ".join(f"(size(s.{part}s) = 0 or array_contains(s.{part}s, c.{part}))" for part in ("year", "month", "weekday"))
    sums = c.join(s, same_value & F.expr(in_calendar)).groupBy("key", F.col("_moment").alias("at")).agg(F.sum("s").alias("amount"))
    events = materialize(
        sums.select("key", "at", F.lit(0).alias("is_question"), F.lit(None).cast(asked.schema["question_id"].dataType).alias("question_id"), "amount")
        .unionByName(asked.select("key", F.col("asked_at").alias("at"), F.lit(1).alias("is_question"), "question_id", F.lit(0.0).alias("amount")))
        .withColumn("day", F.to_date("at")), "events"
    )
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("key", "day").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")).select(
        "key", "day", F.coalesce(F.sum("amount").over(before), F.lit(0.0)).alias("earlier"), F.sum("amount").over(Window.partitionBy("key")).alias("total")
    )
    today = Window.partitionBy("key", "day").orderBy("at", "is_question").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn("today", F.coalesce(F.sum("amount").over(today), F.lit(0.0))).where("is_question = 1")
    d = days.withColumnsRenamed({"key": "_key", "day": "_day"})
    then = F.col("earlier") + F.col("today")
    return running.join(d, (F.col("key") == F.col("_key")) & F.col("day").eqNullSafe(F.col("_day"))).select(
        "question_id", then.alias("total_then"), (F.col("total") - then).alias("total_since")
    )
