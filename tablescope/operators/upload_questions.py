"""Answering questions against many cleaned uploads at once, each question against its own file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.dates import DATE_FORMATS, parse_with
from tablescope.functions.text import WORD_CHARACTER, word_set
from tablescope.operators.profile import QUESTION_MEASURE_KEYWORDS
from tablescope.operators.questions import answers_from_cells, match_values, question_slots
from tablescope.operators.uploaded import NUMERIC_KINDS, Uploads, column_stats, id_like
from tablescope.session import materialize

# Stands between a file's number and a word, and occurs in neither.
_MARK = ":"


def question_columns(u: Uploads) -> DataFrame:
    """Per file the columns that its questions use: (file_id, date_position, date_format, measure_position, measure)."""
    money = F.lit(False)
    for word in QUESTION_MEASURE_KEYWORDS:
        money = money | F.lower("name").contains(word)
    stats = column_stats(u)
    is_date = F.col("kind").isin("string", "timestamp") & (F.col("n_dates") > 0) & (F.col("n_dates") == F.col("n_present"))
    rank = F.when(id_like(F.col("name")), 2).when(money, 0).otherwise(1)
    measure = F.min(F.when(F.col("kind").isin(*NUMERIC_KINDS), F.struct(rank, F.col("position"), F.col("name"))))
    date = F.min(F.when(is_date, F.struct("position", "date_format")))
    return stats.groupBy("file_id").agg(date.alias("d"), measure.alias("m")).select(
        "file_id", F.col("d.position").alias("date_position"), F.col("d.date_format").alias("date_format"),
        F.col("m.position").alias("measure_position"), F.col("m.name").alias("measure"),
    )


def _parsed(cell: Column, date_format: Column) -> Column:
    """`cell` read in the format that the row names."""
    return F.coalesce(*(F.when(date_format == f.name, parse_with(cell, f.name)) for f in DATE_FORMATS))


def answer_on_uploads(questions: DataFrame, u: Uploads) -> DataFrame:
    """Answers to `questions` (question_id, question, file_id), as in `questions.answer`, with their `file_id`.

    `u` holds cleaned tables. Words of questions and of cell values carry their
    file's number, so one join matches the questions of all files. Questions
    without a file have the status `no_table`, those whose file has no number
    column `no_measure`.
    """
    chosen = materialize(question_columns(u), "question-columns")
    asked = questions.select("question_id", "question", F.col("file_id").alias("_file"))
    files = asked.groupBy("question_id").agg(F.max("_file").alias("file_id"))
    slots = question_slots(asked).join(files, "question_id").join(chosen, "file_id", "left")
    slots = materialize(slots.withColumn("has_date", F.col("date_position").isNotNull()), "upload-question-slots")
    wanted = chosen.join(slots.where("measure is not null").select("file_id").distinct(), "file_id")

    cells = u.typed.select("file_id", "row_no", "position", "kind", "cell", "number").join(wanted, "file_id")
    date = F.when(F.col("position") == F.col("date_position"), _parsed(F.col("cell"), F.col("date_format")))
    rows = cells.groupBy("file_id", "row_no").agg(
        F.max(date).alias("_ts"), F.max(F.when(F.col("position") == F.col("measure_position"), F.col("number"))).alias("_m"), F.first("date_position").alias("_dated")
    ).where("_dated is null or _ts is not null")
    rows = materialize(rows, "upload-rows")
    text = cells.where("kind = 'string'").select("file_id", "row_no", "position", "cell").join(rows, ["file_id", "row_no"])

    def marked(words: Column) -> Column:
        return F.transform(words, lambda w: F.concat(F.col("file_id").cast("string"), F.lit(_MARK), w))

    values = text.where(F.col("cell").rlike(WORD_CHARACTER)).select("file_id", "position", F.col("cell").alias("value")).distinct()
    names = u.columns.select("file_id", "position", F.col("name").alias("column"))
    dictionary = values.join(names, ["file_id", "position"]).select("column", "position", "value", F.char_length("value").alias("n_chars"), marked(word_set(F.col("value"))).alias("words"))
    matches = match_values(slots.where("measure is not null").select("question_id", marked(F.col("words")).alias("words")), dictionary)
    q = materialize(slots.join(matches, "question_id", "left"), "upload-question-matches")

    # Sums of all rows of a file stand under its number, those of a value under number and column.
    k_column = F.concat_ws(_MARK, F.col("file_id").cast("string"), F.col("matched_column"))
    q = q.withColumn("k_column", k_column).withColumn("k_value", F.coalesce(F.lower("matched_value"), F.lit("")))
    day = [F.year("_ts").alias("year"), F.month("_ts").alias("month"), F.weekday("_ts").alias("weekday")]
    every = rows.select(F.col("file_id").cast("string").alias("k_column"), F.lit("").alias("k_value"), *day, "_m")
    keys = q.where("matched_column is not null").select("k_column", "k_value").distinct()
    named = text.join(names, ["file_id", "position"]).select(
        F.concat_ws(_MARK, F.col("file_id").cast("string"), "column").alias("k_column"), F.lower("cell").alias("k_value"), *day, "_m"
    ).join(keys, ["k_column", "k_value"], "left_semi")
    sums = every.unionByName(named).groupBy("k_column", "k_value", "year", "month", "weekday").agg(F.sum("_m").alias("s"))

    found = answers_from_cells(q.where("measure is not null"), materialize(sums, "upload-sums"))
    nothing = q.where("measure is null").select("question_id", F.when(F.col("file_id").isNull(), "no_table").otherwise("no_measure").alias("status"))
    return found.unionByName(nothing, allowMissingColumns=True).join(files, "question_id")
