"""Recovering speakers from plain transcripts, and writing them as uniform chat turns.

A hidden Markov model reads a transcript line by line. Its states are a role
and whether the line opens a turn or continues one; a line shows which marker
it begins with (`User:`, `### Response:`, `[assistant]` ...), whether a blank
line stands before it and whether it ends as a question. Viterbi decoding finds
the most likely roles, also where markers are missing or unknown.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS = "array<struct<turn int, role string, text string>>"

_MARKER = re.compile(r"^[ \t]*(?:#{1,6}[ \t]*|\*\*|<\|?|\[)?([A-Za-z][A-Za-z0-9_ ]{0,30}?)(?:\*\*:|:\*\*|\|?>|\]:?|[ \t]*:)(?:[ \t]+|$)")


def marker_of(line: str) -> tuple[str, str]:
    """The lower-cased name that marks the line's speaker ('' without one) and the rest of the line."""
    m = _MARKER.match(line)
    return (m[1].strip().lower(), line[m.end() :]) if m else ("", line)


def line_features(lines: list[str]) -> list[tuple[int, tuple[str, str, str]]]:
    """Each line that is not blank: its index and what the model sees of it."""
    found, gap = [], "start"
    for i, line in enumerate(lines):
        if not line.strip():
            gap = gap if gap == "start" else "blank"
            continue
        found.append((i, (marker_of(line)[0], gap, "question" if line.rstrip().endswith("?") else "other")))
        gap = "none"
    return found


@dataclass
class SpeakerModel:
    """Log probabilities: of the first state, from state to state, and per state of each value of each feature."""

    states: list[tuple[str, bool]]
    first: dict[tuple[str, bool], float]
    steps: dict[tuple[tuple[str, bool], tuple[str, bool]], float]
    shown: list[dict[tuple[tuple[str, bool], str], float]]
    unseen: list[dict[tuple[str, bool], float]]


def fit_speakers(lines: DataFrame, transcript: str = "transcript_id", line_no: str = "line_no", text: str = "line", role: str = "role", opens: str = "opens") -> SpeakerModel:
    """Estimate the model from labelled lines, blank ones included: one row per line, its role and whether it opens a turn.

    All counting is grouped in Spark; only counts per state and marker come back.
    """
    order = Window.partitionBy(transcript).orderBy(line_no)

    def marker(found: pa.Array) -> pa.Array:
        return pa.array([marker_of(line.as_py() or "")[0] for line in found], pa.string())

    blank = F.trim(F.coalesce(text, F.lit(""))) == ""
    state = F.struct(F.col(role).alias("role"), F.col(opens).alias("opens"))
    spoken = F.when(~blank, state)
    seen = (
        lines.where(F.col(role).isNotNull())
        .select(F.last(spoken, True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"), state.alias("state"),
                F.lag(blank).over(order).alias("after_blank"), F.col(text).alias("line"), blank.alias("blank"))
        .where(~F.col("blank"))
        .select("before", "state", F.arrow_udf(marker, "string")("line").alias("marker"),
                F.when(F.col("before").isNull(), "start").when(F.col("after_blank"), "blank").otherwise("none").alias("gap"),
                F.when(F.rtrim("line").endswith("?"), "question").otherwise("other").alias("ending"))
    )
    counts = seen.groupBy("before", "state", "gap", "ending", F.when(F.length("marker") <= 31, F.col("marker")).alias("marker")).count()
    return _estimate([(r["before"] and tuple(r["before"]), tuple(r["state"]), (r["marker"], r["gap"], r["ending"]), r["count"]) for r in _frequent(counts).toLocalIterator()])


def _frequent(counts: DataFrame) -> DataFrame:
    """Markers that open fewer than two turns in a thousand tell names in the text, not speakers: they count as unknown."""
    share = F.sum("count").over(Window.partitionBy("marker")) / F.sum("count").over(Window.partitionBy())
    named = counts.withColumn("marker", F.when((F.col("marker") == "") | (share >= 0.002), F.col("marker")).otherwise("?"))
    return named.groupBy("before", "state", "gap", "ending", "marker").agg(F.sum("count").alias("count"))


def _estimate(rows: list[tuple]) -> SpeakerModel:
    states = sorted({state for _, state, _, _ in rows})
    totals = dict.fromkeys(states, 0)
    first, steps = dict.fromkeys(states, 0.5), {(a, b): 0.1 for a in states for b in states}
    shown: list[dict] = [{}, {}, {}]
    for before, state, features, n in rows:
        totals[state] += n
        if before is None:
            first[state] += n
        elif before in totals:
            steps[before, state] += n
        for kept, value in zip(shown, features, strict=True):
            kept[state, value] = kept.get((state, value), 0.0) + n
    leaving = {a: sum(steps[a, b] for b in states) for a in states}
    kinds = [len({v for _, v in kept}) + 1 for kept in shown]
    return SpeakerModel(
        states,
        {s: math.log(n / sum(first.values())) for s, n in first.items()},
        {(a, b): math.log(n / leaving[a]) for (a, b), n in steps.items()},
        [{(s, v): math.log((n + 0.1) / (totals[s] + 0.1 * k)) for (s, v), n in kept.items()} for kept, k in zip(shown, kinds, strict=True)],
        [{s: math.log(0.1 / (totals[s] + 0.1 * k)) for s in states} for k in kinds],
    )


def decode(model: SpeakerModel, features: list[tuple[str, str, str]]) -> list[tuple[str, bool]]:
    """The most likely state of each line (Viterbi)."""
    known = {v for _, v in model.shown[0]}
    best: dict[tuple[str, bool], float] = {}
    back: list[dict] = []
    for i, (marker, gap, ending) in enumerate(features):
        values = (marker if marker in known else "?", gap, ending)
        here = {s: sum(kept.get((s, v), rare[s]) for kept, rare, v in zip(model.shown, model.unseen, values, strict=True)) for s in model.states}
        if i == 0:
            best = {s: model.first[s] + here[s] for s in model.states}
            continue
        origin = {s: max(model.states, key=lambda a: best[a] + model.steps[a, s]) for s in model.states}
        best = {s: best[origin[s]] + model.steps[origin[s], s] + here[s] for s in model.states}
        back.append(origin)
    path = [max(best, key=best.get)] if best else []
    for origin in reversed(back):
        path.append(origin[path[-1]])
    return path[::-1]


def parse(model: SpeakerModel, transcript: str | None) -> list[dict]:
    """The turns of a transcript, without their markers; none for null and blank texts."""
    lines = (transcript or "").split("\n")
    found = line_features(lines)
    if not found or not model.states:
        return []
    turns: list[dict] = []
    last = -1
    for (i, (marker, _, _)), (role, opens) in zip(found, decode(model, [f for _, f in found]), strict=True):
        marked = opens and any((s, marker) in model.shown[0] for s in model.states if s[1])
        line = marker_of(lines[i])[1] if marked else lines[i]
        if opens or not turns or turns[-1]["role"] != role:
            turns.append({"turn": len(turns), "role": role, "text": [line] if line.strip() else []})
        else:
            turns[-1]["text"] += [""] * (i - last - 1) + [line]
        last = i
    return [t | {"text": "\n".join(t["text"])} for t in turns]


def turns(model: SpeakerModel, transcript: str | Column) -> Column:
    """An array column of the type `TURNS`."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string()), ("text", pa.string())]))
        for texts in batches:
            yield pa.array([parse(model, t.as_py()) for t in texts], kind)

    return F.arrow_udf(run, TURNS)(transcript)


def chat_text(parsed: str | Column) -> Column:
    """The turns as one text: `<|role|>`, the turn's text and `<|end|>`, each on its own lines."""
    return F.array_join(F.transform(parsed, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n"))), "")


def with_chat(df: DataFrame, model: SpeakerModel, transcript: str = "transcript") -> DataFrame:
    """`df` with the columns `turns` and `chat`, which replace columns of the same names."""
    return df.withColumn("turns", turns(model, transcript)).withColumn("chat", chat_text("turns"))
