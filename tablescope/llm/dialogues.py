"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn. Turns may be kept, given another role, deleted or inserted,
each at its price. The cheapest edits are found by iterative deepening: a
depth-first search tries edits in alphabetical order within a bound on their
cost, and the bound rises until it finds a way through. Places where it has
failed are remembered with the cost that they need at least. So the first way
found is the cheapest, and of several the first in alphabetical order.

Long conversations are searched in stretches, for every state in which one can
begin and end, and the stretches are joined by the same order.
"""

from __future__ import annotations

import hashlib
import math
import os.path
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.operators.charts import global_rank
from tablescope.session import Scratch

#: Turns searched together.
STRETCH = 32

# Prices of edits: giving a role or inserting a turn, deleting a turn, leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# The states of a conversation by what came last, and where a role leads: 0 nothing, 1 system, 2 user, 3 assistant.
_NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_SPEAKER = ["u", "u", "a", "u"]
_ENDS = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}


def cheapest_edits(roles: str, faults: str, start: int = 0, ends: tuple[int, ...] = _ENDS) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from the state `start` to one of `ends`; None if nothing does.

    `roles` holds the turns' initials, `faults` a letter each: b(lank),
    d(uplicate), t(runcated) or a space.
    """
    n = len(roles)
    left = [0] * (n + 1)  # what the turns from here on cost at least, whatever their order
    opener = [False] * (n + 1)  # whether a system turn can still be kept
    for i in range(n - 1, -1, -1):
        doomed = faults[i] in "bd"
        least = DELETE if doomed else (faults[i] == "t") * TRUNCATED + (roles[i] not in "sua") * REROLE
        left[i] = left[i + 1] + min(DELETE, least)
        opener[i] = opener[i + 1] or (roles[i] == "s" and not doomed)
    needs: dict[tuple[int, int], float] = {}

    def least_cost(i: int, state: int) -> float:
        if max(ends) == 0 and state or max(ends) == 1 and (state > 1 or state == 0 and not opener[i]):
            return math.inf
        return needs.get((i, state), left[i])

    edits: list[str] = []

    def search(i: int, state: int, bound: float) -> float:
        """0 if a way within the bound is found, then in `edits` backwards, else the least cost of any."""
        if i == n and state in ends:
            return 0
        need = math.inf
        steps = [("I", i, _NEXT[state][_SPEAKER[state]], INSERT)]
        if i < n:
            steps.insert(0, ("D", i + 1, state, DELETE))
            if faults[i] not in "bd":
                extra = (faults[i] == "t") * TRUNCATED
                if roles[i] in _NEXT[state]:
                    steps.append(("K", i + 1, _NEXT[state][roles[i]], extra))
                steps.append(("R", i + 1, _NEXT[state][_SPEAKER[state]], REROLE + extra))
        for edit, j, after, cost in steps:
            further = least_cost(j, after)
            if cost + further <= bound:
                further = search(j, after, bound - cost)
                if further == 0:
                    edits.append(edit)
                    return 0
            need = min(need, cost + further)
        needs[i, state] = need
        return need

    bound = least_cost(0, start)
    while bound < math.inf:
        above = search(0, start, bound)
        if above == 0:
            return int(bound), "".join(reversed(edits))
        bound = above
    return None


def stretch_edits(roles: str, faults: str, whole: bool) -> list[tuple[int, int, int, str]]:
    """(start, end, cost, edits) for all states at both ends of a stretch; of a whole conversation only what it needs."""
    if whole:
        return [(0, 3, *cheapest_edits(roles, faults))]
    found = ((a, b, cheapest_edits(roles, faults, a, (b,))) for a in range(4) for b in range(4))
    return [(a, b, *way) for a, b, way in found if way]


def join_stretches(stretches: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and edits of the cheapest way through all stretches."""
    settled: list[str] = []
    reached = {0: (0, "")}
    for ways in stretches:
        ahead: dict[int, tuple[int, str]] = {}
        for a, b, cost, edits in ways:
            if a in reached:
                way = (reached[a][0] + cost, reached[a][1] + edits)
                ahead[b] = min(ahead.get(b, way), way)
        shared = len(os.path.commonprefix([edits for _, edits in ahead.values()]))
        settled.append(next(iter(ahead.values()))[1][:shared])
        reached = {state: (cost, edits[shared:]) for state, (cost, edits) in ahead.items()}
    cost, edits = min(reached[state] for state in _ENDS if state in reached)
    return cost, "".join(settled) + edits


def edited(edits: str, roles: str) -> tuple[list[int | None], list[str | None]]:
    """Per turn of the repaired conversation: which turn it was (None: inserted), and its new role (None: its own)."""
    sources, given, at, state = [], [], 0, 0
    for edit in edits:
        if edit != "D":
            role = roles[at] if edit == "K" else _SPEAKER[state]
            sources.append(None if edit == "I" else at)
            given.append(None if edit == "K" else _ROLES[role])
            state = _NEXT[state][role]
        at += edit != "I"
    return sources, given


def _searched(roles: Column | str, faults: Column | str, whole: Column | str) -> Column:
    kind = "array<struct<start int, end int, cost bigint, edits string>>"

    def run(roles: pa.Array, faults: pa.Array, whole: pa.Array) -> pa.Array:
        known: dict[tuple, list] = {}
        found = []
        for turns in zip(roles.to_pylist(), faults.to_pylist(), whole.to_pylist(), strict=True):
            if turns not in known:
                known[turns] = [dict(zip(("start", "end", "cost", "edits"), way, strict=True)) for way in stretch_edits(*turns)]
            found.append(known[turns])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))

    return F.arrow_udf(run, kind)(roles, faults, whole)


_REPAIR = "cost bigint, audit string, illegal bigint, turns array<struct<source int, role string>>"


def _joined(roles: Column | str, ways: Column | str) -> Column:
    def run(roles: pa.Array, ways: pa.Array) -> pa.Array:
        found = []
        for role, stretches in zip(roles.to_pylist(), ways.to_pylist(), strict=True):
            cost, audit = join_stretches([[tuple(way.values()) for way in s] for s in stretches])
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(role, role[1:])))
            turns = [{"source": s, "role": r} for s, r in zip(*edited(audit, role), strict=True)]
            found.append({"cost": cost, "audit": audit, "illegal": illegal, "turns": turns})
        turn = pa.struct([("source", pa.int32()), ("role", pa.string())])
        return pa.array(found, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("turns", pa.list_(turn))]))

    return F.arrow_udf(run, _REPAIR)(roles, ways)


def repair(turns: DataFrame, stretch: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """Repair `turns` (conv_id, turn, role, text): what was found in each conversation, and its repaired turns.

    Turns follow each other by number, those without one first, ties by role
    and text. A turn is blank without a character other than white space, a
    duplicate if its role and text occurred before, and truncated if it does
    not end in `.`, `!` or `?`; the first of these counts. Blank turns and
    duplicates have to go. Null roles and texts count as empty, and turns
    without a conv_id are one conversation.

    The first table has `conv_id`, `gaps` (numbers missing between its first
    and last turn), `blank`, `duplicate`, `truncated`, `illegal` (neighbours
    that may not follow each other), `cost`, `audit` (the edits' initials) and
    `_conv`, which the second has with `place`, `role` and `text`.
    """
    scratch = Scratch(turns.sparkSession, "dialogues")
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ranked = global_rank(filled, [F.col(c) for c in ("conv_id", "turn", "role", "text")], "_rank")

    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    complete = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    light = scratch.keep(ranked.select(
        "conv_id", "turn", "role", "_rank", F.substring("role", 1, 1).alias("_initial"), F.sha2(F.col("text").cast("binary"), 256).alias("_digest"),
        F.when(blank, "b").when(~complete, "t").otherwise(" ").alias("_fault"),
    ), "turns")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    per_conversation = light.groupBy(F.col("conv_id").alias("_of")).agg(F.min("_rank").alias("_conv"), F.count("*").alias("_n"), F.coalesce(span, F.lit(0)).alias("gaps"))
    firsts = light.groupBy("conv_id", "role", "_digest").agg(F.min("_rank").alias("_rank")).select("_rank", F.lit(True).alias("_first"))
    fault = F.when((F.col("_fault") != "b") & F.col("_first").isNull(), "d").otherwise(F.col("_fault"))
    initial = F.when(F.col("_initial") == "", " ").otherwise(F.col("_initial"))
    placed = light.join(firsts, "_rank", "left").join(per_conversation, F.col("conv_id").eqNullSafe(F.col("_of"))).select(
        "conv_id", "_conv", "_n", "gaps", F.floor((F.col("_rank") - F.col("_conv")) / stretch).alias("_stretch"),
        F.struct("_rank", initial.alias("role"), fault.alias("fault")).alias("_turn"),
    )

    def spelled(field: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list("_turn")), lambda t: t[field]), "")

    stretches = placed.groupBy("conv_id", "_conv", "gaps", "_n", "_stretch").agg(spelled("role").alias("roles"), spelled("fault").alias("faults"))
    searched = stretches.withColumn("ways", _searched("roles", "faults", F.col("_n") <= stretch))
    # A conversation's audit is one value, so gathering its stretches takes no more than some times that.
    parts = F.array_sort(F.collect_list(F.struct("_stretch", "roles", "faults", "ways")))
    gathered = searched.groupBy("conv_id", "_conv", "gaps").agg(parts.alias("_parts"))
    faults = F.array_join(F.transform("_parts", lambda p: p["faults"]), "")
    joined = _joined(F.array_join(F.transform("_parts", lambda p: p["roles"]), ""), F.transform("_parts", lambda p: p["ways"]))
    counts = [F.length(F.regexp_replace(faults, f"[^{k[0]}]", "")).cast("bigint").alias(k) for k in ("blank", "duplicate", "truncated")]
    found = scratch.keep(gathered.select("conv_id", "_conv", "gaps", *counts, joined.alias("_r")).select("conv_id", "_conv", "gaps", "blank", "duplicate", "truncated", "_r.*"), "repairs")

    outcome = found.select("_conv", F.posexplode("turns").alias("place", "_t")).select(
        "_conv", "place", (F.col("_conv") + F.col("_t.source")).alias("_rank"), F.col("_t.role").alias("_given")
    )
    originals = ranked.select("_rank", F.col("role").alias("_own"), F.col("text").alias("_text"))
    repaired = outcome.join(originals, "_rank", "left").select(
        "_conv", "place", F.coalesce("_given", "_own").alias("role"), F.coalesce("_text", F.lit("")).alias("text")
    )
    return found.select("conv_id", "_conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired


def text_digests(turns: DataFrame) -> DataFrame:
    """`_conv` and `repaired_sha256` of its lines `role:text`, in order of `place`.

    A digest needs its lines one after another; they stream through one task
    and are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, lines = np.asarray(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]).tolist()
            done = []
            for i, j in zip(starts, starts[1:]):
                if i < j:
                    if keys[i] != current:
                        if state:
                            done.append((current, state.hexdigest()))
                        current, state = int(keys[i]), hashlib.sha256()
                    else:
                        state.update(b"\n")
                    state.update("\n".join(lines[i:j]).encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["_conv", "repaired_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["_conv", "repaired_sha256"])

    ordered = turns.select("_conv", "place", F.concat("role", F.lit(":"), "text").alias("line")).repartition("_conv").sortWithinPartitions("_conv", "place")
    return ordered.select("_conv", "line").mapInArrow(digest, "_conv bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row for each conv_id of `conversations`: faults, cost and edits (see `repair`), and the digest of its repaired text.

    Conversations without any turn in `turns` have zeros and an empty audit.
    """
    found, repaired = repair(turns, stretch)
    rows = found.join(text_digests(repaired), "_conv", "left").withColumnRenamed("conv_id", "_found")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.select("conv_id").distinct()
    return ids.join(rows, F.col("conv_id").eqNullSafe(F.col("_found")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
