"""Cheapest repairs of conversations against a search over all states with whole edit strings."""

import hashlib
import heapq
import random

import pytest

from tablescope.llm.dialogues import cheapest_edits, join_stretches, repair_report, stretch_edits

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(roles, faults):
    """Ways in order of cost, then of their edits."""
    ways, seen = [(0, "", 0, "")], set()
    while ways:
        cost, edits, i, last = heapq.heappop(ways)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(roles) and last in ("", "a"):
            return cost, edits
        speaker = "a" if last == "u" else "u"
        heapq.heappush(ways, (cost + 2, edits + "I", i, speaker))
        if i < len(roles):
            heapq.heappush(ways, (cost + 3, edits + "D", i + 1, last))
            if faults[i] not in "bd":
                extra = int(faults[i] == "t")
                heapq.heappush(ways, (cost + 2 + extra, edits + "R", i + 1, speaker))
                if (last, roles[i]) in AFTER:
                    heapq.heappush(ways, (cost + extra, edits + "K", i + 1, AFTER[last, roles[i]]))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 7, 20, 61])
def test_edits_are_the_cheapest_and_first(length):
    rng = random.Random(length)
    for _ in range(200 if length < 20 else 30):
        roles, faults = ("".join(rng.choices(letters, k=length)) for letters in ("uuaas x", "     tbd"))
        expected = _cheapest(roles, faults)
        assert cheapest_edits(roles, faults) == expected
        parts = [stretch_edits(roles[i : i + 5], faults[i : i + 5], False) for i in range(0, length, 5)]
        assert join_stretches(parts) == expected


def _report(rows):
    rows = sorted(((r[0] is not None, r[0] or 0, r[1] or "", r[2] or "") for r in rows))
    turns = [r[1] for r in rows if r[0]]
    faults, seen = "", set()
    for _, _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults += "b" if not words else "d" if (role, text) in seen else " " if words[-1] in ".!?" else "t"
        seen.add((role, text))
    roles = "".join((r[2] or " ")[0] for r in rows)
    cost, audit = _cheapest(roles, faults)
    lines, at, last = [], 0, ""
    for edit in audit:
        speaker = "assistant" if last == "u" else "user"
        if edit == "I":
            lines.append(speaker + ":")
        elif edit != "D":
            lines.append(f"{rows[at][2] if edit == 'K' else speaker}:{rows[at][3]}")
        at += edit != "I"
        last = lines[-1][0] if lines else ""
    illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports_equal_a_plain_reading(table):
    # Invented chat turns, some of them deliberately broken.
    rng = random.Random(8)
    texts = ["Yes.", "No!", "", " \n", None, "Why? ", "cut off", "Größe.\n", "a\nb."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "other"]
    talks = {k: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 12))] for k in range(60)}
    talks[None] = [(0, "user", "Hello."), (2, "assistant", "Hi.")]
    talks[99] = [(k, "user" if k % 2 else "assistant", f"Turn {k}" + "." * (k % 5)) for k in range(150)]
    turns = table("conv_id bigint, turn bigint, role string, text string, cost string", [(k, *t, "x") for k, rows in talks.items() for t in rows])
    conversations = table("conv_id bigint", [(k,) for k in [*talks, 500, 99]])
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, conversations, stretch=10).collect()}
    assert got == {k: _report(rows) for k, rows in talks.items()} | {500: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_repairing_nothing(table):
    turns = table("conv_id bigint, turn bigint, role string, text string", [])
    assert repair_report(turns, turns).count() == 0
