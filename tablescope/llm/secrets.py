"""Finding credentials in texts: fixed patterns, and literals assigned to names that suggest a secret.

The lexer reads `name = "literal"`, `name: literal`, `"name": "literal"` and
`export NAME=literal` as source code, configuration files and shell scripts
write them, with types, subscripts, string prefixes, escapes, strings over
several lines and indented blocks. A call is no literal. A name assigned to
another name takes over its literal, so `k = "..."; password = k` marks the
literal, too, in either order. A literal counts as a secret
when its name and its own look together score high enough; one of several words
only when its name alone does, as that of a passphrase.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind string, start bigint, end bigint>>"
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
LEAST_SCORE = 3.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PAIR = re.compile(
    r"""
    (?<![A-Za-z0-9_.-])["']?(?P<name>[A-Za-z_][A-Za-z0-9_.-]*+)["']?(?:\]|\[\d*+\])?[\x20\t]*+  # also in a subscript, or an array's
    (?::[\x20\t]*+[A-Za-z_][\w.,|\[\]\x20\t]*+(?==(?!=)))?                                  # its type
    (?::=|=>|=(?!=)|:(?![:/]))[\x20\t]*+
    (?:
        (?:[rbuf]{1,2}(?=["']))?(?:
            \"{3}(?P<long>(?:[^"\\]++|\\.|"(?!""))*+)"{3} | '{3}(?P<long_single>(?:[^'\\]++|\\.|'(?!''))*+)'{3}
            | "(?P<double>(?:[^"\\\n]++|\\[^\n])*+)" | '(?P<single>(?:[^'\\\n]++|\\[^\n])*+)' | `(?P<template>[^`\n]*+)`
            | "(?P<path>[^"\n]*+)" | '(?P<path_single>[^'\n]*+)'                                # ends in a backslash
        )
        | [|>][+-]?[\x20\t]*+\n(?P<indent>[\x20\t]++)(?P<block>[^\n]++(?:\n(?P=indent)[^\n]++)*+)
        | (?P<bare>[^\s"'`,;(){}\[\]<>|]++)(?![(\[])                                          # neither a call nor a lookup
    )
    """,
    re.VERBOSE | re.DOTALL,
)
#: Parts of names, and how strongly each suggests a secret.
SENSITIVE_NAMES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 3, "apikey": 3, "credential": 3, "credentials": 3,
    "pass": 2, "auth": 2, "private": 2, "access": 1, "api": 1, "key": 1, "signing": 1, "encryption": 1, "session": 1, "client": 0.5,
}
#: Values that stand in for a secret.
PLACEHOLDERS = {"password", "secret", "token", "changeme", "example", "none", "null", "true", "false", "undefined", "your", "todo", "xxx"}

_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    return sum(SENSITIVE_NAMES.get(p, 0) for p in set(parts))


def literal_score(literal: str, spaces: bool = False) -> float:
    """Bits per character beyond those of plain words; far below zero for what cannot be a secret, as text with spaces unless `spaces`."""
    if len(literal.strip()) < 8 or (not spaces and any(c.isspace() for c in literal)) or {p.lower() for p in _NAME_PART.findall(literal)} & PLACEHOLDERS:
        return -10.0
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    kinds = sum(any(test(c) for c in counts) for test in (str.islower, str.isupper, str.isdigit))
    return bits - 3 + 0.5 * (kinds - 1)


def _named_constant(name: str, names: dict[str, str], literals: dict[str, tuple[int, int]]) -> tuple[int, int] | None:
    """The literal behind a name that may stand for other names; names on the way then lead there directly."""
    passed = {}
    while name in names and name not in passed:
        passed[name] = None
        name = names[name]
    names.update((p, name) for p in passed if p != name)
    return literals.get(name)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that sensitive names hold, directly or through other names, defined before or after."""
    pairs: list[tuple[str, tuple[int, int], str | None]] = []
    literals: dict[str, tuple[int, int]] = {}
    names: dict[str, str] = {}
    for m in _PAIR.finditer(text):
        name, bare, span = m["name"], m["bare"], m.span(m.lastgroup)
        if bare in literals:
            span, bare = literals[bare], None
        pairs.append((name, span, bare))
        if bare is None:
            literals[name] = span
        elif name not in literals:
            names[name] = bare
    found: dict[tuple[int, int], float] = {}
    for name, span, bare in pairs:
        if bare is not None:
            span = _named_constant(bare, names, literals) or span
        found[span] = max(found.get(span, 0.0), name_score(name))
    return sorted(
        span for span, score in found.items()
        if score > 0 and score + literal_score(text[slice(*span)], spaces=score >= LEAST_SCORE) >= LEAST_SCORE
    )


def find_secrets(text: str | None) -> list[dict]:
    """All spans in the order of their start, then of `KINDS`; a literal that a pattern's span holds is not repeated."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        covered: list[list[int]] = []
        for a, _, b in sorted(spans):
            if covered and a <= covered[-1][1]:
                covered[-1][1] = max(b, covered[-1][1])
            else:
                covered.append([a, b])
        for a, b in assigned_secrets(text):
            at = bisect.bisect(covered, [a, len(text)]) - 1
            if at < 0 or covered[at][1] < b:
                spans.append((a, 3, b))
    return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)]


def secret_spans(text: str | Column) -> Column:
    """An array column of the type `SPANS`: code points, end exclusive; empty for null and empty texts."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts in batches:
            yield pa.array([find_secrets(t.as_py()) for t in texts], kind)

    return F.arrow_udf(run, SPANS)(text)


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """`docs` with the column `into`, which replaces one of the same name."""
    return docs.withColumn(into, secret_spans(text))


def span_list(spans: str | Column) -> Column:
    """`kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
