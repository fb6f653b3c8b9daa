"""DuckDB forms shared by the SQL statements that state what some jobs return.

`sql` expands `NUM(x)`, a NaN-safe numeric read; `quality_report_sql` writes
the five quality scores of a table with the ten candidate date formats
spelled out as regular expressions.
"""

from __future__ import annotations

import re


def sql(text: str) -> str:
    """Expand `NUM(x)`, a NaN-safe numeric read, in DuckDB SQL.

    DuckDB's `isnan` misses some NaN bit patterns, so the text form is tested.
    """
    return re.sub(r"NUM\(([^()]*)\)", r"(CASE WHEN lower((\1)::VARCHAR) LIKE '%nan%' THEN NULL ELSE \1 END)", text)


# DuckDB forms of the ten candidate date formats: (pattern, year group, month group, day group, month names).
_SQL_DATE_SHAPES = [
    (r"(\d{4})-(\d{2})-(\d{2})( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?", 1, 2, 3, None),
    (r"(\d{4})/(\d{1,2})/(\d{1,2})", 1, 2, 3, None),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", 3, 1, 2, None),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", 3, 2, 1, None),
    (r"(\d{1,2})-(\d{1,2})-(\d{4})", 3, 1, 2, None),
    (r"(\d{1,2})-(\d{1,2})-(\d{4})", 3, 2, 1, None),
    (r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", 3, 2, 1, "abbr"),
    (r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", 3, 2, 1, "abbr"),
    (r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", 3, 1, 2, "abbr"),
    (r"([A-Za-z]+) (\d{1,2}), (\d{4})", 3, 1, 2, "full"),
]
_SQL_MONTHS = {
    "abbr": "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']",
    "full": "['january','february','march','april','may','june','july','august','september','october',"
            "'november','december']",
}


def _sql_is_date(column: str, shape: tuple) -> str:
    pattern, y, m, d, names = shape

    def g(i: int) -> str:
        return f"regexp_extract({column}, '^{pattern}$', {i})"

    month = (f"list_position({_SQL_MONTHS[names]}, lower({g(m)}))" if names else f"try_cast({g(m)} AS INTEGER)")
    built = (f"try_cast(lpad({g(y)}, 4, '0') || '-' || lpad(({month})::VARCHAR, 2, '0') || '-' || "
             f"lpad({g(d)}, 2, '0') AS DATE)")
    return f"(regexp_full_match({column}, '{pattern}') AND {built} IS NOT NULL)"


def quality_report_sql(columns: list[tuple[str, str]], table: str) -> str:
    """DuckDB: the five quality scores of `table`; `columns` are (name, kind) with kind numeric, float,
    temporal or text."""
    select = ", ".join(f"NUM({n}) AS {n}" if k == "float" else n for n, k in columns)
    present = " + ".join(f"count({n})" for n, _ in columns)
    parts, valid = [], []
    for n, k in columns:
        if k in ("numeric", "float", "temporal"):
            parts.append("100.0")
        else:
            counts = ", ".join(f"(SELECT count_if({_sql_is_date(n, sh)}) FROM t)" for sh in _SQL_DATE_SHAPES)
            parts.append(f"100.0 * greatest({counts}) / (SELECT n FROM c)")
        if k in ("numeric", "float"):
            valid.append(
                f"(SELECT CASE WHEN count(v) < 2 OR coalesce(stddev_samp(v), 0) = 0 OR min(v) = max(v) THEN 100.0 "
                f"ELSE 100.0 * count_if(v BETWEEN (SELECT avg({n}::DOUBLE) - 4 * stddev_samp({n}::DOUBLE) FROM t) "
                f"AND (SELECT avg({n}::DOUBLE) + 4 * stddev_samp({n}::DOUBLE) FROM t)) / count(v) END "
                f"FROM (SELECT {n}::DOUBLE AS v FROM t))"
            )
    consistency = f"(({' + '.join(parts)}) / {len(columns)})"
    validity = f"(({' + '.join(valid)}) / {len(valid)})" if valid else "100.0"
    return f"""
WITH t AS (SELECT {select} FROM {table}),
c AS (SELECT count(*) AS n, ({present}) AS present FROM t),
u AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM t)),
s AS (SELECT CASE WHEN n * {len(columns)} > 0 THEN 100.0 * present / (n * {len(columns)}) ELSE 0 END AS completeness,
             CASE WHEN n > 0 THEN 100.0 * (1 - (n - d) / n) ELSE 100.0 END AS uniqueness,
             CASE WHEN n > 0 THEN {consistency} ELSE 100.0 END AS consistency,
             {validity} AS validity
      FROM c, u)
SELECT round_even(completeness, 1) AS completeness, round_even(uniqueness, 1) AS uniqueness,
       round_even(consistency, 1) AS consistency, round_even(validity, 1) AS validity,
       round_even(0.35 * completeness + 0.15 * uniqueness + 0.25 * consistency + 0.25 * validity, 1) AS overall
FROM s
"""


# Names of the ten candidate formats, in the order of the shapes above.
_SQL_FORMAT_NAMES = [
    "yyyy-MM-dd", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy", "M-d-yyyy", "d-M-yyyy", "d-MMM-yyyy", "d MMM yyyy",
    "MMM d, yyyy", "MMMM d, yyyy",
]
_ID_PARTS = ["id", "row", "index", "sr", "serial", "no"]


def column_profile_sql(columns: list[tuple[str, str]], table: str) -> str:
    """DuckDB: one row per column with its profile and per-column quality figures.

    Columns: name, position, kind, id_like, n_rows, n_present, n_distinct,
    variance, date_format, n_dates, completeness, consistency, validity.
    """
    names = "[" + ", ".join(f"'{n}'" for n in _SQL_FORMAT_NAMES) + "]"
    rows = []
    for i, (n, k) in enumerate(columns):
        kind = {"float": "numeric"}.get(k, k)
        id_like = "true" if any(p in n.lower() for p in _ID_PARTS) else "false"
        if k == "text":
            counts = "[" + ", ".join(f"count_if({_sql_is_date(n, sh)})" for sh in _SQL_DATE_SHAPES) + "]"
            dates = f"list_max({counts})"
            fmt = f"CASE WHEN {dates} > 0 THEN {names}[list_position({counts}, {dates})] END"
        elif k == "temporal":
            dates, fmt = f"count({n})", "'native'"
        else:
            dates, fmt = "0", "NULL"
        numeric = k in ("numeric", "float")
        variance = f"var_samp({n}::DOUBLE)" if numeric else "NULL::DOUBLE"
        validity = (
            f"CASE WHEN count({n}) < 2 OR coalesce(stddev_samp({n}::DOUBLE), 0) = 0 OR min({n}) = max({n}) THEN 100.0 "
            f"ELSE 100.0 * count_if({n}::DOUBLE BETWEEN (SELECT avg({n}::DOUBLE) - 4 * stddev_samp({n}::DOUBLE) FROM t) "
            f"AND (SELECT avg({n}::DOUBLE) + 4 * stddev_samp({n}::DOUBLE) FROM t)) / count({n}) END"
            if numeric else "NULL::DOUBLE"
        )
        consistency = "100.0" if k != "text" else f"100.0 * {dates} / count(*)"
        rows.append(
            f"SELECT '{n}' AS name, {i} AS position, '{kind}' AS kind, {id_like} AS id_like, count(*)::BIGINT AS n_rows, "
            f"count({n})::BIGINT AS n_present, count(DISTINCT {n})::BIGINT AS n_distinct, {variance} AS variance, "
            f"{fmt} AS date_format, ({dates})::BIGINT AS n_dates, 100.0 * count({n}) / count(*) AS completeness, "
            f"{consistency} AS consistency, {validity} AS validity FROM t"
        )
    select = ", ".join(f"NUM({n}) AS {n}" if k == "float" else n for n, k in columns)
    return f"WITH t AS (SELECT {select} FROM {table})\n" + "\nUNION ALL ".join(rows)


def clean_sql(columns: list[tuple[str, str]], table: str) -> str:
    """DuckDB: the cleaned table. Kinds: `keep` (no gaps, kept as is), `mean` (integer with gaps: double,
    mean-filled), `float` (NaN read as missing, mean-filled), `text` (most frequent value, ties to the
    smallest, else '')."""
    select = ", ".join(f"NUM({n}) AS {n}" if k == "float" else n for n, k in columns)
    out = []
    for n, k in columns:
        if k in ("mean", "float"):
            out.append(f"coalesce({n}::DOUBLE, (SELECT avg({n}::DOUBLE) FROM d)) AS {n}")
        elif k == "text":
            out.append(
                f"coalesce({n}, (SELECT coalesce((SELECT v FROM (SELECT {n} AS v, count(*) AS k FROM d "
                f"WHERE {n} IS NOT NULL GROUP BY 1 ORDER BY k DESC, v LIMIT 1)), ''))) AS {n}"
            )
        else:
            out.append(n)
    return f"WITH d AS (SELECT DISTINCT {select} FROM {table})\nSELECT {', '.join(out)} FROM d"
