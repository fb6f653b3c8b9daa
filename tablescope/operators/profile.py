"""Column profile and the roles inferred from it.

A profile is one row per column: kind, identifier-like name, counts, sample
variance, distinct values, and how many values read as dates in the column's
best format. Roles (main measure, second measure, main category, preferred
date, question date and measure) and chart suggestions are small decisions
over that profile, made on the Spark driver over at most one row per column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.kinds import is_id_like, kind_of
from tablescope.operators.stats import TableStats, distinct_counts, scan_columns

# Measure names by priority: the earliest keyword found in a numeric column name wins.
MEASURE_KEYWORDS = ["sales", "profit", "amount", "amt", "revenue", "price", "total", "quantity", "qty", "count", "value"]
# Category names by priority, matched in text column names.
CATEGORY_KEYWORDS = [
    "category", "segment", "region", "state", "city", "country", "sub_category", "sub-category", "department",
]
# Name parts that mark the preferred date column.
DATE_NAME_KEYWORDS = ["order", "date", "time", "year", "month", "timestamp"]
# Name parts that mark the measure questions are answered with.
QUESTION_MEASURE_KEYWORDS = ["sale", "revenue", "amount", "price", "profit"]
# A text column is a date column when more than this share of rows are dates.
DATE_SHARE = 0.3
# The cardinality rule prefers categories with at most this many distinct values.
CATEGORY_MAX_DISTINCT = 50
CHART_TYPES = ["line", "area", "bar", "box", "scatter", "histogram", "pie", "heatmap"]
# What each chart is good for.
CHART_REASONS = {
    "line": "a measure month by month",
    "area": "how much each month adds",
    "bar": "groups side by side",
    "scatter": "whether two measures move together",
    "histogram": "which values are common",
    "pie": "how often each group occurs",
    "box": "spread and outliers within groups",
    "heatmap": "where two measures meet most often",
}

KINDS_SCHEMA = "name string, position int, kind string, id_like boolean"
PROFILE_SCHEMA = (
    "name string, position int, kind string, id_like boolean, n_rows bigint, n_present bigint, "
    "n_distinct bigint, variance double, date_format string, n_dates bigint"
)
APPROX_PROFILE_SCHEMA = "name string, kind string, n_rows bigint, n_present bigint, variance double, n_distinct double"
DATE_COLUMNS_SCHEMA = "name string, position int, format string, n_dates bigint"


@dataclass
class Roles:
    date_columns: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    main_measure: str | None = None
    measure_rule: str | None = None
    second_measure: str | None = None
    main_category: str | None = None
    category_rule: str | None = None
    preferred_date: str | None = None
    question_date: str | None = None
    question_measure: str | None = None


def columns_by_kind(df: DataFrame) -> DataFrame:
    rows = [(f.name, i, kind_of(f.dataType), is_id_like(f.name)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, KINDS_SCHEMA)


def profile_columns(df: DataFrame, approx: bool = False) -> DataFrame:
    """The profile table. Exact distinct counts use one grouped pass; `approx` uses sketches."""
    stats = scan_columns(df, approx_distinct=approx, exact_distinct=not approx)
    spark = df.sparkSession
    if approx:
        rows = [
            (c.name, c.kind, stats.n_rows, c.n_present, c.variance if c.kind == "numeric" else None, c.n_distinct)
            for c in stats.columns
        ]
        return spark.createDataFrame(rows, APPROX_PROFILE_SCHEMA)
    rows = []
    for c in stats.columns:
        n_dates = c.n_dates if c.kind in ("text", "temporal") else 0
        fmt = c.date_format if n_dates > 0 else None
        rows.append(
            (c.name, c.position, c.kind, c.id_like, stats.n_rows, c.n_present, c.n_distinct,
             c.variance if c.kind == "numeric" else None, fmt, n_dates)
        )
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def date_columns(stats: TableStats) -> list:
    """Temporal columns and text columns where more than 30% of rows are dates."""
    return [
        c for c in stats.columns
        if c.kind in ("text", "temporal") and c.n_dates > DATE_SHARE * stats.n_rows and c.n_dates > 0
    ]


def _first_keyword(names: list[str], keywords: list[str]) -> str | None:
    for kw in keywords:
        for n in names:
            if kw in n.lower():
                return n
    return None


def pick_measures(stats: TableStats) -> tuple[str | None, str | None, str | None]:
    """(main measure, rule, second measure) among non-id-like numeric columns."""
    numeric = [c for c in stats.columns if c.kind == "numeric" and not c.id_like]
    names = [c.name for c in numeric]
    main = _first_keyword(names, MEASURE_KEYWORDS)
    rule = "keyword" if main else None
    if main is None and numeric:
        best = None
        for c in numeric:
            v = c.variance if c.variance is not None else float("-inf")
            if best is None or v > best[0]:
                best = (v, c.name)
        main, rule = best[1], "variance"
    second = next((n for n in names if n != main), None)
    return main, rule, second


def pick_category(df: DataFrame, stats: TableStats) -> tuple[str | None, str | None]:
    """(main category, rule) among non-id-like text columns.

    Distinct counts are computed only when no name matches a keyword.
    """
    cands = [c.name for c in stats.columns if c.kind == "text" and not c.id_like]
    if not cands:
        return None, None
    hit = _first_keyword(cands, CATEGORY_KEYWORDS)
    if hit:
        return hit, "keyword"
    sub = df.select(*[F.col("`" + c.replace("`", "``") + "`") for c in cands])
    found = {r["position"]: r["n_distinct"] for r in distinct_counts(sub).collect()}
    counts = [(found.get(i, 0), n) for i, n in enumerate(cands)]
    small = [x for x in counts if x[0] <= CATEGORY_MAX_DISTINCT]
    pool = small or counts
    best = pool[0]
    for x in pool[1:]:
        if x[0] > best[0]:
            best = x
    return best[1], "cardinality"


def preferred_date(dates: list[str]) -> str | None:
    for d in dates:
        if any(k in d.lower() for k in DATE_NAME_KEYWORDS):
            return d
    return dates[0] if dates else None


def question_columns(stats: TableStats) -> tuple[str | None, str | None]:
    """(date column, measure) used to answer questions.

    The date column is the first text or temporal column whose every present
    value is a date in one format; numbers never count. The measure is the
    first non-id-like numeric column named like a money figure, else the first
    non-id-like numeric column, else the first numeric column.
    """
    date = next(
        (c.name for c in stats.columns if c.kind in ("text", "temporal") and c.all_present_are_dates()), None
    )
    numeric = [c.name for c in stats.columns if c.kind == "numeric"]
    plain = [n for n in numeric if not is_id_like(n)]
    measure = next((n for n in plain if any(k in n.lower() for k in QUESTION_MEASURE_KEYWORDS)), None)
    measure = measure or (plain[0] if plain else None) or (numeric[0] if numeric else None)
    return date, measure


def infer_roles(df: DataFrame, stats: TableStats | None = None) -> tuple[Roles, TableStats]:
    stats = stats or scan_columns(df)
    roles = Roles()
    roles.date_columns = [c.name for c in date_columns(stats)]
    roles.numeric = [c.name for c in stats.columns if c.kind == "numeric" and not c.id_like]
    roles.categorical = [c.name for c in stats.columns if c.kind == "text" and not c.id_like]
    roles.main_measure, roles.measure_rule, roles.second_measure = pick_measures(stats)
    roles.main_category, roles.category_rule = pick_category(df, stats)
    roles.preferred_date = preferred_date(roles.date_columns)
    roles.question_date, roles.question_measure = question_columns(stats)
    return roles, stats


def recommend_charts(roles: Roles) -> list[tuple[str, str | None, str | None]]:
    """Columns suggested for each of the eight charts; a chart without inputs gets (None, None)."""
    m, s, c, d = roles.main_measure, roles.second_measure, roles.main_category, roles.preferred_date
    pair = {
        "line": (d, m) if d and m else (None, None),
        "area": (d, m) if d and m else (None, None),
        "bar": (c, m) if c and m else (None, None),
        "box": (c, m) if c and m else (None, None),
        "scatter": (m, s) if m and s else (None, None),
        "histogram": (m, None) if m else (None, None),
        "pie": (c, None) if c else (None, None),
        "heatmap": (roles.numeric[0], roles.numeric[1]) if len(roles.numeric) >= 2 else (None, None),
    }
    return [(chart, *pair[chart]) for chart in CHART_TYPES]


def roles_table(df: DataFrame, roles: Roles) -> DataFrame:
    """One row per column with its role flags."""
    rows = [
        (
            name,
            name in roles.date_columns,
            name in roles.numeric,
            name in roles.categorical,
            name == roles.main_measure,
            name == roles.second_measure,
            name == roles.main_category,
            name == roles.preferred_date,
        )
        for name in df.columns
    ]
    return df.sparkSession.createDataFrame(
        rows,
        "name string, is_date boolean, is_numeric boolean, is_categorical boolean, is_main_measure boolean, "
        "is_second_measure boolean, is_main_category boolean, is_preferred_date boolean",
    )


def date_columns_table(df: DataFrame, stats: TableStats) -> DataFrame:
    rows = [(c.name, c.position, c.date_format, c.n_dates) for c in date_columns(stats)]
    return df.sparkSession.createDataFrame(rows, DATE_COLUMNS_SCHEMA)
