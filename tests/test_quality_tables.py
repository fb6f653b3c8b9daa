"""Quality reports of the stored tables against a plain-Python reading of the same formulas."""

import datetime as dt
import math
import re

import pytest
from tablescope.operators.stats import scan_columns
from tablescope.plans import store

ABBR = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
        "november", "december"]
# (pattern, which group is year, month, day, month as word) per candidate format, in tie order.
SHAPES = [
    (r"(\d{4})-(\d{2})-(\d{2})( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?", 1, 2, 3, None),
    (r"(\d{4})/(\d{1,2})/(\d{1,2})", 1, 2, 3, None),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", 3, 1, 2, None),
    (r"(\d{1,2})/(\d{1,2})/(\d{4})", 3, 2, 1, None),
    (r"(\d{1,2})-(\d{1,2})-(\d{4})", 3, 1, 2, None),
    (r"(\d{1,2})-(\d{1,2})-(\d{4})", 3, 2, 1, None),
    (r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", 3, 2, 1, ABBR),
    (r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", 3, 2, 1, ABBR),
    (r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", 3, 1, 2, ABBR),
    (r"([A-Za-z]+) (\d{1,2}), (\d{4})", 3, 1, 2, FULL),
]


def is_date(v, shape):
    pattern, y, m, d, names = shape
    hit = re.fullmatch(pattern, v) if v is not None else None
    if not hit:
        return False
    month = names.index(hit.group(m).lower()) + 1 if names and hit.group(m).lower() in names else (
        None if names else int(hit.group(m)))
    try:
        dt.date(int(hit.group(y)), month, int(hit.group(d)))
        return month is not None
    except (TypeError, ValueError):
        return False


def present(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def brute_report(rows, fields):
    n = len(rows)
    cells = n * len(fields)
    completeness = 100.0 * sum(present(r[f]) for r in rows for f, _ in fields) / cells if cells else 0.0
    keys = {tuple(None if not present(r[f]) else r[f] for f, _ in fields) for r in rows}
    uniqueness = 100.0 * (1 - (n - len(keys)) / n) if n else 100.0
    parts, validity = [], []
    for f, kind in fields:
        if kind in ("numeric", "temporal", "boolean"):
            parts.append(100.0)
        else:
            best = max(sum(is_date(r[f], s) for r in rows) for s in SHAPES)
            parts.append(100.0 * best / n if n else 100.0)
        if kind == "numeric":
            vals = [float(r[f]) for r in rows if present(r[f])]
            if len(vals) < 2 or min(vals) == max(vals):
                validity.append(100.0)
            else:
                mean = sum(vals) / len(vals)
                sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
                validity.append(100.0 * sum(mean - 4 * sd <= v <= mean + 4 * sd for v in vals) / len(vals))
    consistency = sum(parts) / len(parts) if parts and n else 100.0
    valid = sum(validity) / len(validity) if validity else 100.0
    overall = 0.35 * completeness + 0.15 * uniqueness + 0.25 * consistency + 0.25 * valid
    return [completeness, uniqueness, consistency, valid, overall]


def test_best_formats_match_brute_force(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    stats = scan_columns(df)
    rows = [r.asDict() for r in df.collect()]
    for c in stats.columns:
        if c.kind == "text":
            assert c.format_counts == [sum(is_date(r[c.name], s) for r in rows) for s in SHAPES], c.name


def test_lines_without_outliers_are_written_apart_too(spark, tmp_path):
    data, before = str(tmp_path / "data"), spark.conf.get("tablescope.output.dir")
    spark.createDataFrame([(k, 1.0 + k % 2) for k in range(30)], "row_id bigint, sales double").write.parquet(f"{data}/shop_orders.parquet")
    spark.conf.set("tablescope.output.dir", str(tmp_path / "out"))
    try:
        assert store.outlier_rows(spark, data).count() == 0
    finally:
        spark.conf.set("tablescope.output.dir", before)
    assert [spark.read.parquet(str(tmp_path / f"out/shop_orders_by_sales_outlier/_outlier={side}")).count() for side in ("true", "false")] == [0, 30]
