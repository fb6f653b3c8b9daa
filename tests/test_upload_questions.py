"""Questions answered on the asker's latest upload; all files and questions are invented."""

import datetime as dt
import random

import pytest

from tablescope.operators import uploaded
from tablescope.operators.asof import latest_before


@pytest.mark.parametrize("coalesced", [True, False])
def test_latest_before_equals_brute_force(spark, coalesced):
    rng = random.Random(5)
    names = ["a"] * 12 + ["b", "c", None]  # one key has most of the rows
    rows = [(k, rng.choice(names), rng.choice([None, *range(300)])) for k in range(400)]
    others = [(k, rng.choice(names), rng.choice([None, *range(300)])) for k in range(60)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    got = latest_before(
        spark.createDataFrame(rows, "id long, who string, at long"), spark.createDataFrame(others, "file long, who string, since long"), "who", "at", "since", "file"
    ).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    expected = {
        k: max(((since, f) for f, w, since in others if w == who and None not in (since, at, who) and since <= at), default=(0, None))[1] for k, who, at in rows
    }
    assert {r.id: r.file for r in got} == expected and len(got) == len(rows)
