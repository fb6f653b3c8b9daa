import datetime as dt

import numpy as np

from tablescope.operators import charts


def test_monthly_sum_fills_empty_months(spark):
    df = spark.createDataFrame([("2020-01-05", 1.0), ("2020-03-09", 2.0), ("2020-03-10", None), ("bad", 5.0)],
                               "d string, v double")
    got = [(r["month_end"], r["total"]) for r in charts.monthly_sum(df, "d", "v").orderBy("month_end").collect()]
    assert got == [(dt.date(2020, 1, 31), 1.0), (dt.date(2020, 2, 29), 0.0), (dt.date(2020, 3, 31), 2.0)]


def test_histogram_and_cut_bins(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (None,), (float("nan"),)], "x double")
    hist = {r["bin"]: r["n"] for r in charts.histogram(df, "x", 5).collect()}
    assert hist == {0: 1, 1: 1, 2: 0, 3: 0, 4: 1}
    cut = {r["bin"]: r["n"] for r in charts.cut(df, "x", 5).collect()}
    assert cut == {0: 2, 1: 0, 2: 0, 3: 0, 4: 1}


def test_cut_of_constant_column(spark):
    df = spark.createDataFrame([(3.0,)] * 4, "x double")
    rows = charts.cut(df, "x", 10).collect()
    assert sum(r["n"] for r in rows) == 4 and len(rows) == 10


def test_heatmap_full_grid(spark):
    df = spark.createDataFrame([(float(i), float(i % 3)) for i in range(20)] + [(None, 1.0)], "x double, y double")
    rows = charts.heatmap(df, "x", "y", 4).collect()
    assert len(rows) == 16 and sum(r["n"] for r in rows) == 20


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(7)
    data = [("a", float(v)) for v in rng.normal(10, 3, 200).round(1)] + [("a", 100.0), ("b", 1.0), ("b", None)]
    data += [("c", 5.0)] * 7 + [(None, 3.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: r for r in charts.box_stats(df, "g", "v").collect()}
    assert set(got) == {"a", "b", "c"}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in data if k == g and v is not None])
        q1, med, q3 = np.percentile(vals, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert r["n"] == len(vals)
        assert np.allclose([r["q1"], r["median"], r["q3"]], [q1, med, q3])
        assert r["lower"] == vals[vals >= lo].min() and r["upper"] == vals[vals <= hi].max()
        assert r["n_outliers"] == int(((vals < lo) | (vals > hi)).sum())
    approx = {r["g"]: r for r in charts.approx_box_stats(df, "g", "v").collect()}
    assert approx["c"]["median"] == 5.0 and approx["a"]["n"] == 201


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 50, 300)
    y = 2.5 * x + rng.normal(0, 4, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "x double, y double")
    r = charts.ols_trend(df, "x", "y").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert r["n"] == 300
    assert np.isclose(r["slope"], slope) and np.isclose(r["intercept"], intercept)
    assert np.isclose(r["r2"], np.corrcoef(x, y)[0, 1] ** 2)
    pts = charts.fitted_points(df, "x", "y", []).collect()
    assert np.isclose(np.mean([p["fitted"] for p in pts]), np.mean(y))
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert charts.ols_trend(flat, "x", "y").first()["slope"] is None


def test_shares_and_top_groups(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), (None,)], "k string")
    rows = {r["k"]: r for r in charts.value_shares(df, "k").collect()}
    assert rows["a"]["rank"] == 1 and rows["b"]["rank"] == 2 and rows["c"]["rank"] == 3
    assert abs(sum(r["share"] for r in rows.values()) - 1.0) < 1e-12
    sales = spark.createDataFrame([("x", 1.0), ("y", 3.0), ("z", 3.0), ("w", None)], "city string, s double")
    top = [(r["rank"], r["city"], r["total"]) for r in charts.top_groups(sales, "city", "s", 3).orderBy("rank").collect()]
    assert top == [(1, "y", 3.0), (2, "z", 3.0), (3, "x", 1.0)]


def test_forecast_extends_the_trend(spark):
    monthly = spark.createDataFrame([(dt.date(2020, m, 28), float(m)) for m in range(1, 7)], "month_end date, total double")
    rows = charts.linear_forecast(monthly, 3).orderBy("month_end").collect()
    assert [r["month_end"] for r in rows] == [dt.date(2020, 7, 31), dt.date(2020, 8, 31), dt.date(2020, 9, 30)]
    assert np.allclose([r["forecast"] for r in rows], [7.0, 8.0, 9.0])


def test_global_rank_across_partitions(spark):
    from pyspark.sql import functions as F

    rows = [(f"k{i % 997:04d}", i % 13) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(16)
    counts = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    ranked = {r["k"]: r["rank"] for r in charts.global_rank(counts, [F.col("n").desc(), F.col("k").asc()], "rank").collect()}
    tally = {}
    for k, _ in rows:
        tally[k] = tally.get(k, 0) + 1
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(tally.items(), key=lambda kv: (-kv[1], kv[0])))}
    assert ranked == expected


def test_box_stats_hot_group_with_ties(spark):
    rng = np.random.default_rng(11)
    hot = np.round(rng.lognormal(3, 1, 30000), 0)
    data = [("hot", float(x)) for x in hot] + [("tiny", 2.0), ("tiny", 4.0), ("one", 9.0)]
    df = spark.createDataFrame(data, "g string, v double").repartition(8)
    got = {r["g"]: r for r in charts.box_stats(df, "g", "v").collect()}
    for g in ("hot", "tiny", "one"):
        vals = np.array([v for k, v in data if k == g])
        q1, med, q3 = np.percentile(vals, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert r["n"] == len(vals)
        assert np.allclose([r["q1"], r["median"], r["q3"]], [q1, med, q3])
        assert r["lower"] == vals[vals >= lo].min() and r["upper"] == vals[vals <= hi].max()
        assert r["n_outliers"] == int(((vals < lo) | (vals > hi)).sum())
