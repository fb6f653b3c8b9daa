import math

from tablescope.operators.cleaning import clean, fill_values, impute


def test_mean_fill_widens_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n bigint")
    out = impute(df)
    assert dict(out.dtypes)["n"] == "double"
    assert sorted(r["n"] for r in out.collect()) == [1.0, 1.5, 2.0]


def test_mode_fill_takes_smallest_on_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "t string")
    assert sorted(r["t"] for r in impute(df).collect()) == ["a", "a", "a", "b", "b"]


def test_all_missing_columns(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "t string, d double")
    rows = impute(df).collect()
    assert all(r["t"] == "" for r in rows)
    assert all(r["d"] is None for r in rows)


def test_clean_standardizes_dedups_and_treats_nan_as_missing(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), "a "), (1, float("nan"), "a "), (2, 4.0, None), (3, 2.0, "a ")],
        "`Row ID` bigint, ` Unit Price` double, Name string",
    )
    out = clean(df, materialize_distinct=False)
    assert out.columns == ["row_id", "unit_price", "name"]
    rows = sorted(map(tuple, out.collect()))
    assert rows == [(1, 3.0, "a "), (2, 4.0, "a "), (3, 2.0, "a ")]


def test_fill_values_reports_methods(spark):
    df = spark.createDataFrame([(1, "x"), (None, "x"), (3, None)], "n bigint, t string")
    got = {r["column"]: r for r in fill_values(df).collect()}
    assert got["n"]["method"] == "mean" and math.isclose(got["n"]["mean_value"], 2.0) and got["n"]["n_filled"] == 1
    assert got["t"]["method"] == "mode" and got["t"]["mode_value"] == "x" and got["t"]["n_filled"] == 1
