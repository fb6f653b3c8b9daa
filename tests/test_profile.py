from tablescope.operators import profile
from tablescope.operators.stats import scan_columns


def test_date_share_threshold(spark):
    three = spark.createDataFrame([("2020-01-0%d" % i if i < 4 else "x",) for i in range(1, 11)], "d string")
    four = spark.createDataFrame([("2020-01-0%d" % i if i < 5 else "x",) for i in range(1, 11)], "d string")
    assert profile.date_columns(scan_columns(three)) == []
    assert [c.name for c in profile.date_columns(scan_columns(four))] == ["d"]


def test_numbers_are_never_dates(spark):
    df = spark.createDataFrame([(2010 + i, "2020-01-0%d" % (i + 1)) for i in range(5)], "year bigint, d string")
    stats = scan_columns(df)
    assert profile.question_columns(stats) == ("d", "year")
    assert [c.name for c in profile.date_columns(stats)] == ["d"]


def test_staff_like_roles(spark):
    # Invented employee rows: a dotted serial, text dates with one placeholder, one measure.
    rows = [(i, f"name {i}", "Sales" if i % 2 else "Marketing ", "2020-01-%02d" % (i % 28 + 1), 1000 * i)
            for i in range(1, 30)]
    rows.append((30, "name 30", "Sales", "TBD", None))
    df = spark.createDataFrame(rows, "`s.no` bigint, employee_name string, department string, hire_date string, salary bigint")
    roles, _ = profile.infer_roles(df)
    assert roles.main_measure == "salary" and roles.measure_rule == "variance"
    assert roles.second_measure is None and roles.main_category == "department"
    assert roles.preferred_date == "hire_date"
    assert roles.question_measure == "salary" and roles.question_date is None
    charts = {c: (x, y) for c, x, y in profile.recommend_charts(roles)}
    assert charts["scatter"] == (None, None) and charts["heatmap"] == (None, None)
    assert charts["line"] == ("hire_date", "salary") and charts["pie"] == ("department", None)


def test_category_by_cardinality(spark):
    df = spark.createDataFrame([(f"v{i % 5}", f"w{i % 60}", float(i)) for i in range(120)], "a string, b string, x double")
    assert profile.pick_category(df, scan_columns(df)) == ("a", "cardinality")
    df2 = spark.createDataFrame([(f"v{i % 55}", f"w{i % 60}", float(i)) for i in range(120)], "a string, b string, x double")
    assert profile.pick_category(df2, scan_columns(df2)) == ("b", "cardinality")
