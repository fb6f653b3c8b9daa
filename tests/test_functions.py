import datetime as dt

from tablescope.functions.dates import DATE_FORMATS, parse_with
from tablescope.operators.cleaning import standardize_names


def test_standardize_names_suffixes_collisions():
    assert standardize_names([" Unit  Price ", "A", "a"]) == ["unit__price", "a", "a_2"]
    assert standardize_names(["s.no", "Hire Date", "a", "a", "a"]) == ["s.no", "hire_date", "a", "a_2", "a_3"]


def test_each_format_reads_only_its_shape(spark):
    values = [
        "2020-02-28", "2020-02-30", "2020-02-28 13:45:01", "2020/2/3", "12/31/2020", "31/12/2020",
        "12-31-2020", "31-12-2020", "5-Feb-2020", "5 feb 2020", "Feb 5, 2020", "February 5, 2020",
        "2020", "march", "12:30", " 2020-02-28", None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", *[parse_with("v", f.name).alias(f.name) for f in DATE_FORMATS]).collect()
    parsed = {r["v"]: {f.name for f in DATE_FORMATS if r[f.name] is not None} for r in out}
    assert parsed["2020-02-28"] == {"yyyy-MM-dd"}
    assert parsed["2020-02-30"] == set()
    assert parsed["2020-02-28 13:45:01"] == {"yyyy-MM-dd"}
    assert parsed["2020/2/3"] == {"yyyy/M/d"}
    assert parsed["12/31/2020"] == {"M/d/yyyy"}
    assert parsed["31/12/2020"] == {"d/M/yyyy"}
    assert parsed["12-31-2020"] == {"M-d-yyyy"}
    assert parsed["31-12-2020"] == {"d-M-yyyy"}
    assert parsed["5-Feb-2020"] == {"d-MMM-yyyy"}
    assert parsed["5 feb 2020"] == {"d MMM yyyy"}
    assert parsed["Feb 5, 2020"] == {"MMM d, yyyy"}
    assert parsed["February 5, 2020"] == {"MMMM d, yyyy"}
    for not_a_date in ("2020", "march", "12:30", " 2020-02-28", None):
        assert parsed[not_a_date] == set()
    ts = {r["v"]: r["yyyy-MM-dd"] for r in out}
    assert ts["2020-02-28 13:45:01"] == dt.datetime(2020, 2, 28, 13, 45, 1)
