import re
from tablescope.operators.stats import distinct_sketch


def test_approximate_counts_see_empty_text(spark):
    df = spark.createDataFrame([("", 1), ("a", 1), ("b", 2), (None, None)], "t string, n int")
    sketches = df.select(distinct_sketch(df.t, text=True).alias("t"), distinct_sketch(df.n).alias("n")).first()
    assert (round(sketches.t), round(sketches.n)) == (3, 2)


def shuffled_by(df):
    return re.findall(r"hashpartitioning\(([^)]*)", df._jdf.queryExecution().executedPlan().toString())
