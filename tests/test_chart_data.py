"""The default charts of one table, on rows made for the test."""

import pytest

from tablescope.operators.chart_data import all_chart_data


def test_all_charts_have_their_marks(spark):
    rows = [("2021-01-05", "Elm", 1.0, 10.0), ("2021-03-07", "Elm", 2.0, 30.0), ("2021-03-08", "Oak", 3.0, 20.0), ("2021-03-09", None, float("nan"), 5.0)]
    found = all_chart_data(spark.createDataFrame(rows, "order_date string, city string, quantity double, sales double")).collect()
    assert {r.chart for r in found} == {"line", "area", "bar", "box", "scatter", "histogram", "pie", "heatmap"} and all(r.reason for r in found)

    def marks(chart, series):
        return [(r.label, r.at, r.value) for r in found if (r.chart, r.series) == (chart, series)]

    assert sorted(marks("line", "sum")) == [("2021-01-31", None, 10.0), ("2021-02-28", None, 0.0), ("2021-03-31", None, 55.0)]
    assert sorted(marks("bar", "sum")) == [("Elm", None, 40.0), ("Oak", None, 20.0)]
    assert sorted(marks("scatter", "point")) == [(None, 10.0, 1.0), (None, 20.0, 3.0), (None, 30.0, 2.0)]
    assert sorted(marks("scatter", "trend")) == [(None, x, pytest.approx(1 + x / 20)) for x in (10.0, 20.0, 30.0)]
    assert len(marks("histogram", "count")) == 30 and min(at for _, at, _ in marks("histogram", "count")) == 5.0
    assert sorted(marks("box", "median")) == [("Elm", None, 20.0), ("Oak", None, 20.0)]


def test_a_table_of_texts_has_a_pie_only(spark):
    found = all_chart_data(spark.createDataFrame([("Elm",), ("Elm",), ("Oak",)], "city string")).collect()
    assert {(r.chart, r.label, round(r.value, 2)) for r in found} == {("pie", "Elm", 0.67), ("pie", "Oak", 0.33)}
