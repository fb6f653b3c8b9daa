"""Quality scores of the small lookup tables the service keeps (states, bakery prices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import quality
from tablescope.plans.sql_forms import quality_report_sql, sql
from tablescope.sources.tables import read_table

TERRITORY_QUALITY_SCORES_SQL = sql(quality_report_sql([
    ("State", "text"), ("Region", "text"), ("Latitude", "float"), ("Longitude", "float"),
    ("Population", "numeric"), ("Target", "numeric"),
], "territories"))

PRICE_LIST_QUALITY_SCORES_SQL = sql(quality_report_sql([("name", "text"), ("price", "text")], "price_list"))


def territory_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(read_table(spark, data_dir, "territories"))


def price_list_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price column is text (one price is a range), so the table has no numeric column."""
    return quality.quality_report(read_table(spark, data_dir, "price_list"))
