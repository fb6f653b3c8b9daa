"""Jobs over the employee list (`staff_records`): a table whose names mislead the heuristics.

`s.no`-style serials are identifier-like, hire dates are text in mixed
formats, and there is no sales column, so roles fall back to variance and
questions have no date column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import charts, cleaning, profile, quality
from tablescope.operators.questions import answer
from tablescope.operators.stats import scan_columns
from tablescope.plans.sql_forms import clean_sql, quality_report_sql, sql
from tablescope.sources.tables import read_table

TABLE = "staff_records"


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


CLEAN_STAFF_RECORDS_SQL = sql(clean_sql([
    ("s_no", "keep"), ("employee_name", "text"), ("building", "text"), ("employee_code", "text"),
    ("department", "text"), ("status", "text"), ("hire_date", "text"), ("salary", "mean"),
], TABLE))


def clean_staff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(staff(spark, data_dir))


STAFF_MONTHLY_SALARY_SQL = r"""
WITH p AS (SELECT CASE WHEN regexp_full_match(hire_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
                       THEN try_cast(hire_date AS TIMESTAMP) END AS ts, salary FROM staff_records),
m AS (SELECT date_trunc('month', ts)::DATE AS month, sum(salary) AS total FROM p WHERE ts IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(month) FROM m)::TIMESTAMP, (SELECT max(month) FROM m)::TIMESTAMP,
                                      INTERVAL 1 MONTH))::DATE AS month)
SELECT last_day(cal.month) AS month_end, coalesce(m.total, 0)::BIGINT AS total FROM cal LEFT JOIN m USING (month)
"""


def staff_monthly_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries summed by hire month in the hire date's best format, empty months as zero."""
    df = staff(spark, data_dir)
    fmt = scan_columns(df.select("hire_date")).by_name("hire_date").date_format
    return charts.monthly_sum(df, "hire_date", "salary", fmt)


DEPARTMENT_SALARY_BOX_SQL = """
WITH v AS (SELECT department AS g, salary::DOUBLE AS v FROM staff_records
           WHERE department IS NOT NULL AND salary IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS department, n::BIGINT AS n, q1, median, q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN v USING (g) GROUP BY q.g, n, q1, median, q3
"""


def department_salary_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.box_stats(staff(spark, data_dir), "department", "salary")


STAFF_QUALITY_SCORES_SQL = sql(quality_report_sql([
    ("s_no", "numeric"), ("employee_name", "text"), ("building", "text"),
    ("employee_code", "text"), ("department", "text"), ("status", "text"), ("hire_date", "text"), ("salary", "numeric"),
], TABLE))


def staff_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(staff(spark, data_dir))


def staff_chart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    roles, _ = profile.infer_roles(staff(spark, data_dir))
    return spark.createDataFrame(profile.recommend_charts(roles), "chart string, x string, y string")


def staff_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    roles, _ = profile.infer_roles(staff(spark, data_dir))
    row = (
        roles.main_measure, roles.second_measure, roles.main_category, roles.preferred_date,
        roles.question_measure, roles.question_date,
    )
    return spark.createDataFrame(
        [row],
        "main_measure string, second_measure string, main_category string, preferred_date string, "
        "question_measure string, question_date string",
    )


def staff_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored questions answered against the employee list (no date column, measure `salary`).

    Only answered questions (status `total`) carry the matched value and the total.
    """
    answers = answer(read_table(spark, data_dir, "questions"), staff(spark, data_dir))
    answered = F.col("status") == "total"
    return answers.select(
        "question_id", "status",
        F.when(answered, F.col("matched_column")).alias("matched_column"),
        F.when(answered, F.col("matched_value")).alias("matched_value"),
        "total",
    )
