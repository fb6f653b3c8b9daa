"""Jobs over the store's order-line export (`shop_orders`).

Each job takes a Spark session and the folder holding the stored tables and
returns a DataFrame. Where a result can be stated in plain SQL, the SQL sits
beside the job as a constant named for what it computes (DuckDB dialect, over
views named like the tables); the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.dates import ISO_FORMAT, parse_with
from tablescope.functions.kinds import col, nan_as_null
from tablescope.operators import charts, cleaning, dependencies, profile, quality
from tablescope.operators.standard_values import standard_values as find_standard_values, with_standard_values
from tablescope.operators.stats import scan_columns
from tablescope.plans.sql_forms import clean_sql, column_profile_sql, quality_report_sql, sql as _sql
from tablescope.session import materialize, output_root
from tablescope.sources.sinks import write_csv_folder, write_parquet
from tablescope.sources.tables import read_table

TABLE = "shop_orders"


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


# ---------------------------------------------------------------- chart data

MONTHLY_SALES_SQL = _sql(r"""
WITH p AS (
  SELECT CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
              THEN try_cast(order_date AS TIMESTAMP) END AS ts,
         NUM(sales) AS v
  FROM shop_orders),
m AS (SELECT date_trunc('month', ts)::DATE AS month, sum(v) AS total FROM p WHERE ts IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(month) FROM m)::TIMESTAMP, (SELECT max(month) FROM m)::TIMESTAMP,
                                      INTERVAL 1 MONTH))::DATE AS month)
SELECT last_day(cal.month) AS month_end, coalesce(m.total, 0)::DOUBLE AS total
FROM cal LEFT JOIN m USING (month)
""")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar month of the ISO order date, every month from first to last."""
    return charts.monthly_sum(store(spark, data_dir), "order_date", "sales", ISO_FORMAT)


CATEGORY_SALES_SQL = _sql("""
SELECT category, coalesce(sum(NUM(sales)), 0)::DOUBLE AS total
FROM shop_orders WHERE category IS NOT NULL GROUP BY category
""")


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.group_aggregate(store(spark, data_dir), "category", "sales", "sum", "total")


CATEGORY_MEAN_SALES_SQL = _sql("""
SELECT category, avg(NUM(sales))::DOUBLE AS mean
FROM shop_orders WHERE category IS NOT NULL GROUP BY category
""")


def category_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.group_aggregate(store(spark, data_dir), "category", "sales", "mean", "mean")


SEGMENT_COUNTS_SQL = _sql("""
SELECT segment, count(NUM(sales))::BIGINT AS n
FROM shop_orders WHERE segment IS NOT NULL GROUP BY segment
""")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.group_aggregate(store(spark, data_dir), "segment", "sales", "count", "n")


SEGMENT_SHARES_SQL = _sql("""
WITH c AS (SELECT segment, count(*) AS n FROM shop_orders WHERE segment IS NOT NULL GROUP BY segment)
SELECT segment, n::BIGINT AS n, n / sum(n) OVER () AS share,
       (row_number() OVER (ORDER BY n DESC, segment))::INT AS rank
FROM c
""")


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.value_shares(store(spark, data_dir), "segment")


TOP_CITIES_BY_SALES_SQL = _sql("""
WITH c AS (SELECT city, coalesce(sum(NUM(sales)), 0)::DOUBLE AS total
           FROM shop_orders WHERE city IS NOT NULL GROUP BY city)
SELECT (row_number() OVER (ORDER BY total DESC, city))::INT AS rank, city, total
FROM c ORDER BY total DESC, city LIMIT 10
""")


def top_cities_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.top_groups(store(spark, data_dir), "city", "sales", 10)


SALES_HISTOGRAM_SQL = _sql("""
WITH v AS (SELECT NUM(sales) AS v FROM shop_orders),
b AS (SELECT min(v) AS mn, max(v) AS mx, (max(v) - min(v)) / 30 AS w FROM v),
g AS (SELECT floor((v - mn) / w)::BIGINT AS g0, v, mn, w FROM v, b WHERE v IS NOT NULL AND w > 0),
f AS (SELECT least(29, greatest(0, g0 - (CASE WHEN v < mn + g0 * w THEN 1 ELSE 0 END)
                                        + (CASE WHEN v >= mn + (g0 + 1) * w THEN 1 ELSE 0 END))) AS bin FROM g
      UNION ALL SELECT 0 AS bin FROM v, b WHERE v IS NOT NULL AND w = 0),
c AS (SELECT bin, count(*) AS n FROM f GROUP BY bin)
SELECT r.range::INT AS bin, mn + r.range * w AS lo, mn + (r.range + 1) * w AS hi, coalesce(c.n, 0)::BIGINT AS n
FROM range(30) r CROSS JOIN b LEFT JOIN c ON c.bin = r.range
""")


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.histogram(store(spark, data_dir), "sales", 30)


SALES_CUT_BINS_SQL = _sql("""
WITH v AS (SELECT NUM(sales) AS v FROM shop_orders),
b0 AS (SELECT min(v) AS mn, max(v) AS mx FROM v),
b1 AS (SELECT CASE WHEN mn = mx THEN mn - (CASE WHEN mn = 0 THEN 0.001 ELSE 0.001 * abs(mn) END) ELSE mn END AS mn,
              CASE WHEN mn = mx THEN mx + (CASE WHEN mn = 0 THEN 0.001 ELSE 0.001 * abs(mn) END) ELSE mx END AS mx
       FROM b0),
e AS (SELECT list_transform(range(11), lambda i: CASE WHEN i = 10 THEN mx
                                                 WHEN i = 0 THEN mn - 0.001 * (mx - mn)
                                                 ELSE mn + i * ((mx - mn) / 10) END) AS edges FROM b1),
c AS (SELECT len(list_filter(edges[2:10], lambda x: x < v)) AS bin, count(*) AS n FROM v, e WHERE v IS NOT NULL GROUP BY 1)
SELECT r.range::INT AS bin, edges[r.range + 1] AS lo, edges[r.range + 2] AS hi, coalesce(c.n, 0)::BIGINT AS n
FROM range(10) r CROSS JOIN e LEFT JOIN c ON c.bin = r.range
""")


def sales_cut_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.cut(store(spark, data_dir), "sales", 10)


def _cut_sql(column: str) -> str:
    """DuckDB: bin index 0-9 of `column` cut into ten right-closed equal-width bins, as a CTE body."""
    return f"""
      WITH v AS (SELECT NUM({column}::DOUBLE) AS v FROM shop_orders),
      b0 AS (SELECT min(v) AS mn, max(v) AS mx FROM v),
      b1 AS (SELECT CASE WHEN mn = mx THEN mn - (CASE WHEN mn = 0 THEN 0.001 ELSE 0.001 * abs(mn) END) ELSE mn END AS mn,
                    CASE WHEN mn = mx THEN mx + (CASE WHEN mn = 0 THEN 0.001 ELSE 0.001 * abs(mn) END) ELSE mx END AS mx
             FROM b0)
      SELECT list_transform(range(11), lambda i: CASE WHEN i = 10 THEN mx WHEN i = 0 THEN mn - 0.001 * (mx - mn)
                                                      ELSE mn + i * ((mx - mn) / 10) END) AS edges FROM b1"""


SALES_QUANTITY_HEATMAP_SQL = _sql(f"""
WITH xe AS ({_cut_sql("sales")}),
ye AS ({_cut_sql("quantity")}),
pts AS (SELECT NUM(sales) AS x, quantity::DOUBLE AS y FROM shop_orders
        WHERE NUM(sales) IS NOT NULL AND quantity IS NOT NULL),
c AS (SELECT len(list_filter(xe.edges[2:10], lambda e: e < x)) AS x_bin,
             len(list_filter(ye.edges[2:10], lambda e: e < y)) AS y_bin, count(*) AS n
      FROM pts, xe, ye GROUP BY 1, 2)
SELECT gx.range::INT AS x_bin, gy.range::INT AS y_bin, coalesce(c.n, 0)::BIGINT AS n
FROM range(10) gx CROSS JOIN range(10) gy LEFT JOIN c ON c.x_bin = gx.range AND c.y_bin = gy.range
""")


def sales_quantity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.heatmap(store(spark, data_dir), "sales", "quantity", 10)


SALES_QUANTITY_TREND_SQL = _sql("""
WITH p AS (SELECT sales AS x, quantity::DOUBLE AS y FROM shop_orders
           WHERE NUM(sales) IS NOT NULL AND quantity IS NOT NULL)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN power(corr(x, y), 2) END AS r2
FROM p
""")


def sales_quantity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.ols_trend(store(spark, data_dir), "sales", "quantity")


SALES_QUANTITY_FITTED_POINTS_SQL = _sql("""
WITH p AS (SELECT row_id, NUM(sales) AS x, quantity AS y FROM shop_orders
           WHERE NUM(sales) IS NOT NULL AND quantity IS NOT NULL),
f AS (SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y::DOUBLE, x) END AS b,
             CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y::DOUBLE, x) END AS a FROM p)
SELECT row_id, x, y, a + b * x AS fitted FROM p, f
""")


def sales_quantity_fitted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.fitted_points(store(spark, data_dir), "sales", "quantity", ["row_id"])


CATEGORY_SALES_BOX_SQL = _sql("""
WITH v AS (SELECT category AS g, sales AS v FROM shop_orders
           WHERE category IS NOT NULL AND NUM(sales) IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS category, n::BIGINT AS n, q1, median, q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN v USING (g) GROUP BY q.g, n, q1, median, q3
""")


def category_sales_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.box_stats(store(spark, data_dir), "category", "sales")


def approx_category_sales_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.approx_box_stats(store(spark, data_dir), "category", "sales")


def forecast_monthly_sales(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Linear-trend forecast of monthly Sales for the `horizon` months after the last order month."""
    return charts.linear_forecast(monthly_sales(spark, data_dir), horizon)


def default_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data of all eight charts over their default columns, as one long table."""
    from tablescope.operators.chart_data import all_chart_data

    return all_chart_data(store(spark, data_dir))


# ---------------------------------------------------------------- cleaning

DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(store(spark, data_dir))


def _imputation_sql(columns: list[tuple[str, bool, bool]]) -> str:
    """DuckDB: fill value per numeric (mean) and text (most frequent, ties to the smallest) column."""
    select = ", ".join(f"NUM({n}) AS {n}" if is_float else n for n, is_float, _ in columns) + ", loaded_at"
    parts = []
    for n, _, numeric in columns:
        if numeric:
            parts.append(f"SELECT '{n}' AS \"column\", 'mean' AS method, avg({n})::DOUBLE AS mean_value, "
                         f"NULL::VARCHAR AS mode_value, (count(*) - count({n}))::BIGINT AS n_filled FROM d")
        else:
            parts.append(f"SELECT '{n}', 'mode', NULL::DOUBLE, coalesce((SELECT v FROM (SELECT {n} AS v, count(*) AS k "
                         f"FROM d WHERE {n} IS NOT NULL GROUP BY 1 ORDER BY k DESC, v LIMIT 1)), ''), "
                         f"(count(*) - count({n}))::BIGINT FROM d")
    return f"WITH d AS (SELECT DISTINCT {select} FROM shop_orders)\n" + "\nUNION ALL ".join(parts)


IMPUTATION_VALUES_SQL = _sql(_imputation_sql([
    ("row_id", False, True), ("order_id", False, False), ("order_date", False, False), ("ship_date", False, False),
    ("ship_mode", False, False), ("customer_id", False, False), ("customer_name", False, False),
    ("segment", False, False), ("city", False, False), ("state", False, False), ("region", False, False),
    ("category", False, False), ("sub_category", False, False), ("product_name", False, False),
    ("sales", True, True), ("quantity", False, True), ("discount", True, True), ("profit", True, True),
]))


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct = cleaning.drop_duplicate_rows(nan_as_null(store(spark, data_dir)))
    return cleaning.fill_values(distinct)


_STORE_CLEAN = clean_sql([
    ("row_id", "keep"), ("order_id", "text"), ("order_date", "text"), ("ship_date", "text"), ("ship_mode", "text"),
    ("customer_id", "text"), ("customer_name", "text"), ("segment", "text"), ("city", "text"), ("state", "text"),
    ("region", "text"), ("category", "text"), ("sub_category", "text"), ("product_name", "text"),
    ("sales", "float"), ("quantity", "mean"), ("discount", "float"), ("profit", "float"), ("loaded_at", "keep"),
], TABLE)

CLEAN_ORDERS_SQL = _sql(_STORE_CLEAN)

CLEAN_THEN_MONTHLY_SALES_SQL = _sql(r"""
WITH cleaned AS (""" + _STORE_CLEAN + r"""),
p AS (
  SELECT CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
              THEN try_cast(order_date AS TIMESTAMP) END AS ts, sales AS v
  FROM cleaned),
m AS (SELECT date_trunc('month', ts)::DATE AS month, sum(v) AS total FROM p WHERE ts IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(month) FROM m)::TIMESTAMP, (SELECT max(month) FROM m)::TIMESTAMP,
                                      INTERVAL 1 MONTH))::DATE AS month)
SELECT last_day(cal.month) AS month_end, coalesce(m.total, 0)::DOUBLE AS total
FROM cal LEFT JOIN m USING (month)
""")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned store table, also published as a headered CSV folder."""
    cleaned = cleaning.clean(store(spark, data_dir))
    write_csv_folder(cleaned, f"{output_root(spark)}/cleaned_{TABLE}")
    return cleaned


PARSE_ORDER_DATES_SQL = _sql(r"""
SELECT row_id, try_cast(order_date AS TIMESTAMP) AS order_ts FROM shop_orders
WHERE regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
  AND try_cast(order_date AS TIMESTAMP) IS NOT NULL
""")


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose order date reads in the column's best format, with the parsed time."""
    df = store(spark, data_dir)
    fmt = scan_columns(df.select("order_date")).by_name("order_date").date_format
    ts = parse_with("order_date", fmt) if fmt else F.lit(None).cast("timestamp_ntz")
    return df.select("row_id", ts.alias("order_ts")).where(F.col("order_ts").isNotNull())


COLUMNS_BY_KIND_SQL = """
SELECT column_name AS name, (ordinal_position - 1)::INT AS position,
       CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN data_type = 'VARCHAR' THEN 'text'
            WHEN data_type LIKE 'TIMESTAMP%' OR data_type = 'DATE' THEN 'temporal'
            ELSE 'other' END AS kind,
       regexp_matches(lower(column_name), 'id|row|index|sr|serial|no') AS id_like
FROM information_schema.columns WHERE table_name = 'shop_orders'
"""


def columns_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.columns_by_kind(store(spark, data_dir))


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows of the raw export; which six is open since the table has no row order."""
    return store(spark, data_dir).limit(6)


def clean_then_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default chart end to end: clean, then monthly Sales by the cleaned ISO order date."""
    cleaned = cleaning.clean(store(spark, data_dir))
    return charts.monthly_sum(cleaned, "order_date", "sales", ISO_FORMAT)


DUPLICATE_ROW_GROUPS_SQL = _sql("""
SELECT row_id, order_id, count(*)::BIGINT AS copies FROM shop_orders
GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city, state,
         region, category, sub_category, product_name, sales, quantity, discount, profit, loaded_at
HAVING count(*) >= 2
""")


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_groups(store(spark, data_dir), ["row_id", "order_id"])


# ---------------------------------------------------------------- quality

_STORE_KINDS = [
    ("row_id", "numeric"), ("order_id", "text"), ("order_date", "text"), ("ship_date", "text"),
    ("ship_mode", "text"), ("customer_id", "text"), ("customer_name", "text"), ("segment", "text"),
    ("city", "text"), ("state", "text"), ("region", "text"), ("category", "text"), ("sub_category", "text"),
    ("product_name", "text"), ("sales", "float"), ("quantity", "numeric"), ("discount", "float"),
    ("profit", "float"), ("loaded_at", "temporal"),
]
_STORE_PROFILE = column_profile_sql(_STORE_KINDS, TABLE)

PROFILE_COLUMNS_SQL = _sql(f"""
SELECT name, position::INT, kind, id_like, n_rows, n_present, n_distinct, variance, date_format, n_dates
FROM ({_STORE_PROFILE})""")

DATE_COLUMNS_SQL = _sql(f"""
SELECT name, position::INT, date_format AS format, n_dates FROM ({_STORE_PROFILE})
WHERE n_dates > 0.3 * n_rows AND n_dates > 0""")

COLUMN_QUALITY_SQL = _sql(f"""
SELECT name AS "column", n_present, completeness, consistency, validity FROM ({_STORE_PROFILE})""")

QUALITY_SCORES_SQL = _sql(quality_report_sql([
    ("row_id", "numeric"), ("order_id", "text"), ("order_date", "text"), ("ship_date", "text"),
    ("ship_mode", "text"), ("customer_id", "text"), ("customer_name", "text"), ("segment", "text"),
    ("city", "text"), ("state", "text"), ("region", "text"), ("category", "text"), ("sub_category", "text"),
    ("product_name", "text"), ("sales", "float"), ("quantity", "numeric"), ("discount", "float"),
    ("profit", "float"), ("loaded_at", "temporal"),
], TABLE))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the raw export, also written as a headered CSV folder."""
    # One row: keep it on the driver so writing and returning it does not rescore the table.
    report = spark.createDataFrame(quality.quality_report(store(spark, data_dir)).collect(), quality.REPORT_SCHEMA)
    write_csv_folder(report, f"{output_root(spark)}/quality_report_{TABLE}")
    return report


def quality_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_advice(quality.quality_report(store(spark, data_dir)))


def clean_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, publish it with its quality report and advice, return the report."""
    root = output_root(spark)
    cleaned = cleaning.clean(store(spark, data_dir))
    write_csv_folder(cleaned, f"{root}/cleaned_{TABLE}")
    # The report is one row: keep it on the driver so the three uses do not rescore the table.
    report = spark.createDataFrame(quality.quality_report(cleaned).collect(), quality.REPORT_SCHEMA)
    write_csv_folder(report, f"{root}/quality_report_cleaned_{TABLE}")
    write_csv_folder(quality.quality_advice(report), f"{root}/quality_advice_cleaned_{TABLE}")
    return report


def _distinct_count_sql(columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_float in columns:
        ref = f'NUM("{name}")' if is_float else f'"{name}"'
        parts.append(f"count(DISTINCT {ref})")
    return " + ".join(parts)


_STORE_COLUMNS = [
    ("row_id", False), ("order_id", False), ("order_date", False), ("ship_date", False), ("ship_mode", False),
    ("customer_id", False), ("customer_name", False), ("segment", False), ("city", False), ("state", False),
    ("region", False), ("category", False), ("sub_category", False), ("product_name", False), ("sales", True),
    ("quantity", False), ("discount", True), ("profit", True), ("loaded_at", False),
]

TABLE_KPIS_SQL = _sql(f"""
SELECT count(*)::BIGINT AS n_rows, 19 AS n_columns, ({_distinct_count_sql(_STORE_COLUMNS)})::BIGINT AS distinct_total
FROM shop_orders
""")


def table_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_kpis(store(spark, data_dir))


def approx_table_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_kpis(store(spark, data_dir), approx=True)


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_quality(store(spark, data_dir))


def _band_sql(name: str, cast: str = "") -> str:
    v = f'NUM("{name}"::DOUBLE)'
    return f"""
SELECT '{name}' AS "column", count(v)::BIGINT AS n_present, avg(v) AS mean, stddev_samp(v) AS sd,
       avg(v) - 4 * stddev_samp(v) AS lo, avg(v) + 4 * stddev_samp(v) AS hi,
       (SELECT CASE WHEN s.sd IS NULL OR s.sd = 0 OR s.mn = s.mx THEN s.n
                    ELSE count_if(x.v BETWEEN s.m - 4 * s.sd AND s.m + 4 * s.sd) END
        FROM (SELECT {v} AS v FROM shop_orders) x,
             (SELECT count(v) AS n, avg(v) AS m, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
              FROM (SELECT {v} AS v FROM shop_orders)) s
        GROUP BY s.sd, s.mn, s.mx, s.n)::BIGINT AS n_inside
FROM (SELECT {v} AS v FROM shop_orders)"""


SIGMA_BAND_BOUNDS_SQL = _sql("\nUNION ALL".join(
    _band_sql(n) for n in ["row_id", "sales", "quantity", "discount", "profit"]
))


def sigma_band_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sigma_bands(store(spark, data_dir))


OUTLIER_ROWS_SQL = _sql("""
WITH v AS (SELECT row_id, NUM(sales) AS sales FROM shop_orders),
s AS (SELECT avg(sales) AS m, stddev_samp(sales) AS sd, min(sales) AS mn, max(sales) AS mx FROM v)
SELECT row_id, sales FROM v, s
WHERE sales IS NOT NULL AND sd > 0 AND mn < mx AND (sales < m - 4 * sd OR sales > m + 4 * sd)
""")


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose Sales lies outside the 4σ band, written apart from the rest, and returned."""
    df = store(spark, data_dir)
    outside = quality.outside_band(df, "sales")
    # Each side is written by itself: one write of both would first sort whole rows by side.
    for label, side in (("true", outside), ("false", ~F.coalesce(outside, F.lit(False)))):
        write_parquet(df.where(side), f"{output_root(spark)}/{TABLE}_by_sales_outlier/_outlier={label}")
    return df.where(outside).select("row_id", F.nanvl(col("sales"), F.lit(None).cast("double")).alias("sales"))


# ---------------------------------------------------------------- profile and roles

def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(store(spark, data_dir))


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(store(spark, data_dir), approx=True)


def date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = store(spark, data_dir)
    return profile.date_columns_table(df, scan_columns(df, moments=False))


def pick_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    df = store(spark, data_dir)
    main, rule, second = profile.pick_measures(scan_columns(df, dates=False))
    return spark.createDataFrame([(main, rule, second)], "main_measure string, rule string, second_measure string")


def pick_category(spark: SparkSession, data_dir: str) -> DataFrame:
    df = store(spark, data_dir)
    main, rule = profile.pick_category(df, scan_columns(df, dates=False, moments=False))
    return spark.createDataFrame([(main, rule)], "main_category string, rule string")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = store(spark, data_dir)
    roles, _ = profile.infer_roles(df)
    return profile.roles_table(df, roles)


QUESTION_COLUMNS_SQL = _sql(f"""
WITH p AS ({_STORE_PROFILE})
SELECT (SELECT name FROM p WHERE kind IN ('text', 'temporal') AND n_present > 0 AND n_dates = n_present
        ORDER BY position LIMIT 1) AS date_column,
       coalesce(
         (SELECT name FROM p WHERE kind = 'numeric' AND NOT id_like
                                AND regexp_matches(lower(name), 'sale|revenue|amount|price|profit')
          ORDER BY position LIMIT 1),
         (SELECT name FROM p WHERE kind = 'numeric' AND NOT id_like ORDER BY position LIMIT 1),
         (SELECT name FROM p WHERE kind = 'numeric' ORDER BY position LIMIT 1)) AS measure_column
""")


def question_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = store(spark, data_dir)
    date, measure = profile.question_columns(scan_columns(df, moments=False))
    return spark.createDataFrame([(date, measure)], "date_column string, measure_column string")


def chart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = store(spark, data_dir)
    roles, _ = profile.infer_roles(df)
    return spark.createDataFrame(profile.recommend_charts(roles), "chart string, x string, y string")


# ---------------------------------------------------------------- filters

FILTER_ORDERS_BY_VALUE_SQL = _sql("""
SELECT row_id, city FROM shop_orders WHERE lower(city) = lower('port alvenor')
""")


def filter_orders_by_value(spark: SparkSession, data_dir: str, value: str = "port alvenor") -> DataFrame:
    from tablescope.operators.filters import filter_value

    return filter_value(store(spark, data_dir), "city", value).select("row_id", "city")


FILTER_ORDERS_BY_CALENDAR_SQL = _sql(r"""
WITH p AS (SELECT row_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
                               THEN try_cast(order_date AS TIMESTAMP) END AS ts FROM shop_orders)
SELECT row_id, ts::DATE AS order_day FROM p
WHERE ts IS NOT NULL AND year(ts) IN (2020, 2022) AND month(ts) IN (3, 12) AND isodow(ts) - 1 IN (3)
""")


def filter_orders_by_calendar(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, ...] = (2020, 2022),
    months: tuple[int, ...] = (3, 12),
    weekdays: tuple[int, ...] = (3,),
) -> DataFrame:
    from tablescope.operators.filters import filter_calendar

    df = store(spark, data_dir).withColumn("_ts", parse_with("order_date", ISO_FORMAT))
    kept = filter_calendar(df.where(F.col("_ts").isNotNull()), "_ts", list(years), list(months), list(weekdays))
    return kept.select("row_id", F.col("_ts").cast("date").alias("order_day"))


# ---------------------------------------------------------------- corrections and rules

_STORE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "city", "state", "region",
    "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit", "loaded_at",
]


def _dependency_sql(a: str, b: str) -> str:
    return (
        f"SELECT '{a}' AS determinant, '{b}' AS dependent, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_values, "
        f"coalesce(sum(n - most), 0)::BIGINT AS n_violations FROM (SELECT sum(n) AS n, max(n) AS most FROM "
        f"(SELECT {a} AS a, {b} AS b, count(*) AS n FROM d WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL) GROUP BY a)"
    )


COLUMN_DEPENDENCIES_SQL = _sql(
    "WITH d AS MATERIALIZED (SELECT DISTINCT "
    + ", ".join(f"NUM({c}) AS {c}" if c in ("sales", "discount", "profit") else c for c in _STORE_COLUMNS)
    + " FROM shop_orders)\n"
    + "\nUNION ALL ".join(_dependency_sql(a, b) for a in _STORE_COLUMNS for b in _STORE_COLUMNS if a != b)
)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two columns of the export, whether one determines the other and how many rows break that rule."""
    return dependencies.column_dependencies(store(spark, data_dir))


def standard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values that are not in standard form; the corrected export is published with its quality before and after."""
    root = output_root(spark)
    orders = store(spark, data_dir)
    found = materialize(find_standard_values(orders, ["order_date", "ship_date"]), "standard-values")
    corrected = f"{root}/standardized_{TABLE}"
    write_parquet(with_standard_values(orders, found), corrected)
    before, after = (
        quality.quality_report(rows).withColumn("table_version", F.lit(label)) for label, rows in (("before", orders), ("after", spark.read.parquet(corrected)))
    )
    write_csv_folder(before.unionByName(after), f"{root}/quality_report_standardized_{TABLE}")
    return found


SALES_AGAINST_TARGETS_SQL = _sql(r"""
WITH o AS (
  SELECT state, NUM(sales) AS v,
         year(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
                   THEN try_cast(order_date AS TIMESTAMP) END) AS year
  FROM shop_orders),
y AS (SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM o),
t AS (SELECT state, year, sum(v) AS total FROM o WHERE year IS NOT NULL GROUP BY ALL)
SELECT s.State AS state, y.year, s.Target AS target, coalesce(t.total, 0)::DOUBLE AS total,
       CASE WHEN s.Target <> 0 THEN coalesce(t.total, 0)::DOUBLE / s.Target END AS attainment
FROM territories s CROSS JOIN y LEFT JOIN t ON t.state = s.State AND t.year = y.year
""")


def sales_against_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's sales per year against its yearly target, for every year from the first order to the last."""
    orders = nan_as_null(store(spark, data_dir).select("state", "order_date", "sales"))
    per_year = orders.select("state", F.year(parse_with("order_date", ISO_FORMAT)).alias("year"), "sales").where("year is not null")
    totals = materialize(per_year.groupBy("state", "year").agg(F.sum("sales").alias("total")), "state-years")
    years = totals.agg(F.min("year").alias("first"), F.max("year").alias("last")).first()
    calendar = F.sequence(F.lit(years["first"]).cast("int"), F.lit(years["last"]).cast("int"))
    targets = read_table(spark, data_dir, "territories").select(F.col("State").alias("state"), F.col("Target").cast("bigint").alias("target"), F.explode(calendar).alias("year"))
    total = F.coalesce("total", F.lit(0.0))
    return targets.join(totals, ["state", "year"], "left").select(
        "state", "year", "target", total.alias("total"), F.when(F.col("target") != 0, total / F.col("target")).alias("attainment")
    )
