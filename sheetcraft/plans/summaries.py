"""Grouped totals, pivots, profiles and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.operators import aggregate as agg
from sheetcraft.operators import profile
from sheetcraft.plans.tables import read_table

ENTRY_ORDER = ["entered_at", "line_id"]

# Order status labels and the English column names they become.
STATUS_COLUMNS = [("已完成", "done"), ("待付款", "awaiting_payment"), ("已发货", "shipped"),
                  ("已取消", "cancelled"), ("退货", "returned")]

# Survey age bands and the column names they become.
AGE_BANDS = [("18岁以下", "under_18"), ("18-24", "a18_24"), ("25-34", "a25_34"), ("35-44", "a35_44"),
             ("45-54", "a45_54"), ("55-64", "a55_64"), ("65岁及以上", "a65_plus")]


def group_by_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per department."""
    lines = read_table(spark, data_dir, "order_lines")
    return agg.group_by(lines, ["department"], "quantity", "sum")


GROUP_BY_SUM_SQL = """
SELECT department, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum
FROM order_lines WHERE department IS NOT NULL GROUP BY department
"""


def group_by_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last known order date per customer, in entry order."""
    lines = read_table(spark, data_dir, "order_lines")
    return agg.group_stats(lines, ["customer_name"], "order_date", ["first", "last"], order=ENTRY_ORDER)


GROUP_BY_FIRST_LAST_SQL = """
SELECT customer_name,
  arg_min(order_date, (entered_at, line_id)) FILTER (WHERE order_date IS NOT NULL) AS order_date_first,
  arg_max(order_date, (entered_at, line_id)) FILTER (WHERE order_date IS NOT NULL) AS order_date_last
FROM order_lines WHERE customer_name IS NOT NULL GROUP BY customer_name
"""


def group_aggregate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: count, mean, exact median, sample std and variance of unit price."""
    lines = read_table(spark, data_dir, "order_lines")
    return agg.group_stats(lines, ["region"], "price", ["count", "mean", "median", "std", "var"])


GROUP_AGGREGATE_STATS_SQL = """
SELECT region, count(price) AS price_count, avg(price) AS price_mean, median(price) AS price_median,
       stddev_samp(price) AS price_std, var_samp(price) AS price_var
FROM order_lines WHERE region IS NOT NULL GROUP BY region
"""


def unique_values_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (department, region) pairs with row counts."""
    lines = read_table(spark, data_dir, "order_lines")
    return agg.unique_values(lines, ["department", "region"], include_count=True)


UNIQUE_VALUES_COUNT_SQL = """
SELECT department, region, count(*) AS count FROM order_lines
WHERE department IS NOT NULL AND region IS NOT NULL GROUP BY department, region
"""


def unique_values_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (gender, age band) pairs, missing values kept."""
    survey = read_table(spark, data_dir, "survey_responses")
    return agg.unique_values(survey, ["gender", "age_band"], include_count=False)


UNIQUE_VALUES_DISTINCT_SQL = """
SELECT DISTINCT gender, age_band FROM survey_responses
"""


def pivot_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity by region and order status, with a 合计 row and a total column."""
    lines = read_table(spark, data_dir, "order_lines")
    out = agg.pivot_table(lines, ["region"], ["status"], "quantity", "sum", fill_value=0, margins=True,
                          labels=[s for s, _ in STATUS_COLUMNS], total_column="total")
    return out.select("region", *[F.col(s).alias(n) for s, n in STATUS_COLUMNS], "total")


PIVOT_WITH_TOTALS_SQL = """
WITH base AS (SELECT region, status, quantity FROM order_lines
              WHERE region IS NOT NULL AND quantity IS NOT NULL
                AND status IN ('已完成', '待付款', '已发货', '已取消', '退货')),
cells AS (
  SELECT region,
    CAST(coalesce(sum(quantity) FILTER (WHERE status = '已完成'), 0) AS BIGINT) AS done,
    CAST(coalesce(sum(quantity) FILTER (WHERE status = '待付款'), 0) AS BIGINT) AS awaiting_payment,
    CAST(coalesce(sum(quantity) FILTER (WHERE status = '已发货'), 0) AS BIGINT) AS shipped,
    CAST(coalesce(sum(quantity) FILTER (WHERE status = '已取消'), 0) AS BIGINT) AS cancelled,
    CAST(coalesce(sum(quantity) FILTER (WHERE status = '退货'), 0) AS BIGINT) AS returned,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total
  FROM base GROUP BY region)
SELECT * FROM cells
UNION ALL
SELECT '合计', CAST(sum(done) AS BIGINT), CAST(sum(awaiting_payment) AS BIGINT), CAST(sum(shipped) AS BIGINT),
       CAST(sum(cancelled) AS BIGINT), CAST(sum(returned) AS BIGINT), CAST(sum(total) AS BIGINT) FROM cells
"""


def cross_tab_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each age band within each gender (rows sum to one)."""
    survey = read_table(spark, data_dir, "survey_responses")
    out = agg.cross_tab(survey, "gender", "age_band", normalize="index", labels=[b for b, _ in AGE_BANDS])
    return out.select("gender", *[F.col(b).alias(n) for b, n in AGE_BANDS])


CROSS_TAB_NORMALIZED_SQL = """
WITH base AS (SELECT gender, age_band FROM survey_responses
              WHERE gender IS NOT NULL AND age_band IN ('18岁以下','18-24','25-34','35-44','45-54','55-64','65岁及以上'))
SELECT gender,
  count(*) FILTER (WHERE age_band = '18岁以下') / count(*) AS under_18,
  count(*) FILTER (WHERE age_band = '18-24') / count(*) AS a18_24,
  count(*) FILTER (WHERE age_band = '25-34') / count(*) AS a25_34,
  count(*) FILTER (WHERE age_band = '35-44') / count(*) AS a35_44,
  count(*) FILTER (WHERE age_band = '45-54') / count(*) AS a45_54,
  count(*) FILTER (WHERE age_band = '55-64') / count(*) AS a55_64,
  count(*) FILTER (WHERE age_band = '65岁及以上') / count(*) AS a65_plus
FROM base GROUP BY gender
"""


def cross_tab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses by gender and age band with a total row and column."""
    survey = read_table(spark, data_dir, "survey_responses")
    out = agg.cross_tab(survey, "gender", "age_band", labels=[b for b, _ in AGE_BANDS], margins_name="合计")
    return out.select("gender", *[F.col(b).alias(n) for b, n in AGE_BANDS], F.col("合计").alias("total"))


CROSS_TAB_MARGINS_SQL = """
WITH base AS (SELECT gender, age_band FROM survey_responses
              WHERE gender IS NOT NULL AND age_band IN ('18岁以下','18-24','25-34','35-44','45-54','55-64','65岁及以上'))
SELECT CASE WHEN grouping(gender) = 1 THEN '合计' ELSE gender END AS gender,
  count(*) FILTER (WHERE age_band = '18岁以下') AS under_18,
  count(*) FILTER (WHERE age_band = '18-24') AS a18_24,
  count(*) FILTER (WHERE age_band = '25-34') AS a25_34,
  count(*) FILTER (WHERE age_band = '35-44') AS a35_44,
  count(*) FILTER (WHERE age_band = '45-54') AS a45_54,
  count(*) FILTER (WHERE age_band = '55-64') AS a55_64,
  count(*) FILTER (WHERE age_band = '65岁及以上') AS a65_plus,
  count(*) AS total
FROM base GROUP BY ROLLUP (gender)
"""


def unpivot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide monthly target sheet as one row per month."""
    targets = read_table(spark, data_dir, "region_targets")
    return agg.unpivot(targets, ["department", "region", "target_year"], [f"m{m:02d}" for m in range(1, 13)],
                       "variable", "value")


UNPIVOT_TARGETS_SQL = "\nUNION ALL\n".join(
    f"SELECT department, region, target_year, 'm{m:02d}' AS variable, m{m:02d} AS value FROM region_targets"
    for m in range(1, 13))


def statistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe price and quantity with exact quartiles."""
    lines = read_table(spark, data_dir, "order_lines")
    return profile.statistics_summary(lines, ["price", "quantity"])


def _summary_sql(quantile: str) -> str:
    parts = []
    for c in ("price", "quantity"):
        parts.append(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, {quantile}({c}, 0.25) AS q25, {quantile}({c}, 0.5) AS q50,
  {quantile}({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max, count(*) - count({c}) AS null_count
FROM order_lines""")
    return "\nUNION ALL".join(parts)


STATISTICS_SUMMARY_SQL = _summary_sql("quantile_cont")


def approx_statistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe price and quantity with approximate quartiles."""
    lines = read_table(spark, data_dir, "order_lines")
    return profile.statistics_summary(lines, ["price", "quantity"], approx=True)


def data_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every survey column."""
    survey = read_table(spark, data_dir, "survey_responses")
    return profile.data_statistics(survey)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values and exact nulls of every order-line column."""
    lines = read_table(spark, data_dir, "order_lines")
    return profile.approx_distinct_profile(lines)


def approx_median_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median unit price per region, with the exact price count."""
    lines = read_table(spark, data_dir, "order_lines")
    return (agg.remove_null_keys(lines, ["region"]).groupBy("region")
            .agg(F.count("price").alias("price_count"),
                 F.percentile_approx("price", 0.5, profile.APPROX_ACCURACY).alias("median_approx")))


def chart_pie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger amount per account book and its share of the total."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return profile.chart_pie(ledger, "book", "amount", "amount_sum", "share_pct")


CHART_PIE_SQL = """
WITH s AS (SELECT book, coalesce(sum(amount), 0) AS amount_sum FROM ledger_entries GROUP BY book)
SELECT book, amount_sum, amount_sum / (SELECT sum(amount_sum) FROM s) * 100 AS share_pct FROM s
"""


def chart_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line unit prices in 20 equal-width bins."""
    lines = read_table(spark, data_dir, "order_lines")
    return profile.chart_hist(lines, "price", 20)


CHART_HIST_SQL = """
WITH b AS (SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
                  CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
           FROM order_lines WHERE price IS NOT NULL),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 20 AS lower, lo + (i + 1) * (hi - lo) / 20 AS upper
      FROM b, range(20) t(i))
SELECT g.bin, g.lower, g.upper,
  (SELECT count(*) FROM order_lines o WHERE o.price >= g.lower AND (o.price < g.upper OR (g.bin = 19 AND o.price <= g.upper)))
    AS count
FROM g
"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey NPS against row position (ascending response_id)."""
    survey = read_table(spark, data_dir, "survey_responses")
    return profile.chart_series(survey, "nps", order=["response_id"])


CHART_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY response_id) - 1 AS position, nps FROM survey_responses
"""


def pivot_mean_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price by region and order status with a 合计 row and an
    overall column; totals are means over the rows, not means of cells."""
    lines = read_table(spark, data_dir, "order_lines")
    out = agg.pivot_table(lines, ["region"], ["status"], "price", "mean", fill_value=None, margins=True,
                          labels=[s for s, _ in STATUS_COLUMNS], total_column="overall")
    return out.select("region", *[F.col(s).alias(n) for s, n in STATUS_COLUMNS], "overall")


PIVOT_MEAN_WITH_TOTALS_SQL = """
WITH base AS (SELECT region, status, price FROM order_lines
              WHERE region IS NOT NULL AND price IS NOT NULL
                AND status IN ('已完成', '待付款', '已发货', '已取消', '退货'))
SELECT region,
  avg(price) FILTER (WHERE status = '已完成') AS done, avg(price) FILTER (WHERE status = '待付款') AS awaiting_payment,
  avg(price) FILTER (WHERE status = '已发货') AS shipped, avg(price) FILTER (WHERE status = '已取消') AS cancelled,
  avg(price) FILTER (WHERE status = '退货') AS returned, avg(price) AS overall
FROM base GROUP BY region
UNION ALL
SELECT '合计',
  avg(price) FILTER (WHERE status = '已完成'), avg(price) FILTER (WHERE status = '待付款'),
  avg(price) FILTER (WHERE status = '已发货'), avg(price) FILTER (WHERE status = '已取消'),
  avg(price) FILTER (WHERE status = '退货'), avg(price)
FROM base
"""


def status_shares_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each order status within each department, and within the whole company."""
    lines = read_table(spark, data_dir, "order_lines")
    shares = agg.cross_tab(lines, "department", "status", normalize="index", labels=[s for s, _ in STATUS_COLUMNS],
                           margins_name="合计")
    return shares.select("department", *[F.col(s).alias(n) for s, n in STATUS_COLUMNS])


STATUS_SHARES_BY_DEPARTMENT_SQL = """
SELECT CASE WHEN grouping(department) = 1 THEN '合计' ELSE department END AS department,
  count(*) FILTER (WHERE status = '已完成') / count(*) AS done,
  count(*) FILTER (WHERE status = '待付款') / count(*) AS awaiting_payment,
  count(*) FILTER (WHERE status = '已发货') / count(*) AS shipped,
  count(*) FILTER (WHERE status = '已取消') / count(*) AS cancelled,
  count(*) FILTER (WHERE status = '退货') / count(*) AS returned
FROM order_lines WHERE department IS NOT NULL AND status IN ('已完成', '待付款', '已发货', '已取消', '退货')
GROUP BY GROUPING SETS ((department), ())
"""
