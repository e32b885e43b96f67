"""Lookups, joins and concatenations across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.operators import aggregate as agg
from sheetcraft.operators import columns as cols
from sheetcraft.operators import combine
from sheetcraft.plans.tables import read_table

PRODUCT_LIST_ORDER = ["list_row"]


def large_orders_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of orders above 100,000 by customer market segment and status.

    Filter, first-match segment lookup, then a pivot of the order value over
    the three statuses F, O and P.
    """
    orders = read_table(spark, data_dir, "orders")
    customer = read_table(spark, data_dir, "customer")
    large = cols.filter_rows(orders, "o_totalprice", ">", "100000")
    with_segment = combine.vlookup(large, customer, "o_custkey", "c_custkey", ["c_mktsegment"],
                                   order=["c_custkey"])
    return agg.pivot_table(with_segment, ["c_mktsegment"], ["o_orderstatus"], "o_totalprice", "sum",
                           fill_value=0.0, labels=["F", "O", "P"])


LARGE_ORDERS_BY_SEGMENT_SQL = """
WITH seg AS (SELECT c_custkey, min(c_mktsegment) AS c_mktsegment FROM customer GROUP BY c_custkey),
big AS (SELECT o.o_orderstatus, o.o_totalprice, s.c_mktsegment FROM orders o
        LEFT JOIN seg s ON o.o_custkey IS NOT DISTINCT FROM s.c_custkey WHERE o.o_totalprice > 100000)
SELECT c_mktsegment,
  coalesce(sum(CASE WHEN o_orderstatus = 'F' THEN o_totalprice END), 0) AS "F",
  coalesce(sum(CASE WHEN o_orderstatus = 'O' THEN o_totalprice END), 0) AS "O",
  coalesce(sum(CASE WHEN o_orderstatus = 'P' THEN o_totalprice END), 0) AS "P"
FROM big WHERE c_mktsegment IS NOT NULL AND o_orderstatus IN ('F', 'O', 'P')
GROUP BY c_mktsegment
"""


def vlookup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product name and list price of the first product-list row per code."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "product_code")
    products = read_table(spark, data_dir, "products")
    return combine.vlookup(lines, products, "product_code", "product_code", ["product_name", "unit_price"],
                           no_match_value="", order=PRODUCT_LIST_ORDER)


VLOOKUP_PRODUCT_SQL = """
WITH first_row AS (
  SELECT product_code, arg_min(product_name, list_row) AS product_name,
         arg_min(unit_price, list_row) AS unit_price
  FROM (SELECT p.* FROM products p
        JOIN (SELECT product_code, min(list_row) AS r FROM products GROUP BY product_code) m
          ON p.product_code IS NOT DISTINCT FROM m.product_code AND p.list_row = m.r)
  GROUP BY product_code)
SELECT o.line_id, o.product_code, f.product_name, f.unit_price
FROM order_lines o LEFT JOIN first_row f ON o.product_code IS NOT DISTINCT FROM f.product_code
"""


def lookup_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product category of the first product-list row per code, 未知 when missing."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "product_code")
    products = read_table(spark, data_dir, "products")
    return combine.lookup(lines, products, "product_code", "product_code", ["category"], "未知",
                          order=PRODUCT_LIST_ORDER).select("line_id", "category")


LOOKUP_CATEGORY_SQL = """
WITH m AS (SELECT product_code, min(list_row) AS r FROM products GROUP BY product_code),
first_row AS (SELECT p.product_code, p.category FROM products p JOIN m
              ON p.product_code IS NOT DISTINCT FROM m.product_code AND p.list_row = m.r)
SELECT o.line_id, coalesce(f.category, '未知') AS category
FROM order_lines o LEFT JOIN first_row f ON o.product_code IS NOT DISTINCT FROM f.product_code
"""


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses and ledger entries side by side by position."""
    survey = read_table(spark, data_dir, "survey_responses").select("response_id", "gender")
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "amount")
    return combine.concat_columns(survey, ledger, ["response_id"], ["entry_id"])


CONCAT_COLUMNS_SQL = """
WITH s AS (SELECT row_number() OVER (ORDER BY response_id) - 1 AS p, response_id, gender FROM survey_responses),
l AS (SELECT row_number() OVER (ORDER BY entry_id) - 1 AS p, entry_id, amount FROM ledger_entries)
SELECT coalesce(s.p, l.p) AS position, s.response_id, s.gender, l.entry_id, l.amount
FROM s FULL OUTER JOIN l ON s.p = l.p
"""


def concat_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line and ledger projections stacked by column name."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "status", "price")
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "status", "amount")
    return combine.concat_data(lines, ledger)


CONCAT_DATA_SQL = """
SELECT line_id, status, price, CAST(NULL AS BIGINT) AS entry_id, CAST(NULL AS DOUBLE) AS amount FROM order_lines
UNION ALL
SELECT NULL, status, NULL, entry_id, amount FROM ledger_entries
"""


def targets_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sales per department and region against the yearly targets.

    Actuals are one aggregate over the order lines; targets a row-wise sum of
    the twelve months, the largest of repeated sheet rows; a full outer join
    on the combined key puts them side by side.
    """
    lines = read_table(spark, data_dir, "order_lines")
    targets = read_table(spark, data_dir, "region_targets")
    actuals = (agg.remove_null_keys(lines, ["department", "region", "order_date"])
               .groupBy("department", "region", F.year("order_date").cast("long").alias("target_year"))
               .agg(F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)).alias("actual_amount")))
    months = [F.coalesce(F.col(f"m{m:02d}"), F.lit(0.0)) for m in range(1, 13)]
    total = months[0]
    for m in months[1:]:
        total = total + m
    yearly = (targets.groupBy("department", "region", "target_year")
              .agg(F.max(total).alias("target_amount")))
    joined = actuals.join(yearly, ["department", "region", "target_year"], "full_outer")
    return joined.select("department", "region", "target_year", "actual_amount", "target_amount",
                         (F.col("actual_amount") - F.col("target_amount")).alias("gap"))


TARGETS_VS_ACTUALS_SQL = """
WITH a AS (
  SELECT department, region, CAST(year(order_date) AS BIGINT) AS target_year,
         coalesce(sum(price * quantity), 0) AS actual_amount
  FROM order_lines WHERE department IS NOT NULL AND region IS NOT NULL AND order_date IS NOT NULL
  GROUP BY ALL),
t AS (
  SELECT department, region, target_year,
         max(coalesce(m01,0)+coalesce(m02,0)+coalesce(m03,0)+coalesce(m04,0)+coalesce(m05,0)+coalesce(m06,0)
           +coalesce(m07,0)+coalesce(m08,0)+coalesce(m09,0)+coalesce(m10,0)+coalesce(m11,0)+coalesce(m12,0))
           AS target_amount
  FROM region_targets GROUP BY ALL)
SELECT coalesce(a.department, t.department) AS department, coalesce(a.region, t.region) AS region,
       coalesce(a.target_year, t.target_year) AS target_year, a.actual_amount, t.target_amount,
       a.actual_amount - t.target_amount AS gap
FROM a FULL OUTER JOIN t
  ON a.department = t.department AND a.region = t.region AND a.target_year = t.target_year
"""
