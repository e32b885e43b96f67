"""Row filters, projections and computed columns over the order, ledger and
survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.operators import columns as ops
from sheetcraft.plans.tables import read_table


def filter_rows_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines outside region 华东; a missing region passes ``!=``."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.filter_rows(lines, "region", "!=", "华东").select("line_id", "region")


FILTER_ROWS_NOT_EQUAL_SQL = """
SELECT line_id, region FROM order_lines WHERE region IS DISTINCT FROM '华东'
"""


def filter_rows_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose note mentions vip in any letter case (regex search)."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.filter_rows(lines, "note", "contains", "vip").select("line_id", "note")


FILTER_ROWS_CONTAINS_SQL = """
SELECT line_id, note FROM order_lines WHERE regexp_matches(note, 'vip', 'i')
"""


def filter_rows_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with a unit price of at least 100 (parameter text read as a number)."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.filter_rows(lines, "price", ">=", "100").select("line_id", "price")


FILTER_ROWS_NUMERIC_SQL = """
SELECT line_id, price FROM order_lines WHERE price >= 100
"""


def split_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries split on amount > 10000; both branches, tagged."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "amount")
    return ops.tag_split(ledger, "amount", ">", "10000")


SPLIT_DATA_SQL = """
SELECT entry_id, amount, CASE WHEN amount > 10000 THEN 'matched' ELSE 'unmatched' END AS branch
FROM ledger_entries
"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey email, response_id and city, in that order."""
    survey = read_table(spark, data_dir, "survey_responses")
    return ops.select_columns(survey, ["email", "response_id", "city"])


SELECT_COLUMNS_SQL = """
SELECT email, response_id, city FROM survey_responses
"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the gender and age-band names in one step; an unknown name is ignored."""
    survey = read_table(spark, data_dir, "survey_responses").select("response_id", "gender", "age_band")
    return ops.rename_columns(survey, "gender:age_band, age_band:gender, 年龄:x")


RENAME_COLUMNS_SQL = """
SELECT response_id, gender AS age_band, age_band AS gender FROM survey_responses
"""


def remove_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with both a unit price and a quantity."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.remove_empty_rows(lines, "any", ["price", "quantity"]).select("line_id", "price", "quantity")


REMOVE_EMPTY_ROWS_SQL = """
SELECT line_id, price, quantity FROM order_lines WHERE price IS NOT NULL AND quantity IS NOT NULL
"""


def add_constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch column typed from the text 007, so the number 7."""
    survey = read_table(spark, data_dir, "survey_responses")
    return ops.add_column(survey, "batch", "constant", "007").select("response_id", "batch")


ADD_CONSTANT_COLUMN_SQL = """
SELECT response_id, CAST(7 AS BIGINT) AS batch FROM survey_responses
"""


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line amount, unit price times quantity."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.calculate_column(lines, "amount", "[price] * [quantity]").select(
        "line_id", F.col("amount").cast("double").alias("amount"))


LINE_AMOUNT_SQL = """
SELECT line_id, CAST(price * quantity AS DOUBLE) AS amount FROM order_lines
"""


def price_share_of_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit price as a share of the largest unit price of all lines."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.formula(lines, "share", lambda d: F.col("price") / ops.column_stat(d, F.max("price"))).select(
        "line_id", "share")


PRICE_SHARE_OF_MAX_SQL = """
SELECT line_id, price / (SELECT max(price) FROM order_lines) AS share FROM order_lines
"""


def return_flag_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns flag with SQL three-valued logic inside the formula."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.add_column(lines, "is_return", "formula", "quantity < 0 OR status = '退货'").select(
        "line_id", "is_return")


RETURN_FLAG_FORMULA_SQL = """
SELECT line_id, (quantity < 0 OR status = '退货') AS is_return FROM order_lines
"""


def conditional_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """大单 for quantity above 10, else 小单 (a missing quantity fails the test)."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.conditional_column(lines, "size_class", "quantity", ">", "10", "大单", "小单").select(
        "line_id", "size_class")


CONDITIONAL_COLUMN_SQL = """
SELECT line_id, CASE WHEN quantity > 10 THEN '大单' ELSE '小单' END AS size_class FROM order_lines
"""


def conditional_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """是 when the customer email contains EXAMPLE (case-sensitive), else 否."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.conditional(lines, "customer_email", "contains", "EXAMPLE", "flag").select("line_id", "flag")


CONDITIONAL_FLAG_SQL = """
SELECT line_id, CASE WHEN contains(customer_email, 'EXAMPLE') THEN '是' ELSE '否' END AS flag FROM order_lines
"""

STATUS_CODES = "已完成:done, 待付款:pending, 已发货:shipped, 已取消:cancelled, 退货:returned"


def multi_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status text mapped to English codes, Other for anything else."""
    lines = read_table(spark, data_dir, "order_lines")
    return ops.multi_condition(lines, "status_code", "status", STATUS_CODES, "Other").select(
        "line_id", "status_code")


MULTI_CONDITION_SQL = """
SELECT line_id, CASE status WHEN '已完成' THEN 'done' WHEN '待付款' THEN 'pending' WHEN '已发货' THEN 'shipped'
  WHEN '已取消' THEN 'cancelled' WHEN '退货' THEN 'returned' ELSE 'Other' END AS status_code
FROM order_lines
"""
