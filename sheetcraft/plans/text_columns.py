"""Text cleaning and text extraction over order lines, ledger memos and survey text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.functions.text import split_piece
from sheetcraft.operators import text as ops
from sheetcraft.plans.tables import read_table

# Voucher numbers in ledger memos: JZ followed by digits.
VOUCHER_MASK = r"JZ[0-9]+"
VOUCHER_NUMBER = r"JZ[0-9]{7}"


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names and departments stripped and with inner runs collapsed."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "customer_name", "department")
    return ops.trim_whitespace(lines, ["customer_name", "department"], remove_extra_spaces=True)


def find_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole status cells 退货 become 已退货."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "status")
    return ops.find_replace(lines, "status", "退货", "已退货")


FIND_REPLACE_SQL = """
SELECT line_id, CASE WHEN status = '退货' THEN '已退货' ELSE status END AS status FROM order_lines
"""


def regex_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voucher numbers in ledger memos masked as JZ***."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "memo")
    return ops.find_replace(ledger, "memo", VOUCHER_MASK, "JZ***", use_regex=True)


REGEX_REPLACE_SQL = """
SELECT entry_id, regexp_replace(memo, 'JZ[0-9]+', 'JZ***', 'g') AS memo FROM ledger_entries
"""


def text_case_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails in title case (capital after any non-letter)."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "customer_email")
    return ops.text_case(lines, "customer_email", "title", "email_title").select("line_id", "email_title")


def split_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers split at hyphens into at most three pieces."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "order_no")
    return ops.split_column(lines, "order_no", "-", max_splits=2, width=3)


SPLIT_COLUMN_SQL = """
SELECT line_id,
  split_part(order_no, '-', 1) AS order_no_1,
  CASE WHEN len(string_split(order_no, '-')) >= 2 THEN split_part(order_no, '-', 2) END AS order_no_2,
  CASE WHEN len(string_split(order_no, '-')) >= 3
       THEN array_to_string(string_split(order_no, '-')[3:], '-') END AS order_no_3
FROM order_lines
"""


def combine_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department and region joined with a hyphen; a missing part is empty."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "department", "region")
    return ops.combine_columns(lines, ["department", "region"], "label", "-").select("line_id", "label")


COMBINE_COLUMNS_SQL = """
SELECT line_id, coalesce(department, '') || '-' || coalesce(region, '') AS label FROM order_lines
"""


def extract_voucher(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first voucher number (JZ and seven digits) of each ledger memo."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "memo")
    return ops.extract_text(ledger, "memo", "voucher", "regex", VOUCHER_NUMBER).select("entry_id", "voucher")


EXTRACT_VOUCHER_SQL = """
SELECT entry_id, CASE WHEN regexp_matches(memo, 'JZ[0-9]{7}') THEN regexp_extract(memo, 'JZ[0-9]{7}') END AS voucher
FROM ledger_entries
"""


def extract_text_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four characters of the order number from zero-based position 3."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "order_no")
    return ops.extract_text(lines, "order_no", "piece", "mid", length=4, start=3).select("line_id", "piece")


EXTRACT_TEXT_MID_SQL = """
SELECT line_id, substring(order_no, 4, 4) AS piece FROM order_lines
"""


def email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey email's text after the first at sign (split piece 1)."""
    survey = read_table(spark, data_dir, "survey_responses")
    return survey.select("response_id", split_piece(F.col("email"), "@", 1).alias("domain"))


EMAIL_DOMAIN_SQL = """
SELECT response_id, CASE WHEN len(string_split(email, '@')) >= 2 THEN string_split(email, '@')[2] END AS domain
FROM survey_responses
"""


def comment_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each survey comment in characters."""
    survey = read_table(spark, data_dir, "survey_responses")
    return ops.text_process(survey, "comment_text", "len", new_column="comment_len").select(
        "response_id", F.col("comment_len").cast("int").alias("comment_len"))


COMMENT_LENGTH_SQL = """
SELECT response_id, CAST(length(comment_text) AS INTEGER) AS comment_len FROM survey_responses
"""


def text_process_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of customer names around ``#``, two of them counted from the
    end, and the names with their literal prefix translated."""
    out = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    for name, piece in (("last_piece", -1), ("piece_before", -2), ("third_piece", 2)):
        out = ops.text_process(out, "c_name", "split", "#", piece, name)
    return ops.text_process(out, "c_name", "replace", "Customer#", "客户-", "label").drop("c_name")


TEXT_PROCESS_SPLIT_SQL = """
SELECT c_custkey, string_split(c_name, '#')[-1] AS last_piece, string_split(c_name, '#')[-2] AS piece_before,
       string_split(c_name, '#')[3] AS third_piece, replace(c_name, 'Customer#', '客户-') AS label
FROM customer
"""
