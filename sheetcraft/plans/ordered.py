"""Queries that depend on row order: ranks, fills, sorts, previews, samples
and duplicates.  Entry order of order lines is (entered_at, line_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.operators import ordering as ops
from sheetcraft.plans.tables import read_table, run_dir

ENTRY_ORDER = ["entered_at", "line_id"]


def rank_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-price rank within each region, highest first, ties averaged."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "region", "price")
    return ops.rank_data(lines, "price", "rank", ascending=False, method="average", group_by="region").select(
        "line_id", "rank")


RANK_DATA_SQL = """
SELECT line_id, CASE WHEN price IS NULL OR region IS NULL THEN NULL ELSE
  CAST(rank() OVER (PARTITION BY region ORDER BY price DESC) AS DOUBLE)
  + (count(*) OVER (PARTITION BY region, price) - 1) / 2.0 END AS rank
FROM order_lines
"""


def rank_amount_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of all ledger amounts, largest first, over the whole table."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "amount")
    return ops.rank_data(ledger, "amount", "rank", ascending=False, method="dense").select("entry_id", "rank")


RANK_AMOUNT_GLOBAL_SQL = """
SELECT entry_id, CASE WHEN amount IS NULL THEN NULL ELSE
  CAST(dense_rank() OVER (ORDER BY amount DESC) AS DOUBLE) END AS rank
FROM ledger_entries
"""


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing order dates filled from the nearest earlier line in entry order."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "entered_at", "order_date")
    filled = ops.fill_na(lines, ["order_date"], "ffill", order=ENTRY_ORDER)
    return filled.select("line_id", F.col("order_date").alias("order_date_filled"))


FILL_FORWARD_SQL = """
SELECT line_id, last_value(order_date IGNORE NULLS) OVER (ORDER BY entered_at, line_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS order_date_filled
FROM order_lines
"""


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing posting times filled from the next ledger entry that has one."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "posted_at")
    filled = ops.fill_na(ledger, ["posted_at"], "bfill", order=["entry_id"])
    return filled.select("entry_id", F.col("posted_at").alias("posted_filled"))


FILL_BACKWARD_SQL = """
SELECT entry_id, first_value(posted_at IGNORE NULLS) OVER (ORDER BY entry_id
  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS posted_filled
FROM ledger_entries
"""


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cities filled with the most frequent city."""
    survey = read_table(spark, data_dir, "survey_responses").select("response_id", "city")
    filled = ops.fill_na(survey, ["city"], "mode")
    return filled.select("response_id", F.col("city").alias("city_filled"))


FILL_MODE_SQL = """
WITH m AS (SELECT city FROM survey_responses WHERE city IS NOT NULL GROUP BY city
           ORDER BY count(*) DESC, encode(city) ASC LIMIT 1)
SELECT response_id, coalesce(city, (SELECT city FROM m)) AS city_filled FROM survey_responses
"""


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing unit prices filled with the mean unit price."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "price")
    filled = ops.fill_na(lines, ["price"], "mean")
    return filled.select("line_id", F.col("price").alias("price_filled"))


FILL_MEAN_SQL = """
SELECT line_id, coalesce(price, (SELECT avg(price) FROM order_lines)) AS price_filled FROM order_lines
"""


def sort_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries by amount, largest first, missing last, ties by entry_id."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "amount")
    return ops.sort_data(ledger, ["amount"], ascending=False, tie_order=["entry_id"],
                         position="position").select("position", "entry_id", "amount")


SORT_DATA_SQL = """
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, entry_id) - 1 AS position, entry_id, amount
FROM ledger_entries
"""


def data_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 order lines in entry order with the table's row and column counts."""
    lines = read_table(spark, data_dir, "order_lines")
    out = ops.data_preview(lines, ENTRY_ORDER, 100)
    return out.select("position", "line_id", "entered_at", "total_rows", F.col("total_columns").cast("int"))


DATA_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY entered_at, line_id) - 1 AS position, line_id, entered_at,
  (SELECT count(*) FROM order_lines) AS total_rows, 16 AS total_columns
FROM order_lines ORDER BY entered_at, line_id LIMIT 100
"""


def sample_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 survey responses drawn without replacement, repeatable for seed 42."""
    survey = read_table(spark, data_dir, "survey_responses")
    return ops.sample_data(survey, "n", 1000, 42, key=["response_id"]).select("response_id", "nps")


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ten percent of the ledger entries (the percentage 10), seed 42."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return ops.sample_data(ledger, "frac", 10, 42, key=["entry_id"]).select("entry_id", "amount")


def sample_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenth order line in entry order, starting with the first."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "entered_at")
    return ops.sample_positional(lines, ENTRY_ORDER, "every_nth", 10).select("position", "line_id")


SAMPLE_POSITIONAL_SQL = """
SELECT position, line_id FROM (
  SELECT row_number() OVER (ORDER BY entered_at, line_id) - 1 AS position, line_id FROM order_lines)
WHERE position % 10 = 0
"""


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last entered version of each (order number, line number)."""
    lines = read_table(spark, data_dir, "order_lines").select(
        "order_no", "line_no", "line_id", "entered_at", "quantity")
    return ops.remove_duplicates(lines, ["order_no", "line_no"], "last", order=ENTRY_ORDER)


LATEST_ORDER_LINES_SQL = """
SELECT order_no, line_no, r.line_id, r.entered_at, r.quantity FROM (
  SELECT order_no, line_no,
    arg_max({'line_id': line_id, 'entered_at': entered_at, 'quantity': quantity}, (entered_at, line_id)) AS r
  FROM order_lines GROUP BY order_no, line_no)
"""


def single_email_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses whose email occurs on no other response."""
    survey = read_table(spark, data_dir, "survey_responses").select("response_id", "email")
    return ops.remove_duplicates(survey, ["email"], keep=False)


SINGLE_EMAIL_RESPONSES_SQL = """
SELECT response_id, email FROM survey_responses
WHERE email IN (SELECT email FROM survey_responses WHERE email IS NOT NULL GROUP BY email HAVING count(*) = 1)
   OR (email IS NULL AND (SELECT count(*) FROM survey_responses WHERE email IS NULL) = 1)
"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line flagged when its (order number, line number) repeats;
    repeated and unique lines are also written apart."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "order_no", "line_no")
    report = ops.duplicate_report(lines, ["order_no", "line_no"], keep=False)
    out = run_dir(spark, "duplicate_report")
    report.duplicates.write.parquet(f"{out}/duplicates")
    report.unique.write.parquet(f"{out}/unique")
    return report.all_data.withColumnRenamed("_is_duplicate", "is_duplicate")


DUPLICATE_REPORT_SQL = """
SELECT line_id, order_no, line_no,
  count(*) OVER (PARTITION BY order_no, line_no) > 1 AS is_duplicate
FROM order_lines
"""


def rank_price_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-price ranks within each region, highest first, by every tie rule:
    lowest rank of the tie (min), highest (max), without gaps (dense), and in
    entry order (first)."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "region", "price", "entered_at")
    methods = {f"rank_{m}": m for m in ("min", "max", "dense", "first")}
    out = ops.rank_columns(lines, "price", methods, ascending=False, group_by="region", order=ENTRY_ORDER)
    return out.select("line_id", "rank_min", "rank_max", "rank_dense", "rank_first")


RANK_PRICE_METHODS_SQL = """
SELECT line_id,
  CASE WHEN ok THEN CAST(rank() OVER w AS DOUBLE) END AS rank_min,
  CASE WHEN ok THEN CAST(rank() OVER w + count(*) OVER (PARTITION BY region, price, ok) - 1 AS DOUBLE) END AS rank_max,
  CASE WHEN ok THEN CAST(dense_rank() OVER w AS DOUBLE) END AS rank_dense,
  CASE WHEN ok THEN CAST(row_number() OVER (PARTITION BY region, ok ORDER BY price DESC, entered_at, line_id) AS DOUBLE)
  END AS rank_first
FROM (SELECT *, price IS NOT NULL AND region IS NOT NULL AS ok FROM order_lines)
WINDOW w AS (PARTITION BY region, ok ORDER BY price DESC)
"""
