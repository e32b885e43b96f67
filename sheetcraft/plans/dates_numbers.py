"""Date parts, date text, elapsed time, typed-text conversion and number text."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.functions.dates import DEFAULT_FORMATS, parse_datetime
from sheetcraft.functions.numbers import currency_text
from sheetcraft.operators import convert
from sheetcraft.operators import dates as ops
from sheetcraft.plans.tables import read_table

# Ledger columns whose conversion must fail as a whole if one value is bad.
STRICT_CONVERSIONS = (("fee_text", "float"), ("amount", "int"), ("entry_id", "int"))


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday, quarter and ISO week of each order date."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "order_date")
    out = ops.extract_date_parts(lines, "order_date", True, True, True, True, True, True)
    return out.drop("order_date")


EXTRACT_DATE_PARTS_SQL = """
SELECT line_id, CAST(year(order_date) AS INTEGER) AS order_date_year, CAST(month(order_date) AS INTEGER) AS order_date_month,
  CAST(day(order_date) AS INTEGER) AS order_date_day, CAST(isodow(order_date) - 1 AS INTEGER) AS order_date_weekday,
  CAST(quarter(order_date) AS INTEGER) AS order_date_quarter, CAST(weekofyear(order_date) AS INTEGER) AS order_date_week
FROM order_lines
"""


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting dates as Chinese date text, e.g. 2024年03月05日."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "posted_at")
    return ops.format_date(ledger, "posted_at", "%Y年%m月%d日", new_column="posted_text").select(
        "entry_id", "posted_text")


FORMAT_DATE_SQL = """
SELECT entry_id, strftime(posted_at, '%Y年%m月%d日') AS posted_text FROM ledger_entries
"""


def format_date_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission dates as English text, e.g. March 05, 2024."""
    survey = read_table(spark, data_dir, "survey_responses").select("response_id", "submitted_at")
    return ops.format_date(survey, "submitted_at", "%B %d, %Y", new_column="submitted_text").select(
        "response_id", "submitted_text")


FORMAT_DATE_LONG_SQL = """
SELECT response_id, strftime(submitted_at, '%B %d, %Y') AS submitted_text FROM survey_responses
"""


def entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days (floor) and hours from order to entry of each line."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "order_date", "entered_at")
    out = ops.date_difference(lines, "order_date", "entered_at", "lag_days", "days")
    out = ops.date_difference(out, "order_date", "entered_at", "lag_hours", "hours")
    return out.select("line_id", "lag_days", "lag_hours")


ENTRY_LAG_SQL = """
SELECT line_id,
  CAST(floor(date_diff('microsecond', order_date, entered_at) / 86400000000.0) AS BIGINT) AS lag_days,
  date_diff('microsecond', order_date, entered_at) / 3600000000.0 AS lag_hours
FROM order_lines
"""


def parse_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed due-date text to timestamps; unreadable text becomes NULL."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return ledger.select("entry_id", parse_datetime(F.col("due_text"), DEFAULT_FORMATS).alias("due_at"))


def _due_sql(col: str) -> str:
    t = f"trim({col}, ' \t\n\r　')"
    return f"""coalesce(
  CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') THEN try_strptime({t}, '%Y-%m-%d') END,
  CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}$') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_matches({t}, '^\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}$') THEN try_strptime({t}, '%Y/%m/%d') END,
  CASE WHEN regexp_matches({t}, '^\\d{{4}}年\\d{{1,2}}月\\d{{1,2}}日$') THEN try_strptime({t}, '%Y年%m月%d日') END,
  CASE WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({t}, '%m/%d/%Y') END)"""


PARSE_DUE_DATES_SQL = f"""
SELECT entry_id, {_due_sql('due_text')} AS due_at FROM ledger_entries
"""


def fee_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee text to a double; anything but a plain decimal number is NULL."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return convert.change_data_type(ledger.select("entry_id", "fee_text"), "fee_text", "float", "coerce") \
        .select("entry_id", F.col("fee_text").alias("fee"))


FEE_TO_NUMBER_SQL = r"""
SELECT entry_id, CASE WHEN regexp_matches(fee_text, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
  THEN CAST(fee_text AS DOUBLE) END AS fee FROM ledger_entries
"""


def fee_to_int_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee text to whole numbers, truncated; unreadable or missing gives 0."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "fee_text")
    return convert.type_convert(ledger, "fee_text", "int", "fee_int").select("entry_id", "fee_int")


FEE_TO_INT_COERCE_SQL = r"""
SELECT entry_id, CASE WHEN regexp_matches(fee_text, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
  THEN CAST(trunc(CAST(fee_text AS DOUBLE)) AS BIGINT) ELSE 0 END AS fee_int FROM ledger_entries
"""


def fee_type_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee text converted to numbers only if every value reads; else unchanged text."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "fee_text")
    return convert.change_data_type(ledger, "fee_text", "float", "ignore").withColumnRenamed("fee_text", "fee")


def change_data_type_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether whole ledger columns convert when every bad value is an error.

    Each conversion runs over the full column; the error of a failed one
    reaches this function, which reports it as a row.
    """
    ledger = read_table(spark, data_dir, "ledger_entries")
    report = []
    for column, target in STRICT_CONVERSIONS:
        converted = convert.change_data_type(ledger.select(column), column, target, "raise")
        try:
            rows = converted.agg(F.count(F.lit(1)).alias("rows"), F.count(column).alias("present")).first().rows
            report.append((column, target, False, rows))
        except PySparkException as error:
            if convert.CONVERSION_ERROR not in str(error):
                raise
            report.append((column, target, True, 0))
    return spark.createDataFrame(report, "column_name string, target_type string, failed boolean, converted_rows long")


CHANGE_DATA_TYPE_RAISE_SQL = r"""
WITH f AS (
  SELECT 'fee_text' AS column_name, 'float' AS target_type, count(*) AS n,
         count(*) FILTER (WHERE fee_text <> '' AND NOT regexp_full_match(fee_text,
           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) > 0 AS failed FROM ledger_entries
  UNION ALL SELECT 'amount', 'int', count(*), count(*) FILTER (WHERE amount <> floor(amount)) > 0 FROM ledger_entries
  UNION ALL SELECT 'entry_id', 'int', count(*), false FROM ledger_entries)
SELECT column_name, target_type, failed, CASE WHEN failed THEN 0 ELSE n END AS converted_rows FROM f
"""


def due_dates_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed due dates read by one fixed format at a time: day first, then year first."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "due_text")
    out = convert.type_convert(ledger, "due_text", "datetime", "due_day_first", "%d/%m/%Y")
    return convert.type_convert(out, "due_text", "datetime", "due_year_first", "%Y-%m-%d").drop("due_text")


DUE_DATES_BY_FORMAT_SQL = r"""
SELECT entry_id,
       CASE WHEN regexp_full_match(due_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(due_text, '%d/%m/%Y') END
         AS due_day_first,
       CASE WHEN regexp_full_match(due_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(due_text, '%Y-%m-%d') END
         AS due_year_first
FROM ledger_entries
"""


def fee_to_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee text truthiness: non-empty text is true."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "fee_text")
    return convert.type_convert(ledger, "fee_text", "bool", "fee_flag").select("entry_id", "fee_flag")


FEE_TO_BOOL_SQL = """
SELECT entry_id, CASE WHEN fee_text IS NULL THEN NULL ELSE length(fee_text) > 0 END AS fee_flag FROM ledger_entries
"""


def amount_currency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger amounts as dollar text with thousands separators, e.g. $-1,234.50."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return ledger.select("entry_id", currency_text(F.col("amount"), "$", 2).alias("amount_text"))


def number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger amounts in each text format: currency, percentage, thousands, scientific."""
    ledger = read_table(spark, data_dir, "ledger_entries").select("entry_id", "amount")
    out = ledger
    for kind in ("currency", "percentage", "thousands", "scientific"):
        out = convert.number_format(out, "amount", kind, 2, "$", new_column=f"amount_{kind}")
    return out.drop("amount")



def entry_lag_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-to-entry lag in weeks, months and years (whole days divided by 7,
    30.44 and 365.25) and in fractional minutes."""
    lines = read_table(spark, data_dir, "order_lines").select("line_id", "order_date", "entered_at")
    out = lines
    for unit in ("weeks", "months", "years", "minutes"):
        out = ops.date_difference(out, "order_date", "entered_at", f"lag_{unit}", unit)
    return out.select("line_id", "lag_weeks", "lag_months", "lag_years", "lag_minutes")


ENTRY_LAG_UNITS_SQL = """
SELECT line_id, d / 7.0 AS lag_weeks, d / 30.44 AS lag_months, d / 365.25 AS lag_years,
       date_diff('microsecond', order_date, entered_at) / 60000000.0 AS lag_minutes
FROM (SELECT *, floor(date_diff('microsecond', order_date, entered_at) / 86400000000.0) AS d FROM order_lines)
"""
