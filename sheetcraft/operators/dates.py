"""Date parts, date text and elapsed time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcraft.functions.dates import floor_days_between, format_datetime, hours_between, parse_datetime
from sheetcraft.functions.naming import col, require_columns

FORMATS = {
    "%Y-%m-%d": "%Y-%m-%d", "%d/%m/%Y": "%d/%m/%Y", "%m/%d/%Y": "%m/%d/%Y", "%Y/%m/%d": "%Y/%m/%d",
    "%d-%m-%Y": "%d-%m-%Y", "%Y年%m月%d日": "%Y年%m月%d日", "%B %d, %Y": "%B %d, %Y",
}


def as_timestamp(df: DataFrame, column: str):
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return col(column)
    return parse_datetime(col(column).cast("string"))


def extract_date_parts(df: DataFrame, column: str, extract_year: bool = True, extract_month: bool = True,
                       extract_day: bool = True, extract_weekday: bool = False, extract_quarter: bool = False,
                       extract_week: bool = False) -> DataFrame:
    """Add ``{column}_year``, ``_month``, ``_day``, ``_weekday`` (Monday 0),
    ``_quarter`` and ``_week`` (ISO 8601) as requested."""
    require_columns([column], df.columns)
    ts = as_timestamp(df, column)
    parts = [("year", extract_year, F.year), ("month", extract_month, F.month), ("day", extract_day, F.dayofmonth),
             ("weekday", extract_weekday, F.weekday), ("quarter", extract_quarter, F.quarter),
             ("week", extract_week, F.weekofyear)]
    out = df
    for suffix, wanted, fn in parts:
        if wanted:
            out = out.withColumn(f"{column}_{suffix}", fn(ts).cast("int"))
    return out


def format_date(df: DataFrame, column: str, output_format: str = "%Y-%m-%d", custom_format: str | None = None,
                new_column: str | None = None) -> DataFrame:
    """Render a date as text with a ``strftime`` format; missing stays missing."""
    require_columns([column], df.columns)
    fmt = custom_format if output_format == "custom" else output_format
    return df.withColumn(new_column or column, format_datetime(as_timestamp(df, column), fmt))


def date_difference(df: DataFrame, start_column: str, end_column: str, new_column: str = "date_diff",
                    unit: str = "days") -> DataFrame:
    """End minus start: whole days (floor of elapsed 24-hour days), weeks,
    months or years derived from them, or fractional hours and minutes."""
    require_columns([start_column, end_column], df.columns)
    s, e = as_timestamp(df, start_column), as_timestamp(df, end_column)
    days = floor_days_between(s, e)
    value = {
        "days": lambda: days,
        "weeks": lambda: days / 7.0,
        "months": lambda: days / 30.44,
        "years": lambda: days / 365.25,
        "hours": lambda: hours_between(s, e),
        "minutes": lambda: hours_between(s, e) * 60.0,
    }
    if unit not in value:
        raise ValueError(f"unknown unit {unit!r}")
    return df.withColumn(new_column, value[unit]())
