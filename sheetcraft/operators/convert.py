"""Type conversion and number formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcraft.functions import numbers as nm
from sheetcraft.functions.dates import DEFAULT_FORMATS, parse_by_format, parse_datetime
from sheetcraft.functions.naming import col, require_columns

TARGETS = ("string", "str", "int", "float", "datetime", "bool")

# Starts the message of every error that a strict conversion raises.
CONVERSION_ERROR = "conversion failed"


def _convert(df: DataFrame, column: str, target: str, date_format: str | None = None):
    c = col(column)
    dtype = df.schema[column].dataType
    text = c if isinstance(dtype, T.StringType) else c.cast("string")
    numeric = isinstance(dtype, T.NumericType)
    if target in ("string", "str"):
        return text
    if target == "float":
        return c.cast("double") if numeric else nm.parse_number(text)
    if target == "int":
        value = c.cast("double") if numeric else nm.parse_number(text)
        return value
    if target == "datetime":
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            return c.cast("timestamp_ntz")
        return parse_by_format(text, date_format) if date_format else parse_datetime(text, DEFAULT_FORMATS)
    if target == "bool":
        if numeric:
            return F.when(c.isNotNull(), c != 0)
        if isinstance(dtype, T.BooleanType):
            return c
        return F.when(text.isNotNull(), F.length(text) > 0)
    raise ValueError(f"unknown target type {target!r}; expected one of {TARGETS}")


def change_data_type(df: DataFrame, column: str, target_type: str = "string", errors: str = "coerce",
                     date_format: str | None = None) -> DataFrame:
    """Convert one column to string, int, float, datetime or bool.

    ``coerce`` turns unreadable values into NULL.  ``raise`` fails the query
    on the first one.  ``ignore`` runs one check job first and leaves the
    whole column unchanged if any value does not convert.  A fraction
    converted to int is always an error.  Missing values and empty text are
    never errors.  bool is truthiness: non-empty text, non-zero numbers.
    Dates are read by ``date_format`` alone if it is given, such as
    ``%d/%m/%Y``, else by the first known spelling that fits.
    """
    require_columns([column], df.columns)
    value = _convert(df, column, target_type, date_format)
    bad = (col(column).cast("string") != "") & value.isNull()
    if target_type == "int":
        fraction = value.isNotNull() & (value != F.floor(value))
        if errors == "ignore":
            if df.filter(bad | fraction).limit(1).count() > 0:
                return df
        elif errors == "raise":
            error = F.raise_error(F.lit(f"{CONVERSION_ERROR}: a value of {column} is not a number"))
            value = F.when(bad, error).otherwise(value)
        value = F.when(fraction, F.raise_error(F.lit(f"{CONVERSION_ERROR}: {column} holds fractions"))) \
            .otherwise(value).cast("long")
        return df.withColumn(column, value)
    if errors == "ignore":
        if df.filter(bad).limit(1).count() > 0:
            return df
    elif errors == "raise":
        error = F.raise_error(F.lit(f"{CONVERSION_ERROR}: a value of {column} does not read"))
        value = F.when(bad, error).otherwise(value)
    return df.withColumn(column, value)


def type_convert(df: DataFrame, column: str, target_type: str = "str", new_column: str | None = None,
                 date_format: str | None = None) -> DataFrame:
    """Always-coercing conversion; int truncates toward zero and turns
    unreadable or missing values into 0.  Dates are read by ``date_format``
    alone if it is given."""
    require_columns([column], df.columns)
    value = _convert(df, column, target_type, date_format)
    if target_type == "int":
        value = F.coalesce(nm.truncate_to_long(value), F.lit(0).cast("long"))
    return df.withColumn(new_column or column, value)


def number_format(df: DataFrame, column: str, format_type: str = "decimal", decimal_places: int = 2,
                  currency_symbol: str = "$", new_column: str | None = None) -> DataFrame:
    """decimal (stays numeric, rounded half-even), currency ``$-1,234.50``,
    percentage (times 100, no grouping), thousands and scientific; text
    formats give ``''`` for a missing value."""
    c = col(column).cast("double")
    target = new_column or column
    if format_type == "decimal":
        return df.withColumn(target, nm.round_half_even(c, decimal_places))
    if format_type == "currency":
        value = nm.currency_text(c, currency_symbol, decimal_places)
    elif format_type == "percentage":
        value = F.concat(F.regexp_replace(F.format_number(c * 100.0, decimal_places), ",", ""), F.lit("%"))
    elif format_type == "thousands":
        value = F.format_number(c, decimal_places)
    elif format_type == "scientific":
        value = F.format_string(f"%.{int(decimal_places)}e", c)
    else:
        raise ValueError(f"unknown format type {format_type!r}")
    return df.withColumn(target, F.when(c.isNull(), F.lit("")).otherwise(value))
