"""Comparison predicates shared by filters, splits, flags and validation.

Parameters arrive as text, the way a user types them into a form.  Two rules
keep results predictable:

* Parameter text is coerced to the type of the column it is compared with,
  so ``"100"`` compares numerically with a double column and ``"007"`` stays
  text against a string column.
* Predicates are two-valued where the operation needs a yes/no answer:
  comparing a missing value is false, except ``!=``, which is true.  Plain
  comparisons are left bare so Catalyst can push them into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcraft.functions.naming import col

OPERATORS = ("==", "!=", ">", ">=", "<", "<=", "contains", "startswith",
             "endswith", "isnull", "notnull")


def parse_literal(text):
    """Type parameter text: integer if it parses, else float, else the text."""
    if not isinstance(text, str):
        return text
    s = text.strip()
    try:
        return int(s)
    except ValueError:
        pass
    try:
        return float(s)
    except ValueError:
        return text


def column_type(df: DataFrame, name: str) -> T.DataType:
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    raise KeyError(f"column {name!r} not found; available: {df.columns}")


def coerce_value(dtype: T.DataType, value):
    """Turn parameter text into a literal of the column's type family."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.NumericType):
        parsed = parse_literal(value) if isinstance(value, str) else value
        if isinstance(parsed, str):
            raise ValueError(f"{value!r} is not a number")
        return F.lit(parsed)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(str(value)).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(str(value).strip().lower() in ("true", "1", "yes"))
    return F.lit(str(value))


def compare(df: DataFrame, column: str, operator: str, value=None,
            ignore_case_contains: bool = True) -> Column:
    """Build the predicate ``column <operator> value`` for ``df``.

    ``contains`` is a regular-expression search, case-insensitive with
    Unicode case folding unless ``ignore_case_contains`` is false, in which
    case it is a case-sensitive literal substring test.  ``startswith`` and
    ``endswith`` are literal and case-sensitive.  The result may be NULL for
    missing cells; callers that need two-valued logic wrap it with
    :func:`definitely`.
    """
    c = col(column)
    dtype = column_type(df, column)
    if operator == "isnull":
        return c.isNull()
    if operator == "notnull":
        return c.isNotNull()
    if operator in ("contains", "startswith", "endswith"):
        text = c if isinstance(dtype, T.StringType) else c.cast("string")
        v = "" if value is None else str(value)
        if operator == "contains":
            if ignore_case_contains:
                return text.rlike("(?iu)" + v)
            return text.contains(v)
        if operator == "startswith":
            return text.startswith(v)
        return text.endswith(v)
    lit = coerce_value(dtype, value)
    if operator == "==":
        return c == lit
    if operator == "!=":
        return ~c.eqNullSafe(lit)
    if operator == ">":
        return c > lit
    if operator == ">=":
        return c >= lit
    if operator == "<":
        return c < lit
    if operator == "<=":
        return c <= lit
    raise ValueError(f"unknown operator {operator!r}; expected one of {OPERATORS}")


def definitely(predicate: Column) -> Column:
    """Two-valued form of a predicate: NULL counts as false."""
    return F.coalesce(predicate, F.lit(False))
