"""Text column operations, all native Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetcraft.functions import text as tx
from sheetcraft.functions.naming import as_list, col, require_columns


def _text_columns(df: DataFrame, columns) -> list[str]:
    if columns:
        names = as_list(columns)
        require_columns(names, df.columns)
        return names
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_whitespace(df: DataFrame, columns=None, remove_extra_spaces: bool = False) -> DataFrame:
    """Strip Unicode white space around listed (or all text) columns; optionally
    collapse inner runs to one space.  Missing stays missing."""
    out = df
    for name in _text_columns(df, columns):
        v = tx.strip(col(name))
        if remove_extra_spaces:
            v = tx.collapse_spaces(v)
        out = out.withColumn(name, v)
    return out


def find_replace(df: DataFrame, column: str | None, find_value: str, replace_value: str = "",
                 use_regex: bool = False, case_sensitive: bool = True) -> DataFrame:
    """Replace whole cells equal to ``find_value``, or regex matches inside text.

    Plain mode only touches text cells that equal the value exactly.  Regex
    mode replaces every non-overlapping match (``$1`` back-references) and
    works on the text of any column.
    """
    names = [column] if column else list(df.columns)
    require_columns(names, df.columns)
    out = df
    for name in names:
        dtype = df.schema[name].dataType
        if use_regex:
            pattern = find_value if case_sensitive else "(?iu)" + find_value
            out = out.withColumn(name, F.regexp_replace(col(name).cast("string"), pattern, replace_value))
        elif isinstance(dtype, T.StringType):
            out = out.withColumn(name, F.when(col(name) == find_value, F.lit(replace_value)).otherwise(col(name)))
    return out


def text_case(df: DataFrame, column: str, case_type: str = "upper", new_column: str | None = None) -> DataFrame:
    """upper, lower, title (capital after any non-letter) or capitalize."""
    c = col(column)
    value = {"upper": lambda: F.upper(c), "lower": lambda: F.lower(c), "title": lambda: tx.title_case(c),
             "capitalize": lambda: tx.capitalize(c)}
    if case_type not in value:
        raise ValueError(f"unknown case type {case_type!r}")
    return df.withColumn(new_column or column, value[case_type]())


def split_column(df: DataFrame, column: str, delimiter: str = ",", new_column_names=None, max_splits: int = 0,
                 keep_original: bool = False, width: int | None = None) -> DataFrame:
    """Split text into columns placed after the source, ``{column}_1`` onwards.

    A one-character delimiter is literal, a longer one a regular expression.
    The number of columns is the widest row (found by one small job) unless
    ``width`` or ``max_splits`` fixes it; short rows are padded with NULL.
    """
    require_columns([column], df.columns)
    pattern = re.escape(delimiter) if len(delimiter) == 1 else delimiter
    parts = F.split(col(column), pattern, max_splits + 1 if max_splits > 0 else -1)
    if width is None:
        width = int(df.select(F.max(F.size(parts))).first()[0] or 0)
        if max_splits > 0:
            width = min(width, max_splits + 1)
    names = as_list(new_column_names)
    if names and len(names) < width:
        raise ValueError(f"{width} columns needed, {len(names)} names given")
    names = names[:width] if names else [f"{column}_{i}" for i in range(1, width + 1)]
    pieces = [F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
    out = []
    for c in df.columns:
        if c == column:
            if keep_original:
                out.append(col(c))
            out += pieces
        else:
            out.append(col(c))
    return df.select(*out)


def combine_columns(df: DataFrame, columns, new_column_name: str, separator: str = " ",
                    drop_original: bool = False) -> DataFrame:
    """Join cells' text with a separator; a missing cell counts as empty text."""
    names = as_list(columns)
    require_columns(names, df.columns)
    value = F.concat_ws(separator, *[F.coalesce(col(c).cast("string"), F.lit("")) for c in names])
    out = df.withColumn(new_column_name, value)
    return out.drop(*names) if drop_original else out


def extract_text(df: DataFrame, column: str, new_column: str, method: str = "left", pattern: str = "",
                 length: int = 10, start: int = 0) -> DataFrame:
    """regex (first whole match, else NULL), left N, right N, or mid from a
    zero-based start; characters are code points."""
    c = col(column).cast("string")
    if method == "regex":
        value = F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 0))
    elif method == "left":
        value = F.substring(c, 1, length)
    elif method == "right":
        value = F.when(F.lit(length) <= 0, F.lit("")).otherwise(F.right(c, F.lit(length)))
    elif method == "mid":
        value = F.substring(c, start + 1, length)
    else:
        raise ValueError(f"unknown extract method {method!r}")
    return df.withColumn(new_column, value)


def text_process(df: DataFrame, column: str, operation: str = "strip", param1="", param2="",
                 new_column: str | None = None) -> DataFrame:
    """One text operation: upper, lower, title, strip, replace (literal),
    split (zero-based piece, negative from the end), extract (regex) or len."""
    c = col(column).cast("string")
    target = new_column or column
    if operation in ("upper", "lower", "title"):
        return text_case(df, column, operation, target)
    if operation == "strip":
        value = tx.strip(c)
    elif operation == "replace":
        value = F.replace(c, F.lit(str(param1)), F.lit(str(param2)))
    elif operation == "split":
        value = tx.split_piece(c, str(param1) or ",", int(param2 or 0))
    elif operation == "extract":
        value = F.when(c.rlike(str(param1)), F.regexp_extract(c, str(param1), 0))
    elif operation == "len":
        value = F.length(c)
    else:
        raise ValueError(f"unknown text operation {operation!r}")
    return df.withColumn(target, value)
