"""Column references that survive any column name.

Spreadsheet headers are free text: dots, percent signs, spaces and Chinese
labels are common.  Every reference is backtick-quoted so Spark never reads a
dot as a struct field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    return "`" + str(name).replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def as_list(value) -> list[str]:
    """Accept a list, or the comma-separated text a form would hold."""
    if value is None:
        return []
    if isinstance(value, str):
        return [part.strip() for part in value.split(",") if part.strip()]
    return list(value)


def require_columns(columns, available) -> None:
    missing = [c for c in columns if c not in available]
    if missing:
        raise KeyError(f"unknown columns {missing}; available: {list(available)}")
