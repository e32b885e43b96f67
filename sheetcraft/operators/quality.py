"""Data validation: flag rows, split valid from invalid, report counts.

Every check is a column expression, so valid and invalid rows come from two
filters over the same flagged plan and always partition the input.  Reports
are one aggregation pass turned into rows with ``stack``/``inline``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcraft.functions.naming import as_list, col, require_columns
from sheetcraft.functions.numbers import DECIMAL_TEXT, percent_text
from sheetcraft.functions.text import strip
from sheetcraft.operators.ordering import flag_duplicates

# Pattern a valid email address must match as a whole.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

RULES = ("not_empty", "is_number", "is_email", "min_length", "max_length", "in_range", "in_list", "regex")


class Validation(NamedTuple):
    valid: DataFrame
    invalid: DataFrame
    report: DataFrame


def rule_predicate(column: Column, rule: str, rule_value=None) -> Column:
    """True where a cell passes the rule; a missing cell fails every rule."""
    text = column.cast("string")
    if rule == "not_empty":
        p = strip(text) != ""
    elif rule == "is_number":
        p = strip(text).rlike(DECIMAL_TEXT)
    elif rule == "is_email":
        p = text.rlike(EMAIL_PATTERN)
    elif rule == "min_length":
        p = F.length(text) >= int(rule_value)
    elif rule == "max_length":
        p = F.length(text) <= int(rule_value)
    elif rule == "in_range":
        lo, hi = [float(x) for x in str(rule_value).split(",")] if isinstance(rule_value, str) else rule_value
        p = column.cast("double").between(lo, hi)
    elif rule == "in_list":
        values = as_list(rule_value)
        p = text.isin(values)
    elif rule == "regex":
        pattern = str(rule_value)
        p = text.rlike(pattern if pattern.startswith("^") else "^(?:" + pattern + ")")
    else:
        raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")
    return F.coalesce(p, F.lit(False))


def validate_rule(df: DataFrame, column: str, rule: str = "not_empty", rule_value=None) -> Validation:
    """Split rows by one single-column rule and report Total Rows, Valid
    Rows, Invalid Rows and Valid % (one place; N/A for an empty table)."""
    require_columns([column], df.columns)
    ok = rule_predicate(col(column), rule, rule_value)
    flagged = df.withColumn("_ok", ok)
    counts = flagged.agg(F.count(F.lit(1)).alias("total"), F.count_if("_ok").alias("valid"))
    report = counts.select(F.inline(F.array(
        F.struct(F.lit("Total Rows").alias("metric"), F.col("total").cast("string").alias("value")),
        F.struct(F.lit("Valid Rows").alias("metric"), F.col("valid").cast("string").alias("value")),
        F.struct(F.lit("Invalid Rows").alias("metric"), (F.col("total") - F.col("valid")).cast("string").alias("value")),
        F.struct(F.lit("Valid %").alias("metric"), percent_text(F.col("valid"), F.col("total"), 1).alias("value")))))
    return Validation(flagged.filter("_ok").drop("_ok"), flagged.filter(~F.col("_ok")).drop("_ok"), report)


@dataclass(frozen=True)
class RowChecks:
    """Null, duplicate and range checks, counted independently.

    A row is invalid when a listed column is missing, when it repeats an
    earlier row's duplicate key (in ``order``; the first copy stays valid),
    or when the numeric column is outside the inclusive range (missing
    passes).
    """
    null_columns: tuple = ()
    duplicate_columns: tuple = ()
    numeric_column: str | None = None
    min_value: float = 0
    max_value: float = 999999
    order: tuple | None = None

    def flag(self, df: DataFrame) -> DataFrame:
        """Rows with ``_dup`` (the only check that needs other rows)."""
        require_columns(list(self.null_columns) + list(self.duplicate_columns)
                        + ([self.numeric_column] if self.numeric_column else []), df.columns)
        if self.duplicate_columns:
            return flag_duplicates(df, list(self.duplicate_columns), "first", self.order, "_dup")
        return df.withColumn("_dup", F.lit(False))

    def _out_of_range(self) -> Column:
        x = col(self.numeric_column).cast("double")
        return F.coalesce(~x.between(float(self.min_value), float(self.max_value)), F.lit(False))

    def split(self, flagged: DataFrame, columns) -> Validation:
        """Valid rows, invalid rows and the report from flagged rows."""
        failures = [F.col("_dup")] + [col(c).isNull() for c in self.null_columns]
        if self.numeric_column:
            failures.append(self._out_of_range())
        bad = failures[0]
        for f in failures[1:]:
            bad = bad | f
        aggs, rows = [], []
        for i, name in enumerate(self.null_columns):
            aggs.append(F.count_if(col(name).isNull()).alias(f"null{i}"))
            rows.append((f"null{i}", "空值", name, lambda n, name=name: F.concat(
                F.lit(f"列 '{name}' 包含 "), n.cast("string"), F.lit(" 个空值"))))
        if self.duplicate_columns:
            aggs.append(F.count_if("_dup").alias("dup"))
            label = "[" + ", ".join(f"'{c}'" for c in self.duplicate_columns) + "]"
            rows.append(("dup", "重复", label,
                         lambda n: F.concat(F.lit("发现 "), n.cast("string"), F.lit(" 行重复数据"))))
        if self.numeric_column:
            aggs.append(F.count_if(self._out_of_range()).alias("range"))
            bounds = f"[{_num(self.min_value)}, {_num(self.max_value)}]"
            name = self.numeric_column
            rows.append(("range", "范围", name, lambda n: F.concat(
                F.lit(f"列 '{name}' 有 "), n.cast("string"), F.lit(f" 个值超出范围 {bounds}"))))
        spark = flagged.sparkSession
        passed = spark.createDataFrame([("通过", "-", 0, "所有数据验证通过")],
                                       "check_type string, column_name string, issue_count bigint, message string")
        if aggs:
            entries = [F.struct(F.lit(kind).alias("check_type"), F.lit(column).alias("column_name"),
                                F.col(key).cast("long").alias("issue_count"), msg(F.col(key)).alias("message"))
                       for key, kind, column, msg in rows]
            issues = flagged.agg(*aggs).select(F.inline(F.array(*entries))).filter("issue_count > 0")
            report = issues.unionByName(passed.filter(issues.select(F.count(F.lit(1))).scalar() == 0))
        else:
            report = passed
        marked = flagged.withColumn("_bad", bad)
        keep = [col(c) for c in columns]
        return Validation(marked.filter(~F.col("_bad")).select(*keep), marked.filter("_bad").select(*keep), report)


def data_validation(df: DataFrame, check_nulls: bool = True, null_columns=None, check_duplicates: bool = True,
                    duplicate_columns=None, check_numeric: bool = False, numeric_column: str | None = None,
                    min_value: float = 0, max_value: float = 999999, order=None) -> Validation:
    """Validate rows with :class:`RowChecks`; the report has one row per
    failing check, or a single pass row."""
    checks = RowChecks(
        null_columns=tuple(as_list(null_columns) or list(df.columns)) if check_nulls else (),
        duplicate_columns=tuple(as_list(duplicate_columns) or list(df.columns)) if check_duplicates else (),
        numeric_column=numeric_column if check_numeric else None,
        min_value=min_value, max_value=max_value, order=tuple(order) if order else None)
    return checks.split(checks.flag(df), df.columns)


def _num(v) -> str:
    f = float(v)
    return str(int(f)) if f.is_integer() else str(f)
