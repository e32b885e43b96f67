"""Projections, filters and computed columns."""

from __future__ import annotations

import ast
import operator
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcraft.functions.naming import as_list, col, quote, require_columns
from sheetcraft.functions.predicates import compare, definitely, parse_literal


def filter_rows(df: DataFrame, column: str, operator: str = "==", value="") -> DataFrame:
    """Keep rows where ``column <operator> value`` holds.

    A missing cell fails every test except ``!=`` and ``isnull``.  The bare
    predicate is handed to Spark so comparisons reach the Parquet scan.
    """
    return df.filter(compare(df, column, operator, value))


class Split(NamedTuple):
    matched: DataFrame
    unmatched: DataFrame


def split_data(df: DataFrame, column: str, operator: str = "==", value="") -> Split:
    """Send every row to exactly one of two outputs.

    ``unmatched`` is the two-valued negation, so rows whose test is unknown
    (a missing cell) land there and the outputs partition the input.
    """
    p = compare(df, column, operator, value)
    return Split(df.filter(p), df.filter(~definitely(p)))


def tag_split(df: DataFrame, column: str, operator: str, value, branch: str = "branch",
              names=("matched", "unmatched")) -> DataFrame:
    """Both outputs of :func:`split_data` as one frame with a branch column."""
    p = definitely(compare(df, column, operator, value))
    return df.withColumn(branch, F.when(p, F.lit(names[0])).otherwise(F.lit(names[1])))


def select_columns(df: DataFrame, columns) -> DataFrame:
    """Keep and reorder columns; an unknown name is an error."""
    names = as_list(columns)
    require_columns(names, df.columns)
    return df.select(*[col(c) for c in names])


def parse_rename_map(rename_map) -> dict[str, str]:
    if isinstance(rename_map, dict):
        return dict(rename_map)
    pairs = {}
    for part in str(rename_map).replace("\n", ",").split(","):
        if ":" in part:
            old, new = part.split(":", 1)
            pairs[old.strip()] = new.strip()
    return pairs


def rename_columns(df: DataFrame, rename_map) -> DataFrame:
    """Rename ``old:new`` pairs all at once, so swaps work; unknown names are ignored."""
    mapping = parse_rename_map(rename_map)
    return df.select(*[col(c).alias(mapping.get(c, c)) for c in df.columns])


def remove_empty_rows(df: DataFrame, how: str = "any", columns=None) -> DataFrame:
    """Drop rows where any (or all) of the chosen columns are missing."""
    subset = as_list(columns) or list(df.columns)
    require_columns(subset, df.columns)
    missing = [col(c).isNull() for c in subset]
    if how == "any":
        keep = ~_any(missing)
    elif how == "all":
        keep = ~_all(missing)
    else:
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    return df.filter(keep)


def _any(preds):
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def _all(preds):
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def expression(text_or_column) -> Column:
    """A Spark SQL expression string or a ready ``Column``."""
    if isinstance(text_or_column, Column):
        return text_or_column
    return F.expr(text_or_column)


def add_column(df: DataFrame, column_name: str, value_type: str = "constant", value="") -> DataFrame:
    """Add a constant or a formula column.

    A constant is typed from its text: integer, else float, else text
    (``"007"`` becomes 7).  A formula is a Spark SQL expression over the
    columns, with SQL's three-valued logic.
    """
    if value_type == "constant":
        parsed = parse_literal(value)
        lit = F.lit(parsed)
        if isinstance(parsed, int) and not isinstance(parsed, bool):
            lit = lit.cast("long")
        return df.withColumn(column_name, lit)
    if value_type in ("formula", "expression"):
        return df.withColumn(column_name, expression(value))
    raise ValueError(f"unknown value type {value_type!r}")


_BRACKET = re.compile(r"\[([^\[\]]+)\]")


def calculate_column(df: DataFrame, new_column: str, expression_text: str) -> DataFrame:
    """Arithmetic over ``[column]`` references, e.g. ``[price] * [quantity]``.

    ``**`` is power and ``//`` floor division; the rest is Spark SQL.
    """
    text = _BRACKET.sub(lambda m: quote(m.group(1)), expression_text)
    if "**" in text or "//" in text:
        names: list[str] = []

        def placeholder(match: re.Match) -> str:
            names.append(match.group(1))
            return f"_c{len(names) - 1}"

        tree = ast.parse(_BRACKET.sub(placeholder, expression_text).strip(), mode="eval").body
        return df.withColumn(new_column, _arithmetic(tree, names))
    return df.withColumn(new_column, F.expr(text))


_OPERATIONS = {ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul, ast.Div: operator.truediv,
               ast.Mod: operator.mod, ast.Pow: F.pow, ast.FloorDiv: lambda a, b: F.floor(a / b),
               ast.USub: operator.neg, ast.UAdd: lambda a: a}


def _arithmetic(node: ast.expr, names: list[str]) -> Column:
    """The column of an arithmetic expression, with the usual precedence of its operators."""
    if isinstance(node, ast.BinOp):
        return _OPERATIONS[type(node.op)](_arithmetic(node.left, names), _arithmetic(node.right, names))
    if isinstance(node, ast.UnaryOp):
        return _OPERATIONS[type(node.op)](_arithmetic(node.operand, names))
    if isinstance(node, ast.Constant):
        return F.lit(node.value)
    if isinstance(node, ast.Name):
        return col(names[int(node.id[2:])]) if re.fullmatch(r"_c\d+", node.id) else col(node.id)
    if isinstance(node, ast.Call) and isinstance(node.func, ast.Name):
        return F.call_function(node.func.id, *(_arithmetic(a, names) for a in node.args))
    raise ValueError(f"cannot calculate {ast.unparse(node)!r}")


def formula(df: DataFrame, new_column: str, formula_expr) -> DataFrame:
    """A column from an expression or a ``DataFrame -> Column`` callable.

    A callable may use whole-column values, for example
    ``lambda d: F.col("price") / d.select(F.max("price")).scalar()``; the
    scalar subquery runs once and its result is folded into the plan.
    """
    value = formula_expr(df) if callable(formula_expr) else expression(formula_expr)
    return df.withColumn(new_column, value)


def column_stat(df: DataFrame, stat: Column) -> Column:
    """A whole-column statistic as a scalar subquery Column."""
    return df.select(stat).scalar()


def conditional_column(df: DataFrame, new_column: str, condition_column: str, operator: str = "==",
                       condition_value="", true_value="", false_value="") -> DataFrame:
    """IF/ELSE text column; a missing cell fails the test (``contains`` ignores case)."""
    p = definitely(compare(df, condition_column, operator, condition_value))
    return df.withColumn(new_column, F.when(p, F.lit(true_value)).otherwise(F.lit(false_value)))


def conditional(df: DataFrame, condition_column: str, operator: str = ">", compare_value="",
                new_column: str = "flag", true_value="是", false_value="否") -> DataFrame:
    """Yes/no flag column; here ``contains`` is a case-sensitive literal test."""
    p = definitely(compare(df, condition_column, operator, compare_value, ignore_case_contains=False))
    return df.withColumn(new_column, F.when(p, F.lit(true_value)).otherwise(F.lit(false_value)))


def parse_conditions(conditions) -> dict[str, str]:
    if isinstance(conditions, dict):
        return dict(conditions)
    out = {}
    for part in re.split(r"[,\n;]", str(conditions)):
        if ":" in part:
            key, result = part.split(":", 1)
            out[key.strip()] = result.strip()
    return out


def multi_condition(df: DataFrame, new_column: str, condition_column: str, conditions,
                    default_value="Other") -> DataFrame:
    """CASE on the cell's text from ``key:result`` pairs; the last duplicate key wins."""
    mapping = parse_conditions(conditions)
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    text = col(condition_column).cast("string")
    return df.withColumn(new_column, F.coalesce(F.try_element_at(table, text), F.lit(default_value)))
