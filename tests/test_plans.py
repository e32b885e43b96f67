"""Physical plans: filters reach the scan, no task receives every raw row, and
Python runs only where it must."""

from __future__ import annotations

import inspect

import pytest

from sheetcraft.plans import dates_numbers, lookups, ordered, reports, rows, sheets, summaries, text_columns, validation

MODULES = (dates_numbers, lookups, ordered, reports, rows, sheets, summaries, text_columns, validation)
REDUCERS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
            "CollectLimit", "GlobalLimit", "LocalLimit")
PYTHON = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def queries():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "data_dir"]:
                out.append(pytest.param(fn, id=name))
    return out


def children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    return plan


def walk(node):
    yield node
    for child in children(node):
        yield from walk(child)


def unreduced_single_partitions(node):
    """Exchanges into one partition whose input was not reduced first."""
    name = node.nodeName()
    found = []
    if name == "Exchange" and "SinglePartition" in node.outputPartitioning().toString():
        if not any(n.nodeName() in REDUCERS for n in walk(children(node)[0])):
            found.append(node.toString())
    for child in children(node):
        found += unreduced_single_partitions(child)
    return found


@pytest.mark.parametrize("query", queries())
def test_no_task_takes_every_raw_row(spark, sf001, query):
    df = query(spark, sf001)
    plan = physical(df)
    assert unreduced_single_partitions(plan) == []
    names = {n.nodeName() for n in walk(plan)}
    assert not names & set(PYTHON), names & set(PYTHON)


def test_filter_reaches_the_scan(spark, sf001):
    plan = rows.filter_rows_numeric(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(price,100.0)" in plan
    assert "ReadSchema: struct<line_id:bigint,price:double>" in plan


def test_lookup_prunes_and_reduces_before_joining(spark, sf001):
    df = lookups.vlookup_product(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "ReadSchema: struct<line_id:bigint,product_code:string>" in text


def test_checker_catches_a_global_window(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    bad = lines.withColumn("n", F.row_number().over(Window.orderBy("line_id")))
    assert unreduced_single_partitions(physical(bad)) != []
