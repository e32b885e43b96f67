"""Exact quantiles, medians and modes against numpy, on columns whose values all differ."""

from __future__ import annotations

import numpy as np
import pytest

from sheetcraft.operators import aggregate, ordering, profile, quantiles


@pytest.fixture(scope="module")
def numbers(spark):
    random = np.random.default_rng(5)
    rows = [(k, "hot" if k % 3 else f"g{k % 5}", None if k % 11 == 0 else float(random.normal()), int(random.integers(9)))
            for k in range(3000)]
    rows += [(3000, "lone", 2.5, 1), (3001, "void", None, 1), (3002, None, 1.0, 1)]
    return spark.createDataFrame(rows, "n long, g string, x double, few int").repartition(5)


def test_quartiles_of_unique_columns(numbers):
    data = numbers.toPandas()
    for found in (profile.statistics_summary(numbers), profile.data_statistics(numbers)):
        rows = {r.column_name: r for r in found.collect()}
        for name in ("n", "x", "few"):
            wanted = np.percentile(data[name].dropna(), [25, 50, 75])
            assert [rows[name].q25, rows[name].q50, rows[name].q75] == pytest.approx(list(wanted)), name
    assert rows["g"].q50 is None


def test_group_medians(numbers):
    data = numbers.toPandas()
    found = aggregate.group_stats(numbers, ["g"], "x", ["count", "median", "max"])
    assert found.columns == ["g", "x_count", "x_median", "x_max"]
    rows = {r.g: r.x_median for r in found.collect()}
    wanted = data.groupby("g")["x"].median()
    assert set(rows) == set(wanted.index) and rows.pop("void") is None
    assert all(value == pytest.approx(wanted[g]) for g, value in rows.items())
    alone = {r.g: r.x_median for r in aggregate.group_by(numbers, "g", "x", "median").collect()}
    assert alone.pop("void") is None and alone == rows


def test_no_buffer_holds_a_whole_column(numbers):
    plan = profile.statistics_summary(numbers)._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan


def test_median_and_mode_fills(spark, numbers):
    data = numbers.toPandas()
    filled = ordering.fill_na(numbers, ["x"], "median").where("n = 0").first()
    assert filled.x == pytest.approx(data["x"].median())
    df = spark.createDataFrame([(1, "b", None), (2, "a", None), (3, "b", None), (4, "a", None), (5, None, None)],
                               "n int, s string, z int")
    rows = ordering.fill_na(df, ["s", "z"], "mode").where("n = 5").collect()
    assert [(r.s, r.z) for r in rows] == [("a", None)]
    assert ordering.fill_na(df, ["z"], "median").where("z is null").count() == 5


def test_empty_table_has_no_quantiles(numbers):
    assert quantiles.exact_quantiles(numbers.limit(0), ["g"], "x", [0.5]).count() == 0
