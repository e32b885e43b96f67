"""Order-dependent operators on a small ordered table, on one and many partitions."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetcraft.operators import aggregate, columns, combine, ordering

ROWS = [(1, "a", None), (2, "a", 10.0), (3, "a", 10.0), (4, "b", None), (5, None, 30.0), (6, None, 5.0)]
SCHEMA = "id bigint, k string, v double"
DIM = [(1, "a", "A1"), (2, "a", "A2"), (3, None, "N"), (4, "c", "C")]


@pytest.fixture(scope="module", params=[1, 3])
def ordered(spark, request):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(request.param)


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame(DIM, "pos bigint, k string, label string")


def by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_not_equal_keeps_missing(ordered):
    assert sorted(r.id for r in columns.filter_rows(ordered, "v", "!=", "10").collect()) == [1, 4, 5, 6]


def test_split_partitions_rows(ordered):
    matched, unmatched = columns.split_data(ordered, "v", ">", "5")
    assert sorted(r.id for r in matched.collect()) == [2, 3, 5]
    assert sorted(r.id for r in unmatched.collect()) == [1, 4, 6]


def test_sum_and_first_by_key(ordered):
    sums = {r.k: r.v_sum for r in aggregate.group_by(ordered, ["k"], "v", "sum").collect()}
    assert sums == {"a": 20.0, "b": 0.0}
    first = {r.k: r.v_first for r in aggregate.group_by(ordered, ["k"], "v", "first", order=["id"]).collect()}
    assert first == {"a": 10.0, "b": None}


def test_forward_and_backward_fill(ordered):
    ffill = ordering.fill_na(ordered, ["v"], "ffill", order=["id"])
    assert by_id(ffill, "v") == [None, 10.0, 10.0, 10.0, 30.0, 5.0]
    bfill = ordering.fill_na(ordered, ["v"], "bfill", order=["id"])
    assert by_id(bfill, "v") == [10.0, 10.0, 10.0, 30.0, 30.0, 5.0]


def test_statistic_fills(ordered):
    assert by_id(ordering.fill_na(ordered, ["v"], "mean"), "v")[0] == pytest.approx(13.75)
    assert by_id(ordering.fill_na(ordered, ["v"], "median"), "v")[0] == 10.0
    assert by_id(ordering.fill_na(ordered, ["v"], "mode"), "v")[0] == 10.0


def test_average_rank_descending(ordered):
    ranked = ordering.rank_data(ordered, "v", "r", ascending=False, method="average")
    assert by_id(ranked, "r") == [None, 2.5, 2.5, None, 1.0, 4.0]


@pytest.mark.parametrize("method, expected", [
    ("min", [None, 2.0, 2.0, None, 1.0, 4.0]),
    ("max", [None, 3.0, 3.0, None, 1.0, 4.0]),
    ("dense", [None, 2.0, 2.0, None, 1.0, 3.0]),
    ("first", [None, 2.0, 3.0, None, 1.0, 4.0]),
])
def test_rank_methods(ordered, method, expected):
    ranked = ordering.rank_data(ordered, "v", "r", ascending=False, method=method, order=["id"])
    assert by_id(ranked, "r") == expected


def test_grouped_rank(ordered):
    ranked = ordering.rank_data(ordered, "v", "r", ascending=False, method="average", group_by="k")
    assert by_id(ranked, "r") == [None, 1.5, 1.5, None, None, None]


def test_dedup_first_last_none(ordered):
    first = ordering.remove_duplicates(ordered, ["k"], "first", order=["id"])
    assert sorted(r.id for r in first.collect()) == [1, 4, 5]
    last = ordering.remove_duplicates(ordered, ["k"], "last", order=["id"])
    assert sorted(r.id for r in last.collect()) == [3, 4, 6]
    none = ordering.remove_duplicates(ordered, ["k"], False)
    assert sorted(r.id for r in none.collect()) == [4]


def test_duplicate_flags(ordered):
    report = ordering.duplicate_report(ordered, ["k"], "first", order=["id"])
    assert sorted(r.id for r in report.duplicates.collect()) == [2, 3, 6]
    assert sorted(r.id for r in report.unique.collect()) == [1, 4, 5]
    every = ordering.duplicate_report(ordered, ["k"], False)
    assert sorted(r.id for r in every.duplicates.collect()) == [1, 2, 3, 5, 6]


def test_duplicate_flags_with_identical_rows(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (2, "x")], "id bigint, k string").repartition(3)
    flagged = ordering.flag_duplicates(df, ["k"], "first", order=["id"])
    assert sorted((r.id, r._is_duplicate) for r in flagged.collect()) == [
        (1, False), (1, True), (1, True), (2, True)]


def test_quartiles(ordered):
    from sheetcraft.operators import profile
    row = profile.statistics_summary(ordered, ["v"]).first()
    assert (row.q25, row.q50, row.q75) == (8.75, 10.0, 15.0)
    assert row.null_count == 2 and row["count"] == 4


def test_joins_match_null_keys(ordered, dim):
    counts = {how: combine.merge_data(ordered, dim, "k", "k", how).count()
              for how in ("inner", "left", "right", "outer")}
    assert counts == {"inner": 8, "left": 9, "right": 9, "outer": 10}


def test_vlookup_first_match_with_default(ordered, dim):
    out = combine.vlookup(ordered, dim, "k", "k", ["label"], no_match_value="?", order=["pos"])
    assert [r.label for r in out.orderBy("id").collect()] == ["A1", "A1", "A1", "?", "N", "N"]
    assert out.count() == len(ROWS)


def test_positions_and_preview(ordered):
    pos = ordering.with_position(ordered, [("v", False), ("id", True)], "p")
    assert [r.id for r in pos.orderBy("p").collect()] == [5, 2, 3, 6, 1, 4]
    preview = ordering.data_preview(ordered, ["id"], 4)
    assert [(r.position, r.id, r.total_rows) for r in preview.orderBy("position").collect()] == [
        (0, 1, 6), (1, 2, 6), (2, 3, 6), (3, 4, 6)]


def test_positional_samples(ordered):
    every = ordering.sample_positional(ordered, ["id"], "every_nth", 2)
    assert sorted(r.id for r in every.collect()) == [1, 3, 5]
    last = ordering.sample_positional(ordered, ["id"], "last", 2)
    assert sorted(r.id for r in last.collect()) == [5, 6]


def test_sample_exact_size_and_repeatable(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    a = ordering.sample_data(df, "frac", 10, 42, key=["key"])
    b = ordering.sample_data(df.repartition(7), "frac", 10, 42, key=["key"])
    rows_a = sorted(r.key for r in a.collect())
    assert len(rows_a) == 100 and len(set(rows_a)) == 100
    assert rows_a == sorted(r.key for r in b.collect())
    assert ordering.sample_data(df, "n", 5000, 1, key=["key"]).count() == 1000


def test_many_ranges_with_missing_and_extreme_keys(spark):
    times = [datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=7 * k % 900) for k in range(900)]
    values = [*times, None, None, datetime.datetime(9999, 12, 31), datetime.datetime(1, 1, 1)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, at timestamp_ntz").repartition(5)
    for ascending in (True, False):
        order = [("at", ascending), ("id", True)]
        rows = ordering.with_position(df, order, "p", parts=400).orderBy("p").collect()
        known = sorted((k for k, v in enumerate(values) if v), key=lambda k: k)
        known.sort(key=lambda k: values[k], reverse=not ascending)
        assert [r.id for r in rows] == [*known, 900, 901]
        assert [r.p for r in rows] == list(range(len(values)))


def test_positions_need_no_python_and_no_window_over_all_rows(spark):
    plan = ordering.with_position(spark.range(200_000, numPartitions=64), ["id"], "p", parts=10)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text
    assert ordering.in_ranges(spark.range(200_000), ["id"], parts=10).groupBy(ordering.PART).count().count() == 10


def test_small_samples_sort_few_rows(spark):
    df = spark.range(300_000).withColumn("same", F.lit(1))
    sample = ordering.sample_data(df, "n", 100, key=["id"])
    assert sample.count() == 100 and sample.columns == df.columns
    assert ordering.sample_data(df.select("same"), "n", 100).count() == 100
    assert ordering.sample_data(df.limit(0), "n", 100).count() == 0


def test_ranks_in_one_large_group(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 'small', 'large') AS g", "id * 7919 % 9001 AS v")
    data = df.toPandas()
    for method in ("average", "min", "max", "dense"):
        rows = ordering.rank_data(df, "v", "r", False, method, "g").toPandas().set_index("id")["r"]
        wanted = data.set_index("id").groupby("g")["v"].rank(method=method, ascending=False)
        assert (rows.sort_index() == wanted.sort_index()).all(), method


def test_first_and_last_follow_descending_and_missing_orders(spark):
    df = spark.createDataFrame([("g", 1, "one"), ("g", 3, "three"), ("g", None, "missing")], "k string, o int, v string")

    def picked(function, ascending):
        return aggregate.group_by(df, ["k"], "v", function, order=[("o", ascending)]).first()[1]

    assert [picked("first", True), picked("last", True)] == ["one", "missing"]
    assert [picked("first", False), picked("last", False)] == ["three", "missing"]


def test_shares_with_totals(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "a"), ("x", "b"), ("y", "b"), ("y", None)], "r string, c string")

    def table(normalize):
        found = aggregate.cross_tab(df, "r", "c", normalize=normalize, labels=["a", "b"], margins_name="all")
        return {row.r: tuple(round(value, 3) for value in row[1:]) for row in found.collect()}

    assert table("index") == {"x": (0.667, 0.333), "y": (0, 1), "all": (0.5, 0.5)}
    assert table("columns") == {"x": (1, 0.5, 0.75), "y": (0, 0.5, 0.25)}
    assert table("all") == {"x": (0.5, 0.25, 0.75), "y": (0, 0.25, 0.25), "all": (0.5, 0.5, 1)}


def test_descending_and_missing_order_keys(spark):
    rows = [(1, "b", 1), (1, "ba", 2), (1, None, 3), (2, None, 4), (2, "a", 5)]
    df = spark.createDataFrame(rows, "k int, name string, v int")
    first = ordering.remove_duplicates(df, ["k"], "first", [("name", False)])
    assert sorted(r.v for r in first.collect()) == [2, 5]
    first = ordering.remove_duplicates(df, ["k"], "first", ["name"])
    assert sorted(r.v for r in first.collect()) == [1, 5]
    numbers = ordering.remove_duplicates(df, ["k"], "first", [("v", False)])
    assert sorted(r.v for r in numbers.collect()) == [3, 5]


def test_filling_whole_numbers_with_a_fraction(spark):
    df = spark.createDataFrame([(1,), (None,)], "n int")
    assert sorted(r.n for r in ordering.fill_na(df, ["n"], "value", "0.5").collect()) == [0.5, 1.0]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.integers(-3, 3))), min_size=0, max_size=40),
       st.integers(1, 6))
def test_positions_are_the_sorted_order(spark, rows, parts):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, a bigint, b bigint").repartition(parts)
    got = [r.id for r in ordering.with_position(df, ["a", "id"], "p").orderBy("p").collect()]
    assert got == [r[0] for r in sorted(data, key=lambda t: (t[1], t[0]))]
    filled = {r.id: r.b for r in ordering.fill_na(df, ["b"], "ffill", order=["id"]).collect()}
    last = None
    for i, _, b in data:
        last = b if b is not None else last
        assert filled[i] == last


def test_split_then_union_is_everything(ordered):
    split = columns.tag_split(ordered, "k", "==", "a")
    assert split.filter(F.col("branch") == "matched").count() + split.filter(
        F.col("branch") == "unmatched").count() == len(ROWS)


def test_positions_with_sampled_bounds(spark):
    # More rows than Spark samples to find the ranges.
    df = spark.range(20000).select((F.col("id") * 7919 % 20000).alias("k"), (F.col("id") % 3).alias("g"))
    pos = ordering.with_position(df, [("g", False), "k"], "p", parts=40)
    rows = pos.orderBy("p").collect()
    assert [r.p for r in rows] == list(range(20000))
    assert [(r.g, r.k) for r in rows] == sorted(((r.g, r.k) for r in rows), key=lambda t: (-t[0], t[1]))
    filled = ordering.carry_forward(df.withColumn("v", F.when(F.col("k") % 5 == 0, F.col("k"))), ["v"], ["k"],
                                    parts=40)
    got = {r.k: r.v for r in filled.collect()}
    assert all(got[k] == (k // 5) * 5 for k in range(20000))


def test_pivot_totals_from_cells_match_rows(spark):
    rows = [("x", "F", 1.0), ("x", "F", 3.0), ("x", "O", 5.0), ("y", "O", None), ("y", "P", 7.0), (None, "F", 9.0)]
    df = spark.createDataFrame(rows, "r string, s string, v double")
    for fn, total in (("sum", 16.0), ("mean", 4.0), ("max", 7.0), ("count", 4), ("median", 4.0)):
        out = {row.r: row for row in aggregate.pivot_table(df, ["r"], ["s"], "v", fn, fill_value=0, margins=True,
                                                             labels=["F", "O", "P"], total_column="all").collect()}
        assert out["合计"]["all"] == total, fn
    sums = {row.r: row for row in aggregate.pivot_table(df, ["r"], ["s"], "v", "sum", margins=True,
                                                          labels=["F", "O", "P"], total_column="all").collect()}
    assert (sums["x"]["F"], sums["x"]["all"], sums["合计"]["O"], sums["y"]["all"]) == (4.0, 9.0, 5.0, 7.0)


def test_sheet_copy_modes(spark):
    from sheetcraft.sources import tablesets
    # Made-up ledger rows for the test.
    df = spark.createDataFrame([(1, " 已支付 ", "甲"), (1, "已支付", "甲"), (2, "未支付", None), (None, None, None)],
                               "id bigint, `状态 ` string, who string")
    out = tablesets.sheet_copy(df, "`状态` = '已支付'", "0=no; who=name; nope=x", "columns", remove_duplicates=True)
    assert out.columns == ["no", "name"] and [tuple(r) for r in out.collect()] == [(1, "甲")]
    assert tablesets.sheet_copy(df, copy_mode="no_blank").count() == 3


@pytest.mark.parametrize("parts", [8, 300])
def test_few_and_many_ranges_agree(spark, parts):
    # Descending text with missing values, then an ascending tiebreaker.
    words = [None, "甲", "b", "B", "a", "", "zz", "é"]
    data = [(i, words[i % len(words)], (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(data, "id bigint, w string, n bigint").repartition(5)
    order = [("w", False), ("n", True), ("id", True)]
    got = [r.id for r in ordering.with_position(df, order, "p", parts=parts).orderBy("p").collect()]

    def key(t):
        present = [x for x in words if x is not None]
        rank = sorted(set(present), reverse=True)
        return (t[1] is None, rank.index(t[1]) if t[1] is not None else 0, t[2], t[0])

    assert got == [t[0] for t in sorted(data, key=key)]
    back = ordering.carry_forward(df.withColumn("v", F.when(F.col("id") % 7 == 0, F.col("id"))), ["v"], ["id"],
                                  reverse=True, parts=parts)
    values = {r.id: r.v for r in back.collect()}
    assert all(values[i] == (-(-i // 7) * 7 if -(-i // 7) * 7 < 3000 else None) for i in range(3000))


def test_pivot_discovers_labels_and_caps_them(spark):
    df = spark.createDataFrame([("x", "b", 1), ("x", "a", 2), ("y", "c", 3)], "r string, s string, v bigint")
    out = aggregate.pivot_table(df, ["r"], ["s"], "v")
    assert out.columns == ["r", "a", "b", "c"]
    spark.conf.set("spark.sql.pivotMaxValues", "2")
    try:
        with pytest.raises(ValueError):
            aggregate.pivot_table(df, ["r"], ["s"], "v")
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", "10000")


def test_append_names_replay_around_taken_names(spark):
    from sheetcraft.sources import tablesets
    # Made-up file names: stems that look like numbered names of each other.
    files = spark.createDataFrame([(1, "a.csv"), (2, "a_1.csv"), (3, "a.csv"), (4, "b.csv"), (5, "b.csv")],
                                  "file_id bigint, file_name string")
    taken = spark.createDataFrame([("b",), ("a_2",)], "target_name string")
    got = {r.file_id: r.target_name for r in tablesets.append_names(files, taken).collect()}
    assert got == {1: "a", 2: "a_1", 3: "a_3", 4: "b_1", 5: "b_2"}
    plain = {r.file_id: r.target_name for r in tablesets.append_names(files.filter("file_id != 2")).collect()}
    assert plain == {1: "a", 3: "a_1", 4: "b", 5: "b_1"}


def test_kept_rows_carry_each_value_once(spark):
    rows = [("a", -0.0, 1, 5, "x"), ("a", 0.0, 2, None, None), ("a", -0.0, 2, None, "y"), (None, None, None, 7, "z"),
            (None, None, 3, 7, ""), ("b", float("nan"), 1, 1, None), ("b", float("nan"), 1, 1, None)]
    df = spark.createDataFrame(rows, "name string, size double, place int, weight int, `a note` string")
    last = ordering.remove_duplicates(df, ["name", "size"], "last", ["place", ("weight", False)])
    assert last.columns == df.columns
    found = sorted(map(str, map(tuple, last.collect())))
    assert found == sorted(map(str, [("a", -0.0, 2, None, "y"), (None, None, None, 7, "z"), ("b", float("nan"), 1, 1, None)]))
    # Keys and ascending order columns are not repeated in what is compared and shuffled.
    kept = ordering.remove_duplicates(df, ["name"], "first", ["place"])
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    compared = plan[plan.index("min(struct("):].split(" AS ")[0]
    assert compared.count("place#") == 2 and "name#" not in compared
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[4], rows[5]]))
