"""Ranks within groups, which place exported rows in their files."""

from pyspark.sql import functions as F

from sheetcraft.sources.tablesets import rank_within


def test_a_group_of_nearly_all_rows_is_ranked_by_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(2000).select(F.when(F.col("id") % 100 == 7, "small").otherwise("large").alias("kind"),
                                        (-F.col("id")).alias("place"))
        ranked = rank_within(rows, "kind", ["place"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for kind in ("small", "large"):
        found = sorted((r["place"], r["_rank"]) for r in ranked if r["kind"] == kind)
        assert [rank for _, rank in found] == list(range(20 if kind == "small" else 1980))
    assert len({r["task"] for r in ranked if r["kind"] == "large"}) > 1


def test_few_groups_are_numbered_without_a_shuffle_of_the_rows(spark):
    kinds = ["b", None, "a", "a ", "B", "b", "a"]
    rows = spark.createDataFrame([(kind, place) for place, kind in enumerate(kinds)] + [("b", 0)], "kind string, place int")
    ranked = rank_within(rows, "kind", ["place"], "number")
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    found = sorted((r["number"], r["kind"], r["_rank"], r["place"]) for r in ranked.collect())
    assert found == [(0, "B", 0, 4), (1, "a", 0, 2), (1, "a", 1, 6), (2, "a ", 0, 3), (3, "b", 0, 0), (3, "b", 1, 0),
                     (3, "b", 2, 5)]
    assert rank_within(rows.limit(0), "kind", ["place"], "number").isEmpty()
