"""How many files and folders large tables are stored in."""

from __future__ import annotations

import os

from sheetcraft.operators.ordering import remove_duplicates
from sheetcraft.sources import tablesets
from sheetcraft.streaming.batches import batch_path, current, merge_batch


def test_a_batch_writes_each_section_once(spark, tmp_path):
    root = str(tmp_path / "target")
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "id % 5 AS part")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows end up in one task anyway
    try:
        merge_batch(rows, root, 0, lambda found: found.dropDuplicates(["id"]), "concat('s', part)")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    folders = [entry.path for entry in os.scandir(batch_path(root, 0)) if entry.is_dir()]
    files = [name for folder in folders for name in os.listdir(folder) if name.endswith(".parquet")]
    assert (len(folders), len(files)) == (5, 5)
    assert current(spark, root).count() == 4000


def _keep_newest(found):
    return remove_duplicates(found, ["name", "id"], "last", ["version"])


def test_a_batch_reads_only_the_sections_that_it_touches(spark, tmp_path):
    root = str(tmp_path / "target")
    schema = "name string, id int, version int"
    merge_batch(spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("b", 1, 0)], schema), root, 0, _keep_newest, "name")
    # Made up for this test: a file that no reader can open, in a section without new rows.
    (tmp_path / "target" / "batch_id=0" / "_section=b" / "damaged.parquet").write_text("not a table")
    merge_batch(spark.createDataFrame([("a", 1, 1), ("c", 1, 1)], schema), root, 1, _keep_newest, "name")
    (tmp_path / "target" / "batch_id=0" / "_section=b" / "damaged.parquet").unlink()
    found = current(spark, root)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.select("name", "id", "version").collect()) == [("a", 1, 1), ("a", 2, 0), ("b", 1, 0), ("c", 1, 1)]


def test_sections_with_odd_names_and_empty_batches(spark, tmp_path):
    root = str(tmp_path / "target")
    schema = "name string, id int, version int"
    names = ["007", "7", " 7", "a b/c", "50%25", "x=[1]*?", "订单"]
    for batch_id, rows in enumerate(([(name, 1, 0) for name in [*names, names[0]]], [], [(name, 1, 2) for name in names],
                                     [(None, 1, 3), ("", 1, 3)])):
        merge_batch(spark.createDataFrame(rows, schema), root, batch_id, _keep_newest, "name")
    found = current(spark, root).select("name", "id", "version").collect()
    assert sorted(found) == sorted((name, 1, 2) for name in names)


def test_many_members_are_stored_without_a_folder_each(spark, tmp_path):
    path = str(tmp_path / "set")
    rows = spark.range(0, 3000, 1, 4).selectExpr("nullif(concat('m', id % 300), 'm7') AS member", "id AS row_index")
    saved = tablesets.save_by_member(rows, path, "member", ["row_index"])
    assert not [entry.name for entry in os.scandir(path) if entry.is_dir()]
    assert saved.exceptAll(rows).isEmpty() and saved.count() == 3000
