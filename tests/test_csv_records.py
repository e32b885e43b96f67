"""Large CSV files are cut into records by many tasks; tiny splits stand in for large files."""

from __future__ import annotations

import csv
import random

import pytest

from sheetcraft.sources.csv_records import csv_records

CELLS = ["x", 'a "q" b', "line\nbreak", 'two\n\nlines, "x"\n', '5" pipe', "中文\r\n行", ',"', '"', '"\n"', "\n\n\n", None]


@pytest.fixture
def small_splits(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name, value in zip(before, ("200", "1")):
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path, rows, encoding="utf-8", separator=",", titles=()):
    with open(path, "w", newline="", encoding=encoding) as out:
        out.writelines(f"{title}\r\n" for title in titles)
        writer = csv.writer(out, delimiter=separator)
        writer.writerows([["id", "first", "second"], *rows])


def test_one_file_is_read_by_many_tasks(spark, small_splits, tmp_path):
    write(tmp_path / "a.csv", [(k, "plain", "line\nbreak") for k in range(200)])
    lines = csv_records(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 5 and lines.count() == 200


def test_a_quote_that_never_closes_takes_no_later_lines(spark, small_splits, tmp_path):
    text = "id,name\n1,a\n2,\"b\nb\"\n3,\"open\n" + "".join(f"{k},x\n" for k in range(4, 100))
    (tmp_path / "a.csv").write_text(text)
    found = csv_records(spark, str(tmp_path)).collect()
    assert len(found) == 99 and {row.record for row in found} >= {"1,a", '2,"b\nb"', '3,"open', "99,x"}
