"""Names in one set agree with the sequential rule, also where first choices
are lost to numbered names of other files."""

from __future__ import annotations

import random

from sheetcraft.sources import tablesets


def one_by_one(sheets, csv_files):
    taken, out = set(), {}
    base = min(s[0] for s in sheets)
    members = [(f, i, n[:31], None if f == base else (file.rsplit(".", 1)[0] + "_" + n)[:31])
               for f, i, n, file in sorted(sheets)]
    members += [(f, 0, file.rsplit(".", 1)[0][:31], None) for f, file in sorted(csv_files)]
    for file_id, index, first, second in members:
        tried = [first] + ([second] if second else [])
        name = next((n for n in tried if n not in taken), None)
        k = 1
        while name is None or name in taken:
            name = f"{tried[-1]}_{k}"
            k += 1
        taken.add(name)
        out[file_id, index] = name
    return out


def test_names_follow_the_sequential_rule(spark):
    rng = random.Random(3)
    names = ["a", "a_1", "b", "b_a", "b_a_1", "a_b", "x" * 31 + "y", "x" * 31]
    for _ in range(3):
        sheets = [(f, i, rng.choice(names), rng.choice(["a", "b", "b_a", "a_1"]) + ".xlsx")
                  for f in range(1, 13) for i in range(2)]
        csv_files = [(f, rng.choice(["a", "b", "b_a", "a_b_1"]) + ".csv") for f in range(20, 30)]
        got = tablesets.member_names(
            spark.createDataFrame(sheets, "file_id long, sheet_index int, sheet_name string, file_name string"),
            spark.createDataFrame(csv_files, "file_id long, file_name string")).collect()
        assert {(r.file_id, r.sheet_index): r.target_name for r in got} == one_by_one(sheets, csv_files)
        assert len(got) == len(sheets) + len(csv_files)
