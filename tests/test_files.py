"""File round trips: CSV, JSON, partitioned CSV and workbooks."""

from __future__ import annotations

import io as stdio
import os
import tempfile
import zipfile

import pandas as pd
import pytest
from sheetcraft.plans.tables import read_table, run_dir

NA = {"", "NA", "N/A", "#N/A", "NULL", "nan", "None"}


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _hand_made_workbook() -> bytes:
    # A workbook assembled by hand: shared and inline strings, a number, a
    # boolean, an error cell, a gap in a row, and a second sheet.
    sheet1 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
              '<row r="3"><c r="A3"><v>12.0</v></c><c r="B3" t="b"><v>1</v></c><c r="C3" t="e"><v>#N/A</v></c>'
              '<c r="D3" t="inlineStr"><is><t>甲</t></is></c></row></sheetData></worksheet>')
    sheet2 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
              '<row r="1"><c r="A1"><v>45356</v></c></row></sheetData></worksheet>')
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>日期</t></si><si><r><t>单</t></r><r><t>号</t></r></si></sst>')
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="明细" sheetId="1" r:id="rId1"/><sheet name="退货" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="x" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
    buf = stdio.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", shared)
        zf.writestr("xl/worksheets/sheet1.xml", sheet1)
        zf.writestr("xl/worksheets/sheet2.xml", sheet2)
    return buf.getvalue()


def test_table_set_members(spark, sf001):
    from sheetcraft.sources import tablesets
    root = run_dir(spark, "members")
    ledger = read_table(spark, sf001, "ledger_entries")
    assert tablesets.write_member(root, "a" * 40, ledger.limit(3)) == "a" * 31
    assert tablesets.write_member(root, "a" * 40, ledger.limit(5), "new") == "a" * 31 + "_1"
    with pytest.raises(FileExistsError):
        tablesets.write_member(root, "a" * 31, ledger, "error")
    tablesets.append_member(root, "a" * 31, ledger.limit(2).select("entry_id", "book"))
    members = tablesets.read_set(spark, root)
    assert list(members) == ["a" * 31, "a" * 31 + "_1"]
    assert members["a" * 31].count() == 5 and members["a" * 31 + "_1"].count() == 5


def test_sets_outlive_the_session_catalogue(spark, tmp_path):
    import shutil
    from sheetcraft.sources import tablesets
    root = str(tmp_path / "first")
    tablesets.write_set(root, {"b 'x'": spark.range(3), "a\\b": spark.range(2).toDF("数量 ")})
    # Under another name the folder is as unknown to the catalogue as in a new session.
    copied = shutil.copytree(root, tmp_path / "second")
    assert {name: (table.columns, table.count()) for name, table in tablesets.read_set(spark, str(copied)).items()} == {
        "b 'x'": (["id"], 3), "a\\b": (["数量 "], 2)}
