"""Report files held as bytes in a table: workbooks and CSV files together.

Each file is decoded by the task that holds its bytes into positioned text
cells; headers, types and missing values are then settled by Spark for all
files at once.
"""

from __future__ import annotations

import csv
import io
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcraft.functions.dates import parse_by_format, serial_date
from sheetcraft.functions.numbers import parse_number
from sheetcraft.sources import xlsx
from sheetcraft.sources.files import NA_TOKENS

# Task functions defined here travel to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ, DAMAGED = "read", "damaged"
DECODED_SCHEMA = ("file_id bigint, status string, row_index bigint, cells array<string>, numeric array<boolean>, "
                  "from_1904 boolean, kinds string")

# Header label, column and type of each field of a report.
REPORT_FIELDS = (("日期", "order_date", "date"), ("单号", "order_no", "text"), ("客户", "customer", "text"),
                 ("产品编码", "product_code", "text"), ("数量", "quantity", "whole"), ("单价", "unit_price", "number"),
                 ("金额", "amount", "number"), ("备注", "remark", "text"))


def _csv_rows(content: bytes):
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("gbk")
    csv.field_size_limit(sys.maxsize)
    for i, cells in enumerate(csv.reader(io.StringIO(text, newline=""))):
        yield i, [c or None for c in cells], [False] * len(cells), False, "t" * len(cells)


def _file_rows(name: str, content: bytes):
    if name.lower().endswith(".csv"):
        yield from _csv_rows(content)
    else:
        for row in xlsx.decode_workbook(content, first_only=True):
            yield row.row_index, [c or None for c in row.cells], row.numeric, row.from_1904, row.kinds


def decode_reports(files: DataFrame) -> DataFrame:
    """Rows with any cell filled of every file (``file_id``, ``file_name``,
    ``content``), and one row per file that only carries its status."""
    def rows(batches):
        for batch in batches:
            for file_id, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
                status = READ
                try:
                    for row_index, cells, *about in _file_rows(name, content):
                        if any(c is not None for c in cells):
                            yield file_id, None, row_index, cells, *about
                except (csv.Error, *xlsx.DAMAGED):
                    status = DAMAGED
                yield file_id, status, None, None, None, None, None

    def decode(batches):
        names = ["file_id", "status", "row_index", "cells", "numeric", "from_1904", "kinds"]
        for frame in xlsx.in_chunks(rows(batches), names):
            yield frame.astype({"row_index": "Int64"})

    return files.select("file_id", "file_name", "content").mapInPandas(decode, DECODED_SCHEMA)


def _typed(text: Column, is_number: Column, kind: str) -> Column:
    if kind == "date":
        typed_in = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), parse_by_format(text, "%Y-%m-%d"))
        return F.when(is_number, serial_date(parse_number(text), F.col("from_1904"))).otherwise(typed_in)
    if kind == "number":
        return parse_number(text)
    if kind == "whole":
        number = parse_number(text)
        return F.coalesce(F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint")),
                          F.when(number == F.floor(number), number.try_cast("bigint")))
    return text


def typed_reports(decoded: DataFrame) -> DataFrame:
    """One typed row per data row; columns are found by their header label."""
    rows = decoded.filter(F.col("row_index").isNotNull())
    head = rows.filter("row_index = 0").select("file_id", F.col("cells").alias("_labels"))
    data = rows.filter("row_index > 0").join(head, "file_id")
    out = []
    for label, name, kind in REPORT_FIELDS:
        at = F.nullif(F.array_position("_labels", F.lit(label)), F.lit(0)).cast("int")
        text = F.try_element_at("cells", at)
        known = F.when(~text.isin(NA_TOKENS), text)
        out.append(_typed(known, F.coalesce(F.try_element_at("numeric", at), F.lit(False)), kind).alias(name))
    return data.select("file_id", "row_index", *out)


def report_manifest(decoded: DataFrame) -> DataFrame:
    """Every file with its status and number of data rows."""
    return decoded.groupBy("file_id").agg(F.max("status").alias("status"),
                                          F.count_if(F.col("row_index") > 0).alias("row_count"))


def decode_sheets(files: DataFrame) -> DataFrame:
    """Every row of every tab of the files (``file_id``, ``file_name``,
    ``content``), as ``(file_id, sheet_index, sheet_name, row_index, cells)``.

    A CSV file is one sheet without a name.  A workbook that breaks off behind
    its first tab gives that tab alone.  Each file also has a row that carries
    only its ``status``: ``read``, ``first`` or ``damaged``.
    """
    def sheets(name, content, first_only):
        if name.lower().endswith(".csv"):
            return [(0, None, i, cells) for i, cells, *_ in _csv_rows(content)]
        return [(row.sheet_index, row.sheet_name, row.row_index, row.cells)
                for row in xlsx.decode_workbook(content, first_only)]

    def rows(batches):
        for batch in batches:
            for file_id, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
                for status, first_only in ((READ, False), ("first", True), (DAMAGED, None)):
                    try:
                        found = [] if first_only is None else sheets(name, content, first_only)
                        break
                    except (csv.Error, *xlsx.DAMAGED):
                        continue
                yield file_id, status, None, None, None, None
                yield from ((file_id, None, *row) for row in found)

    def decode(batches):
        names = ["file_id", "status", "sheet_index", "sheet_name", "row_index", "cells"]
        for frame in xlsx.in_chunks(rows(batches), names):
            yield frame.astype({"row_index": "Int64", "sheet_index": "Int32"})

    return files.select("file_id", "file_name", "content").mapInPandas(
        decode, "file_id bigint, status string, sheet_index int, sheet_name string, row_index bigint, cells array<string>")
