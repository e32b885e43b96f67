"""Column types of spreadsheet tables, settled by what their cells hold.

Workbook cells arrive as text with one letter for their kind: ``n`` number,
``d`` date (``D`` in workbooks that count days from 1904), ``b`` boolean, ``t``
text.  A column's type comes from aggregates that Spark merges over any number
of files: whole numbers give ``integer``, numbers ``float``, dates
``timestamp``, booleans ``boolean``, anything else ``text``; a column without
values is ``float``.  Text that spells a plain number counts as that number.
"""

from __future__ import annotations

import io
import sys
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcraft.functions.dates import serial_date
from sheetcraft.functions.numbers import parse_number
from sheetcraft.sources import storage
from sheetcraft.sources.files import NA_TOKENS
from sheetcraft.sources.sheets import header_names

# Task functions defined here travel to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def known_cell(text: Column, kind: Column) -> Column:
    """``struct(text, kind)`` of a cell, with a null text if it is missing."""
    return F.struct(F.when(~text.isin(["", *NA_TOKENS]), text).alias("text"), kind.alias("kind"))


def number_of(cell: Column) -> Column:
    return F.when(cell["kind"].isin("n", "t"), parse_number(cell["text"]))


def moment_of(cell: Column) -> Column:
    return F.when(cell["kind"].isin("d", "D"), serial_date(cell["text"].try_cast("double"), cell["kind"] == "D"))


def text_of(cell: Column) -> Column:
    """The cell's text, dates written out."""
    return F.coalesce(moment_of(cell).cast("string"), cell["text"])


def inferred_type(cell: Column) -> Column:
    """The type of a column of known cells, as an aggregate."""
    known, number, kind = cell["text"].isNotNull(), number_of(cell), cell["kind"]
    whole, decimal = (F.count_if(known & test) for test in (number == F.floor(number), number.isNotNull()))
    dates, flags = (F.count_if(known & kind.isin(*letters)) for letters in ("dD", "b"))
    present = F.count(cell["text"])
    return (F.when(present == 0, "float").when(whole == present, "integer").when(decimal == present, "float")
            .when(dates == present, "timestamp").when(flags == present, "boolean").otherwise("text"))


def typed_value(cell: Column, type_name: str) -> Column:
    """The cell's value as its column's type."""
    if type_name == "integer":
        return F.coalesce(cell["text"].try_cast("bigint"), number_of(cell).try_cast("bigint"))
    if type_name == "boolean":
        return cell["text"] == "TRUE"
    return {"float": number_of, "timestamp": moment_of, "text": text_of}[type_name](cell)


def column_summary(rows: DataFrame, key: str) -> DataFrame:
    """One row per table and column: ``column_name``, its ``place`` in the
    table, ``inferred_type``, ``present`` values, ``value_sum`` of numbers and
    ``earliest`` date.

    ``rows`` has ``cells`` and ``kinds`` of each sheet row; row 0 names the
    columns, and ``key`` tells the tables apart.
    """
    head = rows.where("row_index = 0").select(key, F.posexplode(header_names(F.col("cells"))).alias("place", "column_name"))
    data = rows.where("row_index > 0").select(key, F.posexplode(known_cells()).alias("place", "cell"))
    cell = F.col("cell")
    found = data.groupBy(key, "place").agg(
        inferred_type(cell).alias("inferred_type"), F.count("cell.text").alias("present"),
        F.sum(number_of(cell)).alias("value_sum"), F.min(moment_of(cell)).alias("earliest"))
    return head.join(found, [key, "place"], "left").fillna({"inferred_type": "float", "present": 0})


def known_cells() -> Column:
    """The cells of a sheet row as an array of known cells."""
    return F.transform("cells", lambda text, i: known_cell(text, F.substring("kinds", i + 1, F.lit(1))))


def store_separately(rows: DataFrame, columns: DataFrame, key: str, root: str) -> DataFrame:
    """Write each table to a Parquet folder of its own, ``<root>/<key>``, with its own typed columns.

    ``columns`` is the :func:`column_summary` of ``rows``.  One task writes one
    table, which is at most a sheet long.  Returns ``(key, path, row_count)``.
    """
    layout = columns.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("place", "column_name", "inferred_type")))
                                      .alias("layout"))
    values = rows.where("row_index > 0").select(key, "row_index", F.transform(known_cells(), text_of).alias("cells"))

    def write(table: pd.DataFrame) -> pd.DataFrame:
        data = table.dropna(subset=["row_index"]).sort_values("row_index")
        arrays = {}
        for column in table["layout"].iloc[0]:
            read, kind = STORED[column["inferred_type"]]
            place = column["place"]
            texts = [cells[place] if place < len(cells) else None for cells in data["cells"]]
            arrays[column["column_name"]] = pa.array([None if text is None else read(text) for text in texts], kind)
        name = table[key].iloc[0]
        path = storage.join(storage.join(root, str(name)), "part-00000.parquet")
        storage.make_dirs(storage.join(root, str(name)))
        content = io.BytesIO()
        pq.write_table(pa.table(arrays), content)
        out = storage.AtomicFile(path)
        out.write(content.getvalue())
        out.close()
        return pd.DataFrame({key: [name], "path": [path], "row_count": [len(data)]})

    kind = rows.schema[key].dataType.simpleString()
    return layout.join(values, key, "left").groupBy(key).applyInPandas(write, f"{key} {kind}, path string, row_count long")


def _whole(text: str) -> int:
    return int(text) if text.lstrip("+-").isdigit() else int(float(text))


#: How a stored table reads a cell's text, and the column's type there.
STORED = {"integer": (_whole, pa.int64()), "float": (float, pa.float64()), "text": (str, pa.string()),
          "timestamp": (datetime.fromisoformat, pa.timestamp("us")), "boolean": ("TRUE".__eq__, pa.bool_())}
