"""Queries over the decoded report folders: catalogues, sheets, manifests,
typed detail rows and member naming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.sources import sheets as sh
from sheetcraft.sources import tablesets
from sheetcraft.sources.ingest import typed_detail
from sheetcraft.plans.tables import read_table, run_dir

DETAIL_SHEET = "明细"
RETURNS_SHEET = "退货"


def sheet_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every workbook with its position and name."""
    return sh.sheet_catalogue(read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "sheet_rows"))


SHEET_CATALOGUE_SQL = """
SELECT f.file_id, f.folder, f.file_name, s.sheet_index, s.sheet_name
FROM source_files f JOIN (
  SELECT file_id, sheet_index, arg_min(sheet_name, row_index) FILTER (WHERE sheet_name IS NOT NULL) AS sheet_name
  FROM sheet_rows GROUP BY ALL) s
  USING (file_id)
WHERE f.file_name LIKE '%.xlsx'
"""

# Header naming in DuckDB: a missing cell i is 'Unnamed: i', repeats get .k.
_NAMES_SQL = """list_transform(
  list_transform(cells, lambda c, i: coalesce(c, 'Unnamed: ' || (i - 1)::VARCHAR)),
  lambda n, i: CASE WHEN len(list_filter(list_transform(cells, lambda c, j: coalesce(c, 'Unnamed: ' || (j - 1)::VARCHAR))[1:i - 1], lambda x: x = n)) = 0
                 THEN n ELSE n || '.' || len(list_filter(list_transform(cells, lambda c, j: coalesce(c, 'Unnamed: ' || (j - 1)::VARCHAR))[1:i - 1], lambda x: x = n))::VARCHAR END)"""


def _long_sql(where: str, header_row: int, extra: str = "") -> str:
    return f"""
WITH h AS (SELECT file_id, sheet_index, {_NAMES_SQL} AS names FROM sheet_rows WHERE {where} AND row_index = {header_row}),
d AS (SELECT * FROM sheet_rows WHERE {where} AND row_index > {header_row}),
x AS (SELECT d.file_id, d.sheet_name, d.row_index, d.cells, unnest(h.names) AS column_name,
             unnest(range(1, len(h.names) + 1)) AS pos
      FROM d JOIN h USING (file_id, sheet_index))
SELECT file_id, {extra} row_index, column_name, CASE WHEN pos <= len(cells) THEN cells[pos] END AS value FROM x
"""


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 明细 sheet of every workbook, first row as header, as long cell rows."""
    rows = read_table(spark, data_dir, "sheet_rows")
    return sh.read_sheet(rows, DETAIL_SHEET).select("file_id", "row_index", "column_name", "value")


READ_SHEET_SQL = _long_sql("sheet_name = '明细'", 0)


def read_sheet_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook's first sheet with the header at row index 2."""
    rows = read_table(spark, data_dir, "sheet_rows")
    books = sh.workbook_rows(rows).select("file_id").distinct()
    first = rows.filter(F.col("sheet_index") == 0).join(books, "file_id", "left_semi")
    return sh.long_cells(first, header_row=2).select("file_id", "row_index", "column_name", "value")


READ_SHEET_HEADER_ROW_SQL = _long_sql(
    "sheet_index = 0 AND file_id IN (SELECT file_id FROM sheet_rows WHERE sheet_name IS NOT NULL)", 2)


def read_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every workbook, each with its own header, as long cell rows."""
    rows = read_table(spark, data_dir, "sheet_rows")
    return sh.read_all_sheets(rows).select("file_id", "sheet_index", "sheet_name", "row_index", "column_name",
                                           "value")


def get_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The returns sheet (退货) of every workbook, rows as stored."""
    rows = read_table(spark, data_dir, "sheet_rows")
    return sh.get_sheet(rows, RETURNS_SHEET).select("file_id", "row_index", "cells")


GET_SHEET_SQL = """
SELECT file_id, row_index, cells FROM sheet_rows WHERE sheet_name = '退货'
"""


def merge_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sheets of each workbook stacked by column name with their source sheet."""
    rows = read_table(spark, data_dir, "sheet_rows")
    return sh.merge_sheets(rows).select("file_id", "source_sheet", "row_index", "column_name", "value")


MERGE_SHEETS_SQL = _long_sql("sheet_name IS NOT NULL", 0, "sheet_name AS source_sheet,")


def batch_read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable workbooks with their path and first-sheet data row count."""
    return sh.batch_manifest(read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "sheet_rows"))


BATCH_READ_MANIFEST_SQL = """
WITH s AS (SELECT file_id, sheet_index, count(*) AS n FROM sheet_rows GROUP BY ALL),
f AS (SELECT file_id, arg_min(n, sheet_index) AS n FROM s GROUP BY file_id)
SELECT file_name, folder || '/' || file_name AS file_path, n - 1 AS row_count
FROM source_files JOIN f USING (file_id) WHERE file_name LIKE '%.xlsx'
"""


def batch_read_separate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sheet of every workbook stored as a table of its own; returns
    the list of tables with their columns."""
    root = run_dir(spark, "separate")
    sh.write_separate(read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "sheet_rows"), root)
    return spark.read.parquet(f"{root}/tables")


BATCH_READ_SEPARATE_SQL = f"""
WITH s AS (SELECT * FROM sheet_rows
           QUALIFY sheet_index = min(sheet_index) OVER (PARTITION BY file_id)),
h AS (SELECT file_id, {_NAMES_SQL} AS column_names FROM s WHERE row_index = 0),
n AS (SELECT file_id, count(*) FILTER (WHERE row_index > 0) AS row_count FROM s GROUP BY file_id)
SELECT file_id, folder || '/' || file_name AS file_path, column_names, row_count
FROM source_files JOIN n USING (file_id) JOIN h USING (file_id) WHERE file_name LIKE '%.xlsx'
"""


def typed_detail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail sheets of all files written as one typed order-line table."""
    path = f"{run_dir(spark, 'typed_detail')}/order_lines"
    typed_detail(read_table(spark, data_dir, "sheet_rows")).write.parquet(path)
    return spark.read.parquet(path)


def workbook_sheet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names when every workbook sheet is gathered into one set."""
    files = read_table(spark, data_dir, "source_files")
    rows = read_table(spark, data_dir, "sheet_rows")
    sheets = (sh.workbook_rows(rows).groupBy("file_id", "sheet_index").agg(F.max("sheet_name").alias("sheet_name"))
              .join(files.select("file_id", "file_name"), "file_id"))
    return tablesets.gather_sheet_names(sheets)


def workbook_append_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names when each CSV file is appended under its file stem."""
    files = read_table(spark, data_dir, "source_files").filter(F.col("file_name").endswith(".csv"))
    return tablesets.append_names(files)
