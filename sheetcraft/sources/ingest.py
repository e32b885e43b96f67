"""Typed order lines from decoded detail sheets.

Detail sheets are typed by hand: the header may sit below one or two title
lines, columns come in any order, cells carry padding, dates and numbers
come in several spellings, and a trailing 合计 (total) row closes the sheet.
:func:`typed_detail` turns the first sheet of every file into one typed table
with native expressions only: the header row of each sheet is found by an
aggregate, joined back to the sheet's rows, and each cell is read by the
position of its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetcraft.functions.dates import (DMY_SLASH_STRICT, YMD_CHINESE, YMD_HMS_STRICT, YMD_SLASH, YMD_STRICT,
                                        parse_trimmed_datetime)
from sheetcraft.functions.numbers import parse_amount, parse_whole
from sheetcraft.functions.text import blank_to_null

SHEET_KEY = ["file_id", "sheet_index"]

# Header labels of a detail sheet and the typed column each one fills.
# Unit price is labelled 单价 or 价格.
DATE, ORDER_NO, CUSTOMER, PRODUCT, QUANTITY, REMARK = "日期", "单号", "客户", "产品编码", "数量", "备注"
PRICE_LABELS = ("单价", "价格")
TOTAL_LABEL = "合计"

# Date spellings found in detail sheets, and the range of whole numbers read
# as 1900-system day serials.
DETAIL_DATE_FORMATS = (YMD_STRICT, YMD_SLASH, YMD_HMS_STRICT, YMD_CHINESE, DMY_SLASH_STRICT)
SERIAL_DAYS = (20000, 80000)

TYPED_DETAIL_SCHEMA = ("file_id bigint, sheet_index int, row_index bigint, order_date timestamp_ntz, "
                       "order_no string, customer string, product_code string, quantity bigint, "
                       "unit_price double, remark string")


def _trimmed(cells: Column) -> Column:
    return F.transform(cells, lambda c: blank_to_null(c))


def _position(header: Column, *labels: str) -> Column:
    found = [F.nullif(F.array_position(header, F.lit(label)), F.lit(0)).cast("int") for label in labels]
    return F.coalesce(*found) if len(found) > 1 else found[0]


def typed_detail(rows: DataFrame, sheet_index: int = 0) -> DataFrame:
    """One typed row per data row of each file's detail sheet.

    The header is the first row whose trimmed cells include 单号 and
    产品编码; sheets without one give nothing.  Data rows follow it, except
    rows with no value at all and the 合计 total row.
    """
    sheets = rows.filter(F.col("sheet_index") == sheet_index).withColumn("_cells", _trimmed(F.col("cells")))
    is_header = F.array_contains("_cells", ORDER_NO) & F.array_contains("_cells", PRODUCT)
    header = (sheets.filter(is_header).groupBy(*SHEET_KEY)
              .agg(F.min(F.struct(F.col("row_index").alias("at"), F.col("_cells").alias("labels"))).alias("_h"))
              .select(*SHEET_KEY, F.col("_h.at").alias("_header_at"), F.col("_h.labels").alias("_labels")))
    # Files are dealt out by their key: a join that sends all rows to the headers would parse them in one task.
    data = (sheets.join(header.hint("shuffle_hash"), SHEET_KEY)
            .filter(F.col("row_index") > F.col("_header_at"))
            .filter(~F.forall("_cells", lambda c: c.isNull()))
            .filter(~F.coalesce(F.try_element_at("_cells", F.lit(1)) == TOTAL_LABEL, F.lit(False))))
    labels = F.col("_labels")

    def cell(*names: str) -> Column:
        pos = _position(labels, *names)
        return F.when(pos.isNotNull(), F.try_element_at(F.col("_cells"), pos))

    # Cells are looked up first: reading a value refers to its text many times.
    texts = data.select(
        "file_id", "sheet_index", "row_index",
        cell(DATE).alias("date"), cell(ORDER_NO).alias("order_no"), cell(CUSTOMER).alias("customer"),
        cell(PRODUCT).alias("product_code"), cell(QUANTITY).alias("quantity"), cell(*PRICE_LABELS).alias("price"),
        cell(REMARK).alias("remark"))
    return texts.select(
        "file_id", "sheet_index", "row_index",
        parse_trimmed_datetime(F.col("date"), DETAIL_DATE_FORMATS, SERIAL_DAYS).alias("order_date"),
        "order_no", "customer", "product_code",
        parse_whole(F.col("quantity")).alias("quantity"),
        parse_amount(F.col("price")).alias("unit_price"),
        "remark",
    )
