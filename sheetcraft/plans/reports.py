"""Business reports a sales office asks for, composed from the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetcraft.functions.dates import DEFAULT_FORMATS, floor_days_between, parse_datetime
from sheetcraft.functions.text import strip
from sheetcraft.operators import aggregate as agg
from sheetcraft.plans.tables import read_table

# Ledger statuses that leave an entry open.
OPEN_STATUSES = ["未支付", "部分支付", "逾期"]
REPORT_DATE = "2026-01-01 00:00:00"


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three products by total quantity in each region.

    The window runs over the per-(region, product) totals, one row per
    product and region, never over the order lines themselves.
    """
    lines = read_table(spark, data_dir, "order_lines")
    totals = agg.group_by(lines, ["region", "product_code"], "quantity", "sum", "quantity_sum")
    w = Window.partitionBy("region").orderBy(F.col("quantity_sum").desc(), F.col("product_code").asc())
    ranked = totals.withColumn("place", F.row_number().over(w))
    return ranked.filter("place <= 3").select("region", F.col("place").cast("int"), "product_code", "quantity_sum")


TOP_PRODUCTS_PER_REGION_SQL = """
WITH t AS (SELECT region, product_code, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum
           FROM order_lines WHERE region IS NOT NULL AND product_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY quantity_sum DESC, encode(product_code)) AS place FROM t)
SELECT region, CAST(place AS INTEGER) AS place, product_code, quantity_sum FROM r WHERE place <= 3
"""


def monthly_sales_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales amount and line count per department and calendar month."""
    lines = agg.remove_null_keys(read_table(spark, data_dir, "order_lines"), ["department", "order_date"])
    return (lines.groupBy("department", F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)).alias("amount")))


MONTHLY_SALES_BY_DEPARTMENT_SQL = """
SELECT department, strftime(order_date, '%Y-%m') AS month, count(*) AS lines,
       coalesce(sum(price * quantity), 0) AS amount
FROM order_lines WHERE department IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
"""


def customer_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed customer name: orders, lines, sales amount, first and last order.

    Repeated rows are dropped on the columns the report uses plus line_id:
    rows equal in every column stay equal there and distinct line ids never
    merge, so the result is that of dropping whole-row repeats while the
    shuffle carries six columns instead of every column.
    """
    lines = (read_table(spark, data_dir, "order_lines")
             .select("line_id", "customer_name", "order_no", "price", "quantity", "order_date").dropDuplicates())
    named = lines.withColumn("customer", strip(F.col("customer_name"))).filter(F.col("customer").isNotNull())
    return named.groupBy("customer").agg(
        F.count_distinct("order_no").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)).alias("amount"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def satisfaction_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean satisfaction per trimmed city, ignoring scores outside 1 to 5."""
    survey = read_table(spark, data_dir, "survey_responses")
    cities = survey.withColumn("city", strip(F.col("city"))).filter(F.col("city").isNotNull())
    valid = F.col("satisfaction").between(1, 5)
    return cities.groupBy("city").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.coalesce(valid, F.lit(False))).alias("scored"),
        F.avg(F.when(valid, F.col("satisfaction"))).alias("mean_satisfaction"))


def overdue_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open ledger entries past due as of 2026-01-01, totalled per counterparty."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    as_of = F.lit(REPORT_DATE).cast("timestamp_ntz")
    due = parse_datetime(F.col("due_text"), DEFAULT_FORMATS)
    open_ = (ledger.withColumn("status", strip(F.col("status")))
             .withColumn("counterparty", strip(F.col("counterparty")))
             .withColumn("due_at", due)
             .filter(F.col("status").isin(OPEN_STATUSES) & F.col("due_at").isNotNull()
                     & (F.col("due_at") < as_of) & F.col("counterparty").isNotNull()))
    return open_.groupBy("counterparty").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
        F.max(floor_days_between(F.col("due_at"), as_of)).alias("max_days_overdue"))


def duplicate_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names found in more than one folder, with their sorted folders."""
    files = read_table(spark, data_dir, "source_files")
    return (files.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("folder")).alias("folders"))
            .filter("copies >= 2"))


DUPLICATE_FILE_NAMES_SQL = """
SELECT file_name, count(*) AS copies, list_sort(list_distinct(list(folder))) AS folders
FROM source_files GROUP BY file_name HAVING count(*) >= 2
"""


def sheet_header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header layouts of first sheets and how many sheets and files share each."""
    rows = read_table(spark, data_dir, "sheet_rows")
    headers = (rows.filter((F.col("sheet_index") == 0) & (F.col("row_index") == 0))
               .dropDuplicates(["file_id", "sheet_index"])
               .select("file_id", F.col("cells").alias("header")))
    return headers.groupBy("header").agg(F.count(F.lit(1)).alias("sheets"),
                                         F.count_distinct("file_id").alias("files"))


SHEET_HEADER_PROFILE_SQL = """
SELECT cells AS header, count(*) AS sheets, count(DISTINCT file_id) AS files
FROM (SELECT DISTINCT file_id, sheet_index, row_index, cells FROM sheet_rows WHERE sheet_index = 0 AND row_index = 0)
GROUP BY cells
"""
