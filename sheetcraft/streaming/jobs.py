"""Streaming jobs over landing folders of sheet rows and order lines.

* :func:`ingest_report_files` turns report files into typed detail rows as
  they land, each file whole, and keeps a log of ingested files.
* :func:`upsert_order_lines` merges each batch into a table with one row per
  (order number, line number), the newest entry winning.
* :func:`quarantine_order_lines` drops repeated deliveries and routes
  incomplete or negative lines to a quarantine table.
* :func:`department_totals` brings a table of totals per department up to date
  with each batch.
* :func:`late_daily_totals` does so for on-time lines per order day, sends lines
  recorded more than seven days late to a side table, and moves days to a table
  of final ones once no more on-time lines can arrive for them.

Repeated deliveries of a line id are identical rows.  Totals count a line once
however late it or its repeat arrives: the stream remembers the ids it has seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.operators.ordering import remove_duplicates
from sheetcraft.sources.ingest import TYPED_DETAIL_SCHEMA, typed_detail
from sheetcraft.streaming.batches import (SECTION, batch_path, current, merge_batch, read_batches, run_to_end,
                                          write_batch)

ENTRY_ORDER = ["entered_at", "line_id"]
LINE = ["line_id"]
LATE_AFTER_HOURS = 168
#: ``SO-2024-000123456``: sections of the target hold up to 100,000 orders each.
ORDER_SECTION = "substring(order_no, 1, 12)"


def sheet_rows_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int = 50) -> DataFrame:
    """Landed sheet-row files as a stream; a file is never split across batches."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def ingest_report_files(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append typed detail rows of each landed file, exactly once.

    Each micro-batch writes its typed rows and a log of the files it read
    (with their typed row counts) into its own batch folders.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(typed_detail(batch), f"{target}/rows", batch_id)
        typed = batch.sparkSession.read.schema(TYPED_DETAIL_SCHEMA).parquet(batch_path(f"{target}/rows", batch_id))
        counts = typed.groupBy("file_id").agg(F.count(F.lit(1)).alias("typed_rows"))
        files = batch.groupBy("file_id").agg(F.count(F.lit(1)).alias("sheet_rows"))
        log = files.join(counts, "file_id", "left").select(
            "file_id", "sheet_rows", F.coalesce("typed_rows", F.lit(0)).alias("typed_rows"))
        write_batch(log, f"{target}/files", batch_id)
        batch.unpersist()

    run_to_end(stream.writeStream.foreachBatch(per_batch), checkpoint)


def ingested_rows(spark: SparkSession, target: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T._parse_datatype_string(TYPED_DETAIL_SCHEMA)
    return read_batches(spark, f"{target}/rows", schema).drop("batch_id")


def ingested_files(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/files").drop("batch_id")


def upsert_order_lines(stream: DataFrame, target: str, checkpoint: str, key=("order_no", "line_no"),
                       order=ENTRY_ORDER, section: str = ORDER_SECTION) -> None:
    """Merge each batch into the target by key, the greatest entry order winning.

    Orders are numbered as they are placed, so a batch rewrites only the
    sections of the target that hold recent or corrected orders.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, target, batch_id, lambda rows: remove_duplicates(rows, list(key), "last", order), section)

    run_to_end(stream.writeStream.foreachBatch(per_batch), checkpoint)


def upserted_table(spark: SparkSession, target: str) -> DataFrame:
    """The target as the last batch left it: one row per key."""
    return current(spark, target).drop(SECTION)


def quarantine_reason() -> Column:
    return (F.when(F.col("price").isNull(), F.lit("missing_price"))
            .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
            .when(F.col("quantity") < 0, F.lit("negative_quantity")))


def quarantine_order_lines(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Valid lines to ``target/valid``, others with a reason to ``target/quarantine``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(LINE).withColumn("reason", quarantine_reason()).persist()
        write_batch(batch.filter(F.col("reason").isNull()).drop("reason"), f"{target}/valid", batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()), f"{target}/quarantine", batch_id)
        batch.unpersist()

    run_to_end(stream.writeStream.foreachBatch(per_batch), checkpoint)


def quarantine_outcomes(spark: SparkSession, target: str) -> DataFrame:
    valid = read_batches(spark, f"{target}/valid").select(
        "line_id", F.lit("valid").alias("outcome"), F.lit(None).cast("string").alias("reason"))
    held = read_batches(spark, f"{target}/quarantine").select(
        "line_id", F.lit("quarantined").alias("outcome"), "reason")
    return valid.unionByName(held).dropDuplicates(LINE)


def _added_up(*keys: str, newest: str | None = None):
    """Merge rows of totals by adding them up per key; ``newest`` keeps its greatest value."""
    def merge(rows: DataFrame) -> DataFrame:
        sums = [c for c in rows.columns if c not in (*keys, SECTION, newest)]
        found = rows.groupBy(SECTION, *keys).agg(*[F.sum(c).alias(c) for c in sums],
                                                 *([F.max(newest).alias(newest)] if newest else []))
        return found.select(rows.columns)
    return merge


def department_totals(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Add each batch's new lines to the table of totals per department."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("department").agg(
            F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity_sum"))
        merge_batch(added, target, batch_id, _added_up("department"))

    lines = stream.filter(F.col("department").isNotNull()).select("line_id", "department", "quantity")
    run_to_end(lines.dropDuplicates(LINE).writeStream.foreachBatch(per_batch), checkpoint)


def current_totals(spark: SparkSession, target: str) -> DataFrame:
    """Lines and quantity per department as of the last batch."""
    return current(spark, target).drop(SECTION)


def late_daily_totals(stream: DataFrame, target: str, checkpoint: str, late_after_hours: int = LATE_AFTER_HOURS) -> None:
    """Per batch: late lines to a side table, totals per order day brought up to date, finished days made final.

    A line is late when entered more than ``late_after_hours`` after its order.
    Lines arrive in order of entry, so a day is final once entry times have
    passed its end by that limit: what arrives for it after that is late.
    """
    limit = F.make_interval(hours=F.lit(late_after_hours))
    amount = F.when(~F.col("_late"), F.col("price") * F.col("quantity"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_late", F.col("entered_at") > F.col("order_date") + limit).withColumn(
            "day", F.to_date("order_date")).persist()
        write_batch(batch.filter("_late").drop("_late"), f"{target}/late", batch_id)
        added = batch.groupBy("day").agg(
            F.count_if(~F.col("_late")).alias("on_time_lines"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("on_time_amount"),
            F.count_if("_late").alias("late_lines"), F.max("entered_at").alias("last_entry"))
        merge_batch(added, f"{target}/days", batch_id, _added_up("day", newest="last_entry"))
        batch.unpersist()
        days = current(batch.sparkSession, f"{target}/days", batch_id + 1)
        passed = F.col("day").cast("timestamp_ntz") + F.make_interval(days=F.lit(1)) + limit < days.select(
            F.max("last_entry")).scalar()
        merge_batch(days.where(passed).select("day", "on_time_lines", "on_time_amount"), f"{target}/final", batch_id,
                    lambda rows: rows.dropDuplicates(["day"]))

    lines = stream.filter(F.col("order_date").isNotNull()).dropDuplicates(LINE)
    run_to_end(lines.writeStream.foreachBatch(per_batch), checkpoint)


def daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """Days with on-time totals, late line counts, and whether the day is final."""
    final = current(spark, f"{target}/final").select("day", F.lit(True).alias("final"))
    return current(spark, f"{target}/days").join(final, "day", "left").select(
        "day", "on_time_lines", "on_time_amount", "late_lines", F.coalesce("final", F.lit(False)).alias("final"))
