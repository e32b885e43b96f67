"""Exactly-once micro-batch output without a transactional table format.

Every micro-batch of a ``foreachBatch`` query writes into its own folder
``<root>/batch_id=<n>``, replacing whatever an earlier attempt of the same
batch left there.  Structured Streaming replays a failed batch with the same
id and the same input (its checkpoint records both), so a restart never
loses or repeats rows.

A table that batches change is kept in versions.  Batch ``n`` merges its rows
into what the batches before it left and writes the result, so a replay merges
into the same rows again.  Large tables are divided into sections, and a batch
rewrites only the sections that it touches.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetcraft.sources import storage

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) one micro-batch's rows."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All batches written so far, with their ``batch_id``; empty if none."""
    if not storage.exists(root):
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        from pyspark.sql import types as T
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.IntegerType())])
        reader = reader.schema(full)
    return reader.parquet(root)


SECTION = "_section"
#: Where Spark's writer puts rows whose section is missing.
NO_SECTION = "__HIVE_DEFAULT_PARTITION__"


def section_folders(root: str, before: int | None = None) -> dict[str, str]:
    """The folder with the newest version of each section (of those before a batch).

    Empty for tables that are not divided.  Rows without a section belong to no version.
    """
    prefix = f"{BATCH_COLUMN}="
    batches = sorted(int(name.removeprefix(prefix)) for name in storage.folders(root) if name.startswith(prefix))
    newest = {}
    for batch_id in batches:
        if before is None or batch_id < before:
            path = batch_path(root, batch_id)
            newest |= {unquote(name.removeprefix(f"{SECTION}=")): storage.join(path, name)
                       for name in storage.folders(path) if name.startswith(f"{SECTION}=")}
    newest.pop(NO_SECTION, None)
    return newest


def current(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest version of each section (of those before a batch), with its ``_section``; None if there is none."""
    if not storage.exists(root):
        return None
    reader = spark.read.option("basePath", root)
    folders = section_folders(root, before)
    if folders:
        return reader.parquet(*folders.values()).drop(BATCH_COLUMN)
    versions = reader.parquet(root)
    if before is not None:
        versions = versions.where(F.col(BATCH_COLUMN) < before)
    newest = versions.groupBy(SECTION).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return versions.join(newest, [SECTION, BATCH_COLUMN]).drop(BATCH_COLUMN)


def merge_batch(rows: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame],
                section: str | None = None) -> None:
    """Merge a batch's rows into the table at ``root``.

    ``merge`` turns old and new rows together into the rows to keep.
    ``section`` is an SQL expression; rows that may replace each other share its value.
    """
    if section:
        _merge_sections(rows, root, batch_id, merge, F.expr(section).cast("string"))
        return
    rows = rows.withColumn(SECTION, F.lit("all"))
    before = current(rows.sparkSession, root, batch_id)
    if before is not None:
        touched = rows.select(SECTION).distinct()
        rows = rows.unionByName(before.join(touched, SECTION, "left_semi").select(rows.columns))
    merge(rows).write.mode("overwrite").parquet(batch_path(root, batch_id))


def _merge_sections(rows: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame],
                    section: Column) -> None:
    """Merge a batch with the sections that it touches; no other files are read."""
    folders = section_folders(root, batch_id)
    if folders:
        touched = [folders[name] for name, in rows.select(section).distinct().collect() if name in folders]
        if touched:
            rows = rows.unionByName(rows.sparkSession.read.parquet(*touched).select(rows.columns))
    # Gathered by section, or every task would write a file for each of them.
    gathered = merge(rows).repartition(section).withColumn(SECTION, section)
    gathered.write.partitionBy(SECTION).mode("overwrite").parquet(batch_path(root, batch_id))


def run_to_end(writer, checkpoint: str):
    """Start a ``DataStreamWriter`` on everything available now and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
