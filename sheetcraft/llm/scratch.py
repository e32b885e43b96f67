"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sheetcraft.plans.tables import shared_dir


class Scratch:
    """Tables written for one run of a job.

    A written table cuts the lineage: a lost executor costs its own tasks and
    never an earlier step.  The folder is new for each run.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark).rstrip('/')}/llm-{job}-{uuid.uuid4().hex[:12]}"
        self.written: list[str] = []

    def keep(self, frame: DataFrame, name: str, options=None) -> DataFrame:
        """Write the rows, with ``options`` of the writer, and return them as read back."""
        path = f"{self.folder}/{len(self.written)}-{name}"
        frame.write.options(**(options or {})).parquet(path)
        self.written.append(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop_older(self, newest: int) -> None:
        """Delete this run's tables but for the newest ones, which later steps still read."""
        jvm = self.spark._jvm
        for path in self.written[:-newest or None]:
            if path:
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.written = [""] * (len(self.written) - newest) + self.written[-newest or len(self.written):]
