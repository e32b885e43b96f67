"""Access to the named Parquet tables of a data folder, and to run folders.

Every plan reads ``{data_dir}/{name}.parquet``.  Jobs that write output put
it in a fresh folder under the session's ``spark.checkpoint.dir``, the shared
location a cluster names for lineage cuts and job output; nothing is ever
written to a machine-local temporary folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sheetcraft.sources import storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh folder of its own
    (as tests do); a cluster session without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="sheetcraft-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of a job."""
    root = shared_dir(spark).rstrip("/")
    path = f"{root}/sheetcraft-runs/{job}-{uuid.uuid4().hex[:12]}"
    storage.make_dirs(path)
    return path
