"""Fit a small model in one task, on a sample whose size is bounded."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def learns_from(id_col: str, parts: int, held_out: int) -> F.Column:
    """True for the rows a model may learn from: the id's CRC-32 falls in another part than the held-out one."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts != held_out


def fit(sample: DataFrame, train: Callable[[pd.DataFrame], Any]) -> Any:
    """What ``train`` makes of the sample's rows, run in a single task.

    Rows arrive in no fixed order; ``train`` sorts them if that matters.
    """
    names = sample.columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=names), *frames], ignore_index=True)
        yield pd.DataFrame({"model": [pickle.dumps(train(rows))]})

    found = sample.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(found[0]) if found else train(pd.DataFrame(columns=names))
