"""Delimited files of any size cut into records by many tasks.

Spark splits text files at line breaks, but a quoted cell may hold line breaks
of its own, so a split can begin in the middle of a cell.  A first scan looks
at the lines with quotes only and notes, for each split, where it would end up
if it began outside or inside a quoted cell.  Chained from the start of each
file, these notes (one row per split) tell how every split really begins.  The
second scan then gives each line its record; only the lines of records that
span several lines are shuffled, to be joined again.

A quote opens a cell only at the cell's start.  From a quote that is never
closed on, every line is a record of its own.  Blank lines between records do
not count.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Task functions defined here travel to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLOSING = re.compile('[^"]*(?:""[^"]*)*"(?!")')


def ends_inside(line: str, inside: bool, opening: re.Pattern) -> bool:
    """Whether the line ends inside a quoted cell, if it begins inside or outside one."""
    place = 0
    while True:
        if not inside:
            opened = opening.search(line, place)
            if opened is None:
                return False
            place = opened.end()
        closed = CLOSING.match(line, place)
        if closed is None:
            return True
        place, inside = closed.end(), False


def follow(lines: pa.Array, inside: bool, opening: re.Pattern) -> tuple[np.ndarray, bool]:
    """For each line whether it begins inside a quoted cell, and how the last one ends."""
    quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
    states = [inside]
    for line in lines.take(pa.array(quoted)).to_pylist():
        states.append(ends_inside(line, states[-1], opening))
    lengths = np.diff(np.concatenate([[-1], quoted, [len(lines) - 1]]))
    return np.repeat(states, lengths), states[-1]


def by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The lines of each split in order, in one or more pieces, with the split's number."""
    for batch in batches:
        split = batch.column("split").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(split)) + 1), len(split)]
        for start, stop in zip(cuts, cuts[1:]):
            if start < stop:
                yield int(split[start]), batch.slice(start, stop - start)


def read_lines(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """``(line, file, begin, split)``: every line with its file and the split it was read in.

    The line breaks of UTF-16 and UTF-32 cannot be found from the middle of a
    file, so such a file is one split.
    """
    whole = charset.lower().startswith(("utf-16", "utf-32"))
    text = F.col("value") if charset.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), charset)
    file, begin = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    files = spark.read.text(path, wholetext=True) if whole else spark.read.text(path, lineSep="\n")
    return files.select(
        F.explode(F.split(text, "\n")).alias("line") if whole else text.alias("line"),
        F.xxhash64(file).alias("file"), begin.alias("begin"), F.xxhash64(file, begin).alias("split"))


def split_starts(lines: DataFrame, delimiter: str) -> DataFrame:
    """``(split, inside, opened, unclosed)`` for each split with quotes in or before it.

    ``opened`` counts the records of several lines that began earlier in the
    file, and ``unclosed`` is the number of the one that never ends, if any.
    """
    opening = re.compile(f'(?:^|{re.escape(delimiter)})"')

    def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for split, piece in by_split(batches):
            ends = found.setdefault(split, [piece.column("file")[0].as_py(), piece.column("begin")[0].as_py(),
                                            False, 0, True, 0])
            for at in (2, 4):
                begins, last = follow(piece.column("line"), ends[at], opening)
                after = np.append(begins[1:], last)
                ends[at], ends[at + 1] = last, ends[at + 1] + int((after & ~begins).sum())
        rows = [[split, *ends] for split, ends in found.items()]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=OUTCOMES), preserve_index=False) if rows else \
            pa.RecordBatch.from_pylist([], pa.schema([(name, pa.int64()) for name in OUTCOMES]))

    def chained(splits: pd.DataFrame) -> pd.DataFrame:
        inside, opened, starts = False, 0, []
        for row in splits.sort_values("begin").itertuples():
            starts.append((row.split, inside, opened))
            inside, opened = (row.in_end, opened + row.in_opened) if inside else (row.out_end, opened + row.out_opened)
        frame = pd.DataFrame(starts, columns=["split", "inside", "opened"])
        return frame.assign(unclosed=opened if inside else -1)

    quoted = lines.where(F.contains("line", F.lit('"')))
    ends = quoted.mapInArrow(outcomes, "split long, file long, begin long, out_end boolean, out_opened long, "
                                       "in_end boolean, in_opened long")
    # Splits without quotes end as they begin.
    every = lines.select("split", "file", "begin").distinct().join(ends.drop("file", "begin"), "split", "left").fillna(
        {"out_end": False, "out_opened": 0, "in_end": True, "in_opened": 0})
    return every.groupBy("file").applyInPandas(chained, "split long, inside boolean, opened long, unclosed long")


OUTCOMES = ["split", "file", "begin", "out_end", "out_opened", "in_end", "in_opened"]


def csv_records(spark: SparkSession, path: str, charset: str = "UTF-8", delimiter: str = ",",
                header_row: int = 0) -> DataFrame:
    """``(record)``: the text of every record below the header row, without its line end."""
    lines = read_lines(spark, path, charset)
    opening = re.compile(f'(?:^|{re.escape(delimiter)})"')

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, inside, opened, place, records = None, False, 0, 0, 0
        for split, piece in by_split(batches):
            if split != at:
                at, inside, opened = split, piece.column("inside")[0].as_py(), piece.column("opened")[0].as_py()
                place = records = 0
            text = piece.column("line")
            begins, last = follow(text, inside, opening)
            opens = np.append(begins[1:], last) & ~begins
            number = opened + np.cumsum(opens)
            single = ~(begins | opens) | (number == piece.column("unclosed")[0].as_py())
            blank = pc.equal(pc.utf8_trim_whitespace(text), "").to_numpy(zero_copy_only=False)
            first = ~blank & ~(begins & ~single)
            nth = records + np.cumsum(first) - 1
            yield pa.RecordBatch.from_arrays(
                [text, piece.column("file"), piece.column("begin"), pa.array(place + np.arange(len(text))),
                 pa.array(number, mask=single), pa.array(nth)], ["line", "file", "begin", "place", "number", "nth"]
            ).filter(pa.array(~(blank & single)))
            inside, opened = last, int(number[-1])
            place, records = place + len(text), records + int(first.sum())

    # One row for each split of the input, so this table stays small.
    starts = F.broadcast(split_starts(lines, delimiter))
    placed = lines.join(starts, "split").mapInArrow(
        numbered, "line string, file long, begin long, place long, number long, nth long")
    below = placed.where((F.col("begin") > 0) | (F.col("nth") > header_row))
    parts = F.array_sort(F.collect_list(F.struct("begin", "place", "line")))
    joined = below.where("number is not null").groupBy("file", "number").agg(F.array_join(parts["line"], "\n").alias("line"))
    record = F.regexp_replace("line", "\r$", "").alias("record")
    return below.where("number is null").select(record).union(joined.select(record))
