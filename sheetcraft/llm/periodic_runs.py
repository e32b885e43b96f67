"""Find stretches of text that repeat themselves, and drop the repetitions.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
identical) that is at least ``3 q`` and ``MIN_LENGTH`` words long and that no
neighbouring word extends.  Periods may be of any length, from one word
repeated over and over to pages.

The words are compressed into a grammar by Re-Pair: the commonest pairs of
neighbouring symbols become new symbols, again and again, until one symbol
stands for everything.  Every run lies across the boundary between the two
halves of some symbol.  A symbol is searched for such runs only once, where it
first occurs; what is found there holds for each of its places, and the longest
stretches of each period remain.

Words outside any repetition are taken out first: if no eight words in a row
return, no run can hold them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sheetcraft.llm.blocks import mixed, prefix_sums, span_hashes, text_blocks, words

MIN_LENGTH = 24
#: A run of ``MIN_LENGTH`` holds this many words that return one period later.
RETURNING = 8
#: On one side of the boundary, a run repeats at least this many words.
ANCHOR = 4


class Symbols(NamedTuple):
    """Places of the grammar's symbols: number, start, boundary between the halves, and end."""

    number: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def returning_words(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True for words in a window of ``RETURNING`` words that occurs more than once in its text."""
    starts = np.flatnonzero(owner[RETURNING - 1:] == owner[:max(len(owner) - RETURNING + 1, 0)])
    again = np.zeros(len(words) + RETURNING, np.int64)
    hashes = mixed(span_hashes(prefix_sums(words), starts, starts + RETURNING) + owner[starts].astype(np.uint64))
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again[starts[order[1:][same]] + RETURNING] = again[starts[order[:-1][same]] + RETURNING] = 1
    upto = np.cumsum(again)
    return upto[RETURNING:] > upto[:-RETURNING]


def compress(words: np.ndarray) -> Symbols:
    """All symbols of a Re-Pair grammar for the words.

    In each pass the pairs that are commoner than both neighbouring pairs are
    replaced (by powers of two, then in a mixed order, which keeps the halves
    of a symbol of similar size); of overlapping equal pairs every second one.
    Once no pair repeats, neighbours are joined two by two.
    """
    start, end = np.arange(len(words)), np.arange(1, len(words) + 1)
    found, symbols, size = [], words, int(words.max(initial=0)) + 1
    while len(symbols) > 1:
        pairs, which, counts = np.unique(symbols[:-1] * size + symbols[1:], return_inverse=True, return_counts=True)
        if counts.max() > 1:
            common = np.frexp(counts.astype(float))[1].astype(np.uint64)
            weight = common << np.uint64(56) | mixed(pairs.astype(np.uint64)) >> np.uint64(8)
            weight = np.where(counts > 1, weight, 0)[which]
            changes = np.concatenate([[True], weight[1:] != weight[:-1]])
            first, block = np.flatnonzero(changes), np.cumsum(changes) - 1
            level = np.concatenate([[0], weight[first], [0]]).astype(np.uint64)
            top = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
            chosen = np.flatnonzero(top[block] & ((np.arange(len(weight)) - first[block]) % 2 == 0))
        else:
            chosen = np.arange(0, len(which), 2)
        found.append((size + which[chosen], start[chosen], start[chosen + 1], end[chosen + 1]))
        symbols = symbols.copy()
        symbols[chosen] = size + which[chosen]
        end[chosen] = end[chosen + 1]
        size += len(pairs)
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, start, end = symbols[left], start[left], end[left]
    return Symbols(*map(np.concatenate, zip(*found))) if found else Symbols(*[np.zeros(0, np.int64)] * 4)


def common_length(sums: np.ndarray, first: np.ndarray, second: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from each pair of places on, forwards (``step`` 1) or backwards (-1)."""
    low, high = np.zeros(len(most), np.int64), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        spans = [(np.minimum(at, at + step * half), np.maximum(at, at + step * half)) for at in (first, second)]
        same = span_hashes(sums, *spans[0]) == span_hashes(sums, *spans[1])
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def runs_across(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``(symbol, start, end, period)`` of the runs at the middle of each symbol, as far as they lie inside it.

    A run reaches at least one and a half periods to one side, so the
    ``ANCHOR`` words beside the middle return there one period away.
    """
    sums = prefix_sums(words)
    places = np.arange(len(words) - ANCHOR + 1)
    _, gram = np.unique(span_hashes(sums, places, places + ANCHOR), return_inverse=True)
    keys = gram * (len(words) + 1) + places
    order = np.argsort(keys)
    keys = keys[order]

    def returns(anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each symbol with each place from ``low`` to before ``high`` where the anchor's words stand."""
        usable = np.flatnonzero((anchor >= start) & (anchor + ANCHOR <= end))
        base = gram[anchor[usable]] * (len(words) + 1)
        first = np.searchsorted(keys, base + low[usable])
        count = np.maximum(np.searchsorted(keys, base + high[usable]) - first, 0)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(usable, count), order[np.repeat(first, count) + offset]

    after, there = returns(middle, middle + 1, end - ANCHOR + 1)
    before, here = returns(middle - ANCHOR, start, middle - ANCHOR)
    symbol = np.concatenate([after, before])
    left = np.concatenate([middle[after], here + ANCHOR])
    right = np.concatenate([there, middle[before]])
    period = right - left
    stop = right + common_length(sums, left, right, end[symbol] - right, 1)
    begin = left - common_length(sums, left, right, left - start[symbol], -1)
    long = stop - begin >= np.maximum(MIN_LENGTH, 3 * period)
    return np.stack([symbol, begin, stop, period], axis=1)[long]


def longest(runs: np.ndarray) -> np.ndarray:
    """Of ``(start, end, period)`` rows, each stretch with its smallest period, without parts of longer stretches."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)]
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Lay the periods out one after another, so that one running maximum serves them all.
    reach = runs[:, 1] + runs[:, 2] * (runs[:, 1].max(initial=0) + 1)
    before = np.maximum.accumulate(np.concatenate([[-1], reach]))[:-1]
    return runs[reach > before]


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of all runs, by start and period.

    ``words`` are numbers that are equal for equal words, and ``owner`` tells
    which text each belongs to; no run goes from one text into the next.
    """
    held = returning_words(words, owner)
    # One more word stays behind each stretch, under a number of its own, so that nothing runs across.
    inner = held[1:] & held[:-1] & (owner[1:] == owner[:-1])
    begins = np.flatnonzero(held & ~np.concatenate([[False], inner]))
    ends = np.flatnonzero(held & ~np.concatenate([inner, [False]])) + 1
    stretch = np.repeat(np.arange(len(begins)), ends - begins)
    if not len(begins):
        return np.zeros((0, 3), np.int64)
    _, known = np.unique(words[held], return_inverse=True)
    place = np.flatnonzero(held)
    shifted = np.arange(len(place)) + stretch
    coded = len(place) + np.arange(len(place) + len(begins))
    coded[shifted] = known
    floor = np.searchsorted(stretch, np.arange(len(begins))) + np.arange(len(begins))
    home = np.zeros(len(coded), np.int64)
    home[shifted] = stretch
    back = np.zeros(len(coded), np.int64)
    back[shifted] = place

    symbols = compress(coded)
    _, first, which = np.unique(symbols.number, return_index=True, return_inverse=True)
    # Symbols made last may hold several stretches; only the one around the middle matters.
    middle = symbols.middle[first]
    start = np.maximum(symbols.start[first], floor[home[middle]])
    end = np.minimum(symbols.end[first], (floor + ends - begins)[home[middle]])
    wide = np.flatnonzero(end - start >= MIN_LENGTH)
    once = runs_across(coded, start[wide], middle[wide], end[wide])
    once = once[np.lexsort((once[:, 3], once[:, 2], once[:, 1], once[:, 0]))]
    once = once[np.any(np.diff(once[:, :3], axis=0, prepend=-1), axis=1)]

    # Every place of a symbol has the runs found at its first one.
    count = np.bincount(wide[once[:, 0]], minlength=len(first))
    times = count[which]
    entry = np.arange(times.sum()) + np.repeat((np.cumsum(count) - count)[which] - np.cumsum(times) + times, times)
    shift = np.repeat(symbols.start - symbols.start[first[which]], times)
    runs = longest(np.stack([once[entry, 1] + shift, once[entry, 2] + shift, once[entry, 3]], axis=1))
    runs = np.stack([back[runs[:, 0]], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(size: int, runs: np.ndarray) -> np.ndarray:
    """True for the words that only repeat the first period of a run."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, text)`` of every row: its runs, and its words, joined by single spaces, without repetitions.

    ``runs`` holds ``(start, length, period)`` in words numbered from 0.
    Words are what white space separates.  A null text has no words; repeated
    rows are taken each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept = [], []
            for block in text_blocks(batch.column(1)):
                starts, ends, owner = words(block)
                runs = find_runs(span_hashes(prefix_sums(block.data), starts, ends), owner)
                repeated = repeated_words(len(starts), runs)
                first = np.searchsorted(owner, np.arange(len(block) + 1))
                cut = np.searchsorted(runs[:, 0], first)
                runs[:, 0] -= first[owner[runs[:, 0]]]
                text = block.data.tobytes()
                for k in range(len(block)):
                    held = text[block.offsets[k]:block.offsets[k + 1]].split()
                    if cut[k] < cut[k + 1]:
                        held = [held[i] for i in np.flatnonzero(~repeated[first[k]:first[k + 1]])]
                    found.append(list(map(tuple, runs[cut[k]:cut[k + 1]].tolist())))
                    kept.append(b" ".join(held))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, RUNS), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "runs", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One short row for each row of :func:`collapse_runs`.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a
    repetition) tell the run with the most repetitions, of several the first,
    then the one with the shortest period; null without a run.
    ``runs_sha256`` covers one line ``start,length,period`` for each run.
    """
    def order(a, b):
        gain = a["length"] * b["period"] - b["length"] * a["period"]
        later = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.when(gain != 0, -F.signum(gain)).otherwise(F.signum(later)).cast("int")

    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                     F.lit("\n")))
    top = F.get(F.array_sort("runs", order), F.lit(0))
    return collapsed.withColumn("top", top).select(
        "id", F.size("runs").cast("long").alias("n_runs"), "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
