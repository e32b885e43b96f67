"""Find passages of a benchmark inside training texts, verbatim or slightly changed.

The q-gram lemma drives the search.  Benchmark items are cut into overlapping
segments.  If a text holds a segment of ``m`` characters with at most ``k``
edits, the two share at least ``m + 1 - q * (k + 1)`` character q-grams, and
the distance between a shared q-gram's places in text and segment (its
diagonal) varies by at most ``k``.  Shared q-grams are therefore counted in
overlapping bands of diagonals; only bands that reach the bound go on to a
banded alignment, which decides.

Case and runs of white space do not matter.  The benchmark is searched in
blocks of ``BLOCK_CHARS``, each against all texts, so its size is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetcraft.llm.blocks import Block, mixed, plain_block, prefix_sums, span_hashes, text_blocks, text_of
from sheetcraft.plans.tables import read_table

Q = 12
#: Length of a segment and its edit budget; shorter segments get a budget in proportion.
SEGMENT = 80
MAX_EDITS = 5
#: Items without a single q-gram are too common to show a leak and are not searched.
MIN_ITEM = Q
BLOCK_CHARS = 4_000_000
BAND = MAX_EDITS + 1


@dataclass
class SegmentIndex:
    """Segments of benchmark items and their q-grams, sorted by hash."""

    items: list
    item: np.ndarray
    texts: list[np.ndarray]
    grams: np.ndarray
    segment: np.ndarray
    place: np.ndarray
    present: np.ndarray

    @property
    def needed(self) -> np.ndarray:
        lengths = np.array([len(text) for text in self.texts])
        return lengths + 1 - Q * (edit_budget(lengths) + 1)


def edit_budget(length: np.ndarray) -> np.ndarray:
    """Edits allowed for a segment, low enough for the lemma to ask for a shared q-gram."""
    return np.minimum(length * MAX_EDITS // SEGMENT, length // Q - 1)


def q_grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes that start at each place."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eight = data.astype(np.uint64)
    for width in (1, 2, 4):
        eight = eight[:-width] | (eight[width:] << np.uint64(8 * width))
    return mixed(mixed(eight[:len(data) - Q + 1]) + eight[Q - 8:])


PRESENT_BITS = 22
#: Longest part of a text that a segment can match.
REACH = SEGMENT + MAX_EDITS


def plain_item(text: str | None) -> np.ndarray:
    """The item's bytes in the form in which texts are searched, without spaces around it."""
    plain = [plain_block(block).data for block in text_blocks(pc.utf8_lower(pa.array([text], pa.string())))]
    return np.frombuffer(plain[0].tobytes().strip(b" "), np.uint8)


def in_new_passages(block: Block) -> np.ndarray:
    """False for bytes whose every surrounding passage of ``REACH`` bytes stood in the text before.

    What a repeated passage holds was found at its first place.
    """
    starts = np.arange(len(block.data))
    owner = text_of(starts, block.offsets)
    ends = np.minimum(starts + REACH, block.offsets[owner + 1])
    passages = mixed(span_hashes(prefix_sums(block.data), starts, ends) + owner.astype(np.uint64))
    new = np.zeros(len(starts) + REACH, np.int64)
    new[REACH + np.unique(passages, return_index=True)[1]] = 1
    upto = np.cumsum(new)
    return upto[REACH:] > upto[:-REACH]


def index_segments(items: list[tuple[object, str]]) -> SegmentIndex:
    names, owner, texts = [], [], []
    for name, text in items:
        plain = plain_item(text)
        if len(plain) < MIN_ITEM:
            continue
        for start in sorted({*range(0, len(plain) - SEGMENT, SEGMENT // 2), max(len(plain) - SEGMENT, 0)}):
            texts.append(plain[start:start + SEGMENT])
            owner.append(len(names))
        names.append(name)
    grams = [q_grams(text) for text in texts]
    segment = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])
    grams = np.concatenate(grams or [np.zeros(0, np.uint64)])
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << PRESENT_BITS, bool)
    present[(grams >> np.uint64(64 - PRESENT_BITS)).astype(np.int64)] = True
    return SegmentIndex(names, np.array(owner, int), texts, grams[order], segment[order], place[order], present)


def shared_bands(block: Block, index: SegmentIndex) -> np.ndarray:
    """``(text, segment, band)`` rows that share enough q-grams; ``block`` is plain."""
    grams = q_grams(block.data)
    at = np.flatnonzero(index.present[(grams >> np.uint64(64 - PRESENT_BITS)).astype(np.int64)])
    owner = text_of(at, block.offsets)
    at = at[at + Q <= block.offsets[owner + 1]]
    low, high = (np.searchsorted(index.grams, grams[at], side) for side in ("left", "right"))
    if (high - low).sum() > len(block.data):
        new = in_new_passages(block)[at]
        at, low, high = at[new], low[new], high[new]
    count = high - low
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    at = np.repeat(at, count)
    bands = len(block.data) // BAND + SEGMENT
    band = (at - index.place[entry]) // BAND + SEGMENT  # a segment may begin before its text
    keys = (text_of(at, block.offsets) * len(index.texts) + index.segment[entry]) * (bands + 1) + band
    keys, shared = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
    owner, band = np.divmod(keys, bands + 1)
    rows = np.stack([*np.divmod(owner, max(len(index.texts), 1)), band - SEGMENT], axis=1)
    return rows[shared >= index.needed[rows[:, 1]]] if len(rows) else rows


def least_edits(block: Block, texts: np.ndarray, first: np.ndarray, segments: list[np.ndarray]) -> np.ndarray:
    """Fewest edits that turn each segment, all of one length, into a part of its text within its band.

    ``first`` is the band's lowest diagonal; the band spans twice ``BAND``.
    """
    width = 2 * BAND
    length = len(segments[0])
    wanted = np.stack(segments)
    places = first[:, None] + np.arange(length + width)
    inside = (places >= block.offsets[texts][:, None]) & (places < block.offsets[texts + 1][:, None])
    text = np.where(inside, block.data[np.clip(places, 0, len(block.data) - 1)], 0)
    steps = np.arange(width)
    cost = np.zeros((len(texts), width), np.int64)
    for k in range(length):
        moved = cost + (text[:, k:k + width] != wanted[:, k:k + 1])
        moved[:, :-1] = np.minimum(moved[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(moved - steps, axis=1) + steps
    return cost.min(axis=1)


def leaks(column: pa.Array, index: SegmentIndex) -> np.ndarray:
    """``(row, item, edits)`` for every item with a segment in the row's text; edits of its closest segment."""
    found = [np.zeros((0, 3), int)]
    if not len(index.grams):
        return found[0]
    lengths = np.array([len(text) for text in index.texts])
    for block in text_blocks(pc.utf8_lower(column)):
        plain = plain_block(block)
        rows = shared_bands(plain, index)
        for length in np.unique(lengths[rows[:, 1]]):
            some = rows[lengths[rows[:, 1]] == length]
            edits = least_edits(plain, some[:, 0], some[:, 2] * BAND, [index.texts[s] for s in some[:, 1]])
            good = edits <= edit_budget(length)
            found.append(np.stack([some[good, 0] + block.start, index.item[some[good, 1]], edits[good]], axis=1))
    found = np.concatenate(found)
    found = found[np.lexsort(found.T[::-1])]
    return found[np.any(np.diff(found[:, :2], axis=0, prepend=-1), axis=1)]


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[SegmentIndex]:
    """Indexes of the benchmark, block by block; only one block is held at a time."""
    items, size = [], 0
    for name, text in benchmark.select(item_col, text_col).toLocalIterator():
        items.append((name, text))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield index_segments(items)
            items, size = [], 0
    yield index_segments(items)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, item, edits)``: the benchmark items found in each text.

    Texts without a leak have no row, null texts and null items none either; a
    repeated row is reported each time.
    """
    kinds = [docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]

    def search(index: SegmentIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = pa.array(shared.value.items)
            for batch in batches:
                rows = leaks(batch.column(1), shared.value)
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows[:, 0])), names.take(pa.array(rows[:, 1])),
                         pa.array(rows[:, 2].astype(np.int32))], ["id", "item", "edits"])

        return docs.select(id_col, text_col).mapInArrow(run, f"id {kinds[0]}, item {kinds[1]}, edits int")

    return reduce(DataFrame.unionAll, map(search, benchmark_blocks(benchmark, item_col, item_text_col)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """The rows whose text holds no benchmark passage, with all their columns."""
    place = docs.columns.index(text_col)
    for index in benchmark_blocks(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[leaks(batch.column(place), shared.value)[:, 0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the edits between them."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "edits")
