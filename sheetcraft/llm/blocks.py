"""Whole texts as numpy arrays: blocks of UTF-8 bytes, word spans and hashes.

Tasks receive Arrow batches.  The bytes of a string column already lie one
after another in memory, so a block of rows is a view of that buffer with the
offsets of its texts; words are found and hashed for all texts of a block at
once, without a Python object per word.  A block holds about ``BLOCK_BYTES``
of text, or one text if that is longer, so memory does not grow with a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
U64 = np.uint64

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Lower-cases A-Z and turns every white-space byte into a space.
PLAIN = np.where(SPACES, np.uint8(32), LOWER).astype(np.uint8)


@dataclass
class Block:
    """Rows ``start`` to ``stop`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.stop - self.start


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in blocks; a null text counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    _, ends, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(ends, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield Block(start, stop, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
        start = stop


def plain_block(block: Block) -> Block:
    """The block with A-Z lower-cased and every run of white space as one space."""
    data = PLAIN[block.data]
    space = data == 32
    double = np.zeros(len(data), bool)
    double[1:] = space[1:] & space[:-1]
    inner = block.offsets[(block.offsets < len(data))]
    double[inner] = False
    if not double.any():
        return Block(block.start, block.stop, data, block.offsets)
    kept = np.concatenate([[0], np.cumsum(~double)])
    return Block(block.start, block.stop, data[~double], kept[block.offsets])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run ends where its text ends."""
    if len(inside) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    before[offsets[offsets < len(inside)]] = False
    after[offsets[offsets > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without white space), and each word's text in the block."""
    starts, ends = runs(~SPACES[block.data], block.offsets)
    return starts, ends, text_of(starts, block.offsets)


def text_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def counts_by_text(owner: np.ndarray, texts: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(owner, weights, minlength=texts)


MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    """Powers 0 to length - 1 of an odd base, modulo 2^64; kept up to the usual block length."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        steps = np.full(max(length, BLOCK_BYTES + 1), base, U64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if length <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` hashes any span of the bytes."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * _power(MULTIPLIER, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, equal for equal bytes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _power(INVERSE, len(sums))[starts])


def doc_schema(docs, names: list[str]) -> list:
    """The fields of the named columns, for the schema of a task's output."""
    return [docs.schema[name] for name in names]
