"""Pack tokenised texts into as few sequences of a fixed length as possible.

Texts are tokenised once; each becomes one piece, or several of the full
length if it is longer than a sequence.  Pieces are dealt into groups, and
each group is packed by best-fit decreasing.  Dual feasible functions give a
lower bound on the sequences any packing of the group needs: a group that
meets its bound is proven optimal and settled.  Groups with a gap settle their
full sequences and hand the pieces of the others on; those pieces are dealt
anew and packed again, until few enough remain for one last group or another
exchange would hardly settle any.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetcraft.llm.scratch import Scratch
from sheetcraft.plans.tables import read_table

CAPACITY = 1024
END_TOKEN = 2
VOCABULARY = "byte_bpe_50k"
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Word forms that a worker remembers, and pieces that one task packs.
REMEMBERED = 400_000
GROUP_PIECES = 50_000
#: Packing ends when a turn leaves more than this share of its pieces unsettled.
STALLED = 0.9


class TextEncoder(dict):
    """Token ids of texts, as little-endian 32-bit numbers.

    Tokens never reach across a single space or line break, so the ids of a
    word with the space before it are looked up and joined.  Texts with other
    white space are encoded whole; texts that spell out the special token go
    to the full tokenizer.
    """

    def __init__(self, folder: str, vocabulary: str = VOCABULARY):
        super().__init__()
        self.full = tokenizers.Tokenizer.from_file(os.path.join(folder, f"{vocabulary}.json"))
        with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding(vocabulary, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> bytes:
        return np.array(self.plain.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self.ids(word if word[0] == "\n" else " " + word)
        return found

    def encode(self, text: str) -> bytes:
        if SPECIAL in text:
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if text.split() != text.replace("\n", " ").split(" "):
            return self.ids(text)
        if len(self) > REMEMBERED:
            self.clear()
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(folder: str) -> TextEncoder:
    return TextEncoder(folder)


def cut(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a text's pieces: one if it fits, else full ones after a first, shorter one."""
    first = tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, tokens, capacity))]


def pieces(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
           capacity: int = CAPACITY) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, ids)`` of all texts; a null or empty text is its end token alone."""
    end = np.array([END_TOKEN], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder).encode
        for batch in batches:
            row, piece, starts, lengths, sums, tokens = [], [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                tokens.append(ids)
                for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    row.append(k)
                    piece.append(number)
                    starts.append(start)
                    lengths.append(length)
                    sums.append(zlib.crc32(ids[4 * start:4 * (start + length)]))
            # The pieces of a text follow each other and leave nothing out, so their ids lie end to end.
            bounds = pa.array(np.cumsum([0, *lengths]), pa.int32())
            ids = pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(tokens), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums)), ids],
                ["id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>")


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and place in it of each piece: longest first, each where it leaves the least room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some sequence has room r
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        sequence[k], offset[k] = chosen, capacity - room
        if room > length:
            open_by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset


def least_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A proven lower bound: the best of two families of dual feasible functions.

    Such a function maps lengths so that what fits a sequence still fits; the
    mapped total, rounded up, bounds every packing.
    """
    number = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = 0
    for k in range(capacity // 2 + 1):
        # Long pieces fill a sequence, pieces under k count as nothing.
        best = max(best, number[capacity - k + 1:].sum() - -(number[k:capacity - k + 1] @ size[k:capacity - k + 1])
                   // capacity)
    for k in range(1, 33):
        # Lengths rounded down to multiples of 1 / (k + 1), then scaled to multiples of 1 / k.
        exact = (k + 1) * size % capacity == 0
        scaled = np.where(exact, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-(number @ scaled) // (k * capacity)))
    return int(best)


def pack_group(rows: pd.DataFrame, turn: int, last: bool, capacity: int) -> pd.DataFrame:
    """Pack one group; its pieces are settled if it is proven optimal, if this turn is the last, or in a full sequence."""
    rows = rows.sort_values(["length", "ids_crc32", "id", "piece"], ignore_index=True)
    lengths = rows["length"].to_numpy()
    sequence, offset = best_fit(lengths, capacity)
    proven = last or sequence.max() + 1 == least_sequences(lengths, capacity)
    filled = np.bincount(sequence, lengths) == capacity
    number = (turn << 56) + (int(rows["group"][0]) << 20) + sequence
    return rows.drop(columns="group").assign(sequence_id=number, offset=offset, settled=proven | filled[sequence])


def pack(pieces: DataFrame, scratch: Scratch, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``; every piece has its place, without gaps.

    Groups are dealt by row number, whatever the ids, so repeated rows and
    hot ids do not gather.
    """
    rest, done, before = scratch.keep(pieces, "pieces"), [], float("inf")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema += ", sequence_id long, offset long, settled boolean"
    while True:
        total = rest.count()
        groups = max(1, -(-total // group_pieces))
        last = groups == 1 or total > STALLED * before
        packer = partial(pack_group, turn=len(done), last=last, capacity=capacity)
        dealt = rest.withColumn("group", F.monotonically_increasing_id() % groups)
        packed = scratch.keep(dealt.groupBy("group").applyInPandas(lambda rows: packer(rows), schema), "packed")
        done.append(packed.where("settled").drop("settled"))
        if last:
            return reduce(DataFrame.unionAll, done)
        before = total
        rest = packed.where("not settled").select(pieces.columns)


def packed_texts(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every piece of each text with its token ids, its sequence and its place there.

    A sequence is the ``ids`` of its pieces in order of ``offset``.  ``folder``
    holds the vocabulary, by default ``$TOKENIZER_DIR``.  Packing needs only the
    lengths; the ids are stored beside them and joined to the places found.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    found = pieces(docs, folder or os.environ["TOKENIZER_DIR"], id_col, text_col)
    found = scratch.keep(found.withColumn("number", F.monotonically_increasing_id()), "tokens")
    placed = pack(found.drop("ids"), scratch)
    return placed.join(found.select("number", "ids"), "number").drop("number").withColumnRenamed("id", id_col)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_texts(read_table(spark, data_dir, "documents")).drop("ids")
