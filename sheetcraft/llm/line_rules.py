"""Keep or drop texts by the share of their lines that are content.

A linear-chain conditional random field labels every line as content or
boilerplate.  Each line is described by a few shares and flags (symbols,
capitals, digits, words without a letter, stuttering, repeats of earlier lines); neighbouring lines
pull each other through the transition weights, and Viterbi decoding finds the
best labels for the whole text.  The field learns from texts marked good or
poor: the lines of a good text count as content, those of a poor one as
boilerplate.

Plain counting rules come first: very short and very repetitive texts fail
whatever their lines look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetcraft.llm.blocks import (SPACES, Block, mixed, prefix_sums, runs, span_hashes, text_blocks, text_of,
                                   words)
from sheetcraft.llm.fitting import fit
from sheetcraft.plans.tables import read_table

MIN_WORDS = 50
#: Per cent of words in repeated three-word windows that a text may have.
MAX_REPEATED = 50
LEAST_CONTENT = 0.5
MAX_LABELLED = 4_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bytes_of(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


SYMBOLS = _bytes_of(b"#*$%&|<>")
CAPITALS = _bytes_of(bytes(range(65, 91)))
DIGITS = _bytes_of(b"0123456789")
ALPHANUMERIC = _bytes_of(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
MARKS = _bytes_of(b"!?;:=/\\_~^{}[]()\"'")
FEATURES = ("bias", "symbols", "capitals", "digits", "marks", "stutter", "repeat", "short", "bare")


@dataclass
class LineField:
    """Weights for content against boilerplate, and ``moves[from, to]`` with 1 for content."""

    weights: np.ndarray
    moves: np.ndarray


@dataclass
class Lines:
    owner: np.ndarray
    length: np.ndarray
    features: np.ndarray


def describe(block: Block) -> tuple[dict[str, np.ndarray], Lines]:
    """The counts of each text, and its lines that have a word."""
    texts = len(block)
    starts, ends, owner = words(block)
    sums = prefix_sums(block.data)
    word = span_hashes(sums, starts, ends)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags)])

    inside = total(~SPACES[block.data] & ((block.data & 0xC0) != 0x80))
    symbols = total(SYMBOLS[block.data])

    line_start, line_end = runs(block.data != 10, block.offsets)
    size = inside[line_end] - inside[line_start]
    line_start, line_end, size = line_start[size > 0], line_end[size > 0], size[size > 0]
    line_owner = text_of(line_start, block.offsets)
    key = mixed(span_hashes(sums, line_start, line_end) + line_owner.astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    repeat = np.ones(len(key), bool)
    repeat[first] = False

    repeated = np.zeros(len(word) + 2, bool)
    if len(word) >= 3:
        whole = np.flatnonzero(owner[2:] == owner[:-2])
        window = mixed(mixed(mixed(word[whole] + owner[whole].astype(np.uint64)) + word[whole + 1]) + word[whole + 2])
        _, group, count = np.unique(window, return_inverse=True, return_counts=True)
        found = whole[count[group] > 1]
        for k in range(3):
            repeated[found + k] = True
    counts = {
        "n_words": np.bincount(owner, minlength=texts), "word_chars": np.diff(inside[block.offsets]),
        "n_symbols": np.diff(symbols[block.offsets]), "n_dup_lines": np.bincount(line_owner[repeat], minlength=texts),
        "n_repeat_words": np.bincount(owner[repeated[:len(owner)]], minlength=texts)}

    stutter = np.zeros(len(word), bool)
    stutter[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    stutters = total(stutter)
    letters = total(ALPHANUMERIC[block.data])
    bare = total(letters[ends] == letters[starts])
    first_word, last_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    in_line = last_word - first_word

    def share(flags: np.ndarray) -> np.ndarray:
        summed = total(flags[block.data])
        return (summed[line_end] - summed[line_start]) / size

    features = np.stack([np.ones(len(size)), (symbols[line_end] - symbols[line_start]) / size, share(CAPITALS),
                         share(DIGITS), share(MARKS), (stutters[last_word] - stutters[first_word]) / in_line,
                         repeat.astype(float), (in_line < 4).astype(float),
                         (bare[last_word] - bare[first_word]) / in_line], axis=1)
    return counts, Lines(line_owner, size, features)


def decode(scores: list[float], moves: np.ndarray) -> list[bool]:
    """Viterbi: the best labels of a line sequence; ``scores`` favour content where positive."""
    (stay_poor, to_content), (to_poor, stay_content) = moves.tolist()
    poor = content = 0.0
    back = []
    for k, score in enumerate(scores):
        if k:
            from_content = (content + to_poor > poor + stay_poor, content + stay_content >= poor + to_content)
            poor, content = (max(content + to_poor, poor + stay_poor), max(content + stay_content, poor + to_content))
            back.append(from_content)
        content += score
    label = content >= poor
    labels = [label]
    for step in reversed(back):
        label = step[label]
        labels.append(label)
    return labels[::-1]


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of content for each line, and expected number of moves of each kind, by forward and backward sums."""
    emit = np.stack([np.zeros(len(scores)), scores], axis=1)
    ahead, behind = emit.copy(), np.zeros_like(emit)
    for k in range(1, len(scores)):
        ahead[k] += np.logaddexp(*(ahead[k - 1][:, None] + moves))
    for k in range(len(scores) - 2, -1, -1):
        behind[k] = np.logaddexp(*(moves + emit[k + 1] + behind[k + 1]).T)
    norm = np.logaddexp(*ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + moves + (emit + behind)[1:, None, :] - norm).sum(axis=0)
    return np.exp(ahead[:, 1] + behind[:, 1] - norm), pairs


def train_field(rows: pd.DataFrame, epochs: int = 4, rate: float = 0.5, seed: int = 5) -> LineField:
    """Climb the likelihood of ``(label, features)`` rows one text at a time, with steps that shrink by weight."""
    rows = rows.sort_values(["label", "features"], ignore_index=True)
    values = np.zeros(len(FEATURES) + 4)
    squares = np.full(len(values), 1e-6)
    texts = [np.frombuffer(f, np.float32).reshape(-1, len(FEATURES)) for f in rows["features"]]
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in random.permutation(len(texts)):
            label, lines = int(rows["label"][k]), texts[k]
            if not len(lines):
                continue
            chance, pairs = _marginals(lines @ values[:-4], values[-4:].reshape(2, 2))
            seen = np.zeros((2, 2))
            seen[label, label] = len(lines) - 1
            slope = np.append((label - chance) @ lines, (seen - pairs).reshape(-1)) / len(lines) - 1e-4 * values
            squares += slope * slope
            values += rate * slope / np.sqrt(squares)
    return LineField(values[:-4], values[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> LineField:
    """A field learnt from at most ``MAX_LABELLED`` texts labelled 1 (good) or 0, chosen by a hash of the id."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    labels = labels.where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                _, lines = describe(block)
                cuts = np.searchsorted(lines.owner, np.arange(1, len(block)))
                parts = [part.astype(np.float32).tobytes() for part in np.split(lines.features, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.start:block.stop], pa.array(parts, pa.binary())], ["label", "features"])

    chosen = texts.join(F.broadcast(labels.dropDuplicates(["id"])), "id").select("label", "text")
    return fit(chosen.mapInArrow(run, "label int, features binary"), train_field)


def content_share(lines: Lines, field: LineField, texts: int) -> np.ndarray:
    """Share of each text's word characters in lines decoded as content; 0 for a text without words."""
    scores = (lines.features @ field.weights).tolist()
    cuts = np.searchsorted(lines.owner, np.arange(texts + 1))
    content = np.zeros(len(scores), bool)
    for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if stop > start:
            content[start:stop] = decode(scores[start:stop], field.moves)
    size = np.bincount(lines.owner, lines.length, minlength=texts)
    return np.bincount(lines.owner, lines.length * content, minlength=texts) / np.maximum(size, 1)


def judge(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, <counts>, base_failed, kept, content_share)`` of every row; a null text has no words and fails."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                counts, lines = describe(block)
                share = content_share(lines, field, len(block))
                failed = ((counts["n_words"] < MIN_WORDS)
                          | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.start:block.stop], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS),
                     pa.array(failed), pa.array(~failed & (share >= LEAST_CONTENT)), pa.array(share)],
                    ["id", *COUNTS, "base_failed", "kept", "content_share"])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, {counts}, base_failed boolean, kept boolean, content_share double")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, train(docs, read_table(spark, data_dir, "labels"))).withColumnRenamed("id", "doc_id")
