"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over windows of ``WINDOW`` bytes; the
strongest response of each filter in a window feeds a softmax over the
languages.  A text's scores are the mean log-probabilities of all its windows,
so every byte counts.  The network is trained in numpy on windows of labelled
texts, a bounded number for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetcraft.llm.blocks import Block, text_blocks
from sheetcraft.llm.fitting import fit, learns_from
from sheetcraft.plans.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
MARGIN = max(WIDTHS) - 1
#: Texts to learn from for each language, and windows taken from each.
TEXTS_PER_LANGUAGE = 800
WINDOWS_PER_TEXT = 3
MAX_LANGUAGES = 200
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``filters[w]`` holds a weight for each place in a filter of that width, byte and filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Filter weights summed for each two neighbouring bytes, which halves the lookups."""
        tables = {}
        for width, weights in self.filters.items():
            pairs = [(weights[k][None, :, :] + weights[k + 1][:, None, :]).reshape(65536, -1)
                     for k in range(0, width - 1, 2)]
            tables[width] = pairs + ([weights[-1]] if width % 2 else [])
        return tables


def windows_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's texts in windows, zero-padded, and the number of windows of each text.

    A text is followed by at least ``MARGIN`` zeros, so no filter reads into the next text.
    """
    lengths = np.diff(block.offsets)
    count = np.maximum(1, -(-(lengths + MARGIN) // WINDOW))
    first = np.concatenate([[0], np.cumsum(count)[:-1]]) * WINDOW
    padded = np.zeros(int(count.sum()) * WINDOW + MARGIN, np.uint8)
    padded[np.arange(len(block.data)) + np.repeat(first - block.offsets[:-1], lengths)] = block.data
    return padded, count


def window_scores(model: ByteNetwork, tables: dict[int, list[np.ndarray]], padded: np.ndarray) -> np.ndarray:
    """Log-probability of each language for each window."""
    size = len(padded) - MARGIN
    pairs = padded[:-1].astype(np.int32) | (padded[1:].astype(np.int32) << 8)
    strongest = []
    for width, parts in tables.items():
        response = parts[0][pairs[:size]]
        for k, part in enumerate(parts[1:], 1):
            codes = pairs if len(part) == 65536 else padded
            response += part[codes[2 * k:2 * k + size]]
        response = response.reshape(-1, WINDOW, FILTERS)
        while response.shape[1] > 1:
            half = response.shape[1] // 2
            response = np.maximum(response[:, :half], response[:, half:])
        strongest.append(response[:, 0])
    hidden = np.maximum(np.concatenate(strongest, axis=1) + model.bias, 0)
    return log_softmax(hidden @ model.output + model.output_bias)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train_network(rows: pd.DataFrame, epochs: int = 8, batch: int = 64, rate: float = 0.01,
                  seed: int = 7) -> ByteNetwork:
    """Fit the network to ``(lang, window)`` rows by Adam steps on the cross-entropy."""
    rows = rows.sort_values(["lang", "window"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    random = np.random.default_rng(seed)
    hidden = FILTERS * len(WIDTHS)
    weights = {w: random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    rest = [np.zeros(hidden, np.float32), random.normal(0, 0.1, (hidden, max(len(languages), 1))).astype(np.float32),
            np.zeros(max(len(languages), 1), np.float32)]
    values = [*weights.values(), *rest]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    texts = (np.frombuffer(b"".join(rows["window"]), np.uint8).reshape(len(rows), WINDOW + MARGIN)
             if len(rows) else np.zeros((0, WINDOW + MARGIN), np.uint8))
    wanted = np.searchsorted(languages, rows["lang"]) if len(rows) else np.zeros(0, int)
    # Every language weighs the same however many windows it has.
    weight = (len(rows) / (len(languages) * np.bincount(wanted)))[wanted] if len(rows) else np.zeros(0)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for k in range(0, len(rows), batch):
            some = order[k:k + batch]
            x, n = texts[some], len(some)
            places, tops = [], []
            for w in WIDTHS:
                response = sum(weights[w][j][x[:, j:j + WINDOW]] for j in range(w))
                response = np.ascontiguousarray(response.transpose(0, 2, 1))
                places.append(response.argmax(axis=2))
                tops.append(response.max(axis=2))
            raw = np.concatenate(tops, axis=1) + rest[0]
            active = np.maximum(raw, 0)
            error = np.exp(log_softmax(active @ rest[1] + rest[2]))
            error[np.arange(n), wanted[some]] -= 1
            error *= weight[some, None] / n
            back = (error @ rest[1].T) * (raw > 0)
            slopes = []
            for i, w in enumerate(WIDTHS):
                slope = np.zeros_like(weights[w])
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for j in range(w):
                    byte = np.take_along_axis(x, places[i] + j, axis=1)
                    np.add.at(slope[j], (byte, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            step += 1
            for v, m, s, g in zip(values, first, second, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(languages, weights, *rest)


def labelled_windows(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``(lang, window)`` from about ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a hash of id and text."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    docs = docs.where("lang is not null and text is not null")
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    share = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = docs.join(F.broadcast(counts), "lang").where(share * F.col("count") < TEXTS_PER_LANGUAGE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = text.encode()
                starts = np.linspace(0, max(len(data) - WINDOW, 0), WINDOWS_PER_TEXT).astype(int)
                for start in np.unique(starts):
                    langs.append(lang)
                    found.append(data[start:start + WINDOW + MARGIN].ljust(WINDOW + MARGIN, b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())],
                                             ["lang", "window"])

    return chosen.select("lang", "text").mapInArrow(cut, "lang string, window binary")


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork:
    """A network that has learnt the languages of the labelled rows; rows without text or label teach nothing."""
    return fit(labelled_windows(docs, id_col, text_col, lang_col), train_network)


def _has_letter(block: Block) -> np.ndarray:
    plain = (block.data | 32) - 97 < 26
    found = np.concatenate([[0], np.cumsum(plain)])[block.offsets]
    has = np.diff(found) > 0
    for k in np.flatnonzero(~has):
        text = block.data[block.offsets[k]:block.offsets[k + 1]].tobytes().decode("utf-8", "replace")
        has[k] = any(map(str.isalpha, text))
    return has


def predict_column(model: ByteNetwork, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and probability of each text; ``und`` and 0 for a text without letters or a model without languages."""
    tables = model.pair_tables()
    names, scores = [np.zeros(0, object)], [np.zeros(0)]
    for block in text_blocks(texts):
        padded, count = windows_of(block)
        known = _has_letter(block) & (len(model.languages) > 0)
        each = window_scores(model, tables, padded)
        mean = np.add.reduceat(each, np.concatenate([[0], np.cumsum(count)[:-1]]), axis=0) / count[:, None]
        best = mean.argmax(axis=1)
        chance = np.exp(log_softmax(mean)[np.arange(len(best)), best])
        names.append(np.where(known, np.array([*model.languages, UNKNOWN], object)[best], UNKNOWN))
        scores.append(np.where(known, np.minimum(chance, 1), 0))
    return np.concatenate(names), np.concatenate(scores).astype(float)


def predict(docs: DataFrame, model: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict_column(model, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: ByteNetwork, text_col: str = "text",
                         least_score: float = 0.4) -> DataFrame:
    """The rows whose text is in a known language; null texts, texts without letters and doubtful ones go."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict_column(model, batch.column(place))
            yield batch.filter(pa.array((names != UNKNOWN) & (scores >= least_score)))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    learn = learns_from("doc_id", 3, 1)
    found = predict(docs, train(docs.where(learn)))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", (~learn).alias("held_out"), "lang_pred", "score")
