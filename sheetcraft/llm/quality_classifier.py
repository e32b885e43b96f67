"""Text quality by logistic regression on hashed word n-grams.

Words and runs of punctuation are the tokens; each token and each two
neighbouring tokens are hashed to one of ``BUCKETS`` weights.  A token that
repeats one of the two before it has one more n-gram, the same for all words,
since stuttering marks poor text whatever the word.  A text's score
is the logistic function of its mean weight, a sparse dot product, so the
length of a text alone does not decide.  The weights are learnt one text at a
time with follow-the-regularised-leader updates, which keep most of them at
exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetcraft.llm.blocks import SPACES, Block, mixed, prefix_sums, runs, span_hashes, text_blocks, text_of
from sheetcraft.llm.fitting import fit, learns_from
from sheetcraft.plans.tables import read_table

BUCKETS = 1 << 18
#: Mean weights are small numbers; this factor brings them to the scale of the logistic function.
SCALE = 16.0
#: Labelled texts to learn from at most, chosen by a hash of the id.
MAX_LABELLED = 12_000
GOOD_SCORE = 0.7
#: Hashes of the n-gram "as the token before" and "as the one before that".
STUTTER = dict(enumerate(mixed(np.arange(1, 4, dtype=np.uint64))))

_word = np.zeros(256, bool)
_word[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_mark = ~(_word | SPACES)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the block, and the text of each."""
    spans = [runs(kind[block.data], block.offsets) for kind in (_word, _mark)]
    starts, ends = (np.concatenate(x) for x in zip(*spans))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    owner = text_of(starts, block.offsets)
    single = span_hashes(prefix_sums(block.data), starts, ends)
    same = owner[1:] == owner[:-1]
    double = mixed(single[:-1] * np.uint64(3) + single[1:])[same]
    grams, owners = [single, double], [owner, owner[1:][same]]
    for back in (1, 2):
        stutter = np.flatnonzero((single[back:] == single[:-back]) & (owner[back:] == owner[:-back])) + back
        grams.append(np.full(len(stutter), STUTTER[back]))
        owners.append(owner[stutter])
    return (np.concatenate(grams) >> np.uint64(64 - 18)).astype(np.int32), np.concatenate(owners)


def train_weights(rows: pd.DataFrame, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
                  l2: float = 0.1, seed: int = 11) -> QualityModel:
    """Follow the regularised leader over ``(label, grams)`` rows, in a shuffled but repeatable order."""
    rows = rows.sort_values(["label", "grams"], ignore_index=True)
    examples = []
    for label, grams in zip(rows["label"], rows["grams"]):
        found, count = np.unique(np.frombuffer(grams, np.int32), return_counts=True)
        examples.append((float(label), np.append(found, BUCKETS), np.append(SCALE * count / max(count.sum(), 1), 1.0)))
    z, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights_at(some: np.ndarray | slice) -> np.ndarray:
        at, n = z[some], squares[some]
        return np.where(np.abs(at) <= l1, 0, -(at - np.sign(at) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            label, some, values = examples[k]
            weights = weights_at(some)
            slope = (logistic(weights @ values) - label) * values
            grown = squares[some] + slope * slope
            z[some] += slope - (np.sqrt(grown) - np.sqrt(squares[some])) / alpha * weights
            squares[some] = grown
    weights = weights_at(slice(None))
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def labelled_features(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """``(label, grams)`` of at most ``MAX_LABELLED`` labelled texts."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    labels = labels.where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(labels.dropDuplicates(["id"])), "id").select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                grams, owner = features(block)
                grams = grams[np.argsort(owner, kind="stable")]
                cuts = np.cumsum(np.bincount(owner, minlength=len(block)))[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.start:block.stop],
                     pa.array([part.tobytes() for part in np.split(grams, cuts)], pa.binary())], ["label", "grams"])

    return chosen.mapInArrow(run, "label int, grams binary")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Weights learnt from labels 1 (good) and 0; rows without id or label teach nothing."""
    return fit(labelled_features(docs, labels, id_col, text_col, label_col), train_weights)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every row, from 0 to 1; a null or empty text gets the score of the bias alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0)]
            for block in text_blocks(batch.column(1)):
                grams, owner = features(block)
                total = np.bincount(owner, model.weights[grams], minlength=len(block))
                count = np.maximum(np.bincount(owner, minlength=len(block)), 1)
                found.append(logistic(SCALE * total / count + model.bias))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of three quarters of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learn = learns_from("doc_id", 4, 2)
    found = score(docs, train(docs, labels.where(learn))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (~learn).alias("held_out"), "score",
                        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"))
