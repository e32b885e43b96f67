"""The best documents for each of many queries, by reading impact-sorted posting lists.

A posting's impact is what one occurrence of the term in the query adds to the
document's score.  Documents are dealt to tasks.  Each task sorts the postings
of its documents by impact, list by list, and reads the lists of a query from
the top, a stretch of each at a time, without random access.  What it has read
is a document's lowest possible score; the highest impact still unread in the
lists where the document has not turned up bounds what may come.  Reading goes
on until no document outside the best can reach them and the scores of all that
can are final, ties included.  The tasks' best documents then meet, a few rows
for each query and task.

Rare terms weigh more, and long texts less for the same number of occurrences:
``weight = floor(1000 * ln((2N + 2) / (2 df + 1)))`` and
``impact = weight * (10^9 tf div (1000 tf + 8 m))`` with
``m = 25 + 75 n N div L``, where ``N`` counts the documents with a term, ``L``
all their terms and ``n`` the document's.

A null text has no terms.  Rows that repeat are documents of their own; equal
scores go by ascending id, missing ids last.  Queries are taken in blocks of
``BLOCK_CHARS``, each against all documents, so their number is not limited.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sheetcraft.llm.scratch import Scratch
from sheetcraft.llm.terms import terms, utf8
from sheetcraft.plans.tables import read_table

BLOCK_CHARS = 4_000_000
#: A task searches this many postings at once.
SHARD_POSTINGS = 4_000_000
#: From one stretch of the lists to the next, the impacts read fall by this factor.
STEP = 8


class Query(NamedTuple):
    name: object
    terms: np.ndarray
    repeats: np.ndarray


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """Blocks of queries, each with its terms numbered from 0; one block is held at a time."""
    numbers, block, size = {}, [], 0
    for name, text in queries.select(id_col, text_col).toLocalIterator():
        found = Counter(numbers.setdefault(term, len(numbers)) for term in terms((text or "").encode()))
        block.append(Query(name, np.array(list(found), np.int64), np.array(list(found.values()), np.int64)))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield numbers, block
            numbers, block, size = {}, [], 0
    if block:
        yield numbers, block


def count_terms(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(id, length, terms, counts)``: each text's number of terms, and how often it holds the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value.get
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in utf8(batch.column(1)):
                words = terms(text)
                held = Counter(map(number_of, words))
                held.pop(None, None)
                lengths.append(len(words))
                found += held.keys()
                counts += held.values()
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["id", "length", "terms", "counts"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, length long, terms array<int>, counts array<int>")


class Postings(NamedTuple):
    """The lists of all terms one after another, each by falling impact; list t is ``bounds[t]:bounds[t + 1]``."""

    size: int
    bounds: np.ndarray
    doc: np.ndarray
    impact: np.ndarray


def impacts(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray, documents: int, total: int) -> np.ndarray:
    return weights * (10**9 * counts // (1000 * counts + 8 * (25 + 75 * lengths * documents // total)))


def sorted_lists(table: pa.Table, weights: np.ndarray, documents: int, total: int) -> Postings:
    held = table["terms"].combine_chunks()
    doc = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
    term = held.flatten().to_numpy()
    counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
    impact = impacts(counts, table["length"].to_numpy()[doc], weights[term], documents, total)
    order = np.lexsort((-impact, term))
    order = order[impact[order] > 0]
    return Postings(len(held), np.searchsorted(term[order], np.arange(len(weights) + 1)), doc[order], impact[order])


def best_documents(postings: Postings, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that belong to the ``k`` best, with their scores; all that tie for the last place are included."""
    starts, ends = postings.bounds[query.terms], postings.bounds[query.terms + 1]
    lists = [(postings.doc[a:b], -postings.impact[a:b], times)
             for a, b, times in zip(starts, ends, query.repeats) if a < b]
    low = np.zeros(postings.size, np.int64)
    read = [0] * len(lists)
    level = max((-impact[0] for _, impact, _ in lists), default=0)
    while True:
        level //= STEP
        to_come = np.zeros(postings.size, np.int64)  # at most this much is still unread for each document
        for t, (doc, impact, times) in enumerate(lists):
            upto = int(np.searchsorted(impact, -level, "right"))
            low[doc[read[t]:upto]] -= times * impact[read[t]:upto]
            read[t] = upto
            if upto < len(doc):
                to_come += times * -impact[upto]
                to_come[doc[:upto]] -= times * -impact[upto]
        last = max(np.partition(low, -k)[-k] if k <= len(low) else 0, 1)
        rivals = low + to_come >= last
        if not to_come[rivals].any():
            found = np.flatnonzero(low >= last)
            return found, low[found]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``(query, rank, id, score)``: the ``k`` documents that score highest for each query, those above 0 only."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    kinds = [queries.schema[query_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()]
    schema = f"query {kinds[0]}, place int, id {kinds[1]}, score long"
    query_kind = to_arrow_type(queries.schema[query_col].dataType)

    def ranked(numbers: dict[bytes, int], block: list[Query]) -> DataFrame:
        index = scratch.keep(count_terms(docs, numbers, id_col, text_col), "terms")
        documents, total = index.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        weights = np.zeros(len(numbers), np.int64)
        for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
        shared = spark.sparkContext.broadcast((block, weights))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, weights = shared.value
            for table in gathered(batches):
                postings = sorted_lists(table, weights, documents, total)
                ids = table["id"].combine_chunks()
                for place, query in enumerate(block):
                    found, scores = best_documents(postings, query, k)
                    best = pa.table({"id": ids.take(pa.array(found)), "score": scores})
                    best = best.take(pc.sort_indices(
                        best, [("score", "descending"), ("id", "ascending")])[:k]).combine_chunks()
                    if len(best):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([query.name] * len(best), query_kind), pa.array([place] * len(best), pa.int32()),
                             *(column.chunk(0) for column in best.columns)], ["query", "place", "id", "score"])

        order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        return (index.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query", "rank", "id", "score"))

    parts = [ranked(*block) for block in query_blocks(queries, query_col, query_text_col)]
    empty = spark.createDataFrame([], f"query {kinds[0]}, rank int, id {kinds[1]}, score long")
    return reduce(DataFrame.unionAll, parts or [empty])


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches put together until they hold ``SHARD_POSTINGS``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= SHARD_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    found = search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
