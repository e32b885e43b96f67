"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from sheetcraft.llm import ranked_search
from tests.llm.samples import odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs: list, queries: list, k: int) -> list:
    lower = {letter: letter.lower() for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    split = [(name, Counter(TERM.findall((text or "").translate(str.maketrans(lower))))) for name, text in docs]
    n = sum(bool(held) for _, held in split)
    total = sum(sum(held.values()) for _, held in split)
    holding = Counter(term for _, held in split for term in held)
    out = []
    for name, text in queries:
        scores = []
        for doc, held in split:
            size = 25 + 75 * sum(held.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * held[t] // (1000 * held[t] + 8 * size))
                        for t in TERM.findall((text or "").translate(str.maketrans(lower))) if held[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(name, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k])]
    return out


def rows(found) -> list:
    return sorted((tuple(row) for row in found.collect()), key=lambda row: (str(row[0]), row[1]))


@pytest.mark.parametrize("postings", [50, 10**6])
@pytest.mark.parametrize("k", [1, 10])
def test_equals_scoring_everything(spark, monkeypatch, postings, k):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    docs = [(i, prose(i % 60, 5 + i % 50, "fr" if i % 7 == 0 else "en")) for i in range(150)] + [(900, None), (901, "?!")]
    queries = [(i, prose(i * 11, 8 + i)) for i in range(12)] + [(50, None), (51, "nowhere-to-be-found"), (52, docs[3][1].upper())]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(queries, "item_id long, text string"), k)
    assert rows(found) == sorted(plain_search(docs, queries, k), key=lambda row: (str(row[0]), row[1]))


def test_several_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 60)
    docs = [(i, prose(i, 30)) for i in range(40)]
    queries = [(f"q{i}", prose(i, 10)) for i in range(6)]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(queries, "item_id string, text string"), 3)
    assert rows(found) == sorted(plain_search(docs, queries, 3), key=lambda row: (str(row[0]), row[1]))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    queries = spark.createDataFrame([(1, prose(1, 80)), (None, "word"), (3, "")], "item_id int, text string")
    found = rows(ranked_search.search(docs, queries))
    assert [row[:3] for row in found if row[0] == 1] == [(1, 1, 6), (1, 2, 6), (1, 3, 7)]
    assert [row[:3] for row in found if row[0] is None] == [(None, 1, 8)]
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
