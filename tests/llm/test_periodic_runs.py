"""Runs found through the grammar against a search of every period."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from sheetcraft.llm.periodic_runs import collapse_runs, find_runs, repeated_words, run_digests
from tests.llm.samples import ODD_TEXTS, odd_documents


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    smallest = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(24, 3 * period):
                smallest.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted(((a, b - a, q) for (a, b), q in smallest.items()), key=lambda run: (run[0], run[2]))


def coded(texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
    numbers = {word: k for k, word in enumerate({word for text in texts for word in text})}
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    return np.array([numbers[word] for text in texts for word in text], np.uint64), owner


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    for _ in range(500):
        texts, wanted, dropped, before = [], [], set(), 0
        for _ in range(rng.randint(1, 6)):
            words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(0, 150))]
            for _ in range(rng.randint(0, 4)):
                start, period, length = (rng.randint(0, max(len(words) // part, 1)) for part in (1, 4, 1))
                repeated = words[start:start + period] * (length + 1)
                words[start:start + length] = repeated[:length]
            texts.append(words)
            wanted += [(before + start, length, period) for start, length, period in plain_runs(words)]
            before += len(words)
        runs = find_runs(*coded(texts))
        assert list(map(tuple, runs.tolist())) == wanted, texts
        dropped = {k for start, length, period in wanted for k in range(start + period, start + length)}
        assert set(np.flatnonzero(repeated_words(before, runs))) == dropped


def test_long_periods():
    page = [f"w{k}" for k in range(3000)]
    assert find_runs(*coded([page, ["x", *page * 4, "y"]])).tolist() == [[3001, 12_000, 3000]]
    assert find_runs(*coded([page * 2, page * 2])).tolist() == []


def test_digests(spark):
    docs = spark.createDataFrame(
        [(1, "a b " * 20 + "c " * 30 + "end"), (2, None), (3, "x"), (None, "z " * 72)], "doc_id long, text string")
    rows = {row.id: row for row in run_digests(collapse_runs(docs)).collect()}
    first = rows[1]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 40, 30, 1, 30_000)
    assert first.runs_sha256 == sha256(b"0,40,2\n40,30,1\n").hexdigest()
    assert first.collapsed_sha256 == sha256(b"a b c end").hexdigest()
    for empty in (rows[2], rows[3]):
        assert (empty.n_runs, empty.start, empty.exponent_milli) == (0, None, None)
        assert empty.runs_sha256 == sha256(b"").hexdigest()
    assert rows[2].collapsed_sha256 == sha256(b"").hexdigest()
    assert rows[None].exponent_milli == 72_000


def test_odd_rows(spark):
    docs = odd_documents(spark)
    collapsed = collapse_runs(docs)
    assert collapsed.count() == len(ODD_TEXTS) + 1
    assert {row.text for row in collapsed.collect()} >= {"", "word", "x" * 200_000}
    assert run_digests(collapse_runs(docs.limit(0))).count() == 0
