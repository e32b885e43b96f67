"""Fingerprints and groups against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from sheetcraft.llm import simhash
from tests.llm.samples import ODD_TEXTS, prose


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_hash_of_spans_of_every_length():
    data = np.frombuffer(random.Random(3).randbytes(400), np.uint8)
    starts = np.arange(200)
    lengths = np.arange(200) % 131
    found = simhash.xxh64(data, starts, lengths)
    assert [int(h) for h in found] == [xxhash.xxh64_intdigest(data[s:s + n].tobytes(), 42)
                                       for s, n in zip(starts, lengths)]


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for seed in range(40):
        words = prose(seed, 400).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.id: row for row in simhash.near_duplicate_groups(docs).collect()}
    prints = [fingerprint(text) for text in texts]
    assert [found[k].fingerprint % (1 << 64) for k in range(len(texts))] == prints
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert [found[k].component for k in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 20


def test_thresholds_satisfy_the_pigeonhole_principle():
    rng = np.random.default_rng(2)
    for count in (10, 100_000, 10 ** 9):
        bits = rng.random((500, 64)) < rng.random(64)
        both = (bits.T.astype(float) @ bits) * count / 500
        plan = simhash.plan_probes(count, both)
        assert sum(threshold + 1 for _, threshold in plan) == simhash.MAX_DISTANCE + 1
        assert len({bit for part, _ in plan for bit in part}) == sum(len(part) for part, _ in plan)


def test_clean_texts_stay_when_ids_repeat_or_lack(spark):
    one, two, three, four = (prose(seed, 300) for seed in range(70, 74))
    rows = [(5, one), (7, one), (7, two), (7, two), (5, three), (None, three), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = [tuple(row) for row in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(5, one), (7, two), (5, three), (None, four)], key=str)
