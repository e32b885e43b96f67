"""Chances that word histories lead to, on an invented sequence of words."""

from __future__ import annotations

import numpy as np

from sheetcraft.llm.word_weights import BaseModel, Events, bucket_of, evidence


def test_chances_sum_to_one_and_follow_the_histories():
    rng = np.random.default_rng(0)
    words, classes, length, asked, buckets = 500, 4, 60_000, 200, 4
    follows = rng.permutation(words)
    text = rng.choice(words, length, p=(share := 1 / np.arange(3, words + 3)) / share.sum())
    for k in np.flatnonzero(rng.random(length - 1) < 0.4) + 1:
        text[k] = follows[text[k - 1]]
    learnt, rest = text[:-asked - 2], text[-asked - 2:]
    # Every word is asked for after each of the last histories.
    token, before, skip = (np.concatenate(x) for x in (
        (learnt[2:], np.tile(np.arange(words), asked)), (learnt[1:-1], np.repeat(rest[1:-1], words)),
        (learnt[:-2], np.repeat(rest[:-2], words))))
    total = len(learnt) - 2
    learn = np.arange(len(token)) < total

    own_class = np.arange(words) % classes
    count = np.bincount(learnt, minlength=words) + 1
    by_class = np.bincount(own_class, count)
    class_chance = rng.dirichlet(np.full(classes, 20.0), classes * classes).astype(np.float32)
    base = BaseModel(class_chance, own_class, count / by_class[own_class])
    start = class_chance[own_class[skip] * classes + own_class[before], own_class[token]] * base.share[token]

    value = np.zeros(len(token))
    bucket = bucket_of(before, skip, count > 2000, buckets)
    for b in range(buckets):
        own = bucket == b
        value[own] = evidence(Events(token[own], before[own], skip[own], learn[own]), base)
    chances = (start * np.exp(value))[total:].reshape(asked, words)
    np.testing.assert_allclose(chances.sum(axis=1), 1, atol=1e-4)
    before_learning = np.log(start[total:].reshape(asked, words)[np.arange(asked), rest[2:]])
    assert np.log(chances[np.arange(asked), rest[2:]]).mean() > before_learning.mean() + 0.5
