"""Maximum-entropy weights for word histories, learnt bucket by bucket.

The features of a token are the word before it (a bigram) and the two words
before it (a trigram), each together with the token.  They multiply the chances
of the class-factored model, and the chances after each history are divided by
their sum, so they add up to one for every history.

A bucket holds all that follows its histories, which is what the sums need.
Words without a feature keep the simpler model's chance, so a sum only visits
the words seen after a history and the classes they belong to.

Weights are penalised by their size: a step leads to the counts seen less a
discount, and what the discounts free goes to words not seen there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sheetcraft.llm.blocks import mixed

ROUNDS = 3
#: What the penalty takes from the count of each bigram and trigram.
DISCOUNT = 0.75
#: Histories whose class chances are held at once.
SLICE = 1 << 16
NUMBER_BITS = 21
#: The word that stands before a text.
START = (1 << NUMBER_BITS) - 1
U64 = np.uint64


@dataclass
class Events:
    """Tokens with the two words before them, as numbers below ``START``."""

    token: np.ndarray
    before: np.ndarray
    skip: np.ndarray
    learn: np.ndarray


@dataclass
class BaseModel:
    """Chances to start from: of a class given the two classes before, and of a number within its class.

    Row ``skip * classes + before`` of ``class_chance`` belongs to that context.
    """

    class_chance: np.ndarray
    own_class: np.ndarray
    share: np.ndarray


def bucket_of(before: np.ndarray, skip: np.ndarray, heavy: np.ndarray, buckets: int) -> np.ndarray:
    """By the word before; by both words where ``heavy`` says that the word before is too common for one bucket."""
    history = before.astype(U64) + (heavy[before] * (skip.astype(U64) + U64(1)) << U64(NUMBER_BITS))
    return (mixed(history) % U64(buckets)).astype(np.int64)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each distinct key, and the number of each key; numbers follow the order of the keys."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _step(wanted: np.ndarray, expected: np.ndarray, history: np.ndarray, total: np.ndarray, freed: np.ndarray,
          learnt: np.ndarray) -> np.ndarray:
    """Change of each weight that leads its expected count to the wanted one, all others after its history included."""
    rest = np.maximum(total - np.bincount(history, expected * learnt, len(total)), 1e-3 * total)
    gain = np.log(rest / np.maximum(freed, 1e-9), where=freed > 0, out=np.zeros(len(total)))
    return np.where(learnt, np.log(wanted / np.maximum(expected, 1e-30)) + gain[history], 0)


def evidence(events: Events, base: BaseModel) -> np.ndarray:
    """What the histories add to the log chance of each event; learnt from those marked ``learn``."""
    classes = base.class_chance.shape[1]
    token, before, skip = (x.astype(np.int64) for x in (events.token, events.before, events.skip))
    _, event_history = _groups(before << NUMBER_BITS | skip)
    first, triple = _groups(event_history << NUMBER_BITS | token)
    token, before, skip, history = token[first], before[first], skip[first], event_history[first]
    seen = np.bincount(triple, events.learn, len(first))

    # Histories that share the word before and the class before that share their bigrams' chances.
    of_history, _ = _groups(history)
    of_block, block = _groups(before[of_history] * classes + base.own_class[skip[of_history]])
    of_word, word = _groups(before[of_history][of_block])
    context = (base.own_class[skip] * classes + base.own_class[before])[of_history][of_block]
    of_bigram, bigram = _groups(before << NUMBER_BITS | token)
    bigram_word = word[block[history[of_bigram]]]
    bigram_class = base.own_class[token[of_bigram]]
    bigram_share = base.share[token[of_bigram]]
    cell = bigram_word * classes + bigram_class
    chance = base.class_chance[base.own_class[skip] * classes + base.own_class[before],
                               base.own_class[token]] * base.share[token]

    n_bigram = np.bincount(bigram, seen)
    n_history = np.bincount(history, seen)
    n_word = np.bincount(bigram_word, n_bigram)
    learnt, bigram_learnt = seen > 0, n_bigram > 0
    freed = DISCOUNT * np.bincount(history, learnt)
    word_freed = DISCOUNT * np.bincount(bigram_word, bigram_learnt)
    bigrams, triples = np.zeros(len(n_bigram)), np.zeros(len(seen))

    def sums() -> tuple[np.ndarray, np.ndarray]:
        """The sum of all chances after each history, and what trigrams add to each chance."""
        more = np.bincount(cell, bigram_share * np.expm1(bigrams), len(of_word) * classes)
        more = more.reshape(-1, classes).astype(np.float32)
        by_block = np.concatenate([
            np.einsum("ij,ij->i", more[word[k:k + SLICE]], base.class_chance[context[k:k + SLICE]])
            for k in range(0, len(context), SLICE)])
        extra = chance * np.exp(bigrams[bigram]) * np.expm1(triples)
        return np.maximum(1 + by_block[block] + np.bincount(history, extra), 1e-6), extra

    def bigram_counts() -> np.ndarray:
        total, extra = sums()
        weight = n_history / total
        by_block = np.bincount(block, weight).astype(np.float32)
        by_class = np.zeros((len(of_word), classes), np.float32)
        for k in range(0, len(context), SLICE):
            own = word[k:k + SLICE]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            by_class[own[starts]] += np.add.reduceat(
                base.class_chance[context[k:k + SLICE]] * by_block[k:k + SLICE, None], starts)
        by_bigram = bigram_share * np.exp(bigrams) * by_class.reshape(-1)[cell]
        return by_bigram + np.bincount(bigram, weight[history] * extra)

    for _ in range(ROUNDS):
        bigrams += _step(np.maximum(n_bigram - DISCOUNT, 1e-3), bigram_counts(), bigram_word, n_word, word_freed,
                         bigram_learnt)
        total, _ = sums()
        expected = (n_history / total)[history] * chance * np.exp(bigrams[bigram] + triples)
        triples += _step(np.maximum(seen - DISCOUNT, 1e-3), expected, history, n_history, freed, learnt)
    total, _ = sums()
    return (bigrams[bigram] + triples - np.log(total)[history])[triple]
