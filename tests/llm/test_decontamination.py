"""The benchmark search against plain edit distances, and on texts that repeat themselves."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from sheetcraft.llm.decontamination import MAX_EDITS, Q, SEGMENT, index_segments, leaks
from tests.llm.samples import prose


def fewest_edits(part: str, text: str) -> int:
    """Edits that turn ``part`` into some stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for k, wanted in enumerate(part, 1):
        before, row[0] = row[0], k
        for j, char in enumerate(text, 1):
            before, row[j] = row[j], min(before + (char != wanted), row[j] + 1, row[j - 1] + 1)
    return min(row)


def plain_leaks(texts: list[str], items: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for row, text in enumerate(texts):
        for number, item in enumerate(items):
            item = re.sub(r"[ \t-\r]+", " ", item.lower()).strip(" ")
            last = max(len(item) - SEGMENT, 0)
            parts = [item[k:k + SEGMENT] for k in {*range(0, last, SEGMENT // 2), last}]
            budget = min(len(parts[0]) * MAX_EDITS // SEGMENT, len(parts[0]) // Q - 1)
            edits = min(fewest_edits(part, re.sub(r"[ \t-\r]+", " ", text.lower())) for part in parts)
            if edits <= budget:
                found.append((row, number, edits))
    return found


def test_equals_plain_edit_distances():
    rng = random.Random(4)
    items = [prose(k, rng.choice([3, 5, 12, 30])) for k in range(12)] + ["-" * 90, "ab" * 20]
    texts = []
    for _ in range(60):
        middle = list(rng.choice(items))
        for _ in range(rng.randint(0, 7)):
            place = rng.randrange(len(middle))
            middle[place:place + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
        texts.append(prose(rng.randrange(900, 999), 10) + " " + "".join(middle) + " " + prose(rng.randrange(900, 999), 10))
    found = leaks(pa.array(texts), index_segments(list(enumerate(items))))
    assert list(map(tuple, found.tolist())) == plain_leaks(texts, items)


def test_one_long_line_of_dashes():
    index = index_segments([(1, "A heading\n" + "-" * 160 + "\nand a text"), (2, prose(5, 40))])
    texts = ["-" * 200_000, "- " * 100_000 + prose(5, 40), "x" * 200_000]
    assert [(row, index.items[item]) for row, item, _ in leaks(pa.array(texts), index)] == [(0, 1), (1, 2)]


def test_repeated_passages_hide_nothing():
    page = prose(8, 50)
    index = index_segments([(1, page), (2, prose(9, 20))])
    texts = [page * 40, page * 40 + prose(9, 20) + page * 3]
    assert [(row, index.items[item]) for row, item, _ in leaks(pa.array(texts), index)] == [(0, 1), (1, 1), (1, 2)]


def test_white_space_beyond_ascii_and_short_items():
    item = "What is the capital of a made-up land, and who lives there now?"
    index = index_segments([(1, item), (2, "forty-two bees"), (3, "short")])
    texts = [f"Quiz: {item} Nobody.", "It takes Forty-two  bees.", "It takes forty-two peas, in short."]
    assert [(row, index.items[place]) for row, place, _ in leaks(pa.array(texts), index)] == [(0, 1), (1, 2)]
