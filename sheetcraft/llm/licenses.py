"""Recognise license wording in whole texts by matching license templates.

A template is the wording of a license or notice with two kinds of markup:

* ``[words]``: the words may be left out; such parts may hold further markup;
* ``{a-b}``: between ``a`` and ``b`` words of any kind, such as a name or a year.

All other words are mandatory: they must stand in the text exactly, one after
another.  Case, punctuation and line breaks make no difference.  The templates
are compiled into one automaton over words, which is tried wherever a template
may begin, so the work is linear in the length of the text.

A null text counts as empty and has no match.  Repeated rows are matched each.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sheetcraft.llm.terms import terms, utf8
from sheetcraft.plans.tables import read_table

Template = tuple[str, str]

#: Phrases that name a license family, by label.
PHRASES: list[Template] = [("gpl", "GNU General Public License"), ("apache", "Apache License"), ("cc-by", "CC BY"),
                           ("mit", "MIT License")]

WARRANTY = """THIS SOFTWARE IS PROVIDED BY {1-12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL {1-12} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"""
CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: [1.] Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

#: Licenses and their usual notices, by SPDX identifier in lower case.
NOTICES: list[Template] = [
    ("apache-2.0", "Licensed under the Apache License[,] Version 2.0"),
    ("gpl-2.0", "[licensed under the terms of the] GNU General Public License[,] [as published by the Free Software "
                "Foundation; either] version 2 [of the License]"),
    ("gpl-3.0", "[licensed under the terms of the] GNU General Public License[,] [as published by the Free Software "
                "Foundation, either] version 3 [of the License]"),
    ("cc-by-4.0", "CC BY 4.0"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International [Public] License"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-nd-4.0", "CC BY-ND 4.0"),
    ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files [(the "Software")], to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
substantial portions of the Software."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2-clause", f"{CONDITIONS} {WARRANTY}"),
    ("bsd-3-clause", f"""{CONDITIONS} [3.] Neither the name of {{1-12}} nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission. {WARRANTY}"""),
]

MARKUP = re.compile(r"[\[\]]|\{(\d+)-(\d+)\}|[^\[\]{]+")
States = frozenset[int]
Match = tuple[int, int, int]


def parse(markup: str) -> list:
    """The template as words, ``(least, most)`` gaps and lists for optional parts."""
    open_parts: list[list] = [[]]
    for piece in MARKUP.finditer(markup):
        if piece[0] == "[":
            open_parts.append([])
        elif piece[0] == "]":
            if len(open_parts) == 1:
                raise ValueError(f"unopened ] in template {markup[:40]!r}")
            part = open_parts.pop()
            open_parts[-1].append(part)
        elif piece[1]:
            open_parts[-1].append((int(piece[1]), int(piece[2])))
        else:
            open_parts[-1] += terms(piece[0].encode())
    if len(open_parts) != 1:
        raise ValueError(f"unclosed [ in template {markup[:40]!r}")
    return open_parts[0]


def compile_templates(templates: list[Template]) -> Callable[[list[bytes]], list[Match]]:
    """A function that finds ``(template number, start, stop)`` of every match in a list of words.

    A template matches as far as it can from each start; a match inside an
    earlier one of the same template is left out.
    """
    states: list[tuple[bytes | None, States]] = []  # the word that leads on from a state (None: any), and where to
    ends: dict[int, int] = {}

    def state(word: bytes | None, after: States) -> States:
        states.append((word, after))
        return frozenset([len(states) - 1])

    def entry(parts: list, after: States) -> States:
        for part in reversed(parts):
            if isinstance(part, bytes):
                after = state(part, after)
            elif isinstance(part, list):
                after |= entry(part, after)
            else:
                least, most = part
                beyond = after
                for _ in range(most - least):
                    after = beyond | state(None, after)
                for _ in range(least):
                    after = state(None, after)
        return after

    begin: States = frozenset()
    for number, (_, markup) in enumerate(templates):
        end = state(b"", frozenset())  # no word is empty, so nothing leads on from the end
        ends[min(end)] = number
        begin |= entry(parse(markup), end)
    first = {states[s][0] for s in begin}
    if not first.isdisjoint({None, b""}):
        raise ValueError("a template must begin with a word and hold a mandatory one")
    known = {word for word, _ in states}

    @lru_cache(maxsize=1 << 16)
    def step(at: States, word: bytes) -> tuple[States, list[int]]:
        reached = frozenset().union(*(after for wanted, after in map(states.__getitem__, at) if wanted in (None, word)))
        return reached, [ends[s] for s in reached if s in ends]

    def matches(words: list[bytes]) -> list[Match]:
        found, done = [], [0] * len(templates)
        for start in [k for k, word in enumerate(words) if word in first]:
            at, place, stops = begin, start, {}
            while at and place < len(words):
                at, ended = step(at, words[place] if words[place] in known else b"?")
                place += 1
                stops.update(dict.fromkeys(ended, place))
            for number, stop in sorted(stops.items()):
                if stop > done[number]:
                    done[number] = stop
                    found.append((number, start, stop))
        return found

    return matches


def covered(matches: list[Match]) -> int:
    """Words that belong to at least one match; matches come by rising start."""
    total = upto = 0
    for _, start, stop in matches:
        total += max(stop - max(start, upto), 0)
        upto = max(upto, stop)
    return total


MATCH = pa.struct([("template", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])


def find_licenses(docs: DataFrame, templates: list[Template], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_covered, matches)`` of every row.

    ``matches`` holds ``(template, label, start, stop)``: the template's place
    in the list, its label and the words that match, numbered from 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = compile_templates(templates)
        for batch in batches:
            sizes, shares, found = [], [], []
            for text in utf8(batch.column(1)):
                words = terms(text)
                spans = matches(words)
                sizes.append(len(words))
                shares.append(covered(spans))
                found.append([(number, templates[number][0], start, stop) for number, start, stop in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(shares, pa.int64()),
                 pa.array(found, pa.list_(MATCH))], ["id", "n_words", "n_covered", "matches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, n_words long, n_covered long, "
             "matches array<struct<template: int, label: string, start: long, stop: long>>")


def labels_of(matches: Column) -> Column:
    """The distinct labels of matches, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document, and the share of its words that they make up."""
    found = find_licenses(read_table(spark, data_dir, "documents"), PHRASES + NOTICES)
    phrases = F.filter("matches", lambda match: match["template"] < len(PHRASES))
    return found.withColumn("phrases", phrases).select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels_of(F.col("phrases")).alias("base_labels"), labels_of(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0).alias("score"))
