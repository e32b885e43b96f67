"""Template matching against regular expressions written from the same markup."""

from __future__ import annotations

import random

import pytest
import regex

from sheetcraft.llm.licenses import NOTICES, PHRASES, compile_templates, document_licenses, find_licenses, parse
from sheetcraft.llm.terms import terms
from tests.llm.samples import ODD_TEXTS, odd_documents


def pattern(parts: list) -> str:
    """The template as an expression over words that each end with a space."""
    out = ""
    for part in parts:
        if isinstance(part, bytes):
            out += part.decode() + " "
        elif isinstance(part, list):
            out += f"(?:{pattern(part)})?"
        else:
            out += r"(?:\S+ ){%d,%d}" % part
    return out


def plain_matches(parts: list, words: list[str]) -> list[tuple[int, int]]:
    found, done = [], 0
    for start in range(len(words)):
        rest = " ".join(words[start:]) + " "
        stops = [k for k in range(start + 1, len(words) + 1)
                 if regex.fullmatch(pattern(parts), " ".join(words[start:k]) + " ")] if rest else []
        if stops and stops[-1] > done:
            done = stops[-1]
            found.append((start, done))
    return found


@pytest.mark.parametrize("markup", ["a b", "a [b] c", "a {0-2} b", "a {1-3} b [c [d]] a", "[a] b {2-2} a [b c]", "a [a] a"])
def test_matches_equal_regular_expressions(markup):
    rng = random.Random(markup)
    match = compile_templates([("x", markup)])
    for _ in range(400):
        words = rng.choices("abcd", k=rng.randint(0, 14))
        found = [(start, stop) for _, start, stop in match([word.encode() for word in words])]
        assert found == plain_matches(parse(markup), words), words


@pytest.mark.parametrize("markup", ["[a", "a]", "{0-3} a", "[a]", ""])
def test_unusable_templates_are_refused(markup):
    with pytest.raises(ValueError):
        compile_templates([("x", markup)])


def test_changed_mandatory_wording_is_no_match():
    notice = dict(NOTICES)["mit"].replace("[", "").replace("]", "")
    match = compile_templates(NOTICES)
    assert [NOTICES[number][0] for number, _, _ in match(terms(notice.encode()))] == ["mit"]
    assert match(terms(notice.replace("without restriction", "with restriction").encode())) == []


def test_document_labels(spark, tmp_path):
    # Made-up documents around usual license notices.
    texts = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.\nand the\nGNU  General-Public License, version 3.",
             "the mit licence", "MIT License, again MIT License", None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = [tuple(row) for row in document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert rows == [
        (0, 5, 1, 3, 3, "mit", "mit", 2 / 5), (1, 15, 2, 2, 9, "cc-by,gpl", "cc-by,cc-by-nc-4.0,gpl,gpl-3.0", 11 / 15),
        (2, 3, 0, None, None, "", "", 0.0), (3, 5, 2, 0, 3, "mit", "mit", 4 / 5), (4, 0, 0, None, None, "", "", 0.0),
        (5, 0, 0, None, None, "", "", 0.0)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert find_licenses(docs, PHRASES).count() == len(ODD_TEXTS) + 1
    assert find_licenses(docs.limit(0), PHRASES).count() == 0
