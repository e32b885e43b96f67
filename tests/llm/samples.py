"""Small made-up texts for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {"en": ["the", "ing", "and", "er", "wh", "sh"], "fr": ["é", "eau", "que", "leux", "ç", "oi"]}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented prose: words of one to three syllables in lines of a dozen words."""
    rng = random.Random(f"{lang}{seed}")
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)]
    return "\n".join(" ".join(made[k:k + 12]) + "." for k in range(0, words, 12))


#: Null, empty, blank, repeated and very long texts, one without letters, and one with characters of four bytes.
ODD_TEXTS = [None, "", " \t\n ", "one", "123 456 !!", "😀 “x”", prose(1, 80), prose(1, 80), "word " * 30_000,
             "x" * 200_000]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts with a null id, repeated ids and extra columns whose names the operators also use."""
    rows = [(k if k != 3 else None, text, "en", k, "mine") for k, text in enumerate(ODD_TEXTS)]
    rows.append(rows[6])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id int, fingerprint string")
