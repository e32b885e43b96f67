"""Every corpus operator gives a defined result for odd rows and for empty tables."""

from __future__ import annotations

import os

import pytest

from sheetcraft.llm import (decontamination, language_id, language_model, line_rules, packing, personal_data,
                            quality_classifier, simhash)
from pyspark.sql import functions as F
from tests.llm.samples import ODD_TEXTS, odd_documents, prose


def labels_of(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))


def benchmark(spark):
    return spark.createDataFrame([(1, prose(9, 30)), (2, None), (3, "short")], "item_id int, text string")


OPERATORS = {
    "quality": lambda docs: quality_classifier.score(docs, quality_classifier.train(docs, labels_of(docs))),
    "model": lambda docs: language_model.score_texts(docs, F.lit(True)),
    "packing": lambda docs: packing.packed_texts(docs, os.environ["TOKENIZER_DIR"]).where("piece = 0"),
    "language": lambda docs: language_id.predict(docs, language_id.train(docs)),
    "rules": lambda docs: line_rules.judge(docs, line_rules.train(docs, labels_of(docs))),
    "personal": personal_data.scan,
    "simhash": simhash.near_duplicate_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(spark, name):
    docs = odd_documents(spark)
    assert OPERATORS[name](docs).count() == len(ODD_TEXTS) + 1
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_stages_keep_the_columns(spark):
    docs = odd_documents(spark)
    kept = {
        "language": language_id.keep_known_languages(docs, language_id.train(docs)),
        "simhash": simhash.drop_near_duplicates(docs),
        "benchmark": decontamination.drop_leaks(docs, benchmark(spark)),
        "personal": personal_data.mask_personal_data(docs),
    }
    for name, frame in kept.items():
        assert frame.schema == docs.schema, name
        assert frame.count() <= docs.count(), name
    texts = {row.text for row in kept["language"].collect()}
    assert not texts & {None, "", " \t\n ", "123 456 !!"}
    assert kept["benchmark"].count() == kept["personal"].count() == docs.count()
    # The texts without words form one group; equal texts and the repeated row keep one copy.
    assert [row.text for row in kept["simhash"].collect()].count(prose(1, 80)) == 1
    assert decontamination.find_leaks(docs, benchmark(spark)).count() == 0
    assert decontamination.find_leaks(docs, benchmark(spark).limit(0)).count() == 0
