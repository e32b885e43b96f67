"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of the documents table; the last returns the packed
pieces.  Every stage is written as Parquet before the next one starts, so a
lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetcraft.llm import decontamination, language_id, packing, personal_data, simhash
from sheetcraft.llm.scratch import Scratch
from sheetcraft.plans.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language learnt from the labelled ones; texts without letters go."""
    return language_id.keep_known_languages(docs, language_id.train(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.mask_personal_data(docs, length_col="n_chars")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, packed into sequences of 1024."""
    return packing.packed_texts(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir), name)
    return docs
