"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. ``run`` writes every stage's result as Parquet below the shared
folder and reads it back for the next stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from solarcast.llm import decontamination, packing, pseudonyms, quality, simhash
from solarcast.llm.queries import pseudonym_key, with_checksums
from solarcast.llm.texts import read_table
from solarcast.plans.run import Run
from solarcast.session import ship_package


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    ship_package(spark)
    return quality.filter_documents(docs, read_table(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    ship_package(spark)
    return simhash.drop_near_duplicates(docs, Run(spark, "distinct_documents"), shingle=3, max_bits=3)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), Run(spark, "uncontaminated_documents"))


def pseudonymous_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With personal data replaced by pseudonyms."""
    ship_package(spark)
    return pseudonyms.pseudonymise_documents(docs, pseudonym_key(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document, with its place in a training sequence."""
    ship_package(spark)
    return with_checksums(packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", pseudonymous_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    out = Run(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = out.save(stage(spark, docs, tables_dir), f"stage-{i}")
    return docs
