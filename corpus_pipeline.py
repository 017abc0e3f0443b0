"""A training corpus from raw documents, in five stages.

Each stage takes the documents its predecessor kept, written as Parquet in between:
quality rules, near-duplicates, benchmark decontamination, personal data, and the mixing
of sources to target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainline.llm.decontamination import clean_documents
from grainline.llm.mixing import mixed_texts
from grainline.llm.near_duplicates import first_of_each_group
from grainline.llm.pii import redacted
from grainline.llm.quality import good_documents
from grainline.llm.words import table
from grainline.session import materialized, ship_package


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of low quality."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with a similarity of at least 0.8."""
    ship_package(spark)
    return first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    ship_package(spark)
    return clean_documents(docs, table(spark, tables, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return redacted(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source as often as its weight asks: repeat, cut or leave out documents."""
    return mixed_texts(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)
