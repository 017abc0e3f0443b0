"""Text jobs over a folder holding the ``text_lines`` table, or over text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainline.operators import text as tx
from grainline.session import scratch_path
from grainline.sources.files import (
    read_key_values,
    read_lines,
    read_parquet_table,
    write_key_values,
)


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet_table(spark, tables, "text_lines")


def space_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return tx.space_tokens(text_lines(spark, tables))


def word_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return tx.word_tokens(text_lines(spark, tables))


def lines_containing(spark: SparkSession, tables: str, needle: str = "a") -> DataFrame:
    return tx.lines_containing(text_lines(spark, tables), needle)


def count_lines_containing(
    spark: SparkSession, tables: str, needles: tuple[str, ...] = ("a", "b")
) -> DataFrame:
    return tx.count_lines_containing(text_lines(spark, tables), needles)


def top_words(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return tx.top_words(text_lines(spark, tables), k)


def approx_top_words(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return tx.approx_top_words(text_lines(spark, tables), k)


def file_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The words that best set each text file apart from the others."""
    return tx.file_keywords(text_lines(spark, tables), k)


def word_count_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Whole batch word count: read text files, count single-space tokens,
    write ``word<TAB>count`` lines sorted by word; returns the written counts.

    Lines are split at newlines only and carriage returns stay inside words,
    as the tokenizer keeps every character but the space."""
    counts = tx.word_count(read_lines(spark, source, keep_carriage_returns=True))
    write_key_values(counts, "word", "count", output)
    return read_key_values(spark, output, "word", "count")


def word_index(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the search index of all lines to ``output``, sorted by word so that a look-up
    reads few files, and return it with one row per word and source."""
    out = output or scratch_path(spark, "word-index")
    tx.word_postings(text_lines(spark, tables)).orderBy("word", "source", "block").write.parquet(out)
    return tx.word_index(spark.read.parquet(out))
