"""Jobs over files: bulk loading, text lines, retail CSV."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.operators.retail import RETAIL_SCHEMA
from grainline.sources.files import ingest_files, read_csv, read_lines


def load_folder(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Load every file under ``source`` into one table at ``dest`` (overwriting).

    Returns one row per file: its path relative to ``source``, its length, its
    content, and the content as text where it is valid UTF-8.
    """
    table = ingest_files(spark, source, dest)
    root = source.rstrip("/").split(":", 1)[-1].lstrip("/")
    relative = F.regexp_replace("path", f"^.*?{re.escape(root)}/", "")
    return table.select(
        relative.alias("file"),
        "length",
        "content",
        F.try_validate_utf8(F.col("content").cast("string")).alias("text"),
    )


def read_text_lines(spark: SparkSession, source: str) -> DataFrame:
    """All lines of the text files under ``source``, one row per line."""
    return read_lines(spark, source)


def read_retail_csv(spark: SparkSession, source: str) -> DataFrame:
    """Retail invoice lines from CSV files with a header, with the table's types."""
    return read_csv(spark, source, RETAIL_SCHEMA)
