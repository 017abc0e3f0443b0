"""Wide-column cell table jobs over a folder holding the ``cell_puts`` table.

The cell table lives as Parquet partitioned by family. Loading appends to it
(creating it when absent); merging writes a new version folder instead of
rewriting files in place, so readers of the previous version are unaffected
and a failed merge leaves the old version intact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from grainline.operators import cells as cl
from grainline.session import scratch_path
from grainline.sources.files import read_parquet_table

CELL_SCHEMA = "row_key string, qualifier string, value string, seq bigint, family string"


def cell_puts(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet_table(spark, tables, "cell_puts")


def append_cells(spark: SparkSession, cells: DataFrame, table_path: str) -> DataFrame:
    """Append cells to the cell table at ``table_path`` (created when absent),
    partitioned by family; returns the whole table."""
    cells.select(*cl.CELL_COLUMNS).write.mode("append").partitionBy("family").parquet(table_path)
    return read_cells(spark, table_path)


def read_cells(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(table_path).select(*cl.CELL_COLUMNS)


def write_version(spark: SparkSession, cells: DataFrame, base: str, version: int) -> DataFrame:
    """Write merged cells as ``<base>/v<version>``; fails if that version exists."""
    path = f"{base}/v{version}"
    cells.select(*cl.CELL_COLUMNS).write.mode("errorifexists").partitionBy("family").parquet(path)
    return read_cells(spark, path)


class CellLoad(NamedTuple):
    cells: DataFrame
    rejected: DataFrame


def load_puts(
    spark: SparkSession,
    puts: DataFrame,
    table_path: str,
    families: Sequence[str] = cl.DECLARED_FAMILIES,
) -> CellLoad:
    """Append the cells of valid puts to the table at ``table_path`` and the rejected
    puts, with the reason, to ``<table_path>-rejected``; returns both tables."""
    rejected = f"{table_path.rstrip('/')}-rejected"
    cl.rejected_puts(puts, families).write.mode("append").parquet(rejected)
    cells = append_cells(spark, cl.load_cells(puts, families), table_path)
    return CellLoad(cells, spark.read.parquet(rejected))


def load_cells(
    spark: SparkSession,
    tables: str,
    table_path: str | None = None,
    families: Sequence[str] = cl.DECLARED_FAMILIES,
) -> DataFrame:
    """Load all puts into the cell table; returns the table's cells."""
    path = table_path or scratch_path(spark, "cells")
    return load_puts(spark, cell_puts(spark, tables), path, families).cells


def rejected_puts(
    spark: SparkSession, tables: str, families: Sequence[str] = cl.DECLARED_FAMILIES
) -> DataFrame:
    return cl.rejected_puts(cell_puts(spark, tables), families)


def upsert_cells(spark: SparkSession, tables: str, base: str | None = None) -> DataFrame:
    """Merge all loaded cells into the table state, written as a new version."""
    root = base or scratch_path(spark, "cell-versions")
    loaded = cl.load_cells(cell_puts(spark, tables))
    return write_version(spark, cl.upsert_cells(None, loaded), root, 1)


def scan_rows(spark: SparkSession, tables: str) -> DataFrame:
    merged = cl.upsert_cells(None, cl.load_cells(cell_puts(spark, tables)))
    return cl.scan_rows(merged)


def apply_deletions(spark: SparkSession, puts: DataFrame, deletions: DataFrame, base: str | None = None) -> DataFrame:
    """Load puts, apply deletions, and write what is left as a new version of the table: deleted values are
    in none of its files."""
    left = cl.without_deleted(cl.load_cells(puts), deletions)
    return write_version(spark, left, base or scratch_path(spark, "cell-versions"), 1).select(
        "row_key", "family", "qualifier", "value", "seq"
    )


def cell_history(spark: SparkSession, tables: str) -> DataFrame:
    """All versions of all cells, to see when and by which put a value changed."""
    return cl.cell_history(cl.load_cells(cell_puts(spark, tables)))
