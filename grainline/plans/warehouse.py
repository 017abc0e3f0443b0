"""Warehouse export: catalog table rows as JSON objects of column name to text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.records import rows_as_json
from grainline.sources.catalog import read_table


def export_rows(table: DataFrame, id_column: str) -> DataFrame:
    """Every row as (id, JSON object of every non-NULL column as text)."""
    return table.select(F.col(id_column), rows_as_json(table).alias("json"))


def course_export(spark: SparkSession, table_name: str, id_column: str = "course_id") -> DataFrame:
    """Whole export job: read a warehouse table through the catalog and turn
    each row into a JSON object of column names to text values."""
    return export_rows(read_table(spark, table_name), id_column)
